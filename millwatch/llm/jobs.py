"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``. Each
job returns an audit table, with checksums in place of the operator's output text and token IDs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from millwatch.llm.blocks import encode_utf8
from millwatch.llm.capture_index import build_capture_index
from millwatch.llm.fingerprints import piecewise_hash
from millwatch.llm.language import fit_language_model, detect_language
from millwatch.llm.line_dedup import dedup_lines
from millwatch.llm.mixing import Mix, cyclic_weights, plan_mix
from millwatch.llm.multi_index import build_index
from millwatch.llm.packing import split_documents, pack_pieces
from millwatch.llm.simhash import find_near_duplicate_groups
from millwatch.llm.token_files import read_token_files, write_token_files
from millwatch.llm.tokens import n_ids, token_ids, resolve_tokenizer_path
from millwatch.llm.toxicity import predict_category_probabilities, fit_classifier_chain
from millwatch.llm.warc import read_captures, write_archives
from millwatch.runtime import new_run_folder, spread
from millwatch.sources.tables import table_path

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
TOKEN_FILE_TOKENIZER = "word_bpe_49k.json"
TOKEN_FILE_END_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(spread(read_corpus_table(spark, data_dir)))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return each document's line counts and cleaned-text checksum."""
    deduped_df = dedup_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(encode_utf8("text"), 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the documents, then predict document and span languages for the whole corpus.

    The other 25% are flagged ``held_out`` for evaluation. Documents with a null ID are never held out.
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = detect_language(
        spark, "text", fit_language_model(docs.filter(~held_out))
    )
    predictions_df = spread(docs).select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier chain that predicts low quality first, then toxicity."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").withColumn(
        "low_quality", col("quality") == 0
    )
    chain = fit_classifier_chain(docs, labels, ["low_quality", "toxic"])
    scored_df = spread(docs).select(
        "doc_id", predict_category_probabilities(spark, "text", chain).alias("found")
    )
    return scored_df.select(
        "doc_id",
        (col("found.toxic") > chain.thresholds["toxic"]).alias("toxic"),
        col("found.toxic").alias("toxic_probability"),
        col("found.low_quality").alias("low_quality_probability"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    return plan_production_mix(read_corpus_table(spark, data_dir)).report(MIX_BUDGET)


def plan_production_mix(docs: DataFrame) -> Mix:
    """Plan a mix with cyclic source weights 3, 1, 2, a budget of 150% of the corpus and at most two epochs per source."""
    return plan_mix(docs, cyclic_weights(MIX_WEIGHTS), [MIX_BUDGET], MIX_MAX_EPOCHS)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's piecewise hash for fuzzy matching against later, edited versions."""
    return spread(read_corpus_table(spark, data_dir)).select(
        "doc_id", piecewise_hash("text").alias("fingerprint")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position and checksum of each piece."""
    return build_packing_layout(read_corpus_table(spark, data_dir), tokenizer_dir)


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the :func:`packed_pieces` output for any materialized table of documents."""
    ids = token_ids(
        docs.sparkSession,
        "text",
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        PACKING_END_ID,
    )
    pieces = split_documents(spread(docs).select("doc_id", ids.alias("ids")))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return a capture index by URL key and timestamp."""
    pages = spread(read_corpus_table(spark, data_dir, "pages"))
    index = build_capture_index(
        read_captures(
            write_archives(pages, output_dir or new_run_folder(spark, "archives"))
        )
    )
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(*record_columns, "url_key", "timestamp", "capture_no")


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, read them back, and return each document's offset, length and checksum."""
    output_path = output_dir or new_run_folder(spark, "token-files")
    tokenizer_file = resolve_tokenizer_path(TOKEN_FILE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir),
        output_path,
        tokenizer_file,
        TOKEN_FILE_END_ID,
    )
    return read_token_files(spark, output_path).select(
        "doc_id",
        "start",
        n_ids("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, recall: float = 0.96
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose ID is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    index = build_index(embeddings)
    return index.search(queries, k, index.candidates_for_recall(queries, k, recall))


JOBS = {
    job.__name__: job
    for job in (
        simhash_groups,
        repeated_line_removal,
        language_predictions,
        toxicity_scores,
        source_mix,
        document_fingerprints,
        packed_pieces,
        archived_pages,
        token_file_contents,
        nearest_embeddings,
    )
}
