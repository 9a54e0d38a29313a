"""Five-stage pipeline that cleans raw documents, mixes their sources and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, regardless of name. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from millwatch.llm.jobs import (
    MIX_BUDGET,
    build_packing_layout,
    plan_production_mix,
    read_corpus_table,
)
from millwatch.llm.language import fit_language_model, filter_by_language
from millwatch.llm.line_dedup import dedup_lines
from millwatch.llm.simhash import drop_near_duplicates
from millwatch.runtime import new_run_folder, spread
from millwatch.sources.folders import Folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep all documents mainly in a known language.

    Drops texts that are null, have no letters or use an unknown script. Returns no rows if none are labelled.
    """
    return filter_by_language(spread(docs), fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute ``n_chars``. Documents left empty are kept."""
    deduped_df = dedup_lines(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(col("n_dropped") > 0, text_length).otherwise(col("row.n_chars")),
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. All null and blank texts form a single cluster."""
    return drop_near_duplicates(spread(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source, including null, has its target share of words."""
    return plan_production_mix(docs).take(docs, MIX_BUDGET)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a sequence and offset to each chunk of each row, including duplicate rows.

    A null text contributes only the end-of-document token.
    """
    return build_packing_layout(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to ``output_dir`` and reading it back.

    Each stage's table is published atomically under the stage name. Rerunning with the same output directory
    resumes after the last completed stage.
    """
    folder = Folder(spark, output_dir or new_run_folder(spark, "corpus-pipeline"))
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        if not (folder / name).exists():
            folder.publish(name, stage(spark, docs, sf_dir))
        docs = spark.read.parquet((folder / name).literal_path)
    return docs
