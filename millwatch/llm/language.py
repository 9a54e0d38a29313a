"""Span-level language identification for multilingual text.

Each word's candidate languages are restricted by its script and scored using character trigrams.
Viterbi decoding over the words, with a penalty for each language switch, produces the spans.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from millwatch.llm.blocks import block_slices, map_texts, encode_utf8
from millwatch.llm.frames import broadcast_with_classes
from millwatch.llm.letters import N_SCRIPTS, UnicodeTables, WordBatch
from millwatch.llm.viterbi import decode_spans
from millwatch.runtime import collect_at_most, create_small_dataframe
from millwatch.sources.folders import Folder

UNDETERMINED = "und"

# In nats. A typical foreign word scores about 10, so a single loanword or name does not start a new span.
SWITCH_PENALTY = 20.0

# Together with the number of trigram buckets, this caps the broadcast model at 128 MB.
MAX_LANGUAGES = 256

_TRIGRAM_BITS = 17
_N_TRIGRAMS = 1 << _TRIGRAM_BITS

# Interpolation weight for smoothing each language's trigram distribution with the mean of all languages.
_SMOOTHING = 0.02

# A language is a candidate for any script that accounts for at least this fraction of its letters.
_MIN_SCRIPT_SHARE = 0.02

_RESULT_TYPE = "struct<lang: string, score: double, spans: array<struct<start: bigint, end: bigint, lang: string>>>"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Per-language script usage and hashed trigram log-odds relative to the mean of all languages."""

    languages: tuple[str, ...]
    weights: np.ndarray
    uses_script: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table with one row per language."""
        rows = zip(self.languages, self.weights, self.uses_script)
        create_small_dataframe(
            spark, rows, "lang string, weights array<float>, uses_script array<boolean>"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        table = (
            spark.read.parquet(Folder(spark, path).literal_path)
            .toArrow()
            .sort_by("lang")
        )
        weights, scripts = (
            np.asarray(pc.list_flatten(table[name]))
            for name in ("weights", "uses_script")
        )
        return cls(
            tuple(table["lang"].to_pylist()),
            weights.reshape(-1, _N_TRIGRAMS),
            scripts.reshape(-1, N_SCRIPTS),
        )


def fit_language_model(
    train_df: DataFrame, texts_per_language: int = 5000
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    Languages with more than ``texts_per_language`` rows are downsampled to about that size by text hash.
    Duplicate texts count once. Only counts are collected to the driver, never the texts.
    """
    language_counts = train_df.filter(isnotnull("lang")).groupBy("lang").count()
    language_counts = dict(
        sorted(collect_at_most(language_counts, MAX_LANGUAGES, "languages"))
    )
    feature_counts = np.zeros(
        (len(language_counts), _N_TRIGRAMS + N_SCRIPTS), np.float32
    )
    if language_counts:
        language_index = (
            array_position(lit(list(language_counts)), col("lang")).cast("int") - 1
        )
        is_sampled = (
            pmod(
                xxhash64("text"),
                get(lit(list(language_counts.values())), language_index),
            )
            < texts_per_language
        )
        sample_df = train_df.filter(is_sampled).select(
            language_index.alias("language"), encode_utf8("text").alias("text")
        )
        count_features = partial(
            _count_features,
            alphabet=broadcast_with_classes(train_df.sparkSession, UnicodeTables()),
        )
        partial_counts = sample_df.distinct().mapInArrow(
            count_features, "language long, feature long, n long"
        )
        totals = (
            partial_counts.groupBy("language", "feature")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        feature_counts[totals["language"].to_numpy(), totals["feature"].to_numpy()] = (
            totals["n"].to_numpy()
        )
    trigram_freqs, script_freqs = (
        _normalize_counts(counts)
        for counts in np.split(feature_counts, [_N_TRIGRAMS], axis=1)
    )
    mean_freqs = trigram_freqs.sum(axis=0) / max(len(language_counts), 1)
    odds = np.divide(
        trigram_freqs, mean_freqs, out=np.ones_like(trigram_freqs), where=mean_freqs > 0
    )
    return LanguageModel(
        tuple(language_counts),
        np.log1p((1 - _SMOOTHING) * (odds - 1)),
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def detect_language(
    spark: SparkSession,
    text: Column | str,
    model: LanguageModel,
    switch_penalty: float = SWITCH_PENALTY,
) -> Column:
    """Return a struct column of ``lang``, ``score`` and ``spans``, predicted from the full text alone.

    Each span has code point offsets ``start`` and ``end`` (exclusive) and its own ``lang``. The overall
    language is the one covering the most letters, and ``score`` is the fraction of letters it covers,
    weighted by span confidence. Letters in a script that no language uses count towards no language.

    Returns ``und`` with score 0 and no spans if the text is null or has no letters, or if the model has
    no languages. Ties go to the language that sorts first.
    """
    broadcast_tables = broadcast_with_classes(spark, (model, UnicodeTables()))
    return map_texts(
        lambda texts: _detect_languages(texts, *broadcast_tables.value, switch_penalty),
        text,
        _RESULT_TYPE,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Filter to rows whose ``text`` is in one of ``languages`` (default: any) with a score of at least ``min_score``."""
    allowed_languages = [
        name
        for name in (model.languages if languages is None else languages)
        if name != UNDETERMINED
    ]
    prediction = detect_language(docs.sparkSession, "text", model)
    return docs.filter(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _hash_trigrams(words: WordBatch) -> np.ndarray:
    """Return the hash bucket of the trigram centred on each letter. Non-letters get bucket 0, which is never counted."""
    return (words.trigram_hashes >> (32 - _TRIGRAM_BITS)).astype(np.intp)


def _count_features(
    batches: Iterator[pa.RecordBatch], alphabet: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield per-language feature counts: trigram counts followed by the letter count of each script."""
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages).tolist():
            texts = batch["text"].filter(languages == language)
            counts = np.zeros(_N_TRIGRAMS + N_SCRIPTS, np.int64)
            for block in block_slices(texts):
                words = alphabet.value.words(texts[block])
                counts += np.bincount(_hash_trigrams(words), minlength=len(counts))
                np.add.at(
                    counts[_N_TRIGRAMS:], words.scripts, words.ends - words.starts
                )
            feature_ids = np.flatnonzero(counts[1:]) + 1
            yield pa.record_batch(
                {
                    "language": np.full(len(feature_ids), language),
                    "feature": feature_ids,
                    "n": counts[feature_ids],
                }
            )


def _score_words(
    words: WordBatch, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate languages for the words' scripts and a candidate-by-word score matrix."""
    script_mask = model.uses_script | ~model.uses_script.any(axis=0)
    candidates = np.flatnonzero(
        script_mask[:, np.bincount(words.scripts, minlength=N_SCRIPTS) > 0].any(axis=1)
    )
    trigrams = _hash_trigrams(words)
    scores = np.where(script_mask[candidates], np.float32(0), np.float32(-np.inf)).take(
        words.scripts, axis=1
    )
    for word_scores, language in zip(scores, candidates):
        word_scores += np.add.reduceat(
            model.weights[language].take(trigrams), words.starts
        )
    return candidates, scores


def _detect_languages(
    texts: pa.Array,
    model: LanguageModel,
    alphabet: UnicodeTables,
    switch_penalty: float,
) -> pa.Array:
    words = alphabet.words(texts)
    if not (len(words.starts) and model.languages):
        span_type = pa.struct(
            {"start": pa.int64(), "end": pa.int64(), "lang": pa.string()}
        )
        result_type = pa.struct(
            {"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(span_type)}
        )
        return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), result_type)

    candidates, scores = _score_words(words, model)
    text_indices = words.text_numbers
    first_words, labels = decode_spans(
        scores, np.where(np.diff(text_indices, prepend=-1), 0, switch_penalty)
    )
    last_words = np.append(first_words[1:], len(text_indices)) - 1
    span_text_indices = text_indices[first_words]

    span_scores = np.add.reduceat(scores, first_words, axis=1).astype(np.float64)
    odds = np.exp(span_scores - span_scores.max(axis=0))
    confidence = odds[labels, np.arange(len(labels))] / odds.sum(axis=0)
    word_lengths = words.ends - words.starts
    n_known_letters = np.add.reduceat(
        word_lengths * model.uses_script.any(axis=0)[words.scripts], first_words
    )
    coverage = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        coverage, (span_text_indices, candidates[labels]), n_known_letters * confidence
    )
    n_letters = np.bincount(text_indices, word_lengths, len(texts))

    language_names = pa.array([*model.languages, UNDETERMINED])
    text_offsets = words.text_starts[span_text_indices]
    spans = pa.StructArray.from_arrays(
        [
            words.starts[first_words] - text_offsets,
            words.ends[last_words] - text_offsets,
            language_names.take(candidates[labels]),
        ],
        ["start", "end", "lang"],
    )
    return pa.StructArray.from_arrays(
        [
            language_names.take(
                np.where(n_letters > 0, coverage.argmax(axis=1), len(model.languages))
            ),
            np.minimum(coverage.max(axis=1) / np.maximum(n_letters, 1), 1),
            pa.ListArray.from_arrays(
                np.searchsorted(span_text_indices, np.arange(len(texts) + 1)), spans
            ),
        ],
        ["lang", "score", "spans"],
    )
