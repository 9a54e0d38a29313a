"""Multi-label toxicity classification with a chain of linear classifiers.

Each classifier uses a text's word features and the predicted probabilities of the preceding categories.
Training uses out-of-fold probabilities, so each classifier weights them according to how well they
generalize to unseen text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, first, lit, size, xxhash64

from millwatch.llm.blocks import map_texts, find_run_offsets
from millwatch.llm.frames import broadcast_with_classes, materialize
from millwatch.llm.letters import HASH_MULTIPLIER, UnicodeTables
from millwatch.llm.linear import LinearModel, SparseFeatures, fit_logistic
from millwatch.runtime import hash_sample, create_small_dataframe
from millwatch.sources.folders import Folder

# Feature hashing keeps each model's weights at 4 MB regardless of corpus size.
_FEATURE_BITS = 20
_N_FEATURES = 1 << _FEATURE_BITS

# Prefix stemming lets the model recognize word forms not seen in training.
_STEM_LETTERS = 5

_LINK_SCHEMA = (
    "position int, category string, threshold double, "
    "word_weights array<float>, input_weights array<double>, bias double"
)


@dataclass(frozen=True, eq=False)
class ClassifierChain:
    """One model per category, each with the decision threshold that maximized out-of-fold F1."""

    categories: tuple[str, ...]
    links: tuple[LinearModel, ...]
    thresholds: dict[str, float]

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return predicted probabilities with shape ``(n_texts, n_categories)``."""
        predictions = np.empty((len(features.sizes), len(self.links)))
        for position, model in enumerate(self.links):
            predictions[:, position] = model.probabilities(
                features, predictions[:, :position]
            )
        return predictions

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the chain to a new Parquet table with one row per model."""
        rows = [
            (position, name, self.thresholds[name], *self.links[position])
            for position, name in enumerate(self.categories)
        ]
        create_small_dataframe(spark, rows, _LINK_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClassifierChain:
        table = (
            spark.read.parquet(Folder(spark, path).literal_path)
            .toArrow()
            .sort_by("position")
        )
        categories = tuple(table["category"].to_pylist())
        models = map(
            LinearModel, *(table[name].to_numpy() for name in LinearModel._fields)
        )
        return cls(
            categories,
            tuple(models),
            dict(zip(categories, table["threshold"].to_pylist())),
        )


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 20_000,
    max_words: int = 5_000_000,
    n_folds: int = 3,
    l2: float = 0.01,
) -> ClassifierChain:
    """Fit a chain that predicts the 0/1 or boolean ``categories`` columns of ``labels``, in order, from ``docs.text``.

    The tables are joined on ``doc_id``. Training uses a hash-based sample of at most ``max_rows`` labelled
    documents, reduced further if their distinct word, stem and punctuation features exceed ``max_words``.
    Hashed feature sets, rather than raw text, are collected to the driver for fitting.

    A null label excludes a row from that category only; a null id excludes it entirely. Duplicate labels
    resolve to their maximum, and identical texts are deduplicated. A category with no positive examples is
    never predicted, so empty input yields a chain that flags nothing. Other columns are ignored.
    """
    sample = _collect_training_sample(docs, labels, categories, max_rows, max_words)
    feature_lists = sample["words"].combine_chunks()
    is_used = np.bincount(feature_lists.values.to_numpy(), minlength=_N_FEATURES) > 0
    vocabulary = np.flatnonzero(is_used)
    features = SparseFeatures(
        (np.cumsum(is_used) - 1)[feature_lists.values.to_numpy()],
        feature_lists.offsets.to_numpy(),
    )
    targets = (
        sample["truth"]
        .combine_chunks()
        .values.to_numpy(zero_copy_only=False)
        .reshape(-1, len(categories))
    )
    # Assign folds by text hash so duplicates always fall in the same fold.
    folds = sample["draw"].to_numpy() % n_folds
    out_of_fold = np.zeros(targets.shape)

    def fit_model(position: int, train_mask: np.ndarray | bool) -> LinearModel:
        rows = np.flatnonzero(train_mask & ~np.isnan(targets[:, position]))
        return fit_logistic(
            features.take(rows),
            out_of_fold[rows, :position],
            targets[rows, position],
            len(vocabulary),
            l2,
        )

    for position in range(len(categories)):
        for fold in range(n_folds):
            rows = np.flatnonzero(folds == fold)
            model = fit_model(position, folds != fold)
            out_of_fold[rows, position] = model.probabilities(
                features.take(rows), out_of_fold[rows, :position]
            )
    models = [
        _expand_word_weights(fit_model(position, True), vocabulary)
        for position in range(len(categories))
    ]
    thresholds = dict(
        zip(categories, map(_find_best_threshold, out_of_fold.T, targets.T))
    )
    return ClassifierChain(tuple(categories), tuple(models), thresholds)


def predict_category_probabilities(
    spark: SparkSession, text: Column | str, chain: ClassifierChain
) -> Column:
    """Return a struct of per-category probabilities for the full text. Null text is treated as empty."""
    broadcast_state = broadcast_with_classes(spark, (chain, UnicodeTables()))

    def predict_batch(texts: pa.Array) -> pa.Array:
        chain, alphabet = broadcast_state.value
        return pa.StructArray.from_arrays(
            list(chain.probabilities(_extract_features(texts, alphabet)).T),
            chain.categories,
        )

    return map_texts(
        predict_batch,
        text,
        f"struct<{', '.join(f'`{name}`: double' for name in chain.categories)}>",
    )


def _collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    max_words: int,
) -> pa.Table:
    alphabet = broadcast_with_classes(docs.sparkSession, UnicodeTables())

    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        features, offsets = _extract_features(texts, alphabet.value)
        return pa.ListArray.from_arrays(offsets, features.astype(np.int32))

    targets = array(
        [F.max(col(name).cast("double") > 0).cast("double") for name in categories]
    )
    matched_labels = (
        labels.groupBy("doc_id")
        .agg(targets.alias("truth"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = broadcast(
        hash_sample(materialize(matched_labels, "labels"), "doc_id", max_rows)
    )
    rows = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    feature_lists = map_texts(extract_feature_lists, "text", "array<int>")
    rows = materialize(
        rows.select(
            xxhash64("text").alias("draw"), "truth", feature_lists.alias("words")
        ),
        "training-sample",
    )
    sizes = (
        rows.groupBy("draw")
        .agg(F.max(size("words")).alias("n"))
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    selected_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["n"].to_numpy(), dtype=np.int64) <= max_words
    ]
    within_limits = (
        col("draw") <= int(selected_hashes[-1]) if len(selected_hashes) else lit(False)
    )
    by_text = rows.filter(within_limits).groupBy("draw")
    return (
        by_text.agg(F.max("truth").alias("truth"), first("words").alias("words"))
        .toArrow()
        .sort_by("draw")
    )


def _find_best_threshold(probabilities: np.ndarray, truth: np.ndarray) -> float:
    labelled = np.flatnonzero(~np.isnan(truth))
    ranked = labelled[np.argsort(-probabilities[labelled], kind="stable")]
    cutoffs = find_run_offsets(probabilities[ranked])[1:-1]
    if not len(cutoffs) or not truth[ranked].any():
        return 0.5
    true_positives = np.cumsum(truth[ranked])
    n_flagged = cutoffs[
        np.argmax(true_positives[cutoffs - 1] / (cutoffs + true_positives[-1]))
    ]
    return float(probabilities[ranked[n_flagged - 1 : n_flagged + 1]].mean())


def _expand_word_weights(model: LinearModel, vocabulary: np.ndarray) -> LinearModel:
    weights = np.zeros(_N_FEATURES, np.float32)
    weights[vocabulary] = model.word_weights
    return model._replace(word_weights=weights)


def _extract_features(texts: pa.Array, alphabet: UnicodeTables) -> SparseFeatures:
    """Extract each text's distinct hashed features: words, stems and the punctuation following each word."""
    words = alphabet.words(texts)
    trigrams = words.trigram_hashes
    text_indices = words.text_numbers
    prefix_sums = np.cumsum(trigrams ^ (trigrams >> 15), dtype=np.uint32)
    start_sums = prefix_sums[words.starts - 1]
    long_words = np.flatnonzero(words.ends - words.starts > _STEM_LETTERS)
    punctuated_words = np.flatnonzero(words.codes[words.ends] > ord(" "))
    punct_offsets = words.ends[punctuated_words]
    feature_groups = [
        (text_indices, prefix_sums[words.ends] - start_sums),
        (
            text_indices[long_words],
            prefix_sums[words.starts[long_words] + _STEM_LETTERS - 2]
            - start_sums[long_words],
        ),
        (
            text_indices[punctuated_words],
            (words.codes[punct_offsets] << 16 ^ words.codes[punct_offsets + 1]).astype(
                np.uint32
            ),
        ),
    ]
    keys = [
        indices << _FEATURE_BITS | hashes * HASH_MULTIPLIER >> (32 - _FEATURE_BITS)
        for indices, hashes in feature_groups
    ]
    keys = np.sort(np.concatenate(keys))
    keys = keys[find_run_offsets(keys)[:-1]]
    return SparseFeatures(
        keys & (_N_FEATURES - 1),
        np.searchsorted(keys, np.arange(len(texts) + 1) << _FEATURE_BITS),
    )
