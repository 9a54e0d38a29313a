"""Mix sources to target weights with hash-based sampling, using only DataFrame functions.

Each document has a deterministic sample hash (the ``draw`` column). A source sampled at 1.3 times its
size contributes every document once, plus a second copy of those whose hash is below a threshold. The
threshold comes from a histogram of document sizes by hash, refining only the bucket that contains it.
Hashes do not depend on the budget, so a smaller mix is a subset of every larger one. Documents are only
shuffled if there are too many sources to broadcast their quotas, and even then large sources are not.

Size is the number of words separated by ASCII whitespace; null text has size 0. A null source is treated
as a regular source. Rows with the same id and text have the same hash. If a threshold lands on that hash,
only those rows are rehashed by input position, so that only as many are sampled as the target requires.
Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    desc_nulls_first,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from millwatch.llm.frames import materialize
from millwatch.llm.lookup import lookup_join

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10

_QUOTA_COLUMNS = ["source", "budget", "source_size", "target", "epochs"]


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Return an expression that looks up each source's weight by name, falling back to ``default``."""
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())),
    )
    source_weight = coalesce(
        try_element_at(weight_map, col("source")), lit(float(default))
    )
    return when(isnull("source"), float(weights.get(None, default))).otherwise(
        source_weight
    )


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), rank % len(weights))


@dataclass(frozen=True)
class Mix:
    """Result of :func:`plan_mix`: ``sizes`` has one row per document, ``quotas`` one per source and budget."""

    sizes: DataFrame
    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def report(self, budget: float) -> DataFrame:
        """Return each document's ``size``, its source's size and target, and the words and ``copies`` sampled."""
        report_df = self._with_copies(self.sizes, budget).withColumn(
            "taken", col("size") * col("copies")
        )
        return report_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "copies"
        )

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """Build the mix from the planned ``docs``, emitting one row per sampled copy with all input columns."""
        hashed_df = docs.select(
            "source", *_size_and_sample_hash(self.seed), struct("*").alias("row")
        )
        repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
        return (
            self._with_copies(hashed_df, budget).select("row", repeats).select("row.*")
        )

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"the mix was planned for the budgets {self.budgets}, not for {budget}"
            )
        quotas = self.quotas.filter(col("budget") == budget)
        copies_df = _apply_quotas(df, quotas)
        unmet_quotas = quotas.filter("missing > 0").drop("threshold")
        if unmet_quotas.isEmpty():
            return copies_df
        is_tied = (col("missing") > 0) & (col("draw") == col("threshold"))
        rehashed_df = copies_df.filter(is_tied).withColumn(
            "draw", _sample_hash(self.seed, monotonically_increasing_id())
        )
        tied_df = materialize(rehashed_df.select(df.columns), "mix-ties")
        return copies_df.filter(~is_tied).unionByName(
            _apply_quotas(tied_df, _with_thresholds(unmet_quotas, tied_df))
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budgets: Sequence[float],
    max_epochs: float,
    seed: int = 0,
) -> Mix:
    """Plan nested mixes of ``docs`` (``doc_id``, ``text``, ``source``), one per budget.

    A budget is a multiple of the total corpus size. It is split across sources by ``weight``, an
    expression over ``source`` and ``source_size``. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed by weight to the other sources, up to their own caps.
    A source's sampled size differs from its target by at most half a document plus half a word.
    """
    budgets = tuple(sorted({float(budget) for budget in budgets}))
    if not budgets or budgets[0] < 0 or max_epochs < 0:
        raise ValueError(
            "a mix needs a budget, and neither budgets nor max_epochs can be negative"
        )
    sizes = materialize(
        docs.select("doc_id", "source", *_size_and_sample_hash(seed)), "mix-sizes"
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted_sources = sources.withColumn(
        "weight", greatest(weight.cast("double"), lit(0.0))
    )
    targets = materialize(
        _compute_source_targets(weighted_sources, budgets, max_epochs), "mix-targets"
    )
    return Mix(sizes, _with_thresholds(targets, sizes), budgets, seed)


def _size_and_sample_hash(seed: int) -> tuple[Column, Column]:
    size = zeroifnull(regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))).cast("long")
    return size.alias("size"), _sample_hash(seed, "doc_id", "text").alias("draw")


def _sample_hash(seed: int, *columns: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 64 - _SAMPLE_HASH_BITS)


def _apply_quotas(df: DataFrame, quotas: DataFrame) -> DataFrame:
    copies = col("epochs") + (col("draw") < col("threshold")).cast("long")
    return lookup_join(df, quotas, "source").withColumn("copies", copies)


def _compute_source_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Compute each source's target as full ``epochs`` plus a remainder of ``missing`` words.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. For each source, assuming
    that only the preceding sources are capped gives a lower bound on the rate of words per unit of weight,
    so the maximum over all sources is the actual rate.
    """
    cap = col("source_size") * float(max_epochs)
    budget_window = Window.partitionBy("budget")
    asc_window = budget_window.orderBy(
        try_divide(cap, "weight").asc_nulls_last(), asc_nulls_last("source")
    )
    desc_window = budget_window.orderBy(
        try_divide(cap, "weight").desc_nulls_first(), desc_nulls_first("source")
    )
    remaining_budget = col("budget") * F.sum("source_size").over(budget_window) - (
        F.sum(cap).over(asc_window) - cap
    )
    target_words = F.round("target").cast("long")
    divisor = greatest("source_size", lit(1))
    return (
        sources.withColumn("budget", explode(lit(list(budgets))))
        .withColumn(
            "rate", try_divide(remaining_budget, F.sum("weight").over(desc_window))
        )
        .withColumn(
            "target",
            least(cap, zeroifnull(F.max("rate").over(budget_window)) * col("weight")),
        )
        .withColumns(
            {
                "epochs": call_function("div", target_words, divisor),
                "missing": target_words % divisor,
            }
        )
        .select(*_QUOTA_COLUMNS, "missing")
    )


def _with_thresholds(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Find each quota's threshold by narrowing the hash range to the single value where its target is reached.

    If several rows share that hash, it becomes the threshold and ``missing`` holds the words still needed from them.
    """
    bounds = targets.filter("missing > 0").withColumns(
        {"low": lit(0), "high": lit(1 << _SAMPLE_HASH_BITS)}
    )
    running_total = F.sum("words").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    )
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        in_range_df = lookup_join(sizes, bounds, "source").filter(
            "draw BETWEEN low AND high"
        )
        histogram = in_range_df.groupBy(
            *_QUOTA_COLUMNS, "missing", shiftright("draw", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            (count("*") > 1).alias("is_shared"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        remainders_df = histogram.withColumn(
            "missing", col("missing") - (running_total - col("words"))
        )
        bounds = materialize(
            remainders_df.filter("missing >= 0 AND missing < words").drop("bucket"),
            "mix-bounds",
        )
        if bounds.filter("low < high").isEmpty():
            break
    round_up = (~col("is_shared") & (2 * col("missing") >= col("words"))).cast("long")
    remaining_words = when(col("is_shared"), col("missing")).otherwise(0)
    thresholds = bounds.select(
        *_QUOTA_COLUMNS,
        remaining_words.alias("missing"),
        (col("low") + round_up).alias("threshold"),
    )
    return thresholds.unionByName(
        targets.filter("missing = 0").withColumn("threshold", lit(0))
    )
