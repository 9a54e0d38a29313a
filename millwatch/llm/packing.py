"""Bin-pack tokenized documents into training sequences, splitting only those that exceed the capacity.

A sequence holds at most two pieces longer than a third of its capacity, so these are paired by greedy
matching. The smaller pieces are then placed using best-fit decreasing.

Pieces of equal length are interchangeable, so a single packing plan is computed for the whole corpus
from its length histogram, whose size depends only on the capacity. Each piece then looks up its
placement by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millwatch.llm.frames import materialize
from millwatch.llm.tokens import ID_TYPE, n_ids
from millwatch.runtime import n_work_shares, create_small_dataframe

SEQUENCE_CAPACITY = 2048


class Placement(NamedTuple):
    """Assignment of ``n_pieces`` of one length, starting at ``first_rank``, to consecutive sequences at ``first_offset``."""

    length: int
    first_rank: int
    n_pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def split_documents(
    tokenized_df: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Split each row's binary ``ids`` into pieces with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the rest are
    full length. Null or empty ids produce no pieces. Other columns are dropped.
    """
    n_tokens = n_ids("ids")
    piece = col("piece").cast("long")
    shortfall = pmod(-n_tokens, lit(capacity))
    start = greatest(piece * capacity - shortfall, lit(0))
    length = (piece + 1) * capacity - shortfall - start
    piece_indices = sequence(lit(0), ceil(n_tokens / capacity).cast("int") - 1)
    ids = col("ids").substr(
        (start * ID_TYPE.itemsize + 1).cast("int"),
        (length * ID_TYPE.itemsize).cast("int"),
    )
    exploded_df = tokenized_df.select(
        "doc_id", "ids", explode(when(n_tokens > 0, piece_indices)).alias("piece")
    )
    return exploded_df.select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Return ``pieces`` with the ``sequence_id`` (zero-based) and ``offset`` columns added or replaced.

    Rows are packed by ``length``, which must be between 1 and ``capacity``; duplicates are placed separately.
    Rows of equal length are ranked by content hash, so reruns are deterministic. Empty input produces
    empty output.
    """
    spark = pieces.sparkSession
    content_hash = xxhash64(
        *(
            pieces[i]
            for i, (_, dtype) in enumerate(pieces.dtypes)
            if "map<" not in dtype
        )
    )
    hashed_df = pieces.select(
        col("length").cast("long"),
        content_hash.alias("content"),
        struct("*").alias("row"),
    )
    hashed_df = materialize(
        hashed_df.withColumn("serial", monotonically_increasing_id()), "pieces"
    )
    histogram = dict(
        hashed_df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]:,} pieces have no length from 1 to {capacity}"
        )
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = create_small_dataframe(spark, plan_packing(histogram, capacity), schema)
    relative_rank = col("rank") - col("first_rank")
    packed_df = (
        _rank_within_length(hashed_df, histogram)
        .join(broadcast(plan), "length")
        .filter((relative_rank >= 0) & (relative_rank < col("n_pieces")))
    )
    row = (
        col("row")
        .withField(
            "sequence_id",
            col("first_sequence")
            + call_function("div", relative_rank, col("per_sequence")),
        )
        .withField(
            "offset",
            col("first_offset") + relative_rank % col("per_sequence") * col("length"),
        )
    )
    return packed_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements for ``histogram[length]`` pieces of each length.

    Each length adds only a few sequence groups, and filling a group at least halves its remaining capacity.
    This gives O(capacity * log capacity) placements regardless of the number of pieces.
    """
    packer = _Packer(histogram, capacity)
    lengths = sorted(length for length, count in histogram.items() if count)
    n_small = bisect_right(lengths, capacity // 3)
    packer.match(lengths[n_small:])
    for length in reversed(lengths[:n_small]):
        packer.fit(length)
    return packer.placements


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._unplaced = dict(histogram)
        self._by_room: list[_SequenceGroup] = []
        self._n_sequences = 0

    def match(self, lengths: list[int]) -> None:
        """Greedily pair the longest remaining piece with the longest that still fits. ``lengths`` must be ascending."""
        while lengths:
            longest = lengths[-1]
            n_available = len(lengths) - (self._unplaced[longest] == 1)
            n_fitting = bisect_right(lengths, self._capacity - longest, hi=n_available)
            piece_lengths = (
                [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
            )
            group = self._open(
                min(
                    self._unplaced[length] // piece_lengths.count(length)
                    for length in piece_lengths
                )
            )
            for length in piece_lengths:
                group = self._place(group, length, 1)
                if not self._unplaced[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self._by_room, group)

    def fit(self, length: int) -> None:
        """Place all pieces of this length using best fit. A sequence remains the best fit while another piece fits."""
        while n_remaining := self._unplaced[length]:
            best_fit_index = bisect_left(self._by_room, (length,))
            if best_fit_index < len(self._by_room):
                group = self._by_room.pop(best_fit_index)
            else:
                group = self._open(max(n_remaining // (self._capacity // length), 1))
            per_sequence = min(group.room // length, n_remaining)
            n_used = min(group.count, n_remaining // per_sequence)
            insort(
                self._by_room,
                self._place(group._replace(count=n_used), length, per_sequence),
            )
            if n_used < group.count:
                insort(
                    self._by_room,
                    _SequenceGroup(
                        group.room, group.first + n_used, group.count - n_used
                    ),
                )

    def _open(self, count: int) -> _SequenceGroup:
        self._n_sequences += count
        return _SequenceGroup(self._capacity, self._n_sequences - count, count)

    def _place(
        self, group: _SequenceGroup, length: int, per_sequence: int
    ) -> _SequenceGroup:
        n_pieces = group.count * per_sequence
        first_rank = self._histogram[length] - self._unplaced[length]
        offset = self._capacity - group.room
        self.placements.append(
            Placement(length, first_rank, n_pieces, per_sequence, group.first, offset)
        )
        self._unplaced[length] -= n_pieces
        return group._replace(room=group.room - length * per_sequence)


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length, splitting frequent lengths into slices ranked in parallel.

    A row with more duplicates than the target slice size is salted across dedicated slices. Duplicates are
    interchangeable, so their slice assignment does not matter. There is one slice per length plus at most
    three per work share, which bounds the broadcast sizes.
    """
    spark = df.sparkSession
    slice_size = sum(histogram.values()) // n_work_shares(spark) + 1
    slice_counts = [
        (length, count // slice_size + 1) for length, count in histogram.items()
    ]
    sliced_df = df.join(
        broadcast(
            create_small_dataframe(spark, slice_counts, "length long, n_slices long")
        ),
        "length",
    )
    hot_keys = (
        sliced_df.filter("n_slices > 1")
        .groupBy("content")
        .count()
        .filter(col("count") > slice_size)
    )
    salted_slice = array(
        "content", pmod(xxhash64("serial"), ceil(col("count") / slice_size))
    )
    sliced_df = sliced_df.join(broadcast(hot_keys), "content", "left").withColumn(
        "slice",
        when(isnull("count"), array(pmod("content", "n_slices"))).otherwise(
            salted_slice
        ),
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    slice_offsets = (
        sliced_df.groupBy("length", "slice")
        .count()
        .select("length", "slice", rank_offset.alias("n_before"))
    )
    rank_in_slice = (
        row_number().over(Window.partitionBy("length", "slice").orderBy("content")) - 1
    )
    return sliced_df.join(broadcast(slice_offsets), ["length", "slice"]).withColumn(
        "rank", col("n_before") + rank_in_slice
    )
