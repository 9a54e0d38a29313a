"""K-way merge of sorted runs using a loser tree."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = object()


def merge_sorted_runs[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge ascending ``runs`` into one sorted stream, using one comparison per item per tree level.

    Each internal node stores the index of the run that lost its comparison. Advancing the winning run
    repeats only the comparisons on the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    n_runs = len(iterators)
    if not n_runs:
        return

    def has_smaller_head(run: int, other: int) -> bool:
        return heads[run] is not _EXHAUSTED and (
            heads[other] is _EXHAUSTED or heads[run] < heads[other]
        )

    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if has_smaller_head(right, left) else (left, right)
        )
    winner = winners[1]
    while heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = n_runs + winner
        while node := node // 2:
            if has_smaller_head(losers[node], winner):
                losers[node], winner = winner, losers[node]
