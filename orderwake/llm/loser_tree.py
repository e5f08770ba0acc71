"""K-way merge of sorted runs using a loser tree (tournament tree)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = object()


def merge_runs[Item](runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge ascending runs into one ascending stream. The merge is stable: ties go to the earlier run.

    Each item costs one comparison per level, as its successor is only compared with the losers on the path to the root.
    """
    if not runs:
        return
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    num_leaves = len(iterators)

    def precedes(run: int, other: int) -> bool:
        if heads[run] is _EXHAUSTED or heads[other] is _EXHAUSTED:
            return heads[run] is not _EXHAUSTED
        return (
            not heads[other] < heads[run] if run < other else heads[run] < heads[other]
        )

    losers = [0] * num_leaves
    winners = [0] * num_leaves + list(range(num_leaves))
    for node in range(num_leaves - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = (num_leaves + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
