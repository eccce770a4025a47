"""K-way merge using a loser tree (Knuth, "The Art of Computer Programming", volume 3, section 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with one comparison per tree level for each item. Ties go to the earlier run."""
    iterators = [iter(run) for run in runs]
    run_count = len(runs)

    def read_next_entry(run_index: int) -> tuple[bool, tuple, int]:
        item = next(iterators[run_index], None)
        return item is None, item or (), run_index

    # Node n has children 2n and 2n + 1, and the leaf for run r is at index run_count + r.
    winners = [None] * run_count + [
        read_next_entry(run_index) for run_index in range(run_count)
    ]
    losers = [None] * run_count
    for node in range(run_count - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    exhausted, item, run_index = winners[1] if run_count else (True, (), 0)
    while not exhausted:
        yield item
        winner = read_next_entry(run_index)
        node = run_count + run_index
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
        exhausted, item, run_index = winner
