"""K-way merge of sorted, front-coded string runs, using longest common prefix (LCP) lengths to skip comparisons.

Implements the LCP loser tree from Bingmann, Eberle and Sanders, "Engineering parallel string sorting" (2017).
"""

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = (-1, b"")
_PLACEHOLDER = 1 << 29


def decode_front_coded(
    lcps: Iterable[int], end_offsets: Iterable[int], suffixes: bytes
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(lcp, string)`` for a run, rebuilding each string from the previous string's prefix and ``suffixes``."""
    string, start = b"", 0
    for lcp, end in zip(lcps, end_offsets):
        string = string[:lcp] + suffixes[start:end]
        start = end
        yield lcp, string


def merge_runs(
    runs: Sequence[Iterator[tuple[int, bytes]]],
) -> Iterator[tuple[int, int, bytes]]:
    """Merge the runs in sorted order, yielding ``(run index, LCP with the previous string, string)``.

    No string may be a proper prefix of another. Each node stores the losing run and the LCP of its head with the
    winner. Of two strings that both sort after the last output, the one with the longer LCP is smaller, so bytes are
    compared only on a tie, starting at the LCP offset.
    """
    num_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    runs = [*runs, *[iter(())] * (num_leaves - len(runs))]
    heads = [b""] * num_leaves
    # Initialise the tree with placeholders that win in turn, each being replaced by the first string of its run.
    losers = [
        ((2 * node + 1) * num_leaves >> node.bit_length()) - num_leaves
        for node in range(num_leaves)
    ]
    loser_lcps = [_PLACEHOLDER + num_leaves - run for run in losers]
    winner = 0
    while True:
        lcp, heads[winner] = next(runs[winner], _EXHAUSTED)
        node = num_leaves + winner
        while node := node >> 1:
            loser_lcp = loser_lcps[node]
            if loser_lcp > lcp:
                winner, losers[node], lcp, loser_lcps[node] = (
                    losers[node],
                    winner,
                    loser_lcp,
                    lcp,
                )
            elif loser_lcp == lcp >= 0:
                winner_head = heads[winner]
                loser_head = heads[losers[node]]
                offset = lcp
                end = len(winner_head)
                while offset < end and winner_head[offset] == loser_head[offset]:
                    offset += 1
                loser_lcps[node] = offset
                if offset < end and loser_head[offset] < winner_head[offset]:
                    winner, losers[node] = losers[node], winner
        if lcp < 0:
            return
        if lcp < _PLACEHOLDER:
            yield winner, lcp, heads[winner]
