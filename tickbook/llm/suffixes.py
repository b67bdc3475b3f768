"""Order of the suffixes of a string of numbers."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Positions of all suffixes in order, compared over at least ``depth`` symbols (as far as needed without it).

    The compared length doubles with each pass. Suffixes that stay equal keep their text order.
    """
    count, span = len(symbols), 1
    kind = np.uint16 if count < 1 << 16 else np.int64  # short numbers are sorted digit by digit
    ranks = np.unique(symbols, return_inverse=True)[1].astype(kind) if count else np.zeros(0, kind)
    order, limit = np.argsort(ranks, kind="stable"), depth or count
    while span < limit:
        # The suffixes that start ``span`` before those in order are in order by what follows their first ``span``.
        ahead = np.concatenate([np.arange(count - min(span, count), count), order[order >= span] - span])
        order = ahead[np.argsort(ranks[ahead], kind="stable")]
        first, second = ranks[order], np.where(order + span < count, ranks[np.minimum(order + span, count - 1)], 0)
        fresh = (first[1:] != first[:-1]) | (second[1:] != second[:-1]) | (order[:-1] + span >= count)
        ranks = np.empty(count, kind)
        ranks[order] = np.concatenate([[0], np.cumsum(fresh)])
        span *= 2
        if fresh.all():
            break
    return order
