"""The highest scores of many groups at once."""

from __future__ import annotations

import numpy as np


def best(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores of each group, ties to the smaller id, group by group."""
    order = np.lexsort((ids, -scores, groups))
    ranked = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < top]


class Leaders:
    """The ``top`` best (score, id) so far of each group.

    ``worst`` holds what a row has to score to enter a group: its last leader's
    score, or ``lowest`` while the group has fewer than ``top``.
    """

    def __init__(self, groups: int, top: int, lowest: int):
        self.top, self.worst = top, np.full(groups, lowest, np.int64)
        self.groups = self.scores = self.ids = np.zeros(0, np.int64)

    def add(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Let new rows compete with the leaders of their groups."""
        joined = [np.concatenate(pair) for pair in ((self.groups, groups), (self.scores, scores), (self.ids, ids))]
        kept = best(*joined, self.top)
        self.groups, self.scores, self.ids = (column[kept] for column in joined)
        counts = np.bincount(self.groups, minlength=len(self.worst))
        full = np.flatnonzero(counts == self.top)
        self.worst[full] = self.scores[np.cumsum(counts)[full] - 1]
