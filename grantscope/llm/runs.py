"""Sorted rows of a partition, handed to Python one key at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def key_runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of two or more rows that agree in ``keys``, from batches sorted by ``keys``.

    A group may span batches.  Lone rows, the bulk of a candidate search, are skipped without a
    Python step for each.
    """
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if rows.empty:
            continue
        new = np.zeros(len(rows), dtype=bool)
        for key in keys:
            values = rows[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        starts = np.append(0, np.flatnonzero(new))
        for i in np.flatnonzero(np.diff(starts) > 1):
            yield rows.iloc[starts[i] : starts[i + 1]]
        rest = rows.iloc[starts[-1] :]
    if rest is not None and len(rest) > 1:
        yield rest


class Unions:
    """Union-find over positions 0..n-1; the root of a set is its smallest member."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)

    def links(self) -> tuple[list[int], list[int]]:
        """Every joined position with the root of its set: as few links as keep sets together."""
        joined = [i for i, p in enumerate(self.parent) if p != i]
        return joined, [self.root(i) for i in joined]
