"""A grid of terms and documents as a compressed quadtree that stores maxima.

Each level halves the rows and the columns of the grid. A cell is stored only
when it holds entries: one bit for each quarter of every cell says whether it
does, cells follow each other level by level, and the number of set bits up to a
quarter is the number of the cell that it leads to. A cell's greatest entry is
stored as its distance from that of the cell around it.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

#: Ranges of columns that a search splits at once.
BEAM = 256


def _spread(x: np.ndarray) -> np.ndarray:
    """Move bit i of each number to bit 2i."""
    x = x.astype(np.uint64)
    for shift, mask in (
        (16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
        (2, 0x3333333333333333), (1, 0x5555555555555555),
    ):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


def build(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Height, quarter bits (packed) and distances of the grid's cells; at least one entry, none twice."""
    height = max(int(max(rows.max(), columns.max())).bit_length(), 1)
    place = (_spread(rows) << np.uint64(1)) | _spread(columns)
    order = np.argsort(place)
    place, most = place[order], values[order]
    bits, steps = [], []
    for _ in range(height):
        around = place >> np.uint64(2)
        begins = np.flatnonzero(np.concatenate(([True], around[1:] != around[:-1])))
        cell = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(place))))
        quarters = np.zeros(4 * len(begins), bool)
        quarters[4 * cell + (place & np.uint64(3)).astype(np.int64)] = True
        above = np.maximum.reduceat(most, begins)
        bits.append(quarters)
        steps.append(above[cell] - most)
        place, most = around[begins], above
    return height, np.packbits(np.concatenate(bits[::-1])), np.concatenate([most, *steps[::-1]])


@dataclass
class Treap:
    """A stored grid, ready for searches."""

    height: int
    leads_to: np.ndarray
    most: np.ndarray

    @classmethod
    def load(cls, height: int, packed: np.ndarray, steps: np.ndarray) -> Treap:
        bits = np.unpackbits(packed)
        most = np.append(steps, steps.dtype.type(0))
        inside = np.flatnonzero(bits) // 4
        begin, end, quarters = 0, 1, 0
        for _ in range(height):
            nodes = int(np.count_nonzero(bits[quarters : quarters + 4 * (end - begin)]))
            quarters += 4 * (end - begin)
            begin, end = end, end + nodes
            most[begin:end] = most[inside[begin - 1 : end - 1]] - most[begin:end]
        # Cell -1 stands for an empty one: no quarters, no entries.
        leads_to = np.full(4 * (end + 1), -1, np.int32)
        set_bits = np.flatnonzero(bits)
        leads_to[set_bits] = np.arange(1, len(set_bits) + 1, dtype=np.int32)
        return cls(height, leads_to, most)

    def best_columns(self, rows: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and weighted sums of those that can be among the ``k`` best, given ``least`` to reach.

        The paths of all rows descend together, over the same ranges of columns. The
        sum of the weighted maxima bounds a range, and the ranges with the highest
        bounds are split first, until no other can reach the k-th best sum.
        """
        found, sums = np.empty(0, np.int64), np.empty(0, np.int64)
        start = np.zeros((len(rows), 1), np.int64)
        waiting = [(-int(weights @ self.most[start[:, 0]]), 0, self.height, np.zeros(1, np.int64), start, None)]
        number = 0
        while waiting and -waiting[0][0] >= least:
            _, _, level, columns, cells, bounds = heapq.heappop(waiting)
            if level == 0:
                found, sums = np.append(found, columns), np.append(sums, bounds)
                if len(sums) >= k:
                    least = max(least, int(np.partition(sums, len(sums) - k)[len(sums) - k]))
                    reach = sums >= least
                    found, sums = found[reach], sums[reach]
                continue
            level -= 1
            quarter = 4 * cells + 2 * ((rows >> level) & 1)[:, None]
            cells = np.concatenate((self.leads_to[quarter], self.leads_to[quarter + 1]), axis=1)
            columns = np.concatenate((2 * columns, 2 * columns + 1))
            bounds = weights @ self.most[cells]
            reach = np.flatnonzero(bounds >= least)
            reach = reach[np.argsort(-bounds[reach], kind="stable")]
            for at in range(0, len(reach), BEAM):
                part = reach[at : at + BEAM]
                number += 1
                heapq.heappush(waiting, (-int(bounds[part[0]]), number, level, columns[part], cells[:, part], bounds[part]))
        return found, sums
