"""Quality rules: reject texts that are too short or that repeat themselves.

Besides plain counts, each text gets a suffix array over its words. Adjacent
suffixes that share a long prefix mark the maximal repeated passages. The
rules limit the share of words those passages cover and the longest of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.text import Texts, mix, repeated, texts, windows

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, repeat_share double, longest_repeat long, kept boolean"
)
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True


def repeated_spans(hashes: np.ndarray, owner: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal repeats of at least ``min_words`` words inside each text.

    ``hashes`` are the word hashes of several texts in order and ``owner`` the
    text of each word. Returns word positions and, for each, the length of the
    longest passage that begins there and also occurs elsewhere in its text.

    Only words inside a recurring run of ``min_words`` words can belong to such
    a passage, so the suffix array is built over their suffixes by prefix
    doubling; every other word counts as a symbol of its own. The longest
    common prefixes of neighbours follow from a descent over the same ranks.
    """
    keys, begins = windows(hashes, owner, min_words)
    begins = begins[repeated(keys ^ mix(owner[begins].astype(np.uint64)))]
    if not len(begins):
        return begins, begins
    inside = np.zeros(len(hashes), bool)
    for k in range(min_words):
        inside[begins + k] = True
    at = np.flatnonzero(inside)

    def follow(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index into ``at`` of each position, and whether it is there."""
        i = np.minimum(np.searchsorted(at, positions), len(at) - 1)
        return i, at[i] == positions

    def dense(values: np.ndarray) -> np.ndarray:
        return np.unique(values, return_inverse=True)[1].astype(np.int64)

    rank, span = dense(hashes[at] ^ mix(owner[at].astype(np.uint64))), 1
    levels = [(span, rank)]
    while rank.max() + 1 < len(rank):
        i, known = follow(at + span)
        rank = dense(rank * (2 * len(at)) + np.where(known, rank[i] + len(at), np.arange(len(at))))
        span *= 2
        levels.append((span, rank))
    order = np.argsort(rank)
    left, right = at[order[:-1]], at[order[1:]]
    common = np.zeros(len(left), np.int64)
    for span, rank in reversed(levels):
        (i, a), (j, b) = follow(left + common), follow(right + common)
        common += span * (a & b & (rank[i] == rank[j]))
    length = np.zeros(len(at), np.int64)
    np.maximum.at(length, order[:-1], common)
    np.maximum.at(length, order[1:], common)
    long = length >= min_words
    return at[long], length[long]


def _measure(part: Texts, min_repeat: int) -> list[np.ndarray]:
    n = len(part)
    starts, ends, owner = part.words()
    prefix = part.prefix_hash()
    hashes = part.span_hash(prefix, starts, ends)
    n_words = np.bincount(owner, minlength=n)
    # Code points: bytes that do not continue a character.
    points = np.concatenate(([0], np.cumsum((part.data & 0xC0) != 0x80)))
    word_chars = np.bincount(owner, points[ends] - points[starts], n).astype(np.int64)

    cuts = np.flatnonzero(part.data == 10)
    line_start = np.union1d(part.offsets[:-1], cuts + 1)
    line_end = np.append(line_start[1:], len(part.data))
    ends_in_break = np.zeros(len(line_start), bool)
    real = line_end > line_start
    ends_in_break[real] = part.data[line_end[real] - 1] == 10
    first = np.searchsorted(starts, line_start)
    full = first < np.searchsorted(starts, line_end)
    line_start, line_end = line_start[full], (line_end - ends_in_break)[full]
    holder = part.owner(line_start)
    lines = part.span_hash(prefix, line_start, line_end) ^ mix(holder.astype(np.uint64))
    distinct = np.unique(lines, return_index=True)[1]
    n_dup_lines = np.bincount(holder, minlength=n) - np.bincount(holder[distinct], minlength=n)

    keys, at = windows(hashes, owner, 3)
    at = at[repeated(keys ^ mix(owner[at].astype(np.uint64)))]
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[at + k] = True
    n_repeat = np.bincount(owner[covered], minlength=n)

    at, length = repeated_spans(hashes, owner, min_repeat)
    edge = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + length, -1)
    in_repeat = np.bincount(owner[np.cumsum(edge[:-1]) > 0], minlength=n)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, owner[at], length)
    return [n_words, word_chars, part.sums(_SYMBOLS[part.data]), n_dup_lines, n_repeat, in_repeat, longest]


@dataclass(frozen=True)
class Rules:
    """Limits of the quality rules.

    A text fails the base rules with fewer than ``min_words`` words, or when
    over ``max_repeat_percent`` of its words lie in three-word windows that
    recur in it. Others are kept unless repeated passages of ``min_repeat``
    words or more cover over ``max_covered`` of the words, or the longest one
    over ``max_longest`` of them. A null or blank text has no words and is
    rejected.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_repeat: int = 8
    max_covered: float = 0.3
    max_longest: float = 0.2

    def judge(self, column: pa.Array) -> list[np.ndarray]:
        """The measures and the verdict for each text, in the order of ``SCHEMA``."""
        parts = [_measure(part, self.min_repeat) for part in texts(column)]
        if not parts:
            return [np.empty(0, kind) for kind in [*["i8"] * 5, "?", "f8", "i8", "?"]]
        words, chars, symbols, lines, again, covered, longest = map(np.concatenate, zip(*parts))
        failed = (words < self.min_words) | (100 * again > self.max_repeat_percent * words)
        share = covered / np.maximum(words, 1)
        kept = ~failed & (share <= self.max_covered) & (longest <= self.max_longest * words)
        return [words, chars, symbols, lines, again, failed, share, longest, kept]


def quality_rules(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Measure every document and say whether it is kept.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each row
    is judged alone, so repeated rows and repeated or null ids each keep a row
    of their own.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, rules.judge(batch.column(1)))],
                names=[field.split()[0] for field in SCHEMA.split(", ")],
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(measure, SCHEMA)


def keep_good_texts(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with all their columns."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(rules.judge(batch.column(at))[-1]))

    return docs.mapInArrow(keep, docs.schema)
