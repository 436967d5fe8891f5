"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a language's
reference text. The language that needs the fewest phrases describes the text
best. A suffix automaton of each reference yields the phrases in one pass over
the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import texts

#: Characters parsed as one unit; a phrase ends where a unit does.
UNIT = 2048
SCHEMA = "doc_id long, lang_pred string, score double"


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, whether it is a letter, and its lower case."""
    points = range(0x110000)
    letter = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
    lower = np.arange(len(points), dtype=np.uint32)
    for p in np.flatnonzero(letter):
        small = chr(p).lower()
        lower[p] = ord(small) if len(small) == 1 else p
    return letter, lower


def letters_only(text: str) -> np.ndarray:
    """Lower-case letters as code points, with one space between words."""
    letter, lower = _letters()
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    is_letter = letter[points]
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    return np.where(is_letter, lower[points], 32)[keep]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The suffix automaton of a sequence: for each state, the next state by symbol."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


class Reference:
    """One language's automaton in arrays, small also for thousands of different letters.

    Most states have a single move, which is kept by itself; only states where
    the text forks have a row with an entry for every letter. A move is twice
    its target, plus one where a phrase begins.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        own = np.unique(symbols)
        self.local = np.zeros(alphabet, np.int32)
        self.local[own] = np.arange(1, len(own) + 1)
        moves = suffix_automaton(self.local[symbols].tolist())
        # Row 0: the phrase ends, and the letter begins the next one at the root.
        fresh = np.ones(len(own) + 1, np.int32)
        fresh[list(moves[0])] = 2 * np.array(list(moves[0].values()), np.int32) + 1
        forks = [state for state, found in enumerate(moves) if state and len(found) > 1]
        table = np.tile(fresh, (len(forks) + 1, 1))
        self.row = np.zeros(len(moves), np.int32)
        for at, state in enumerate(forks, 1):
            self.row[state] = at * len(fresh)
            table[at, list(moves[state])] = 2 * np.array(list(moves[state].values()), np.int32)
        self.table = table.ravel()
        self.letter = np.full(len(moves), -1, np.int32)
        self.target = np.zeros(len(moves), np.int32)
        for state, found in enumerate(moves):
            if state and len(found) == 1:
                ((self.letter[state], to),) = found.items()
                self.target[state] = 2 * to

    def phrases(self, steps: np.ndarray, active: np.ndarray) -> np.ndarray:
        """Phrases in each column of ``steps``; step ``i`` concerns the first ``active[i]`` columns."""
        state = np.zeros(steps.shape[1], np.int32)
        found = np.zeros(steps.shape[1], np.int32)
        for symbols, n in zip(steps, active):
            at, letters = state[:n], self.local[symbols[:n]]
            move = np.where(self.letter[at] == letters, self.target[at], self.table[self.row[at] + letters])
            found[:n] += move & 1
            state[:n] = move >> 1
        return found


class CrossParser:
    """Counts the phrases of texts against one reference text per language."""

    def __init__(self, references: tuple[tuple[str, str], ...]):
        plain = [letters_only(text) for _, text in references]
        self.languages = [lang for lang, _ in references]
        alphabet = np.unique(np.concatenate([*plain, np.array([32], np.uint32)]))
        # Code 0 pads short units and 1 stands for letters in no reference.
        self.code = np.ones(0x110000, np.int32)
        self.code[alphabet] = np.arange(2, len(alphabet) + 2)
        # Bits to point into a reference: the same for all, or a tiny one would be cheap for any text.
        self.cost = np.log2(max(2, *map(len, plain)))
        self.references = [Reference(self.code[text], len(alphabet) + 2) for text in plain]

    def phrases(self, plain: list[np.ndarray]) -> np.ndarray:
        """Phrases per text and language; texts are parsed side by side in units."""
        sizes = np.array([len(p) for p in plain])
        units = -(-sizes // UNIT)
        owner = np.repeat(np.arange(len(plain)), units)
        padded = np.zeros(units.sum() * UNIT, np.int32)
        begin = np.concatenate(([0], np.cumsum(units)[:-1])) * UNIT
        for at, text in zip(begin, plain):
            padded[at : at + len(text)] = self.code[text]
        rows = padded.reshape(-1, UNIT)
        filled = np.count_nonzero(rows, axis=1)
        order = np.argsort(-filled, kind="stable")
        rows, filled, owner = rows[order], filled[order], owner[order]
        steps = np.ascontiguousarray(rows[:, : filled[0] if len(filled) else 0].T)
        active = np.searchsorted(-filled, -np.arange(1, len(steps) + 1), side="right")
        counts = np.zeros((len(plain), len(self.languages)))
        for k, reference in enumerate(self.references):
            np.add.at(counts[:, k], owner, reference.phrases(steps, active))
        return counts

    def predict(self, batch: list[str]) -> tuple[list[str], np.ndarray]:
        """Best language of each text and its share of the belief; ``und`` without letters."""
        plain = [letters_only(text) for text in batch]
        bits = self.phrases(plain) * self.cost
        best = bits.argmin(axis=1)
        odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
        known = np.array([len(p) > 0 for p in plain])
        score = np.where(known, 1 / odds.sum(axis=1), 0.0)
        return [self.languages[b] if k else "und" for b, k in zip(best, known)], score


@lru_cache(maxsize=1)
def _parser(references: tuple[tuple[str, str], ...]) -> CrossParser:
    """One parser per worker, kept between tasks."""
    return CrossParser(references)


def learn_references(labelled: DataFrame, letters: int = 20_000, documents: int = 200) -> tuple[tuple[str, str], ...]:
    """One reference text per language, made of whole texts from a bounded sample of documents.

    About ``documents`` labelled texts a language are drawn by a hash of their
    id and added until the reference holds ``letters`` characters. Texts up to
    a twentieth of that come first, in random order, then longer ones by size,
    so that no single text dominates while there are others. A language with
    nothing but longer texts gets its shortest. Null labels and texts without
    letters are left out.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}")).select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return ()
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, documents / n))))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("reference")), 11) / F.lit(float(1 << 53))
    size = F.length(F.regexp_replace("text", "\\P{L}+", " "))
    order = Window.partitionBy("lang").orderBy(F.greatest("size", F.lit(letters // 20)), "draw", "doc_id", "text")
    chosen = (
        labelled.where(draw < F.try_element_at(share, "lang")).select("doc_id", "lang", "text", draw.alias("draw"), size.alias("size"))
        .withColumn("place", F.row_number().over(order))
        .withColumn("total", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .where((F.col("place") == 1) | (F.col("total") <= letters))
    )
    texts_of: dict[str, list[str]] = {}
    for r in sorted(chosen.select("lang", "place", "text").collect()):
        texts_of.setdefault(r["lang"], []).append(r["text"])
    return tuple((lang, " ".join(found)) for lang, found in sorted(texts_of.items()))


def identify_languages(docs: DataFrame, references: tuple[tuple[str, str], ...]) -> DataFrame:
    """Predict the language of every whole text from its letters alone.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (0 to 1), a row for each
    row of ``docs``. Null texts, texts without letters and all texts where
    there is no reference give ``und`` with score 0. Ties go to the language
    that sorts first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(1), 1 << 21):
                rows = batch.slice(part.first, len(part))
                if references:
                    found, score = _parser(references).predict([t or "" for t in rows.column(1).to_pylist()])
                else:
                    found, score = ["und"] * len(part), np.zeros(len(part))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(found, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
                )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
