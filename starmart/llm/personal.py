"""Personal data in texts: patterns, made consistent by a skip-chain random field.

Patterns find addresses, card and phone numbers in their full forms. The same
number often returns in the same document in another form, say without its
country prefix. Numbers are the nodes of a conditional random field: neighbours
are linked, and so are distant numbers that end in the same digits. Message
passing carries a pattern's evidence along these links.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: The label of a number that is nobody's data.
NONE = len(KINDS)
SCHEMA = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NUMBERS = re.compile(r"[0-9][0-9 ().\-]{6,}")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PART = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9])++")
_NO_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end of everything the patterns find, by kind and start."""
    out: list[Span] = []
    done = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            done = m.end()
            out.append((0, start, done))
    for m in _NUMBERS.finditer(text):
        start, end = m.span()
        for ip in _IP.finditer(text, start, end):
            if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in ip.groups()):
                out.append((1, *ip.span()))
        for card in _CARD.finditer(text, start, end):
            digits = card[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                out.append((2, *card.span()))
        if start and text[start - 1] == "+":
            number = m[0].rstrip(" ().-")
            if len(number) > 2 and 9 <= len(_NO_DIGIT.sub("", number)) <= 15:
                out.append((3, start - 1, start + len(number)))
    return sorted(out)


def number_nodes(text: str, found: list[Span], least_digits: int = 7) -> list[tuple[int, int, int, str]]:
    """Label, start, end and digits of all long numbers; ``NONE`` where no pattern matched."""
    nodes = [(k, a, b, _NO_DIGIT.sub("", text[a:b])) for k, a, b in found if k]
    taken = sorted((a, b) for _, a, b in found)
    at = 0
    for m in _NUMBERS.finditer(text):
        for part in _PART.finditer(text, *m.span()):
            while at < len(taken) and taken[at][1] <= part.start():
                at += 1
            digits = _NO_DIGIT.sub("", part[0])
            if len(digits) >= least_digits and not (at < len(taken) and taken[at][0] < part.end()):
                nodes.append((NONE, *part.span(), digits))
    return sorted(nodes, key=lambda n: n[1:])


def links(nodes: list[tuple[int, int, int, str]], tail: int = 7) -> list[tuple[int, int, bool]]:
    """Neighbours, and each number with the next one that ends in the same digits."""
    out, last = [(i, i + 1, False) for i in range(len(nodes) - 1)], {}
    for i, node in enumerate(nodes):
        key = node[3][-tail:]
        if key in last:
            out.append((last[key], i, True))
        last[key] = i
    return out


class SkipChainField:
    """Potentials of the field, fitted piece by piece from counts of labelled numbers.

    ``missed`` is the share of personal numbers whose form no pattern knows.
    """

    def __init__(self, counts: Counter, missed: float = 0.02):
        size = NONE + 1
        by_length = np.full((20, size), 0.1)
        near, far = np.full((size, size), 1.0), np.array([0.5, 200.0])
        for (piece, a, b), n in counts.items():
            if piece == "length":
                by_length[a, b] += n
            elif piece == "near":
                near[a, b] += n
            else:
                far[a] += n
        kinds = by_length[:, :NONE] / by_length[:, :NONE].sum(axis=1, keepdims=True)
        self.unknown = np.concatenate((missed * kinds, np.full((20, 1), 1 - missed)), axis=1)
        joint = near / near.sum()
        self.near = np.clip(joint / np.outer(joint.sum(axis=1), joint.sum(axis=0)), 0.5, 2)
        agree = far[1] / far.sum()
        self.far = np.full((size, size), (1 - agree) / NONE)
        np.fill_diagonal(self.far, agree)

    def labels(self, nodes: list[tuple[int, int, int, str]], rounds: int = 30) -> list[int]:
        """Most likely label of each number after loopy message passing."""
        own = np.array([np.eye(NONE + 1)[k] if k < NONE else self.unknown[min(len(d), 19)] for k, _, _, d in nodes])
        edges = links(nodes)
        a = np.array([i for i, _, _ in edges] + [j for _, j, _ in edges])
        b = np.array([j for _, j, _ in edges] + [i for i, _, _ in edges])
        tables = [self.far if skip else self.near for _, _, skip in edges]
        table = np.array(tables + [t.T for t in tables])
        back = (np.arange(len(a)) + len(edges)) % len(a)
        message = np.full((len(a), NONE + 1), 1 / (NONE + 1))
        for _ in range(rounds):
            belief = np.log(own + 1e-12)
            np.add.at(belief, b, np.log(message))
            sent = belief[a] - np.log(message[back])
            sent = np.exp(sent - sent.max(axis=1, keepdims=True))
            new = np.einsum("ek,ekl->el", sent, table) + 1e-12
            new /= new.sum(axis=1, keepdims=True)
            change = np.abs(new - message).max()
            message = 0.5 * (new + message)
            if change < 1e-4:
                break
        belief = np.log(own + 1e-12)
        np.add.at(belief, b, np.log(message))
        return belief.argmax(axis=1).tolist()


def fit_field(docs: DataFrame, documents: int = 20_000) -> SkipChainField:
    """Count labels, neighbours and repeats in a sample of about ``documents`` texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                nodes = number_nodes(text, pattern_spans(text))
                counts.update(("length", min(len(d), 19), k) for k, _, _, d in nodes)
                for i, j, skip in links(nodes):
                    k, other = nodes[i][0], nodes[j][0]
                    if not skip:
                        counts["near", k, other] += 1
                    elif NONE not in (k, other):
                        counts["far", int(k == other), 0] += 1
        rows = [(*key, n) for key, n in counts.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.string(), *[pa.int64()] * 3])], ["piece", "a", "b", "n"]
        )

    share = documents / max(docs.count(), 1)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("field")), 11) / F.lit(float(1 << 53))
    tallies = (
        docs.where("text is not null").where(draw < share).select("text")
        .mapInArrow(run, "piece string, a long, b long, n long").groupBy("piece", "a", "b").agg(F.sum("n").alias("n"))
    )
    return SkipChainField(Counter({(r["piece"], r["a"], r["b"]): r["n"] for r in tallies.collect()}))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def find_personal_data(docs: DataFrame, field: SkipChainField | None = None) -> DataFrame:
    """Personal data in every whole text.

    Returns per row of ``docs`` the ``doc_id``, how many of each kind the
    patterns find, a digest of those spans, and ``spans``: all of them, those
    the field adds included, as ``kind:start:end`` by kind and start, in code
    points with the end exclusive. A null text counts as empty.
    """
    field = field or fit_field(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, joined = [], [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                found = pattern_spans(text)
                kinds = Counter(k for k, _, _ in found)
                base = _joined(found)
                nodes = number_nodes(text, found)
                # Without a known number there is nothing that links could carry.
                if len(nodes) > 1 and any(n[0] == NONE for n in nodes) and any(n[0] != NONE for n in nodes):
                    more = [(k, a, b) for k, (old, a, b, _) in zip(field.labels(nodes), nodes) if old == NONE != k]
                    found = sorted(found + more)
                counts.append([kinds[k] for k in range(NONE)])
                digests.append(hashlib.sha256(base.encode()).hexdigest())
                joined.append(_joined(found))
            by_kind = np.array(counts, np.int64).reshape(-1, NONE).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, by_kind), pa.array(digests, pa.string()), pa.array(joined, pa.string())],
                names=[c.split()[0] for c in SCHEMA.split(", ")],
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)
