"""Near-duplicate documents by exact Jaccard similarity of word shingles.

A grouped prefix join. Shingles are ordered from rare to frequent. Two similar
sets then share a shingle within their first few, the prefix, so documents with
nothing but unique shingles there have no partner and leave at once. Documents
with the same prefix and size form one group, groups that share a prefix shingle
and have compatible sizes become candidates, and their members are expanded and
verified exactly, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.groups import runs
from starmart.llm.text import SLICE_BYTES, Texts, mix, texts, windows
from starmart.sources.storage import checkpoint_df

#: Shingles and documents in one block of a comparison; they bound a task's memory.
BLOCK_SHINGLES = 400_000
BLOCK_DOCUMENTS = 1_000
#: Blocks on each side that a task compares. A set of a large family is sent once for so many blocks.
TASK_BLOCKS = 16
#: Bits of the filter that picks documents for the second reading, whatever their number. A few
#: documents too many may pass; they cost time only.
SLOTS, SLOTS_A_ROW = 1 << 24, 1 << 15
#: A shingle in at least so many documents of a block is compared by matrix product.
DENSE = 12


def shingle_sets(part: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, joined, and their offsets.

    A text of fewer than ``size`` words has one shingle: all its words.
    """
    starts, ends, owner = part.words()
    hashes = part.span_hash(part.prefix_hash(fold_case=True), starts, ends)
    keys, at = windows(hashes, owner, size)
    holder = owner[at]
    n_words = np.bincount(owner, minlength=len(part))
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    if len(short):
        first = np.searchsorted(owner, short)
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = k < n_words[short]
            at_k = np.minimum(first + k, len(hashes) - 1)
            whole = np.where(more, mix(whole + hashes[at_k] + np.uint64(k + 1)), whole)
        keys, holder = np.append(keys, whole), np.append(holder, short)
        order = np.argsort(holder, kind="stable")
        keys, holder = keys[order], holder[order]
    offsets = np.searchsorted(holder, np.arange(len(part) + 1))
    for lo, hi in zip(offsets[:-1], offsets[1:]):
        keys[lo:hi].sort()
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (holder[1:] != holder[:-1])
    return keys[fresh], np.concatenate(([0], np.cumsum(fresh)))[offsets]


def _list(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def _set_ids(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for each whole set; zero for an empty one."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(keys + np.uint64(1)))))
    return mix(np.diff(total[offsets])).view(np.int64)


def _texts_to_sets(size: int, build):
    """Run ``build`` on the sets of each slice of texts; it gets the batch rows too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(1), 4 * SLICE_BYTES):
                yield build(batch.slice(part.first, len(part)), *shingle_sets(part, size))

    return run


def _marks(rows: pa.RecordBatch, keys: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    columns = [rows.column(0), pa.array(np.diff(offsets)), pa.array(_set_ids(keys, offsets))]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "set_id"])


def _leading(limit: int):
    """The shingles with a hash up to ``limit``, one row each."""

    def build(rows: pa.RecordBatch, keys: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        low = keys <= np.uint64(limit)
        ids = np.repeat(_set_ids(keys, offsets), np.diff(offsets))
        return pa.RecordBatch.from_arrays([pa.array(keys[low].view(np.int64)), pa.array(ids[low])], ["shingle", "set_id"])

    return build


def _whole_sets(limit: int, percent: int):
    """Whole sets, and how many of their first shingles can be in the prefix."""

    def build(rows: pa.RecordBatch, keys: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        n = np.diff(offsets)
        low = np.diff(np.concatenate(([0], np.cumsum(keys <= np.uint64(limit))))[offsets])
        lead = np.maximum(low, n + (-n * percent) // 100 + 1)
        columns = [pa.array(_set_ids(keys, offsets)), pa.array(n), pa.array(lead), _list(keys, offsets)]
        return pa.RecordBatch.from_arrays(columns, ["set_id", "n", "lead", "shingles"]).filter(pa.array(n > 0))

    return build


def _only(marked: dict[int, bytes], build):
    """Drop the rows whose ``slot`` is not marked before their texts are read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros((SLOTS // SLOTS_A_ROW, SLOTS_A_ROW // 8), np.uint8)
        for row, content in marked.items():
            bits[row] = np.frombuffer(content, np.uint8)
        bits = bits.ravel()

        def chosen() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slot = batch.column(2).to_numpy(zero_copy_only=False)
                yield batch.filter(pa.array((bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1))

        yield from build(chosen())

    return run


def common_counts(holder: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
    """How many keys each two of ``n`` sets share; ``holder`` names the set of each key."""
    order = np.argsort(keys, kind="stable")
    holder, keys = holder[order], keys[order]
    begins = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    length = np.diff(np.append(begins, len(keys)))
    common = np.zeros((n, n), np.float32)
    for size in range(2, DENSE):
        at = begins[length == size]
        for i in range(size if len(at) else 0):
            for j in range(i):
                np.add.at(common, (holder[at + i], holder[at + j]), 1)
    common += common.T
    begins, length = begins[length >= DENSE], length[length >= DENSE]
    for lo in range(0, len(begins), 4096):
        b, k = begins[lo : lo + 4096], length[lo : lo + 4096]
        member = np.zeros((n, len(b)), np.float32)
        column = np.repeat(np.arange(len(b)), k)
        row = np.repeat(b - np.concatenate(([0], np.cumsum(k)[:-1])), k) + np.arange(k.sum())
        member[holder[row], column] = 1
        common += member @ member.T
    return common


def _pieces(size: np.ndarray, first: int, last: int, documents: int, shingles: int) -> list[tuple[int, int]]:
    """Cut the rows from ``first`` to ``last`` into blocks of so many documents and shingles at most."""
    cuts, held = [first], 0
    for at in range(first, last):
        if at > cuts[-1] and (at - cuts[-1] >= documents or held + size[at] > shingles):
            cuts.append(at)
            held = 0
        held += size[at]
    return list(zip(cuts, [*cuts[1:], last])) if last > first else []


def _links(percent: int, documents: int, shingles: int):
    """Compare the sets of two parts of a family, block by block; return links that join those that are similar."""

    def compare(block: pa.Table) -> pa.RecordBatch:
        ids = block.column("set_id").to_numpy()
        size = block.column("n").to_numpy()
        keys = pa.concat_arrays(c.flatten() for c in block.column("shingles").chunks).to_numpy()
        common = common_counts(np.repeat(np.arange(len(ids)), size), keys, len(ids)).astype(np.int64)
        linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
        left, a, b = np.ones(len(ids), bool), [], []
        while left.any():
            root = int(np.argmax(left))
            left[root] = False
            edge = np.array([root])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(axis=0) & left)
                left[edge] = False
                a += [ids[root]] * len(edge)
                b += ids[edge].tolist()
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, 3):
            part, size = rows.column("part").to_numpy(), rows.column("n").to_numpy()
            middle = int(np.searchsorted(part, part[0], side="right"))
            one = _pieces(size, 0, middle, documents, shingles)
            other = _pieces(size, middle, len(part), documents, shingles)
            if len(one) == 1 and not other:
                yield compare(rows)
            for (a, b), (c, d) in product(one, other) if other else combinations(one, 2):
                yield compare(pa.concat_tables([rows.slice(a, b - a), rows.slice(c, d - c)]))

    return run


def _part_pairs(placed: DataFrame) -> DataFrame:
    """The sets of each family with several members, dealt to pairs ``i``, ``j`` of the family's parts."""
    shingles, documents = BLOCK_SHINGLES * TASK_BLOCKS, BLOCK_DOCUMENTS * TASK_BLOCKS
    families = (
        placed.groupBy("family").agg(F.count("*").alias("members"), F.sum("n").alias("total")).where("members > 1")
        .select("family", F.greatest(F.ceil(F.col("total") / shingles), F.ceil(F.col("members") / documents)).alias("parts"))
    )
    part = F.pmod("set_id", "parts")
    return (
        placed.join(families, "family")
        .select("family", "set_id", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("family", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "set_id")
    )


def _similar_sets(sets: DataFrame, percent: int, limit: int) -> DataFrame:
    """Links ``a``, ``b`` that join all similar sets.

    Shingles are ordered by hash up to ``limit`` or beyond it, then by how many
    sets hold them, then by hash. Those beyond count as equally frequent.
    """
    first = sets.select("set_id", "n", F.explode(F.slice("shingles", 1, F.col("lead").cast("int"))).alias("shingle"))
    held = first.groupBy("shingle").agg(F.count("*").alias("held"))
    beyond = ~F.col("shingle").between(0, limit)
    order = Window.partitionBy("set_id").orderBy(
        beyond, F.when(beyond, 0).otherwise(F.col("held")), F.col("shingle").bitwiseXOR(F.lit(-(2**63)))
    )
    prefix = (
        first.join(held, "shingle").withColumn("place", F.row_number().over(order))
        .where(f"place <= n - ceil(n * {percent} / 100) + 1 and held > 1")
    )
    groups = (
        prefix.groupBy("set_id", "n")
        .agg(F.sort_array(F.collect_list("shingle")).alias("prefix"))
        .withColumn("group_id", F.xxhash64("n", "prefix"))
    )
    groups = checkpoint_df(groups)
    # Sizes within the threshold's ratio of each other share one of their two size classes.
    level = F.floor(F.log("n") / -F.log(F.lit(percent / 100 - 1e-9)))
    index = (
        groups.groupBy("group_id", "n").agg(F.first("prefix").alias("prefix"))
        .select("group_id", F.explode(F.array(level, level + 1)).alias("level"), "prefix")
        .select("group_id", "level", F.explode("prefix").alias("shingle"))
    )
    hubs = index.groupBy("shingle", "level").agg(F.min("group_id").alias("a"), F.max("group_id").alias("most"))
    pairs = index.join(hubs.where("a != most"), ["shingle", "level"]).select("a", F.col("group_id").alias("b"))
    candidates = connected_components(pairs)

    placed = groups.join(candidates, F.col("group_id") == F.col("node"), "left").select(
        "set_id", "n", F.coalesce("root", "group_id").alias("family")
    )
    return (
        _part_pairs(placed).join(sets, "set_id")
        .select("family", "i", "j", "part", "set_id", "n", "shingles")
        .repartition("family", "i", "j")
        .sortWithinPartitions("family", "i", "j", "part")
        .mapInArrow(_links(percent, BLOCK_DOCUMENTS, BLOCK_SHINGLES), "a long, b long")
    )


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are similar.

    Two documents are linked when their shared shingles are at least
    ``percent`` of all their shingles, ASCII letters compared without case.
    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    doc_id that links lead to. Every row of ``docs`` gives one row, also when
    ids repeat. A null or blank text has no shingles and is linked with
    nothing. Null ids are never a component's name unless it has no other.
    Columns besides ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    # Enough shingles below one hash value to fill a prefix with unique ones.
    limit = int(min(1.075 - percent / 100, 0.49) * 2**64)
    unique = (
        docs.mapInArrow(_texts_to_sets(size, _leading(limit)), "shingle long, set_id long")
        .groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("most"))
        .where("set_id = most").groupBy("set_id").agg(F.count("*").alias("unique"))
    )
    marked = checkpoint_df(docs.mapInArrow(_texts_to_sets(size, _marks), "doc_id long, n long, set_id long"))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    open_sets = (
        marked.where("n > 0").groupBy("set_id").agg(F.first("n").alias("n"), F.min("doc_id").alias("doc_id"))
        .join(unique, "set_id", "left").where(f"coalesce(unique, 0) < n - ceil(n * {percent} / 100) + 1")
        .select(slot.alias("slot"))
        .groupBy(F.expr(f"slot div {SLOTS_A_ROW}").alias("row"))
        .agg(F.bitmap_construct_agg(F.expr(f"slot % {SLOTS_A_ROW}")).alias("bits"))
    )
    chosen = {r["row"]: bytes(r["bits"]) for r in open_sets.collect()}
    read = _texts_to_sets(size, _whole_sets(limit, percent))
    whole = checkpoint_df(
        docs.withColumn("slot", slot)
        .mapInArrow(_only(chosen, read), "set_id long, n long, lead long, shingles array<long>")
        .dropDuplicates(["set_id"])
    )
    roots = connected_components(_similar_sets(whole, percent, limit))
    named = checkpoint_df(
        marked.join(roots, F.col("set_id") == F.col("node"), "left")
        .select("doc_id", "n", F.coalesce("root", "set_id").alias("root"))
    )
    least = (
        named.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("least"), F.count("*").alias("members"))
        .where("members > 1").select(F.col("root").alias("of"), "least")
    )
    return named.join(least, (F.col("n") > 0) & (F.col("root") == F.col("of")), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id")
    )
