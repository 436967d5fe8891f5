"""Mix a corpus to target weights by raking, then sample it.

Iterative proportional fitting scales the token weights of each source, each
language and each topic in turn until all three distributions meet their
targets. A document's weight is the product of its three factors. The sample
holds it as often as the weight and the token budget ask: rare kinds repeat,
frequent ones are thinned out.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.storage import new_run_folder, write_parquet
from starmart.sources.tables import read_parquet

#: Stands for all values without a given target; they divide its share by their tempered shares.
REST = "(rest)"
#: A margin with no more values than this is sent to every task instead of being shuffled.
FEW_VALUES = 100_000


def word_count(text: str = "text") -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")


def form_of_text(words: Column, text: str = "text") -> Column:
    """The kind of text by its shape: note, table, article or long read."""
    bars = F.length(text) - F.length(F.replace(F.col(text), F.lit("|"), F.lit("")))
    return (
        F.when(bars * 5 > words, "table").when(words < 100, "note").when(words < 1000, "article").otherwise("long read")
    )


def _stored(cells: DataFrame) -> DataFrame:
    """The table read back from the shared checkpoint folder, so that its plan is short and its size known."""
    folder = new_run_folder(cells.sparkSession, "mixture-cells")
    write_parquet(cells, folder)
    return read_parquet(cells.sparkSession, folder)


def _total(x: Column) -> Column:
    """An exact sum, so that it does not depend on the order of the rows."""
    return F.sum(x.cast("decimal(38,28)")).cast("double")


def rake(cells: DataFrame, margins: list[str], few: set[str], rounds: int = 500, tolerance: float = 1e-8) -> DataFrame:
    """Add the ``weight`` per cell that brings every margin to its targets.

    ``cells`` has a column for each margin, one named ``<margin>_target`` with
    the value's target, and ``share``, which sums to one. Margins in ``few``
    have few values. Where empty cells rule out an exact answer, the rounds end
    once they gain nothing.
    """
    cells, before = cells.withColumn("weight", F.lit(1.0)), float("inf")
    for _ in range(rounds):
        cells = cells.withColumn("off", F.lit(0.0))
        for k in margins:
            sums = cells.groupBy(k).agg(_total(F.col("share") * F.col("weight")).alias("now"))
            target = F.col(f"{k}_target")
            cells = (
                cells.join(F.broadcast(sums) if k in few else sums, k)
                .withColumn("off", F.greatest("off", F.abs(F.col("now") - target)))
                .withColumn("weight", F.when(F.col("now") > 0, F.col("weight") * target / F.col("now")).otherwise(F.col("weight")))
                .drop("now")
            )
        cells = _stored(cells)
        off = cells.agg(F.max("off")).first()[0] or 0.0
        if off < tolerance or off > 0.999 * before:
            break
        before = off
    return cells.drop("off")


def _lift(largest: list[float], total: float, most: float) -> float:
    """The factor by which values that sum to ``total`` sum to one when each is held to ``most``."""
    factor = 1 / total
    for n, value in enumerate(largest, 1):
        if factor * value <= most * (1 + 1e-12):
            break
        total -= value
        factor = max(1 - most * n, 0.0) / total if total > 1e-12 else float("inf")
    return factor


def margin_targets(cells: DataFrame, k: str, given: dict[str, float] | None, power: float, most: float) -> tuple[DataFrame, int]:
    """The target of each value of a margin, as ``<margin>_target``, and how many values there are.

    Without ``given`` targets, small shares are lifted and every share is held
    to ``most`` if that can be met.
    """
    share, lifted = F.col("share"), F.col("lifted")
    values = cells.groupBy(k).agg(_total(F.col("share")).alias("share"))
    values = values.withColumn("lifted", F.when(share > 0, F.pow(share, F.lit(power))).otherwise(0.0))
    given = {REST: 0.0} | (given or {REST: 1.0})
    table = F.create_map(*(F.lit(x) for v, t in given.items() for x in (v, float(t))))
    own = F.when(F.col(k) != REST, F.try_element_at(table, F.col(k)))
    n, held, listed, rest = values.agg(
        F.count("*"), F.count_if(share > 0), _total(F.when(share > 0, own)), _total(F.when(own.isNull(), lifted))
    ).first()
    full = (listed or 0.0) + (given[REST] if rest else 0.0)
    if not full:
        goal = F.lit(0.0)
    elif given == {REST: 1.0}:
        most = max(most, 1 / held)
        largest = [r["lifted"] for r in values.orderBy(F.desc("lifted")).limit(int(1 / most) + 1).collect()]
        goal = F.least(F.lit(most), lifted * _lift(largest, rest, most))
    else:
        goal = F.coalesce(own, lifted * (given[REST] / rest if rest else 0.0)) / full
    return values.select(k, F.when(share > 0, goal).otherwise(0.0).alias(f"{k}_target")), n


def mix(
    docs: DataFrame,
    topic: Column | None = None,
    targets: dict[str, dict[str, float]] | None = None,
    power: float = 0.85,
    most: float = 0.5,
    budget: float | None = None,
    seed: int = 17,
) -> DataFrame:
    """Add each document's token count, calibrated weight and sampling decision.

    Adds ``mix_topic``, ``mix_tokens``, ``mix_weight``, ``mix_probability``,
    ``mix_copies`` and ``mix_sampled`` to ``docs``, which needs doc_id, text,
    lang and source.
    ``targets`` may give shares per value for ``source``, ``lang`` or
    ``topic``, ``REST`` included; else a share is its present one to the
    ``power``, at most ``most``. Every value has its own target, however rare,
    and null counts as a value. The default topic is the text's form.

    The sample has about ``budget`` tokens, by default as many as ``docs``. A
    document belongs into it ``mix_copies`` times: its weight, scaled to the
    budget and rounded up or down by a draw. ``mix_probability`` is the chance
    of at least one copy. The draw is a hash of id and text, so it does not
    depend on partitioning and identical rows share it.
    """
    words = F.col("mix_tokens")
    marked = docs.withColumn("mix_tokens", word_count()).withColumn(
        "mix_topic", form_of_text(words) if topic is None else topic
    )
    margins = {"source": "source", "lang": "lang", "topic": "mix_topic"}
    values = {k: F.coalesce(F.col(c).cast("string"), F.lit("(none)")) for k, c in margins.items()}
    cells = _stored(marked.groupBy(*(v.alias(k) for k, v in values.items())).agg(F.sum("mix_tokens").alias("tokens")))
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    cells = cells.withColumn("share", F.col("tokens") / F.lit(float(max(total, 1))))
    few, aimed = set(), cells
    for k in margins:
        goals, n = margin_targets(cells, k, (targets or {}).get(k), power, most)
        if n <= FEW_VALUES:
            few.add(k)
            goals = F.broadcast(goals)
        aimed = aimed.join(goals, k)
    fitted = rake(_stored(aimed), list(margins), few)
    fitted = fitted.select(*(F.col(k).alias(f"mix cell {k}") for k in margins), F.col("weight").alias("mix_weight"))
    # The weights' mean over all tokens is one, so the budget alone sets the scale.
    scale = 1.0 if budget is None else budget / max(total, 1)

    same = reduce(and_, (v == F.col(f"mix cell {k}") for k, v in values.items()))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    expected = F.col("mix_weight") * scale
    return (
        marked.join(fitted, same)
        .drop(*(f"mix cell {k}" for k in margins))
        .withColumn("mix_probability", F.least(expected, F.lit(1.0)))
        .withColumn("mix_copies", F.floor(expected) + (draw < expected - F.floor(expected)).cast("long"))
        .withColumn("mix_sampled", F.col("mix_copies") > 0)
    )


def repeat_sampled(mixed: DataFrame) -> DataFrame:
    """The sample itself: each row of ``mix`` as often as ``mix_copies`` says."""
    copies = F.array_repeat(F.lit(True), F.col("mix_copies").cast("int"))
    return mixed.where("mix_sampled").withColumn("mix_sampled", F.explode(copies))
