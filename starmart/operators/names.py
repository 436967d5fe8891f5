"""Match names written by hand to the listed names they mean.

Two texts are within a few mistakes of each other only if leaving out as many
characters from each can make them equal. Joining on these shortened forms
finds all candidates without comparing every pair; their edit distance then
decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import strip_space


def _one_shorter(text: str) -> str:
    return f"transform(filter(sequence(0, length({text})), i -> i > 0), i -> concat(left({text}, i - 1), substr({text}, i + 1)))"


def shortened(column: str, mistakes: int) -> Column:
    """The text and all that is left of it without up to ``mistakes`` characters."""
    forms = f"array({column})"
    longest = forms
    for _ in range(mistakes):
        longest = f"array_distinct(flatten(transform({longest}, t -> {_one_shorter('t')})))"
        forms = f"concat({forms}, {longest})"
    return F.expr(f"array_distinct({forms})")


def match_names(written: DataFrame, column: str, listed: DataFrame, listed_column: str, mistakes: int = 2) -> DataFrame:
    """The listed name nearest to each distinct written one, within ``mistakes`` edits.

    An edit inserts, deletes or replaces one character; case and surrounding white
    space don't count. Returns the written name, ``rows`` that hold it,
    ``matched_name``, ``distance`` and ``candidates``, the number of different
    listed names at that distance. With several candidates there is no match, and
    beyond the allowed edits no distance either. NULL names are left out.
    """
    def plain(c: str) -> Column:
        return F.lower(strip_space(c))

    names = written.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows")).withColumn("_w", plain(column))
    known = listed.where(F.col(listed_column).isNotNull()).groupBy(plain(listed_column).alias("_l")).agg(F.min(listed_column).alias("_name"))
    longest = known.select(F.max(F.length("_l"))).scalar()
    forms = names.select("_w").distinct().where(F.length("_w") <= longest + mistakes)
    pairs = (
        forms.select("_w", F.explode(shortened("_w", mistakes)).alias("_form"))
        .join(known.select("_l", "_name", F.explode(shortened("_l", mistakes)).alias("_form")), "_form")
        .select("_w", "_l", "_name").distinct()
        .withColumn("distance", F.levenshtein("_w", "_l", mistakes)).where("distance >= 0")
    )
    nearest = (
        pairs.groupBy("_w", "distance").agg(F.count("*").cast("int").alias("candidates"), F.min("_name").alias("_name"))
        .groupBy(F.col("_w").alias("_of")).agg(F.min(F.struct("distance", "candidates", "_name")).alias("_best"))
    )
    return names.join(nearest, F.col("_w") == F.col("_of"), "left").select(
        column, "rows", F.when(F.col("_best.candidates") == 1, F.col("_best._name")).alias("matched_name"),
        F.col("_best.distance").alias("distance"), F.coalesce("_best.candidates", F.lit(0)).alias("candidates"),
    )
