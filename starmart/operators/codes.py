"""Code lists: extraction from label catalogs, classification, conformance.

Label catalogs are text documents of ``value NAME ... ;`` blocks holding
``code = 'label'`` lines, with ``/* */`` comments between them. One list is
given only inside a comment, as ``code = label`` lines. Extraction runs as
Spark SQL regular expressions over each document's text (one document per
row), so catalogs are parsed in parallel and no text passes through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import label_status, strip_space

# A quoted text: single quotes, '' standing for one quote inside.
_QUOTED = r"'(?:[^']|'')*+'"
# A quoted text, or a /* ... */ comment across lines. Whichever begins first
# wins, so a comment sign inside quotes is text and a quote in a comment is not.
_QUOTED_OR_COMMENT = r"(?s)(" + _QUOTED + r")|(/\*.*?\*/)"
# A value block: name, then quoted texts or other characters up to a ';'
# that is not inside quotes.
_BLOCK = r"(?i)\bvalue\s+(\$?[A-Za-z_][A-Za-z0-9_]*)((?:" + _QUOTED + r"|[^';])*+);"
# An entry inside a block: a numeric or quoted code, '=', a quoted label.
_ENTRY = r"([0-9]+|" + _QUOTED + r")\s*=\s*(" + _QUOTED + r")"
# A comment's first word (the list name) and its 'digits = text' lines.
_COMMENT_NAME = r"(?s)^/\*\s*(\$?[A-Za-z_][A-Za-z0-9_]*)"
_COMMENT_ENTRY = r"(?m)^[ \t]*([0-9]+)[ \t]*=[ \t]*(.*?)[ \t]*(?:\*/)?$"


def _trim_blanks(c):
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def extract_code_labels(catalogs: DataFrame) -> DataFrame:
    """Catalog documents ``(doc_id, text)`` to rows ``(doc_id, list_name, code, label)``."""
    docs = catalogs.select("doc_id", "text")

    # Value blocks, read after removing comments.
    plain = docs.select("doc_id", F.regexp_replace("text", _QUOTED_OR_COMMENT, "$1 ").alias("t"))
    blocks = plain.select(
        "doc_id",
        F.explode(F.arrays_zip(
            F.regexp_extract_all("t", F.lit(_BLOCK), 1).alias("name"),
            F.regexp_extract_all("t", F.lit(_BLOCK), 2).alias("body"),
        )).alias("b"),
    )
    entries = blocks.select(
        "doc_id",
        F.col("b.name").alias("name"),
        F.explode(F.arrays_zip(
            F.regexp_extract_all("b.body", F.lit(_ENTRY), 1).alias("code"),
            F.regexp_extract_all("b.body", F.lit(_ENTRY), 2).alias("label"),
        )).alias("e"),
    )
    from_blocks = entries.select(
        "doc_id", "name", F.col("e.code").alias("_raw_code"), F.col("e.label").alias("_raw_label")
    )

    # Lists given only inside a comment.
    comments = docs.select(
        "doc_id", F.explode(F.regexp_extract_all("text", F.lit(_QUOTED_OR_COMMENT), 2)).alias("c")
    )
    comment_entries = comments.select(
        "doc_id",
        F.regexp_extract("c", _COMMENT_NAME, 1).alias("name"),
        F.explode(F.arrays_zip(
            F.regexp_extract_all("c", F.lit(_COMMENT_ENTRY), 1).alias("code"),
            F.regexp_extract_all("c", F.lit(_COMMENT_ENTRY), 2).alias("label"),
        )).alias("e"),
    ).where(F.col("name") != "")
    from_comments = comment_entries.select(
        "doc_id", "name", F.col("e.code").alias("_raw_code"), F.col("e.label").alias("_raw_label")
    )

    raw = from_blocks.unionByName(from_comments)
    return raw.select(
        "doc_id",
        F.lower(F.regexp_replace("name", r"^\$", "")).alias("list_name"),
        strip_space(_unquote_col("_raw_code")).alias("code"),
        _trim_blanks(_unquote_col("_raw_label")).alias("label"),
    )


def _unquote_col(name: str):
    c = F.col(name)
    quoted = c.startswith("'") & c.endswith("'") & (F.length(c) >= 2)
    inner = F.when(quoted, F.expr(f"substring({name}, 2, length({name}) - 2)")).otherwise(c)
    return F.replace(inner, F.lit("''"), F.lit("'"))


def dated_entries(entries: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Extracted entries with the issue date of their document."""
    issued = catalogs.select("doc_id", "issued")
    return entries.join(issued, "doc_id", "inner")


def current_code_labels(entries: DataFrame, catalogs: DataFrame) -> DataFrame:
    """One current row per (list, code): label of the latest issue listing it.

    ``retired`` marks codes missing from the latest issue that holds the list.
    Ties between documents of one issue date go to the greater label.
    """
    dated = dated_entries(entries, catalogs)
    latest = dated.groupBy("list_name", "code").agg(
        F.max(F.struct("issued", "label")).alias("_v")
    )
    list_latest = dated.groupBy("list_name").agg(F.max("issued").alias("_list_issued"))
    out = latest.join(list_latest, "list_name", "inner")
    return out.select(
        "list_name", "code",
        F.col("_v.label").alias("label"),
        F.col("_v.issued").alias("issued"),
        (F.col("_v.issued") < F.col("_list_issued")).alias("retired"),
    )


def label_changes_between_issues(entries: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Codes added, removed or relabelled between consecutive issues of a list."""
    dated = dated_entries(entries, catalogs)
    # Issue dates of each list, each paired with the issue before it.
    issues = dated.select("list_name", "issued").distinct()
    w = Window.partitionBy("list_name").orderBy("issued")
    pairs = issues.withColumn("prev_issued", F.lag("issued").over(w)).where(F.col("prev_issued").isNotNull())
    # One label per (list, issue, code); if one issue lists a code twice the greater label wins.
    labels = dated.groupBy("list_name", "issued", "code").agg(F.max("label").alias("label"))
    new = pairs.join(labels, ["list_name", "issued"], "inner").select(
        "list_name", "issued", "prev_issued", "code", F.col("label").alias("new_label")
    )
    old = pairs.join(
        labels.withColumnRenamed("issued", "prev_issued"), ["list_name", "prev_issued"], "inner"
    ).select("list_name", "issued", "prev_issued", "code", F.col("label").alias("old_label"))
    both = new.join(old, ["list_name", "issued", "prev_issued", "code"], "full_outer")
    change = (
        F.when(F.col("old_label").isNull(), "added")
        .when(F.col("new_label").isNull(), "removed")
        .when(F.col("old_label") != F.col("new_label"), "relabelled")
    )
    return both.select("list_name", "code", "issued", change.alias("change"), "old_label", "new_label").where(
        F.col("change").isNotNull()
    )


# Label prefixes that mark unusable codes, per code list, in the order they
# are tested: (prefix, status).
COUNTRY_STATUS_RULES = [("INVALID", "invalid"), ("Collapsed", "collapsed"), ("No Country Code", "unassigned")]
PORT_STATUS_RULES = [("INVALID", "invalid"), ("Collapsed", "collapsed"), ("No PORT Code", "unassigned")]


def classify_codes(dim: DataFrame, label_col: str, rules: list[tuple[str, str]]) -> DataFrame:
    """Add ``status`` (valid, invalid, collapsed, unassigned) from each label's prefix."""
    return dim.withColumn("status", label_status(label_col, rules))


def conform_codes(fact: DataFrame, col: str, dim: DataFrame, dim_key: str, fallback: str) -> DataFrame:
    """Replace non-null codes absent from ``dim`` by ``fallback``; keep row order of columns."""
    keys = dim.select(F.col(dim_key).alias("_known")).distinct().withColumn("_hit", F.lit(True))
    joined = fact.join(keys, fact[col] == keys["_known"], "left")
    fixed = F.when(F.col(col).isNull() | F.col("_hit").isNotNull(), F.col(col)).otherwise(F.lit(fallback))
    return joined.select(*[fixed.alias(c) if c == col else F.col(c) for c in fact.columns])


def repair_codes(df: DataFrame, col: str, listed: DataFrame, listed_col: str, fallback: str | None = None) -> DataFrame:
    """Give mistyped codes their listed form.

    A code that is not listed, but equals exactly one listed code when case
    and surrounding white space are ignored, takes that code. Others become
    ``fallback``, or stay as they are without one. NULL stays NULL.
    """
    def plain(c):
        return F.lower(strip_space(c))

    known = listed.where(F.col(listed_col).isNotNull()).groupBy(plain(listed_col).alias("_plain")).agg(
        F.collect_set(listed_col).alias("_listed"))
    code = F.col(col)
    fixed = (
        F.when(code.isNull() | F.array_contains("_listed", code), code)
        .when(F.size("_listed") == 1, F.col("_listed")[0])
        .otherwise(F.lit(fallback) if fallback is not None else code)
    )
    joined = df.join(known, plain(col) == F.col("_plain"), "left")
    return joined.select(*[fixed.alias(c) if c == col else F.col(c) for c in df.columns])


def label_shared_by_codes(labels: DataFrame, table_name: str, code_col: str, label_col: str) -> DataFrame:
    """Labels held by two or more codes of one list, with the sorted codes."""
    agg = labels.groupBy(F.col(label_col).alias("label")).agg(
        F.count(F.lit(1)).alias("code_count"), F.array_sort(F.collect_list(code_col)).alias("codes")
    )
    return agg.where(F.col("code_count") >= 2).select(
        F.lit(table_name).alias("table_name"), "label", "code_count", "codes"
    )
