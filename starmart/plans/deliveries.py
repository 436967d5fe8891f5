"""Take in deliveries: check their record ids, hold back bad ones, publish the corrected fact.

The stored records are a table bucketed by record id: rows of one id lie in
one bucket, so a check shuffles the delivery and leaves the table where it is.
Record ids are doubles, which Spark normalises before it compares them and so
would not find in their buckets; the table has them as whole numbers besides.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import yyyymmdd_to_date
from starmart.operators.latest import arrival_version_rank, settle_repeats
from starmart.plans import model
from starmart.plans.current_records import by_record_id, read_current, upsert_current_records
from starmart.sources import catalog


BUCKET_KEY = "id_number"
#: Records in a bucket of a new table: about 200 MB while they are sorted.
BUCKET_ROWS = 500_000


def _with_key(arrivals: DataFrame) -> DataFrame:
    return arrivals.withColumn(BUCKET_KEY, F.col("cicid").cast("long"))


def add_records(arrivals: DataFrame, table: str, buckets: int | None = None) -> None:
    """Append records to a catalog table bucketed by ``cicid``, which the first call creates.

    Each bucket is sorted and written by one task, so a new table gets as many as
    keep that in memory: one for every ``BUCKET_ROWS`` of its first records. Name
    more when much larger deliveries will follow; later calls keep the number.
    """
    spark = arrivals.sparkSession
    if spark.catalog.tableExists(table):
        found = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Num Buckets'").first()
        buckets = int(found.data_type)
    elif buckets is None:
        buckets = -(-arrivals.count() // BUCKET_ROWS) or 1
    rows = _with_key(arrivals.select(*model.ARRIVAL_COLUMNS)).repartition(buckets, BUCKET_KEY)
    rows.write.mode("append").bucketBy(buckets, BUCKET_KEY).sortBy(BUCKET_KEY).saveAsTable(table)


def stored_records_of(delivery: DataFrame, table: str) -> DataFrame:
    """The stored records whose id, as a whole number, the delivery holds too."""
    ids = _with_key(delivery).select(BUCKET_KEY).distinct()
    return catalog.read_table(delivery.sparkSession, table).join(ids, BUCKET_KEY, "left_semi")


def check_delivery_keys(delivery: DataFrame, table: str) -> DataFrame:
    """Per delivered record id: its rows, its stored rows, and whether it is new.

    ``status`` is ``new`` without stored rows; ``repeat`` when every delivered row
    equals a stored one but for its delivery date, NULL equal to NULL; otherwise
    ``correction``. Rows with equal content are counted before they are compared,
    so an id delivered very often costs no more than one with as many versions.
    """
    content = F.struct(*[F.col(c) for c in model.ARRIVAL_COLUMNS if c not in ("cicid", "dtadfile")]).alias("content")
    one, none = F.lit(1).alias("delivered"), F.lit(0).alias("stored")
    versions = (
        delivery.select("cicid", content, one, none)
        .union(stored_records_of(delivery, table).select("cicid", content, F.lit(0), F.lit(1)))
        .groupBy("cicid", "content").agg(F.sum("delivered").alias("delivered"), F.sum("stored").alias("stored"))
    )
    found = versions.groupBy("cicid").agg(
        F.sum("delivered").alias("delivered_rows"), F.sum("stored").alias("stored_rows"),
        F.bool_or((F.col("delivered") > 0) & (F.col("stored") == 0)).alias("_changed"),
    ).where("delivered_rows > 0")
    status = F.when(F.col("stored_rows") == 0, "new").when(F.col("_changed"), "correction").otherwise("repeat")
    return found.select("cicid", "delivered_rows", "stored_rows", status.alias("status"))


# Catalog tables of published deliveries: the fact, the current records behind it, and held deliveries.
PUBLISHED, CURRENT, HELD = "fact_immigration", "current_arrivals", "held_arrivals"


def current_spans(versions: DataFrame, end: int) -> DataFrame:
    """The versions of arrival records that are current at some time, and from which delivery to which.

    ``since`` numbers the delivery that a version came with; ``until`` is added:
    the delivery that replaces it, or ``end``. Only records whose id repeats are shuffled.
    """
    names = [c for c in versions.columns if c != "since"]
    packed = F.struct(*arrival_version_rank(names), F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"))
    in_turn = Window.partitionBy("cicid").orderBy("since")

    def settle(rows: DataFrame) -> DataFrame:
        best = rows.groupBy("cicid", "since").agg(F.max(packed).alias("_best"))
        before = F.max("_best").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
        best = best.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_best") > F.col("_before")))
        until = F.coalesce(F.lead("since").over(in_turn), F.lit(end))
        return best.withColumn("until", until).select("_best._row.*", "since", "until")

    return settle_repeats(versions.withColumn("until", F.lit(end)), ["cicid"], settle)


def publish_deliveries(arrivals: DataFrame, turn: Column, turns: int, database: str) -> list[int]:
    """Merge deliveries into the current records and publish the fact that follows from each, in order.

    ``turn`` tells a record's delivery, from 1 to ``turns``. Every row is written once,
    with the deliveries between which it is current, so the work follows the records
    and not the number of deliveries. Only the blocks of record ids that they touch
    are rebuilt. Readers of the published fact see all of a delivery or nothing of it,
    and taking one in again changes nothing. Returns the fact's rows after each, which
    follow from one count of the rows in each partition.
    """
    spark, names = arrivals.sparkSession, arrivals.columns
    current, view = f"{database}.{CURRENT}", f"{database}.{PUBLISHED}"
    (key, block), = by_record_id().items()
    parts = [key, "since", "until"]
    merged = spark.catalog.tableExists(current)
    # Without earlier deliveries there is nothing that these touch.
    known = merged or spark.catalog.tableExists(view)
    blocks = [r[0] for r in arrivals.select(block.alias(key)).distinct().collect()] if known else []
    versions = arrivals.withColumn("since", turn)
    if merged:
        touched = reduce(or_, (F.col(key).eqNullSafe(F.lit(b)) for b in blocks), F.lit(False))
        versions = versions.unionByName(read_current(spark, current).where(touched).select(*names, F.lit(0).alias("since")))
    fact = current_spans(versions, turns + 1).where(model.accepted_condition()).select(
        *[value.alias(name) for name, value in model.fact_expressions().items()], block.alias(key), "since", "until")
    path = f"{catalog.database_folder(spark, database)}/{PUBLISHED}"
    new = catalog.store_partitions(fact.hint("rebalance", *parts), path, parts)
    upsert_current_records(arrivals, current)

    def folder(b: int | None) -> str:
        return f"{key}={catalog.NULL_VALUE if b is None else b}"

    replaced = {folder(b) for b in blocks}
    kept = {name: place for name, place in catalog.published_places(spark, view, len(parts)).items()
            if name.split("/")[0] not in replaced}
    counted = catalog.name_partitions(spark, view, path, fact.schema, parts, kept | new)
    rows = {f"{folder(b)}/since={since}/until={until}": n
            for b, since, until, n in catalog.read_table(spark, counted).groupBy(*parts).count().collect()}
    spark.sql(f"DROP TABLE {counted}")
    published = []
    for now in range(1, turns + 1):
        shown = {}
        for name, place in new.items():
            since, until = (int(p.split("=")[1]) for p in name.split("/")[1:])
            if since <= now < until:
                shown[name] = place
        catalog.publish_partitions(spark, view, path, fact.schema, parts, kept | shown)
        published.append(sum(rows.get(name, 0) for name in kept | shown))
    return published


def publish_delivery(delivery: DataFrame, database: str) -> None:
    """Merge one delivery into the current records and publish the fact that follows from them."""
    publish_deliveries(delivery, F.lit(1), 1, database)


def take_in_deliveries(arrivals: DataFrame, database: str, most_rejected: float = 1 / 8) -> DataFrame:
    """Take in the deliveries of all months among the records, in order, undated ones first.

    A delivery in which more than ``most_rejected`` of the records lack a
    destination state or a gender is kept apart in ``held_arrivals``, to be mended
    and delivered again. Returns a row per delivery: its month, records and
    rejected records, whether it was accepted, and the published fact's rows then.
    """
    spark: SparkSession = arrivals.sparkSession
    month = F.trunc(yyyymmdd_to_date("dtadfile"), "month")
    found = arrivals.groupBy(month.alias("month")).agg(
        F.count("*").alias("records"), F.count_if(~model.accepted_condition()).alias("rejected"))
    found = found.orderBy(F.col("month").asc_nulls_first()).collect()
    taken = [r["month"] for r in found if r["rejected"] <= most_rejected * r["records"]]
    turn = F.coalesce(*[F.when(month.eqNullSafe(F.lit(m)), i) for i, m in enumerate(taken, 1)], F.lit(0))
    if len(taken) < len(found):
        arrivals.where(turn == 0).write.mode("append").saveAsTable(f"{database}.{HELD}")
    published = publish_deliveries(arrivals.where(turn > 0), turn, len(taken), database) if taken else []
    report, rows = [], 0
    for r in found:
        accepted = r["month"] in taken
        rows = published.pop(0) if accepted else rows
        report.append((r["month"], r["records"], r["rejected"], accepted, rows))
    return spark.createDataFrame(
        report, "delivery_month date, records bigint, rejected bigint, accepted boolean, published_rows bigint")
