"""Exact round trips: generated catalogs, stored tables, and upserts in any order."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from starmart.operators import codes
from starmart.operators.latest import current_arrival_records
from starmart.plans import current_records, model, reference_sql, warehouse
from starmart.plans.current_records import read_current, upsert, upsert_current_records
from starmart.sources import catalog
from starmart.sources.tables import read_table

_LABEL_CHARS = "ABCDEFGHIJ klmnop,;=-()/.'"


def _label(rng: random.Random) -> str:
    core = "".join(rng.choice(_LABEL_CHARS) for _ in range(rng.randint(1, 24))).strip(" \t") or "X"
    return core


def _render(lists: dict[str, dict[str, str]], rng: random.Random) -> str:
    """Catalog text in varied layouts for the given lists (labels made up here)."""
    parts = ["/* header; with 'quotes' = and ; inside */\n"]
    for name, entries in lists.items():
        numeric = all(c.isdigit() for c in entries)
        parts.append(f"/* {name.upper()} list */\nvalue {'' if numeric else '$'}{name}\n")
        for code, label in entries.items():
            q_code = code if numeric else "'" + code + "'"
            pad = rng.choice(["", " ", "  ", "\t"])
            quoted = "'" + pad + label.replace("'", "''") + pad + "'"
            sep = rng.choice([" = ", "=", "\t=\t", "  =  "])
            parts.append(f"{rng.choice(['   ', chr(9)])}{q_code}{sep}{quoted}\n")
        parts.append(rng.choice([";\n", " ;\n", "\n;\n"]))
    return "".join(parts)


def test_generated_catalogs_round_trip(spark):
    rng = random.Random(20240101)
    docs, expected = [], set()
    for doc_id in range(1, 6):
        lists = {}
        for li in range(rng.randint(1, 3)):
            numeric = rng.random() < 0.5
            n = rng.randint(1, 30)
            if numeric:
                keys = {str(rng.randint(1, 999)) for _ in range(n)}
            else:
                keys = {"".join(rng.choice("ABCXYZ019") for _ in range(3)) for _ in range(n)}
            lists[f"list{li}{'n' if numeric else 's'}"] = {k: _label(rng) for k in keys}
        docs.append((doc_id, f"d{doc_id}.sas", dt.date(2016, 1, doc_id), _render(lists, rng)))
        for name, entries in lists.items():
            for code, label in entries.items():
                expected.add((doc_id, name, code, label))
    catalogs = spark.createDataFrame(docs, "doc_id bigint, file_name string, issued date, text string")
    got = {tuple(r) for r in codes.extract_code_labels(catalogs).collect()}
    assert got == expected


def test_stored_warehouse_reads_back_equal_to_each_definition(spark, sf_small, workdir):
    warehouse.build_warehouse(spark, sf_small, workdir)
    con = duck(sf_small)
    for spec in model.WAREHOUSE:
        sql = reference_sql.REFERENCE_SQL[f"build_{spec.name}"]
        stored = warehouse.read_stored(spark, workdir, spec.name)
        assert_same_rows(stored.collect(), con.execute(sql).fetchall(), spec.name)


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(current_records, "ID_BLOCK", 1000)


def test_upserts_in_any_order_and_repeated(spark, sf_small, database, small_blocks):
    raw = read_table(spark, sf_small, "arrivals")
    expected = current_arrival_records(raw).collect()
    batches = _batches(raw)
    for order, label in (([0, 1, 2], "forward"), ([2, 1, 0, 2, 1], "reversed_with_repeats")):
        table = f"{database}.{label}"
        for i in order:
            upsert_current_records(batches[i], table)
        assert_same_rows(read_current(spark, table).select(*raw.columns).collect(), expected, label)


def _batches(raw, n=3):
    parts = raw.withColumn("_p", F.pmod(F.xxhash64("cicid", "dtadfile", "i94addr"), F.lit(n)))
    return [parts.where(F.col("_p") == i).drop("_p") for i in range(n)]


def test_upsert_stopped_before_it_takes_effect_loses_nothing(spark, sf_small, database, monkeypatch):
    raw = read_table(spark, sf_small, "arrivals")
    first, second, third = _batches(raw)
    table = f"{database}.current_arrivals"
    upsert_current_records(first, table)
    before = read_current(spark, table).collect()

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(catalog, "_spec", stop)
        with pytest.raises(KeyboardInterrupt):
            upsert_current_records(second, table)
    assert_same_rows(read_current(spark, table).collect(), before, "after the stop")

    for batch in (second, third):
        upsert_current_records(batch, table)
    expected = current_arrival_records(raw).collect()
    assert_same_rows(read_current(spark, table).select(*raw.columns).collect(), expected, "after the rerun")


def test_small_upsert_rewrites_only_its_partitions(spark, sf_small, database, small_blocks):
    raw = read_table(spark, sf_small, "arrivals")
    table = f"{database}.current_arrivals"
    upsert_current_records(raw, table)
    before = set(read_current(spark, table).inputFiles())
    late = raw.orderBy("cicid").limit(20).withColumn("dtadfile", F.lit("20300101"))
    upsert_current_records(late, table)
    blocks = late.select(F.floor(F.col("cicid") / 1000)).distinct().count()
    gone = before - set(read_current(spark, table).inputFiles())
    assert len({file.split("/")[-2] for file in gone}) == blocks < len({file.split("/")[-2] for file in before})
    expected = current_arrival_records(raw.unionByName(late)).collect()
    assert_same_rows(read_current(spark, table).select(*raw.columns).collect(), expected, "small upsert")


def test_greatest_count_wins_in_null_and_dated_partitions(spark, database):
    table = f"{database}.counts"
    for rows in ([(1, 5, 2), (2, None, 4)], [(1, 5, 1), (2, None, 7), (3, 6, 1)]):
        batch = spark.createDataFrame(rows, "k bigint, month int, n int")
        upsert(batch, table, ["k"], [F.col("n")], {"month": F.col("month")})
    assert sorted(map(tuple, read_current(spark, table).select("k", "month", "n").collect())) == [
        (1, 5, 2), (2, None, 7), (3, 6, 1)]


def test_upsert_reads_its_rows_twice(spark, sf_small, database):
    # Made-up repeats: some ids come again later, one comes many times, and two rows have none.
    raw = read_table(spark, sf_small, "arrivals").limit(300).localCheckpoint()
    again = raw.where("cicid % 7 = 0").withColumn("dtadfile", F.lit("20300101"))
    hot = raw.limit(1).crossJoin(spark.range(50)).withColumn("dtadfile", (20170100 + F.col("id") % 28).cast("string")).drop("id")
    nameless = raw.limit(2).withColumn("cicid", F.lit(None).cast("double"))
    rows, read = raw.unionByName(again).unionByName(hot).unionByName(nameless).localCheckpoint(), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Once for the ids and once to store the rows, however many ids repeat.
    table = f"{database}.current_arrivals"
    upsert_current_records(rows.mapInArrow(counted, rows.schema), table)
    assert read.value == 2 * rows.count()
    expected = current_arrival_records(rows).collect()
    assert_same_rows(read_current(spark, table).select(*raw.columns).collect(), expected, "first")
    # All stored again, so that no row has an id of its own; then nothing at all.
    for batch in (rows, rows.where("cicid < 0")):
        upsert_current_records(batch, table)
        assert_same_rows(read_current(spark, table).select(*raw.columns).collect(), expected, "again")
