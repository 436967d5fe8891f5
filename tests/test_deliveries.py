"""Text deliveries, delivered keys, and labels as of a day, on small made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from test_sources import write_text
from starmart.operators.latest import current_arrival_records
from starmart.plans import current_records, deliveries, model, text_arrivals, warehouse
from starmart.plans.dated_labels import decode_as_of_arrival, labels_in_force
from starmart.sources import catalog, storage
from starmart.sources.tables import read_documents, read_records, read_table


def test_malformed_records_are_kept_with_their_text(spark, workdir):
    text = 'a;b;c\n1;2;3\n1;2\n1;"x;""\ny";3\n1;"p;q\nr";3;4\n;;\n1; z ;"5\n6"\n"a;b'
    write_text(workdir, "month=4/x.csv", text)
    rows = read_records(spark, workdir, ("a", "b", "c"), "month int").collect()
    assert [(r.a, r.b, r.c) for r in rows if r.malformed is None] == [
        ("1", "2", "3"), ("1", 'x;"\ny', "3"), (None, None, None), ("1", " z ", "5\n6")]
    assert [(r.malformed, r.n_fields) for r in rows if r.malformed][:2] == [("1;2", 2), ('1;"p;q\nr";3;4', 4)]
    assert len(rows) == 7 and {(r.month, r.file_name) for r in rows} == {(4, "x.csv")}


def test_only_files_with_line_breaks_are_read_whole(spark, workdir):
    write_text(workdir, "month=4/plain [1].csv", "a;b\n" + "".join(f"{i};x\n" for i in range(5000)))
    write_text(workdir, "month=5/broken.csv", 'a;b\n1;"x\ny"\n2;z\n')
    before = {c: spark.conf.get(f"spark.sql.files.{c}") for c in ("maxPartitionBytes", "openCostInBytes")}
    try:
        for c in before:
            spark.conf.set(f"spark.sql.files.{c}", "4096")
        rows = read_records(spark, workdir, ("a", "b"), "month int")
        assert rows.where("month = 4").select(F.spark_partition_id()).distinct().count() > 2
        assert {r.b for r in rows.where("month = 5").collect()} == {"x\ny", "z"} and rows.count() == 5002
    finally:
        for c, value in before.items():
            spark.conf.set(f"spark.sql.files.{c}", value)


def test_text_load_accounts_for_every_record(spark, workdir):
    header = ";".join(model.ARRIVAL_COLUMNS)
    record = dict.fromkeys(model.ARRIVAL_COLUMNS, "") | {"cicid": "7.0", "i94yr": "2016.0", "i94mon": "4.0", "i94addr": "NT", "gender": "F"}
    good, rejected = ";".join(record.values()), ";".join((record | {"gender": ""}).values())
    write_text(workdir, "in/year=2016/month=4/x.csv", "\n".join([header, good, rejected, good + ";x", "7.0;2016.0", good]))
    write_text(workdir, "in/year=2016/month=5/x.csv", header)
    report = text_arrivals.load_arrivals_from_text(spark, f"{workdir}/in", f"{workdir}/out").collect()
    assert [tuple(r) for r in report] == [(2016, 4, 5, 1, 1, 1, 2)]
    assert warehouse.read_stored(spark, f"{workdir}/out", "fact_immigration").count() == 2
    bad = spark.read.parquet(f"{workdir}/out/{text_arrivals.MALFORMED_TABLE}").collect()
    assert {(r.text, r.file_name) for r in bad} == {(good + ";x", "x.csv"), ("7.0;2016.0", "x.csv")}


def test_text_load_stores_its_months_without_sorting_rows(spark, workdir, monkeypatch):
    # Made-up records of three months; in the second, one has no last field and one no gender.
    record = dict.fromkeys(model.ARRIVAL_COLUMNS, "") | {"i94yr": "2016.0", "i94addr": "NT", "gender": "F"}
    for month in (1, 2, 3):
        lines = [";".join((record | {"cicid": f"{i}.0", "i94mon": f"{month}.0"}).values()) for i in range(5)]
        if month == 2:
            lines += [lines[0][:-1], ";".join((record | {"i94mon": "2.0", "gender": ""}).values())]
        write_text(workdir, f"in/year=2016/month={month}/x.csv", "\n".join([";".join(model.ARRIVAL_COLUMNS), *lines]))
    name, open_files = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(name)
    monkeypatch.setattr(storage, "write_parquet", lambda *a, write=storage.write_parquet, **k: (
        open_files.append(int(spark.conf.get(name))), write(*a, **k)))
    report = text_arrivals.load_arrivals_from_text(spark, f"{workdir}/in", f"{workdir}/out").collect()
    assert sorted(map(tuple, report)) == [(2016, 1, 5, 0, 0, 0, 5), (2016, 2, 7, 1, 0, 1, 5), (2016, 3, 5, 0, 0, 0, 5)]
    # Spark sorts the rows of a partitioned write unless it may hold several files open.
    assert open_files == [storage.OPEN_FILES] * 2 and spark.conf.get(name) == before


def test_checking_a_delivery_does_not_shuffle_the_stored_records(spark, sf_small, database):
    raw, table = read_table(spark, sf_small, "arrivals"), f"{database}.stored"
    late = F.coalesce(F.col("cicid") % 3 == 0, F.lit(False))
    deliveries.add_records(raw.where(~late), table, 8)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = deliveries.check_delivery_keys(raw.where(late), table)
        assert {r.status for r in checked.select("status").distinct().collect()} == {"new"}
        # The stored side, the join's first, goes from its scan to the join without an exchange.
        plan = deliveries.stored_records_of(raw.where(late), table)._jdf.queryExecution().executedPlan().toString()
        stored_side = [line for line in plan[plan.index("SortMergeJoin") :].splitlines() if ":" in line.split("- ")[0]]
        assert any("FileScan" in line for line in stored_side) and not any("Exchange" in line for line in stored_side)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Once taken in, the same delivery repeats stored records; a changed field makes a correction.
    deliveries.add_records(raw.where(late), table, 8)
    again = raw.where(late).withColumn("dtadfile", F.lit("20300101"))
    assert {r.status for r in deliveries.check_delivery_keys(again, table).collect()} == {"repeat"}
    other = again.withColumn("gender", F.lit("changed"))
    assert {r.status for r in deliveries.check_delivery_keys(other, table).collect()} == {"correction"}


def test_buckets_follow_from_the_first_records(spark, sf_small, database, monkeypatch):
    monkeypatch.setattr(deliveries, "BUCKET_ROWS", 1000)
    raw, table = read_table(spark, sf_small, "arrivals"), f"{database}.stored"
    for _ in range(2):
        deliveries.add_records(raw, table)
        described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
        assert int(described["Num Buckets"]) == -(-raw.count() // 1000) > 1
    assert spark.table(table).count() == 2 * raw.count()


def test_labels_hold_until_the_next_issue_of_their_list(spark, workdir):
    # Made-up catalogs: the second renames a port and drops another, the third has no ports.
    issues = {
        "2016-02-01": "value $portl 'AA' = 'Old' 'BB' = 'Gone' ;\nvalue model 1 = 'Air' ;",
        "2016-03-01": "value $portl 'AA' = 'New' 'AA' = 'Newer' ;",
        "2016-04-01": "value model 1 = 'Flight' ;",
    }
    for day, text in issues.items():
        write_text(workdir, f"issued={day}/labels.txt", text)
    labels = labels_in_force(read_documents(spark, workdir))
    days = [dt.date(2016, m, d) for m, d in ((1, 31), (2, 1), (2, 29), (3, 1), (5, 1))] + [None]
    rows = [{"port_code": port, "mode_code": 1, "arrvl_dt": day} for day in days for port in ("AA", "BB")]
    fact = spark.createDataFrame(
        [tuple(r.get(c) for c in model.FACT_COLUMNS) for r in rows], warehouse.STORED_SCHEMAS["fact_immigration"])
    got = {(r.arrvl_dt, r.port_code): (r.port_label, r.mode_label) for r in decode_as_of_arrival(fact, labels).collect()}
    assert [got[d, "AA"] for d in days] == [
        (None, None), ("Old", "Air"), ("Old", "Air"), ("Newer", "Air"), ("Newer", "Flight"), (None, None)]
    assert [got[d, "BB"][0] for d in days] == [None, "Gone", "Gone", None, None, None]


def test_readers_see_a_whole_delivery_or_none_of_it(spark, sf_small, database, monkeypatch):
    monkeypatch.setattr(current_records, "ID_BLOCK", 1000)
    raw = read_table(spark, sf_small, "arrivals")
    late = F.coalesce(F.col("dtadfile") > "20160901", F.lit(False))
    deliveries.publish_delivery(raw.where(~late), database)
    fact = f"{database}.{deliveries.PUBLISHED}"
    first = spark.table(fact).count()

    def stop(partition):
        raise KeyboardInterrupt

    # Stopped while the next version is put together: readers keep the old one, and a second try completes it.
    monkeypatch.setattr(deliveries, "upsert_current_records", lambda rows, table, f=deliveries.upsert_current_records: (
        f(rows, table), monkeypatch.setattr(catalog, "_spec", stop)))
    with pytest.raises(KeyboardInterrupt):
        deliveries.publish_delivery(raw.where(late), database)
    assert spark.table(fact).count() == first
    monkeypatch.undo()
    monkeypatch.setattr(current_records, "ID_BLOCK", 1000)
    for _ in range(2):
        deliveries.publish_delivery(raw.where(late), database)
        expected = model.build_fact(current_arrival_records(raw)).collect()
        assert_same_rows(spark.table(fact).select(*model.FACT_COLUMNS).collect(), [tuple(r) for r in expected], "published")


def test_a_bad_delivery_is_held(spark, sf_small, database):
    # Half the records of one month lose their gender for the test.
    raw = read_table(spark, sf_small, "arrivals").where("dtadfile between '20160301' and '20160531'")
    bad = raw.withColumn("gender", F.when((F.substring("dtadfile", 5, 2) != "04") | (F.col("cicid") % 2 == 0), F.col("gender")))
    report = deliveries.take_in_deliveries(bad, database).collect()
    assert [r.accepted for r in report] == [True, False, True]
    assert report[1].published_rows == report[0].published_rows < report[2].published_rows
    assert spark.table(f"{database}.{deliveries.HELD}").count() == report[1].records


def test_deliveries_taken_in_together_are_merged_once(spark, sf_small, database, monkeypatch):
    # Made-up corrections: every third record comes again two months later, some without a state, some as they were.
    raw = read_table(spark, sf_small, "arrivals").where("dtadfile between '20160301' and '20160731'")
    again = raw.where("cicid % 3 = 0 and dtadfile < '20160601'").withColumns({
        "dtadfile": F.concat(F.lit("20160"), F.substring("dtadfile", 6, 1).cast("int") + 2, F.lit("15")),
        "i94addr": F.when(F.col("cicid") % 30 != 0, F.col("i94addr"))})
    rows, merges = raw.unionByName(again).localCheckpoint(), []
    monkeypatch.setattr(deliveries, "upsert_current_records",
                        lambda *a, f=deliveries.upsert_current_records: (merges.append(a), f(*a)))
    report = deliveries.take_in_deliveries(rows, database, 1).collect()
    assert len(report) == 5 and len(merges) == 1
    for r in report:
        so_far = model.build_fact(current_arrival_records(rows.where(F.substring("dtadfile", 1, 6) <= r.delivery_month.strftime("%Y%m"))))
        assert r.published_rows == so_far.count()
    fact = spark.table(f"{database}.{deliveries.PUBLISHED}").select(*model.FACT_COLUMNS)
    assert_same_rows(fact.collect(), [tuple(r) for r in so_far.collect()], "published")


def test_published_rows_are_counted_once_for_all_deliveries(spark, sf_small, database, monkeypatch):
    # Blocks of 1000 ids, so that the later deliveries leave some as they are; a record without an id is made up.
    monkeypatch.setattr(current_records, "ID_BLOCK", 1000)
    raw = read_table(spark, sf_small, "arrivals").where("dtadfile between '20160301' and '20160731'")
    nameless = raw.where("i94addr is not null and gender is not null").limit(1).withColumn("cicid", F.lit(None).cast("double"))
    rows, read = raw.unionByName(nameless).localCheckpoint(), []
    monkeypatch.setattr(catalog, "read_table", lambda session, table, f=catalog.read_table: (read.append(table), f(session, table))[1])
    report = deliveries.take_in_deliveries(rows, database, 1).collect()
    assert len(report) == 5 and len([table for table in read if deliveries.PUBLISHED in table]) == 1
    fact = f"{database}.{deliveries.PUBLISHED}"
    assert report[-1].published_rows == spark.table(fact).count() == model.build_fact(current_arrival_records(rows)).count()
    # New records and corrections that lose their state, both in the first block only, over two more months.
    late = rows.where("cicid < 1000").withColumns({
        "dtadfile": F.when(F.col("cicid") % 2 == 0, "20160815").otherwise("20160915"),
        "i94addr": F.when(F.col("cicid") % 3 != 0, F.col("i94addr")),
        "cicid": F.when(F.col("cicid") % 5 == 0, F.col("cicid") + 0.5).otherwise(F.col("cicid"))})
    again = deliveries.take_in_deliveries(late, database, 1).collect()
    for r, day in zip(again, ("20160831", "20160930"), strict=True):
        so_far = rows.unionByName(late.where(F.col("dtadfile") <= day))
        assert r.published_rows == model.build_fact(current_arrival_records(so_far)).count()
    assert r.published_rows == spark.table(fact).count() != report[-1].published_rows
