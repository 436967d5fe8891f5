"""Corrected records, versions, stays and trips on small made-up records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from starmart.operators.latest import current_arrival_records
from starmart.plans import jobs, quality, travellers, warehouse
from starmart.sources import storage
from starmart.sources.tables import Source, read_table
from test_model import ARRIVAL_SCHEMA, arrival


def stays(spark, rows):
    """Records given as (cicid, admnum, state, arrival day, departure day)."""
    return spark.createDataFrame(rows, "cicid double, admnum double, i94addr string, arrdate double, depdate double")


def test_history_is_the_same_in_any_batches_and_its_current_rows_are_the_current_records(spark, sf_small, database):
    raw = read_table(spark, sf_small, "arrivals")
    late = F.coalesce(F.col("dtadfile") > "20160701", F.lit(False))
    travellers.add_to_history(raw, f"{database}.once")
    for batch in (raw.where(late), raw.where(~late), raw.where(late)):
        travellers.add_to_history(batch, f"{database}.batches")
    once = travellers.read_history(spark, f"{database}.once")
    assert_same_rows(travellers.read_history(spark, f"{database}.batches").collect(), once.collect(), "batches")
    current = once.where("is_current").select(*raw.columns)
    assert_same_rows(current.collect(), current_arrival_records(raw).collect(), "current")


def test_trips_of_a_number_shared_by_many_records_are_numbered_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(travellers, "TRIP_BLOCK", 10)
    rows = [(float(i), 5.0, "AA", float(100 + i % 3), float(101 + i % 7) if i % 4 else None) for i in range(60)]
    expected, latest = [], None
    for n, (cicid, _, _, arrive, depart) in enumerate(sorted(rows, key=lambda r: (r[3], r[0])), 1):
        depart = depart if depart is not None and depart >= arrive else None
        expected.append((n, cicid, None if latest is None else int(arrive - latest)))
        latest = max(x for x in (latest, depart, float("-inf")) if x is not None)
        latest = None if latest == float("-inf") else latest
    trips = travellers.build_traveller_trips(stays(spark, rows))
    assert_same_rows(trips.select("trip_number", "cicid", "days_since_last_stay").collect(), expected)


def test_presence_fills_days_without_changes_and_skips_empty_ones(spark):
    rows = [(1.0, 1.0, "AA", 0.0, 2.0), (2.0, 2.0, "AA", 1.0, None), (3.0, 3.0, "AA", 5.0, 5.0),
            (4.0, 4.0, "AA", 9.0, 8.0), (5.0, 5.0, None, 3.0, 3.0), (6.0, 6.0, "AA", float("nan"), 4.0)]
    got = travellers.travellers_present_by_day(stays(spark, rows)).collect()

    def day(n):
        return dt.date(1960, 1, 1 + n)

    assert_same_rows(got, [("AA", day(0), 1, 0), ("AA", day(1), 1, 1), ("AA", day(2), 1, 1), ("AA", day(5), 1, 1),
                           (None, day(3), 1, 0)])


def test_ports_are_counted_in_their_city_whatever_case_and_padding(spark):
    fact = spark.createDataFrame([("P1",), ("P1",), ("P2",), ("P3",), (None,)], "port_code string")
    ports = spark.createDataFrame([("P1", "ALDA, nt "), ("P2", "Alda,NT"), ("P3", "ALDA"), ("P4", None)],
                                  "port_code string, port_name string")
    cities = spark.createDataFrame([("Alda ", "NT", "10", None), ("alda", "NT", "12", "x"), ("Brel", "NT", " 7", "1")],
                                   "city string, state_code string, total_population string, foreign_born string")
    got = travellers.arrivals_by_port_city(fact, ports, cities).collect()
    assert_same_rows(got, [("ALDA", "NT", 2, 3, 12, None), ("BREL", "NT", 0, 0, 7, 1)])


def test_warehouse_is_built_from_delimited_files_at_their_own_paths(spark, sf_small, workdir):
    """Headers as people write them, columns in another order, quoted separators and line breaks."""
    labels = {
        "country_labels": 'country_name;country_code\n"ALPHA; ""A""\nEAST"; 101 \n;102\n',
        "port_labels": "port_code;port_name\nP1;ONE\n",
        "state_labels": "state_code;state_name\nNT;NORTH\n",
        "mode_labels": "Mode Code;Mode Name\n1;Air\n",
        "visa_labels": "visa_code;visa_name\n1;Business\n",
        "city_demographics": "City;State Code;Median Age;Male Population;Female Population;Total Population;"
                             "Number of Veterans;Foreign-born;Average Household Size\nAlda;NT;30.5;1;2;3;;1;2.5\n",
    }
    sources = {"arrivals": Source(f"{sf_small}/arrivals.parquet")}
    for name, text in labels.items():
        path = f"{workdir}-{name}.txt"
        storage.write_text(spark, path, text)
        sources[name] = Source(path, "delimited")
    warehouse.build_warehouse(spark, sources, workdir)
    assert_same_rows(warehouse.read_stored(spark, workdir, "dim_country").collect(),
                     [(101, 'ALPHA; "A"\nEAST'), (102, None)])
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in quality.profile_warehouse(spark, workdir).collect()}
    assert report["dim_country", "country_name"] == (2, 1, 1)
    assert report["dim_demographics", "vet_cnt"] == (1, 1, 0)
    with pytest.raises(FileExistsError):
        warehouse.build_warehouse(spark, sources, workdir)


def test_clean_fact_is_stored_by_month_without_sorting_its_rows(spark, workdir, monkeypatch):
    rows = [arrival(cicid=float(i), i94mon=float(1 + i % 12), i94addr="AA", gender="F") for i in range(48)]
    spark.createDataFrame(rows, ARRIVAL_SCHEMA).write.parquet(f"{workdir}/arrivals.parquet")
    for name in ("port", "state"):
        labels = spark.createDataFrame([("AA", "Made up")], f"{name}_code string, {name}_name string")
        labels.write.parquet(f"{workdir}/{name}_labels.parquet")
    open_files, write = [], storage.write_parquet

    def watched(*args, **options):
        open_files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        write(*args, **options)

    monkeypatch.setattr(storage, "write_parquet", watched)
    assert jobs.build_clean_fact(spark, workdir).count() == 48
    assert min(open_files) >= 12
