"""Column meanings, monthly summaries and the fact's layout, read from what is stored."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, datasets
from starmart.plans import jobs, layout, model, monthly_travellers
from starmart.sources.tables import read_table


def test_every_column_has_a_meaning_and_an_existing_source(spark, sf_small):
    rows = jobs.build_data_dictionary(spark, sf_small).collect()
    described = jobs.describe_warehouse_schema(spark, sf_small).collect()
    assert [tuple(r)[:4] for r in rows] == [tuple(r)[:4] for r in described]
    for r in rows:
        assert r.meaning.strip() and r.source_column in read_table(spark, sf_small, r.source_table).columns
    sources = {(r.table_name, r.column_name): (r.source_table, r.source_column) for r in rows}
    assert sources["fact_immigration", "month"] == ("arrivals", "i94mon")
    assert sources["dim_date", "year"] == ("arrivals", "arrdate")


def _exact(arrivals, first, last):
    month = F.col("i94yr") * 100 + F.col("i94mon")
    return arrivals.where(month.between(first, last)).select("admnum").distinct().count()


def test_travellers_of_a_span_come_from_monthly_summaries(spark, sf_small, workdir, database):
    raw, table = read_table(spark, sf_small, "arrivals"), f"{database}.travellers"
    late = F.coalesce(F.col("dtadfile") > "20161031", F.lit(False))
    monthly_travellers.store_summaries(raw.where(~late), table, workdir)
    before = set(spark.table(table).inputFiles())
    months = monthly_travellers.renew_summaries(raw.where(late), raw, table)
    assert len(before & set(spark.table(table).inputFiles())) == len(before) - len([m for m in months if f"month={m}/" in str(before)])
    spans = {(r.first_month, r.last_month): r.travellers_estimate for r in monthly_travellers.travellers_by_period(spark, table).collect()}
    assert len(spans) == 12 * 13 // 2
    for first, last in [(201601, 201601), (201601, 201612), (201603, 201611)]:
        assert spans[first, last] == pytest.approx(_exact(raw, first, last), rel=0.03)


@pytest.mark.parametrize("sf_dir", datasets(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_filters_read_a_small_part_of_the_laid_out_fact(spark, sf_dir, workdir):
    fact = jobs.fact(spark, sf_dir)
    layout.lay_out_fact(fact, workdir)
    assert_same_rows(layout.read_laid_out(spark, workdir).collect(), [tuple(r) for r in fact.collect()])
    files = len(spark.read.parquet(workdir).inputFiles())
    n = fact.count()
    assert files <= n ** 0.5
    found = layout.rows_to_read(spark, workdir).collect()
    matching = {("port_code", v): c for v, c in fact.groupBy("port_code").count().collect() if v is not None}
    matching |= {("arrvl_dt", str(v)): c for v, c in fact.groupBy("arrvl_dt").count().collect() if v is not None}
    assert {(r.filter_column, r.filter_value): r.matching_rows for r in found} == matching
    assert all(r.rows_to_read >= r.matching_rows for r in found)
    # The running totals agree with looking at every file's range.
    ranges = spark.read.parquet(workdir).groupBy("_metadata.file_path").agg(
        F.min("port_code").alias("lo"), F.max("port_code").alias("hi"), F.count("*").alias("n")).collect()
    for r in found[:40]:
        if r.filter_column == "port_code":
            assert r.rows_to_read == sum(b.n for b in ranges if b.lo is not None and b.lo <= r.filter_value <= b.hi)
    for column in ("port_code", "arrvl_dt"):
        part = [r.rows_to_read for r in found if r.filter_column == column]
        assert sum(part) / len(part) <= n / 3


def test_an_empty_fact_is_laid_out(spark, workdir, sf_small):
    layout.lay_out_fact(model.build_fact(read_table(spark, sf_small, "arrivals").limit(0)), workdir)
    assert layout.read_laid_out(spark, workdir).count() == 0 and layout.rows_to_read(spark, workdir).count() == 0
