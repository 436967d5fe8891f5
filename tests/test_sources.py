"""Delimited text inputs and Parquet sinks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.utils import AnalysisException

from starmart.plans import model
from starmart.sources import catalog, normalise_header, read_delimited, storage

# Made-up demographics lines in the semicolon layout of the source files,
# with padding, an empty field and a thousands separator.
DEMOGRAPHICS_TEXT = (
    "City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;"
    "Foreign-born;Average Household Size;State Code;Race;Count\r\n"
    "Alda;North Tem;30.5;100;110;210;5;20;2.5;NT;Group A;50\r\n"
    "Alda;North Tem;30.5;100;110;210;5;20;2.5;NT;Group B;60\r\n"
    "Brel;North Tem; 40.5;1,000;;300;;30;3.5;NT;Group A;70\r\n"
    "Cosa;South Tem;25.0;10;10;20;1;2;2.0;ST ;Group A;5"
)

# Made-up code list in the layout of the label files: a padded numeric code.
COUNTRY_TEXT = "country_code;country_name\r\n 436 ;ALPHA, REPUBLIC OF\r\n582;BETA\r\nx1;INVALID: X"


def write_text(folder: str, name: str, text: str) -> str:
    path = os.path.join(storage.local_path(folder), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_delimited_demographics_to_dimension(spark, workdir):
    path = write_text(workdir, "demographics.csv", DEMOGRAPHICS_TEXT)
    raw = normalise_header(read_delimited(spark, path))
    assert raw.columns == ["city", "state", "median_age", "male_population", "female_population",
                           "total_population", "number_of_veterans", "foreign_born", "average_household_size",
                           "state_code", "race", "count"]
    assert all(t == "string" for _, t in raw.dtypes)
    rows = raw.collect()
    assert rows[2].median_age == " 40.5" and rows[2].female_population is None
    dim = {r.state_code: r for r in model.build_dim_demographics(raw).collect()}
    assert set(dim) == {"NT", "ST "}
    nt = dim["NT"]
    assert (nt.male_pop, nt.female_pop, nt.total_pop, nt.vet_cnt, nt.foreign_born) == (200, 220, 720, 10, 70)
    assert abs(nt.medn_age - (30.5 + 30.5 + 40.5) / 3) < 1e-5


def test_delimited_code_list_keeps_padding_until_typed(spark, workdir):
    path = write_text(workdir, "country.csv", COUNTRY_TEXT)
    raw = read_delimited(spark, path)
    assert [r.country_code for r in raw.collect()] == [" 436 ", "582", "x1"]
    dim = model.build_dim_country(raw).collect()
    assert [(r.country_code, r.country_name) for r in dim] == [(436, "ALPHA, REPUBLIC OF"), (582, "BETA"),
                                                                (None, "INVALID: X")]


def test_sink_refuses_existing_folder_unless_asked(spark, workdir):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    path = f"{workdir}/t"
    storage.write_parquet(df, path)
    assert storage.is_complete_table(spark, path)
    with pytest.raises(AnalysisException):
        storage.write_parquet(df, path)
    storage.write_parquet(df.union(df), path, overwrite=True)
    assert spark.read.parquet(path).count() == 2


def test_stored_partitions_are_written_without_sorting_their_rows(spark, database, monkeypatch):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before, seen = spark.conf.get(name), []
    monkeypatch.setattr(storage, "write_parquet", lambda *a, write=storage.write_parquet: (seen.append(int(spark.conf.get(name))), write(*a)))
    rows = spark.range(100).selectExpr("id", "id % 40 as part")
    catalog.create_table(rows, f"{database}.t", f"{catalog.database_folder(spark, database)}/t", ("part",))
    catalog.replace_partitions(rows.where("part = 1").selectExpr("id + 1000 as id", "part"), f"{database}.t")
    assert seen == [storage.OPEN_FILES] * 2 and spark.conf.get(name) == before
    assert {r.id for r in spark.table(f"{database}.t").collect()} == {i + 1000 * (i % 40 == 1) for i in range(100)}
