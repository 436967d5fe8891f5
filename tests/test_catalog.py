"""Catalog tables: partitions replaced one by one, whatever their values."""

from __future__ import annotations

import pytest

from starmart.sources import catalog


def table(spark, values):
    return spark.createDataFrame(values, "id long, part string")


def rows(spark, name):
    return sorted(map(tuple, spark.table(name).select("id", "part").collect()), key=str)


def test_replaces_only_the_partitions_given(spark, workdir, database):
    name = f"{database}.t"
    catalog.create_table(table(spark, [(1, "a b"), (2, None), (3, "c/d"), (4, "it's\\")]), name, workdir, ("part",))
    catalog.replace_partitions(table(spark, [(5, "a b"), (6, None), (7, "new"), (8, "it's\\")]), name)
    assert rows(spark, name) == [(3, "c/d"), (5, "a b"), (6, None), (7, "new"), (8, "it's\\")]
    catalog.replace_partitions(table(spark, [(9, None)]), name)
    assert rows(spark, name) == [(3, "c/d"), (5, "a b"), (7, "new"), (8, "it's\\"), (9, None)]
    catalog.replace_partitions(table(spark, [(10, "new")]), name, whole=True)
    assert rows(spark, name) == [(10, "new")]
    catalog.replace_partitions(table(spark, []), name)
    assert rows(spark, name) == [(10, "new")]


def test_empty_table_takes_partitions(spark, workdir, database):
    name = f"{database}.t"
    catalog.create_table(table(spark, []), name, workdir, ("part",))
    assert rows(spark, name) == []
    catalog.replace_partitions(table(spark, [(1, "a")]), name)
    assert rows(spark, name) == [(1, "a")]


def test_a_stopped_replacement_is_completed_by_the_next(spark, workdir, database, monkeypatch):
    name = f"{database}.t"
    catalog.create_table(table(spark, [(1, "a"), (2, "b")]), name, workdir, ("part",))
    quoted, calls = catalog._spec, []

    def stop(partition):
        calls.append(partition)
        if len(calls) > 1:
            raise KeyboardInterrupt
        return quoted(partition)

    new = table(spark, [(3, "a"), (4, "a"), (5, "b")])
    with monkeypatch.context() as patch:
        patch.setattr(catalog, "_spec", stop)
        with pytest.raises(KeyboardInterrupt):
            catalog.replace_partitions(new, name)
    assert rows(spark, name) == [(2, "b"), (3, "a"), (4, "a")]
    catalog.replace_partitions(new, name)
    assert rows(spark, name) == [(3, "a"), (4, "a"), (5, "b")]
