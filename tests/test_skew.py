"""Hot keys: results stay exact when one key holds a large share of the rows.

The rows are made up for the test: one record id delivered in hundreds of
versions, and one port of entry holding a third of all arrivals.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starmart.operators import latest
from starmart.operators.latest import current_arrival_fields, current_arrival_records
from starmart.plans import model, reports
from test_model import ARRIVAL_SCHEMA, arrival


def _rows(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(600):
        day = rng.randint(1, 28)
        rows.append(arrival(
            cicid=7.0 if i % 2 == 0 else float(100 + i),
            dtadfile=f"201603{day:02d}" if rng.random() < 0.9 else None,
            i94addr=rng.choice(["AA", "BB", None]),
            gender=rng.choice(["F", "M"]),
            i94port="HOT" if i % 3 == 0 else rng.choice(["P1", "P2", "P3", "P4"]),
            arrdate=float(20515 + rng.randint(0, 60)),
            i94mon=float(rng.choice([3, 4])),
        ))
    return rows


def _python_current(rows, columns):
    """Brute force: latest date, then fewest NULLs, then greatest row (NULL lowest)."""
    idx = {c: i for i, c in enumerate(columns)}

    def key(r):
        d = r[idx["dtadfile"]]
        nulls = sum(v is None for v in r)
        return ((d is not None, d or ""), -nulls, tuple((v is not None, v if v is not None else 0) for v in r))

    best = {}
    for r in rows:
        k = r[idx["cicid"]]
        if k not in best or key(r) > key(best[k]):
            best[k] = r
    return sorted(best.values(), key=str)


def test_hot_record_id_merges_exactly(spark):
    rows = _rows(random.Random(5))
    df = spark.createDataFrame(rows, ARRIVAL_SCHEMA)
    got = sorted((tuple(r) for r in current_arrival_records(df).collect()), key=str)
    assert got == _python_current(rows, list(model.ARRIVAL_COLUMNS))


def test_hot_port_ranks_and_shares_exactly(spark):
    rows = _rows(random.Random(6))
    df = spark.createDataFrame(rows, ARRIVAL_SCHEMA)
    fact = model.build_fact(df)
    labels = spark.createDataFrame([("HOT", "Hot port")], "port_code string, port_name string")
    top = {(r.year, r.month, r.rank): (r.port_code, r.arrivals)
           for r in reports.top_ports_by_month(fact, labels, top=2).collect()}
    kept = [r for r in rows if r[8] is not None and r[22] is not None]
    counts = {}
    for r in kept:
        counts.setdefault((int(r[1]), int(r[2])), {}).setdefault(r[5], 0)
        counts[(int(r[1]), int(r[2]))][r[5]] += 1
    for (y, m), per_port in counts.items():
        ranked = sorted(per_port.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
        for i, (port, n) in enumerate(ranked, start=1):
            assert top[(y, m, i)] == (port, n)
    shares = reports.airline_share_by_port(fact.withColumn("airline", F.lit("ZZ")))
    assert all(abs(r.share - 1.0) < 1e-12 for r in shares.collect())


def test_some_fields_of_the_current_versions_take_one_shuffle(spark):
    raw = spark.createDataFrame(_rows(random.Random(3)), ARRIVAL_SCHEMA)
    fields = ["i94addr", "i94port", "arrdate"]
    found = current_arrival_fields(raw, fields)
    assert sorted(map(str, found.collect())) == sorted(map(str, current_arrival_records(raw).select("cicid", *fields).collect()))
    # The ranking of all records is done; only ties are left to the result's plan.
    assert "_other" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_records_whose_id_comes_once_are_not_shuffled(spark, workdir, monkeypatch):
    rows = [arrival(cicid=float(i), dtadfile="20160301", gender="F") for i in range(2000)]
    rows += [arrival(cicid=float(i), dtadfile="20160302", gender="M") for i in range(0, 2000, 200)]
    spark.createDataFrame(rows, ARRIVAL_SCHEMA).write.parquet(f"{workdir}/in")
    raw = spark.read.parquet(f"{workdir}/in")
    met = []

    def counted(df, keys, rank, greatest=latest.greatest_rows):
        met.append(df.count())
        return greatest(df, keys, rank)

    monkeypatch.setattr(latest, "greatest_rows", counted)
    got = current_arrival_records(raw).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _python_current(rows, list(model.ARRIVAL_COLUMNS))))
    assert 20 <= met[0] < 40
    # All marks collide: every record is compared, with the same result.
    monkeypatch.setattr(latest, "MARK_WORDS", 1)
    assert sorted(map(str, current_arrival_records(raw).collect())) == sorted(map(str, got))


def test_repeated_ids_are_found_without_a_count_per_id(spark, monkeypatch):
    draw = random.Random(5)
    edges = [-(2**63), 2**63 - 1, -1, 0, 2**55, -(2**55)]
    values = edges * 2 + [draw.getrandbits(64) - 2**63 for _ in range(3000)] + [7] * 5000 + [v + 2 for v in edges if v < 2**62]
    draw.shuffle(values)
    hashes = spark.createDataFrame([(v,) for v in values], "_hash long").repartition(3)
    for packed in (latest.PACKED_HASHES, 100):
        monkeypatch.setattr(latest, "PACKED_HASHES", packed)
        assert sorted(r["_hash"] for r in latest.repeated_hashes(hashes).collect()) == sorted([*edges, 7])
    assert latest.repeated_hashes(hashes.limit(0)).collect() == []
    # A hash table of all ids would not fit a task's memory for large tables.
    raw = spark.createDataFrame(_rows(random.Random(3)), ARRIVAL_SCHEMA)
    assert "Aggregate [_hash" not in current_arrival_records(raw)._jdf.queryExecution().optimizedPlan().toString()
