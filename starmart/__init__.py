"""starmart: build, check and analyse a traveller-arrival star schema on Spark.

The package turns raw arrival records, city demographics and code lists into a
partitioned fact table and seven dimensions, reports on them, and checks their
quality, using only built-in Spark DataFrame operators.

Layout:

* ``functions``  - column expressions: safe casts, day-number dates, calendars.
* ``sources``    - readers and writers: raw tables, delimited text, Parquet
  sinks that refuse to overwrite, partition replacement, run folders.
* ``operators``  - generic DataFrame -> DataFrame operators: declared
  shaping of typed tables, profiling, latest-version merges, lookup joins,
  code lists, sampling.
* ``plans``      - the arrival warehouse model (fact and dimensions), its
  build runner and the analyst reports, one job per report.
* ``streaming``  - Structured Streaming jobs that keep the fact and its
  summaries current as deliveries arrive.

Run a job from the command line with ``python -m starmart JOB SOURCE_DIR``.
"""

__version__ = "0.1.0"
