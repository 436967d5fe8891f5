"""The arrival warehouse: model, build runner, reports and jobs.

* ``model``      - fact and dimension builders and the table specifications.
* ``warehouse``  - store, resume, refresh and compact the stored tables.
* ``quality``    - checks of the stored tables, reconciliation, dictionary.
* ``reports``    - analyst reports over the fact.
* ``jobs``       - one ``(spark, source_dir)`` job per report or build.
"""
