"""amity: Spark-native analytics over a friendship graph and a business review site.

The package is organised by role:

* ``amity.sources``    readers for the stored tables and the raw text deliveries,
                       plus the text sinks (pair lines, fixed-width reports).
* ``amity.functions``  column expressions shared by the operators (category
                       parsing, Python-style number and list rendering, UTC dates).
* ``amity.operators``  DataFrame-in, DataFrame-out analyses; no actions, no session.
* ``amity.plans``      runnable jobs: each takes ``(spark, tables_dir)`` and returns
                       the result DataFrame; ``python -m amity`` runs them and writes
                       their output.
* ``amity.streaming``  Structured Streaming forms of the review jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
