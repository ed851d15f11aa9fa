"""devpulse: developer-ecosystem analytics on Spark.

The package turns landed API responses about code repositories, weekly commit
activity, programming questions and their answers into typed tables, keeps the
stored tables current with insert-ignore, upsert, full-refresh and append loads,
and joins the repository side to the question side by programming language.

Layout:

* ``functions``  column expressions (ratios, rounding, time, text, arrays)
* ``sources``    landed-response readers and JSON parsers, CSV staging, the
                 table warehouse
* ``operators``  reusable DataFrame operators (latest row per key, top-k,
                 load modes, validation, graph iterations, statistics)
* ``plans``      the analyses and load pipelines built from those operators
* ``streaming``  Structured Streaming versions of the incremental loads
* ``jobs``       one callable per query, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
