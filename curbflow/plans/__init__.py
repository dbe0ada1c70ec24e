"""Named queries over a data directory.

Each query is a function of ``(spark, data_dir)`` that reads the tables it needs and applies the
library's operators with their standard parameters. Queries that write output also accept an
``output_dir``, which defaults to a location under ``CURBFLOW_OUTPUT``.

Queries that can be expressed in plain SQL have a matching ``*_SQL`` constant in DuckDB's dialect.
These are independent reference implementations for the tests; no job runs them.
"""
