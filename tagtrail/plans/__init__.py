"""End-to-end queries: functions that take ``(spark, data)``, read the stored logs and return a DataFrame.

``data`` is a ``DataLocation``. Other parameters are keyword-only with defaults. A query that persists its results
takes an ``output`` directory, which must be new, and falls back to scratch space if none is given.

Most queries have a DuckDB reference implementation in an adjacent SQL file of the same name, and the tests compare
the two results.
"""
