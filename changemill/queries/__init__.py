"""Job entry points, each a function that takes ``(spark, data_dir)`` and returns its result.

``data_dir`` is a read-only directory containing the tables in ``changemill.sources.datasets``. Jobs that write
data use their own temporary lake in the session's scratch space. Each module has a ``<module>_sql`` counterpart
that defines the expected results in plain DuckDB SQL for the tests.
"""
