"""Named queries and end-to-end jobs over a folder of Parquet tables.

Each public function here takes ``(spark, tables_dir)`` and returns a lazy
DataFrame; jobs that must leave files behind write them under a fresh folder
inside the session's shared checkpoint folder. The ``*_SQL`` constants state
the same results in plain SQL over views named like the tables; the test
suite runs them with DuckDB and compares.
"""
