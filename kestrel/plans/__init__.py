"""Ready-made queries over a table folder.

Every public function here takes ``(spark, tables_dir)`` and returns a
DataFrame; jobs that also write their result take an optional output path.
Where a query's answer can be stated in plain SQL, the SQL sits beside it as
a module constant (``*_SQL``), written for DuckDB over views named after the
tables, and the tests compare the two.
"""
