"""Named jobs and queries over a folder of tables.

Every public function here takes ``(spark, tables_dir)`` and returns a
DataFrame. Jobs that must leave files behind write them under a fresh folder
of the shared checkpoint folder and return what they wrote, read back.
The ``*_SQL`` constants state the same results in plain SQL over views named
after the tables; the tests run them in DuckDB and compare.
"""
