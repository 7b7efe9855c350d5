"""Predefined queries over a directory of chat tables.

Every public function takes ``(spark, data_dir)``, runs a job or report on the tables in that
directory and returns its result. Any output a job writes goes to a new directory under
``spark.checkpoint.dir``. Where a query can be expressed in SQL, a ``*_SQL`` constant next to the
function holds the DuckDB equivalent, and the tests compare the two results.
"""
