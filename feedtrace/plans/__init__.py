"""Entry points for all jobs and reports, one module per domain. Each takes a SparkSession and an input table folder.

Every plan returns a DataFrame. Plans that write data take an ``output`` folder and can resume from it; the default is
a new folder under ``spark.checkpoint.dir``. Plans that publish take a ``change_log`` path, by default inside
``output``. The ``*_sql`` modules provide equivalent DuckDB queries for independent validation.
"""
