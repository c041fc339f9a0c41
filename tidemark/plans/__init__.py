"""Complete jobs over a folder of line feeds.

Every job is a function ``job(spark, data_dir) -> DataFrame`` that reads the
feeds it needs from ``data_dir`` (one ``<feed>.parquet`` per feed), runs on
Spark and returns its result.  Jobs whose description asks for written output
write it under the shared folder of ``spark.checkpoint.dir`` and return the
written table.  Where a job's result can be stated in SQL, a constant named
``<JOB>_SQL`` beside it states it for DuckDB over views named like the feeds;
the tests compare the two.
"""
