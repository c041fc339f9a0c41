"""Tables that a job writes between its steps, in the folder that all executors share."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import run_dir


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows as Parquet to a new folder and read them back: later steps read only the
    columns they need, and a lost executor costs none of the work before."""
    spark = rows.sparkSession
    path = run_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def written_apart(rows: DataFrame, name: str, by: str, *values: str) -> list[DataFrame]:
    """Like `written`, with a table for each of the ``values`` that the column ``by`` has, so that
    `replaced` can delete one and leave the others."""
    spark = rows.sparkSession
    path = run_dir(spark, name)
    rows.write.partitionBy(by).parquet(path)
    rest = rows.drop(by).schema
    folders = [spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{by}={value}") for value in values]
    for folder in folders:
        # A value without rows has no folder yet.
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return [spark.read.schema(rest).parquet(folder.toString()) for folder in folders]


def replaced(rows: DataFrame, name: str, *before: DataFrame) -> DataFrame:
    """Like `written`, and then delete the tables in ``before``, which must be results of this
    module from the same run that nothing else reads."""
    new = written(rows, name)
    jvm, conf = rows.sparkSession._jvm, rows.sparkSession._jsc.hadoopConfiguration()
    for folder in {file.rpartition("/")[0] for old in before for file in old.inputFiles()}:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(conf).delete(path, True)
    return new


def released(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are written.  It does so once
    nothing refers to the steps, which it only learns when memory is collected; Python passes
    on what it let go from another thread, a moment later."""
    gc.collect()
    time.sleep(0.3)
    spark._jvm.System.gc()
