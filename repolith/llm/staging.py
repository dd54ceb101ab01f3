"""Intermediate tables in the shared work folder.

A staged table cuts the lineage: what an executor loss destroys is read again
from shared storage, not recomputed from the documents. An operator removes the
staged tables that nothing later reads. Those that its lazily evaluated result
reads stay in the work folder (``spark.checkpoint.dir``), which the caller
clears like any scratch space.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from repolith.session import new_run_dir

#: Folders that ``stage`` made in this process, by the table that reads them.
_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it as a scan of what was written."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _made[table] = path
    return table


def unstage(*tables: DataFrame) -> None:
    """Remove tables returned by ``stage`` that nothing will read again."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_made.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
