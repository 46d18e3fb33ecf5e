"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from deedstream.session import new_folder

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    The copy cuts the lineage and outlives any executor. Its folder is new for every
    call and goes when the application ends, or earlier by ``discard``. The shuffle files behind it go at once, so a
    job of many steps needs the disk of its largest step, not of all together.
    """
    spark = df.sparkSession
    folder, usual = new_folder(spark, name), spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(CLEAN_UP, usual)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    table = spark.read.schema(df.schema).parquet(folder)
    _written[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Free the disk of tables that ``materialize`` returned and nothing will read again."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
