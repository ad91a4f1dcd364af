"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathervane.sources.workspace import new_run_dir

BROADCAST_ROWS = 1_000_000


def removable(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """As :func:`stored`, with a function that removes the written table again."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)

    def remove() -> None:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(place, True)

    return spark.read.schema(df.schema).parquet(path), remove


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes df once as Parquet under ``spark.checkpoint.dir`` and reads it back.

    The written table cuts the lineage: a lost executor costs a re-read, not a
    recomputation, and several consumers share one computation.
    """
    return removable(df, name)[0]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a source folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def within_bound(small: DataFrame) -> DataFrame:
    """Asks for a broadcast of rows of a few numbers, if they are few enough."""
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small
