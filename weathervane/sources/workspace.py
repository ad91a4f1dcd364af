"""Where jobs keep tables they write and stream checkpoints.

Everything goes under the shared folder named by the session's
``spark.checkpoint.dir``, which every executor can reach. Each run takes a new
sub-folder, so nothing is ever cleared or overwritten in place.

A cluster session must name that folder. Only a single-machine session
(``local`` master) that names none gets a fresh temporary folder, which is
then recorded in the session so later jobs share it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder from the session settings."""
    folder = spark.conf.get(CHECKPOINT_DIR, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_DIR} is not set; point it at a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="weathervane-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir() or folder
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _place(spark: SparkSession, path: str):
    """A path and its file system."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def make_folder(spark: SparkSession, path: str) -> None:
    """Makes sure that a folder exists, so that a stream can start to read it empty."""
    place, files = _place(spark, path)
    files.mkdirs(place)


def write_once(rows: DataFrame, path: str) -> None:
    """Writes a table that readers of the folder above see as a whole or not at all; one
    that is there already stays as it is.

    It is written beside its place, under a name that readers skip, and then renamed.
    """
    spark = rows.sparkSession
    place, files = _place(spark, path)
    if files.exists(place):
        return
    beside = f"{path.rsplit('/', 1)[0]}/_{uuid.uuid4().hex}"
    rows.write.parquet(beside)
    move_folder(spark, beside, path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Renames a folder that this run has written; its files appear at the new place at once."""
    place, files = _place(spark, source)
    if not files.rename(place, _place(spark, target)[0]):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Gives a session setting another value for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def unsorted_writes(spark: SparkSession):
    """While this holds, a write into a few partition folders keeps a file open for each,
    so that no task has to sort its rows by folder and hold them for that."""
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "16")


def written(result: DataFrame, name: str) -> DataFrame:
    """Writes a job's result table to a new folder and returns it from there."""
    path = new_run_dir(result.sparkSession, name)
    result.write.parquet(path)
    return result.sparkSession.read.schema(result.schema).parquet(path)
