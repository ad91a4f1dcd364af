import math
import os
import tempfile
from datetime import datetime, timedelta, timezone

import duckdb
import pytest
from pyspark.sql import SparkSession

from weathervane.schemas import RAW_RECORD

TABLES = ["weather_stations", "station_feed", "standard_weather", "weather_alerts"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("weathervane-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="weathervane-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="weathervane-test-")


T0 = datetime(2024, 1, 1, 12, 0, 0, tzinfo=timezone.utc)


def raw(spark, rows, partition=0):
    """Raw records from (key, value, seconds after T0) tuples, offsets in list order."""
    data = [
        (key, value, T0 + timedelta(seconds=sec), partition, i)
        for i, (key, value, sec) in enumerate(rows)
    ]
    return spark.createDataFrame(data, RAW_RECORD)


def duck(source_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def normalized(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 9)
            elif isinstance(v, datetime) and v.tzinfo is not None:
                v = v.astimezone(timezone.utc).replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def same_rows(got, want):
    """Whether two normalized results agree, floats up to the order of their sums."""
    same = lambda x, y: math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-9) if isinstance(x, float) and isinstance(y, float) else x == y
    return len(got) == len(want) and all(len(a) == len(b) and all(map(same, a, b)) for a, b in zip(got, want))
