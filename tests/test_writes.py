"""Writes into partition folders need no sort."""

import os

from tests.conftest import raw
from tests.test_golden_reports import reading
from weathervane.plans.records import write_decoded_topic


def test_decoding_a_topic_sorts_nothing(spark, scratch):
    raw(spark, [("1", reading("a", "x", 1), 0), ("1", None, 1)]).write.parquet(f"{scratch}/standard_weather.parquet")
    write_decoded_topic(spark, scratch, "standard_weather", f"{scratch}/decoded")
    assert sorted(p for p in os.listdir(f"{scratch}/decoded") if "=" in p) == ["status=bad", "status=valid"]
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    assert "Sort" not in runs.apply(runs.size() - 1).physicalPlanDescription()


def test_decoded_topics_keep_raw_text_of_bad_records_only(spark, scratch):
    raw(spark, [("1", reading("a", "x", 1), 0), ("2", "no record", 1)]).write.parquet(f"{scratch}/standard_weather.parquet")
    write_decoded_topic(spark, scratch, "standard_weather", f"{scratch}/decoded")
    rows = spark.read.parquet(f"{scratch}/decoded").orderBy("log_offset").select("key", "value", "station_id").collect()
    assert [tuple(r) for r in rows] == [(None, None, "1"), ("2", "no record", "2")]
