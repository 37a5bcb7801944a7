"""The bit field lets every key of its set pass, and few others."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardline.llm.key_filter import may_hold


def test_no_key_is_held_back(spark):
    keys = spark.range(3000).select(F.xxhash64("id").alias("key"))
    tested = spark.range(60_000).select("id", F.xxhash64("id").alias("key"))
    passed = {r.id for r in tested.where(may_hold(keys)("key")).collect()}
    assert set(range(3000)) <= passed and len(passed) < 3000 + 57_000 // 10


def test_nulls_and_an_empty_set(spark):
    rows = spark.createDataFrame([(None,), (-5,), (7,)], "key long")
    assert [r.key for r in rows.where(may_hold(rows)("key")).collect()] == [-5, 7]
    assert rows.where(may_hold(rows.where("false"))("key")).collect() == []
