"""Versioned publication, replace by key and partition-scoped overwrite."""

from __future__ import annotations

import os

from tidepool.sources import sinks

from .helpers import scratch_dir


def test_publish_replace_and_read_newest(spark):
    table = os.path.join(scratch_dir(), "t")
    assert sinks.read_published(spark, table) is None
    first = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int")
    sinks.publish(spark, first, table)
    stored = sinks.read_published(spark, table)
    new = spark.createDataFrame([("a", 9), ("c", 4)], "k string, v int")
    sinks.publish(spark, sinks.replace_by_key(stored, new, ["k"]), table)
    got = sorted(tuple(r) for r in sinks.read_published(spark, table).collect())
    # key "a" keeps none of its old rows; "b" is untouched; "c" is new
    assert got == [("a", 9), ("b", 3), ("c", 4)]
    # the first version is still readable as it was
    assert sorted(tuple(r) for r in stored.collect()) == [("a", 1), ("a", 2), ("b", 3)]
    assert len(sinks.list_names(spark, os.path.join(table, "_published"))) == 2


def test_dynamic_partition_overwrite_touches_only_written_values(spark):
    path = os.path.join(scratch_dir(), "p")
    rows = [("x", i) for i in range(50)] + [("y", 1), ("z", 2)]
    sinks.write_partitioned(spark.createDataFrame(rows, "g string, v int"), path, ["g"], sort=["v"])
    sinks.write_partitioned(spark.createDataFrame([("y", 7)], "g string, v int"), path, ["g"], dynamic=True)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("g", "v").collect())
    assert got == sorted([("x", i) for i in range(50)] + [("y", 7), ("z", 2)])
