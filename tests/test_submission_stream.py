"""Submissions that arrive in pieces must end as the batch job leaves them, catalog included."""

from __future__ import annotations

import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from tidepool.plans import submissions as plans
from tidepool.sources import buckets
from tidepool.sources.tables import read_table
from tidepool.streaming import submissions

from .conftest import assert_same_rows
from .helpers import scratch_dir

TABLES = ["observations", "failed", "datasets", "references", "variables", "keywords", "dataset_cruises", "dataset_regions", "stats"]


def rows(df, columns):
    found = df.select(columns).toPandas().to_dict("records")
    # the numbers in a statistics document may differ in their last digits
    return [r | {"stats": [float(n) for n in re.findall(r"-?\d+\.\d+(?:E-?\d+)?", r["stats"])]} if "stats" in r else r for r in found]


def test_pieces_repeats_and_restarts_end_as_one_batch(spark, odd):
    root, folder = odd, scratch_dir()
    tables, landing, out = f"{folder}/tables", f"{folder}/landing", f"{folder}/store"
    os.makedirs(tables)
    for name in ("submitted_rows", "dataset_sheets", "variable_sheets", "cruises", "catalog_terms"):
        shutil.copy(os.path.join(root, f"{name}.parquet"), tables)
    sheets = read_table(spark, root, "variable_sheets")
    late, never = [r[0] for r in sheets.select("submission").distinct().orderBy("submission").limit(2).collect()]
    store_sheets = lambda df: df.coalesce(1).write.mode("overwrite").parquet(f"{tables}/variable_sheets.parquet")
    os.rename(f"{tables}/variable_sheets.parquet", f"{folder}/all_variable_sheets.parquet")
    source = read_table(spark, root, "submitted_rows")
    part = F.pmod(F.xxhash64("submission", "line_no"), F.lit(4))
    land = lambda df, name: df.coalesce(1).write.parquet(f"{landing}/{name}")
    run = lambda: submissions.ingest_submission_stream(spark, f"{landing}/*/*.parquet", source.schema, tables, out, f"{folder}/ck")

    # at first a sheet is missing that comes later; another never comes
    store_sheets(sheets.where(~F.col("submission").isin(late, never)))
    land(source.where(part.isin(1, 3)), "b0")
    run()
    store_sheets(sheets.where(F.col("submission") != never))
    land(source.where((part == 0) & (F.col("submission") != late)), "b1")
    land(source.where(part.isin(0, 2, 3)), "b2")
    run()
    run()

    paths = plans.ingest(spark, tables, f"{folder}/batch")
    for name in TABLES:
        want = spark.read.parquet(paths[name])
        columns = [c for c in want.columns if c not in ("year", "month")]
        got = buckets.read(spark, out, name, want.select(columns).schema)
        assert_same_rows(rows(got, columns), rows(want, columns), columns)
    assert never in {r.submission for r in spark.read.parquet(paths["failed"]).collect()}
    assert submissions.stored_observations(spark, out).count() > 0


def test_changes_of_several_tables_and_crowded_buckets(spark, monkeypatch):
    monkeypatch.setattr(buckets, "CROWDED", 2)
    root = scratch_dir() + "/store"
    rows_of = lambda *k: spark.createDataFrame([(i, "x") for i in k], "k int, v string")
    every = lambda: sorted(r.k for r in buckets.read(spark, root, "a", "k int, v string").collect())
    assert every() == []
    for k in range(5):
        buckets.apply(spark, root, {"a": buckets.Change(rows_of(k, 10 + k), ("k",), append=True), "b": buckets.Change(rows_of(k))})
    assert every() == [*range(5), *range(10, 15)]
    assert [r.k for r in buckets.read(spark, root, "b", "k int, v string").collect()] == [4]
    # a touched bucket without new rows ends empty
    buckets.apply(spark, root, {"a": buckets.Change(rows_of(), ("k",), buckets.touched(rows_of(3), "k"))})
    assert 3 not in every() and buckets.read(spark, root, "b", "k int, v string").count() == 1
    with pytest.raises(ZeroDivisionError):
        buckets.apply(spark, root, {"a": buckets.Change(rows_of(99), ("k",), append=True), "b": 1 / 0})
    assert 99 not in every()
