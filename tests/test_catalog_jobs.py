"""Catalog removal, JSON metadata and schema drift, checked by their purpose."""

from __future__ import annotations

import json
import os
import re

from pyspark.sql import functions as F

from tidepool.operators import catalog as catalog_ops
from tidepool.plans import catalog, quality
from tidepool.session import fresh_dir
from tidepool.sources import sinks

from .helpers import scratch_dir, write_table


def test_remove_datasets_leaves_no_dependent_rows(spark, sf001):
    folders = catalog.store_catalog(spark, sf001, fresh_dir(spark, "catalog_test"))
    cat = {k: sinks.read_published(spark, f) for k, f in folders.items()}
    ds = cat["datasets"]
    all_ids = {r.dataset_id for r in ds.collect()}
    gone = set(sorted(all_ids)[::2])
    after = catalog_ops.remove_datasets(cat, spark.createDataFrame([(i,) for i in gone], "dataset_id long"))
    for name, t in after.items():
        if "dataset_id" in t.columns:
            left = {r.dataset_id for r in t.select("dataset_id").distinct().collect()}
            assert not (left & gone), name
            kept_before = cat[name].where(~F.col("dataset_id").isin(*gone)).count()
            assert t.count() == kept_before, name
    live_vars = {r.variable_id for r in after["variables"].collect()}
    assert {r.variable_id for r in after["keywords"].collect()} <= live_vars


def test_remove_datasets_job_counts(spark, sf001):
    rows = {r.table_name: r for r in catalog.remove_datasets(spark, sf001).collect()}
    assert set(rows) == {"datasets", "variables", "keywords", "references", "dataset_cruises", "dataset_regions",
                         "stats"}
    for r in rows.values():
        assert r.n_before - r.n_removed == r.n_after and r.n_removed >= 0


def test_json_variable_metadata_reports_bad_documents(spark):
    root = scratch_dir()
    schema = ("submission string, row_no int, var_short_name string, var_long_name string, var_sensor string, "
              "var_unit string, var_spatial_res string, var_temporal_res string, var_discipline string, "
              "visualize string, var_keywords string, var_comment string")
    # made-up variable sheet rows: plain comment, user JSON with unequal
    # arrays, broken JSON, and doubled quotes from a spreadsheet export
    rows = [
        ("s1", 2, "nitrate", "Nitrate", "Bottle", "uM", "Irregular", "Irregular", "Chemistry", "1",
         "nutrient, NO3", "measured ashore"),
        ("s1", 3, "oxygen", "Oxygen", "CTD", "uM", "Irregular", "Irregular", "Chemistry", "1", None,
         '{"method": {"values": ["winkler", "sensor"], "descriptions": ["titration"]}}'),
        ("s1", 4, "silicate", "Silicate", "Bottle", "uM", "Irregular", "Irregular", "Chemistry", "0", None,
         '{"method": {"values": ["x"'),
        ("s1", 5, "phosphate", "Phosphate", "Bottle", "uM", "Irregular", "Irregular", "Chemistry", "0", "",
         '{""method"": {""values"": [""a""], ""descriptions"": [""b""]}}'),
        ("s1", 6, "iron", "Iron", "Bottle", "nM", "Irregular", "Irregular", "Chemistry", "0", "",
         '{"method": {"values": ["a"], "descriptions": [""]}}'),
    ]
    write_table(spark, root, "variable_sheets", rows, schema)
    got = {r.var_short_name: r for r in catalog.json_variable_metadata(spark, root).collect()}
    assert got["nitrate"].valid_json and got["nitrate"].equal_lengths
    doc = json.loads(got["nitrate"].json_metadata)
    assert sorted(doc["keywords"]["values"]) == ["NO3", "nutrient"]
    assert len(doc["keywords"]["values"]) == len(doc["keywords"]["descriptions"])
    assert got["oxygen"].valid_json and not got["oxygen"].equal_lengths
    assert not got["silicate"].valid_json and not got["silicate"].equal_lengths
    assert got["phosphate"].valid_json and got["phosphate"].equal_lengths
    # a valid document with an empty string comes back unchanged
    assert got["iron"].valid_json and got["iron"].json_metadata == rows[-1][-1]


def test_schema_drift_flags_changed_and_empty_files(spark, sf001):
    root = scratch_dir()
    g = spark.read.parquet(os.path.join(sf001, "grid_slices.parquet"))
    first = g.orderBy("source_file").limit(1).collect()[0]
    base = first.asDict()

    def later_day(k):
        return re.sub(r"_(\d{7})_", lambda m: f"_{int(m.group(1)) + k}_", base["source_file"])

    later = dict(base, source_file=later_day(1))
    # one lat row fewer: a changed grid shape
    short = dict(base, source_file=later_day(2), lat=base["lat"][:-1],
                 cell_values=base["cell_values"][:-len(base["lon"])])
    empty = dict(base, source_file=later_day(3), cell_values=[None] * len(base["cell_values"]))
    write_table(spark, root, "grid_slices", [base, later, short, empty], g.schema)
    f = spark.read.parquet(os.path.join(sf001, "float_profiles.parquet")).limit(1)
    f.write.parquet(os.path.join(root, "float_profiles.parquet"))
    got = {(os.path.basename(r.source_file), r.issue) for r in quality.check_schema_drift(spark, root).collect()}
    names = {k: os.path.basename(v["source_file"]) for k, v in (("later", later), ("short", short), ("empty", empty))}
    assert not any(n == names["later"] for n, _ in got)
    assert any(n == names["short"] for n, _ in got)
    assert any(n == names["empty"] for n, _ in got)


def test_releases_are_retired_by_date_and_only_when_asked(spark):
    rows = [(1, "cruise a", "2021-03-04"), (2, "cruise a", "2021/12/4"), (3, "cruise a", "03/05/2021"), (4, None, "2001-01-01")]
    datasets = spark.createDataFrame(rows, "dataset_id long, long_name string, release_date string")
    assert {r.dataset_id for r in catalog_ops.beyond_recent_releases(datasets, "long_name", 1).collect()} == {1, 3}
    assert {r.dataset_id for r in catalog_ops.beyond_recent_releases(datasets, "long_name", 2).collect()} == {1}
