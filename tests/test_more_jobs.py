"""Web-page fields, identifier decoding, catalog audit, drafted metadata and
metadata-only registration, on small built tables with odd rows."""

from __future__ import annotations

import json
import math
import os

from pyspark.sql import functions as F

from tidepool.plans import catalog, floats, underway

from .helpers import scratch_dir, write_table

PAGES = "page_id long, url string, html string"


def test_decode_float_text_job(spark, sf001):
    root = scratch_dir()
    table = spark.read.parquet(os.path.join(sf001, "float_profiles.parquet"))
    src = table.limit(3).collect()
    # made-up identifiers: cp1252 bytes that are not UTF-8, and a copy row
    rows = [dict(src[0].asDict(), source_file="a.nc", platform_number=b" 4901234 ",
                 project_name="Projet océan".encode("cp1252")),
            dict(src[1].asDict(), source_file="b.nc", platform_number=b"5900001",
                 project_name="Ocean €uro".encode("utf-8")),
            dict(src[1].asDict(), source_file="b.nc", platform_number=b"5900001",
                 project_name="Ocean €uro".encode("utf-8"))]
    write_table(spark, root, "float_profiles", rows, table.schema)
    got = {r.source_file: (r.platform, r.project) for r in floats.decode_float_text(spark, root).collect()}
    assert got == {"a.nc": ("4901234", "Projet océan"), "b.nc": ("5900001", "Ocean €uro")}


def test_audit_catalog_finds_planted_problems(spark, sf001):
    root = scratch_dir()
    terms = spark.read.parquet(os.path.join(sf001, "catalog_terms.parquet"))
    terms.where("label <> 'Boreal Basin'").write.parquet(os.path.join(root, "catalog_terms.parquet"))
    ds_schema = spark.read.parquet(os.path.join(sf001, "dataset_sheets.parquet")).schema
    vs_schema = spark.read.parquet(os.path.join(sf001, "variable_sheets.parquet")).schema
    blank_ds = {f.name: None for f in ds_schema.fields}
    blank_vs = {f.name: None for f in vs_schema.fields}
    sheets = [dict(blank_ds, submission="ok_set", row_no=1, dataset_short_name="ok_set",
                   dataset_long_name="Same Name"),
              dict(blank_ds, submission="9bad", row_no=1, dataset_short_name="9bad", dataset_long_name="same name"),
              dict(blank_ds, submission="lonely", row_no=1, dataset_short_name="lonely", dataset_long_name="Lonely")]
    variables = [dict(blank_vs, submission="ok_set", row_no=1, var_short_name="nitrate", var_long_name="Nitrate",
                      var_sensor="no such sensor", var_spatial_res="", var_temporal_res="", var_discipline="",
                      var_unit="", visualize="1"),
                 dict(blank_vs, submission="9bad", row_no=1, var_short_name="bad name", var_long_name="X",
                      var_sensor="", var_spatial_res="", var_temporal_res="", var_discipline="", var_unit="uM",
                      visualize="0"),
                 dict(blank_vs, submission="orphan", row_no=1, var_short_name="v", var_long_name="V",
                      var_sensor="", var_spatial_res="", var_temporal_res="", var_discipline="", var_unit="uM",
                      visualize="0")]
    write_table(spark, root, "dataset_sheets", sheets, ds_schema)
    write_table(spark, root, "variable_sheets", variables, vs_schema)
    # made-up observations: one dataset where no region is left, without depths or a published copy
    row_schema = spark.read.parquet(os.path.join(sf001, "submitted_rows.parquet")).schema
    blank_row = {f.name: None for f in row_schema.fields}
    write_table(spark, root, "submitted_rows", [dict(blank_row, submission="ok_set", line_no=2, time="2020-01-01", lat="89.9", lon="0.1")], row_schema)
    write_table(spark, root, "submission_files", [("f", "lonely", "time\n")], "source_file string, submission string, content string")
    variables.append(dict(variables[0], var_short_name="Depth", row_no=2, var_long_name="Depth", visualize="0"))
    write_table(spark, root, "variable_sheets", variables, vs_schema)
    found = {(r.check, r.item) for r in catalog.audit_catalog(spark, root).collect()}
    assert ("missing_copy", "ok_set") in found and ("wrong_depth_flag", "ok_set") in found and ("missing_region", "ok_set") in found
    assert ("stranded_variable", "orphan/v") in found
    assert ("stranded_dataset", "lonely") in found
    assert ("bad_name", "9bad") in found and ("bad_name", "9bad/bad name") in found
    assert ("duplicate_long_name", "same name") in found
    assert ("unknown_label", "ok_set/nitrate") in found
    assert ("missing_unit", "ok_set/nitrate") in found


def test_ingest_metadata_only_matches_table_stats(spark, sf001):
    rows = catalog.ingest_metadata_only(spark, sf001).collect()
    stats = {r.column_name: r for r in underway.table_stats(spark, sf001).collect()}
    assert {r.var_short_name for r in rows} == {"temperature", "salinity"}
    for r in rows:
        assert r.n_values == stats[r.var_short_name].n
        assert r.n_rows == stats[r.var_short_name].n_rows
        assert math.isclose(r.lat_min, stats["lat"].min) and math.isclose(r.lon_max, stats["lon"].max)
        assert r.region_id is not None


def test_a_stored_table_gets_all_its_catalog_rows(spark, sf001):
    table = underway.clean(spark, sf001).limit(50)
    out = scratch_dir() + "/catalog"
    paths = catalog.register_stored_table(spark, table.withColumn("nitrate", F.lit(1.5)), "ship_log", ("nitrate",), sf001, out)
    read = lambda name: spark.read.parquet(paths[name]).collect()
    registered = catalog.register_datasets(spark, sf001).count()
    assert [(d.dataset_id, d.short_name) for d in read("datasets")] == [(registered + 1, "ship_log")]
    assert [(v.var_short_name, v.n_values, v.n_rows, v.has_depth) for v in read("variables")] == [("nitrate", 50, 50, False)]
    assert {k.submission for k in read("keywords")} == {"ship_log"}
    assert [(r.dataset_id, r.region_id is not None) for r in read("dataset_regions")] == [(registered + 1, True)]
    assert json.loads(read("stats")[0].stats)["nitrate"]["count"] == 50


def test_files_set_aside_are_not_loaded(spark, sf001):
    root = scratch_dir()
    table = spark.read.parquet(os.path.join(sf001, "float_profiles.parquet"))
    good = next(r for r in table.where("juld is not null and not isnan(latitude)").collect() if len(r.temp) == len(r.pres) == len(r.pres_qc))
    # made-up file: its temperatures are one level short
    rows = [good.asDict(), dict(good.asDict(), source_file="ragged.nc", cycle_number=999, temp=good.temp[:-1])]
    write_table(spark, root, "float_profiles", rows, table.schema)
    paths = floats.process_floats(spark, root, scratch_dir() + "/out", whole_files=True)
    assert [r.source_file for r in spark.read.parquet(paths["quarantine"]).collect()] == ["ragged.nc"]
    assert {r.cycle for r in spark.read.parquet(paths["levels"]).collect()} == {good.cycle_number}


def test_draft_variable_metadata_marks_flags_and_undescribed(spark, sf001):
    got = catalog.draft_variable_metadata(spark, sf001).collect()
    assert got
    for r in got:
        assert r.n_values > 0
        assert r.var_long_name
        assert r.is_flag == (r.flag_legend is not None)
        assert r.cruise is None or r.dataset_name.endswith("_" + r.cruise)
    named = spark.read.parquet(f"{sf001}/submitted_rows.parquet").select("submission").distinct().count()
    assert len({r.submission for r in got}) == named
