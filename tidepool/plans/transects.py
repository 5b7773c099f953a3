"""Transect exports: text files, each with its own columns, turned into clean
measurements, one data set per cruise and drafted metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.geo import wrap_lon
from ..functions.numbers import parse_decimal
from ..functions.text import blank_to_null, trim_ws
from ..functions.time import parse_time
from ..session import fresh_dir
from ..sources import sinks
from ..sources.tables import read_table

# Given on a station's first line only
STATION_FIELDS = ["station", "cruise", "type", "time", "lon", "lat", "agency_code"]
DEPTHS = ["depth", "depth_below_surf"]
POSITION = ["source_file", "line_no", "cruise", "station", "time", "lat", "lon", "depth"]
FLAG_LEGEND = "quality flag: 1 good to 4 bad, 9 missing"


def export_lines(files: DataFrame) -> DataFrame:
    """Data lines with the file's column names and the named cells as text."""
    is_text = lambda line: ~line.startswith("//") & (trim_ws(line) != "")
    lines = files.select("source_file", F.split("content", r"\r?\n").alias("lines")).withColumn(
        "header_at", F.array_position(F.transform("lines", is_text), True).cast("int")).where(F.col("header_at") > 0)
    named = lines.withColumn("names", F.transform(F.split(F.get("lines", F.col("header_at") - 1), "\t"), trim_ws))
    rows = named.select("source_file", "names", "header_at", F.posexplode("lines").alias("pos", "line")).where(
        (F.col("pos") >= F.col("header_at")) & is_text(F.col("line")))
    cell = lambda name: blank_to_null(F.get("cells", F.array_position("names", name).cast("int") - 1))
    return rows.withColumn("cells", F.split("line", "\t")).select(
        "source_file", (F.col("pos") + 1).alias("line_no"), "names", "cells",
        *[cell(n).alias(n) for n in STATION_FIELDS + DEPTHS])


def measurements(files: DataFrame) -> DataFrame:
    """One row per usable line and variable holding a number.  The windows span
    one file, which was one stored row."""
    whole = Window.partitionBy("source_file")
    start = F.last(F.when(F.col("station").isNotNull(), F.struct(*STATION_FIELDS)), ignorenulls=True)
    filled = export_lines(files).withColumn("s", start.over(whole.orderBy("line_no")))
    placed = filled.select(
        "source_file", "line_no", "names", "cells", F.upper("s.cruise").alias("cruise"), "s.station", "s.type",
        "s.agency_code", parse_time(F.col("s.time"), ("d/M/yyyy H:mm", "yyyy-MM-dd'T'HH:mm:ss"), (r"/", r"-")).alias("time"),
        parse_decimal(F.col("s.lat")).alias("lat"), wrap_lon(parse_decimal(F.col("s.lon"))).alias("lon"),
        *[parse_decimal(F.col(d)).alias(d) for d in DEPTHS]).where(
        F.col("time").isNotNull() & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    # a source that only counts downwards from the surface says nothing of
    # depth; else lines above the surface go
    below = F.col("depth_below_surf")
    deep = placed.withColumn("all_negative", F.min(F.coalesce(below < 0, F.lit(False))).over(whole))
    has_depth = F.array_contains("names", "depth")
    kept = deep.where(F.when(has_depth, F.col("depth").isNotNull()).otherwise(F.col("all_negative") | (below >= 0)))
    depth = F.when(has_depth, F.col("depth")).when(~F.col("all_negative"), below)
    cells = kept.withColumn("depth", depth).select(*POSITION, "type", "agency_code", "names", "cells",
                                                   F.posexplode("names").alias("i", "variable"))
    flag = F.get("cells", F.array_position("names", F.concat("variable", F.lit("_flag"))).cast("int") - 1)
    is_variable = ~F.col("variable").isin("", *STATION_FIELDS, *DEPTHS) & ~F.col("variable").endswith("_flag")
    return cells.where(is_variable).select(
        *POSITION, "type", "agency_code", "variable", parse_decimal(F.get("cells", F.col("i"))).alias("value"),
        blank_to_null(flag).alias("flag")).where(F.col("value").isNotNull())


def cruise_metadata(m: DataFrame) -> DataFrame:
    """Per cruise its coverage, with the sample types and agency codes."""
    texts = [F.array_join(F.sort_array(F.collect_set(c)), ", ").alias(c) for c in ("type", "agency_code")]
    bounds = [f(c).alias(f"{c}_{n}") for c in ("time", "lat", "lon", "depth") for n, f in (("min", F.min), ("max", F.max))]
    return m.groupBy("cruise").agg(*texts, *bounds)


def variable_drafts(m: DataFrame) -> DataFrame:
    """Per cruise and column a drafted description; flag columns get a legend."""
    v = m.groupBy("cruise", "variable").agg(F.count("value").alias("n"), F.count("flag").alias("n_flag"))
    title = F.initcap(F.translate("variable", "_", " "))
    data = v.select("cruise", F.col("variable").alias("short_name"), title.alias("long_name"), "n", F.lit(None).cast("string").alias("legend"))
    flags = v.where(F.col("n_flag") > 0).select("cruise", F.concat("variable", F.lit("_flag")), F.concat(title, F.lit(" Flag")),
                                                "n_flag", F.lit(FLAG_LEGEND))
    return data.union(flags)


def write_cruises(m: DataFrame, out: str) -> None:
    """One wide data set per cruise with only the columns that hold data, all
    written by one job.  The variables of a line are gathered in maps: as many
    as the columns of its file."""
    pairs = lambda name, value: F.map_from_entries(F.array_compact(F.collect_list(F.when(value.isNotNull(), F.struct(name, value)))))
    wide = m.groupBy(*POSITION).agg(pairs(F.col("variable"), F.col("value").cast("string")).alias("values"),
                                    pairs(F.concat("variable", F.lit("_flag")), F.col("flag")).alias("flags"))
    cells = wide.withColumn("cells", F.map_concat("values", "flags")).drop("values", "flags")
    sinks.write_records(cells, out, ["cruise"], sort=["source_file", "line_no"], cells="cells")


def prepare_exports(spark: SparkSession, files: DataFrame, out: str) -> dict[str, str]:
    """Write measurements, a data set per cruise and both metadata tables."""
    paths = {k: f"{out}/{k}" for k in ("measurements", "cruises", "datasets", "variables")}
    measurements(files).write.parquet(paths["measurements"])
    m = spark.read.parquet(paths["measurements"])
    write_cruises(m, paths["cruises"])
    cruise_metadata(m).write.parquet(paths["datasets"])
    variable_drafts(m).write.parquet(paths["variables"])
    return paths


def prepare_transect_exports(spark: SparkSession, root: str) -> DataFrame:
    """Clean measurements of all transect exports; see :func:`prepare_exports`."""
    paths = prepare_exports(spark, read_table(spark, root, "transect_files"), fresh_dir(spark, "transects"))
    return spark.read.parquet(paths["measurements"]).select(
        "source_file", "line_no", "variable", "cruise", "station", "time", "lat", "lon", "depth", "value", "flag")
