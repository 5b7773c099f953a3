"""Profiling floats: the level table, its statistics, quarantine of bad
files, type narrowing, space-time subsets and climatologies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.text import decode_bytes, trim_ws
from ..operators import cleaning, stats
from ..session import fresh_dir
from ..sources import sinks
from ..sources.tables import read_table

LEVEL_COLUMNS = ["platform", "cycle", "level", "time", "lat", "lon", "depth", "temp", "psal", "doxy",
                 "temp_qc", "psal_qc", "data_mode", "year", "month", "week", "dayofyear"]
NUMERIC_LEVEL_COLUMNS = ["platform", "cycle", "level", "depth", "temp", "psal", "doxy", "year", "month", "week",
                         "dayofyear"]


def levels(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.float_levels(read_table(spark, root, "float_profiles")).select(*LEVEL_COLUMNS)


def float_slice_stats_of(lv: DataFrame) -> DataFrame:
    return stats.column_stats(lv, ["platform"], ["temp", "psal"], time_col="time").select(
        "platform", "column_name", "n_rows", "time_min", "time_max", "n", "mean", "std", "min", "max")


def process_floats(spark: SparkSession, root: str, out: str, whole_files: bool = False) -> dict[str, str]:
    """Core and biogeochemical float files to one level table, written by
    year and month and sorted by platform, cycle and level, with per-float
    slice statistics and the quarantine list of files that cannot load.

    With ``whole_files`` no listed file is loaded; else files whose arrays or
    flags differ in length still give their levels."""
    prof = read_table(spark, root, "float_profiles")
    paths = {k: f"{out}/{k}" for k in ("levels", "slice_stats", "quarantine")}
    cleaning.float_file_problems(prof).write.mode("overwrite").parquet(paths["quarantine"])
    if whole_files:
        prof = prof.join(spark.read.parquet(paths["quarantine"]), "source_file", "left_anti")
    lv = cleaning.float_levels(prof).select(*LEVEL_COLUMNS)
    sinks.write_partitioned(lv, paths["levels"], ["year", "month"], sort=["platform", "cycle", "level"])
    stored = spark.read.parquet(paths["levels"])
    float_slice_stats_of(stored).write.mode("overwrite").parquet(paths["slice_stats"])
    return paths


def float_profile_levels(spark: SparkSession, root: str) -> DataFrame:
    """Process the float files (see :func:`process_floats`) and return the levels."""
    paths = process_floats(spark, root, fresh_dir(spark, "float_levels"))
    return spark.read.parquet(paths["levels"]).select(*LEVEL_COLUMNS)


def float_slice_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-float temperature and salinity statistics with level count and time range."""
    return float_slice_stats_of(levels(spark, root))


def quarantine_float_files(spark: SparkSession, root: str) -> DataFrame:
    """Float files that cannot be loaded, with the first reason; only the rest
    load, as in :func:`float_profile_levels`."""
    paths = process_floats(spark, root, fresh_dir(spark, "float_levels"), whole_files=True)
    return spark.read.parquet(paths["quarantine"])


_INT_RANGES = (("tinyint", -128, 127), ("smallint", -32768, 32767), ("int", -2 ** 31, 2 ** 31 - 1))


def narrowest_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, target_type): the smallest signed integer type holding a
    column whose values are all whole, judged over the whole table in one
    aggregate; double otherwise; the declared type when the column is empty."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(c).alias(f"n__{c}"), F.min(v).alias(f"lo__{c}"), F.max(v).alias(f"hi__{c}"),
                 F.count_if(v != F.floor(v)).alias(f"f__{c}")]
    wide = df.agg(*aggs)
    items = []
    declared = dict(df.dtypes)
    for c in columns:
        lo, hi = F.col(f"lo__{c}"), F.col(f"hi__{c}")
        t = F.when(F.col(f"n__{c}") == 0, F.lit(declared[c])).when(F.col(f"f__{c}") > 0, F.lit("double"))
        for name, a, b in _INT_RANGES:
            t = t.when((lo >= a) & (hi <= b), F.lit(name))
        t = t.otherwise(F.lit("bigint"))
        items.append(F.struct(F.lit(c).alias("column_name"), t.alias("target_type")))
    return wide.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def downcast_numeric_types(spark: SparkSession, root: str) -> DataFrame:
    """Narrowest signed type of every numeric column of the float level table."""
    return narrowest_types(levels(spark, root), NUMERIC_LEVEL_COLUMNS)


def downcast(df: DataFrame, types: DataFrame) -> DataFrame:
    """Cast columns to the types chosen by :func:`narrowest_types` (a
    schema-sized result, collected to build the projection)."""
    chosen = {r["column_name"]: r["target_type"] for r in types.collect()}
    return df.select(*[F.col(c).cast(chosen[c]).alias(c) if c in chosen else F.col(c) for c in df.columns])


def subset(df: DataFrame, time=None, lat=None, lon=None, depth=None, variables=None,
           keys=("platform", "cycle", "level", "time", "lat", "lon", "depth")) -> DataFrame:
    """Space-time box and variable selection; every bound is inclusive and a
    longitude range whose minimum exceeds its maximum wraps across 180°.
    Rows missing a bounded coordinate are outside."""
    cond = F.lit(True)
    for name, rng in (("time", time), ("lat", lat), ("depth", depth)):
        if rng is not None:
            lo, hi = rng
            cond = cond & F.col(name).between(F.lit(lo), F.lit(hi))
    if lon is not None:
        lo, hi = lon
        cond = cond & ((F.col("lon") >= lo) | (F.col("lon") <= hi) if lo > hi else F.col("lon").between(lo, hi))
    cols = list(keys) + list(variables or [])
    return df.where(cond).select(*cols)


def space_time_subset(spark: SparkSession, root: str) -> DataFrame:
    """A box across the dateline (170°E to 150°W), 30°S-40°N, 0-200 dbar,
    November 2019 to March 2020, temperature only."""
    ts = lambda s: F.lit(s).cast("timestamp_ntz")
    return subset(levels(spark, root), time=(ts("2019-11-01 00:00:00"), ts("2020-03-31 23:59:59")),
                  lat=(-30, 40), lon=(170, -150), depth=(0, 200), variables=["temp"])


def float_depth_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature and salinity per calendar month, 10° latitude band and
    100 dbar depth bin."""
    lv = levels(spark, root)
    return (lv.groupBy("month", (F.floor(F.col("lat") / 10) * 10).cast("int").alias("lat_band"),
                       (F.floor(F.col("depth") / 100) * 100).cast("int").alias("depth_bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("temp").alias("temp_mean"), F.avg("psal").alias("psal_mean"),
                 F.count_distinct("platform", "cycle").alias("n_profiles")))


def decode_float_text(spark: SparkSession, root: str) -> DataFrame:
    """Byte-string identifiers of float files as clean text."""
    p = cleaning.drop_copies(read_table(spark, root, "float_profiles").select(
        "source_file", "platform_number", "project_name"))
    return p.select("source_file", trim_ws(decode_bytes(F.col("platform_number"))).alias("platform"),
                    trim_ws(decode_bytes(F.col("project_name"))).alias("project"))
