"""Monthly releases of the profiling-float data, and copies of datasets in several stores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.numbers import finite
from ..operators import cleaning, stats
from ..session import fresh_dir
from ..sources import buckets, sinks
from ..sources.buckets import Change
from ..sources.tables import read_table
from .floats import LEVEL_COLUMNS

FLOAT_DATASETS = ("core", "bgc")
FLOAT_VARIABLES = ["depth", "temp", "psal", "doxy"]
KEPT_RELEASES = 3
RELEASES = "dataset string, release string, path string"
RELEASE_STATS = ("dataset string, column_name string, n long, mean double, std double, min double, q25 double, q50 double, q75 double, "
                 "max double, time_min timestamp_ntz, time_max timestamp_ntz")


def release_floats(spark: SparkSession, profiles: DataFrame, store: str, release: str) -> None:
    """Publish the level tables of core and biogeochemical floats under
    ``store`` and enter both in its catalog.

    The tables are sorted by time, lat, lon and depth.  Statistics are made per
    source file, stored with the release, and merged into those of each
    dataset; levels flagged bad count in neither.  The catalog keeps the latest
    releases; the files of retired ones stay.
    """
    more = {"source_file": F.col("source_file"), "dataset": F.when(F.col("doxy").isNotNull(), "bgc").otherwise("core"),
            "pres_qc": F.substring("pres_qc", F.col("level") + 1, F.lit(1))}
    levels = cleaning.float_levels(profiles, more).where(finite(F.col("depth")) & (F.col("depth") < 99999))
    columns, path = [*LEVEL_COLUMNS, *more], f"{store}/releases/{release}"
    sinks.write_sorted(levels.select(columns), path, ["dataset", "time", "lat", "lon", "depth"], partition_by=["dataset"])
    # reading with merged schemas looks at every file, and fails if two disagree
    published = spark.read.option("mergeSchema", "true").parquet(path)
    if sorted(published.columns) != sorted(columns):
        raise ValueError(f"the files of release {release} have other columns than the table")
    stats.slice_sketches(published.where("pres_qc is distinct from '4'"), ["dataset", "source_file"], FLOAT_VARIABLES).write.parquet(
        f"{path}_slices")
    described = stats.merge_slice_sketches(spark.read.parquet(f"{path}_slices"), ["dataset"])
    entries = spark.createDataFrame([(d, release, f"{path}/dataset={d}") for d in FLOAT_DATASETS], RELEASES).join(
        described.select("dataset").distinct(), "dataset", "left_semi")
    earlier = buckets.read(spark, f"{store}/catalog", "releases", RELEASES).where(F.col("release") != release)
    every = earlier.unionByName(entries)
    newest = every.groupBy("dataset").agg(F.slice(F.sort_array(F.collect_set("release"), asc=False), 1, KEPT_RELEASES).alias("kept"))
    current = every.join(newest, "dataset").where(F.array_contains("kept", F.col("release"))).select(every.columns)
    buckets.apply(spark, f"{store}/catalog", {"releases": Change(current), "stats": Change(described)})


def release_float_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Publish a release of all stored profiles and return its statistics."""
    store = fresh_dir(spark, "float_releases")
    release_floats(spark, read_table(spark, root, "float_profiles"), store, "release_1")
    return buckets.read(spark, f"{store}/catalog", "stats", RELEASE_STATS)


# ------------------------------------------------------------------ copies

def fingerprints(df: DataFrame, by: str) -> DataFrame:
    """Per value of ``by`` the number of rows and two sums of row hashes.  The
    order of the rows does not matter; a repeated row counts as often as it
    stands there, and a null is not the same as a missing hash."""
    columns = sorted(c for c in df.columns if c != by)
    cells = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    total = lambda *salt: F.sum(F.xxhash64(*salt, *cells).cast("decimal(38,0)"))
    return df.groupBy(by).agg(F.count("*").alias("n_rows"), total().alias("sum_a"), total(F.lit(1)).alias("sum_b"))


def replicate(spark: SparkSession, df: DataFrame, stores: list[str], by: str = "dataset") -> None:
    """Write every dataset to each store, with the list of its datasets."""
    for store in stores:
        sinks.write_partitioned(df, f"{store}/rows", [by])
        df.select(by).distinct().write.parquet(f"{store}/names")


def check_replicas(originals: DataFrame, stores: dict[str, str], by: str = "dataset") -> DataFrame:
    """One row per dataset and store with the rows found there and a status:
    ``missing``, ``changed`` or ``same``.  Original and copy are each read once
    and never joined row by row."""
    spark, own = originals.sparkSession, fingerprints(originals, by)

    def judged(name: str, path: str) -> DataFrame:
        held = spark.read.schema(originals.schema).parquet(f"{path}/rows")
        copy = fingerprints(held.select(originals.columns), by).withColumnsRenamed({"n_rows": "n", "sum_a": "a", "sum_b": "b"})
        listed = spark.read.parquet(f"{path}/names").withColumn("listed", F.lit(True))
        both = own.join(listed, by, "left").join(copy, by, "left")
        same = (F.col("n_rows") == F.col("n")) & (F.col("sum_a") == F.col("a")) & (F.col("sum_b") == F.col("b"))
        return both.select(by, F.lit(name).alias("store"), F.when(F.col("listed"), F.coalesce("n", F.lit(0))).alias("n_rows"),
                           F.when(F.col("listed").isNull(), "missing").when(same, "same").otherwise("changed").alias("status"))

    return reduce(DataFrame.unionByName, [judged(name, path) for name, path in stores.items()])
