"""Data sets as stored files: loading delimited observation files, and
comparing published copies with the rows that they were made from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.numbers import parse_decimal
from ..functions.text import blank_to_null
from ..functions.time import parse_time
from ..operators import cleaning
from ..operators.cleaning import SUBMITTED_NUMERIC
from ..session import fresh_dir
from ..sources import delimited, sinks
from ..sources.tables import read_table

OBSERVATION_COLUMNS = ["source_file", "line_no", "dataset", "time", *SUBMITTED_NUMERIC]


def same_cell(name: str, a: Column, b: Column, tolerance: float = 1e-9) -> Column:
    """Whether two trimmed texts mean the same: equal texts, nearly equal
    numbers, or in the time column the same time in any accepted format."""
    x, y = parse_decimal(a), parse_decimal(b)
    same = a.eqNullSafe(b) | F.coalesce(F.abs(x - y) <= F.lit(tolerance) * F.greatest(F.abs(x), F.abs(y)), F.lit(False))
    return same | F.coalesce(parse_time(a) == parse_time(b), F.lit(False)) if name == "time" else same


def compare_copies(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Cells that differ between published files and the stored rows of their
    submission, matched by line number, with both texts.  A line on one side
    only gives one row, whose column is ``line_no``."""
    names = [c for c in rows.columns if c not in ("submission", "line_no")]
    texts = lambda side: F.struct(*[blank_to_null(F.col(c)).alias(c) for c in names]).alias(side)
    published = delimited.read_records(files.select("source_file", "submission", "content"), names).select(
        "source_file", "submission", "line_no", texts("published"))
    stored = cleaning.drop_copies(rows).join(files.select("source_file", "submission"), "submission").select(
        "source_file", "submission", "line_no", texts("stored"))
    both = published.join(stored, ["source_file", "submission", "line_no"], "full_outer")
    entry = lambda name, a, b: F.struct(F.lit(name).alias("column_name"), a.alias("published"), b.alias("stored"))
    line, none = F.col("line_no").cast("string"), F.lit(None).cast("string")
    unequal = F.array_compact(F.array(*[
        F.when(~same_cell(c, F.col(f"published.{c}"), F.col(f"stored.{c}")), entry(c, F.col(f"published.{c}"), F.col(f"stored.{c}")))
        for c in names]))
    found = (F.when(F.col("stored").isNull(), F.array(entry("line_no", line, none)))
             .when(F.col("published").isNull(), F.array(entry("line_no", none, line))).otherwise(unequal))
    return both.select("source_file", "line_no", "submission", F.explode(found).alias("d")).select(
        "source_file", "line_no", "d.column_name", "submission", "d.published", "d.stored")


def compare_published_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every published copy of a submission against the submission's stored rows."""
    return compare_copies(read_table(spark, root, "submission_files"), read_table(spark, root, "submitted_rows"))


def unreadable_files(files: DataFrame) -> DataFrame:
    """Files that cannot be loaded, with the reason: no header, or no column for a time or position."""
    names = files.select("source_file", delimited.header(F.col("content")).alias("names"))
    missing = F.filter(F.array(*[F.lit(c) for c in ("time", "lat", "lon")]), lambda c: ~F.array_contains("names", c))
    reason = F.when(F.col("names").isNull(), "no_header").when(F.size(missing) > 0, F.concat(F.lit("no_column: "), F.array_join(missing, ", ")))
    return names.select("source_file", reason.alias("reason")).where("reason is not null")


def load_observations(files: DataFrame) -> DataFrame:
    """Typed observations of delimited files, by the rules for submitted sheets."""
    text = delimited.read_records(files.select("source_file", "submission", "content"), ["time", *SUBMITTED_NUMERIC])
    return cleaning.valid_position(cleaning.parse_submitted(text, extra=("source_file",))).select(*OBSERVATION_COLUMNS)


def ingest_observation_files(spark: SparkSession, root: str) -> DataFrame:
    """Load every stored observation file into one table per dataset; the
    files that cannot be loaded are listed beside them."""
    files, out = read_table(spark, root, "submission_files"), fresh_dir(spark, "observation_files")
    unreadable_files(files).write.parquet(f"{out}/unreadable")
    sinks.write_partitioned(load_observations(files), f"{out}/observations", ["dataset"], sort=["time", "lat", "lon", "depth"])
    stored = spark.read.schema("source_file string, line_no int, dataset string, time timestamp_ntz, "
                               + ", ".join(f"{c} double" for c in SUBMITTED_NUMERIC)).parquet(f"{out}/observations")
    return stored.select(*OBSERVATION_COLUMNS)
