"""File-structure checks on incoming gridded and float files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.text import decode_bytes, trim_ws
from ..sources import paths
from ..sources.tables import read_table


def _signature(fields: list[tuple[str, str, Column | None]]) -> Column:
    """Sorted 'name:type' entries of the fields present (non-null) in a file;
    arrays carry their length, so a changed grid shape is a changed type."""
    parts = []
    for name, typ, size in fields:
        label = F.concat(F.lit(f"{name}:{typ}"), F.concat(F.lit("["), size.cast("string"), F.lit("]"))) if size is not None \
            else F.lit(f"{name}:{typ}")
        parts.append(F.when(F.col(name).isNotNull(), label))
    return F.array_sort(F.array_compact(F.array(*parts)))


def file_signatures(df: DataFrame, dataset: Column, order: Column, empty: Column,
                    exclude: tuple = ("source_file", "issued")) -> DataFrame:
    fields = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        typ = f.dataType.simpleString()
        size = F.size(f.name) if typ.startswith("array") and f.name in ("lat", "lon") else None
        fields.append((f.name, typ, size))
    return df.select("source_file", dataset.alias("dataset"), order.alias("_order"),
                     _signature(fields).alias("signature"), empty.alias("empty"))


def drift(sig: DataFrame) -> DataFrame:
    """Files whose present columns or their types differ from the oldest
    file of the dataset, and empty files."""
    base = sig.groupBy("dataset").agg(F.min_by("signature", F.struct("_order", "source_file")).alias("baseline"))
    j = sig.join(base, "dataset")
    names = lambda a: F.transform(a, lambda e: F.substring_index(e, ":", 1))
    issue = F.array_compact(F.array(
        F.when(F.col("empty"), F.lit("empty")),
        F.when(F.array_sort(names(F.col("signature"))) != F.array_sort(names(F.col("baseline"))), F.lit("columns")),
        F.when((F.array_sort(names(F.col("signature"))) == F.array_sort(names(F.col("baseline"))))
               & (F.col("signature") != F.col("baseline")), F.lit("types"))))
    return j.select("dataset", "source_file", F.explode(issue).alias("issue"),
                    F.array_join(F.array_except("signature", "baseline"), ",").alias("found"),
                    F.array_join(F.array_except("baseline", "signature"), ",").alias("expected"))


def check_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Schema drift and empty files among gridded files (a dataset is a
    product, level and tile stream, oldest by file date then issue) and float
    files (a dataset is one float in one processing mode, since adjusted
    values exist only in some modes; oldest by cycle)."""
    g = read_table(spark, root, "grid_slices")  # holds no repeated (source_file, issued)
    gs = file_signatures(
        g,
        F.concat_ws("/", "product", "level", paths.tile(F.col("source_file")).cast("string")),
        F.struct(paths.ydoy_date(F.col("source_file")), F.col("issued")),
        F.coalesce(F.size(F.filter("cell_values", lambda v: v.isNotNull())) == 0, F.lit(True)))
    f = read_table(spark, root, "float_profiles")
    # copies of a file give equal signature rows, removed after the (narrow) signature
    fs = file_signatures(
        f, F.concat_ws("/", F.lit("float"), trim_ws(decode_bytes(F.col("platform_number"))), F.col("data_mode")),
        F.struct(F.col("cycle_number"), F.col("juld")),
        F.coalesce(F.size("pres") == 0, F.lit(True))).distinct()
    return drift(gs.select(*fs.columns)).unionByName(drift(fs))
