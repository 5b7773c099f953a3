"""Writing tables: sorted and partitioned layouts, versioned publication and
partition-scoped overwrite.

Stored Parquet folders cannot be updated in place, so replacing part of a
table means writing a complete new version and publishing it last.  A version
becomes visible only when its marker file exists; a reader always opens the
newest marked version, so a failed or half-written job is never seen.  There
is a single writer per table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under another name first, so that it appears whole or not at all."""
    folder, _, name = path.rpartition("/")
    fs, draft = _fs(spark, f"{folder}/../_drafts/{name}")
    out = fs.create(draft, True)
    out.write(text.encode())
    out.close()
    fs.mkdirs(_fs(spark, folder)[1])
    if not fs.rename(draft, _fs(spark, path)[1]):
        raise OSError(f"could not write {path}")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def write_sorted(df: DataFrame, path: str, sort: list[str], partition_by: list[str] | None = None,
                 mode: str = "overwrite") -> None:
    """Range-partition on the sort key (splitting a heavy key's rows across
    tasks by the following key columns), sort within files and write."""
    w = df.repartitionByRange(*sort).sortWithinPartitions(*sort).write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _in_folders(df: DataFrame, partition_by: list[str], sort: list[str] | None) -> DataFrame:
    """Rows placed so that a small folder value lands in one task and one file
    while a heavy one is split over several tasks: by ranges of the folder
    columns and the sort key, or without a sort key by the measured sizes."""
    if not sort:
        return df.hint("rebalance", *partition_by)
    order = [F.col(c) for c in (*partition_by, *sort)]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], sort: list[str] | None = None,
                      dynamic: bool = False) -> None:
    """Write with a folder per partition value.  With ``dynamic`` only the
    partitions present in ``df`` are replaced; others are left untouched."""
    (_in_folders(df, partition_by, sort).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
     .partitionBy(*partition_by).parquet(path))


def write_records(df: DataFrame, path: str, partition_by: list[str], sort: list[str], cells: str | None = None) -> None:
    """Write JSON lines with a folder per partition value, in one job however
    much the folders' columns differ.  Nulls are left out, and the entries of
    the map ``cells`` stand beside the other columns, so a reader of one folder
    sees only columns that hold data there."""
    own = F.to_json(F.struct(*[c for c in df.columns if c not in (*partition_by, cells)]))
    line = own
    if cells:
        more = F.to_json(F.map_filter(cells, lambda k, v: v.isNotNull()))
        inside = [F.substr(o, F.lit(2), F.length(o) - 2) for o in (own, more)]
        line = F.concat(F.lit("{"), F.concat_ws(",", *[F.when(i != "", i) for i in inside]), F.lit("}"))
    _in_folders(df, partition_by, sort).select(*partition_by, line.alias("value")).write.mode("overwrite").partitionBy(*partition_by).text(path)


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, df: DataFrame, table_root: str, partition_by: list[str] | None = None,
            sort: list[str] | None = None) -> str:
    """Write ``df`` as a new version of a table and mark it published once the
    write has fully succeeded.  Returns the version name."""
    ver = new_version()
    data = f"{table_root}/data/{ver}"
    w = df
    if sort:
        w = w.repartitionByRange(*sort).sortWithinPartitions(*sort)
    writer = w.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(data)
    touch(spark, f"{table_root}/_published/{ver}")
    return ver


def published_version(spark: SparkSession, table_root: str) -> str | None:
    vers = list_names(spark, f"{table_root}/_published")
    return vers[-1] if vers else None


def read_published(spark: SparkSession, table_root: str, schema=None) -> DataFrame | None:
    """The newest published version of a table, or None before the first."""
    ver = published_version(spark, table_root)
    if ver is None:
        if schema is not None:
            return spark.createDataFrame([], schema)
        return None
    return spark.read.parquet(f"{table_root}/data/{ver}")


def replace_by_key(stored: DataFrame | None, new_rows: DataFrame, key: list[str],
                   keys: DataFrame | None = None) -> DataFrame:
    """Delete-then-insert by key: stored rows whose key is not replaced, plus
    all new rows.  ``keys`` lists the replaced keys where the caller knows
    them; else they are read from the new rows, which computes those twice."""
    if stored is None:
        return new_rows
    if keys is None:
        keys = new_rows.select(*key).distinct()
    return stored.join(keys, key, "left_anti").unionByName(new_rows)
