"""Tables in hash buckets, changed together.

A store holds several tables.  A change writes new folders, only for the
buckets that it touches, and then a manifest that lists the folders of every
bucket of every table.  Readers follow the newest manifest, so they see all of
a change or nothing of it, and a job that fails half-way leaves the store as it
was.  There is a single writer per store; folders of earlier manifests stay.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import sinks

BUCKETS = 32
#: Folders of one bucket, from which on a change merges them.
CROWDED = 16


@dataclass
class Change:
    """New rows of a table, placed by the hash of the columns ``by``; without
    any, the table is one bucket.

    The rows replace the buckets named in ``touched``, or the whole table if it
    is None.  With ``append`` they are added to what the table holds.
    """
    rows: DataFrame
    by: tuple[str, ...] = ()
    touched: list[int] | None = None
    append: bool = False


def bucket(*by: str) -> Column:
    return F.pmod(F.xxhash64(*by), F.lit(BUCKETS)).cast("int") if by else F.lit(0)


def touched(rows: DataFrame, *by: str) -> list[int]:
    """The buckets that the rows belong to: at most as many numbers as there are buckets."""
    return sorted(r[0] for r in rows.select(bucket(*by)).distinct().collect())


def _manifest(spark: SparkSession, root: str) -> dict[str, dict[str, list[str]]]:
    names = sinks.list_names(spark, f"{root}/_manifests")
    return json.loads(spark.read.text(f"{root}/_manifests/{names[-1]}", wholetext=True).first()[0]) if names else {}


def _read(spark: SparkSession, root: str, table: str, schema, folders: dict[str, list[str]]) -> DataFrame:
    paths = [f"{root}/{table}/in_version={v}/in_bucket={b}" for b, versions in folders.items() for v in versions]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*paths).drop("in_version", "in_bucket")


def read(spark: SparkSession, root: str, table: str, schema, only: list[int] | None = None) -> DataFrame:
    """The table as of the last change, or only some of its buckets; empty before the first."""
    folders = _manifest(spark, root).get(table, {})
    return _read(spark, root, table, schema, {b: v for b, v in folders.items() if only is None or int(b) in only})


def apply(spark: SparkSession, root: str, changes: dict[str, Change]) -> None:
    """Make all changes visible at once."""
    now, version = _manifest(spark, root), sinks.new_version()
    for table, change in changes.items():
        rows, folders = change.rows, now.get(table, {})
        if change.append:
            merged = {b: v for b, v in folders.items() if len(v) >= CROWDED}
            if merged:
                rows = rows.unionByName(_read(spark, root, table, rows.schema, merged))
            kept = {b: v for b, v in folders.items() if b not in merged}
        else:
            kept = {b: v for b, v in folders.items() if change.touched is not None and int(b) not in change.touched}
        path = f"{root}/{table}/in_version={version}"
        sinks.write_partitioned(rows.withColumn("in_bucket", bucket(*change.by)), path, ["in_bucket"])
        written = [n.removeprefix("in_bucket=") for n in sinks.list_names(spark, path) if n.startswith("in_bucket=")]
        now[table] = kept | {b: [*kept.get(b, []), version] for b in written}
    sinks.write_text(spark, f"{root}/_manifests/{version}", json.dumps(now))
