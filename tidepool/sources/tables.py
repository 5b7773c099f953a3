"""Access to the stored input tables.

Each table is one Parquet dataset under a root folder.  Reads go through
``spark.read.parquet`` so projections and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OCEAN_TABLES = (
    "cruises", "catalog_terms", "underway_log", "bottle_samples", "ctd_scans",
    "submitted_rows", "dataset_sheets", "variable_sheets", "float_profiles",
    "grid_slices", "eddy_obs", "file_ledger",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table."""
    return spark.read.parquet(table_path(root, name))


def table_columns(df: DataFrame) -> list[tuple[str, str]]:
    """Column names with their Spark type names."""
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
