"""Small helpers for tests that build their own input tables."""

from __future__ import annotations

import os
import tempfile


def scratch_dir(prefix: str = "tidepool-test-") -> str:
    return tempfile.mkdtemp(prefix=prefix)


def write_table(spark, root: str, name: str, rows, schema) -> str:
    """Store ``rows`` as the table ``name`` under ``root``."""
    path = os.path.join(root, f"{name}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def collect(df, order=None):
    rows = [r.asDict(recursive=True) for r in df.collect()]
    if order:
        rows.sort(key=lambda r: tuple((r[c] is None, r[c]) for c in order))
    return rows
