"""Comma-separated files stored one per row, read as records.

A quoted cell may hold commas, line breaks and doubled quotes, so a file cannot
be cut at its line breaks.  Two regular expressions, one for a record and one
for a cell, do the whole reading; both move forward only, whatever the length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.numbers import has_text
from ..functions.text import trim_ws

_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
_CELL = rf" *+(?:{_QUOTED}[^,\n]*+|[^,\n]*+)"
RECORD = rf"({_CELL}(?:,{_CELL})*+)\n"
CELL = rf" *+({_QUOTED}|[^,]*+)[^,]*+,"


def records(content: Column) -> Column:
    """The records of a file, its header first; blank lines are none."""
    return F.filter(F.regexp_extract_all(F.concat(content, F.lit("\n")), F.lit(RECORD), F.lit(1)), has_text)


def cells(record: Column) -> Column:
    """The cells of a record, without the quotes around them and the spaces before them."""
    quoted = lambda c: c.startswith('"') & c.endswith('"') & (F.length(c) > 1)
    plain = lambda c: F.replace(F.substr(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))
    return F.transform(F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(CELL), F.lit(1)),
                       lambda c: F.when(quoted(c), plain(c)).otherwise(c))


def header(content: Column) -> Column:
    """The trimmed column names of a file; null without a header."""
    return F.transform(cells(F.get(records(content), F.lit(0))), trim_ws)


def read_records(files: DataFrame, columns: list[str], content: str = "content") -> DataFrame:
    """One row per record with ``line_no`` (the header is 1) and the named
    columns as text, wherever they stand in the file; null where it lacks them.
    The other columns of ``files`` are kept."""
    kept = [c for c in files.columns if c != content]
    whole = files.select(*kept, records(F.col(content)).alias("_records"))
    named = whole.select(*kept, F.transform(cells(F.get("_records", F.lit(0))), trim_ws).alias("_names"), "_records")
    rows = named.select(*kept, "_names", F.posexplode("_records").alias("_pos", "_record")).where("_pos > 0")
    split = rows.withColumn("_cells", cells(F.col("_record")))
    return split.select(*kept, (F.col("_pos") + 1).alias("line_no"),
                        *[F.get("_cells", F.array_position("_names", c).cast("int") - 1).alias(c) for c in columns])
