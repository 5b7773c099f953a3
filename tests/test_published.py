"""Delimited files with quoted cells, and published copies against stored rows."""

from __future__ import annotations

import csv
import io
import math
import random

import pytest
from pyspark.sql import functions as F

from tidepool.functions.time import parse_time
from tidepool.plans import published, submissions
from tidepool.sources import delimited
from tidepool.sources.tables import read_table


def parsed(content):
    return [r for r in csv.reader(io.StringIO(content, newline=""), skipinitialspace=True) if any(c.strip() for c in r)]


def test_records_as_a_csv_reader_reads_them(spark):
    rng = random.Random(1)
    # made up: files whose cells hold everything that needs quotes
    files = []
    for k in range(60):
        rows = [["".join(rng.choices(['a', '"', ',', '\n', ' ', 'é'], k=rng.randint(0, 6))) for _ in range(3)] for _ in range(rng.randint(1, 5))]
        out = io.StringIO()
        csv.writer(out, lineterminator=rng.choice(["\n", "\r\n"]), quoting=csv.QUOTE_ALL).writerows([[" a", "b", "c "], *rows])
        files.append((k, out.getvalue()))
    files += [(100, "c , a\n1, \"x, \"\"y\"\"\nz\"\n\n2,\n"), (101, ""), (102, None), (103, "a,b"), (104, "b\n" + "w" * 50000 + "\n")]
    df = spark.createDataFrame(files, "k int, content string")
    got = {(r.k, r.line_no): (r.a, r.b, r.c) for r in delimited.read_records(df, ["a", "b", "c"]).collect()}
    want = {}
    for k, content in files[:60]:
        # every cell is quoted here, so a record is blank only if all its text is
        for n, row in enumerate(csv.reader(io.StringIO(content, newline="")), 1):
            if n > 1:
                want[k, n] = tuple(row)
    want |= {(100, 2): ('x, "y"\nz', None, "1"), (100, 3): ("", None, "2"), (104, 2): (None, "w" * 50000, None)}
    assert got == want


def close(name, a, b, times):
    if a == b:
        return True
    try:
        x, y = float(a), float(b)
        if abs(x - y) <= 1e-9 * max(abs(x), abs(y)):
            return True
    except (TypeError, ValueError):
        pass
    return name == "time" and times.get(a) is not None and times.get(a) == times.get(b)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_unequal_cells_of_published_copies(spark, which, request):
    root = request.getfixturevalue(which)
    rows = read_table(spark, root, "submitted_rows")
    names = [c for c in rows.columns if c not in ("submission", "line_no")]
    stored = {}
    for r in rows.distinct().collect():
        stored.setdefault(r.submission, {})[r.line_no] = {c: (r[c] or "").strip() or None for c in names}
    texts, want = set(), []
    copies = {}
    for f in read_table(spark, root, "submission_files").collect():
        head, *records = parsed(f.content)
        head = [h.strip() for h in head]
        copies[f.source_file] = f.submission, {n: dict(zip(head, (c.strip() or None for c in r))) for n, r in enumerate(records, 2)}
    texts = {line.get("time") for _, lines in copies.values() for line in lines.values()} | {
        line["time"] for lines in stored.values() for line in lines.values()}
    times = {r.t: r.p for r in spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_time(F.col("t")).alias("p")).collect()}
    for source, (submission, lines) in copies.items():
        own = stored.get(submission, {})
        for n in lines.keys() | own.keys():
            if n not in own or n not in lines:
                want.append((source, n, "line_no", submission, str(n) if n in lines else None, str(n) if n in own else None))
                continue
            want += [(source, n, c, submission, lines[n].get(c), own[n][c]) for c in names if not close(c, lines[n].get(c), own[n][c], times)]
    got = [tuple(r) for r in published.compare_published_copies(spark, root).collect()]
    assert want and sorted(got, key=str) == sorted(want, key=str)


def test_observation_files_load_as_the_sheets_do(spark, sf001):
    loaded = published.ingest_observation_files(spark, sf001)
    changed = published.compare_published_copies(spark, sf001).select("submission", "line_no").distinct()
    values = [c for c in published.OBSERVATION_COLUMNS if c != "source_file"]
    # lines without a difference hold the same observations as the stored sheets
    sheets = submissions.clean(spark, sf001, keep_extra=True).join(changed, ["submission", "line_no"], "left_anti")
    copied = read_table(spark, sf001, "submission_files").select("submission")
    want = sorted(map(tuple, sheets.join(copied, "submission").select(values).collect()), key=str)
    datasets = changed.withColumnRenamed("submission", "dataset")
    got = sorted(map(tuple, loaded.join(datasets, ["dataset", "line_no"], "left_anti").select(values).collect()), key=str)
    assert len(got) == len(want) and all(a[:3] == b[:3] and all(x == y or math.isclose(x, y) for x, y in zip(a[3:], b[3:]) if x is not None)
                                         for a, b in zip(got, want))


def test_files_without_a_position_are_listed(spark):
    files = spark.createDataFrame([("a", "s", "time,lat\n2020-01-01,1\n"), ("b", " s ", "lon , time,lat\n190,2020-01-01,5\n190,2020-01-01,5\n"),
                                   ("c", "s", None), ("d", "s", "")], "source_file string, submission string, content string")
    assert {tuple(r) for r in published.unreadable_files(files).collect()} == {("a", "no_column: lon"), ("c", "no_header"), ("d", "no_header")}
    assert [(r.source_file, r.line_no, r.dataset, r.lon, r.depth) for r in published.load_observations(files).orderBy("line_no").collect()] == [
        ("b", 2, "s", -170.0, None), ("b", 3, "s", -170.0, None)]
