"""Removal of long byte strings that stand more than once in a corpus.

Every window of ``width`` bytes has an anchor: its half-width string with the
smallest hash.  Equal windows have equal anchors, so only text around equal
anchors must be compared.  Neighbouring windows with one anchor form a span;
spans whose anchor stands nowhere else are dropped at once.
Spans that are equal as a whole are repeated as a whole; the few that share
only their anchor, at the edges of a repeated passage, are opened and compared
window by window.  All comparisons are joins and counts of hashes, which Spark
sorts and spills; no task needs more than its own documents.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import fresh_dir

#: Bytes of one document hashed at once.
PIECE = 1 << 20
_POSITION = np.uint64((1 << 24) - 1)
_FACTOR = 0x9E3779B97F4A7C15
SPAN = "first int, last int, anchor long, cover long"


@lru_cache(maxsize=1)
def _powers(size: int = PIECE + (1 << 16)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, powers of an odd factor, and their inverses modulo 2**64."""
    ones = np.full(size, _FACTOR, np.uint64)
    ones[0] = 1
    back = np.full(size, pow(_FACTOR, -1, 1 << 64), np.uint64)
    back[0] = 1
    numbers = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64)
    return numbers * np.uint64(2) + np.uint64(1), np.cumprod(ones), np.cumprod(back)


class Hashes:
    """Hashes of any substrings of a piece of text."""

    def __init__(self, data: np.ndarray):
        numbers, powers, self.back = _powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(numbers[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.back[starts]

    def windows(self, width: int) -> np.ndarray:
        n = len(self.sums) - width
        return (self.sums[width:] - self.sums[:n]) * self.back[:n]


def _pieces(data: bytes, width: int):
    """(offset, bytes) such that each window of ``width`` bytes starts in exactly one piece."""
    for at in range(0, len(data) - width + 1, PIECE):
        yield at, np.frombuffer(data, np.uint8, min(PIECE + width - 1, len(data) - at), at)


def spans(data: bytes, width: int) -> list[np.ndarray]:
    """First and last window of each span, and the hashes of its anchor and of all its bytes."""
    parts = [[np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)] * 2]
    half = width // 2
    for offset, piece in _pieces(data, width):
        hashes = Hashes(piece)
        grams, n = hashes.windows(half), len(piece) - width + 1
        lowest = (grams * np.uint64(_FACTOR) & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        reach, wanted = 1, width - half + 1
        while 2 * reach <= wanted:
            lowest = np.minimum(lowest[:-reach], lowest[reach:])
            reach *= 2
        anchor = (np.minimum(lowest[:n], lowest[wanted - reach:wanted - reach + n]) & _POSITION).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
        last = np.concatenate([first[1:] - 1, [n - 1]])
        cover = hashes.of(first, last + width) * np.uint64(_FACTOR) + (last - first).astype(np.uint64)
        parts.append([first + offset, last + offset, grams[anchor[first]], cover])
    return [np.concatenate(column) for column in zip(*parts)]


def window_hashes(data: bytes, opened: list[dict], width: int) -> list[np.ndarray]:
    """Start and hash of all windows in the opened spans.  A row that stands twice in the corpus gives them twice."""
    parts = [[np.zeros(0, np.int64), np.zeros(0, np.uint64)]]
    for offset, piece in _pieces(data, width):
        own = [s for s in opened if offset <= s["first"] < offset + PIECE]
        if own:
            at = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in own])
            parts.append([at, Hashes(piece).of(at - offset, at - offset + width)])
    return [np.concatenate(column) for column in zip(*parts)]


def cut(data: bytes, repeated: list[dict]) -> tuple[bytes, list[dict]]:
    """The bytes outside all intervals, and the intervals merged."""
    merged: list[dict] = []
    for interval in sorted(repeated, key=lambda r: r["start"]):
        if merged and interval["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], interval["end"])
        else:
            merged.append({"start": interval["start"], "end": interval["end"]})
    edges = [0, *[e for m in merged for e in (m["start"], m["end"])], len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), merged


def _columns(batch: pa.RecordBatch, names: list[str], counts: list[int], **found) -> pa.RecordBatch:
    """The named columns repeated for each row's results, and the results."""
    rows = pa.array(np.repeat(np.arange(batch.num_rows), counts))
    old = {n: batch.column(n).take(rows) for n in names}
    return pa.RecordBatch.from_pydict(old | {n: pa.array(v) for n, v in found.items()})


def _stored(df: DataFrame, path: str) -> DataFrame:
    """The rows written to shared storage and read again, so that they are computed once."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _meeting(found: DataFrame) -> DataFrame:
    """The spans whose anchor stands elsewhere too; no other span can hold a repeated window.

    All spans are on disk only until these are chosen.
    """
    spark = found.sparkSession
    path = fresh_dir(spark, "all_spans")
    found = _stored(found, path)
    anchors = found.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1").select("anchor")
    # read from storage, the join can split a very frequent anchor over tasks; behind the count it could not
    anchors = _stored(anchors, fresh_dir(spark, "shared_anchors"))
    meeting = _stored(found.join(anchors, "anchor"), fresh_dir(spark, "meeting_spans"))
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return meeting


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 400) -> DataFrame:
    """Removes each byte under a string of ``width`` bytes that also starts elsewhere in the corpus.

    Returns per row: key, n_bytes, ``kept`` (the remaining UTF-8 bytes, which
    may end inside a character) and ``removed`` (structs start, end in bytes,
    as few as possible).  All strings are judged on the input; none crosses
    documents.  Null texts count as empty; texts shorter than ``width`` stay
    whole.  Keys may repeat or be null.
    """
    key_type = docs.schema[key].dataType.simpleString()
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    # rows of equal key and text lose the same bytes and share a number
    rows = docs.select(F.xxhash64(F.col(key), data).alias("row"), F.col(key).alias("key"), data.alias("data"))

    def find_spans(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                found = [spans(d, width) for d in some.column("data").to_pylist()]
                first, last, anchor, cover = (np.concatenate(c) for c in zip(*found))
                yield _columns(some, ["row"], [len(f[0]) for f in found], first=first.astype(np.int32), last=last.astype(np.int32),
                               anchor=anchor.view(np.int64), cover=cover.view(np.int64))

    long_enough = rows.where(F.length("data") >= width).select("row", "data")
    found = _meeting(long_enough.mapInArrow(find_spans, f"row long, {SPAN}"))
    alike = _stored(found.groupBy("cover").agg(F.min("anchor").alias("anchor"), F.count("*").alias("places"),
                                               F.min(F.struct("row", "first", "last")).alias("one")),
                    fresh_dir(docs.sparkSession, "repeated_covers"))
    whole = found.select("cover", "row", "first", "last").join(alike.where("places > 1").select("cover"), "cover")
    # spans that share an anchor but not all their bytes; one of each kind is enough to compare
    per_anchor = Window.partitionBy("anchor")
    mixed = alike.withColumns({"kinds": F.count("*").over(per_anchor), "fewest": F.min("places").over(per_anchor)})
    opened = mixed.where("kinds > 1 and fewest = 1").groupBy(F.col("one.row").alias("opened_row")).agg(
        F.collect_list(F.struct("one.first", "one.last")).alias("opened"))

    def find_windows(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                some = batch.slice(at, 100)
                pairs = zip(some.column("data").to_pylist(), some.column("opened").to_pylist())
                windows = [window_hashes(d, o, width) for d, o in pairs]
                start, hashes = (np.concatenate(c) for c in zip(*windows))
                yield _columns(some, ["row"], [len(w[0]) for w in windows], start=start, hash=hashes.view(np.int64))

    windows = rows.join(opened, rows["row"] == opened["opened_row"]).mapInArrow(find_windows, "row long, start long, hash long")
    windows = windows.withColumn("places", F.count("*").over(Window.partitionBy("hash"))).where("places > 1")
    # windows that start less than ``width`` apart overlap, so the first and last of a stretch bound what goes
    edges = windows.groupBy("row", F.floor(F.col("start") / width)).agg(F.min("start").alias("first"), F.max("start").alias("last"))

    interval = F.struct(F.col("first").cast("long").alias("start"), (F.col("last") + width).cast("long").alias("end")).alias("interval")
    repeated = whole.select("row", interval).unionByName(edges.select("row", interval))
    repeated = repeated.groupBy(F.col("row").alias("cut_row")).agg(F.collect_set("interval").alias("repeated"))

    def cut_rows(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                data = some.column("data").to_pylist()
                done = [cut(d, r or []) for d, r in zip(data, some.column("repeated").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [some.column("key"), pa.array(map(len, data), pa.int64()), pa.array([k for k, _ in done], pa.binary()),
                     pa.array([r for _, r in done], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    names=[key, "n_bytes", "kept", "removed"])

    return rows.join(repeated, rows["row"] == repeated["cut_row"], "left").mapInArrow(
        cut_rows, f"`{key}` {key_type}, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")
