"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has four segments of 16 bits.  Of two fingerprints that differ in
at most two bits, call the last segment that differs free: the other three then
differ in one bit at most, which lies before the free one.  So there is a table
for each free segment, keyed by the other three.  Each fingerprint looks up its
own key and those with one more bit set in a segment before the free one; of
two keys that differ in a bit, one has it unset and finds the other.  The full
distance of each match is checked.

Documents of equal fingerprints count as one, and a key holds at most 65,536
distinct fingerprints, however many copies a corpus has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.jaccard_join import components
from tidepool.session import fresh_dir

SEGMENT, SEGMENTS = 16, 4
HASH_SEED = 42
#: Parts of a text of about a million bytes that end with a whole word.
_PARTS = re.compile(rb"(?s).{1,1048576}[^\x20\x09-\x0D]*")


def word_runs(data: bytes, width: int) -> Iterator[list[bytes]]:
    """All runs of ``width`` words (A-Z in lower case, joined by a space), part by part; fewer words form one run."""
    carried: list[bytes] = []
    short = True
    for part in _PARTS.findall(data):
        words = carried + part.lower().split()
        if len(words) >= width:
            short = False
            yield [b" ".join(run) for run in zip(*(words[k:] for k in range(width)))]
            words = words[len(words) - width + 1:]
        carried = words
    if short and carried:
        yield [b" ".join(carried)]


def fingerprint(data: bytes, width: int = 3) -> int:
    """64 bits, each set if more than half of the runs' hashes have it set; 0 without words."""
    ones, n = np.zeros(64, np.int64), 0
    for runs in word_runs(data, width):
        hashes = np.array([xxhash.xxh64_intdigest(run, HASH_SEED) for run in runs], "<u8")
        for at in range(0, len(hashes), 1 << 16):
            some = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def lookups(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Free segment, key and fingerprint of every table entry and lookup, and which are entries."""
    parts = []
    for free in range(SEGMENTS):
        keys = marks & ~np.uint64(((1 << SEGMENT) - 1) << (free * SEGMENT))
        parts.append((free, keys, marks, True))
        for bit in range(free * SEGMENT):
            unset = (marks >> np.uint64(bit)) & np.uint64(1) == 0
            parts.append((free, keys[unset] | np.uint64(1 << bit), marks[unset], False))
    sizes = [len(keys) for _, keys, _, _ in parts]
    return (np.repeat(np.array([p[0] for p in parts], np.int8), sizes), np.concatenate([p[1] for p in parts]).view(np.int64),
            np.concatenate([p[2] for p in parts]).view(np.int64), np.repeat([p[3] for p in parts], sizes))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def close_pairs(marks: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints ``mark`` that differ in 1 to ``distance`` bits (2 at most)."""
    if not 0 <= distance <= 2:
        raise ValueError("fingerprints are linked at a distance of 0, 1 or 2 bits")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                some = np.array(batch.column(0).slice(at, 2000), np.int64).view(np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in lookups(some)], names=["free", "key", "mark", "entry"])

    found = marks.select("mark").mapInArrow(searched, "free byte, key long, mark long, entry boolean")
    entries = found.where("entry").select("free", "key", F.col("mark").alias("b"))
    pairs = found.select("free", "key", F.col("mark").alias("a"), "entry").join(entries, ["free", "key"])
    # equal keys meet from both sides, keys one bit apart from one side only
    once = (F.col("a") < F.col("b")) | ~F.col("entry")
    return pairs.where(once & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).where("a <> b").select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: key, fingerprint (16 hexadecimal digits), component_id.

    Documents link if their fingerprints differ in at most ``distance`` bits.
    ``component_id`` is the smallest key that links reach, the own one
    included.  Null texts and texts without words have fingerprint 0, which
    links like any other.  Keys may repeat; null keys are never the smallest,
    unless a component has no other.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(data.as_py() or b"", width) for data in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(marks, np.uint64).view(np.int64))],
                                             names=["key", "mark"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("data"))
    sketches = _stored(rows.mapInArrow(marked, f"key {key_type}, mark long"), "fingerprints")
    distinct = sketches.groupBy("mark").agg(F.min("key").alias("key"))
    roots = components(close_pairs(distinct, distance)).withColumnRenamed("node", "mark")
    rooted = distinct.join(roots, "mark", "left").withColumn("root", F.coalesce("root", "mark"))
    smallest = rooted.groupBy("root").agg(F.min("key").alias("component_id"))
    labels = rooted.join(smallest, "root").select("mark", "component_id")
    return sketches.join(labels, "mark").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")
