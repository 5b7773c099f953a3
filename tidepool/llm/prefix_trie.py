"""The trie of all conversation beginnings, built as a burst trie.

A conversation is a path of turn ids.  Equal paths count as one.  All paths
start in one container.  A container with too many turns bursts: the turns that
all its paths share become nodes above it, and its paths move to containers of
their own by the next turn id.  What remains fits in a task each: the paths of a
container are sorted and swept once, and every node is where a path leaves the
one before.  Totals then climb from the containers to the nodes above them, one
round of bursts at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import fresh_dir

#: Bytes of a turn id: the length of its text, then a hash of role and text.
TURN, LENGTH = 16, 4
#: Turns below the head of a container, beyond which it bursts.
CONTAINER = 100_000
#: Conversation ids listed in a row while the ids of equal conversations are hashed.
LISTED = 1000
NOTHING = hashlib.sha256().hexdigest()
_NO_KEY = (1 << 63) - 1
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
#: A node, or what a container adds to the node above it (``branch``).
SWEPT = NODE + ", branch binary"
#: A path with the conversations that end there, and totals of the nodes below it.
PATH = "path binary, first long, n long, ends string"
BELOW = ("n_children", "n_leaves", "saved_tokens")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    columns = list(zip(*rows)) if rows else [()] * len(schema.split(", "))
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], names=[n for n, _ in fields])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(rows: Iterator[tuple], schema: str, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield _batch(some, schema)
            some = []
    yield _batch(some, schema)


# ------------------------------------------------------------------- paths

def turn_id(role: Column, text: Column) -> Column:
    """A turn as hexadecimal digits: the code points of its text, then a hash of role and text."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.lpad(F.hex(F.length(text)), 2 * LENGTH, "0"), F.substring(digest, 1, 2 * (TURN - LENGTH)))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows (path, key) as rows of a path, its smallest key, the number of keys, and the keys as text."""
    def chunks():
        path, keys = None, []
        for row_path, key in _rows(batches):
            if keys and (row_path != path or len(keys) == LISTED or keys[0] is None):
                yield path, keys[0], len(keys), ",".join("" if k is None else str(k) for k in keys)
                keys = []
            path = row_path
            keys.append(key)
        if keys:
            yield path, keys[0], len(keys), ",".join("" if k is None else str(k) for k in keys)
    return _in_batches(chunks(), PATH)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each path as one, with a hash of all its keys."""
    def paths():
        path, first, n, digest = None, None, 0, None
        for row_path, low, more, text in _rows(batches):
            if digest is None or row_path != path:
                if digest is not None:
                    yield path, first, n, digest.hexdigest()
                path, first, n, digest = row_path, low, 0, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(text.encode())
            first, n = low if first is None else first, n + more
        if digest is not None:
            yield path, first, n, digest.hexdigest()
    return _in_batches(paths(), PATH)


def conversation_paths(turns: DataFrame, key: str, order: str, role: str, text: str, keys: DataFrame | None) -> DataFrame:
    """Each distinct path with its conversations: smallest key, number, and a hash of all keys in order.

    The keys of a path are listed in tasks of sorted ranges, so a path that
    very many conversations take does not fall to one task.
    """
    rows = turns.select(F.col(key).cast("long").alias("key"), F.struct(F.col(order).alias("at"), turn_id(F.col(role), F.col(text)).alias("id")).alias("turn"))
    if keys is not None:
        rows = rows.unionByName(keys.select(F.col(key).cast("long").alias("key"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    ids = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["id"])
    paths = _stored(rows.groupBy("key").agg(F.unhex(F.array_join(ids, "")).alias("path")).select("path", "key"), "conversation_paths")
    listed = paths.repartitionByRange("path", "key").sortWithinPartitions("path", "key").mapInArrow(_listed, PATH)
    return listed.repartition("path").sortWithinPartitions("path", "first").mapInArrow(_hashed, PATH)


# -------------------------------------------------------------- containers

def _shared_turns(low: bytes, high: bytes) -> int:
    most = min(len(low), len(high)) // TURN
    return next((k for k in range(most) if low[k * TURN:(k + 1) * TURN] != high[k * TURN:(k + 1) * TURN]), most)


def _key(smallest: int | None) -> int | None:
    return None if smallest == _NO_KEY else smallest


def sweep(paths: list[tuple], base: int, above: int | None) -> Iterator[tuple]:
    """The nodes below depth ``base`` of one container's sorted paths, then what they add to the node above.

    ``above`` is the smallest conversation of that node.
    """
    nodes: list[list] = []  # parent's place, depth, smallest key, conversations, children, leaves, saved, ends, a path
    open_nodes: list[int] = []
    before = b""
    for path, first, n, ends, children, leaves, saved in paths:
        depth = len(path) // TURN
        if depth == base:  # ends at the node above
            yield None, None, None, None, 0, 0, 0, ends, path
            continue
        shared = _shared_turns(before, path) if nodes else base
        del open_nodes[shared - base:]
        for d in range(base + 1 + len(open_nodes), depth + 1):
            nodes.append([open_nodes[-1] if open_nodes else None, d, _NO_KEY, 0, 0, 0, 0, NOTHING, path])
            open_nodes.append(len(nodes) - 1)
        # sorted, a path never ends at a node that was there before it
        nodes[-1][2:8] = _NO_KEY if first is None else first, n, children, leaves, saved, ends or NOTHING
        before = path
    for node in reversed(nodes):
        parent, depth, first, n, children, leaves, saved, _, path = node
        length = int.from_bytes(path[(depth - 1) * TURN:(depth - 1) * TURN + LENGTH]) if depth else 0
        node[5:7] = leaves, saved = leaves if children else 1, saved + (n - 1) * length
        if parent is not None:
            up = nodes[parent]
            up[2:7] = min(up[2], first), up[3] + n, up[4] + 1, up[5] + leaves, up[6] + saved
        elif base >= 0:
            yield None, None, None, None, 1, leaves, saved, None, path[:base * TURN]
    for parent, depth, first, n, children, leaves, saved, ends, _ in nodes:
        over = above if parent is None else nodes[parent][2]
        yield _key(first), depth, _key(over), n, children, leaves, saved, ends, None


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def results():
        container, paths = None, []
        for head, base, above, *path in _rows(batches):
            if paths and (head, base) != container[:2]:
                yield from sweep(paths, *container[1:])
                paths = []
            container = head, base, above
            paths.append(tuple(path))
        if paths:
            yield from sweep(paths, *container[1:])
    return _in_batches(results(), SWEPT)


def _sweep_all(rows: DataFrame) -> DataFrame:
    own = rows.select("head", "base", "above", "path", "first", "n", "ends", *BELOW)
    return own.repartition("head", "base").sortWithinPartitions("head", "base", "path").mapInArrow(_swept, SWEPT)


def _first_turns(path: str, depth: Column) -> Column:
    return F.substr(F.col(path), F.lit(1), depth * TURN)


def burst(paths: DataFrame, container: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Paths in containers of at most ``container`` turns (or of one path), and the burst containers of each round."""
    @F.pandas_udf("int")
    def shared_depth(low: pd.Series, high: pd.Series) -> pd.Series:
        return pd.Series([_shared_turns(a, b) for a, b in zip(low, high)], dtype="int32")

    active = paths.select("*", F.lit(b"").alias("head"), F.lit(-1).alias("base"), F.lit(None).cast("long").alias("above"),
                          *[F.lit(0).cast("long").alias(c) for c in BELOW])
    settled, bursts = [], []
    while True:
        sizes = active.groupBy("head", "base").agg(
            F.sum(F.length("path") / TURN - F.col("base")).alias("turns"), F.count("*").alias("paths"), F.min("path").alias("low"),
            F.max("path").alias("high"), F.min("first").alias("first"), F.sum("n").alias("n"), F.min("above").alias("above"))
        large = sizes.where((F.col("turns") > container) & (F.col("paths") > 1)).withColumn("depth", shared_depth("low", "high"))
        large = _stored(large.select("head", "base", "above", _first_turns("low", F.col("depth")).alias("path"), "first", "n", "depth"), "bursts")
        if large.isEmpty():
            return [*settled, active], bursts
        bursts.append(large)
        joined = active.join(large.select("head", "base", "depth", F.col("first").alias("_above")), ["head", "base"], "left")
        settled.append(_stored(joined.where("depth is null").select(active.columns), "containers"))
        moved = joined.where("depth is not null").withColumns(
            {"base": F.col("depth"), "above": F.col("_above"), "head": _first_turns("path", F.col("depth") + 1)})
        active = _stored(moved.select(active.columns), "containers")


def prefix_nodes(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text",
                 keys: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    A node's text is that of turn ``depth`` (from 1) of conversation
    ``conv_id``, the smallest one that begins so.  Further columns: the
    parent's ``conv_id``; conversations through the node; children; childless
    nodes below it or itself; ``saved_tokens``, the characters that need not
    be processed again when each node below it and itself is processed once;
    and a hash of the comma-joined conversations that end here, in order.

    Turns follow ``order``, null first; turns of equal order by length, then
    by a hash.  Null roles and texts count as empty.  Keys are whole numbers;
    rows with a null key are one conversation, whose id is listed as empty
    text.  ``keys`` may name conversations that have no turn: they end at the
    root.  Without any conversation there is no node.
    """
    paths = _stored(conversation_paths(turns, key, order, role, text, keys), "distinct_paths")
    settled, bursts = burst(paths, container)
    everything = settled[0]
    for more in settled[1:]:
        everything = everything.unionByName(more)
    found = [_stored(_sweep_all(everything), "nodes")]
    for large in reversed(bursts):
        added = found[0]
        for more in found[1:]:
            added = added.unionByName(more)
        below = added.where("branch is not null").groupBy("branch").agg(
            F.max("ends_sha256").alias("ends"), *[F.sum(c).alias(c) for c in BELOW])
        rows = large.join(below.withColumnRenamed("branch", "path"), "path")
        found.append(_stored(_sweep_all(rows), "nodes"))
    nodes = found[0]
    for more in found[1:]:
        nodes = nodes.unionByName(more)
    return nodes.where("branch is null").drop("branch")
