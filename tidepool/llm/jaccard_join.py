"""Near-duplicate documents: an exact Jaccard join over word shingles.

Documents of equal shingle sets count as one.  All tokens (shingle hashes) have
one order, the rare ones first, so two sets that link share one of their first
tokens.  Each set meets the most central one under each of these, and sets that
link form groups.  A token-group matrix then holds the union of the first
tokens of each group's sets, with bounds on the sizes and the tokens that
follow.  A set opens only the groups with which the bounds allow a link.  So a
large group of copies costs about one comparison for each copy, not one for
each pair, and no link between different groups is missed.

Each set has an outline, a few bits for each token.  Two outlines tell how many
tokens the sets can have in common at most, so all tokens are made and moved
only for pairs that link or nearly do.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import stored

#: Counters of the table that tells rare tokens from frequent ones, as a power of two: 256 KB in each task.
COUNTER_BITS = 18
#: Marks of the table that tells which texts to read again, as a power of two: 1 MB in each task.
MARK_BITS = 23
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Parts of a text of about a million bytes that end with a whole word.
_PARTS = re.compile(rb"(?s).{1,1048576}[^\x20\x09-\x0D]*")
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@lru_cache(maxsize=1)
def _byte_numbers() -> np.ndarray:
    """A random number for each byte, A-Z as a-z."""
    of_byte = np.random.default_rng(9).integers(1, 1 << 63, 256, np.uint64)
    of_byte[65:91] = of_byte[97:123]
    return of_byte


def word_hashes(data: bytes) -> np.ndarray:
    """A hash of each word (run of bytes other than ASCII white space), A-Z in lower case."""
    found = [np.zeros(0, np.uint64)]
    for part in _PARTS.findall(data):
        piece = np.frombuffer(part, np.uint8)
        inside = np.concatenate([[False], ~_SPACE[piece], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if len(starts):
            powers = np.full(int((ends - starts).max()) + 1, _FACTOR)
            powers[0] = 1
            letters = inside[1:-1]
            at = np.arange(len(piece))[letters] - np.repeat(starts, ends - starts)
            values = _byte_numbers()[piece[letters]] * np.cumprod(powers)[at]
            found.append(np.add.reduceat(values, np.concatenate([[0], np.cumsum(ends - starts)[:-1]])))
    return np.concatenate(found)


def shingles(data: bytes, width: int) -> np.ndarray:
    """Distinct hashes of each run of ``width`` words, or of all words if there are fewer; sorted."""
    words = word_hashes(data)
    n = max(1, len(words) - width + 1) if len(words) else 0
    out = np.zeros(n, np.uint64)
    for k in range(min(width, len(words))):
        out = (out ^ (out >> np.uint64(29))) * _FACTOR + words[k:k + n]
    out = (out ^ (out >> np.uint64(31))) * _FACTOR
    return np.unique(out ^ (out >> np.uint64(29)))


def first_tokens(tokens: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """The tokens of a sorted set among which a set that links must share one: rare ones first, then by value."""
    n = len(tokens)
    order = np.argsort(levels[tokens >> np.uint64(64 - COUNTER_BITS)], kind="stable")
    return tokens[order[:n + 1 + (-n * percent) // 100]]


def outline(tokens: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of tokens falls on them: at least two for each token, a power of two in all."""
    bits = 64 << ((max(len(tokens), 1) - 1) // 32).bit_length()
    odd = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _most_common(n: Column, other: Column, one: str, two: str) -> Column:
    """At most so many tokens are common to two sets of these sizes and outlines.

    Every bit that differs stands for a token that only one set has.  An
    outline of twice the bits is folded first; with more than that, the sizes
    alone decide.
    """
    words = F.least(F.size(one), F.size(two))

    def differing(total: Column, i: Column) -> Column:
        folded = [F.coalesce(F.get(c, i + words), F.lit(0).cast("long")) for c in (one, two)]
        return total + F.bit_count(F.get(one, i).bitwiseXOR(F.get(two, i)).bitwiseXOR(folded[0]).bitwiseXOR(folded[1]))

    common = (n + other - F.aggregate(F.sequence(F.lit(0), words - 1), F.lit(0), differing)) / 2
    return F.when(F.greatest(F.size(one), F.size(two)) <= words * 2, common).otherwise(F.least(n, other))


def _folded(outline: str) -> Column:
    """An outline of half the bits, which tells less but moves faster."""
    half = (F.size(outline) / 2).cast("int")
    return F.when(half > 0, F.transform(F.sequence(F.lit(0), half - 1), lambda i: F.get(outline, i).bitwiseXOR(
        F.get(outline, i + half)))).otherwise(F.col(outline))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)))


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of the links (a, b): the smallest node that links reach.

    Alternates between hanging larger and smaller neighbours of each node on
    the smallest one, until nothing changes; long chains halve in each step.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("low", "node"))
        larger = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node")
        edges = stored(smaller.select("node", F.col("low").alias("root")).unionByName(
            smaller.where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.unionByName(edges.select(F.col("root").alias("node"), "root").distinct())
        before = now


def _frequency_levels(rows: DataFrame, width: int) -> np.ndarray:
    """For each counter the rounded logarithm of the tokens of all documents that fall into it."""
    def count(batches):
        counters = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counters, shingles(text.as_py(), width) >> np.uint64(64 - COUNTER_BITS), 1)
        used = np.flatnonzero(counters)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counters[used])], names=["counter", "n"])

    total = rows.select("data").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    found = total.select("counter", F.round(F.log2("n") * 4).cast("int").alias("level")).toPandas()
    levels = np.zeros(1 << COUNTER_BITS, np.uint8)
    levels[found["counter"].to_numpy()] = found["level"].to_numpy()
    return levels


def _can_link(n: Column, other: Column, common: Column, percent: int) -> Column:
    """Whether sets of these sizes with at most so many common tokens can reach the threshold."""
    return (F.least(n, other) * 100 >= F.greatest(n, other) * percent) & (common * (100 + percent) >= (n + other) * percent)


def _linked(pairs: DataFrame, rows: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold; only the texts of these sets are read."""
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = _token_sets(rows, sketches, wanted, width)
    one = sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("tokens_a"))
    other = sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("tokens_b"))
    common = F.size(F.array_intersect("tokens_a", "tokens_b")).alias("common")
    sizes = (F.size("tokens_a") + F.size("tokens_b")).alias("sizes")
    checked = pairs.join(one, "a").join(other, "b").select("a", "b", common, sizes)
    return checked.where(F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * percent).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: key, text_hash, n_shingles, component_id, group_id.

    Two documents link if their shingle sets (runs of ``width`` words; all
    words as one shingle if there are fewer) have a Jaccard similarity of at
    least ``percent`` / 100.  ``component_id`` is the smallest key that links
    reach, the own one included; ``group_id`` tells groups apart even if keys
    repeat.  Null texts and texts without words link with nothing and have a
    null ``group_id``.  Keys may repeat or be null.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(key).alias("key"), data.alias("data")).withColumn("text_hash", F.xxhash64("data"))
    key_type = docs.schema[key].dataType.simpleString()
    levels = _frequency_levels(rows, width)

    def sketch(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                sets = [shingles(d, width) for d in some.column("data").to_pylist()]
                ids = [xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [some.column("key"), some.column("text_hash"), pa.array([len(s) for s in sets], pa.int32()),
                     pa.array(np.array(ids, np.uint64).view(np.int64)),
                     _lists([first_tokens(s, levels, percent) if len(s) else s for s in sets]),
                     _lists([outline(s) for s in sets])],
                    names=["key", "text_hash", "n", "set_id", "first", "outline"])

    sketches = stored(rows.mapInArrow(
        sketch, f"key {key_type}, text_hash long, n int, set_id long, first array<long>, outline array<long>"), "sketches")
    distinct = sketches.where("n > 0").groupBy("set_id").agg(F.first("n").alias("n"), F.first("first").alias("first"))
    entries = distinct.select("set_id", "n", F.posexplode("first").alias("place", "token")).repartition("token")
    # tokens move once: a window both drops those of a single set and finds the
    # most central set under each of the others, which has the fewest rarer ones
    under = Window.partitionBy("token")
    central = F.min(F.struct((F.col("place") / F.col("n")).alias("rarer"), "set_id", "n", "place")).over(under)
    opened = entries.withColumns({"sets": F.count("*").over(under), "centre": central}).where("sets > 1")
    opened = stored(opened.select("set_id", "n", "place", "token", "centre"), "opened")

    after = F.least(F.col("n") - F.col("place"), F.col("centre.n") - F.col("centre.place"))
    first = opened.where((F.col("set_id") != F.col("centre.set_id")) & _can_link(F.col("n"), F.col("centre.n"), after, percent))
    first = first.select(F.least("set_id", "centre.set_id").alias("a"), F.greatest("set_id", "centre.set_id").alias("b")).distinct()
    outlines = sketches.where("n > 0").groupBy("set_id").agg(F.first("n").alias("n"), F.first("outline").alias("outline"))
    one, two = (outlines.select(F.col("set_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("outline").alias(f"outline_{c}")) for c in "ab")
    first = first.join(one, "a").join(two, "b").where(_can_link(
        F.col("n_a"), F.col("n_b"), _most_common(F.col("n_a"), F.col("n_b"), "outline_a", "outline_b"), percent)).select("a", "b")
    links = stored(_linked(first, rows, sketches, width, percent), "first_links")

    groups = components(links).select(F.col("node").alias("set_id"), F.col("root").alias("group"))
    placed = opened.drop("centre").join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    placed = stored(placed, "placed")
    links = links.unionByName(_linked(_between_groups(placed, outlines, percent), rows, sketches, width, percent))
    return _with_components(sketches, components(links), key)


def _marks(hashes: DataFrame) -> np.ndarray:
    """A bit table in which the upper bits of each hash are marked."""
    place = F.shiftrightunsigned("hash", 64 - MARK_BITS).cast("int").alias("place")
    marks = np.zeros(1 << MARK_BITS, np.uint8)
    marks[hashes.select(place).distinct().toPandas()["place"].to_numpy()] = 1
    return np.packbits(marks)


def _token_sets(rows: DataFrame, sketches: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """All tokens of the wanted sets, each from one of its texts.

    Texts are not moved: each task makes the sets of its own marked texts, and
    the join then drops those few that share a mark with a wanted one.
    """
    texts = stored(sketches.join(wanted, "set_id").groupBy("set_id").agg(F.min(F.struct("key", "text_hash")).alias("one")), "chosen_texts")
    packed = _marks(texts.select(F.xxhash64("one.key", "one.text_hash").alias("hash")))
    key_type = rows.schema["key"].dataType.simpleString()

    def token_sets(batches):
        marks = np.unpackbits(packed).astype(bool)
        for batch in batches:
            places = batch.column("hash").to_numpy().view(np.uint64) >> np.uint64(64 - MARK_BITS)
            marked = batch.filter(pa.array(marks[places]))
            for at in range(0, marked.num_rows, 500):
                some = marked.slice(at, 500)
                yield pa.RecordBatch.from_arrays([some.column("key"), some.column("text_hash"), _lists(
                    [shingles(d, width) for d in some.column("data").to_pylist()])], names=["key", "text_hash", "tokens"])

    made = rows.withColumn("hash", F.xxhash64("key", "text_hash")).mapInArrow(
        token_sets, f"key {key_type}, text_hash long, tokens array<long>")
    same = F.col("key").eqNullSafe(F.col("one.key")) & (F.col("text_hash") == F.col("one.text_hash"))
    return stored(made.join(texts, same).dropDuplicates(["set_id"]).select("set_id", "tokens"), "token_sets")


def _between_groups(placed: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different groups that can link, from rows (set_id, n, place, token, group)."""
    follow = F.col("n") - F.col("place")
    matrix = placed.groupBy("token", "group").agg(
        F.count("*").alias("members"), F.min("n").alias("shortest"), F.max("n").alias("longest"), F.max(follow).alias("follow"))
    # sets of a token's largest group need not ask: those of the other groups ask for them
    largest = matrix.groupBy("token").agg(F.max(F.struct("members", "group"))["group"].alias("main"), F.count("*").alias("groups"))
    largest = largest.where("groups > 1").drop("groups")
    asking = placed.join(largest, "token").where("group <> main").select(
        "token", F.col("set_id").alias("a"), F.col("n").alias("n_a"), follow.alias("follow_a"), F.col("group").alias("group_a"))
    nearest_size = F.greatest(F.least("n_a", "longest"), "shortest")
    bound = F.least("follow_a", "follow") * (100 + percent) >= (F.col("n_a") + F.greatest(
        F.col("shortest"), F.ceil(F.col("n_a") * percent / F.lit(100)))) * percent
    qualifying = asking.join(matrix, "token").where(
        (F.col("group") != F.col("group_a")) & bound
        & (F.least("n_a", nearest_size) * 100 >= F.greatest("n_a", nearest_size) * percent))
    qualifying = stored(qualifying.select("token", "group", "a", "n_a", "follow_a"), "qualifying")
    outlines = outlines.select("set_id", _folded("outline").alias("outline"))
    asking = qualifying.join(outlines.select(F.col("set_id").alias("a"), F.col("outline").alias("outline_a")), "a")
    asked = placed.join(qualifying.select("token", "group").distinct(), ["token", "group"]).join(outlines, "set_id")
    common = _most_common(F.col("n"), F.col("n_a"), "outline", "outline_a")
    pairs = asking.join(asked, ["token", "group"]).where(
        _can_link(F.col("n"), F.col("n_a"), F.least(follow, F.col("follow_a")), percent) & _can_link(F.col("n"), F.col("n_a"), common, percent))
    return pairs.select(F.least("set_id", "a").alias("a"), F.greatest("set_id", "a").alias("b")).distinct()


def _with_components(sketches: DataFrame, roots: DataFrame, key: str) -> DataFrame:
    smallest = sketches.where("n > 0").groupBy("set_id").agg(F.min("key").alias("key"))
    named = smallest.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    by_root = named.groupBy("root").agg(F.min("key").alias("component_id"))
    labels = named.join(by_root, "root").select("set_id", "component_id", F.col("root").alias("group_id"))
    found = sketches.select("key", "text_hash", "n", "set_id").join(labels, "set_id", "left")
    own: Column = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key"))
    return found.select(F.col("key").alias(key), "text_hash", F.col("n").cast("long").alias("n_shingles"),
                        own.alias("component_id"), "group_id")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest key stays.

    Documents that link with nothing all stay, those without words too.
    """
    found = near_duplicates(docs, key, text, width, percent)
    leader = found.where("group_id is not null").groupBy("group_id").agg(F.min(F.struct(key, "text_hash")).alias("one"))
    row = F.xxhash64(F.col(key), F.xxhash64(F.coalesce(F.col(text), F.lit("")).cast("binary"))).alias("_row")
    leaders = leader.select(F.xxhash64(f"one.{key}", "one.text_hash").alias("_row"))
    wordless = found.where("group_id is null").select(F.xxhash64(key, "text_hash").alias("_row"), F.lit(True).alias("_wordless"))
    stay = leaders.select("_row", F.lit(False).alias("_wordless")).unionByName(wordless).distinct()
    joined = docs.select("*", row).join(stay, "_row")
    copy = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    return joined.withColumn("_copy", copy).where("_copy = 1 or _wordless").select(docs.columns)
