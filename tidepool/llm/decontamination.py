"""Benchmark passages in training text, found by greedy string tiling.

Rolling hashes of a few tokens seed the search.  Seeds in a row form matches,
and the longest match not yet covered is marked again and again.  Tiles may
lie in any order, so passages with moved sentences are found too.  Items too
short for that are looked up whole.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters.
SPACELESS = ("\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
             "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
ASCII_WORD = re.compile(r"[^\W_]+")
WORD = re.compile(rf"[^\W_{SPACELESS}]+|(?![\W_])[{SPACELESS}]")
#: Letters that an item of few words must have to be looked for; fewer stand in many texts by chance.
DISTINCTIVE = 12
MATCHES = "item_id long, coverage double, tiles int, start int, end int"
#: Tokens of benchmark text that one pass over the documents carries.
BLOCK_TOKENS = 2_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class SeedTable:
    """Tokens of benchmark items, and where each run of ``width`` tokens stands:
    sorted hashes with item and place.  ``whole`` has the items that count only
    as a whole, by number of tokens and hash of them all."""

    width: int
    number: dict[str, int]
    ids: list[int]
    lengths: list[int]
    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    whole: dict[int, dict[int, list[int]]]


def tokens(text: str | None) -> list[str]:
    """Lower-case runs of letters and digits; in scripts without spaces, single characters."""
    text = (text or "").lower()
    return (ASCII_WORD if text.isascii() else WORD).findall(text)


def only_whole(words: list[str], width: int) -> bool:
    """Whether part of an item says too little: it has fewer than ``width`` words, at two characters a word in scripts without spaces."""
    single = sum(bool(re.match(f"[{SPACELESS}]", w)) for w in words)
    return len(words) - single / 2 < width


def searched(words: list[str], width: int, distinctive: int) -> bool:
    """Whether an item has enough words or letters to be looked for."""
    return len(words) >= width or len(words) > 0 and sum(map(len, words)) >= distinctive


def left_out(benchmark: DataFrame, width: int = 5, distinctive: int = DISTINCTIVE) -> DataFrame:
    """The benchmark items that are too short to be looked for, those without text included."""
    @F.pandas_udf("boolean")
    def short(texts: pd.Series) -> pd.Series:
        return pd.Series([not searched(tokens(t), width, distinctive) for t in texts], dtype=bool)

    return benchmark.where(short("text"))


def rolling_hashes(numbers: np.ndarray, width: int) -> np.ndarray:
    n = max(0, len(numbers) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * _FACTOR + numbers[k:k + n]
    return out


def seed_table(items: list[tuple[int, str]], width: int, distinctive: int = DISTINCTIVE) -> SeedTable:
    number: dict[str, int] = {}
    hashes, owners, places, lengths, whole = [], [], [], [], {}
    for k, (_, text) in enumerate(items):
        words = tokens(text)
        numbers = np.array([number.setdefault(t, len(number) + 1) for t in words], np.uint64)
        found = rolling_hashes(numbers, width)
        if only_whole(words, width):
            if searched(words, width, distinctive):
                whole.setdefault(len(words), {}).setdefault(int(rolling_hashes(numbers, len(words))[0]), []).append(k)
            found = found[:0]
        hashes.append(found)
        owners.append(np.full(len(found), k))
        places.append(np.arange(len(found)))
        lengths.append(len(numbers))
    joined = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    order = np.argsort(joined, kind="stable")
    pick = lambda parts: (np.concatenate(parts) if parts else np.zeros(0, np.int64))[order]
    return SeedTable(width, number, [i for i, _ in items], lengths, joined[order], pick(owners), pick(places), whole)


def tile(in_item: np.ndarray, in_text: np.ndarray, length: int, width: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in the item, place in the text, tokens) from seeds of one item.

    Seeds on one diagonal in a row are one match.  The longest match goes
    first; what marked tokens leave of a match is tried again if it still has
    ``width`` tokens.
    """
    order = np.lexsort((in_item, in_text - in_item))
    item, text = in_item[order], in_text[order]
    breaks = np.flatnonzero((np.diff(text - item) != 0) | (np.diff(item) != 1)) + 1
    runs = [(-(len(r) + width - 1), int(item[r[0]]), int(text[r[0]])) for r in np.split(np.arange(len(item)), breaks)]
    heapq.heapify(runs)
    marked_item, marked_text, tiles = np.zeros(length, bool), set(), []
    while runs:
        size, a, b = heapq.heappop(runs)
        free = [not marked_item[a + k] and b + k not in marked_text for k in range(-size)]
        if all(free):
            tiles.append((a, b, -size))
            marked_item[a:a - size] = True
            marked_text.update(range(b, b - size))
            if marked_item.sum() > length - width:
                break
            continue
        start = 0
        for k in range(-size + 1):
            if k == -size or not free[k]:
                if k - start >= width:
                    heapq.heappush(runs, (-(k - start), a + start, b + start))
                start = k + 1
    return tiles


def covered_items(text: str | None, seeds: SeedTable, threshold: float) -> list[tuple]:
    """Items of which tiles in the text cover at least ``threshold``:
    (item id, coverage, tiles, first word and end of the tiles in the text)."""
    words = tokens(text)
    numbers = np.fromiter((seeds.number.get(w, 0) for w in words), np.uint64, len(words))
    found = []
    for length, items in seeds.whole.items():
        values, first = np.unique(rolling_hashes(numbers, length), return_index=True)
        for value, at in zip(values.tolist(), first.tolist()):
            found += [(seeds.ids[item], 1.0, 1, at, at + length) for item in items.get(value, ())]
    hashes = rolling_hashes(numbers, seeds.width)
    if not len(hashes) or not len(seeds.hashes):
        return found
    low = np.searchsorted(seeds.hashes, hashes)
    places = np.flatnonzero(seeds.hashes[np.minimum(low, len(seeds.hashes) - 1)] == hashes)
    if not len(places):
        return found
    low, high = low[places], np.searchsorted(seeds.hashes, hashes[places], "right")
    entry = np.concatenate([np.arange(a, b) for a, b in zip(low, high)])
    place = np.repeat(places, high - low)
    owner = seeds.items[entry]
    for item in np.unique(owner).tolist():
        own, length = owner == item, seeds.lengths[item]
        distinct = len(np.unique(seeds.places[entry[own]]))
        if distinct * seeds.width < threshold * length:  # tiles cannot cover more than the seeds
            continue
        tiles = tile(seeds.places[entry[own]], place[own], length, seeds.width)
        coverage = sum(n for _, _, n in tiles) / length
        if coverage >= threshold:
            found.append((seeds.ids[item], coverage, len(tiles), min(b for _, b, _ in tiles), max(b + n for _, b, n in tiles)))
    return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of bounded size, read one partition at a time."""
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1]) // 2
        if size >= BLOCK_TOKENS:
            yield block
            block, size = [], 0
    if block:
        yield block


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 width: int = 5, threshold: float = 0.5,
                 distinctive: int = DISTINCTIVE) -> DataFrame:
    """One row per document and benchmark item that it repeats: key, item_id, coverage, tiles, start, end.

    An item (columns ``item_id`` and ``text``) counts if tiles of at least
    ``width`` tokens cover ``threshold`` of it.  Tokens are lower-case runs of
    letters and digits, or single characters in scripts without spaces; start
    and end count them in the document.  The items are carried to the documents
    in blocks of bounded size, each in a pass of its own.  Items of few words
    count if all of their tokens stand in a row.  Null and empty texts match
    nothing, nor do items of fewer than ``width`` tokens with under
    ``distinctive`` letters, which :func:`left_out` lists.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col(key), F.col(text).alias("text"))
    schema = f"`{key}` {narrow.schema[0].dataType.simpleString()}, {MATCHES}"
    names = [key, "item_id", "coverage", "tiles", "start", "end"]
    found = spark.createDataFrame([], schema)
    for block in _blocks(benchmark.select("item_id", "text").where("text is not null")):
        seeds = spark.sparkContext.broadcast(seed_table(block, width, distinctive))

        def search(batches, seeds=seeds):
            for frame in batches:
                keys = frame[key].tolist()
                rows = [(keys[k], *m) for k, t in enumerate(frame["text"]) for m in covered_items(t, seeds.value, threshold)]
                if rows:
                    yield pd.DataFrame(rows, columns=names)

        found = found.unionByName(narrow.mapInPandas(search, schema))
    return found


def _clean(seeds: Broadcast, threshold: float):
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not covered_items(t, seeds.value, threshold) for t in texts], dtype=bool)

    return clean


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", width: int = 5, threshold: float = 0.5,
                 distinctive: int = DISTINCTIVE) -> DataFrame:
    """The documents that repeat no benchmark item, judged as in :func:`contaminated`."""
    for block in _blocks(benchmark.select("item_id", "text").where("text is not null")):
        seeds = docs.sparkSession.sparkContext.broadcast(seed_table(block, width, distinctive))
        docs = docs.where(_clean(seeds, threshold)(F.col(text)))
    return docs
