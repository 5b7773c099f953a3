"""Fill-in-the-middle texts, fingerprints and the prefix trie against brute-force versions, with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from tidepool.llm import fill_in_middle, prefix_trie, simhash

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def infilled(key, text):
    """The operator's rules, read from left to right."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    a, b, c, d = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 50:
        return len(units), "plain", None, None, text
    first, last = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, first), (first, last), (last, None)))
    spm = d % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def test_texts_are_cut_at_units_and_rebuilt(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "a", " a ", "é ü <", "a <M> b", "<P", *["".join(rng.choices(["ab", "é ", " ", "\n", "語", "<", "S>"], k=rng.randint(1, 60)))
             for _ in range(200)], "wörd and more \t" * 5000, "x" * 20000]
    rows = [(k if k % 50 else None, t) for k, t in enumerate(texts)] + [(7, "twice given"), (7, "twice given")]
    docs = spark.createDataFrame(rows, "key long, text string").withColumn("output", F.lit("old"))
    made = docs.select("key", "text", fill_in_middle.filled_in_middle(F.col("text"), F.col("key")).alias("m"))
    got = made.select("key", "text", "m.*", fill_in_middle.restored(F.col("m.output"), F.col("m.form")).alias("back")).collect()
    assert [tuple(r)[2:7] for r in got] == [infilled(k, t) for k, t in rows]
    assert [r.back for r in got] == [t or "" for _, t in rows]
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert made.limit(0).count() == 0


@pytest.mark.parametrize("block", [1, 3, 64])
def test_any_block_size_gives_the_same_cuts(block):
    text = " één twee\tdrie  vier ".encode()
    whole, cut = fill_in_middle.Units(text), fill_in_middle.Units(text, block)
    assert [cut.end_of(k) for k in range(cut.n + 1)] == [whole.end_of(k) for k in range(whole.n + 1)]


def mark(text, width=3):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    runs = [b" ".join(words[k:k + width]) for k in range(len(words) - width + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def grouped(ids, linked):
    """The smallest id that each id reaches."""
    low = {k: k for k in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_fingerprints_and_their_groups(spark, monkeypatch):
    rng = random.Random(2)
    words = ["ka", "LO", "mi", "tü", "ré", "語"]
    texts = [None, "", "  ", "one", "One two", "one two", "one\x0btwo three", "a " * 4000]
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(3, 40))
        texts += [" ".join(base), " ".join(base), " ".join([*base, rng.choice(words)])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("mark", F.lit("old"))
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    marks = {k: mark(t) for k, t in enumerate(texts)}
    assert {k: int(r.fingerprint, 16) for k, r in got.items()} == marks
    close = [(a, b) for a in marks for b in range(a) if (marks[a] ^ marks[b]).bit_count() <= 2]
    assert {k: r.component_id for k, r in got.items()} == grouped(marks, close)
    monkeypatch.setattr(simhash, "_PARTS", re.compile(rb"(?s).{1,7}[^\x20\x09-\x0D]*"))
    assert [simhash.fingerprint((t or "").encode()) for t in texts] == list(marks.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_every_pair_of_close_fingerprints_is_found_once(spark):
    rng = random.Random(3)
    marks = {rng.getrandbits(64) for _ in range(20)}
    for m in list(marks):
        for _ in range(40):
            marks.add(m ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    rows = spark.createDataFrame([(signed(m),) for m in marks], "mark long")
    ordered = sorted(marks)
    for distance in (0, 1, 2):
        want = {frozenset((signed(a), signed(b))) for k, a in enumerate(ordered) for b in ordered[:k] if (a ^ b).bit_count() <= distance}
        got = [frozenset(r) for r in simhash.close_pairs(rows, distance).collect()]
        assert len(got) == len(set(got)) and set(got) == want
    with pytest.raises(ValueError):
        simhash.close_pairs(rows, 3)


def trie(conversations):
    """All nodes of {key: [(role, text)]} by brute force."""
    through = defaultdict(list)
    for key, turns in conversations.items():
        for d in range(len(turns) + 1):
            through[tuple(turns[:d])].append(key)
    out = []
    for node, members in through.items():
        inside = [p for p in through if p[:len(node)] == node]
        children = [p for p in inside if len(p) == len(node) + 1]
        leaves = [p for p in inside if not any(q[:len(p)] == p and len(q) > len(p) for q in inside)]
        saved = sum((len(through[p]) - 1) * len(p[-1][1]) for p in inside if p)
        ends = ",".join(str(k) for k in sorted(members) if len(conversations[k]) == len(node))
        out.append((min(members), len(node), min(through[node[:-1]]) if node else None, len(members), len(children), len(leaves),
                    saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("container", [1, 7, 100_000])
def test_trie_nodes_and_their_totals(spark, container, monkeypatch):
    monkeypatch.setattr(prefix_trie, "LISTED", 3)
    rng = random.Random(4)
    # made up: turns with few different texts, so that conversations begin alike
    talks = {k: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "é", ""])) for _ in range(rng.randint(0, 6))] for k in range(60)}
    talks |= {100 + k: [("user", "same")] * 12 for k in range(9)}
    talks[200] = [("user", "same")] * 12 + [("user", "long " * 100)] * 300
    rows = [(k, d, role, text or None) for k, turns in talks.items() for d, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("path", F.lit("old"))
    keys = spark.createDataFrame([(k,) for k in talks], "conv_id long")
    got = prefix_trie.prefix_nodes(turns, keys=keys, container=container)
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[:2]) == trie(talks)


def test_trie_of_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], schema)).count() == 0
    # a null turn comes first; a null key is a conversation of its own
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "b"), (None, 5, None, None)]
    got = prefix_trie.prefix_nodes(spark.createDataFrame(rows, schema)).orderBy("depth", "conv_id").collect()
    assert [(r.conv_id, r.depth, r.n_convs) for r in got] == [(1, 0, 3), (None, 1, 1), (1, 1, 2), (1, 2, 2)]
