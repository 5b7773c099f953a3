"""URL rules matched by one bit-parallel wildcard automaton.

All glob patterns are packed into the bits of a few 64-bit words.  Each step
of the Shift-And simulation reads one character of every URL in the batch and
advances all patterns at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for URLs that fit ``glob``.

    ``*`` stands for any characters but a slash, ``**`` for any characters,
    ``?`` for one character but a slash.
    """

    name: str
    glob: str
    verdict: str


def site_rule(name: str, verdict: str) -> Rule:
    """A rule like ``example.com/en/`` for a host, its subdomains and a path prefix."""
    return Rule(name, f"*.{name}**", verdict)


@dataclass
class Automaton:
    """Masks of the packed patterns: states that a byte enters or keeps, first
    and last states, and the word and bit of each pattern's last state."""

    enters: np.ndarray
    keeps: np.ndarray
    first: np.ndarray
    last: list[tuple[int, np.uint64]]


def compile_globs(globs: list[str]) -> Automaton:
    """One state before each pattern and one for each character in it."""
    states: list[tuple[set[int] | None, set[int] | None]] = []  # bytes that enter, bytes that keep
    any_byte, in_segment = set(range(256)), set(range(256)) - {ord("/")}
    firsts, lasts = [], []
    for glob in globs:
        firsts.append(len(states))
        states.append((None, None))
        data, at = glob.encode(), 0
        while at < len(data):
            if data[at:at + 2] == b"**" or data[at:at + 1] == b"*":
                wide = data[at:at + 2] == b"**"
                states[-1] = (states[-1][0], (states[-1][1] or set()) | (any_byte if wide else in_segment))
                at += 1 + wide
                continue
            states.append((in_segment if data[at:at + 1] == b"?" else {data[at]}, None))
            at += 1
        lasts.append(len(states) - 1)
    words = len(states) // 64 + 1
    enters, keeps, first = np.zeros((256, words), np.uint64), np.zeros((256, words), np.uint64), np.zeros(words, np.uint64)
    bit = [(k // 64, np.uint64(1 << k % 64)) for k in range(len(states))]
    for (word, mask), (entering, keeping) in zip(bit, states):
        enters[list(entering or ()), word] |= mask
        keeps[list(keeping or ()), word] |= mask
    for k in firsts:
        first[bit[k][0]] |= bit[k][1]
    return Automaton(enters, keeps, first, [bit[k] for k in lasts])


def matches(automaton: Automaton, urls: list[bytes]) -> np.ndarray:
    """Whether each pattern fits each whole URL, as an array of URLs by patterns."""
    length = np.array([len(u) for u in urls], np.int64)
    order = np.argsort(-length, kind="stable")
    text = np.frombuffer(b"".join(urls[k] for k in order), np.uint8)
    length = length[order]
    start = np.concatenate([[0], np.cumsum(length)[:-1]]) if len(urls) else length
    state = np.tile(automaton.first, (len(urls), 1))
    longer = len(urls)
    for step in range(int(length.max(initial=0))):
        longer = int(np.searchsorted(-length[:longer], -step))  # URLs with a character left
        byte, now = text[start[:longer] + step], state[:longer]
        moved = now << np.uint64(1)
        moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
        state[:longer] = (moved & automaton.enters[byte]) | (now & automaton.keeps[byte])
    out = np.zeros((len(urls), len(automaton.last)), bool)
    for k, (word, mask) in enumerate(automaton.last):
        out[order, k] = (state[:, word] & mask) != 0
    return out


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict``, replacing columns of these names.

    The canonical URL is a dot, the host and the path.  The first rule in the
    list that fits it decides; ``rule`` is its name.  If none fits, ``rule`` is
    null and the verdict is ``otherwise``.  Null URLs and those without
    ``://`` have an empty host and path.
    """
    automaton = compile_globs([r.glob for r in rules])

    @F.pandas_udf("int")
    def first_match(urls: pd.Series) -> pd.Series:
        fits = matches(automaton, [u.encode("utf-8", "surrogatepass") for u in urls])
        return pd.Series(np.where(fits.any(1), fits.argmax(1), len(rules)) if rules else np.zeros(len(urls), int))

    names = F.array(*[F.lit(r.name) for r in rules], F.lit(None).cast("string"))
    verdicts = F.array(*[F.lit(r.verdict) for r in rules], F.lit(otherwise))
    found = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    number = "_rule_number"
    found = found.withColumn(number, first_match(F.concat(F.lit("."), "host", "path")))
    return found.withColumns({"rule": F.get(names, F.col(number)), "verdict": F.get(verdicts, F.col(number))}).drop(number)
