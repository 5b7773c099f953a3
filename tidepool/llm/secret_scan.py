"""Secrets in text: known credential shapes, and strings that do not compress.

Every long string of a value in a sensitive context, such as a list, a dotted
token or a key over several lines, is compressed after the surroundings of the
value, with a dictionary of common identifiers.  Words and names cost few further bytes
there; random keys cost nearly one byte for each character.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,value_start:int>>"
KINDS = ("assign", "access", "hex", "novel")
SENSITIVE = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Words for credentials, and what may open a value after them.
PLACE = re.compile(r"password|passwd|secret|token|api_?key|private[_\x20-]?key|credential|bearer|authorization|signature", re.I | re.A)
OPENED = re.compile(r"""\w{0,40}["']?\s{0,40}(?:=>|:=|[:=])\s{0,40}([\[({"'])""")
_LONG = r"(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_-]{20,}={0,2})"
LONG = re.compile(_LONG)
#: The first long unbroken string after such a word: soon on its line, or after nothing but marks and white space.
FIRST = re.compile(rf"(?:[^\n]{{0,40}}?|[A-Za-z0-9]{{0,20}}+[\W_]*?){_LONG}")
#: The next one of the same value: the next item of a list or line of a key, or a later part of a dotted token.
NEXT = re.compile(rf"(?:\.[A-Za-z0-9+/_=-]{{1,19}}(?=\.))*[\W_]*?{_LONG}")
PEM = re.compile(r"-----BEGIN\x20[A-Z0-9\x20]{0,40}PRIVATE\x20KEY(?:\x20BLOCK)?-----((?:\s*[A-Za-z-]+:[^\n]*\n)*)")
BRACKETS = re.compile(r"[\[\](){}]")
CONTEXT_WORDS = (*SENSITIVE, "private", "credential", "bearer", "authorization", "signature")
IDENTIFIERS = """
import from return class public private static final void string integer boolean function const let var def self
client server request response header content type length value name index config settings environment variable
default parameter argument option version username password_hash secret_name token_type access_token refresh_token
api_key_id private_key_path authorization_header signature_algorithm credentials_file certificate database connection
session_id user_id account_name project_name bucket_name endpoint_url callback_function application_identifier
"""
#: Characters around a value that count as its surroundings.
AROUND = 256
#: Longer strings are measured in parts; in a long one, the compressor learns which characters are in use.
PART = 128


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=words, write_content_size=False)


def novelty(text: str, start: int, end: int, value: tuple[int, int] | None = None) -> float:
    """Further compressed bytes per character of a candidate, given the surroundings of the value that it is part of."""
    first, last = value or (start, end)
    around = (text[max(0, first - AROUND):first] + text[last:last + AROUND]).encode("utf-8", "surrogatepass")
    size = lambda data: len(_compressor().compress(data))
    parts = -(-(end - start) // PART)
    cuts = [start + (end - start) * k // parts for k in range(parts + 1)]
    alone = size(around)
    return sum(size(around + text[a:b].encode()) - alone for a, b in zip(cuts, cuts[1:])) / (end - start)


def _closing(text: str) -> dict[int, int]:
    """The place of the closing bracket for each opening one that has one."""
    found, opened = {}, {")": [], "]": [], "}": []}
    for m in BRACKETS.finditer(text):
        if m[0] in opened:
            if opened[m[0]]:
                found[opened[m[0]].pop()] = m.start()
        else:
            opened[{"(": ")", "[": "]", "{": "}"}[m[0]]].append(m.start())
    return found


def sensitive_values(text: str) -> list[list[tuple[int, int]]]:
    """The long strings of each value that follows a word for credentials; none is listed twice."""
    values, seen, closing, read_to = [], set(), None, 0
    for place in PLACE.finditer(text):
        value = []
        opened = OPENED.match(text, place.end())
        if opened and opened.start(1) >= read_to:
            if opened[1] in "\"'":
                end = text.find(opened[1], opened.end())
            else:
                closing = _closing(text) if closing is None else closing
                end = closing.get(opened.start(1), -1)
            if end >= 0:
                value = [m.span(1) for m in LONG.finditer(text, opened.end(), end) if m.start(1) not in seen]
                seen.update(start for start, _ in value)
                read_to = end
        found = NEXT.match(text, value[-1][1]) if value else FIRST.match(text, place.end())
        while found and found.start(1) not in seen:
            value.append(found.span(1))
            seen.add(found.start(1))
            found = NEXT.match(text, found.end())
        if value:
            values.append(value)
    return values


def _pem_bodies(text: str) -> list[tuple[int, int]]:
    """What stands between the first and last line of each private key."""
    bodies = []
    for m in PEM.finditer(text):
        end = text.find("-----", m.end())
        if text.startswith("-----END", end):
            body = text[m.end():end]
            blank = re.match(r"(?:\s|\\[nr])*", body).end()
            last = len(re.sub(r"(?:\\[nr])+$", "", body.rstrip()))
            if blank < last:
                bodies.append((m.end() + blank, m.end() + last))
    return bodies


def secret_spans(text: str, min_novelty: float = 0.8) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the secret value) by start, then kind; in characters, end exclusive."""
    lower = text.lower()
    spans = []
    if any(word in lower for word in SENSITIVE):
        spans += [("assign", *m.span(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span(), m.start()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span(), m.start()) for m in HEX.finditer(text)]
    if any(word in lower for word in CONTEXT_WORDS):
        for start, end in _pem_bodies(text) if "PRIVATE KEY" in text else ():
            if any(novelty(text, *m.span(1), (start, end)) >= min_novelty for m in LONG.finditer(text, start, end)):
                spans.append(("novel", start, end, start))
        known = sorted((s, e) for _, s, e, _ in spans)
        starts, ends = [s for s, _ in known], list(accumulate((e for _, e in known), max))
        for value in sensitive_values(text):
            for start, end in value:
                before = bisect_left(starts, end)  # known spans that begin before the end
                if (not before or ends[before - 1] <= start) and novelty(text, start, end, (value[0][0], value[-1][1])) >= min_novelty:
                    spans.append(("novel", start, end, start))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets(text: Column) -> Column:
    """All secrets of each whole text; a null text has none."""

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([secret_spans(t) if t else [] for t in texts], dtype=object)

    return find(text)


def _redact(text: str | None, mark: str) -> str | None:
    if not text:
        return text
    out, at = [], 0
    for _, _, end, value in secret_spans(text):
        if end > at:
            out += [text[at:max(at, value)], mark if value >= at else ""]
            at = end
    return "".join(out) + text[at:]


def redacted(text: Column, mark: str = "<secret>") -> Column:
    """The text with each secret value replaced by ``mark``; null stays null."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return pd.Series([_redact(t, mark) for t in texts], dtype=object)

    return redact(text)
