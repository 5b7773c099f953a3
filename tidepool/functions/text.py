"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode-aware white space at either end of a value
_EDGE_WS = r"(?U)^\s+|\s+$"

def _cp1252_upper_controls() -> tuple[str, str]:
    """Latin-1 characters for bytes 0x80-0x9F and their Windows-1252 meaning,
    taken from Python's codec; bytes the code page leaves undefined are skipped."""
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


_C1_SRC, _C1_DST = _cp1252_upper_controls()


def trim_ws(c: Column) -> Column:
    """Strip white space, including tabs and Unicode spaces, from both ends."""
    return F.regexp_replace(c, _EDGE_WS, "")


def ltrim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+", "")


def blank_to_null(c: Column) -> Column:
    """Trimmed text, with empty results as null."""
    t = trim_ws(c)
    return F.when(t != "", t)


def norm_token(c: Column) -> Column:
    """Trimmed, upper-cased token such as a cruise code."""
    return F.upper(trim_ws(c))


def decode_bytes(b: Column) -> Column:
    """Bytes as text: UTF-8 when valid, else Windows-1252."""
    as_utf8 = b.cast("string")
    cp1252 = F.translate(F.decode(b, "ISO-8859-1"), _C1_SRC, _C1_DST)
    return F.when(b.isNull(), None).when(F.is_valid_utf8(as_utf8), as_utf8).otherwise(cp1252)


def sanitize_export(c: Column) -> Column:
    """Text safe for comma-delimited export: commas become semicolons;
    double quotes, CR, LF and no-break spaces are removed; null becomes ''."""
    t = F.regexp_replace(F.coalesce(c, F.lit("")), "[\"\\r\\n\\u00a0]", "")
    return F.translate(t, ",", ";")


def double_chars(c: Column, chars: str) -> Column:
    """Each listed character written twice, as SQL-style escaping does."""
    cls = "".join("\\" + ch for ch in chars)
    return F.regexp_replace(c, f"([{cls}])", "$1$1")
