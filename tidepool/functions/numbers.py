"""Reading numbers from raw text and nulling missing-value sentinels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .text import trim_ws

# An optionally signed decimal number with optional fraction and exponent
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# An optionally signed whole number
INTEGER = r"^[+-]?\d+$"
# The same forms between optional white space (read without trimming first;
# digits are ASCII, as in the forms above)
_PADDED_DECIMAL = r"(?U)^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
_PADDED_INTEGER = r"(?U)^\s*[+-]?[0-9]+\s*$"
# Text read as missing: empty, white space only, or 'nan' in any case
_MISSING_TEXT = r"(?iU)^\s*(nan)?\s*$"
_BLANK = r"(?U)^\s*$"


def parse_decimal(c: Column, sentinels: tuple = ()) -> Column:
    """Trimmed text read as a double; anything that is not a plain decimal
    number (blank, 'nan', 'BD', 'inf', malformed) is null, as are sentinels."""
    # one regular expression per value: the text is read once, which keeps
    # the generated code of wide parsing projections small
    v = F.regexp_extract(c, _PADDED_DECIMAL, 1).try_cast("double")
    if sentinels:
        v = F.when(~v.isin(*sentinels), v)
    return v


def null_if(c: Column, *values) -> Column:
    """Null for the listed sentinel values, NaN and infinities."""
    bad = F.isnan(c) | c.isin(float("inf"), float("-inf"))
    if values:
        bad = bad | c.isin(*values)
    return F.when(~bad, c)


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & ~c.isin(float("inf"), float("-inf"))


def text_kind(c: Column) -> Column:
    """0 for missing text (null, blank or 'nan'), 1 for a whole number, 2 for
    another decimal number, 3 for anything else.  Each test is one regular
    expression on the raw text, with no separate trimming, so classifying
    many columns in one aggregation keeps its generated code small."""
    return (F.when(c.isNull() | c.rlike(_MISSING_TEXT), 0).when(c.rlike(_PADDED_INTEGER), 1)
            .when(c.rlike(_PADDED_DECIMAL), 2).otherwise(3))


def has_text(c: Column) -> Column:
    """True when the text is neither null nor blank."""
    return c.isNotNull() & ~c.rlike(_BLANK)
