"""Fill-in-the-middle training texts: a text cut in three at unit borders, its middle moved to the end.

A unit is a word with the white space before it, or the white space that ends
a text.  A Fenwick tree over blocks of the text holds how many units end and
how many characters start in them.  A descent by halving steps finds the block
of each cut; only that block is searched for the exact place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 4096
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
RESULT = "n long, form string, prefix_chars long, middle_chars long, output binary"


class Units:
    """The places in a UTF-8 text where units end."""

    def __init__(self, data: bytes, block: int = BLOCK):
        self.block = block
        inside = ~_SPACE[np.frombuffer(data, np.uint8)]
        self.ends = inside.copy()
        self.ends[:-1] &= ~inside[1:]
        self.ends[-1:] = True
        self.starts = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
        before = [np.concatenate([[0], np.cumsum(np.add.reduceat(marks, np.arange(0, len(data), block), dtype=np.int64))])
                  if data else np.zeros(1, np.int64) for marks in (self.ends, self.starts)]
        self.n = int(before[0][-1])
        nodes = np.arange(len(before[0]))
        # a node covers as many blocks as its lowest set bit says
        self.tree = [(sums - sums[nodes & (nodes - 1)]).tolist() for sums in before]

    def end_of(self, units: int) -> tuple[int, int]:
        """Bytes and characters of the first ``units`` units."""
        if not units:
            return 0, 0
        units_in, chars_in = self.tree
        at, left, chars, step = 0, units, 0, 1 << len(units_in).bit_length()
        while step:
            if at + step < len(units_in) and units_in[at + step] < left:
                at += step
                left -= units_in[at]
                chars += chars_in[at]
            step >>= 1
        first = at * self.block
        end = first + int(np.flatnonzero(self.ends[first:first + self.block])[left - 1]) + 1
        return end, chars + int(np.count_nonzero(self.starts[first:end]))


def rearrange(data: bytes, numbers: list[int], rate: int, suffix_first: int) -> tuple:
    """One text as n, form, prefix_chars, middle_chars, output (see :func:`filled_in_middle`)."""
    units = Units(data)
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not data or any(m in data for m in marks) or numbers[2] % 100 >= rate:
        return units.n, "plain", None, None, data
    (a, chars_a), (b, chars_b) = (units.end_of(k) for k in sorted(h % (units.n + 1) for h in numbers[:2]))
    prefix, middle, suffix = marks[0] + data[:a], marks[2] + data[a:b], marks[1] + data[b:]
    if numbers[3] % 100 < suffix_first:
        return units.n, "spm", chars_a, chars_b - chars_a, suffix + prefix + middle
    return units.n, "psm", chars_a, chars_b - chars_a, prefix + suffix + middle


def filled_in_middle(text: Column, key: Column, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> Column:
    """A struct of n (units), form, prefix_chars, middle_chars and output for each text.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of
    these with the suffix before the prefix (form ``spm``, else ``psm``).  The
    choice and both cuts follow from ``seed`` and ``key`` alone, so a repeated
    run gives the same output and rows with equal keys are treated alike.
    Empty and null texts, and texts that hold one of the marks, stay as they
    are (form ``plain``, null lengths).  A null key counts as an empty one.
    """

    @F.pandas_udf(RESULT)
    def rearranged(texts: pd.Series, digests: pd.Series) -> pd.DataFrame:
        rows = [rearrange(data or b"", [int(digest[k:k + 8], 16) for k in range(0, 32, 8)], rate, suffix_first)
                for data, digest in zip(texts, digests)]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")]).astype(
            {"prefix_chars": "Int64", "middle_chars": "Int64"})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    found = rearranged(text.cast("binary"), digest)
    return found.withField("output", found["output"].cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    def between(first: str, second: str) -> tuple[Column, Column]:
        head = F.substring_index(output, MIDDLE, 1)
        return F.substring_index(F.substr(head, F.lit(len(first) + 1)), second, 1), F.substring_index(head, second, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    prefix, suffix = between(PREFIX, SUFFIX)
    late_suffix, late_prefix = between(SUFFIX, PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(late_prefix, middle, late_suffix)).otherwise(output))
