"""Quality rules over text statistics, as one projection of built-in functions.

A table of thresholds names the ratios a good text keeps within; it compiles
to one boolean expression.  Nothing runs outside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
#: Frequent function words of languages in Latin script: English, German, French, Spanish, Italian and Portuguese,
#: Dutch, Scandinavian languages, Polish, Czech, Turkish, Indonesian, Romanian, Hungarian, Finnish and Vietnamese.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "with",
    "der", "die", "und", "den", "von", "zu", "das", "mit",
    "de", "la", "le", "et", "les", "des", "est", "un",
    "el", "que", "y", "los", "se", "las", "por", "con",
    "di", "che", "il", "per", "non", "do", "da", "em", "um", "para",
    "het", "een", "van", "ik", "niet", "op",
    "och", "att", "det", "som", "en", "på", "og", "er", "til",
    "na", "się", "nie", "jest", "je", "že", "se",
    "ve", "bir", "bu", "için", "yang", "dan", "ini", "untuk",
    "în", "și", "nu", "cu", "az", "és", "hogy", "ja", "on", "ei", "oli", "là", "và", "của", "có",
)
#: Letters outside Latin script.  A text that mostly has these is not judged by its stop words.
OTHER_LETTERS = r"[^\p{L}]|\p{IsLatin}"


@dataclass(frozen=True)
class Threshold:
    """A text passes if its ratio lies from ``low`` to ``high``; None is no bound."""

    ratio: str
    low: float | None
    high: float | None


THRESHOLDS = (
    Threshold("chars_per_word", 2.0, 15.0),
    Threshold("symbols_per_word", None, 0.3),
    Threshold("stop_words_per_word", 0.005, None),
    Threshold("duplicate_lines_per_line", None, 0.5),
)
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_words_per_word": ("n_stop_words", "n_words"),
    "duplicate_lines_per_line": ("n_dup_lines", "n_lines"),
}


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in windows of ``width`` words that occur twice or more."""
    last = F.size(words) - width

    def covered(starts: Column) -> Column:
        """Words under windows that begin at these ascending places."""
        steps = F.transform(starts, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - x, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeated(windows: Column) -> Column:
        """Places of the windows, sorted by hash, that equal a neighbour."""
        same = F.filter(windows, lambda x, i: F.coalesce(
            (x["hash"] == F.get(windows, i - 1)["hash"]) | (x["hash"] == F.get(windows, i + 1)["hash"]),
            x["hash"] == F.coalesce(F.get(windows, i - 1)["hash"], F.get(windows, i + 1)["hash"]), F.lit(False)))
        return F.sort_array(F.transform(same, lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bind(placed, lambda w: bind(repeated(w), covered)))

    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))
    return F.when(last < 1, F.lit(0)).otherwise(bind(hashes, count))


def text_statistics(text: Column) -> Column:
    """Counts of words, their characters, symbols, stop words, lines and repeats.

    Words are runs of characters other than ASCII white space; a line counts
    if it holds a word.  A null text has none of them.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.length(F.regexp_replace(text, OTHER_LETTERS, "")).cast("long").alias("n_other_letters"),
            bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                           (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"),
        )

    return bind(F.array_remove(F.split(text, SPACES), ""), counts)


def passes(thresholds: tuple[Threshold, ...], counts: dict[str, Column]) -> Column:
    """True if every ratio lies within its bounds; a ratio over nothing is 0."""
    ok = F.lit(True)
    for t in thresholds:
        part, whole = (counts[name] for name in RATIOS[t.ratio])
        ratio = F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
        ok = ok & (F.lit(True) if t.low is None else ratio >= t.low) & (F.lit(True) if t.high is None else ratio <= t.high)
    return ok


def judge_quality(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeat_percent: int = 50,
                  thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Adds the text's counts, ``base_failed`` and ``kept``, replacing columns of these names.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated three-word windows.  ``kept``:
    not failed, and within all thresholds.  Null and empty texts fail.  Stop
    words only count for texts mostly in Latin script.
    """
    s = "_statistics"
    counted = docs.withColumn(s, text_statistics(F.col(text)))
    counts = {n: F.col(f"{s}.{n}") for n in ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_repeat_words")}
    counts |= {n: F.col(f"{s}.lines.{n}") for n in ("n_lines", "n_dup_lines")}
    failed = (counts["n_words"] < min_words) | (counts["n_repeat_words"] * 100 > counts["n_words"] * max_repeat_percent)
    foreign = F.col(f"{s}.n_other_letters") * 2 > counts["word_chars"]
    rated = counts | {"n_stop_words": F.when(foreign, counts["n_words"]).otherwise(counts["n_stop_words"])}
    return counted.withColumns(counts | {"base_failed": failed, "kept": ~failed & passes(thresholds, rated)}).drop(s)
