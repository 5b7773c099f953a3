"""Language identification with interpolated Kneser-Ney character models.

One model per language is fitted on a bounded sample of labelled texts.  The
n-grams of all languages share sorted hash arrays, so one binary search per
character finds its probability in every language.  A text gets the language
with the lowest cross-entropy per character.  Texts that no model explains as
well as it explained held-back labelled texts are not accepted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters in the longest n-gram.
ORDER = 4
#: Code of the marks before a text, and of any run of characters that are not letters.
MARK, GAP = 1, 32
#: Characters scored at once; longer texts are scored piece by piece.
PIECE = 1 << 18
#: Share of the held-back texts that sets what is accepted, and how many a language needs for a limit of its own.
USUAL, ENOUGH = 0.95, 100
UNKNOWN = "und"
RESULT = "lang string, score double, cross_entropy double, accepted boolean"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class LanguageModel:
    """grams[k], contexts[k]: sorted hashes and, per language, log probabilities
    (or log back-off weights) of order k; unseen: the log probability below order 1."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    unseen: np.ndarray
    typical: np.ndarray
    tolerance: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The code of every letter, GAP for all other characters."""
    return np.fromiter((c if chr(c).isalpha() else GAP for c in range(0x110000)), np.uint32, 0x110000)


def letter_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of the texts in a row, ORDER - 1 marks before each,
    and the places where each text and its marks begin (one more at the end)."""
    texts = [t.lower() for t in texts]
    pad = ORDER - 1
    starts = np.concatenate([[0], np.cumsum([len(t) + pad for t in texts], dtype=np.int64)])
    joined = "".join(" " * pad + t for t in texts)
    codes = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    for k in range(pad):
        codes[starts[:-1] + k] = MARK
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != GAP) | (codes[:-1] != GAP)
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    return codes[keep], kept_before[starts]


def _hashes(codes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` codes that end at each place."""
    out = np.zeros(len(ends), np.uint64)
    for back in range(length - 1, -1, -1):
        out = out * _FACTOR + codes[ends - back]
    return out


def _gram_counts(batches):
    """Counts of the longest n-grams per language and batch."""
    for frame in batches:
        for lang, texts in frame.groupby("lang")["text"]:
            counts: dict[str, int] = {}
            for piece in _pieces(texts.tolist()):
                codes, _ = letter_codes([t for _, t in piece])
                ends = np.flatnonzero(codes != MARK)
                if not len(ends):
                    continue
                _, first, n = np.unique(_hashes(codes, ends, ORDER), return_index=True, return_counts=True)
                rows = codes[ends[first][:, None] + np.arange(1 - ORDER, 1)]
                chars = rows.astype("<u4").tobytes().decode("utf-32-le")
                for k, c in enumerate(n.tolist()):
                    gram = chars[k * ORDER:(k + 1) * ORDER]
                    counts[gram] = counts.get(gram, 0) + c
            if counts:
                yield pd.DataFrame({"lang": lang, "gram": list(counts), "n": list(counts.values())})


def _pieces(texts: list[str]):
    """(index of the text, part of it), in lists of about PIECE characters."""
    out, size = [], 0
    for k, text in enumerate(texts):
        for at in range(0, len(text), PIECE):
            part = text[at:at + PIECE]
            out.append((k, part))
            size += len(part)
            if size >= PIECE:
                yield out
                out, size = [], 0
    if out:
        yield out


def _per_key(keys: pd.Series, values: np.ndarray) -> tuple[np.ndarray, pd.Index, np.ndarray]:
    """Sums of the rows of ``values`` by key: the key number of each row, keys, sums."""
    number, unique = pd.factorize(keys)
    sums = np.zeros((len(unique), values.shape[1]))
    np.add.at(sums, number, values)
    return number, unique, sums


def _hash_strings(grams: pd.Index, length: int) -> np.ndarray:
    codes = np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32)
    return _hashes(codes, np.arange(len(grams)) * length + length - 1, length)


def _sorted_table(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return keys[order], np.ascontiguousarray(values[order], dtype=np.float32)


def kneser_ney(counts: pd.DataFrame) -> LanguageModel:
    """Interpolated Kneser-Ney models from counts (lang, gram, n) of the longest n-grams."""
    languages = sorted(counts["lang"].unique())
    wide = counts.pivot_table(index="gram", columns="lang", values="n", fill_value=0)[languages]
    grams, values = [wide.index], [wide.to_numpy(float)]
    for _ in range(ORDER - 1):  # below the longest, an n-gram counts once for each character seen before it
        _, shorter, kinds = _per_key(pd.Series(grams[-1]).str[1:], (values[-1] > 0).astype(float))
        grams.append(pd.Index(shorter))
        values.append(kinds)
    unseen = 1 / (len(grams[-1]) + 1.0)
    lower, below = pd.Index([""]), np.full((1, len(languages)), unseen)
    tables, contexts = [None], [None]
    for length in range(1, ORDER + 1):
        names, c = grams[ORDER - length], values[ORDER - length]
        once, twice = (c == 1).sum(0), (c == 2).sum(0)
        discount = np.where(once + twice > 0, once / np.maximum(once + 2 * twice, 1), 0.5)
        number, context, total = _per_key(pd.Series(names).str[:-1], c)
        _, _, kinds = _per_key(pd.Series(names).str[:-1], (c > 0).astype(float))
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        shorter = below[lower.get_indexer(pd.Series(names).str[1:])] if length > 1 else np.broadcast_to(below, c.shape)
        p = np.maximum(c - discount, 0) / np.maximum(total, 1)[number] + weight[number] * shorter
        weight, p = np.maximum(weight, 1e-9), np.maximum(p, 1e-12)
        tables.append(_sorted_table(_hash_strings(names, length), np.log(p)))
        contexts.append(_sorted_table(_hash_strings(context, length - 1) if length > 1 else np.zeros(1, np.uint64),
                                      np.log(weight)))
        lower, below = names, p
    n = len(languages)
    return LanguageModel(languages, tables, contexts, np.full(n, np.log(unseen), np.float32), np.zeros(n), np.full(n, np.inf))


def _find(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table[0], wanted), len(table[0]) - 1)
    return at, table[0][at] == wanted


def _log_probabilities(model: LanguageModel, codes: np.ndarray, ends: np.ndarray, length: int = ORDER) -> np.ndarray:
    """Per place and language, the log probability of the character after those before it."""
    if length == 0:
        return np.broadcast_to(model.unseen, (len(ends), len(model.languages)))
    at, found = _find(model.grams[length], _hashes(codes, ends, length))
    out = model.grams[length][1][at]
    missing = np.flatnonzero(~found)
    if len(missing):
        rest = ends[missing]
        at, known = _find(model.contexts[length], _hashes(codes, rest - 1, length - 1))
        out[missing] = _log_probabilities(model, codes, rest, length - 1) + np.where(
            known[:, None], model.contexts[length][1][at], 0)
    return out


def cross_entropies(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters scored in each text, and nats per character for each language."""
    sums, n = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts), np.int64)
    for piece in _pieces(texts):
        codes, starts = letter_codes([t for _, t in piece])
        ends = np.flatnonzero(codes != MARK)
        scores = _log_probabilities(model, codes, ends)
        first = np.searchsorted(ends, starts)
        owner = np.array([k for k, _ in piece])
        total = np.add.reduceat(np.vstack([scores, np.zeros((1, scores.shape[1]), scores.dtype)]), first[:-1], axis=0, dtype=np.float64)
        np.add.at(sums, owner, total)
        np.add.at(n, owner, np.diff(first))
    return n, -sums / np.maximum(n, 1)[:, None]


def _excess(model: LanguageModel, n: np.ndarray, entropy: np.ndarray, best: np.ndarray) -> np.ndarray:
    """How much worse than is typical a text is explained; short texts vary more and count less."""
    return (entropy - model.typical[best]) * np.sqrt(np.minimum(n, 100) / 100)


def fit(labelled: DataFrame, documents_per_language: int = 1500, slack: float = 1.5) -> LanguageModel | None:
    """Models from columns ``text`` and ``lang``; rows where either is null are left out.

    About ``documents_per_language`` texts of each language are drawn, a fifth
    of them only to calibrate what is accepted: up to ``slack`` times the excess
    that USUAL of them stay within, so that a few wrong labels do not count.
    A language whose texts would all be held back is fitted on them instead.
    None if no row is labelled.
    """
    spark = labelled.sparkSession
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    sample = labelled.sampleBy("lang", {k: min(1.0, documents_per_language / n) for k, n in sizes.items()}, seed=11)
    held_back = F.pmod(F.xxhash64("text"), F.lit(5)) == 0

    def gram_counts(texts: DataFrame) -> pd.DataFrame:
        found = texts.mapInPandas(_gram_counts, "lang string, gram string, n long")
        return found.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()

    counts = gram_counts(sample.where(~held_back))
    rare = sorted(set(sizes) - set(counts["lang"]))
    if rare:
        counts = pd.concat([counts, gram_counts(sample.where(F.col("lang").isin(rare)))], ignore_index=True)
        held_back &= ~F.col("lang").isin(rare)
    if counts.empty:
        return None
    model = kneser_ney(counts)
    shared = spark.sparkContext.broadcast(model)

    def entropies(batches):
        for frame in batches:
            n, found = cross_entropies(shared.value, frame["text"].tolist())
            best = found.argmin(1)
            named = np.array(shared.value.languages, object)[best] == frame["lang"].to_numpy()  # else the label may be wrong
            yield pd.DataFrame({"n": n, "best": best, "entropy": found[np.arange(len(n)), best]})[(n > 0) & named]

    seen = sample.where(held_back).mapInPandas(entropies, "n long, best long, entropy double").toPandas()
    if len(seen):
        overall = seen["entropy"].median()
        model.typical = np.array([seen.loc[seen["best"] == k, "entropy"].median() for k in range(len(model.languages))])
        model.typical = np.where(np.isnan(model.typical), overall, model.typical)
        seen["excess"] = _excess(model, seen["n"].to_numpy(), seen["entropy"].to_numpy(), seen["best"].to_numpy())
        usual = np.full(len(model.languages), seen["excess"].quantile(USUAL))
        for best, excess in seen.groupby("best")["excess"]:
            if len(excess) >= ENOUGH:
                usual[best] = excess.quantile(USUAL)
        model.tolerance = slack * np.maximum(usual, 0.1)
    return model


def identify(model: LanguageModel | None, texts: list[str | None]) -> pd.DataFrame:
    """Language, posterior probability, nats per character and acceptance of each text."""
    n_texts = len(texts)
    out = pd.DataFrame({"lang": [UNKNOWN] * n_texts, "score": 0.0, "cross_entropy": np.nan, "accepted": False})
    rows = [k for k, t in enumerate(texts) if t is not None and any(map(str.isalpha, t))]
    if model is None or not rows:
        return out
    n, entropy = cross_entropies(model, [texts[k] for k in rows])
    best = entropy.argmin(1)
    lowest = entropy[np.arange(len(rows)), best]
    out.loc[rows, "lang"] = np.array(model.languages, object)[best]
    out.loc[rows, "score"] = 1 / np.exp((lowest[:, None] - entropy) * n[:, None]).sum(1)
    out.loc[rows, "cross_entropy"] = lowest
    out.loc[rows, "accepted"] = _excess(model, n, lowest, best) <= model.tolerance[best]
    return out


def language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> Column:
    """A column with fields lang, score (0 to 1), cross_entropy and accepted.

    Null texts and texts without a letter get ``und``, score 0, and are not
    accepted; so does every text if ``model`` is None.  Texts of any length
    are scored whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def identified(texts: pd.Series) -> pd.DataFrame:
        return identify(shared.value, texts.tolist())

    return identified(F.col(text))
