"""The corpus operators applied to the stored tables, one function per job.

Each takes a session and the folder of tables, applies an operator to every
row and derives the columns that the job reports.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (bpe, chat_format, decontamination, fill_in_middle, jaccard_join, language_id, license_scan,
                          quality_rules, repeated_text, secret_scan, simhash, url_filter)
from tidepool.sources.tables import read_table

BPE_FILE = "byte_bpe_50k.json"
#: Site rules by length, the longest first, so that the most specific one decides.
SITE_RULES = tuple(url_filter.site_rule(name, verdict) for name, verdict in (
    ("www.example.com/en/", "allow"),
    ("example.com/en/", "block"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
    ("com/", "allow"),
))
#: Gambling and advertising hosts, with a path or without, for URLs that no site rule covers.
UNWANTED = tuple(url_filter.Rule(f"*{word}*", f".*{word}*{path}", "block")
                 for word in ("casino", "free-bets", "adserver") for path in ("/**", ""))


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by models that never saw a third of the documents."""
    docs = read_table(spark, tables, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    model = language_id.fit(docs.where(fold != 1))
    found = docs.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"),
                        language_id.language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    judged = quality_rules.judge_quality(read_table(spark, tables, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "n_lines", "n_stop_words")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts by kind, and the spans."""
    found = read_table(spark, tables, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *[count(k) for k in secret_scan.KINDS if k != "novel"], F.sha2(_joined_spans(base), 256).alias("base_sha256"),
                        _joined_spans(F.col("found")).alias("spans"), count("novel"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each crawled page's URL is allowed.  A site rule decides before the unwanted hosts do."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, [*SITE_RULES, *UNWANTED])
    site = F.col("rule").isin([r.name for r in SITE_RULES])
    return judged.select("page_id", "host", "path", F.when(site, F.col("rule")).alias("rule"), "verdict")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the share of the item that they hold."""
    return decontamination.contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License notices in every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = license_scan.find_licenses(docs)
    base = F.filter("licenses", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.sort_array(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda s: s["score"])), F.lit(0.0)).alias("score"))


def document_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded with a byte-level BPE from the folder of tokenizer files
    (by default the one that TOKENIZER_DIR names)."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], BPE_FILE)
    docs = read_table(spark, tables, "documents").select("doc_id", bpe.encoded(F.col("text"), path).alias("ids"))
    docs = docs.withColumn("decoded", bpe.decoded(F.col("ids"), path))
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages of 400 bytes or more that stand elsewhere too.
    ``text`` is what remains, with a mark where a removed passage ended inside a character."""
    found = repeated_text.remove_repeats(read_table(spark, tables, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.near_duplicates(read_table(spark, tables, "documents")).select("doc_id", "n_shingles", "component_id")


def document_infills(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, and the text rebuilt from it."""
    docs = read_table(spark, tables, "documents")
    made = docs.select("doc_id", fill_in_middle.filled_in_middle(F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(text, 256).alias("restored_sha256"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of close fingerprints it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back from the formatted text."""
    return chat_format.read_back(chat_format.format_turns(turns))
