"""From raw documents to token ids, in stages that each work on what the one before kept.

Documents in no known language go; of near copies one stays; documents with
benchmark passages go; secrets are masked; what is left is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import bpe, decontamination, jaccard_join, language_id, secret_scan
from tidepool.llm.queries import BPE_FILE
from tidepool.session import fresh_dir
from tidepool.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that one of the corpus's own languages explains."""
    model = language_id.fit(docs)
    return docs.where(language_id.language(docs, model)["accepted"])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with a similarity of 0.8 or more in runs of five words."""
    return jaccard_join.keep_one(docs, width=5, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and the length counted anew."""
    masked = docs.withColumn("text", secret_scan.redacted(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], BPE_FILE)
    coded = docs.withColumn("coded", bpe.encoded_and_checked(F.col("text"), path)).select("*", "coded.*")
    return coded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decodes")


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, "corpus_" + name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
