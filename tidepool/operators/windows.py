"""Order-dependent operators expressed as windows with bounded partitions."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window, functions as F

from ..session import fresh_dir


def forward_fill(df: DataFrame, col: str, by: list[str], order: str, block: int = 100_000) -> DataFrame:
    """Carry the last non-null ``col`` down each ``by`` group in ``order``.

    Rows are cut into blocks of ``block`` consecutive order values, so no
    window partition exceeds one block however large a group is.  Each block
    fills from its own rows; rows still empty take the last value of the
    nearest earlier block that has one, found over the small per-block
    summary table.
    """
    b = F.floor(F.col(order) / F.lit(block)).cast("long")
    d = df.withColumn("_blk", b)
    in_block = Window.partitionBy(*by, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_ff", F.last(col, ignorenulls=True).over(in_block))
    summary = (d.where(F.col(col).isNotNull())
               .groupBy(*by, "_blk").agg(F.max_by(col, order).alias("_last")))
    blocks = d.select(*by, "_blk").distinct().join(summary, [*by, "_blk"], "left")
    prior = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*by, "_blk", F.last("_last", ignorenulls=True).over(prior).alias("_carry"))
    out = d.join(carry, [*by, "_blk"], "left")
    return out.withColumn(col, F.coalesce(F.col("_ff"), F.col("_carry"))).drop("_blk", "_ff", "_carry")


def first_per_key(df: DataFrame, key: list[str], order: list) -> DataFrame:
    """The first row of each key in the given order (ties broken by the order
    columns), unlike ``dropDuplicates`` which keeps an arbitrary row."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def running_total(df: DataFrame, order: list[str], name: str, weight: str | None = None) -> DataFrame:
    """Adds the sum of ``weight`` (1 for each row if not given) over a row and
    all rows before it in ``order``.

    The rows are stored in ranges of the order.  Each range is summed in a
    task of its own, and starts from the totals of the ranges before it: one
    number for each task, which the driver adds up.  Rows of equal order come
    in any order.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "ranges")
    ranges = df.withColumn("_add", F.col(weight) if weight else F.lit(1)).repartitionByRange(*order)
    ranges.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    sums = sorted(tuple(r) for r in stored.groupBy("_range").agg(F.sum("_add").cast("long")).collect())
    before = list(zip((r for r, _ in sums), accumulate((n for _, n in sums), initial=0)))
    starts = spark.createDataFrame(before, "_range int, _before long")
    upto = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return stored.join(starts, "_range").withColumn(name, (F.sum("_add").over(upto) + F.col("_before")).cast("long")).drop(
        "_range", "_add", "_before")


def dense_ids(df: DataFrame, order: list[str], name: str, start_after=0) -> DataFrame:
    """Consecutive ids 1, 2, ... (after ``start_after``) in ``order``, over a
    table of any size."""
    return running_total(df, order, name).withColumn(name, F.col(name) + F.lit(start_after))
