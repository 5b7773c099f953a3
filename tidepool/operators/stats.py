"""Summary statistics in one aggregation pass.

Statistics are computed wide - one aggregate expression per (column,
statistic) in a single ``groupBy().agg`` so the data is scanned and shuffled
once with map-side partial aggregation - and only the small result is turned
into the long (group, column_name, statistic...) form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .windows import running_total

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ["q25", "q50", "q75"]


def _long(wide: DataFrame, group: list[str], columns: list[str], stats: list[str],
          extra: list[str] = ()) -> DataFrame:
    """Turn ``<stat>__<col>`` columns into one row per column name."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{s}__{c}").alias(s) for s in stats])
        for c in columns]))
    return wide.select(*group, *extra, rows.alias("_r")).select(*group, "_r.*", *extra)


def column_stats(df: DataFrame, group: list[str], columns: list[str], quantiles: str | None = None,
                 accuracy: int = 10000, time_col: str | None = None) -> DataFrame:
    """Per group and column: n, mean, sample std, min, max and optionally
    quartiles - exact (linear interpolation between order statistics) or
    approximate (``percentile_approx``).  With ``time_col`` the group's row
    count and time range are added."""
    aggs: list[Column] = []
    stats = ["n", "mean", "std", "min"]
    if quantiles:
        stats += QUARTILE_NAMES
    stats += ["max"]
    for c in columns:
        v = F.col(c)
        aggs += [F.count(v).alias(f"n__{c}"), F.avg(v).alias(f"mean__{c}"),
                 F.stddev_samp(v).alias(f"std__{c}"), F.min(v).alias(f"min__{c}"),
                 F.max(v).alias(f"max__{c}")]
        if quantiles == "approx":
            aggs.append(F.percentile_approx(v, list(QUARTILES), accuracy).alias(f"q__{c}"))
    extra = []
    if time_col:
        aggs += [F.count(F.lit(1)).alias("n_rows"), F.min(time_col).alias("time_min"),
                 F.max(time_col).alias("time_max")]
        extra = ["n_rows", "time_min", "time_max"]
    wide = df.groupBy(*group).agg(*aggs)
    if quantiles == "exact":
        long = _long(wide, group, columns, [s for s in stats if s not in QUARTILE_NAMES], extra)
        return _with_groups(long, exact_quartiles(df, group, columns), [*group, "column_name"], "left").select(
            *group, "column_name", *stats, *extra)
    if quantiles:
        wide = wide.withColumns({f"{s}__{c}": F.col(f"q__{c}")[k] for c in columns for k, s in enumerate(QUARTILE_NAMES)})
    return _long(wide, group, columns, stats, extra)


def _with_groups(df: DataFrame, groups: DataFrame, key: list[str], how: str = "inner") -> DataFrame:
    """Join on key columns that may be null."""
    renamed = groups.withColumnsRenamed({k: f"_key_{k}" for k in key})
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in key]
    return df.join(renamed, same, how).drop(*[f"_key_{k}" for k in key])


def exact_quartiles(df: DataFrame, group: list[str], columns: list[str]) -> DataFrame:
    """(group, column_name, q25, q50, q75) by linear interpolation between
    order statistics, for groups of any size.

    Equal values are counted first.  Running totals over the sorted distinct
    values then tell which values hold the wanted ranks, so a large group is
    sorted by many tasks and gathered by none.
    """
    key = [*group, "column_name"]
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    counted = df.select(*group, cells.alias("_c")).select(*group, "_c.*").where("value is not null").groupBy(*key, "value").agg(
        F.count("*").alias("_n"))
    ranked = running_total(counted, [*key, "value"], "_upto", weight="_n").withColumn("_from", F.col("_upto") - F.col("_n"))
    sizes = ranked.groupBy(*key).agg(F.min("_from").alias("_first"), F.max("_upto").alias("_end"))
    placed = _with_groups(ranked, sizes, key)
    at = {s: F.col("_first") + (F.col("_end") - F.col("_first") - 1) * p for s, p in zip(QUARTILE_NAMES, QUARTILES)}
    holds = lambda rank: (rank >= F.col("_from")) & (rank < F.col("_upto"))
    found = placed.groupBy(*key).agg(*[
        F.max(F.when(holds(rank), F.struct("value", (position - F.floor(position)).alias("share")))).alias(f"{side}_{s}")
        for s, position in at.items() for side, rank in (("low", F.floor(position)), ("high", F.ceil(position)))])
    between = lambda s: ((1 - F.col(f"low_{s}.share")) * F.col(f"low_{s}.value") + F.col(f"low_{s}.share") * F.col(f"high_{s}.value"))
    return found.select(*key, *[F.when(F.col(f"low_{s}.value") == F.col(f"high_{s}.value"), F.col(f"low_{s}.value"))
                                .otherwise(between(s)).alias(s) for s in QUARTILE_NAMES])


#: Size of the quantile sketches; ranks read from one are off by 0.5% at most, in 99 of 100 cases.
SKETCH = 800


def slice_sketches(df: DataFrame, group: list[str], columns: list[str], time_col: str = "time") -> DataFrame:
    """Statistics of each slice and column that can be merged later, quartiles
    included: a sketch of the values stands in for them."""
    slices = column_stats(df, group, columns, time_col=time_col)
    sketches = _long(df.groupBy(*group).agg(*[F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(SKETCH)).alias(f"sketch__{c}") for c in columns]),
                     group, columns, ["sketch"])
    return _with_groups(slices, sketches, [*group, "column_name"], "left")


def merge_slice_sketches(slices: DataFrame, group: list[str]) -> DataFrame:
    """Statistics of groups of slices (see :func:`merge_slice_stats`) with
    quartiles, each a value of the column near its rank, and the time range.
    No row of the data is read again."""
    key = [*group, "column_name"]
    filled = slices.where("n > 0").groupBy(*key).agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    quartiles = filled.select(*key, *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(q) for q, p in zip(QUARTILE_NAMES, QUARTILES)])
    times = slices.groupBy(*group).agg(F.min("time_min").alias("time_min"), F.max("time_max").alias("time_max"))
    merged = _with_groups(merge_slice_stats(slices, group), quartiles, key, "left")
    return _with_groups(merged, times, group).select(*key, "n", "mean", "std", "min", *QUARTILE_NAMES, "max", "time_min", "time_max")


def merge_slice_stats(slices: DataFrame, group: list[str]) -> DataFrame:
    """Combine per-slice (n, mean, std, min, max) into per-group statistics
    without rescanning rows: weighted mean and pooled variance
    s² = Σ[(nᵢ-1)sᵢ² + nᵢ(mᵢ-m)²] / (n-1), with sᵢ = 0 when nᵢ = 1.
    The window and the aggregation share one shuffle of the slices."""
    key = [*group, "column_name"]
    w = Window.partitionBy(*key)
    n, total = F.col("n"), F.sum("n")
    s = slices.withColumn("m", F.try_divide(F.sum(n * F.col("mean")).over(w), total.over(w)))
    si = F.when(n > 1, F.col("std")).otherwise(F.lit(0.0))
    ss = F.sum((n - 1) * si * si + n * F.pow(F.col("mean") - F.col("m"), 2))
    return s.groupBy(*key).agg(
        total.alias("n"), F.max("m").alias("mean"),
        F.when(total > 1, F.sqrt(ss / F.nullif(total - 1, F.lit(0)))).alias("std"),
        F.min("min").alias("min"), F.max("max").alias("max"))


def table_stats(df: DataFrame, columns: list[str], time_col: str = "time") -> DataFrame:
    """Whole-table statistics: per column non-null count, min and max, with
    the table's row count and time range on every row."""
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.min(time_col).alias("time_min"),
            F.max(time_col).alias("time_max")]
    for c in columns:
        aggs += [F.count(c).alias(f"n__{c}"), F.min(c).cast("double").alias(f"min__{c}"),
                 F.max(c).cast("double").alias(f"max__{c}")]
    wide = df.agg(*aggs)
    out = _long(wide, [], columns, ["n", "min", "max"], ["n_rows", "time_min", "time_max"])
    return out.withColumn("has_rows", F.col("n_rows") > 0)


def stats_json(described: DataFrame, group: str = "dataset") -> DataFrame:
    """One JSON document per group: {column: {count, mean, std, min, 25%, 50%,
    75%, max}, time: {min, max}} with ISO times ending in .000Z."""
    per_col = F.struct(
        F.col("n").cast("double").alias("count"), F.col("mean").alias("mean"), F.col("std").alias("std"),
        F.col("min").alias("min"), F.col("q25").alias("25%"), F.col("q50").alias("50%"),
        F.col("q75").alias("75%"), F.col("max").alias("max"))
    iso = "yyyy-MM-dd'T'HH:mm:ss'.000Z'"
    time_doc = F.to_json(F.struct(F.date_format("time_min", iso).alias("min"),
                                  F.date_format("time_max", iso).alias("max")), {"ignoreNullFields": "false"})
    grouped = described.groupBy(group).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("column_name", per_col)))).alias("cols"),
        F.first(time_doc, ignorenulls=True).alias("time_doc"))
    head = F.when(F.size("cols") > 0, F.concat(F.expr("substring(to_json(cols, map('ignoreNullFields', 'false')), 1, "
                                                       "length(to_json(cols, map('ignoreNullFields', 'false'))) - 1)"),
                                               F.lit(","))).otherwise(F.lit("{"))
    body = F.concat(head, F.lit('"time":'), F.coalesce("time_doc", F.lit('{"min":null,"max":null}')), F.lit("}"))
    return grouped.select(group, body.alias("stats"))
