"""User-submitted datasets: the clean observation tables, their validation,
profiling, export forms and region and cruise links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.numbers import has_text, text_kind
from ..functions.text import norm_token, sanitize_export, trim_ws
from ..functions.time import trunc_ntz
from ..operators import catalog, cleaning, spatial, stats, windows
from ..operators.cleaning import SUBMITTED_NUMERIC, SUBMITTED_TEXT, SUBMITTED_VARIABLES
from ..session import fresh_dir, stored
from ..sources import sinks
from ..sources.tables import read_table
from . import underway as underway_plans

MAP_SAMPLE_SIZE = 5000
CLEAN_COLUMNS = ["dataset", "line_no", "time", *SUBMITTED_NUMERIC]


def _rows(spark, root) -> DataFrame:
    return read_table(spark, root, "submitted_rows")


def clean(spark: SparkSession, root: str, keep_extra: bool = False) -> DataFrame:
    return cleaning.clean_submitted(_rows(spark, root), keep_extra=keep_extra)


# ------------------------------------------------------------- validation

def check_values(spark: SparkSession, root: str, k: float = 5.0) -> DataFrame:
    """Range checks on coordinates and depth, and variables with values more
    than ``k`` sample standard deviations from the mean, per submission."""
    p = cleaning.parse_submitted(_rows(spark, root), extra=())
    aggs = [F.count_if(~F.col("lat").between(-90, 90)).alias("lat_range"),
            F.count_if(~F.col("lon").between(-180, 180)).alias("lon_range"),
            F.count_if(F.col("depth") < 0).alias("depth_negative")]
    for v in SUBMITTED_VARIABLES:
        aggs += [F.count(v).alias(f"n_{v}"), F.avg(v).alias(f"m_{v}"), F.stddev_samp(v).alias(f"s_{v}")]
    moments = p.groupBy("submission").agg(*aggs)
    ranges = moments.select("submission", F.explode(F.array(
        F.struct(F.lit("lat_range").alias("check"), F.lit("lat").alias("column_name"), F.col("lat_range").alias("n_rows")),
        F.struct(F.lit("lon_range").alias("check"), F.lit("lon").alias("column_name"), F.col("lon_range").alias("n_rows")),
        F.struct(F.lit("depth_negative").alias("check"), F.lit("depth").alias("column_name"),
                 F.col("depth_negative").alias("n_rows")))).alias("r")).select("submission", "r.*")
    j = p.join(moments.select("submission", *[c for v in SUBMITTED_VARIABLES for c in (f"n_{v}", f"m_{v}", f"s_{v}")]),
               "submission")
    out_aggs = [F.count_if((F.col(f"n_{v}") >= 2) & (F.abs(F.col(v) - F.col(f"m_{v}")) > k * F.col(f"s_{v}"))).alias(v)
                for v in SUBMITTED_VARIABLES]
    outl = j.groupBy("submission").agg(*out_aggs).select("submission", F.explode(F.array(*[
        F.struct(F.lit("outlier").alias("check"), F.lit(v).alias("column_name"), F.col(v).alias("n_rows"))
        for v in SUBMITTED_VARIABLES])).alias("r")).select("submission", "r.*")
    return ranges.unionByName(outl).where(F.col("n_rows") > 0)


def check_contract(spark: SparkSession, root: str) -> DataFrame:
    """Per submission: rows missing a key value after parsing, line numbers
    used twice, and numeric cells holding text that is not a number."""
    rows = _rows(spark, root)
    p = cleaning.parse_submitted(rows, extra=())
    nulls = p.groupBy("submission").agg(
        F.count_if(F.col("time").isNull() | F.col("lat").isNull() | F.col("lon").isNull()).alias("n")
    ).withColumn("check", F.lit("null_key"))
    dup = (rows.groupBy("submission", "line_no").count().where("count >= 2")
           .groupBy("submission").agg(F.count(F.lit(1)).alias("n")).withColumn("check", F.lit("duplicate_line")))
    distinct_rows = cleaning.drop_copies(rows.select("submission", "line_no", *SUBMITTED_NUMERIC))

    def bad(c):
        # text that is neither missing, 'BD' (below detection) nor a number
        return F.when((text_kind(F.col(c)) == 3) & ~F.col(c).rlike(r"(?U)^\s*BD\s*$"), 1).otherwise(0)

    mism = distinct_rows.groupBy("submission").agg(
        sum(F.sum(bad(c)) for c in SUBMITTED_NUMERIC).alias("n")).withColumn("check", F.lit("type_mismatch"))
    out = nulls.unionByName(dup).unionByName(mism)
    return out.where(F.col("n") > 0).select("submission", "check", F.col("n").cast("bigint"))


def track_bounds(clean_underway: DataFrame) -> DataFrame:
    return clean_underway.groupBy("cruise").agg(
        F.min("time").alias("time_min"), F.max("time").alias("time_max"),
        F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"),
        F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"))


def check_on_trajectory(spark: SparkSession, root: str) -> DataFrame:
    """Submitted observations outside the time span or area of their cruise's
    ship track."""
    b = track_bounds(underway_plans.clean(spark, root, readings=False))
    obs = clean(spark, root, keep_extra=True).withColumn("cruise", norm_token(F.col("cruise_name")))
    j = obs.join(b, "cruise")
    reasons = F.array(
        F.when(~F.col("time").between(F.col("time_min"), F.col("time_max")), F.lit("time")),
        F.when(~F.col("lat").between(F.col("lat_min"), F.col("lat_max"))
               | ~F.col("lon").between(F.col("lon_min"), F.col("lon_max")), F.lit("space")))
    return (j.select("dataset", "line_no", "cruise", F.explode(F.array_compact(reasons)).alias("reason")))


# -------------------------------------------------------------- profiling

def coverage_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Extreme times, positions and depths per dataset and cruise."""
    c = clean(spark, root, keep_extra=True).withColumn("cruise", norm_token(F.col("cruise_name")))
    aggs = []
    for col in ("time", "lat", "lon", "depth"):
        aggs += [F.min(col).alias(f"{col}_min"), F.max(col).alias(f"{col}_max")]
    return c.groupBy("dataset", "cruise").agg(*aggs, F.count(F.lit(1)).alias("n_rows"))


def st_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Space-time keys held by two or more rows of a dataset."""
    return (clean(spark, root).groupBy("dataset", "time", "lat", "lon", "depth")
            .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2))


def map_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Centre, bounds, span flag and one-degree cell occupancy per dataset."""
    c = clean(spark, root)
    cells = c.groupBy("dataset", F.floor("lat").alias("clat"), F.floor("lon").alias("clon")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("lat").alias("slat"), F.sum("lon").alias("slon"),
        F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"),
        F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"))
    d = cells.groupBy("dataset").agg(
        (F.sum("slat") / F.sum("n")).alias("lat_center"), (F.sum("slon") / F.sum("n")).alias("lon_center"),
        F.min("lat_min").alias("lat_min"), F.max("lat_max").alias("lat_max"),
        F.min("lon_min").alias("lon_min"), F.max("lon_max").alias("lon_max"),
        F.count(F.lit(1)).alias("n_cells"), F.max("n").alias("max_cell_rows"))
    wide = ((F.col("lat_max") - F.col("lat_min")) > 1) | ((F.col("lon_max") - F.col("lon_min")) > 1)
    return d.select("dataset", "lat_center", "lon_center", "lat_min", "lat_max", "lon_min", "lon_max",
                    wide.alias("wide"), "n_cells", "max_cell_rows")


def sample_rows(df: DataFrame, by: str, key: list[str], n: int = MAP_SAMPLE_SIZE, levels: int = 48) -> DataFrame:
    """Exactly min(n, group size) distinct rows per group, chosen by a hash of
    the row key, so the same input gives the same sample.

    Each row gets a uniform number u in [0, 1) from the hash; the sample is
    the n rows of smallest u.  One aggregation counts, per group, the rows
    with u below each threshold 2^-k; the smallest threshold still holding
    min(n, size) rows selects the candidates, about 2n per large group at
    most, and only those are ranked.  The input is read twice, no group is
    ever gathered whole, and the result is exact.
    """
    u = (F.xxhash64(*[F.col(c) for c in [by, *key]]).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53)))
    d = df.withColumn("_u", u)
    counts = d.groupBy(by).agg(F.count(F.lit(1)).alias("_size"),
                               *[F.count_if(F.col("_u") < F.lit(2.0 ** -k)).alias(f"_c{k}") for k in range(1, levels)])
    need = F.least(F.col("_size"), F.lit(n))
    deepest = F.greatest(F.lit(0), *[F.when(F.col(f"_c{k}") >= need, F.lit(k)) for k in range(1, levels)])
    cut = counts.select(by, F.pow(F.lit(2.0), -deepest).alias("_cut"))
    cand = d.join(cut, by).where(F.col("_u") < F.col("_cut"))
    w = Window.partitionBy(by).orderBy("_u", *key)
    return cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn", "_u", "_cut")


def sample_map_points(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable sample of at most 5,000 observations per dataset."""
    return sample_rows(clean(spark, root).select("dataset", "line_no", "lat", "lon"), "dataset", ["line_no"])


def describe(clean_df: DataFrame) -> DataFrame:
    """Exact statistics per dataset and numeric column with the dataset's time range."""
    s = stats.column_stats(clean_df, ["dataset"], list(SUBMITTED_NUMERIC), quantiles="exact", time_col="time")
    return s.select("dataset", "column_name", "n", "mean", "std", "min", "q25", "q50", "q75", "max",
                    "time_min", "time_max")


def describe_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of every submitted dataset."""
    return describe(stored(clean(spark, root), "observations"))


def stats_json(spark: SparkSession, root: str) -> DataFrame:
    """Each dataset's statistics as one JSON document."""
    return stats.stats_json(describe_datasets(spark, root))


def infer_submission_schema(spark: SparkSession, root: str) -> DataFrame:
    """Column type and nullability per submission and column, from the text."""
    rows = cleaning.drop_copies(_rows(spark, root).select("submission", "line_no", *SUBMITTED_TEXT))
    # each cell is classified once; the aggregation only counts the classes
    kinds = rows.select("submission", *[text_kind(F.col(c)).alias(c) for c in SUBMITTED_TEXT])
    aggs = []
    for c in SUBMITTED_TEXT:
        k = F.col(c)
        aggs += [F.count_if(k > 0).alias(f"v__{c}"), F.count_if(k > 1).alias(f"ni__{c}"),
                 F.count_if(k > 2).alias(f"nd__{c}")]
    wide = kinds.groupBy("submission").agg(*aggs)
    items = []
    for c in SUBMITTED_TEXT:
        v, ni, nd = F.col(f"v__{c}"), F.col(f"ni__{c}"), F.col(f"nd__{c}")
        typ = (F.lit("timestamp") if c == "time" else
               F.when(v == 0, "string").when(ni == 0, "bigint").when(nd == 0, "double").otherwise("string"))
        if c in ("time", "lat", "lon"):
            nullable = F.lit(False)
        elif c == "depth":
            nullable = v == 0
        else:
            nullable = F.lit(True)
        items.append(F.struct(F.lit(c).alias("column_name"), typ.alias("inferred_type"), nullable.alias("nullable")))
    return wide.select("submission", F.explode(F.array(*items)).alias("r")).select("submission", "r.*")


def hoist_constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns holding one raw value on every row of a submission (or null on
    every row), with that value."""
    rows = cleaning.drop_copies(_rows(spark, root).select("submission", "line_no", *SUBMITTED_TEXT))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in SUBMITTED_TEXT:
        aggs += [F.count(c).alias(f"n__{c}"), F.min(c).alias(f"lo__{c}"), F.max(c).alias(f"hi__{c}")]
    wide = rows.groupBy("submission").agg(*aggs)
    items = []
    for c in SUBMITTED_TEXT:
        n, lo, hi = F.col(f"n__{c}"), F.col(f"lo__{c}"), F.col(f"hi__{c}")
        const = (n == 0) | ((n == F.col("_n")) & (lo == hi))
        items.append(F.struct(F.lit(c).alias("column_name"), const.alias("_const"), lo.alias("value")))
    return (wide.select("submission", F.explode(F.array(*items)).alias("r")).select("submission", "r.*")
            .where("_const").drop("_const"))


SPARSE_COLUMNS = ["cruise_name", "station", "prochlorococcus", "synechococcus", "nitrate", "comment"]


def pack_sparse(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace mostly empty columns by one map holding only non-null cells."""
    m = F.map_filter(F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c))]), lambda k, v: v.isNotNull())
    return df.withColumn("sparse", m).drop(*columns)


def unpack_sparse(df: DataFrame, columns: list[str]) -> DataFrame:
    """The wide form back from :func:`pack_sparse`; absent keys become null."""
    return df.withColumns({c: F.col("sparse")[c] for c in columns}).drop("sparse")


def pack_sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    rows = cleaning.drop_copies(_rows(spark, root))
    return pack_sparse(rows, SPARSE_COLUMNS).select("submission", "line_no", "time", "lat", "lon", "depth", "sparse")


def sanitize_export_text(spark: SparkSession, root: str) -> DataFrame:
    """Free-text comments made safe for delimited export."""
    rows = cleaning.drop_copies(_rows(spark, root).select("submission", "line_no", "comment"))
    return rows.select("submission", "line_no", sanitize_export(F.col("comment")).alias("comment"))


def forward_fill_stations(spark: SparkSession, root: str) -> DataFrame:
    """The last known station label carried down each submitted sheet."""
    rows = cleaning.drop_copies(_rows(spark, root).select("submission", "line_no", "station"))
    return windows.forward_fill(rows, "station", ["submission"], "line_no")


# ------------------------------------------------------------ cruise views

SPLIT_COLUMNS = ["time", "lat", "lon", "depth", "station", "prochlorococcus", "synechococcus", "nitrate", "comment"]


def _present(c):
    return has_text(F.col(c))


def cruise_manifest(rows: DataFrame, columns: list[str] = SPLIT_COLUMNS, without_cruise: bool = False) -> DataFrame:
    """(submission, cruise, column_name, n_values) for columns with data; with
    ``without_cruise`` also for rows that name no cruise, under a null one."""
    r = rows.withColumn("cruise", norm_token(F.col("cruise_name")))
    r = r if without_cruise else r.where(F.col("cruise_name").isNotNull())
    wide = r.groupBy("submission", "cruise").agg(*[F.count_if(_present(c)).alias(c) for c in columns])
    return (wide.select("submission", "cruise", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_values")) for c in columns])).alias("m"))
        .select("submission", "cruise", "m.*").where(F.col("n_values") > 0))


def split_by_cruise(rows: DataFrame, out: str) -> DataFrame:
    """Write one folder per submission and cruise in one job.  A line of its
    JSON files holds only cells with text, so a folder read by itself has just
    the columns with data.  The columns are listed beside; returns that list."""
    rows = cleaning.drop_copies(rows.select("submission", "line_no", "cruise_name", *SPLIT_COLUMNS))
    named = rows.where(F.col("cruise_name").isNotNull()).withColumn("cruise", norm_token(F.col("cruise_name")))
    cells = named.select("submission", "cruise", "line_no", *[F.when(_present(c), F.col(c)).alias(c) for c in SPLIT_COLUMNS])
    sinks.write_records(cells, f"{out}/rows", ["submission", "cruise"], sort=["line_no"])
    manifest = cruise_manifest(rows)
    manifest.write.mode("overwrite").parquet(f"{out}/columns")
    return manifest


def split_submissions_by_cruise(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "cruise_exports")
    split_by_cruise(_rows(spark, root), out)
    return spark.read.parquet(f"{out}/columns").select("submission", "cruise", "column_name", "n_values")


def shared_variables(spark: SparkSession, root: str) -> DataFrame:
    """Variables a cruise has data for that the variable sheet also describes."""
    rows = cleaning.drop_copies(_rows(spark, root).select("submission", "line_no", "cruise_name",
                                                         *SUBMITTED_VARIABLES))
    r = rows.where(F.col("cruise_name").isNotNull()).withColumn("cruise", norm_token(F.col("cruise_name")))
    wide = r.groupBy("submission", "cruise").agg(*[F.count_if(_present(c)).alias(c) for c in SUBMITTED_VARIABLES])
    has = (wide.select("submission", "cruise", F.explode(F.array(*[
        F.struct(F.lit(c).alias("var_short_name"), F.col(c).alias("n")) for c in SUBMITTED_VARIABLES])).alias("m"))
        .select("submission", "cruise", "m.*").where(F.col("n") > 0).drop("n"))
    vs = catalog.variables(read_table(spark, root, "variable_sheets")).select(
        "submission", "var_short_name", trim_ws(F.col("var_long_name")).alias("long_name"),
        trim_ws(F.col("var_unit")).alias("unit"))
    return has.join(vs, ["submission", "var_short_name"])


def fill_position_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Submitted rows without a position, paired with every ship position of
    their cruise recorded in the same minute."""
    p = cleaning.parse_submitted(_rows(spark, root), extra=("cruise_name",))
    left = (p.where(F.col("time").isNotNull() & F.col("cruise_name").isNotNull()
                    & (F.col("lat").isNull() | F.col("lon").isNull()))
            .select("submission", "line_no", "time", norm_token(F.col("cruise_name")).alias("cruise"),
                    trunc_ntz(F.col("time")).alias("minute")))
    right = underway_plans.clean(spark, root, readings=False).select(
        "cruise", F.col("source_file"), F.col("line_no").alias("source_line"),
        trunc_ntz(F.col("time")).alias("minute"), "lat", "lon")
    return left.join(right, ["cruise", "minute"]).select(
        "submission", "line_no", "source_file", "source_line", "time", "lat", "lon")


def derive_dataset_trajectories(spark: SparkSession, root: str) -> DataFrame:
    """Cruise trajectory rows from the clean observations of submitted datasets."""
    obs = clean(spark, root, keep_extra=True).where(F.col("cruise_name").isNotNull())
    linked = catalog.link_cruises(obs, read_table(spark, root, "cruises"))
    return linked.select("cruise_id", "time", "lat", "lon").distinct()


# ---------------------------------------------------------------- regions

def classify_points_regions(spark: SparkSession, root: str) -> DataFrame:
    """Each clean observation in every ocean region that contains it."""
    pts = clean(spark, root).select("dataset", "line_no", "lat", "lon")
    return spatial.classify_points(pts, read_table(spark, root, "catalog_terms")).select(
        "dataset", "line_no", "region_id")


def dataset_regions(clean_df: DataFrame, terms: DataFrame) -> DataFrame:
    inside = spatial.classify_points(clean_df.select("dataset", "lat", "lon"), terms)
    names = terms.where(F.col("kind") == "region").select(F.col("term_id").alias("region_id"),
                                                          F.col("label").alias("region_name"))
    return inside.select("dataset", "region_id").distinct().join(names, "region_id").select(
        "dataset", "region_id", "region_name")


def datasets_without_region(clean_df: DataFrame, links: DataFrame) -> DataFrame:
    """Datasets none of whose observations lie in any region."""
    return clean_df.select("dataset").distinct().join(links.select("dataset"), "dataset", "left_anti")


def tag_dataset_regions(spark: SparkSession, root: str) -> DataFrame:
    """Dataset-region links from the observations' positions, stored with a
    list of the datasets that lie in no region."""
    out = fresh_dir(spark, "dataset_regions")
    observations = clean(spark, root)
    dataset_regions(observations, read_table(spark, root, "catalog_terms")).write.parquet(f"{out}/links")
    links = spark.read.parquet(f"{out}/links")
    datasets_without_region(observations, links).write.parquet(f"{out}/without_region")
    return links


def catalog_search(spark: SparkSession, root: str, keyword: str = "cyto",
                   region: str = "Equatorial Band") -> DataFrame:
    """Submissions with a variable keyword containing ``keyword`` (case
    ignored) and an observation strictly inside the named region."""
    kw = catalog.keywords(read_table(spark, root, "variable_sheets"))
    by_kw = kw.where(F.lower("keyword").contains(keyword.lower())).select("submission").distinct()
    terms = read_table(spark, root, "catalog_terms")
    one = terms.where((F.col("kind") == "region") & (F.col("label") == region))
    pts = clean(spark, root, keep_extra=True).select("submission", "lat", "lon")
    hit = spatial.classify_points(pts.join(by_kw, "submission", "left_semi"), one).select("submission").distinct()
    return hit


# -------------------------------------------------------------- ingestion

def incomplete(submissions: DataFrame, sheets: DataFrame, var_sheets: DataFrame) -> DataFrame:
    """(submission, reason) for submissions that lack one of their sheets."""
    without = lambda sheet, reason: submissions.join(sheet.select("submission").distinct(), "submission", "left_anti").withColumn(
        "reason", F.lit(reason))
    return without(sheets, "no_dataset_sheet").unionByName(without(var_sheets, "no_variable_sheet"))


def sheet_tables(sheets: DataFrame, var_sheets: DataFrame, cruises: DataFrame) -> dict[str, DataFrame]:
    """Catalog tables that follow from the sheets alone."""
    names = catalog.declared_cruise_names(sheets)
    return {"datasets": catalog.datasets(sheets), "references": catalog.references(sheets), "keywords": catalog.keywords(var_sheets),
            "dataset_cruises": catalog.link_cruises(names, cruises).select("submission", "cruise_id").distinct()}


def observation_tables(observations: DataFrame, var_sheets: DataFrame, terms: DataFrame) -> dict[str, DataFrame]:
    """Catalog tables that describe the observations of each dataset."""
    return {"variables": register_variables_from(observations, var_sheets, terms),
            "dataset_regions": dataset_regions(observations, terms), "stats": stats.stats_json(describe(observations))}


def ingest(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Full ingestion of submitted datasets.

    Writes under ``out``: the clean observations partitioned by dataset, year
    and month and sorted by time, lat, lon, depth; the catalog rows
    (datasets, references, variables, keywords, cruise and region links) and
    per-dataset statistics as JSON.  A submission missing its dataset or
    variable sheet is listed under ``failed`` and left out of the catalog;
    the others are not affected.
    """
    rows, sheets, var_sheets, cruises, terms = (read_table(spark, root, t) for t in (
        "submitted_rows", "dataset_sheets", "variable_sheets", "cruises", "catalog_terms"))
    paths = {"failed": f"{out}/failed", "observations": f"{out}/observations"}
    incomplete(rows.select("submission").distinct(), sheets, var_sheets).write.mode("overwrite").parquet(paths["failed"])
    failed = spark.read.parquet(paths["failed"])
    complete = lambda df: df.join(failed, "submission", "left_anti")

    # sheets may describe submissions that have no rows
    arrived = rows.select("submission").distinct()
    sheets, var_sheets = (s.join(arrived, "submission", "left_semi") for s in (complete(sheets), complete(var_sheets)))
    obs = cleaning.clean_submitted(complete(rows), keep_extra=True)
    obs = obs.withColumns({"year": F.year("time"), "month": F.month("time")})
    sinks.write_partitioned(obs.drop("submission", "station"), paths["observations"], ["dataset", "year", "month"],
                            sort=["time", "lat", "lon", "depth"])
    kept = spark.read.parquet(paths["observations"])
    for name, table in (sheet_tables(sheets, var_sheets, cruises) | observation_tables(kept, var_sheets, terms)).items():
        paths[name] = f"{out}/{name}"
        table.write.mode("overwrite").parquet(paths[name])
    return paths


def ingest_submitted_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every submitted dataset (see :func:`ingest`) and return the
    stored clean observations."""
    paths = ingest(spark, root, fresh_dir(spark, "submission_ingest"))
    return spark.read.parquet(paths["observations"]).select(*CLEAN_COLUMNS)


def register_variables_from(clean_df: DataFrame, var_sheets: DataFrame, terms: DataFrame) -> DataFrame:
    """Catalog variable rows: vocabulary ids, whether the clean table holds
    data for the variable, and the dataset's coverage bounds."""
    v = catalog.with_vocabulary_ids(catalog.variables(var_sheets), terms)
    v = v.withColumn("dataset", trim_ws(F.col("submission")))
    data_cols = [c for c in clean_df.columns if c not in ("dataset", "line_no", "year", "month",
                                                            "cruise_name", "submission", "station")]
    aggs = [F.count(c).alias(f"n__{c}") for c in data_cols]
    for c in ("time", "lat", "lon", "depth"):
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    per = clean_df.groupBy("dataset").agg(*aggs)
    bounds = [f"{c}_{e}" for c in ("time", "lat", "lon", "depth") for e in ("min", "max")]
    counts = per.select("dataset", *bounds, F.map_from_arrays(
        F.array(*[F.lit(c) for c in data_cols]), F.array(*[F.col(f"n__{c}") for c in data_cols])).alias("_n"))
    j = v.join(counts, "dataset", "left")
    has = F.coalesce(F.col("_n")[F.col("var_short_name")] > 0, F.lit(False))
    return j.select("submission", "var_short_name", trim_ws(F.col("var_long_name")).alias("long_name"),
                    trim_ws(F.col("var_unit")).alias("unit"), *VOCAB_OUT, has.alias("has_data"), *bounds)


VOCAB_OUT = list(catalog.VOCABULARY_COLUMNS)


def register_variables(spark: SparkSession, root: str) -> DataFrame:
    return register_variables_from(clean(spark, root), read_table(spark, root, "variable_sheets"),
                                   read_table(spark, root, "catalog_terms"))
