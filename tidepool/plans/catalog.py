"""Catalog jobs over the dataset and variable sheets: registration, keyword
maintenance, cruise links, id lookups, removal, drafting and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.text import blank_to_null, trim_ws
from ..operators import catalog, cleaning, stats
from ..operators.windows import first_per_key
from ..session import fresh_dir, stored
from ..sources import sinks
from ..sources.tables import read_table
from . import submissions as sub_plans
from . import underway as underway_plans

DATASET_COLUMNS = ["dataset_id", "short_name", "long_name", "version", "release_date", "make", "source",
                   "distributor", "acknowledgement", "history", "description", "climatology"]

# Flag scheme of the packed quality words: 1 good ... 4 bad, 9 missing
FLAG_LEGEND = "1: good; 2: probably good; 3: probably bad; 4: bad; 9: missing"


def _sheets(spark, root):
    return read_table(spark, root, "dataset_sheets")


def _vars(spark, root):
    return read_table(spark, root, "variable_sheets")


def register_datasets(spark: SparkSession, root: str) -> DataFrame:
    """One catalog dataset row per submission, numbered as if the catalog were empty."""
    return catalog.datasets(_sheets(spark, root)).select(*DATASET_COLUMNS)


def dataset_references(spark: SparkSession, root: str) -> DataFrame:
    """Each dataset's non-blank literature references."""
    return catalog.references(_sheets(spark, root))


def variable_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keywords of every variable."""
    return catalog.keywords(_vars(spark, root))


def complete_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Search keywords of every variable: its own, and those of its dataset
    (declared cruise names, names and nicknames of the linked cruises, and the
    ocean regions of its observations), trimmed and lower-cased."""
    cruises = read_table(spark, root, "cruises")
    declared = catalog.declared_cruise_names(_sheets(spark, root))
    linked = catalog.link_cruises(declared, cruises).select("submission", "cruise_id").distinct().join(cruises, "cruise_id")
    observations = cleaning.clean_submitted(read_table(spark, root, "submitted_rows"))
    regions = sub_plans.dataset_regions(observations, read_table(spark, root, "catalog_terms"))
    dataset = trim_ws(F.col("submission")).alias("dataset")
    shared = (declared.select(dataset, F.col("cruise_name").alias("keyword"))
              .union(linked.select(dataset, F.explode(F.array("name", "nickname"))))
              .union(regions.select("dataset", "region_name")).distinct())
    sheets = _vars(spark, root).select("submission", dataset, trim_ws(F.col("var_short_name")).alias("var_short_name"),
                                       "var_keywords")
    own = sheets.select("submission", "var_short_name", F.explode(F.split("var_keywords", ",")).alias("keyword"))
    every = sheets.drop("var_keywords").distinct().join(shared, "dataset").select("submission", "var_short_name", "keyword")
    return (own.union(every).withColumn("keyword", F.lower(blank_to_null(F.col("keyword"))))
            .where(F.col("keyword").isNotNull()).distinct())


def edit_keywords(spark: SparkSession, root: str, add=("Cruise Survey", "in-situ"), prefix: str = "nutrients_",
                  remove=("PICOPLANKTON", "bottle")) -> DataFrame:
    """Add keywords to all variables of submissions named ``prefix``... and
    remove others everywhere, ignoring case."""
    vs = _vars(spark, root)
    return catalog.edit_keywords(catalog.keywords(vs), vs, list(add), F.col("submission").startswith(prefix),
                                 list(remove))


def link_dataset_cruises(spark: SparkSession, root: str) -> DataFrame:
    """Dataset-cruise links for declared names matching a cruise name or nickname."""
    names = catalog.declared_cruise_names(_sheets(spark, root))
    return catalog.link_cruises(names, read_table(spark, root, "cruises")).select("submission", "cruise_id").distinct()


def match_cruise_names(spark: SparkSession, root: str) -> DataFrame:
    """Declared cruise names split into found and not found in the cruise catalog."""
    names = catalog.declared_cruise_names(_sheets(spark, root))
    return catalog.match_cruises(names, read_table(spark, root, "cruises"))


def lookup_vocabulary_ids(spark: SparkSession, root: str) -> DataFrame:
    """Sensor vocabulary id of every variable sheet row; unmatched labels give 0."""
    v = _vars(spark, root).select("submission", "row_no", "var_sensor")
    return catalog.lookup_ids(v, read_table(spark, root, "catalog_terms"), "var_sensor", "sensor", "sensor_id")


def catalog_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Dataset and variable ids of every variable sheet row, in one pass."""
    ds = catalog.datasets(_sheets(spark, root))
    return catalog.variable_ids(_vars(spark, root), ds).select("submission", "row_no", "dataset_id", "variable_id")


def build_catalog(spark: SparkSession, root: str, clean_obs: DataFrame | None = None) -> dict[str, DataFrame]:
    """The catalog tables derived from the sheets and the submitted data
    (``clean_obs``: the clean observations, when already stored)."""
    sheets, vs = _sheets(spark, root), _vars(spark, root)
    terms = read_table(spark, root, "catalog_terms")
    # every other table joins these two
    ds = stored(catalog.datasets(sheets), "datasets")
    ids = ds.select("submission", "dataset_id")
    vids = stored(catalog.variable_ids(vs, ds).select("dataset_id", "submission", "var_short_name", "variable_id").distinct(), "variables")
    kw = catalog.keywords(vs).join(vids, ["submission", "var_short_name"]).select("variable_id", "keyword")
    refs = catalog.references(sheets).join(ds.select("short_name", "dataset_id"), "short_name")
    cruises = (catalog.link_cruises(catalog.declared_cruise_names(sheets), read_table(spark, root, "cruises"))
               .join(ids, "submission").select("dataset_id", "cruise_id").distinct())
    if clean_obs is None:
        clean_obs = sub_plans.clean(spark, root)
    regions = (sub_plans.dataset_regions(clean_obs, terms)
               .join(ds.select(F.col("short_name").alias("dataset"), "dataset_id"), "dataset")
               .select("dataset_id", "region_id"))
    st = (sub_plans.stats.stats_json(sub_plans.describe(clean_obs))
          .join(ds.select(F.col("short_name").alias("dataset"), "dataset_id"), "dataset").select("dataset_id", "stats"))
    return {"datasets": ds, "variables": vids, "keywords": kw, "references": refs,
            "dataset_cruises": cruises, "dataset_regions": regions, "stats": st}


def store_catalog(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write every catalog table of :func:`build_catalog` as a published
    table under ``out``; returns the table folders."""
    # the observations feed two catalog tables (region links, statistics):
    # clean them once and derive both from the stored copy
    sub_plans.clean(spark, root).write.parquet(f"{out}/observations")
    clean_obs = spark.read.parquet(f"{out}/observations")
    folders = {}
    for name, df in build_catalog(spark, root, clean_obs).items():
        folders[name] = f"{out}/{name}"
        sinks.publish(spark, df, folders[name])
    return folders


def remove_datasets(spark: SparkSession, root: str, prefix: str = "trace_metals_",
                    keep_releases: int | None = None, family: str = "long_name") -> DataFrame:
    """Remove the datasets whose short name starts with ``prefix`` with all
    their dependent catalog rows.  With ``keep_releases``, retire too what is
    beyond that many latest releases among datasets of equal ``family``, a
    column of the dataset table; datasets where it is null are kept.

    The catalog is stored first; each table that holds rows of theirs then gets
    a new published version without them, so readers see the old or the new
    table, never a half-written one.  Returns per catalog table the rows
    before, removed and after."""
    folders = store_catalog(spark, root, fresh_dir(spark, "catalog"))
    before = {name: sinks.read_published(spark, f) for name, f in folders.items()}
    ds = before["datasets"]
    chosen = ds.where(F.col("short_name").startswith(prefix)).select("dataset_id")
    if keep_releases is not None:
        chosen = chosen.unionByName(catalog.beyond_recent_releases(ds, family, keep_releases).select("dataset_id"))
    counts = []
    for name, df in catalog.remove_datasets(before, stored(chosen.distinct(), "removed")).items():
        n_before, n_after = before[name].count(), df.count()
        if n_after < n_before:  # a table that loses nothing keeps its version
            sinks.publish(spark, df, folders[name])
        counts.append((name, n_before, n_before - n_after, n_after))
    return spark.createDataFrame(counts, "table_name string, n_before long, n_removed long, n_after long")


def draft_variable_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Draft variable rows for each data column with values in a submission,
    by cruise where rows name one: names and units from the variable sheet where described,
    else derived from the column name; flag columns get the flag legend; the
    dataset name is templated per cruise."""
    rows = read_table(spark, root, "submitted_rows")
    columns = [c for c in rows.columns if c not in ("submission", "line_no", "cruise_name", "time", "lat", "lon", "depth")]
    data_cols = sub_plans.cruise_manifest(cleaning.drop_copies(rows.select(
        "submission", "line_no", "cruise_name", *columns)), columns, without_cruise=True)
    vs = catalog.variables(_vars(spark, root)).select(
        "submission", F.col("var_short_name").alias("column_name"),
        trim_ws(F.col("var_long_name")).alias("sheet_long_name"), trim_ws(F.col("var_unit")).alias("sheet_unit"))
    j = data_cols.join(vs, ["submission", "column_name"], "left")
    is_flag = F.lower("column_name").rlike("(^|_)flag(s)?($|_)")
    derived = F.initcap(F.regexp_replace("column_name", "_", " "))
    family = F.regexp_replace(F.col("submission"), r"_[a-z]{2}\d{4}_\d+$", "")
    return j.select(
        "submission", "cruise",
        F.concat_ws("_", family, "cruise").alias("dataset_name"),
        F.col("column_name").alias("var_short_name"),
        F.coalesce("sheet_long_name", derived).alias("var_long_name"),
        F.col("sheet_unit").alias("var_unit"),
        is_flag.alias("is_flag"),
        F.when(is_flag, F.lit(FLAG_LEGEND)).alias("flag_legend"),
        F.col("sheet_long_name").isNotNull().alias("described"),
        "n_values")


def check_organisms(spark: SparkSession, root: str) -> DataFrame:
    """Variables whose names or units suggest an organism, with the organism."""
    terms = read_table(spark, root, "catalog_terms")
    orgs = (terms.where(F.col("kind") == "organism")
            .agg(F.sort_array(F.collect_list(F.struct("term_id", F.lower("label").alias("key"), "label"))).alias("orgs"))
            .withColumn("_k", F.lit(1)))
    v = _vars(spark, root).select("submission", "row_no", "var_short_name", "var_long_name", "var_unit").withColumn(
        "_k", F.lit(1))
    # orgs is one aggregated row, so broadcasting it is bounded; without the
    # broadcast the constant key would send every variable row to one task
    j = v.join(F.broadcast(orgs), "_k")
    text_hit = F.filter("orgs", lambda o: F.lower(F.coalesce("var_short_name", F.lit(""))).contains(o["key"])
                        | F.lower(F.coalesce("var_long_name", F.lit(""))).contains(o["key"]))
    unit_hit = F.lower(F.coalesce("var_unit", F.lit(""))).contains("cells")
    return (j.withColumn("_hits", text_hit)
            .where((F.size("_hits") > 0) | unit_hit)
            .select("submission", "row_no", "var_short_name", F.col("_hits")[0]["label"].alias("organism")))


#: Cells per litre in one unit, by the unit's text in lower case without spaces.
CELLS_PER_LITRE = {"cells/ml": 1000.0, "cells/l": 1.0}


def organism_variables(spark: SparkSession, root: str) -> DataFrame:
    """Variables with an organism, a unit that converts to cells per litre, or both."""
    first = catalog.variables(_vars(spark, root)).select("submission", "row_no", "var_short_name", "var_unit")
    unit = F.lower(F.regexp_replace("var_unit", r"(?U)\s+", ""))
    factor = F.coalesce(*[F.when(unit == text, F.lit(value)) for text, value in CELLS_PER_LITRE.items()])
    named = first.join(check_organisms(spark, root).select("submission", "row_no", "organism"), ["submission", "row_no"], "left")
    return named.withColumn("factor", factor).where("organism is not null or factor is not null").drop("row_no", "var_unit")


def organism_abundances(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every organism in all submitted datasets, in cells per litre.
    Variables that have an organism but no usable unit, or such a unit but no
    organism, are listed beside the run."""
    variables = stored(organism_variables(spark, root), "organism_variables")
    variables.where("organism is null or factor is null").write.parquet(fresh_dir(spark, "organisms_incomplete"))
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("var_short_name"), F.col(c).alias("value")) for c in cleaning.SUBMITTED_NUMERIC]))
    rows = cleaning.clean_submitted(read_table(spark, root, "submitted_rows"), keep_extra=True)
    values = rows.select("submission", "dataset", "line_no", "time", "lat", "lon", "depth", cells.alias("c")).where("c.value is not null")
    counted = variables.where("organism is not null and factor is not null")
    return values.select("*", "c.*").join(counted, ["submission", "var_short_name"]).select(
        "dataset", "line_no", "var_short_name", "organism", "time", "lat", "lon", "depth", (F.col("value") * F.col("factor")).alias("abundance"))


def audit_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog-wide audit, one row per finding (check, item, detail):
    stranded variables (no dataset sheet) and datasets (no variables), names
    starting with a digit or holding blanks, duplicate long names, regions
    without polygons, labels unknown to their vocabulary, variables
    flagged for display that declare no unit, datasets whose observations lie
    in no region, a depth variable without depths, and
    datasets without a published copy."""
    sheets, vs = _sheets(spark, root), _vars(spark, root)
    terms = read_table(spark, root, "catalog_terms")
    ds = catalog.datasets(sheets)
    var = catalog.variables(vs)
    f = []
    f.append(var.join(ds, "submission", "left_anti").select(
        F.lit("stranded_variable").alias("check"), F.concat_ws("/", "submission", "var_short_name").alias("item"),
        F.lit("no dataset sheet").alias("detail")))
    f.append(ds.join(var, "submission", "left_anti").select(
        F.lit("stranded_dataset").alias("check"), F.col("short_name").alias("item"), F.lit("no variables").alias("detail")))
    bad = r"^[0-9]|\s"
    f.append(ds.where(F.col("short_name").rlike(bad)).select(
        F.lit("bad_name"), F.col("short_name"), F.lit("dataset short name")))
    f.append(vs.where(F.col("var_short_name").rlike(bad)).select(
        F.lit("bad_name"), F.concat_ws("/", "submission", "var_short_name"), F.lit("variable short name")))
    dup_ds = ds.where(F.col("long_name").isNotNull()).groupBy(F.lower("long_name").alias("k")).agg(
        F.count(F.lit(1)).alias("n")).where("n > 1")
    f.append(dup_ds.select(F.lit("duplicate_long_name"), F.col("k"), F.format_string("%d datasets", "n")))
    dup_v = var.groupBy("submission", F.lower(trim_ws(F.col("var_long_name"))).alias("k")).agg(
        F.count(F.lit(1)).alias("n")).where("n > 1")
    f.append(dup_v.select(F.lit("duplicate_long_name"), F.concat_ws("/", "submission", "k"),
                          F.format_string("%d variables", "n")))
    f.append(terms.where((F.col("kind") == "region") & F.col("rings").isNull() & (F.col("label") != "Global"))
             .select(F.lit("region_without_polygon"), F.col("label"), F.lit("no rings")))
    for out, (kind, col) in catalog.VOCABULARY_COLUMNS.items():
        looked = catalog.lookup_ids(var, terms, col, kind, out)
        f.append(looked.where((F.col(out) == 0) & blank_to_null(F.col(col)).isNotNull()).select(
            F.lit("unknown_label"), F.concat_ws("/", "submission", "var_short_name"),
            F.format_string("%s '%s'", F.lit(kind), F.col(col))))
    f.append(var.where((trim_ws(F.col("visualize")) == "1") & blank_to_null(F.col("var_unit")).isNull()).select(
        F.lit("missing_unit"), F.concat_ws("/", "submission", "var_short_name"), F.lit("visualized without unit")))
    observed = stored(cleaning.clean_submitted(read_table(spark, root, "submitted_rows")).select("dataset", "lat", "lon", "depth"), "audited")
    f.append(sub_plans.datasets_without_region(observed, sub_plans.dataset_regions(observed, terms)).select(
        F.lit("missing_region"), "dataset", F.lit("no observation lies in a region")))
    described = var.groupBy(trim_ws(F.col("submission")).alias("dataset")).agg(F.bool_or(F.lower("var_short_name") == "depth").alias("flag"))
    depths = observed.groupBy("dataset").agg(F.count("depth").alias("n")).join(described, "dataset")
    f.append(depths.where("flag and n = 0").select(F.lit("wrong_depth_flag"), "dataset", F.lit("a depth variable without depths")))
    copies = read_table(spark, root, "submission_files").select(trim_ws(F.col("submission")).alias("dataset"))
    f.append(observed.select("dataset").distinct().join(copies, "dataset", "left_anti").select(
        F.lit("missing_copy"), "dataset", F.lit("no published file")))
    out = f[0]
    for x in f[1:]:
        out = out.union(x)
    return out


def json_variable_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Unstructured per-variable metadata as JSON objects whose entries hold
    equal-length ``values`` and ``descriptions`` arrays, parsed back to
    report invalid JSON and unequal lengths.  A comment that is itself a JSON
    object is taken as user-supplied metadata; doubled quotes are repaired
    if it does not parse."""
    var = catalog.variables(_vars(spark, root))
    kw = catalog.keywords(_vars(spark, root)).groupBy("submission", "var_short_name").agg(
        F.sort_array(F.collect_set("keyword")).alias("kw"))
    v = var.join(kw, ["submission", "var_short_name"], "left")
    comment = blank_to_null(F.col("var_comment"))
    user_json = F.when(comment.startswith("{"), F.when(F.try_parse_json(comment).isNotNull(), comment).otherwise(
        F.regexp_replace(comment, '""', '"')))
    entry = lambda vals, desc: F.struct(vals.alias("values"), desc.alias("descriptions"))
    kws = F.coalesce("kw", F.array().cast("array<string>"))
    built = F.to_json(F.map_from_arrays(
        F.array(F.lit("keywords"), F.lit("comment")),
        F.array(entry(kws, F.transform(kws, lambda _: F.lit(""))),
                entry(F.when(comment.isNotNull() & user_json.isNull(), F.array(comment)).otherwise(
                    F.array().cast("array<string>")),
                    F.when(comment.isNotNull() & user_json.isNull(), F.array(F.lit("Variable comment"))).otherwise(
                        F.array().cast("array<string>"))))))
    doc = F.coalesce(user_json, built)
    schema = "map<string, struct<values: array<string>, descriptions: array<string>>>"
    parsed = F.from_json(doc, schema)
    valid = F.try_parse_json(doc).isNotNull() & parsed.isNotNull()
    equal = F.forall(F.map_values(parsed), lambda e: F.size(e["values"]) == F.size(e["descriptions"]))
    return v.select("submission", "var_short_name", doc.alias("json_metadata"), valid.alias("valid_json"),
                    F.coalesce(equal & valid, F.lit(False)).alias("equal_lengths"))


GLOBAL_REGION = "Global"


def register_stored_table(spark: SparkSession, table: DataFrame, name: str, variables: tuple[str, ...], root: str, out: str) -> dict[str, str]:
    """Enter a large table that is already stored in the catalog, without
    copying it.

    Writes under ``out`` the rows of its dataset (described by the dataset
    sheet of that name, if there is one, and numbered after the registered
    ones), its variables with ids and coverage, their keywords, the link to the
    global region and the statistics.  The table is read once.
    """
    sheets, described, terms = _sheets(spark, root), catalog.variables(_vars(spark, root)), read_table(spark, root, "catalog_terms")
    paths = {k: f"{out}/{k}" for k in ("statistics", "datasets", "variables", "keywords", "dataset_regions", "stats")}
    measured = [c for c in ("lat", "lon", "depth") if c in table.columns]
    whole = stats.column_stats(table.withColumn("dataset", F.lit(name)), ["dataset"], [*measured, *variables], "approx", time_col="time")
    whole.write.parquet(paths["statistics"])
    found = spark.read.parquet(paths["statistics"])
    stats.stats_json(found).write.parquet(paths["stats"])

    registered = catalog.datasets(sheets)
    own = registered.where(F.col("short_name") == name).drop("submission", "dataset_id", "short_name")
    number = registered.agg((F.coalesce(F.max("dataset_id"), F.lit(0)) + 1).alias("dataset_id"), F.lit(name).alias("short_name"))
    number.join(own.withColumn("short_name", F.lit(name)), "short_name", "left").select(*DATASET_COLUMNS).write.parquet(paths["datasets"])

    # a sheet of the table itself goes before those of other datasets with such a variable
    mine = F.when(F.col("submission") == name, 0).otherwise(1)
    sheet = described.where(F.col("var_short_name").isin(*variables)).withColumn("mine", mine)
    first = catalog.with_vocabulary_ids(first_per_key(sheet, ["var_short_name"], ["mine", "submission"]), terms)
    bounds = found.groupBy("dataset").agg(*[F.max(F.when(F.col("column_name") == c, F.col(e))).alias(f"{c}_{e}") for c in ("lat", "lon", "depth") for e in ("min", "max")])
    rows = found.where(F.col("column_name").isin(*variables)).join(bounds, "dataset").withColumnsRenamed(
        {"dataset": "table_name", "column_name": "var_short_name", "n": "n_values"})
    ids = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in catalog.VOCABULARY_COLUMNS]
    region = terms.where((F.col("kind") == "region") & (F.col("label") == GLOBAL_REGION)).agg(F.min("term_id").alias("region_id"))
    linked = number.select("dataset_id", F.lit(name).alias("table_name")).join(region.withColumn("table_name", F.lit(name)), "table_name")
    linked.select("dataset_id", "region_id").write.parquet(paths["dataset_regions"])
    rows.join(first.select("var_short_name", *catalog.VOCABULARY_COLUMNS), "var_short_name", "left").join(linked, "table_name").select(
        "table_name", "var_short_name", *ids, "n_values", "n_rows", "time_min", "time_max", "lat_min", "lat_max", "lon_min", "lon_max",
        "depth_min", "depth_max", F.col("depth_min").isNotNull().alias("has_depth"), "dataset_id", "region_id").write.parquet(paths["variables"])
    catalog.keywords(first.withColumn("submission", F.lit(name))).write.parquet(paths["keywords"])
    return paths


def ingest_metadata_only(spark: SparkSession, root: str) -> DataFrame:
    """Register the stored underway table (see :func:`register_stored_table`);
    returns its variables."""
    paths = register_stored_table(spark, underway_plans.clean(spark, root), "underway", ("temperature", "salinity"), root,
                                  fresh_dir(spark, "metadata_only"))
    return spark.read.parquet(paths["variables"])
