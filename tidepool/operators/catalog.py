"""Catalog maintenance over metadata sheets and catalog tables.

The catalog tables (datasets, variables, keywords, references, links,
vocabularies) are small.  Joins against them carry no broadcast hint: the
planner broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution re-plans with
the measured size, falling back to a sort-merge join when a catalog grows
beyond it.  Data-sized inputs (observations) only enter through aggregates
computed beforehand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.text import blank_to_null, ltrim_ws, trim_ws
from .windows import dense_ids, first_per_key

DATASET_FIELDS = {
    "dataset_short_name": "short_name", "dataset_long_name": "long_name", "dataset_version": "version",
    "dataset_release_date": "release_date", "dataset_make": "make", "dataset_source": "source",
    "dataset_distributor": "distributor", "dataset_acknowledgement": "acknowledgement",
    "dataset_history": "history", "dataset_description": "description",
}

# Vocabulary kind and the variable-sheet column labelled by it
VOCABULARY_COLUMNS = {
    "sensor_id": ("sensor", "var_sensor"),
    "spatial_res_id": ("spatial_res", "var_spatial_res"),
    "temporal_res_id": ("temporal_res", "var_temporal_res"),
    "discipline_id": ("study_domain", "var_discipline"),
}


def datasets(sheets: DataFrame) -> DataFrame:
    """One catalog row per submission from row 1 of its dataset sheet, trimmed,
    blanks as null, numbered 1, 2, ... in byte order of short name."""
    first = sheets.where(F.col("row_no") == 1)
    cols = [blank_to_null(F.col(k)).alias(v) for k, v in DATASET_FIELDS.items()]
    clim = trim_ws(F.col("climatology"))
    cols.append(F.when(clim == "1", 1).when(clim == "0", 0).cast("int").alias("climatology"))
    d = first.select("submission", *cols)
    return dense_ids(d, ["short_name", "submission"], "dataset_id")


def references(sheets: DataFrame) -> DataFrame:
    """(short_name, reference) for every non-blank reference cell."""
    names = sheets.where(F.col("row_no") == 1).select("submission", trim_ws(F.col("dataset_short_name")).alias("short_name"))
    refs = sheets.select("submission", blank_to_null(F.col("dataset_references")).alias("reference")).where(
        F.col("reference").isNotNull())
    return refs.join(names, "submission").select("short_name", "reference").distinct()


def vocabulary(terms: DataFrame, kind: str) -> DataFrame:
    """(key, id): lower-cased trimmed label to the smallest term id of a kind."""
    return (terms.where(F.col("kind") == kind)
            .groupBy(F.lower(trim_ws(F.col("label"))).alias("_key")).agg(F.min("term_id").alias("_id")))


def lookup_ids(df: DataFrame, terms: DataFrame, label_col: str, kind: str, out: str) -> DataFrame:
    """Attach the vocabulary id of ``label_col`` (trimmed, case ignored); null,
    blank and unknown labels get 0."""
    vocab = vocabulary(terms, kind)
    key = F.lower(trim_ws(F.col(label_col)))
    j = df.withColumn("_key", key).join(vocab, "_key", "left")
    return j.withColumn(out, F.coalesce(F.col("_id"), F.lit(0)).cast("bigint")).drop("_key", "_id")


def variables(var_sheets: DataFrame) -> DataFrame:
    """One row per (submission, trimmed short name); the lowest row wins."""
    v = var_sheets.withColumn("var_short_name", trim_ws(F.col("var_short_name")))
    return first_per_key(v, ["submission", "var_short_name"], ["row_no"])


def with_vocabulary_ids(v: DataFrame, terms: DataFrame) -> DataFrame:
    for out, (kind, col) in VOCABULARY_COLUMNS.items():
        v = lookup_ids(v, terms, col, kind, out)
    return v


def keywords(var_sheets: DataFrame) -> DataFrame:
    """(submission, var_short_name, keyword): comma-separated keywords, left
    trimmed, empties dropped, exact duplicates removed."""
    k = var_sheets.where(F.col("var_keywords").isNotNull()).select(
        "submission", trim_ws(F.col("var_short_name")).alias("var_short_name"),
        F.explode(F.split("var_keywords", ",")).alias("keyword"))
    return k.withColumn("keyword", ltrim_ws(F.col("keyword"))).where(F.col("keyword") != "").distinct()


def edit_keywords(kw: DataFrame, var_sheets: DataFrame, add: list[str], add_to: F.Column,
                  remove: list[str]) -> DataFrame:
    """Add lower-cased keywords to every variable of the submissions selected by
    ``add_to``, then delete every keyword equal to a removed one ignoring case."""
    targets = (var_sheets.where(add_to)
               .select("submission", trim_ws(F.col("var_short_name")).alias("var_short_name")).distinct())
    added = targets.select("submission", "var_short_name",
                           F.explode(F.array(*[F.lit(a.lower()) for a in add])).alias("keyword"))
    drop = [r.lower() for r in remove]
    return kw.unionByName(added).where(~F.lower("keyword").isin(*drop)).distinct()


def cruise_aliases(cruises: DataFrame) -> DataFrame:
    """(cruise_id, alias): each cruise under its lower-cased name and nickname,
    so that matching either becomes one equi-join."""
    names = cruises.select("cruise_id", F.lower(trim_ws(F.col("name"))).alias("alias"))
    nicks = cruises.where(F.col("nickname").isNotNull()).select(
        "cruise_id", F.lower(trim_ws(F.col("nickname"))).alias("alias"))
    return names.unionByName(nicks).distinct()


def declared_cruise_names(sheets: DataFrame) -> DataFrame:
    return sheets.select("submission", blank_to_null(F.col("cruise_names")).alias("cruise_name")).where(
        F.col("cruise_name").isNotNull())


def link_cruises(names: DataFrame, cruises: DataFrame, name_col: str = "cruise_name") -> DataFrame:
    """Rows of ``names`` joined to every cruise whose name or nickname equals
    ``name_col`` ignoring case."""
    aliases = cruise_aliases(cruises)
    return names.withColumn("alias", F.lower(trim_ws(F.col(name_col)))).join(aliases, "alias").drop("alias")


def match_cruises(names: DataFrame, cruises: DataFrame) -> DataFrame:
    """(submission, cruise_name lower-cased, matched) per declared name."""
    aliases = cruise_aliases(cruises).select("alias").distinct().withColumn("matched", F.lit(True))
    n = names.select("submission", F.lower(F.col("cruise_name")).alias("cruise_name")).distinct()
    return (n.join(aliases, n["cruise_name"] == aliases["alias"], "left")
            .select("submission", "cruise_name", F.coalesce("matched", F.lit(False)).alias("matched")))


def variable_ids(var_sheets: DataFrame, ds: DataFrame) -> DataFrame:
    """dataset_id and variable_id for every variable-sheet row.  Variable ids
    number the distinct (dataset_id, short name) pairs in that order."""
    rows = var_sheets.select("submission", "row_no", trim_ws(F.col("var_short_name")).alias("var_short_name"))
    rows = rows.join(ds.select("submission", "dataset_id"), "submission", "left")
    pairs = rows.where(F.col("dataset_id").isNotNull()).select("dataset_id", "var_short_name").distinct()
    pairs = dense_ids(pairs, ["dataset_id", "var_short_name"], "variable_id")
    return rows.join(pairs, ["dataset_id", "var_short_name"], "left")


def remove_datasets(catalog: dict[str, DataFrame], dataset_ids: DataFrame) -> dict[str, DataFrame]:
    """Every catalog table without the rows of the given datasets.  Tables
    keyed by variable lose the rows of the datasets' variables."""
    ids = dataset_ids.select("dataset_id").distinct()
    out = {}
    for name, t in catalog.items():
        out[name] = t.join(ids, "dataset_id", "left_anti") if "dataset_id" in t.columns else t
    if "keywords" in catalog and "variables" in out and "variable_id" in catalog["keywords"].columns:
        live = out["variables"].select("variable_id")
        out["keywords"] = catalog["keywords"].join(live, "variable_id", "left_semi")
    return out


def beyond_recent_releases(ds: DataFrame, family: str, keep: int) -> DataFrame:
    """Datasets beyond the ``keep`` latest releases of their family (rows with
    equal values in that column).  Release dates may be written as 2021-03-04,
    2021/3/4 or 03/04/2021 (month first); others count as the oldest."""
    released = F.coalesce(*[F.try_to_timestamp(F.trim("release_date"), F.lit(f)) for f in ("y-M-d", "y/M/d", "M/d/y")])
    latest = Window.partitionBy(family).orderBy(released.desc_nulls_last(), F.col("dataset_id").desc())
    return ds.where(F.col(family).isNotNull()).withColumn("_r", F.row_number().over(latest)).where(F.col("_r") > keep).drop("_r")
