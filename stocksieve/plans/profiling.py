"""Catalogue data profiling jobs, run individually or as a batch that saves its results."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.operators import cleaning, duplicates, profiles, sketches
from stocksieve.operators.joins import constant_rows
from stocksieve.session import run_concurrently
from stocksieve.sources.schemas import CATALOG_FIELDS, DESCRIPTION_FIELDS
from stocksieve.sources.store import Output, Store
from stocksieve.sources.tables import read_catalog, read_table, table_path

log = logging.getLogger(__name__)


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each catalogue column. Blank strings count as present."""
    return profiles.completeness(read_catalog(spark, data_dir))


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate descriptions, ignoring the order of ','- or ';'-separated segments."""
    return duplicates.summarize(read_catalog(spark, data_dir, spread=True), ",;")


def short_description_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count short descriptions by length bucket: missing, too short or long enough."""
    return profiles.short_lengths(read_catalog(spark, data_dir))


def language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw language label."""
    return profiles.distribution(
        read_catalog(spark, data_dir), "idioma", null_bucket=False
    )


def unit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per unit of measure, including a bucket for nulls."""
    return profiles.distribution(
        read_catalog(spark, data_dir), "unidad", null_bucket=True
    )


def top_values_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top ten groups, products, categories and types, plus an "other" bucket for each."""
    fields = ["grupo", "producto", "categoria", "tipo"]
    return profiles.top_values(read_catalog(spark, data_dir), fields)


def product_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each row's long description starts with its product name."""
    flagged = cleaning.flag_verified_products(
        read_catalog(spark, data_dir, spread=True)
    )
    return flagged.select("row_id", "product_text", "description_start", "verified")


def product_verification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that match their product, and list the products with the most mismatches."""
    return profiles.verification_summary(read_catalog(spark, data_dir, spread=True))


def labels_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attribute labels used in each product's descriptions."""
    return profiles.product_labels(read_catalog(spark, data_dir, spread=True))


def label_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by their number of distinct attribute labels."""
    return profiles.label_histogram(read_catalog(spark, data_dir, spread=True))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values of every field, per catalogue and overall."""
    return sketches.approx_distinct_counts(
        read_catalog(spark, data_dir), "catalog_name", CATALOG_FIELDS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values (0.1% of rows) to detect placeholders and dominant products or codes."""
    fields = [*DESCRIPTION_FIELDS, "producto", "codigo"]
    return sketches.frequent_values(read_catalog(spark, data_dir), fields, one_in=1000)


@dataclass(frozen=True)
class Profile:
    """Profile definition for one chart: required columns, query, and label and amount columns."""

    name: str
    needs: Sequence[str]
    compute: Callable[..., DataFrame]
    label: str
    amount: str = "n_rows"


def _top_values_profile(field: str) -> Profile:
    return Profile(
        f"top_{field}", [field], partial(profiles.top_values, fields=[field]), "value"
    )


def _distribution_profile(name: str, field: str, null_bucket: bool) -> Profile:
    compute = partial(profiles.distribution, field=field, null_bucket=null_bucket)
    return Profile(name, [field], compute, field)


def _duplicates_profile(name: str, amount_col: str) -> Profile:
    compute = partial(duplicates.summarize, separators=",")
    return Profile(name, DESCRIPTION_FIELDS, compute, "field", amount_col)


# Profiles with the same name share one stored result.
PROFILES = {
    1: Profile(
        "completeness", CATALOG_FIELDS, profiles.completeness, "field", "pct_present"
    ),
    2: _duplicates_profile("duplicates", "estimated_unique"),
    3: _duplicates_profile("duplicates", "duplicate_pairs"),
    4: Profile("short_lengths", ["desc_corta"], profiles.short_lengths, "bucket"),
    5: _distribution_profile("languages", "idioma", null_bucket=False),
    6: _distribution_profile("units", "unidad", null_bucket=True),
    7: _top_values_profile("grupo"),
    8: _top_values_profile("producto"),
    9: Profile(
        "verification",
        ["producto", "desc_larga"],
        profiles.verification_summary,
        "label",
    ),
    10: Profile(
        "label_counts",
        ["producto", "desc_larga"],
        profiles.label_histogram,
        "bucket",
        "n_products",
    ),
    11: _top_values_profile("categoria"),
    12: _top_values_profile("tipo"),
}


def _try_run_profile(
    profile: Profile, catalog: DataFrame, store: Store
) -> tuple[str, str, float]:
    """Compute and save one profile, and return (status, reason, elapsed seconds)."""
    missing_cols = [name for name in profile.needs if name not in catalog.columns]
    if missing_cols:
        return "skipped", f"no column {', '.join(missing_cols)}", 0.0
    start_time = time.monotonic()
    try:
        store.commit(replace={f"profile_{profile.name}": profile.compute(catalog)})
    except Exception as error:
        log.exception("Profile %s failed", profile.name)
        return "failed", str(error), time.monotonic() - start_time
    return "finished", "", time.monotonic() - start_time


def run_profiles(
    catalog: DataFrame,
    store: Store,
    selected_profiles: Mapping[int, Profile] = PROFILES,
) -> DataFrame:
    """Save each profile independently, and return (profile, label, amount) for those that succeed.

    ``profile_status`` records whether each finished, failed or was skipped due to a missing column.
    """
    tasks = {
        p.name: partial(_try_run_profile, p, catalog, store)
        for p in selected_profiles.values()
    }
    results = run_concurrently(store.spark, tasks)
    status_rows = [
        (profile_id, p.name, *results[p.name])
        for profile_id, p in selected_profiles.items()
    ]
    status_df = constant_rows(
        store.spark, "profile, name, status, reason, seconds", status_rows
    )
    store.commit(replace={"profile_status": status_df.coalesce(1)})
    chart_dfs = [
        store.read(f"profile_{p.name}").select(F.lit(profile_id), p.label, p.amount)
        for profile_id, p in selected_profiles.items()
        if results[p.name][0] == "finished"
    ]
    empty_df = store.spark.sql("SELECT 0 AS profile, '' AS label, 0D AS amount LIMIT 0")
    return reduce(DataFrame.union, chart_dfs, empty_df)


def catalog_profile_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and save all twelve profiles; a failed or skipped profile does not stop the rest."""
    catalog = read_table(spark, data_dir, "catalog_rows", required=())
    return run_profiles(catalog, Store(spark, out_dir))


def stage_report(
    metrics: DataFrame, source: str, durations: Mapping[str, float]
) -> Output:
    """Build a small, single-file CSV report of stage metrics and timings, tagged with the input."""
    timing_rows = [(stage, "seconds", elapsed) for stage, elapsed in durations.items()]
    report = metrics.union(
        constant_rows(metrics.sparkSession, "stage, metric, value", timing_rows)
    )
    return Output(
        report.select(F.lit(source).alias("input"), "*").coalesce(1), csv=True
    )


def diagnosis_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report row counts before and after cleaning, and the null rates of the cleaned data.

    Writes ``stage_metrics`` and ``stage_report``, which adds the input path and elapsed seconds.
    """
    start_time = time.monotonic()
    store = Store(spark, out_dir)
    catalog = read_catalog(spark, data_dir)
    cleaning_start = time.monotonic()
    metrics = store.save("stage_metrics", profiles.stage_metrics(catalog))
    durations = {
        "cleaning": time.monotonic() - cleaning_start,
        "general": time.monotonic() - start_time,
    }
    report = stage_report(metrics, table_path(data_dir, "catalog_rows"), durations)
    store.commit(replace={"stage_report": report})
    return metrics
