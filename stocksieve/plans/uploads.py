"""Profile each uploaded worksheet and log it as a separate run."""

import logging
import time
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.functions.measures import first_matching_name
from stocksieve.operators import history, sheets
from stocksieve.operators.joins import join_skewed_lookup
from stocksieve.plans.ingest import load_uploads
from stocksieve.plans.profiling import PROFILES, Profile
from stocksieve.session import materialize, run_concurrently
from stocksieve.sources.schemas import HISTORY
from stocksieve.sources.store import Output, Store
from stocksieve.sources.tables import read_table

log = logging.getLogger(__name__)

# Profile numbers mapped to the optional worksheet fields they depend on.
_OPTIONAL_PROFILES = {6: "unidad", 7: "grupo", 11: "categoria", 12: "tipo"}
_RUN_COLUMNS = (
    "sheet_id",
    "id",
    "catalog_name",
    "status",
    "skipped_profiles",
    *history.COUNTS,
)


def _try_compute_profile(
    number: int, profile: Profile, rows: DataFrame, uploads: DataFrame
) -> DataFrame | None:
    """Return (sheet_id, label, amount, profile) for all eligible uploads, or None on failure."""
    if number in _OPTIONAL_PROFILES:
        uploads = uploads.filter(F.isnotnull(_OPTIONAL_PROFILES[number]))
    metric_cols = F.col(profile.label).alias("label"), F.col(profile.amount).cast(
        "double"
    ).alias("amount")
    try:
        metrics = profile.compute(rows, scope=["sheet_id"]).select(
            "sheet_id", *metric_cols
        )
        metrics = materialize(join_skewed_lookup(metrics, uploads, "sheet_id", "semi"))
    except Exception:
        log.exception("Profile %s failed", profile.name)
        return None
    # Uploads without metrics default to the few zero-valued rows that an empty catalog produces.
    defaults = (
        profile.compute(rows.limit(0))
        .agg(F.collect_list(F.struct(*metric_cols)))
        .scalar()
    )
    unmatched = uploads.join(metrics, "sheet_id", "anti").select(
        "sheet_id", defaults.alias("zeros")
    )
    return metrics.union(unmatched.select("sheet_id", F.inline("zeros"))).withColumn(
        "profile", F.lit(number)
    )


def _add_upload_status(uploads: DataFrame, failed_profiles: list[int]) -> DataFrame:
    """Derive ``status``, ``skipped_profiles`` and ``notes`` for each validated upload."""
    is_accepted = F.col("accepted")
    skipped = [
        F.when(is_accepted & F.isnull(field), n)
        for n, field in _OPTIONAL_PROFILES.items()
    ]
    issues = {
        "missing fields": F.col("missing"),
        "skipped profiles": F.col("skipped_profiles"),
        "failed profiles": F.when(is_accepted, F.lit(failed_profiles)),
    }
    notes = [
        F.when(F.size(items) > 0, F.concat(F.lit(f"{label}: "), items.cast("string")))
        for label, items in issues.items()
    ]
    is_partial = (F.size("skipped_profiles") > 0) | F.lit(bool(failed_profiles))
    return uploads.withColumn(
        "skipped_profiles", F.array_compact(F.array(*skipped))
    ).select(
        "sheet_id",
        "catalog_name",
        first_matching_name({"ERROR": ~is_accepted, "PARCIAL": is_partial}, "OK").alias(
            "status"
        ),
        "skipped_profiles",
        F.concat_ws("; ", F.format_string("upload %d", "sheet_id"), *notes).alias(
            "notes"
        ),
    )


def read_upload_profiles(store: Store, sheet_id: int) -> DataFrame:
    """Read one upload's profiles from :func:`upload_profile_runs`, scanning only its partition."""
    return store.read("upload_profiles", str(sheet_id))


def upload_profile_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Profile each upload separately and log its run as complete, partial or failed.

    Uploads share Spark stages rather than running sequentially. The status is ``ERROR`` if a
    required field is missing, or ``PARCIAL`` if a profile fails or is skipped for a missing
    column. A material counts as updated when one of its rows differs from its previous row with
    the same file name. Appends uploads not yet logged to ``upload_profiles``, ``upload_runs`` and
    the working copy of ``diagnostic_history``. Returns the run record for every upload.
    """
    start_time = time.monotonic()
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    store = Store(spark, out_dir)
    [existing_history] = store.working_copies(data_dir, HISTORY)
    layouts = sheets.catalog_layouts(sheet_rows)
    sheet_validation = sheets.validate_sheets(
        sheet_rows, layouts, sheets.REQUIRED_FIELDS
    )
    pending = uploads = materialize(
        sheet_validation.withColumnRenamed("file_name", "catalog_name")
    )
    if store.has("upload_runs"):
        pending = materialize(
            uploads.join(store.read("upload_runs"), "sheet_id", "anti")
        )

    if not (store.has("upload_runs") and pending.isEmpty()):
        loaded = load_uploads(sheet_rows, data_dir, model_dir)
        pending_rows = (
            join_skewed_lookup(loaded, pending, "sheet_id", "semi")
            if pending is not uploads
            else loaded
        )
        accepted = pending.filter("accepted")
        tasks = {
            n: partial(_try_compute_profile, n, profile, pending_rows, accepted)
            for n, profile in PROFILES.items()
        }
        results = run_concurrently(spark, tasks)
        with_catalog_name = join_skewed_lookup(
            loaded, uploads.select("sheet_id", "catalog_name"), "sheet_id"
        )
        runs = (
            _add_upload_status(
                pending, [number for number, df in results.items() if df is None]
            )
            .join(
                history.run_counts(pending_rows, "sheet_id", separator=","),
                "sheet_id",
                "left",
            )
            .join(history.updated_per_upload(with_catalog_name), "sheet_id", "left")
            .fillna(0, list(history.COUNTS))
        )
        entries = history.log_entries(
            materialize(runs), existing_history, time.monotonic() - start_time
        )
        outputs = {HISTORY: entries, "upload_runs": entries.select(*_RUN_COLUMNS)}
        if successful_dfs := [df for df in results.values() if df is not None]:
            metrics = reduce(DataFrame.union, successful_dfs).withColumn(
                "upload", F.col("sheet_id")
            )
            metrics = metrics.hint("rebalance", "upload")
            outputs["upload_profiles"] = Output(metrics, section="upload")
        store.commit(append=outputs)
    return store.read("upload_runs").join(uploads, "sheet_id", "semi")
