"""Detect duplicate descriptions, ignoring token order.

Placeholder texts cause heavy key skew, so group metrics are always aggregated first and joined
back to the rows instead of using a window over the key. Keys are shuffled as hash digests.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksieve.functions.codes import usable_code
from stocksieve.functions.measures import most_frequent, percent, total
from stocksieve.functions.text import canonical_key, digest, is_filled, order_free_key
from stocksieve.operators.components import connected_components
from stocksieve.operators.joins import join_skewed_lookup, constant_rows
from stocksieve.operators.ordering import number_rows
from stocksieve.session import materialize
from stocksieve.sources.schemas import DESCRIPTION_FIELDS

DUPLICATE_FLAGS = {"desc_larga": "duplicado_larga", "desc_corta": "duplicado_corta"}


def find_duplicate_keys(
    rows: DataFrame, key: str, scope: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the non-null ``key`` values duplicated within a scope, with their ``n_rows``."""
    groups = rows.groupBy(*scope, key).agg(F.count(key).alias("n_rows"), *agg_exprs)
    return groups.filter(F.col("n_rows") > 1)


def _add_duplicate_metrics(
    catalog: DataFrame,
    keys: Mapping[str, Column],
    scope: Sequence[str],
    agg_expr: Column,
) -> DataFrame:
    """Add a column per named key with ``agg_expr`` over the row's duplicate group, or null."""
    result = keyed = catalog.withColumns(
        {f"_{name}": digest(key) for name, key in keys.items()}
    )
    for name in keys:
        duplicate_keys = find_duplicate_keys(
            keyed, f"_{name}", scope, agg_expr.alias(name)
        ).drop("n_rows")
        result = join_skewed_lookup(result, duplicate_keys, [f"_{name}", *scope]).drop(
            f"_{name}"
        )
    return result


def flag_duplicates(catalog: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Flag duplicates within a scope for each description field, ignoring token order."""
    keys = {flag: order_free_key(field) for field, flag in DUPLICATE_FLAGS.items()}
    flagged = _add_duplicate_metrics(catalog, keys, scope, F.lit(True))
    return flagged.fillna(False, list(keys))


def list_duplicates(catalog: DataFrame, field: str) -> DataFrame:
    """Return rows with a duplicate ``field``, numbering ``duplicate_code`` from 1 in key order."""
    keyed = catalog.select(
        "row_id", F.col(field).alias("description"), order_free_key(field).alias("key")
    )
    codes = number_rows(
        find_duplicate_keys(keyed, "key", ()).select("key"),
        "duplicate_code",
        1,
        ["key"],
    )
    keyed, codes = (df.withColumn("key", digest("key")) for df in (keyed, codes))
    return join_skewed_lookup(keyed, codes, "key", "inner").select(
        "row_id", "duplicate_code", "description"
    )


def summarize(
    catalog: DataFrame, separators: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Count duplicate rows and distinct keys for each description field and separator."""
    variants = [
        (field, separator) for field in DESCRIPTION_FIELDS for separator in separators
    ]
    keys = F.array(
        *[digest(order_free_key(field, separator)) for field, separator in variants]
    )
    row_count = F.col("count")
    has_key = F.isnotnull("key")
    totals = (
        catalog.select(*scope, F.posexplode(keys).alias("variant", "key"))
        .groupBy(*scope, "variant", "key")
        .count()
        .groupBy(*scope, "variant")
        .agg(
            total(row_count).alias("n_rows"),
            total(row_count, has_key & (row_count > 1)).alias("duplicate_rows"),
            F.count_if(has_key & (row_count == 1)).alias("single_keys"),
            F.count("key").alias("exact_unique"),
        )
    )
    variant_rows = [(index, *variant) for index, variant in enumerate(variants)]
    variant_lookup = constant_rows(
        catalog.sparkSession, "variant, field, separator", variant_rows
    )
    estimated_unique = F.col("single_keys") + F.col("duplicate_rows") / 2
    n_pairs = F.expr("duplicate_rows div 2")
    return (
        variant_lookup.join(totals, "variant", "inner" if scope else "left")
        .fillna(0)
        .withColumns(
            {
                "estimated_unique": estimated_unique,
                "duplicate_pairs": n_pairs,
                "pct_unique": percent(estimated_unique, "n_rows"),
                "pct_pairs": percent(n_pairs, "n_rows"),
            }
        )
        .drop("variant", "n_rows")
    )


def cluster_duplicates(catalog: DataFrame) -> DataFrame:
    """Cluster each catalogue's rows transitively by matching long or matching short descriptions.

    Each duplicate key is a node identified by its lowest row_id. Each row adds at most one edge,
    between its two keys, so the graph is no larger than the table.
    """
    keys = {
        f"{f}_node": F.when(is_filled(f), order_free_key(f)) for f in DESCRIPTION_FIELDS
    }
    nodes = _add_duplicate_metrics(catalog, keys, ["catalog_name"], F.min("row_id"))
    long_node, short_node = map(F.col, keys)
    nodes = nodes.select(
        "row_id", long_node, short_node, F.coalesce(long_node, short_node).alias("node")
    )
    nodes = materialize(nodes.filter(F.isnotnull("node")))

    components = connected_components(
        nodes.filter(long_node != short_node).select(long_node, short_node).distinct()
    )
    members = join_skewed_lookup(nodes, components, "node").select(
        "row_id", F.coalesce("component", "node").alias("component")
    )
    cluster_stats = members.groupBy("component").agg(
        F.min("row_id").alias("family_id"), F.count("*").alias("family_size")
    )
    return join_skewed_lookup(members, cluster_stats, "component", "inner").drop(
        "component"
    )


def choose_survivors(scored: DataFrame) -> DataFrame:
    """Map each row to its catalogue's top-scoring row with the same canonical long description."""
    key = digest(canonical_key("desc_larga")).alias("key")
    keyed = materialize(scored.select("row_id", "catalog_name", "puntaje_calidad", key))
    best_row_id = F.min_by(
        "row_id", F.struct(F.negative("puntaje_calidad"), "row_id")
    ).alias("best")
    groups = find_duplicate_keys(keyed, "key", ["catalog_name"], best_row_id)
    return join_skewed_lookup(keyed, groups, ["key", "catalog_name"]).select(
        "row_id",
        F.coalesce("best", "row_id").alias("survivor_id"),
        F.coalesce("n_rows", F.lit(1)).alias("group_size"),
    )


def find_code_conflicts(catalog: DataFrame) -> DataFrame:
    """Return the canonical long descriptions that map to more than one product code."""
    coded_rows = (
        catalog.withColumn("code", usable_code("codigo"))
        .filter(F.isnotnull("code"))
        .select(
            canonical_key("desc_larga").alias("description_key"), "code", "catalog_name"
        )
        .filter(F.isnotnull("description_key"))
    )
    grouping_sets = [["description_key", "code"], ["description_key", "catalog_name"]]
    counts = coded_rows.groupingSets(grouping_sets, *coded_rows.columns).agg(
        F.count("*").alias("n")
    )
    rows_per_code = F.when(F.isnotnull("code"), F.col("n"))
    return (
        counts.groupBy("description_key")
        .agg(
            F.sum(rows_per_code).alias("n_rows"),
            F.count("code").alias("n_codes"),
            F.count("catalog_name").alias("n_catalogs"),
            most_frequent("code", "n").alias("majority_code"),
            F.max(rows_per_code).alias("n_majority"),
        )
        .filter(F.col("n_codes") > 1)
    )


def master_coverage(catalog: DataFrame, materials: DataFrame) -> DataFrame:
    """Count each catalogue's canonical descriptions shared with the master or other catalogues."""
    catalog_keys = catalog.select(
        "catalog_name", canonical_key("desc_larga").alias("key")
    )
    master_keys = materials.select(F.lit(None), canonical_key("description_final"))
    # One row per key and source catalogue; a null catalog_name identifies the master.
    all_keys = materialize(
        catalog_keys.union(master_keys).withColumn("key", digest("key")).distinct()
    )
    shared_keys = find_duplicate_keys(
        all_keys,
        "key",
        (),
        F.bool_or(F.isnull("catalog_name")).alias("in_master"),
        (F.count("catalog_name") > 1).alias("elsewhere"),
    )
    return (
        join_skewed_lookup(
            all_keys.filter(F.isnotnull("catalog_name")), shared_keys, "key"
        )
        .groupBy("catalog_name")
        .agg(
            F.count("key").alias("n_keys"),
            F.count_if("in_master").alias("n_in_master"),
            F.count_if("elsewhere").alias("n_in_other_catalogs"),
            (F.count("key") - F.count("n_rows")).alias("n_only_here"),
        )
    )
