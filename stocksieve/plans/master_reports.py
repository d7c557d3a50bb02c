"""Reports and data quality checks for master tables and staged materials."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.operators import constraints, materials
from stocksieve.session import materialize
from stocksieve.sources.schemas import LINKS, MATERIALS, PAIRS, VALUES
from stocksieve.sources.store import Store
from stocksieve.sources.tables import read_tables


def long_description_view(
    spark: SparkSession, data_dir: str, view: str = "v_long_description"
) -> DataFrame:
    """Create a temp view that rebuilds each material's long description from its attributes."""
    master_materials, codes, links, *pair_tables = read_tables(
        spark,
        data_dir,
        MATERIALS,
        "unspsc_codes",
        LINKS,
        PAIRS,
        "characteristics",
        VALUES,
    )
    descriptions = materials.long_descriptions(
        master_materials, codes, links, materials.describe_pairs(*pair_tables)
    )
    descriptions.createOrReplaceTempView(view)
    return spark.table(view)


def material_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each material's set of attribute pairs, and count the materials that share the hash."""
    return materials.fingerprints(*read_tables(spark, data_dir, MATERIALS, LINKS))


def value_pair_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count materials per characteristic-value pair, and flag unused pairs as deletable."""
    links, *pair_tables = read_tables(
        spark, data_dir, LINKS, PAIRS, "characteristics", VALUES
    )
    return materials.pair_usage(materials.describe_pairs(*pair_tables), links)


def attribute_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each expected attribute across the materials of each code."""
    tables = read_tables(spark, data_dir, "characteristics", MATERIALS, LINKS, PAIRS)
    return materials.fill_rates(*tables)


def master_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies within and between materials that constraints do not catch."""
    tables = read_tables(
        spark,
        data_dir,
        MATERIALS,
        "unspsc_codes",
        LINKS,
        PAIRS,
        "characteristics",
        VALUES,
    )
    return materials.contradictions(*tables)


def master_constraint_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count master rows that violate unique, foreign key, length and not-null constraints.

    The keys of those rows are written to ``constraint_violations``.
    """
    table_names = list(constraints.MASTER_RULES)
    tables = dict(
        zip(table_names, read_tables(spark, data_dir, *table_names), strict=True)
    )
    store = Store(spark, out_dir)
    violations = store.save(
        "constraint_violations", constraints.find_master_violations(tables)
    )
    return constraints.count_master_violations(violations)


def staged_constraint_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate staged rows against master constraints before loading; count violations per rule.

    Writes invalid rows and their violated rules to ``offending_rows``, and valid rows to
    ``passing_rows``.
    """
    tables = read_tables(spark, data_dir, "staged_materials", "unspsc_codes", MATERIALS)
    validated = materialize(constraints.validate_staged_rows(*tables))
    is_valid = F.size("broken_rules") == 0
    store = Store(spark, out_dir)
    store.commit(
        replace={
            "offending_rows": validated.filter(~is_valid),
            "passing_rows": validated.filter(is_valid).drop("broken_rules"),
        }
    )
    return constraints.count_staged_violations(store.read("offending_rows"))
