"""The template list: products with their legacy and current codes and expected attributes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksieve.functions.codes import clean_code, master_code, template_entries
from stocksieve.functions.measures import total
from stocksieve.functions.text import fold
from stocksieve.operators.duplicates import find_duplicate_keys
from stocksieve.operators.joins import join_skewed_lookup
from stocksieve.operators.ordering import first_per_key


def resolve_templates(
    templates: DataFrame, clean: Callable[[str], Column] = master_code
) -> DataFrame:
    """Keep rows with a template, clean their codes, and add ``codigo_final`` and ``nombre_final``.

    The final columns use the current (v26) values, falling back to legacy (v14) values when null.
    """
    return (
        templates.filter(F.isnotnull("plantilla"))
        .withColumns({code: clean(code) for code in ("codigo_v14", "codigo_v26")})
        .withColumns(
            {
                "codigo_final": F.coalesce("codigo_v26", "codigo_v14"),
                "nombre_final": F.coalesce("nombre_v26", "nombre_v14"),
            }
        )
    )


def resolve_uploaded_templates(raw: DataFrame) -> DataFrame:
    """Apply :func:`resolve_templates` to worksheet rows and trim all string columns."""
    resolved = resolve_templates(raw, clean_code)
    string_columns = [name for name, dtype in resolved.dtypes if dtype == "string"]
    return resolved.withColumns({name: F.trim(name) for name in string_columns})


def product_rows(settled: DataFrame) -> DataFrame:
    """Project resolved rows onto the master schema: (row_id, code_v26, code_v14, product_name)."""
    return settled.select("row_id", "codigo_final", "codigo_v14", "nombre_final").toDF(
        "row_id", "code_v26", "code_v14", "product_name"
    )


def _named_products(settled: DataFrame) -> DataFrame:
    return product_rows(settled).filter(
        F.isnotnull("code_v26") & F.isnotnull("product_name")
    )


def codes(settled: DataFrame) -> DataFrame:
    """Deduplicate by code, keeping the first row that has a product name."""
    return first_per_key(_named_products(settled), ["code_v26"], "row_id")


def find_duplicate_code_rows(settled: DataFrame) -> DataFrame:
    """Return named products with a duplicate code, flagging the first row per code as ``kept``."""
    products = _named_products(settled)
    duplicate_codes = find_duplicate_keys(
        products, "code_v26", (), F.min("row_id").alias("first")
    )
    duplicate_rows = join_skewed_lookup(products, duplicate_codes, "code_v26", "inner")
    return duplicate_rows.withColumn("kept", F.col("row_id") == F.col("first")).drop(
        "first"
    )


def mappings(settled: DataFrame) -> DataFrame:
    """Return the distinct (code_v14, code_v26) pairs from rows that have both codes."""
    pairs = settled.select("codigo_v14", "codigo_v26").toDF("code_v14", "code_v26")
    return pairs.dropna().distinct()


def _explode_template_attributes(settled: DataFrame) -> DataFrame:
    """Explode rows with a code into one (row_id, code_v26, name, hierarchy_level) per attribute."""
    attributes = settled.filter(F.isnotnull("codigo_final")).select(
        "row_id",
        F.col("codigo_final").alias("code_v26"),
        F.posexplode(template_entries("plantilla")).alias("hierarchy_level", "name"),
    )
    return attributes.withColumn("hierarchy_level", F.col("hierarchy_level") + 1)


def characteristics(settled: DataFrame) -> DataFrame:
    """Return (code_v26, name, hierarchy_level) for each attribute's first occurrence per code."""
    deduplicated = first_per_key(
        _explode_template_attributes(settled),
        ["code_v26", "name"],
        "row_id",
        "hierarchy_level",
    )
    return deduplicated.drop("row_id")


def find_spelling_collisions(settled: DataFrame) -> DataFrame:
    """Find attribute names within each code that differ only in case or accents."""
    return (
        _explode_template_attributes(settled)
        .select("code_v26", "name")
        .distinct()
        .withColumn("folded_name", fold("name"))
        .groupBy("code_v26", "folded_name")
        .agg(
            F.sort_array(F.collect_list("name")).alias("spellings"),
            F.count("*").alias("n_spellings"),
        )
        .filter(F.col("n_spellings") > 1)
    )


def cleaning_summary(templates: DataFrame, clean: Callable[[str], Column]) -> DataFrame:
    """Return one row counting all rows, rows with a template, and the latter's distinct codes."""
    has_template = F.isnotnull("plantilla")
    legacy, current = (
        F.when(has_template, clean(code)) for code in ("codigo_v14", "codigo_v26")
    )
    return templates.agg(
        F.count("*").alias("n_rows"),
        F.count("plantilla").alias("n_with_template"),
        F.count_distinct(legacy).alias("n_codes_v14"),
        F.count_distinct(current).alias("n_codes_v26"),
        F.count_distinct(F.coalesce(current, legacy)).alias("n_codes_final"),
    )


def quality_report(
    templates: DataFrame, clean: Callable[[str], Column] = master_code
) -> DataFrame:
    """Report missing codes and names, attributes per code and duplicate attributes in one row."""
    resolved = resolve_templates(templates, clean)
    per_code = (
        _explode_template_attributes(resolved)
        .groupBy("code_v26")
        .agg(F.count("*").alias("n_entries"), F.count_distinct("name").alias("n_names"))
    )
    n_duplicates = total(F.col("n_entries") - F.col("n_names"))
    attribute_stats = F.struct(
        F.avg("n_names").alias("mean"), n_duplicates.alias("repeats")
    )
    named_code = F.when(F.isnotnull("nombre_final"), F.col("codigo_final"))
    return (
        resolved.agg(
            F.count("*").alias("n_with_template"),
            F.count_distinct(named_code).alias("n_codes"),
            F.count_if(F.isnull("codigo_final")).alias("n_missing_code"),
            F.count_if(F.isnull("nombre_final")).alias("n_missing_name"),
        )
        .withColumn("entries", per_code.agg(attribute_stats).scalar())
        .select(
            templates.agg(F.count("*")).scalar().alias("n_rows"),
            "n_with_template",
            "n_codes",
            F.col("entries.mean").alias("mean_attributes"),
            "n_missing_code",
            "n_missing_name",
            F.col("entries.repeats").alias("n_repeated_entries"),
        )
    )
