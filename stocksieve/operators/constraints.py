"""Master table constraints, validated with queries where no database enforces them."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksieve.functions.measures import explode_records, all_matching_names
from stocksieve.functions.text import digest
from stocksieve.operators.duplicates import find_duplicate_keys
from stocksieve.operators.joins import join_skewed_lookup, constant_rows, flag_members
from stocksieve.sources import schemas


@dataclass(frozen=True)
class TableConstraints:
    """Constraints on one table. ``parents`` maps each foreign key column to its referenced table."""

    key: str = "id"
    unique: tuple[tuple[str, ...], ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    widths: Mapping[str, int] = field(default_factory=dict)
    not_null: tuple[str, ...] = ()


MASTER_RULES = {
    "unspsc_codes": TableConstraints(
        unique=(("code_v26",), ("code_v14",)),
        widths={
            "code_v26": schemas.MAX_CODE_LENGTH,
            "code_v14": schemas.MAX_CODE_LENGTH,
            "product_name": schemas.MAX_PRODUCT_NAME_LENGTH,
        },
        not_null=("code_v26", "product_name"),
    ),
    "code_mappings": TableConstraints(
        key="code_v14",
        unique=(("code_v14",),),
        parents={"unspsc_code_id": "unspsc_codes"},
        widths={"source": schemas.MAX_SOURCE_LENGTH},
    ),
    "characteristics": TableConstraints(
        unique=(("unspsc_code_id", "name"),),
        parents={"unspsc_code_id": "unspsc_codes"},
        widths={"name": schemas.MAX_NAME_LENGTH},
        not_null=("name", "hierarchy_level"),
    ),
    "characteristic_values": TableConstraints(
        unique=(("characteristic_id", "value"),),
        parents={"characteristic_id": "characteristics"},
        widths={"value": schemas.MAX_VALUE_LENGTH},
        not_null=("value",),
    ),
    "characteristic_value_mappings": TableConstraints(
        unique=(("characteristic_id", "value_id"),),
        parents={
            "characteristic_id": "characteristics",
            "value_id": "characteristic_values",
        },
    ),
    "validated_materials": TableConstraints(
        unique=(("description_hash",),),
        parents={"unspsc_code_id": "unspsc_codes"},
        widths={"description_hash": schemas.MAX_HASH_LENGTH},
    ),
    "material_characteristics": TableConstraints(
        unique=(("material_id", "cvm_id"),),
        parents={
            "material_id": "validated_materials",
            "cvm_id": "characteristic_value_mappings",
        },
    ),
}

STAGING_RULES = (
    "hash_format",
    "hash_exists",
    "hash_conflict",
    "code_reference",
    "name_null",
    "value_null",
    "name_length",
    "value_length",
)

_PARENT_TABLES = sorted(
    {name for rules in MASTER_RULES.values() for name in rules.parents.values()}
)


def _build_checks(table: str, rules: TableConstraints) -> dict[str, list[dict]]:
    """Build one check per table constraint, with the inputs it needs, grouped by check type."""

    def make_check(rule: str, *columns: str, **inputs: Column | int) -> dict:
        return {"name": (rule, f"{table}.{'+'.join(columns)}"), "facts": inputs}

    def hash_unique_key(columns: tuple[str, ...]) -> Column:
        """Hash the constraint and the row's values into one key. Only the last column may be free text."""
        composite_key = F.concat_ws(" ", F.lit(f"{table} {columns}"), *columns)
        return F.when(reduce(and_, map(F.isnotnull, columns)), digest(composite_key))

    return {
        "unique": [
            make_check("unique", *columns, value=hash_unique_key(columns))
            for columns in rules.unique
        ],
        "reference": [
            make_check(
                "reference",
                column,
                parent=_PARENT_TABLES.index(parent),
                parent_id=F.col(column),
            )
            for column, parent in rules.parents.items()
        ],
        "local": [
            make_check("length", column, broken=F.length(column) > max_length)
            for column, max_length in rules.widths.items()
        ]
        + [
            make_check("not_null", column, broken=F.isnull(column))
            for column in rules.not_null
        ],
    }


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _list_master_checks() -> list[tuple[str, str]]:
    """Return (rule, subject) for every check on the master tables."""
    return [
        check["name"]
        for table, rules in MASTER_RULES.items()
        for checks in _build_checks(table, rules).values()
        for check in checks
    ]


def find_master_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (rule, subject, row_key) for each constraint violation in the master tables.

    Checks of the same type run as a single query across all tables. Rules and tables are encoded
    as integers, since their names would dominate the size of the rows that each task sorts.
    """
    checks = {
        table: _build_checks(table, rules) for table, rules in MASTER_RULES.items()
    }
    check_names = _list_master_checks()

    def encode_check(check: dict) -> dict:
        return {"check": check_names.index(check["name"]), **check["facts"]}

    def build_check_rows(check_type: str) -> DataFrame:
        return _union_by_name(
            tables[table].select(
                F.col(rules.key).cast("string").alias("row_key"),
                explode_records(map(encode_check, checks[table][check_type])),
            )
            for table, rules in MASTER_RULES.items()
            if checks[table][check_type]
        )

    key_hashes = build_check_rows("unique")
    parent_ids = _union_by_name(
        tables[parent].select(
            F.lit(parent_index).alias("parent"), F.col("id").alias("parent_id")
        )
        for parent_index, parent in enumerate(_PARENT_TABLES)
    )
    violation_dfs = [
        join_skewed_lookup(
            key_hashes, find_duplicate_keys(key_hashes, "value", ()), "value", "semi"
        ),
        join_skewed_lookup(
            build_check_rows("reference"), parent_ids, ["parent", "parent_id"], "anti"
        ),
        build_check_rows("local").filter("broken"),
    ]
    rule, subject = (
        F.get(F.lit(list(names)), "check") for names in zip(*check_names, strict=True)
    )
    violations = _union_by_name(df.select("check", "row_key") for df in violation_dfs)
    return violations.select(rule.alias("rule"), subject.alias("subject"), "row_key")


def count_master_violations(violations: DataFrame) -> DataFrame:
    """Count the violations of every master constraint, including those with none."""
    all_checks = constant_rows(
        violations.sparkSession, "rule, subject", _list_master_checks()
    )
    counts = violations.groupBy("rule", "subject").agg(
        F.count("*").alias("n_violations")
    )
    return all_checks.join(counts, ["rule", "subject"], "left").fillna(0)


def find_conflicting_hashes(staged: DataFrame) -> DataFrame:
    """Return the description hashes that map to more than one distinct staged material."""
    materials = staged.select("description_hash", *schemas.MATERIAL_FIELDS).distinct()
    return find_duplicate_keys(materials, "description_hash", ()).select(
        "description_hash"
    )


def validate_staged_rows(
    staged: DataFrame, codes: DataFrame, materials: DataFrame
) -> DataFrame:
    """Add ``broken_rules``, listing the ``STAGING_RULES`` that loading the row would violate."""
    flagged = flag_members(staged, materials, "description_hash", "_exists")
    flagged = flag_members(
        flagged, codes.select(F.col("code_v26").alias("codigo")), "codigo", "_coded"
    )
    flagged = flag_members(
        flagged, find_conflicting_hashes(staged), "description_hash", "_conflict"
    )
    violation_conditions = {
        "hash_format": ~F.length("description_hash").eqNullSafe(
            schemas.MAX_HASH_LENGTH
        ),
        "hash_exists": F.col("_exists"),
        "hash_conflict": F.col("_conflict"),
        "code_reference": ~F.col("_coded"),
        "name_null": F.isnull("name"),
        "value_null": F.isnull("value"),
        "name_length": F.length("name") > schemas.MAX_NAME_LENGTH,
        "value_length": F.length("value") > schemas.MAX_VALUE_LENGTH,
    }
    return flagged.select(
        *staged.columns, all_matching_names(violation_conditions).alias("broken_rules")
    )


def count_staged_violations(validation_results: DataFrame) -> DataFrame:
    """Count violating rows and distinct hashes per staging rule, with one example hash.

    Rules with no violations are included with zero counts.
    """
    counts = (
        validation_results.select(
            F.explode("broken_rules").alias("rule"), "description_hash"
        )
        .groupBy("rule", "description_hash")
        .count()
        .groupBy("rule")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("description_hash").alias("n_hashes"),
            F.min("description_hash").alias("example_hash"),
        )
    )
    all_rules = constant_rows(
        validation_results.sparkSession, "rule", [(rule,) for rule in STAGING_RULES]
    )
    return all_rules.join(counts, "rule", "left").fillna(0)
