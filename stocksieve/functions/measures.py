"""Column expressions and aggregates for reports."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as a percentage of ``whole``, or 0 when ``whole`` is 0."""
    return F.coalesce(
        F.try_divide(F.try_multiply(F.lit(100.0), part), whole), F.lit(0.0)
    )


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``. Returns 0 if no rows match."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if where is None else F.when(where, amount)), F.lit(0)
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Compute the mode from pre-aggregated counts, breaking ties by the smallest value."""
    return F.min(
        F.when(F.isnotnull(value_col), F.struct(F.negative(count_col), value_col))
    )[value_col]


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Generate one output row per record. Record values can be columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def all_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in conditions.items()])
    )


def first_matching_name(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first name whose condition is true, or ``otherwise`` if none is."""
    cases = [F.when(cond, name) for name, cond in conditions.items()]
    return F.coalesce(*cases, F.lit(otherwise))
