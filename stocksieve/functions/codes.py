"""Clean and parse product codes and attribute templates exported from spreadsheets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocksieve.functions.text import strip


def clean_code(code: Column | str) -> Column:
    """Remove every '.0' (an artifact of numeric cells), then trim."""
    return strip(F.replace(code, F.lit(".0")))


def master_code(code: Column | str) -> Column:
    """Trim, then remove every '.0', to match the code format of the master table.

    Differs from :func:`clean_code` only when whitespace is next to a leading or trailing '.0'.
    """
    return F.replace(strip(code), F.lit(".0"))


def usable_code(code: Column | str) -> Column:
    """Return the cleaned code, or null if it is empty."""
    return F.nullif(clean_code(code), F.lit(""))


def template_entries(template: Column | str) -> Column:
    """Split a ';'-separated template into trimmed, non-empty attribute names, in rank order."""
    return F.array_remove(F.transform(F.split(template, ";"), strip), "")


def product_code(product: Column | str) -> Column:
    """Extract the leading numeric code from a 'code - name' label, or null if there is none."""
    return F.regexp_substr(strip(product), F.lit(r"^\d+\b"))
