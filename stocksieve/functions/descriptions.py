"""Parse material descriptions of the form 'product name, label: value, label: value, ...'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocksieve.functions.text import strip

# Matches a leading code and a dash or whitespace, and captures the rest of the line as the name.
_CODE_AND_NAME = r"(?U)^\S+(?:\s*-\s*|\s+)([^\n]*)"
_ATTRIBUTE_LABEL_PATTERN = r"(?U)(?:^|,)\s*+[^,:]++:"


def description() -> Column:
    """Return a catalogue row's long description, falling back to the short one if null."""
    return F.coalesce("desc_larga", "desc_corta")


def attribute_pieces(text: Column | str) -> Column:
    """Return the comma-separated segments that contain a colon."""
    return F.filter(F.split(text, ","), lambda piece: piece.contains(":"))


def extract_attribute_label(piece: Column | str) -> Column:
    """Return the trimmed text before the first colon."""
    return strip(F.substring_index(piece, ":", 1))


def piece_value(piece: Column | str) -> Column:
    """Return the trimmed text after the first colon."""
    return strip(F.substr(piece, F.instr(piece, ":") + 1))


def count_labelled_pieces(text: Column | str) -> Column:
    """Count the segments with a non-blank label. Returns 0 for null input."""
    return F.coalesce(F.regexp_count(text, F.lit(_ATTRIBUTE_LABEL_PATTERN)), F.lit(0))


def description_start(text: Column | str) -> Column:
    """Return the trimmed text before the first comma, or '' for null input."""
    return F.coalesce(strip(F.substring_index(text, ",", 1)), F.lit(""))


def product_text(product: Column | str) -> Column:
    """Extract the name from a 'code - name' label.

    Returns the whole label if it is a single word, and '' for null input.
    """
    name = F.when(
        F.regexp_like(product, F.lit(_CODE_AND_NAME)),
        F.regexp_extract(product, _CODE_AND_NAME, 1),
    )
    return strip(F.coalesce(name, product, F.lit("")))


def format_standard_description(
    product_name: Column | str, attributes: Column | str
) -> Column:
    """Build 'product; name:value; name:value' from an ordered array of (name, value) structs."""
    segments = F.transform(
        attributes, lambda attr: F.concat_ws(":", attr["name"], attr["value"])
    )
    return F.concat_ws("; ", product_name, segments)
