"""Trimming, normalization and match keys for free text. Nulls propagate unless noted otherwise."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"\s(?:\s+|(?<! ))"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_missing(text: Column | str) -> Column:
    """Return true if the text is null or empty."""
    return F.coalesce(text, F.lit("")) == ""


def is_filled(text: Column | str) -> Column:
    """Return true if the text contains a non-whitespace character. Never returns null."""
    return ~is_missing(strip(text))


def _decompose(text: Column | str, compatibility: bool) -> Column:
    # Spark SQL has no Unicode normalization function; its bundled ICU keeps the work in the JVM.
    method = F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose")
    # The call uses reflection, so skip it for ASCII text, which needs no decomposition.
    decomposed = F.java_method(*method, text, F.lit(compatibility))
    return F.coalesce(F.when(F.octet_length(text) > F.length(text), decomposed), text)


def to_ascii(text: Column | str) -> Column:
    """Decompose (NFKD) and drop non-ASCII characters: 'Piñón™' becomes 'PinonTM'."""
    return F.regexp_replace(_decompose(text, compatibility=True), r"\P{ASCII}", "")


def fold(text: Column | str) -> Column:
    """Strip accents and lowercase the text for case- and accent-insensitive comparison."""
    return F.lower(
        F.regexp_replace(_decompose(text, compatibility=False), r"\p{M}", "")
    )


def normalize(text: Column | str) -> Column:
    """Convert to lowercase ASCII, remove double quotes, and collapse and trim whitespace."""
    ascii_text = F.lower(F.replace(to_ascii(text), F.lit('"')))
    return F.trim(F.regexp_replace(ascii_text, _IRREGULAR_WHITESPACE, " "))


def unify_separators(normalized: Column | str) -> Column:
    """Replace each run of ``; , / \\ -`` with one unpadded comma and trim commas from both ends."""
    comma = F.lit(",")
    delimited = F.regexp_replace(normalized, r"[;,/\\-]+", ",")
    return F.btrim(
        F.replace(F.replace(delimited, F.lit(" ,"), comma), F.lit(", "), comma), comma
    )


def order_free_key(text: Column | str, separator: str = ";") -> Column:
    """Build an order-insensitive key by sorting the text's segments. Segments are not trimmed."""
    return F.array_join(F.sort_array(F.split(text, re.escape(separator))), ",")


def canonical_key(text: Column | str) -> Column:
    """Build a key that ignores case, accents, separators and order, or null if it is empty."""
    return F.nullif(order_free_key(unify_separators(normalize(text)), ","), F.lit(""))


def digest(text: Column | str) -> Column:
    """Return a 16-byte MD5 digest to shuffle instead of long text when only equality matters."""
    return F.unhex(F.md5(text))


def header_form(header: Column | str) -> Column:
    """Normalize a column header to lowercase ASCII words. Returns '' for null input."""
    words = F.trim(F.regexp_replace(to_ascii(F.lower(header)), "[^a-z0-9]+", " "))
    return F.coalesce(words, F.lit(""))


def words(text: Column | str) -> Column:
    """Tokenize into lowercase runs of two or more letters, digits or underscores, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}_]{2,}"), 0)
