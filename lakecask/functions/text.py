"""Text expressions that stay inside Spark's generated code (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: Unicode white space at either end of a value.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ANY_SPACE_RUN = r"(?U)\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_value(c) -> Column:
    """Unsalted lowercase hex SHA-256 of the UTF-8 text; null and '' give null.

    Non-string inputs are cast to text first. Nothing is trimmed, so ' ' is hashed.
    """
    text = _col(c).cast("string")
    return F.sha2(F.nullif(text, F.lit("")), 256)


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_type(c) -> Column:
    """Brewery type without surrounding white space, lower-cased; null when blank."""
    v = F.lower(strip_space(c))
    return F.nullif(v, F.lit(""))


def trim_lower(c) -> Column:
    """Trimmed and lower-cased text; null stays null, a blank value stays ''."""
    return F.lower(strip_space(c))


def is_blank(c) -> Column:
    """True for a non-null value that is empty or only white space."""
    return _col(c).isNotNull() & _col(c).rlike(r"(?U)^\s*$")


def is_null_or_blank(c) -> Column:
    return _col(c).isNull() | _col(c).rlike(r"(?U)^\s*$")


def phone_digits(c) -> Column:
    """The ASCII digits of a phone value in order; null when it has none."""
    return F.nullif(F.regexp_replace(_col(c), r"[^0-9]", ""), F.lit(""))


def website_host(c) -> Column:
    """Comparable host of a web address.

    After trimming spaces: the text after the first '://' up to the first '/', '?',
    '#' or ':', lower-cased, with one leading 'www.' removed. Null when the value is
    null, blank, lacks '://' or the host is empty.
    """
    raw = F.trim(_col(c))
    host = F.regexp_extract(raw, r"^.*?://([^/?#:]*)", 1)
    host = F.regexp_replace(F.lower(host), r"^www\.", "")
    return F.when(raw.contains("://"), F.nullif(host, F.lit("")))


def name_key(c) -> Column:
    """Name trimmed, lower-cased and with runs of white space collapsed; null when empty."""
    v = F.lower(F.regexp_replace(strip_space(c), _ANY_SPACE_RUN, " "))
    return F.nullif(v, F.lit(""))


def place_key(c) -> Column:
    """Place text for matching: surrounding spaces removed and lower-cased."""
    return F.lower(F.trim(_col(c)))
