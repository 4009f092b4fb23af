"""Text normalisation used to compare codes and flags from source systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def code_key(c) -> Column:
    """Product or shop code as compared across systems: stripped, upper-cased."""
    return F.upper(strip_ws(c))


def barcode_key(c) -> Column:
    """Barcode as compared across systems: all white space removed."""
    return F.regexp_replace(_col(c), r"\s", "")


def flag_key(c) -> Column:
    """Flag text as compared: stripped and lower-cased."""
    return F.lower(strip_ws(c))


def is_true_flag(c) -> Column:
    """True when a text flag reads 'true' after stripping and lower-casing."""
    return F.coalesce(flag_key(c) == F.lit("true"), F.lit(False))


def strict_integer(c) -> Column:
    """Text to bigint: an optional minus and ASCII digits, white space around
    allowed; anything else, or a value out of range, gives NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^-?[0-9]+$"), s.try_cast("bigint"))
