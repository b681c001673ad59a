"""Semantic versions (SemVer 2.0.0) as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The SemVer 2.0.0 grammar as given in the specification: major.minor.patch,
# an optional pre-release and optional build metadata; no leading zeros.
SEMVER_PATTERN = (
    r"^(0|[1-9]\d*)\.(0|[1-9]\d*)\.(0|[1-9]\d*)"
    r"(?:-((?:0|[1-9]\d*|\d*[a-zA-Z-][0-9a-zA-Z-]*)(?:\.(?:0|[1-9]\d*|\d*[a-zA-Z-][0-9a-zA-Z-]*))*))?"
    r"(?:\+([0-9a-zA-Z-]+(?:\.[0-9a-zA-Z-]+)*))?$"
)


def is_semver(v: Column) -> Column:
    """True when ``v`` is a valid version (false for null)."""
    return F.coalesce(v.rlike(SEMVER_PATTERN), F.lit(False))


def semver_part(v: Column, index: int) -> Column:
    """Major (1), minor (2) or patch (3) as canonical text; null when invalid.

    Canonical numerals have no leading zeros, so text equality is numeric
    equality, whatever the number's size.
    """
    return F.when(is_semver(v), F.regexp_extract(v, SEMVER_PATTERN, index))


def strip(v: Column) -> Column:
    """Remove leading and trailing white space (all kinds, not only blanks)."""
    return F.regexp_replace(v, r"^\s+|\s+$", "")
