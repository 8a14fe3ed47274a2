"""Text normalisation for grouping free text and comparing emails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def squeeze_ws(c: Column) -> Column:
    """Strip the ends and make each inner run of white space one space."""
    return strip_ws(F.regexp_replace(c, r"(?U)\s+", " "))


def normalized_reason(c: Column) -> Column:
    """Free text folded for grouping: white space squeezed, lower case; empty becomes NULL."""
    v = F.lower(squeeze_ws(c))
    return F.when(v != "", v)


def normalized_email(c: Column) -> Column:
    """An email as a mailbox provider compares it: ends stripped, lower case."""
    return F.lower(strip_ws(c))
