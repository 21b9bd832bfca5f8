"""Text helpers shared by reports and views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def contains_ignore_case(column: str, term: str) -> Column:
    """True when ``column`` contains ``term`` as a plain substring, ignoring case."""
    return F.lower(F.col(column)).contains(F.lower(F.lit(term)))
