"""String expressions: display labels and search-term normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_label(name: Column) -> Column:
    """``add_to_cart`` -> ``Add To Cart``: underscores to spaces, words capitalised."""
    return F.initcap(F.regexp_replace(name, "_", " "))


def normalise_term(text: Column) -> Column:
    """Trim, collapse inner white space to one space and lower-case (Unicode rules).

    Java's ``\\s`` with the UNICODE_CHARACTER_CLASS flag covers every Unicode
    space; ``lower`` follows Unicode case rules.
    """
    collapsed = F.regexp_replace(text, r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"(?U)^\s+|\s+$", ""))
