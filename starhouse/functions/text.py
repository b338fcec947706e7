"""Text expressions: white-space stripping, letter-only cleaning, label splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_WS = r"^\s+|\s+$"


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks)."""
    return F.regexp_replace(text, _OUTER_WS, "")


def letters_only(text: Column) -> Column:
    """Replace every character outside A-Z and a-z by one space. One code point becomes
    one space, so the length in characters is unchanged."""
    return F.regexp_replace(text, "[^a-zA-Z]", " ")


def category_labels(categories: Column, trim: bool = False) -> Column:
    """Array of the comma-separated labels. Empty pieces are kept; NULL stays NULL.
    With ``trim`` each label loses its surrounding white space."""
    pieces = F.split(categories, ",", -1)
    if trim:
        pieces = F.transform(pieces, strip_ws)
    return pieces
