"""Lenient reading of the text-valued business attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.functions.text import strip_ws

# Words read as true and as false once surrounding white space is removed and case ignored.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

# WiFi level written with optional Python-style quoting: u'free', 'free', free. The last
# sign means the very end; a line break after the closing quote doesn't fit.
WIFI_PATTERN = r"^(?:u')?'?([^']*)'?\z"


def lenient_flag(text: Column) -> Column:
    """``True``/``False`` for the words above, NULL for anything else (``None``, ``n/a``,
    empty text, NULL)."""
    word = F.lower(strip_ws(text))
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def unquote_wifi(text: Column) -> Column:
    """The unquoted WiFi level; ``undefined`` for NULL and the empty string for text that
    does not have the quoted shape."""
    return F.when(text.isNull(), F.lit("undefined")).otherwise(F.regexp_extract(text, WIFI_PATTERN, 1))
