"""Column expressions used across the warehouse jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in functions,
so the expressions stay inside whole-stage code generation.
"""

from starhouse.functions.flags import FALSE_WORDS, TRUE_WORDS, WIFI_PATTERN, lenient_flag, unquote_wifi
from starhouse.functions.keys import surrogate_key
from starhouse.functions.numeric import (
    as_decimal,
    half_up_quotient,
    mean_of_units,
    ratio,
    units,
)
from starhouse.functions.text import category_labels, letters_only, strip_ws

__all__ = [
    "FALSE_WORDS",
    "TRUE_WORDS",
    "WIFI_PATTERN",
    "as_decimal",
    "category_labels",
    "half_up_quotient",
    "lenient_flag",
    "letters_only",
    "mean_of_units",
    "ratio",
    "strip_ws",
    "surrogate_key",
    "units",
    "unquote_wifi",
]
