"""Deterministic 64-bit surrogate keys.

A key is the first 60 bits (15 hex digits) of the MD5 digest of the natural key, read as a
non-negative ``bigint``. Hashing instead of numbering means:

* the same natural key gets the same id in every table and every run, so a bridge or a
  fact can compute a dimension's id locally instead of joining to the dimension;
* no shuffle, sort or single-partition window is needed to assign ids.

Collisions are possible in principle (about 4e-7 for a million distinct keys) and are
what the primary-key audit reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(natural_key: Column | str, namespace: str | None = None) -> Column:
    """Return a 60-bit hash id of ``natural_key``; ``namespace`` keeps ids of different
    dimensions that share a natural key (for example ``business_id``) apart."""
    value = F.col(natural_key) if isinstance(natural_key, str) else natural_key
    if namespace is not None:
        value = F.concat(F.lit(f"{namespace}:"), value)
    return F.conv(F.substring(F.md5(value), 1, 15), 16, 10).cast("bigint")


def surrogate_key_value(natural_key: str, namespace: str | None = None) -> int:
    """The id :func:`surrogate_key` gives ``natural_key``, computed without Spark (for
    report parameters)."""
    import hashlib

    text = natural_key if namespace is None else f"{namespace}:{natural_key}"
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)
