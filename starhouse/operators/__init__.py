"""Warehouse building blocks: table builders, key audits, quality views and sinks.

* ``dimensions`` – business, category, bridge, service, accessibility, restaurant,
  check-in, elite and review tables
* ``facts``      – the ``tendency`` fact and per-business review activity
* ``integrity``  – primary- and foreign-key audits
* ``quality``    – rejected reviews, attribute profile, elite-count estimate
* ``sinks``      – type conforming, versioned all-or-nothing writes, clustered layouts
* ``skew``       – skew-safe helpers
"""
