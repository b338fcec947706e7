"""Star-schema warehouse for business and review data, built on Spark DataFrames.

The package reads raw business, check-in, reviewer, elite-year and review records,
cleans them into dimension, bridge and fact tables, audits the tables' keys, stores
them, and answers rating and review-activity reports over the result.

Sub-packages:

* ``functions``  – column expressions shared by every job (keys, flags, text, rounding)
* ``sources``    – declared schemas and readers for files and relational tables
* ``operators``  – table builders, integrity audits, profiles and sinks
* ``plans``      – the warehouse as a unit, the reports, and runnable jobs
* ``streaming``  – incremental maintenance of the review table and monthly ratings

``python -m starhouse`` runs the load, the key checks or any report from the command line.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
