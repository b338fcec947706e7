"""Structured Streaming jobs that keep warehouse tables current as reviews arrive."""

from starhouse.streaming.reviews import (
    MonthlyRatingSink,
    compact_monthly_deltas,
    compact_review_log,
    ReviewTableSink,
    read_monthly_rating,
    read_review_table,
    run_review_stream,
    survivor_updates,
)

__all__ = [
    "MonthlyRatingSink",
    "compact_monthly_deltas",
    "compact_review_log",
    "ReviewTableSink",
    "read_monthly_rating",
    "read_review_table",
    "run_review_stream",
    "survivor_updates",
]
