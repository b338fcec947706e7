"""The warehouse as one object: nine tables, built from the raw inputs or read from storage.

``Warehouse.from_sources`` declares every table lazily; a report that uses three tables
only ever plans those three (and what they are built from). ``Warehouse.from_tables``
wraps tables that were already written, for example by :func:`plans.load.load_warehouse`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from starhouse.operators import dimensions as dims
from starhouse.operators.facts import fact_tendency
from starhouse.sources.files import RawInputs
from starhouse.sources.schemas import WAREHOUSE_TABLES


class Warehouse:
    """The nine warehouse tables by name: business, category, business_category, service,
    accessibility, restaurant, elite, review and tendency."""

    def __init__(self, build: Callable[["Warehouse", str], DataFrame]):
        self._build = build
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in WAREHOUSE_TABLES:
            raise KeyError(name)
        if name not in self._tables:
            self._tables[name] = self._build(self, name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    @property
    def ratings(self) -> DataFrame:
        """The review table without text and date, for measures that need neither."""
        if "ratings" not in self._tables:
            self._tables["ratings"] = self._build(self, "ratings")
        return self._tables["ratings"]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in WAREHOUSE_TABLES}

    @classmethod
    def from_sources(cls, sources: RawInputs, trim_labels: bool = False, weighted: bool = True) -> "Warehouse":
        """Declare all nine tables over the raw inputs. ``trim_labels`` trims category
        labels; ``weighted=False`` counts every review once in the fact."""
        b = sources.businesses

        def build(wh: "Warehouse", name: str) -> DataFrame:
            if name == "business":
                return dims.dim_business(b)
            if name == "category":
                return dims.dim_category(b, trim_labels)
            if name == "business_category":
                return dims.bridge_business_category(b, trim_labels)
            if name == "service":
                return dims.dim_service(b)
            if name == "accessibility":
                return dims.dim_accessibility(b)
            if name == "restaurant":
                return dims.dim_restaurant(b)
            if name == "elite":
                return dims.dim_elite(sources.elite_years, sources.reviewers)
            if name == "review":
                return dims.dim_review(sources.reviews, sources.elite_years)
            if name == "ratings":
                return dims.review_ratings(sources.reviews, sources.elite_years)
            return fact_tendency(wh.business, wh.ratings, wh.elite, wh.business_category, weighted)

        return cls(build)

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> "Warehouse":
        """Wrap nine existing tables (for example, read back from storage)."""
        missing = set(WAREHOUSE_TABLES) - set(tables)
        if missing:
            raise ValueError(f"missing warehouse tables: {sorted(missing)}")
        return cls(lambda _wh, name: tables["review"].drop("text", "date") if name == "ratings" else tables[name])
