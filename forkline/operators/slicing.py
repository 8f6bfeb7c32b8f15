"""Date-range and cuisine slices of the orders, beneath every dashboard query.

A slice keeps orders placed from the start day (00:00) up to but not
including the end day, and, when a cuisine list is given, only orders whose
restaurant serves one of the listed cuisines exactly (case and spaces count).
The cuisine test is a left-semi join against the (small) set of matching
restaurants, so no restaurant columns travel with the orders.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.operators.enrichment import ts_literal

DEFAULT_START = dt.date(2023, 3, 1)
DEFAULT_END = dt.date(2023, 9, 1)
DEFAULT_CUISINES = ("Italian", "Chinese", "Indian", "Thai")


def _as_date(v) -> dt.date | None:
    if v is None or isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v)[:10])


@dataclass(frozen=True)
class Slice:
    """A date range ``[start, end)`` and an optional cuisine list.

    Dates apply only when both are given; an empty cuisine list means no
    cuisine filter.
    """

    start: dt.date | None = DEFAULT_START
    end: dt.date | None = DEFAULT_END
    cuisines: tuple[str, ...] = field(default=DEFAULT_CUISINES)

    def __post_init__(self):
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))
        object.__setattr__(self, "cuisines", tuple(self.cuisines or ()))

    @property
    def has_dates(self) -> bool:
        return self.start is not None and self.end is not None

    def apply(self, orders: DataFrame, restaurants: DataFrame) -> DataFrame:
        """Keep the orders of this slice (``orders`` holds order_date and
        restaurant_id)."""
        out = orders
        if self.has_dates:
            out = out.where(
                (F.col("order_date") >= ts_literal(self.start)) & (F.col("order_date") < ts_literal(self.end))
            )
            if {"order_year", "order_month"} <= set(orders.columns):
                # Curated orders are stored by year and month of order_date;
                # the same bounds on those columns let Spark skip whole
                # partitions (it cannot derive them from order_date itself).
                ym = F.col("order_year") * 100 + F.col("order_month")
                out = out.where(
                    ym.between(self.start.year * 100 + self.start.month, self.end.year * 100 + self.end.month)
                )
        if self.cuisines:
            serving = restaurants.where(F.col("cuisine").isin(list(self.cuisines))).select("restaurant_id")
            out = out.join(serving, "restaurant_id", "left_semi")
        return out

    def sql_where(self, alias: str = "o") -> str:
        """The same filter as SQL text, for the SQL statements of the results."""
        parts = []
        if self.has_dates:
            parts.append(
                f"{alias}.order_date >= TIMESTAMP '{self.start.isoformat()} 00:00:00' "
                f"AND {alias}.order_date < TIMESTAMP '{self.end.isoformat()} 00:00:00'"
            )
        if self.cuisines:
            listed = ", ".join("'" + c.replace("'", "''") + "'" for c in self.cuisines)
            parts.append(
                f"{alias}.restaurant_id IN (SELECT restaurant_id FROM restaurants WHERE cuisine IN ({listed}))"
            )
        return " AND ".join(parts) if parts else "TRUE"


#: Slice used by dashboard queries that default to no cuisine filter.
ALL_CUISINES = Slice(DEFAULT_START, DEFAULT_END, ())
