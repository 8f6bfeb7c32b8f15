"""Cleaning rules for the raw feeds.

* Money amounts that mean "nothing charged" (subtotal, delivery fee, total)
  become 0 when missing.
* Other numeric measures (customer rating, tip, ...) become the mean of their
  column, as the reports expect.  Means are computed once per table in one
  aggregate and applied as a scalar, never by collecting the data.
* Descriptive text becomes ``Unknown`` so that grouping never loses rows;
  free text (special instructions, reported issues) stays null.
* Any input can be conformed to a declared schema: declared columns in
  declared order, values cast with ``try_cast`` so an uncastable value is null
  instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkline.functions.labels import UNKNOWN
from forkline.functions.measures import exact_avg

#: Order money columns where a missing value means nothing was charged.
ZERO_FILLED_ORDER_COLUMNS = ("subtotal", "delivery_fee", "total")

#: Text columns that stay null: free text where absence carries meaning.
FREE_TEXT_COLUMNS = ("special_instructions", "issue_reported")

#: Numeric columns that are keys or counts and are never imputed.
NEVER_IMPUTED = ("items_count", "quantity", "avg_deliveries_per_week", "avg_prep_time_min",
                 "latitude", "longitude", "delivery_duration_minutes", "price")


def impute_zero(df: DataFrame, columns=ZERO_FILLED_ORDER_COLUMNS) -> DataFrame:
    """Replace nulls with 0.0 in the given numeric columns."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in present})


def column_means(df: DataFrame, columns) -> dict[str, F.Column]:
    """Scalar mean of each column over ``df`` (non-null values), computed in
    one aggregate; a column without values gives null."""
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return {}
    means = df.select(F.struct(*[exact_avg(c).alias(c) for c in cols]).alias("m")).scalar()
    return {c: means.getField(c) for c in cols}


def impute_mean(df: DataFrame, columns, over: DataFrame | None = None) -> DataFrame:
    """Replace nulls in ``columns`` with the column mean over ``over``
    (default: ``df`` itself).  Results are doubles."""
    means = column_means(over if over is not None else df, columns)
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), m) for c, m in means.items()})


def impute_unknown(df: DataFrame, columns=None, keep_null=FREE_TEXT_COLUMNS) -> DataFrame:
    """Replace null text with ``Unknown`` in string columns (by default all
    of them except free text and ids: a missing reference such as a guest
    checkout's customer_id stays null).  Non-null text is left exactly as
    it is."""
    if columns is None:
        columns = [
            f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and not f.name.endswith("_id")
        ]
    cols = [c for c in columns if c in df.columns and c not in keep_null]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in cols})


def mean_imputed_columns(df: DataFrame, key_columns=()) -> list[str]:
    """Numeric columns that the mean rule applies to: numeric, not a zero-
    filled money column, not a key, count or coordinate."""
    out = []
    for f in df.schema.fields:
        if not isinstance(f.dataType, T.NumericType):
            continue
        if f.name in ZERO_FILLED_ORDER_COLUMNS or f.name in NEVER_IMPUTED or f.name in key_columns:
            continue
        out.append(f.name)
    return out


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast ``df`` to ``schema``: declared columns in declared order, absent
    ones all null, extra ones dropped, uncastable values null."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
