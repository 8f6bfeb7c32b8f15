"""Build small raw tables from a few hand-written rows.

Columns a test leaves out get a harmless non-null value (or null where the
column is optional), so each test states only what it is about.
"""

from __future__ import annotations

import datetime as dt

from forkline.schemas import RAW_SCHEMAS
from pyspark.sql import types as T

_DEFAULTS = {
    T.StringType: "x",
    T.DoubleType: 1.0,
    T.IntegerType: 1,
    T.BooleanType: False,
    T.TimestampNTZType: dt.datetime(2023, 1, 1),
}

# Columns that stay null unless a test gives them a value.
_NULL_BY_DEFAULT = {"special_instructions", "issue_reported", "customer_rating"}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def table(spark, name: str, rows: list[dict]):
    schema = RAW_SCHEMAS[name]
    full = []
    for r in rows:
        row = []
        for f in schema.fields:
            if f.name in r:
                row.append(r[f.name])
            elif f.name in _NULL_BY_DEFAULT:
                row.append(None)
            else:
                row.append(_DEFAULTS[type(f.dataType)])
        full.append(tuple(row))
    return spark.createDataFrame(full, schema)


class TinyTables(dict):
    """A name -> DataFrame mapping built from row dicts; unspecified tables
    are empty."""

    def __init__(self, spark, **rows):
        super().__init__()
        for name in RAW_SCHEMAS:
            self[name] = table(spark, name, rows.get(name, []))
