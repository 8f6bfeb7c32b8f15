"""CSV exchange of the raw tables.

Files have a header row, RFC 4180 quoting (quotes doubled, fields with
commas, quotes or newlines quoted), ``True``/``False`` booleans and
``yyyy-MM-dd HH:mm:ss`` timestamps; a null is an empty field and an empty
string is ``""``.  Reading applies the declared schemas, never inferred ones:
every field is read as text, listed null tokens become null, and each value
is cast with ``try_cast`` so one bad value cannot fail a load.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkline.schemas import RAW_SCHEMAS

log = logging.getLogger(__name__)

#: Text read as null besides the empty field.
DEFAULT_NULL_TOKENS = ("", "NA", "N/A", "null")

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# The CSV parser hands back ``nullValue`` for an unquoted empty field and
# ``emptyValue`` for a quoted one; a marker that never occurs in text keeps
# the two apart, so ``""`` reads as an empty string and an empty field as null.
_NULL_MARKER = "\u0001"

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def csv_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.csv"


def to_csv_text(df: DataFrame) -> DataFrame:
    """Booleans as ``True``/``False``; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False")).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header; fails if ``path`` exists."""
    to_csv_text(df).write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_tokens=DEFAULT_NULL_TOKENS,
) -> DataFrame:
    """Read a CSV file or folder with the declared ``schema``."""
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = spark.read.options(**_READ_OPTIONS).schema(text).csv(path)
    tokens = [t for t in null_tokens if t != ""]
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if tokens:
            c = F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.try_cast(f.dataType).alias(f.name) if not isinstance(f.dataType, T.StringType) else c.alias(f.name))
    return raw.select(*cols)


@dataclass
class LoadResult:
    table_name: str
    row_count: int
    loaded: bool


def ingest_raw_csv(
    spark: SparkSession, root: str, null_tokens=DEFAULT_NULL_TOKENS, schemas=RAW_SCHEMAS
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read the raw tables from ``<root>/<table>.csv``.

    Returns the readable tables by name and a small report (table_name,
    row_count, loaded); a missing or unreadable file is reported with
    ``loaded`` false and does not stop the others.
    """
    frames: dict[str, DataFrame] = {}
    results: list[LoadResult] = []
    for name, schema in schemas.items():
        try:
            df = read_csv(spark, csv_path(root, name), schema, null_tokens)
            n = df.count()
        except Exception as err:  # a bad file must not stop the others
            log.warning("table %s could not be read: %s", name, str(err).splitlines()[0] if str(err) else err)
            results.append(LoadResult(name, 0, False))
            continue
        frames[name] = df
        results.append(LoadResult(name, n, True))
    report = spark.createDataFrame(
        [(r.table_name, r.row_count, r.loaded) for r in results],
        "table_name string, row_count bigint, loaded boolean",
    )
    return frames, report


def export_raw_csv(tables, root: str, names=tuple(RAW_SCHEMAS)) -> DataFrame:
    """Write each table to ``<root>/<table>.csv`` and report the rows
    written (table_name, row_count), counted from the written files."""
    spark = None
    counts = []
    for name in names:
        df = tables[name]
        spark = df.sparkSession
        write_csv(df, csv_path(root, name))
        written = spark.read.options(**_READ_OPTIONS).schema(
            T.StructType([T.StructField(f.name, T.StringType(), True) for f in df.schema.fields])
        ).csv(csv_path(root, name))
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
