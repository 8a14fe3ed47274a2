"""Scans of the warehouse tables, always with the declared schema (never inferred)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.schemas import DEFAULTS, SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Where a table lives inside a data folder: ``<dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so filters and column pruning reach the scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables with their declared schemas, by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def conform(df: DataFrame, table: str, apply_defaults: bool = True) -> DataFrame:
    """Cast a DataFrame to a table's declared schema, as an INSERT would.

    Columns are matched by name. Columns the input lacks get their declared default (or NULL);
    columns it has keep their values, explicit NULLs included.
    """
    present = set(df.columns)
    defaults = DEFAULTS.get(table, {}) if apply_defaults else {}
    cols: list[Column] = []
    for field in SCHEMAS[table].fields:
        if field.name in present:
            value = F.col(field.name)
        elif field.name in defaults:
            value = F.lit(defaults[field.name])
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def stream_source_path(path: str) -> str:
    """A path a file stream source accepts.

    A landing folder is used as it is. A single file is turned into a one-file glob, because the
    file stream source only lists folders and glob patterns.
    """
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return f"{head}/{tail[:-1]}[{tail[-1]}]"
    return path
