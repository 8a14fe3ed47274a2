"""Deterministic uniform draws from row keys, the same under any partitioning.

A draw is the first 13 hex digits of md5 over the seed, a field name and the row key, divided
by 2^52: a value in [0, 1) that any engine computing md5 reproduces exactly. Spark's ``rand``
depends on partitioning and so cannot be used where reruns must agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, field: str, *keys: Column) -> Column:
    """A uniform value in [0, 1) fixed by the seed, the field name and the row key."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), *[k.cast("string") for k in keys])
    return F.conv(F.substr(F.md5(text), F.lit(1), F.lit(13)), 16, 10).cast("long").cast("double") / float(1 << 52)


def sql_draw(field: str, *keys: str, seed: int = 42) -> str:
    """The same draw in DuckDB SQL, over key expressions."""
    parts = ", ".join([f"'{seed}'", f"'{field}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"(CAST('0x' || substr(md5(concat_ws(':', {parts})), 1, 13) AS BIGINT) / 4503599627370496.0)"
