"""SQL text fragments shared by the reference queries that the tests run in DuckDB.

The reference queries state each job's result in plain SQL over tables registered under their
own names, with as_of written as a literal.
"""

from __future__ import annotations


def sql_div_half_away(num: str, den: str) -> str:
    """Integer num / den rounded half away from zero (den > 0), in DuckDB SQL."""
    return (f"(CASE WHEN ({num}) < 0 THEN -((-2 * ({num}) + ({den})) // (2 * ({den}))) "
            f"ELSE (2 * ({num}) + ({den})) // (2 * ({den})) END)")


def sql_round_ratio(num: str, den: str, places: int, precision: int, num_scale: int = 0) -> str:
    """num / den as decimal(precision, places), half away from zero; num counts 10^-num_scale units."""
    shift = places - num_scale
    n, d = (f"({num}) * {10 ** shift}", den) if shift >= 0 else (num, f"({den}) * {10 ** -shift}")
    q = sql_div_half_away(f"CAST({n} AS HUGEINT)", f"CAST({d} AS HUGEINT)")
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"CAST(CAST({q} AS DECIMAL(38,0)) / {10 ** places} AS DECIMAL({precision},{places})) END)")


def sql_pct(part: str, whole: str) -> str:
    """100 * part / whole as decimal(5,2), half away from zero, in DuckDB SQL."""
    return sql_round_ratio(f"100 * ({part})", whole, 2, 5)


def sql_whole_months(start: str, end: str) -> str:
    """Whole months from start to end, in DuckDB SQL."""
    return (f"((year({end}) - year({start})) * 12 + month({end}) - month({start}) "
            f"- CASE WHEN day({end}) < day({start}) THEN 1 ELSE 0 END)")


def sql_list(values: list[str]) -> str:
    """A SQL IN-list of string literals."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)
