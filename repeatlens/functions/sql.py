"""Assembling reference SQL texts from named common table expressions."""

from __future__ import annotations


def compose(body: str, *ctes: tuple[str, str]) -> str:
    """``WITH name AS (sql), ... body`` — later CTEs may read earlier ones."""
    if not ctes:
        return body
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes)
    return f"WITH {parts}\n{body}"


# Exact half-away rounding of n/d to s decimals with integer arithmetic,
# matching functions.numeric on the Spark side.
def sql_round_div(n: str, d: str, s: int) -> str:
    f = 10**s
    return (
        f"CASE WHEN ({d}) IS NULL OR ({d}) = 0 THEN NULL ELSE "
        f"(sign(({n})::HUGEINT) * sign(({d})::HUGEINT) * ((abs(({n})::HUGEINT) * {2 * f} + abs(({d})::HUGEINT)) // (2 * abs(({d})::HUGEINT))))::DECIMAL(38,0)"
        f" / {f}::DECIMAL(38,0) END"
    )


def sql_round(n: str, d: str, s: int) -> str:
    return f"({sql_round_div(n, d, s)})::DECIMAL(38,{s})"


def sql_pct(n: str, d: str, s: int = 2) -> str:
    return sql_round(f"({n})::HUGEINT * 100", d, s)


def sql_cents(x: str) -> str:
    return f"(({x}) * 100)::HUGEINT"


def sql_money_avg(total: str, count: str, s: int = 2) -> str:
    return sql_round(sql_cents(total), f"({count})::HUGEINT * 100", s)


