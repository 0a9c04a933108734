"""Helpers for building Spark SQL expression strings.

The library writes its arithmetic in SQL because it reads like the underlying formula and sends a
whole expression to the JVM in one call. Wrap any of these strings in ``functions.expr`` to get a
``Column``.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = "double('Infinity')"


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def join_column_names(names: Iterable[str]) -> str:
    """Return the quoted column names as a comma-separated string."""
    return ", ".join(map(quoted, names))


def double(number: float | None) -> str:
    """Build a double literal. A bare ``0.95`` would be parsed as a decimal, which rounds differently."""
    return f"double('{float(number)!r}')" if number is not None else "double(NULL)"


def array_literal(values: Iterable[float], element_type: str = "double") -> str:
    """Build an array literal from constant-folded JSON, which parses faster than thousands of literals."""
    return f"from_json('[{', '.join(map(str, values))}]', 'array<{element_type}>')"


def search_sorted(sorted_array: str, value: str, length: int) -> str:
    """Binary search an ascending array of size ``length`` for the last index with an element <= ``value``.

    The expression evaluates to 0 if there is no such element.
    """
    steps = array_literal(
        (1 << bit for bit in reversed(range(length.bit_length()))), "int"
    )
    return f"aggregate({steps}, 0, (i, step) -> if(get({sorted_array}, i + step) <= {value}, i + step, i))"


def named(**exprs: str) -> list[Column]:
    """Return one aliased column per SQL expression, for use in ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in exprs.items()]


def named_without_pushdown(**exprs: str) -> Column:
    """Like :func:`named`, for expensive expressions that callers are likely to filter on.

    Catalyst inlines a projected expression into every filter it pushes below the projection.
    Predicate pushdown stops at a generator, so emitting the columns from a one-row generator avoids
    repeated evaluation.
    """
    fields = ", ".join(f"{expr} AS {quoted(name)}" for name, expr in exprs.items())
    return F.expr(f"inline(array(struct({fields})))")


def over(partition_by: Iterable[str] = (), order_by: str = "") -> str:
    """Build an ``OVER`` clause; ``order_by`` may end with a window frame."""
    keys = join_column_names(partition_by)
    partition_clause = f"PARTITION BY {keys}" if keys else ""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause})"
