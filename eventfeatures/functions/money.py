"""Exact money arithmetic on Spark decimals.

Payment amounts arrive as doubles.  Sums of doubles drift, and the feature
job rounds half away from zero to cents, where a drift of one ulp flips a
half-cent.  Amounts are therefore converted once to a fixed-point decimal,
summed exactly, and turned back into doubles only for output.

What the decimal cannot hold (amounts of 10**14 or more, infinities and NaN) is kept beside it
as a double, the *excess*, which is null for ordinary amounts.  Both are summed on their own
and added only for output: ordinary sums stay exact, a large amount makes its sum approximate,
and a NaN makes it NaN.

The fan-out spend feature multiplies a sum by an integer fan-out factor, a
product of row counts that grows with the cube of a key's rows.  Spark lowers
the scale of a decimal product when the operand precisions are large, which
would round twice.  ``round_product_expr`` avoids that by multiplying whole
cents and the sub-cent rest as integers.  What 38 digits cannot hold is null
there; ``product_expr`` then falls back to the product of doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

#: Fixed-point type of a single amount; eighteen decimals keep every digit of a
#: double from a cent upwards.
AMOUNT = DecimalType(32, 18)
#: Type of a sum of amounts.
AMOUNT_SUM = DecimalType(38, 18)


def amount_exprs(total: str) -> tuple[str, str]:
    """Spark SQL for an amount as an exact decimal (a double by its shortest decimal text), and for
    its excess: the amount as a double where the decimal does not hold it, else null."""
    exact = f"try_cast({total} AS DECIMAL(32, 18))"
    return exact, f"CASE WHEN {exact} IS NULL THEN CAST({total} AS DOUBLE) END"


def sum_amounts(total: str = "total", excess: str = "excess") -> list[Column]:
    """Aggregates ``amount`` and ``excess`` over exact amounts and their excess; null without any."""
    return [F.sum(total).cast(AMOUNT_SUM).alias("amount"), F.sum(excess).alias("excess")]


def amount_expr(amount: str = "amount", excess: str = "excess") -> str:
    """Spark SQL for a sum of amounts as one double, 0 when there are none."""
    return f"CAST(coalesce({amount}, 0) AS DOUBLE) + coalesce({excess}, 0D)"


def factor_expr(*counts: str) -> str:
    """Spark SQL for the product of non-negative integral SQL expressions as a decimal; null
    beyond 38 digits."""
    out = None
    for c in counts:
        d = f"CAST(({c}) AS DECIMAL(38, 0))"
        out = d if out is None else f"try_multiply({out}, {d})"
    return out


def round_product_expr(amount: str, multiplier: str) -> str:
    """Spark SQL for ``round(amount * multiplier, 2)`` half away from zero, without double
    rounding: a decimal with two places, or null where 38 digits do not hold the product."""
    s = f"CAST(({amount}) AS DECIMAL(38, 18))"
    cents = f"CASE WHEN {s} >= 0 THEN floor({s}, 2) ELSE ceil({s}, 2) END"
    rest = f"CAST({s} - {cents} AS DECIMAL(18, 18)) * CAST(1000000000000000000 AS DECIMAL(19, 0))"
    m = f"CAST(({multiplier}) AS DECIMAL(38, 0))"
    parts = f"round(try_multiply(CAST({rest} AS DECIMAL(18, 0)), {m}), -16)"
    return (f"try_add(CAST(try_multiply({cents}, {m}) AS DECIMAL(38, 2)), "
            f"CAST({parts} / CAST(1000000000000000000 AS DECIMAL(19, 0)) AS DECIMAL(38, 2)))")


def product_expr(amount: str, *counts: str) -> str:
    """Spark SQL for ``amount`` times all ``counts`` in cents, as a double of any size."""
    exact = round_product_expr(amount, factor_expr(*counts))
    rough = " * ".join(f"CAST(({x}) AS DOUBLE)" for x in (amount, *counts))
    return f"coalesce(CAST({exact} AS DOUBLE), {rough})"


def round_product(amount: str, multiplier: str) -> Column:
    """:func:`round_product_expr` as a column."""
    return F.expr(round_product_expr(amount, multiplier))


def total(amounts: str) -> Column:
    """Sum of a double column: exact in cents where 38 digits hold all of it; 0 for no rows."""
    cents = f"try_cast({amounts} AS DECIMAL(38, 2))"
    return F.expr(f"coalesce(CASE WHEN count({amounts}) = count({cents}) THEN "
                  f"CAST(try_sum({cents}) AS DOUBLE) END, sum({amounts}), CAST(0 AS DOUBLE))")
