"""Numeric parsing and order-independent sums for report cells.

Floating-point addition is inexact (0.1 + 0.2 != 0.3), and its last digits vary between runs. This
breaks ties in rankings, shifts threshold crossings and leaves residuals where credits offset
charges. Cells are therefore parsed as *exact numbers*: structs of a ``decimal`` with scale 10
(the precision of a bill) and a remainder, ``rest``. Exact numbers are carried through every level
of aggregation and rounded to a double only once.

The remainder is zero for monetary amounts. It stores, as a double, whatever the decimal type
cannot represent (further decimal places and magnitudes of 1e18 or more), so that no finite value
underflows or overflows.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_CELL_DECIMAL_TYPE = "decimal(28,10)"
# Four digits below Spark's maximum precision, so adding and multiplying sums never loses scale.
_SUM_DECIMAL_TYPE = "decimal(34,10)"
EXACT_NUMBER_TYPE = f"struct<decimal: {_SUM_DECIMAL_TYPE}, rest: double>"

# For strings limited to these characters, casting to double accepts exactly the valid decimals.
_DECIMAL_CHARS_PATTERN = r"\A *[0-9.eE+-]+ *\z"


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN fails because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def number(raw_value: Column) -> Column:
    """Parse a finite decimal string as a double, returning null for any other input.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats.
    """
    value = raw_value.try_cast("double")
    return F.when(raw_value.rlike(_DECIMAL_CHARS_PATTERN) & is_finite(value), value)


def is_number_sql(expr: str) -> str:
    """Build a SQL predicate that applies the validation in :func:`number` to a string expression."""
    finite_check = f"abs(try_cast({expr} AS double)) < double('inf')"
    return f"{expr} RLIKE r'{_DECIMAL_CHARS_PATTERN}' AND {finite_check}"


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, otherwise null."""
    return F.when(value > 0, value)


def to_exact(value: Column | str, raw_value: Column | str | None = None) -> Column:
    """Convert a double to an exact number, using the ``raw_value`` string it was parsed from.

    Without ``raw_value``, use the shortest decimal that round-trips to the double, which matches
    the original for up to 15 digits. Both fields are null if the value is null.
    """
    value, source = _to_column(value), _to_column(
        value if raw_value is None else raw_value
    )
    parsed = F.when(F.abs(value) >= 1e-11, source.try_cast(_CELL_DECIMAL_TYPE))
    decimal = F.coalesce(
        parsed, F.when(value.isNotNull(), F.lit(0).cast(_CELL_DECIMAL_TYPE))
    )
    return exact_from_parts(decimal, value - decimal.cast("double"))


def exact_from_parts(decimal: Column, remainder: Column) -> Column:
    """Build an exact number from its decimal part and remainder."""
    return F.struct(
        decimal.cast(_SUM_DECIMAL_TYPE).alias("decimal"), remainder.alias("rest")
    )


def exact_to_double(amount: Column | str) -> Column:
    """Convert an exact number to the nearest double."""
    return _to_column(amount)["decimal"].cast("double") + _to_column(amount)["rest"]


def exact_sum(
    amount: Column | str, over: WindowSpec | None = None, where: Column | None = None
) -> Column:
    """Sum exact numbers over a group or window frame, returning an exact number.

    Both fields are null if there are no values, but zero if ``where`` excludes every row.
    """

    def sum_part(part: Column) -> Column:
        total = F.sum(part if where is None else F.when(where, part).otherwise(0))
        return total if over is None else total.over(over)

    return exact_from_parts(
        sum_part(_to_column(amount)["decimal"]), sum_part(_to_column(amount)["rest"])
    )


def exact_sum_as_double(
    amount: Column | str, over: WindowSpec | None = None, where: Column | None = None
) -> Column:
    """Return :func:`exact_sum` as a double, for use in the final aggregation."""
    return exact_to_double(exact_sum(amount, over, where))


def linear_combination(*terms: tuple[int, Column]) -> Column:
    """Return the row-wise sum of ``factor * amount`` for exact numbers. Factors must be small."""
    decimal, remainder = F.lit(0), F.lit(0.0)
    for factor, amount in terms:
        decimal = (decimal + (amount["decimal"] * factor).cast(_SUM_DECIMAL_TYPE)).cast(
            _SUM_DECIMAL_TYPE
        )
        remainder += amount["rest"] * factor
    return exact_from_parts(decimal, remainder)


def sum_doubles(value: Column | str) -> Column:
    """Sum doubles via :func:`to_exact`, returning null if there are no values."""
    return exact_sum_as_double(to_exact(value))


def sum_doubles_where(condition: Column, value: Column) -> Column:
    """Apply :func:`sum_doubles` to rows matching the condition, returning zero if none match."""
    return F.coalesce(sum_doubles(F.when(condition, value)), F.lit(0.0))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
