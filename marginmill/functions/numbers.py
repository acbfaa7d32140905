"""Exact decimal arithmetic for monetary amounts.

Amounts stay decimal so that sums do not depend on how rows are partitioned. Spark silently reduces the scale when a
result needs more than 38 digits of precision, so these helpers cast their operands to prevent that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginmill.schemas import MARGIN_TYPE, PRICE_TYPE

# ASCII digits with optional sign, decimal point and exponent. Exponents of five or more digits are range-checked
# before casting, because expanding them could stall a task for minutes.
_MANTISSA_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_NUMBER_PATTERN = rf"(?U)^\s*({_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})?)\s*\z"
_LARGE_EXPONENT_PATTERN = rf"(?U)^\s*({_MANTISSA_PATTERN}[eE]([+-]?[0-9]{{5,}}))\s*\z"
# Exceeds the maximum precision and scale of any Spark decimal type.
_DECIMAL_EXPONENT_LIMIT = 40

# One digit less precision than MARGIN_TYPE, which leaves room for the carry of a sum or difference.
_MARGIN_OPERAND_TYPE = "decimal(37,9)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse_decimal(column: str, data_type: str) -> Column:
    """Parse a string column as a decimal. Return null for dashes, separators, error codes, ``NaN`` and overflow."""
    number, exponent = (
        f"regexp_extract({column}, r'{_LARGE_EXPONENT_PATTERN}', {group})"
        for group in (1, 2)
    )
    large_exponent_sql = f"""CASE
        WHEN {column} IS NULL OR {column} NOT RLIKE r'{_LARGE_EXPONENT_PATTERN}' THEN null
        WHEN abs(try_cast({exponent} AS double)) <= length({column}) + {_DECIMAL_EXPONENT_LIMIT} THEN {number}
        WHEN {column} RLIKE '[eE]-|^[^1-9]*[eE]' THEN '0'
    END"""
    return F.expr(
        f"coalesce(get(regexp_extract_all({column}, r'{_NUMBER_PATTERN}'), 0), {large_exponent_sql})"
    ).try_cast(data_type)


def parse_integer(column: str, data_type: str) -> Column:
    """Parse a string column as an integer using the rules of :func:`parse_decimal`. Fractional values become null."""
    number = parse_decimal(column, "decimal(38,18)")
    return F.when(number % 1 == 0, number).try_cast(data_type)


def exact_sum(value: Column | str, data_type: str) -> Column:
    """Return the sum cast to ``data_type``, or 0 if all values are null."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(data_type)


def exact_sums(**data_types: str) -> list[Column]:
    """Return an :func:`exact_sum` aggregate for each column, aliased to the column's name."""
    return [
        F.expr(f"cast(coalesce(sum({name}), 0) AS {dtype}) AS {name}")
        for name, dtype in data_types.items()
    ]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null on division by zero and normalizing negative zero to 0.0."""
    return (
        F.try_divide(
            _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
        )
        + 0.0
    )


def compute_unit_price(amount: Column | str, qty: Column | str) -> Column:
    """Return ``amount / qty`` rounded half up once, or null on overflow or if either operand is not positive."""
    amount, qty = _to_column(amount), _to_column(qty)
    # Widening the dividend makes Spark round directly to six decimal places instead of to an intermediate scale.
    return F.when(
        (amount > 0) & (qty > 0),
        F.try_divide(amount.cast(MARGIN_TYPE), qty).try_cast(PRICE_TYPE),
    )


def price_times_sum(price: Column | str, summed_qty: Column | str) -> Column:
    """Multiply a price by a summed quantity, preserving all nine decimal places.

    The direct product needs 46 digits of precision and its scale would be reduced to six, so the integer and
    fractional parts of the quantity are multiplied separately.
    """
    price = _to_column(price)
    summed_qty = _to_column(summed_qty)
    integer_part = summed_qty.cast("decimal(23,0)")
    fractional_part = (summed_qty - integer_part).cast("decimal(3,3)")
    return (price * integer_part).cast(_MARGIN_OPERAND_TYPE) + price * fractional_part


def difference(left: Column | str, right: Column | str) -> Column:
    """Return ``left - right`` for margins and amounts, preserving all nine decimal places."""
    return _to_column(left).cast(_MARGIN_OPERAND_TYPE) - _to_column(right).cast(
        _MARGIN_OPERAND_TYPE
    )
