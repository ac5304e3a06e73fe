"""SQL fragments for literals, rounding and validity checks."""

from __future__ import annotations

from collections.abc import Iterable


def double(value: float) -> str:
    """Format a SQL double literal. Spark would parse a bare ``0.6`` as a decimal."""
    return f"{float(value)!r}D"


def double_array(values: Iterable[float]) -> str:
    """Format a SQL array literal of doubles."""
    return f"CAST(array({', '.join(map(double, values))}) AS ARRAY<DOUBLE>)"


def widen_integer(expression: str) -> str:
    """Cast an integer to a wide decimal so sums and products don't overflow or lose precision."""
    return f"CAST({expression} AS DECIMAL(38, 0))"


def round_half_even(expression: str, decimals: int) -> str:
    """Round half-even on the scaled double, as NumPy does, and normalize negative zero.

    Spark's ``round`` and ``bround`` use the decimal representation, so they round 1.015 to 1.02
    even though the stored double is below the midpoint.
    """
    scale = double(10**decimals)
    return f"(rint(({expression}) * {scale}) / {scale} + 0D)"


def whole(expression: str) -> str:
    """Round half-even to a bigint; null if the value cannot be represented as one."""
    return f"try_cast(rint({expression}) AS BIGINT)"


def finite(column: str) -> str:
    """Build a predicate that a value is neither NaN nor infinite. Null input yields null."""
    return f"(abs(double({column})) < double('Infinity'))"


def is_complete_row(
    numeric_cols: Iterable[str], categorical_cols: Iterable[str] = ()
) -> str:
    """Build a null-safe predicate that all columns are non-null and all numeric ones are finite."""
    numeric_cols = list(numeric_cols)
    not_null_checks = [
        f"{column} IS NOT NULL" for column in (*numeric_cols, *categorical_cols)
    ]
    return f"({' AND '.join([*not_null_checks, *map(finite, numeric_cols)])})"


def flush_to_zero(probability: str) -> str:
    """Replace probabilities below 1e-300, where doubles start to lose precision, with zero."""
    return f"IF({probability} < 1e-300D, 0D, {probability})"


def hashed_uniform(*expressions: str) -> str:
    """Hash the expressions to a uniform value in (0, 1], deterministic across task retries."""
    return f"((shiftrightunsigned(xxhash64({', '.join(expressions)}), 11) + 1) / {double(2**53)})"
