"""Shared DuckDB SQL expressions, implemented with different algorithms from the Spark code."""


def rounded(expression: str, places: int) -> str:
    """Return SQL that rounds to ``places`` decimals by half-even rounding of the scaled double."""
    return f"round_even(({expression})::DOUBLE * {10**places}, 0) / {10**places}"


def whole(expression: str) -> str:
    """Return SQL for half-even rounding to a bigint."""
    return f"round_even(({expression})::DOUBLE, 0)::BIGINT"


def normal_cdf(z: str) -> str:
    """Return SQL for the standard normal CDF, using its Taylor series (Marsaglia 2004)."""
    series = (
        "list_reduce(range(150, 0, -1)::DOUBLE[],"
        f" lambda total, k: 1 + total * {z} * {z} / (2 * k + 1), 1::DOUBLE)"
    )
    return f"""CASE WHEN {z} > 8 THEN 1 WHEN {z} < -8 THEN 0
                    ELSE 0.5 + {z} * exp(-{z} * {z} / 2) / sqrt(2 * pi()) * {series} END"""


def t_upper_tail(t: str, dof: str) -> str:
    """Return SQL for the upper-tail probability of Student's t-distribution.

    Integrates over the angle atan(t / sqrt(dof)) using Simpson's rule.
    """
    step = f"atan({t} / sqrt({dof})) / 2000"
    weight = "CASE WHEN i IN (0, 2000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"
    term = f"{weight} * cos(i * {step}) ^ ({dof} - 1)"
    weighted_sum = f"list_sum(list_transform(range(2001), lambda i: {term}))"
    normalization = f"exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2)) / sqrt(pi())"
    return f"(0.5 - {normalization} * {weighted_sum} * {step} / 3)"
