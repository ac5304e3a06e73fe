"""Normal, t and F distribution functions, which Spark SQL lacks.

The normal functions run once per SKU, so they are plain SQL arithmetic. The t and F tails run once
per vendor or model term and call the Commons Math library that ships with Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.numbers import double, finite

# Normal quantile: numerator and denominator coefficients, lowest power first, for the centre, the
# tail and the far tail. Wichura, "Algorithm AS 241", Applied Statistics 37 (1988).
_QUANTILE_CENTRAL_COEFFS = (
    (
        3.3871328727963666080,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.18700749205790830,
        5394.1960214247511077,
        21213.794301586595867,
        39307.895800092710610,
        28729.085735721942674,
        5226.4952788528545610,
    ),
)
_QUANTILE_TAIL_COEFFS = (
    (
        1.42343711074968357734,
        4.63033784615654529590,
        5.76949722146069140550,
        3.64784832476320460504,
        1.27045825245236838258,
        2.41780725177450611770e-1,
        2.27238449892691845833e-2,
        7.74545014278341407640e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.67638483018380384940,
        6.89767334985100004550e-1,
        1.48103976427480074590e-1,
        1.51986665636164571966e-2,
        5.47593808499534494600e-4,
        1.05075007164441684324e-9,
    ),
)
_QUANTILE_FAR_TAIL_COEFFS = (
    (
        6.65790464350110377720,
        5.46378491116411436990,
        1.78482653991729133580,
        2.96560571828504891230e-1,
        2.65321895265761230930e-2,
        1.24266094738807843860e-3,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        5.99832206555887937690e-1,
        1.36929880922735805310e-1,
        1.48753612908506148525e-2,
        7.86869131145613259100e-4,
        1.84631831751005468180e-5,
        1.42151175831644588870e-7,
        2.04426310338993978564e-15,
    ),
)

# Normal upper tail divided by exp(-x^2 / 2), in the same layout.
# Hart, "Computer Approximations" (1968), table 5666.
_UPPER_TAIL_COEFFS = (
    (
        220.206867912376,
        221.213596169931,
        112.079291497871,
        33.912866078383,
        6.37396220353165,
        0.700383064443688,
        3.52624965998911e-2,
    ),
    (
        440.413735824752,
        793.826512519948,
        637.333633378831,
        296.564248779674,
        86.7807322029461,
        16.064177579207,
        1.75566716318264,
        8.83883476483184e-2,
    ),
)
_TAIL_UNDERFLOW_Z = 39
# Above this, Student's t matches the normal to eight digits and the beta function loses precision.
_MAX_DOF = 10**8


def _polynomial(coefficients: Sequence[float], x: str) -> str:
    constant, *rest = coefficients
    return (
        f"({double(constant)} + {x} * {_polynomial(rest, x)})"
        if rest
        else double(constant)
    )


def _rational(coefficients: Sequence[Sequence[float]], x: str) -> str:
    return " / ".join(_polynomial(poly_coeffs, x) for poly_coeffs in coefficients)


def with_normal_quantile(df: DataFrame, prob_col: str, output_col: str) -> DataFrame:
    """Add the standard normal quantile of ``prob_col``; null outside the open interval (0, 1)."""
    staged = df.selectExpr(
        "*",
        f"IF({prob_col} > 0 AND {prob_col} < 1, {prob_col} - 0.5D, NULL) AS _offset",
        f"sqrt(-ln(least({prob_col}, 1D - {prob_col}))) AS _depth",
    )
    central = _rational(_QUANTILE_CENTRAL_COEFFS, "(0.180625D - _offset * _offset)")
    tail = _rational(_QUANTILE_TAIL_COEFFS, "(_depth - 1.6D)")
    far_tail = _rational(_QUANTILE_FAR_TAIL_COEFFS, "(_depth - 5D)")
    return staged.selectExpr(
        "* EXCEPT (_offset, _depth)",
        f"""CASE WHEN abs(_offset) <= 0.425D THEN _offset * {central}
                 WHEN _depth <= 5 THEN sign(_offset) * {tail}
                 ELSE sign(_offset) * {far_tail} END AS {output_col}""",
    )


def _normal_upper_tail(z: str) -> str:
    """Return SQL for the probability that a standard normal variable exceeds ``abs(z)``."""
    tail = f"exp(-{z} * {z} / 2) * {_rational(_UPPER_TAIL_COEFFS, f'abs({z})')}"
    return f"IF(abs({z}) > {_TAIL_UNDERFLOW_Z}, 0D, {tail})"


def with_normal_cdf(df: DataFrame, z: str, output_col: str) -> DataFrame:
    """Add the standard normal CDF of column ``z``."""
    return df.selectExpr(
        "*",
        f"IF({z} < 0, {_normal_upper_tail(z)}, 1D - {_normal_upper_tail(z)}) AS {output_col}",
    )


def with_normal_pvalue(df: DataFrame, z: str, output_col: str) -> DataFrame:
    """Add the two-sided standard normal p-value of column ``z``."""
    return df.selectExpr("*", f"2 * {_normal_upper_tail(z)} AS {output_col}")


def _regularized_beta(x: str, a: str, b: str) -> str:
    reflect_call = (
        "reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta', "
        f"double({x}), double({a}), double({b}))"
    )
    return (
        f"CASE WHEN {finite(x)} AND {a} > 0 AND {b} > 0 THEN double({reflect_call}) END"
    )


def with_t_pvalue(
    df: DataFrame, t: str, dof: str, output_col: str, two_sided: bool = True
) -> DataFrame:
    """Add the two-sided or upper-tail Student's t p-value; null if the statistic is undefined."""
    dof = f"IF({dof} > {_MAX_DOF}, {_MAX_DOF}, {dof})"
    two_sided_p = _regularized_beta(
        f"try_divide({dof}, {dof} + {t} * {t})", f"{dof} / 2", "0.5D"
    )
    pvalue = "_tails" if two_sided else f"IF({t} > 0, _tails / 2, 1 - _tails / 2)"
    staged = df.selectExpr("*", f"{two_sided_p} AS _tails")
    return staged.selectExpr("* EXCEPT (_tails)", f"{pvalue} AS {output_col}")


def with_f_pvalue(
    df: DataFrame, f: str, dof_model: str, dof_resid: str, output_col: str
) -> DataFrame:
    """Add the upper-tail p-value of an F statistic; null if the statistic is undefined."""
    x = f"try_divide({dof_resid}, {dof_resid} + {dof_model} * {f})"
    pvalue = _regularized_beta(x, f"{dof_resid} / 2", f"{dof_model} / 2")
    return df.selectExpr("*", f"{pvalue} AS {output_col}")


def t_quantile(spark: SparkSession, probability: float, dof: int) -> float:
    """Compute a single Student's t quantile on the driver."""
    t_distribution = spark._jvm.org.apache.commons.math3.distribution.TDistribution
    return t_distribution(
        float(min(dof, _MAX_DOF)), 1e-13
    ).inverseCumulativeProbability(probability)
