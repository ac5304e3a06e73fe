"""Least squares and logistic regression from cross products that Spark aggregates.

One scan yields the full normal equations, so least squares needs a single pass and logistic
regression a few Newton steps. Unlike MLlib's iterative solvers, both reach the optimum to machine
precision, and least squares stays exact when terms are collinear.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stockwright import limits
from stockwright.functions.numbers import double, double_array
from stockwright.models.design import Design
from stockwright.sources.storage import materialize, read_json, write_json

# Convergence is quadratic, so the remaining error is roughly the square of this step size.
_NEWTON_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LinearModel:
    """Coefficients, intercept first, with numeric features standardized; None if not fitted."""

    design: Design
    coefficients: list[float] | None
    logistic: bool = False

    def predict(
        self, df: DataFrame, output_col: str, unseen_as_first: bool = False
    ) -> DataFrame:
        """Add the prediction and its eligibility flags, ``complete`` and ``known_levels``."""
        prediction_expr = "double(NULL)"
        if self.coefficients is not None:
            prediction_expr = _linear_predictor(self.design, self.coefficients)
        if self.logistic:
            prediction_expr = f"1 / (1 + exp(-{prediction_expr}))"
        condition = "complete" if unseen_as_first else "complete AND known_levels"
        encoded_df = self.design.encode(df)
        return encoded_df.selectExpr(
            "*", f"IF({condition}, {prediction_expr}, NULL) AS {output_col}"
        ).drop(*self.design.codes)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, with its levels and scaling, as one JSON file."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by ``save``."""
        payload = read_json(spark, path)
        if payload is None:
            raise FileNotFoundError(path)
        return cls(**{**payload, "design": Design(**payload["design"])})


@dataclass(frozen=True)
class LeastSquaresFit:
    """A fitted model and its inference statistics, in the units of the unscaled terms."""

    model: LinearModel
    estimates: list[float]
    std_errors: list[float | None]
    condition_number: float | None

    @property
    def terms(self) -> list[str]:
        """The names of the estimates, starting with the intercept."""
        return ["const", *self.model.design.terms]

    @property
    def residual_dof(self) -> int:
        """Residual degrees of freedom: the row count minus the term count."""
        return self.model.design.rows - len(self.terms)


def _linear_predictor(design: Design, coefficients: Sequence[float]) -> str:
    coef_iter = iter(coefficients)
    term_exprs = [double(next(coef_iter))]
    term_exprs += [f"{double(next(coef_iter))} * {z}" for z in design.standardized()]
    for code_col, levels in zip(design.codes, design.levels.values(), strict=True):
        # Codes 0 (unseen level) and 1 (reference level) have no coefficient.
        effects = [0, 0, *(next(coef_iter) for _ in levels[1:])]
        term_exprs.append(f"{double_array(effects)}[int({code_col})]")
    return f"({' + '.join(term_exprs)})"


def _cross_products(
    df: DataFrame, design: Design
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute X'WX, X'r and total loss from encoded rows with ``_weight``, ``_r`` and ``_loss``.

    Indicators are constant within a combination of levels. Grouping by it makes the work per row
    independent of the number of levels.
    """
    dense_exprs = ["1D", *design.standardized()]
    num_dense = len(dense_exprs)
    upper = np.triu_indices(num_dense)
    agg_exprs = [f"sum(_weight * _x{i} * _x{j})" for i, j in zip(*upper, strict=True)]
    agg_exprs += [f"sum(_r * _x{i})" for i in range(num_dense)] + ["sum(_loss)"]
    group_totals = limits.LEVEL_COMBINATION_LIMIT.collect(
        df.selectExpr("*", *(f"{term} AS _x{i}" for i, term in enumerate(dense_exprs)))
        .groupBy(*design.codes)
        .agg(expr(f"array({', '.join(agg_exprs)})"))
    )

    num_coefs = len(design.terms) + 1
    offsets = np.cumsum(
        [num_dense, *(len(levels) - 1 for levels in design.levels.values())]
    )
    gram = np.zeros((num_coefs, num_coefs))
    moment = np.zeros(num_coefs)
    loss = 0.0
    for *codes, values in sorted(group_totals):
        block = np.zeros((num_dense, num_dense))
        block[upper] = block.T[upper] = values[: -num_dense - 1]
        active = [
            offset + code - 2 for offset, code in zip(offsets[:-1], codes) if code > 1
        ]
        # Within a group, an active indicator equals the intercept column.
        target = [*range(num_dense), *active]
        source = [*range(num_dense), *[0] * len(active)]
        gram[np.ix_(target, target)] += block[np.ix_(source, source)]
        moment[target] += np.array(values[-num_dense - 1 : -1])[source]
        loss += values[-1]
    return gram, moment, loss


def fit_least_squares(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    label_col: str,
) -> LeastSquaresFit:
    """Fit ordinary least squares with an intercept. Input rows must be complete."""
    df = materialize(df)
    design = Design.fit(df, numeric_cols, categorical_cols)
    if design.rows == 0:
        return LeastSquaresFit(LinearModel(design, None), [], [], None)
    weighted_df = design.encode(df).selectExpr(
        "*",
        "1D AS _weight",
        f"double({label_col}) AS _r",
        f"pow({label_col}, 2) AS _loss",
    )
    gram, moment, sum_squares = _cross_products(weighted_df, design)

    # Scale columns to unit norm so that a rare level is not mistaken for a collinear one.
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    norm_products = np.outer(norms, norms)
    gram_inv = (
        np.linalg.pinv(gram / norm_products, rcond=1e-13, hermitian=True)
        / norm_products
    )
    coefs = gram_inv @ moment

    # The unscaled design is the standardized design times this matrix.
    unscale = np.eye(len(coefs))
    numeric_indices = np.arange(1, len(numeric_cols) + 1)
    unscale[0, numeric_indices], unscale[numeric_indices, numeric_indices] = (
        design.means,
        design.scales,
    )
    rescale = np.linalg.inv(unscale)

    dof = design.rows - len(coefs)
    std_errors = [None] * len(coefs)
    if dof > 0:
        variance = max(sum_squares - coefs @ moment, 0) / dof
        std_errors = np.sqrt(
            variance * (rescale @ gram_inv @ rescale.T).diagonal().clip(0)
        ).tolist()

    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    gram_root = (eigenvectors * np.sqrt(eigenvalues.clip(0))).T
    sigma_max, *_, sigma_min = np.linalg.svd(gram_root @ unscale, compute_uv=False)
    return LeastSquaresFit(
        LinearModel(design, coefs.tolist()),
        (rescale @ coefs).tolist(),
        std_errors,
        float(sigma_max / sigma_min) if sigma_min > 0 else None,
    )


def fit_logistic(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    label_col: str,
    c: float = 1.0,
    max_iter: int = 100,
) -> LinearModel:
    """Fit logistic regression, minimizing total log-loss plus an L2 penalty of weight ``1 / (2c)``.

    The intercept is not penalized. The model has no coefficients unless the complete rows contain
    both labels, 0 and 1.
    """
    df = materialize(df)
    design = Design.fit(df, numeric_cols, categorical_cols)
    positive_rate = df.selectExpr(f"avg({label_col})").first()[0]
    if positive_rate in (None, 0, 1):
        return LinearModel(design, None, logistic=True)

    encoded_df = design.encode(df)
    penalty = np.array([0, *[1 / c] * len(design.terms)])
    coefs, best_loss = np.zeros(len(penalty)), np.inf
    step = np.array(
        [np.log(positive_rate / (1 - positive_rate)), *[0] * len(design.terms)]
    )
    for _ in range(max_iter):
        trial_coefs = coefs + step
        weighted_df = encoded_df.selectExpr(
            "*",
            f"{_linear_predictor(design, trial_coefs)} AS _eta",
            "1 / (1 + exp(-_eta)) AS _p",
            "_p * (1 - _p) AS _weight",
            f"{label_col} - _p AS _r",
            f"greatest(_eta, 0D) + log1p(exp(-abs(_eta))) - {label_col} * _eta AS _loss",
        )
        hessian, neg_gradient, loss = _cross_products(weighted_df, design)
        loss += penalty @ trial_coefs**2 / 2
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        coefs, best_loss = trial_coefs, loss
        step = np.linalg.solve(
            hessian + np.diag(penalty), neg_gradient - penalty * trial_coefs
        )
        if np.abs(step).max() < _NEWTON_TOLERANCE:
            return LinearModel(design, (coefs + step).tolist(), logistic=True)
    raise ArithmeticError(f"The logistic model did not converge in {max_iter} steps")
