"""Naive single-machine reference implementations of the models, used to verify results."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd


def read_complete_rows(
    path: str, numeric_columns: Sequence[str], categorical_columns: Sequence[str] = ()
) -> pd.DataFrame:
    """Read the distinct rows with no null or non-finite values in the given columns."""
    df = (
        pd.read_parquet(path)
        .drop_duplicates()
        .dropna(subset=[*numeric_columns, *categorical_columns])
    )
    return df[np.isfinite(df[list(numeric_columns)]).all(axis=1)]


def z_scores(df: pd.DataFrame) -> pd.DataFrame:
    return (df - df.mean()) / df.std(ddof=0).where(df.nunique() > 1, 1)


def build_design_matrix(
    numeric_df: pd.DataFrame, categorical_df: pd.DataFrame
) -> pd.DataFrame:
    """Combine an intercept, numeric features and one-hot categories (first level dropped)."""
    columns = {"const": 1, **numeric_df}
    for name, values in categorical_df.items():
        columns |= {
            f"{name}_{level}": values == level for level in sorted(set(values))[1:]
        }
    return pd.DataFrame(columns).astype(float)


def fit_logistic_regression(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton steps with a fixed Hessian bound."""
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    inv_hessian_bound = np.linalg.inv(x.T @ x / 4 + penalty)
    beta = np.zeros(x.shape[1])
    for _ in range(3000):
        beta += inv_hessian_bound @ (
            x.T @ (y - 1 / (1 + np.exp(-x @ beta))) - penalty @ beta
        )
    return beta


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(points))
    for i, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        same_cluster = labels == labels[i]
        if same_cluster.sum() > 1:
            a = distances[same_cluster].sum() / (same_cluster.sum() - 1)
            b = min(
                distances[labels == label].mean()
                for label in set(labels[~same_cluster])
            )
            scores[i] = (b - a) / max(a, b) if max(a, b) else 0
    return scores


def find_min_inertia(points: np.ndarray, k: int, n_init: int = 30) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(50):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        inertias.append(squared_distances.min(axis=1).sum())
    return min(inertias)
