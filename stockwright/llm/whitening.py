"""Embedding whitening based on an exact covariance matrix.

Vectors are quantized to fixed-point integers. Each task shifts every dimension to a minimum of 0,
packs each bit plane across rows into 64-bit words, and computes all cross-products as popcounts of
the planes' pairwise ANDs, weighted by powers of two. Aggregation in Spark and centring also use
integer arithmetic, so the covariance is rounded only once, just before the eigendecomposition. It
is independent of partitioning, and a large offset cannot cause catastrophic cancellation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    arrow_udf,
    col,
    desc,
    expr,
    size,
)

from stockwright.llm.frames import with_struct_fields
from stockwright.llm.text import RaggedArray, steps
from stockwright.sources.storage import read_json, write_json

# At this many dimensions, about two million cross-products are collected to the driver.
MAX_DIMENSIONS = 2048

_MAX_MAGNITUDE = 2**61
_ROWS_PER_SLICE = 4096
# Partial sums can overflow every SQL type, so they are split into high and low digits in this base.
_BASE = 2**96
_DECIMAL_PRECISION = 38


@dataclass(frozen=True)
class FixedPoint:
    """Quantizes ``c`` to ``floor(scale * c) + offset``, clipping the product to +/- 2 ** 61."""

    scale: float = 1024.0
    offset: int = 0

    def __post_init__(self):
        if not (0 < self.scale < float("inf") and abs(self.offset) <= _MAX_MAGNITUDE):
            raise ValueError(f"Settings out of range: {self}")

    def of(self, vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of finite vectors of length ``dimensions``, and those vectors quantized."""
        is_valid = pc.list_value_length(vectors).fill_null(0).to_numpy() == (
            dimensions or -1
        )
        flat_values = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
        rows = flat_values.reshape(is_valid.sum(), dimensions)
        is_valid[np.flatnonzero(is_valid)] = is_finite = np.isfinite(rows).all(axis=1)
        clip_limit = _MAX_MAGNITUDE / self.scale
        scaled = np.floor(rows[is_finite].clip(-clip_limit, clip_limit) * self.scale)
        return is_valid, scaled.astype(np.int64) + self.offset


@dataclass(frozen=True)
class WhiteningModel:
    """The top principal components of ``rows`` quantized vectors, by descending eigenvalue.

    ``sums`` holds the exact sum of each dimension. Each of the ``axes`` is a unit vector whose
    largest-magnitude entry is positive. Variances are population variances (divided by ``rows``).
    """

    fixed_point: FixedPoint
    rows: int
    sums: list[int]
    axes: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [value / self.total_variance for value in self.eigenvalues.tolist()]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file so the same transform can be applied to new data."""
        arrays = {"axes": self.axes.tolist(), "eigenvalues": self.eigenvalues.tolist()}
        write_json(
            spark, path, vars(self) | arrays | {"fixed_point": vars(self.fixed_point)}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a model written by ``save``."""
        payload = read_json(spark, path)
        if payload is None:
            raise FileNotFoundError(f"There is no model at {path}")
        arrays = {
            name: np.array(payload[name], float) for name in ("axes", "eigenvalues")
        }
        return cls(
            **payload | arrays | {"fixed_point": FixedPoint(**payload["fixed_point"])}
        )


def _bit_planes(values: np.ndarray) -> list[np.ndarray]:
    """Split non-negative rows into bit planes of shape (dimension, word), with 64 rows per word."""
    padded = np.zeros((values.shape[1], -(-len(values) // 64) * 64), np.int64)
    padded[:, : len(values)] = values.T
    bits = range(int(values.max()).bit_length())
    return [
        np.packbits(padded & (1 << bit) != 0, axis=1).view(np.uint64) for bit in bits
    ]


def _count_shared_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Count the rows with both bits set, for each pair of dimensions from two bit planes."""
    chunks = (a[start:end, None] for start, end in steps(len(a), weight=b.size))
    counts = [
        np.bitwise_count(chunk & b).sum(axis=2, dtype=np.int64) for chunk in chunks
    ]
    return np.concatenate(counts)


def cross_products(vectors: np.ndarray) -> np.ndarray:
    """Return the exact sums of ``x[i] * x[j]`` over integer rows, as Python integers.

    A constant 1 is appended to each row, so the last row of the result holds the per-dimension
    sums followed by the row count.
    """
    mins = np.append(vectors.min(axis=0), 0)
    planes = _bit_planes(
        np.column_stack([vectors, np.ones(len(vectors), np.int64)]) - mins
    )
    fits_int64 = 2 * len(planes) + len(vectors).bit_length() < 63
    shifted = np.zeros((len(mins),) * 2, np.int64 if fits_int64 else object)
    for p, q in combinations_with_replacement(range(len(planes)), 2):
        counts = _count_shared_bits(planes[p], planes[q])
        shifted += (counts if p == q else counts + counts.T).astype(shifted.dtype) << (
            p + q
        )

    shifted = shifted.astype(object)
    mins = mins.astype(object)
    cross_terms = np.outer(mins, shifted[-1])
    return shifted + cross_terms + cross_terms.T + len(vectors) * np.outer(mins, mins)


def _as_double_vector(vector_col: str) -> Column:
    return col(vector_col).cast("array<double>").alias("vector")


def scatter_matrix(
    vectors_df: DataFrame, fixed_point: FixedPoint, dimensions: int
) -> np.ndarray:
    """Sum ``cross_products`` over the valid rows of a DataFrame with one double array column."""
    upper_indices = np.triu_indices(dimensions + 1)
    digit_type = pa.decimal128(38, 0)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1,) * 2, object)
        for batch in batches:
            _, rows = fixed_point.of(batch[0], dimensions)
            for start in range(0, len(rows), _ROWS_PER_SLICE):
                total += cross_products(rows[start : start + _ROWS_PER_SLICE])
        if total[-1, -1]:
            cells = total[upper_indices]
            digits = pa.array(cells // _BASE, digit_type), pa.array(
                cells % _BASE, digit_type
            )
            yield pa.record_batch(
                [np.arange(len(cells)), *digits], ["cell", "high", "low"]
            )

    partial_df = vectors_df.mapInArrow(
        compute_partial_sums, "cell long, high decimal(38, 0), low decimal(38, 0)"
    )
    sums = partial_df.groupBy("cell").agg(F.sum("high"), F.sum("low")).toArrow()
    high, low = (np.array([*map(int, sums[i].to_pylist())], object) for i in (1, 2))
    row, column = (indices[sums["cell"].to_numpy()] for indices in upper_indices)
    matrix = np.zeros((dimensions + 1,) * 2, object)
    matrix[row, column] = matrix[column, row] = high * _BASE + low
    return matrix


def _most_common_length(vectors_df: DataFrame) -> int:
    # Spark orders NaN above all other doubles, and a null entry makes the second predicate null.
    is_finite = (array_max("vector") < np.inf) & ~array_contains("vector", -np.inf)
    lengths_df = (
        vectors_df.filter(is_finite).groupBy(size("vector").alias("length")).count()
    )
    most_common = lengths_df.orderBy(desc("count"), desc("length")).first()
    return most_common.length if most_common else 0


def fit_whitening(
    embeddings: DataFrame,
    components: int | None = None,
    fixed_point: FixedPoint = FixedPoint(),
    vector_col: str = "embedding",
    dimensions: int | None = None,
    max_dimensions: int = MAX_DIMENSIONS,
) -> WhiteningModel:
    """Fit up to ``components`` principal axes (all by default) on the valid vectors.

    A vector is valid if it has ``dimensions`` entries, all non-null and finite. ``dimensions``
    defaults to the most common length (the larger on a tie), which takes an extra pass. Exceeding
    ``max_dimensions`` raises ValueError. Rows are not deduplicated, and other columns are ignored.

    Directions with negligible variance cannot be whitened and are dropped, so the model has no
    components if there are fewer than two distinct valid rows. Repeated eigenvalues get an
    arbitrary orthonormal basis of their eigenspace, which is deterministic for the same rows.
    """
    if components is not None and components < 1:
        raise ValueError(f"components must be at least 1, not {components}")
    vectors_df = embeddings.select(_as_double_vector(vector_col))
    dimensions = dimensions or _most_common_length(vectors_df)
    if dimensions > max_dimensions:
        raise ValueError(
            f"The vectors have {dimensions} entries, more than max_dimensions"
        )
    scatter = scatter_matrix(vectors_df, fixed_point, dimensions)

    num_rows, sums = scatter[-1, -1], scatter[-1, :-1]
    centred = num_rows * scatter[:-1, :-1] - np.outer(sums, sums)
    divisor = max(num_rows, 1) ** 2
    eigenvalues, axes = np.linalg.eigh((centred / divisor).astype(float))
    tolerance = eigenvalues.max(initial=0) * dimensions * np.finfo(float).eps
    top_indices = np.flatnonzero(eigenvalues > tolerance)[::-1][:components]
    oriented_axes = [
        axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]
    ]
    total_variance = sum(centred.diagonal()) / divisor
    return WhiteningModel(
        fixed_point,
        num_rows,
        sums.tolist(),
        np.array(oriented_axes),
        eigenvalues[top_indices],
        total_variance,
    )


def _sum_squared_deviations(
    offsets: np.ndarray, num_rows: int, remainder: np.ndarray
) -> pa.Array:
    """Sum ``(num_rows * offset - remainder) ** 2`` exactly per vector; null on decimal overflow.

    The square is expanded so that only three terms per vector need more than 64 bits.
    """
    max_offset = int(np.abs(offsets).max(initial=0))
    if max_offset * max(max_offset, num_rows) * len(remainder) >= 2**63:
        offsets = offsets.astype(object)
    squares, cross_terms = (
        (offsets * factor).sum(axis=1).astype(object) for factor in (offsets, remainder)
    )
    sums = (
        num_rows**2 * squares
        - 2 * num_rows * cross_terms
        + sum(x**2 for x in remainder.tolist())
    )
    return pa.array(
        np.where(sums < 10**_DECIMAL_PRECISION, sums, None),
        pa.decimal128(_DECIMAL_PRECISION, 0),
    )


def whiten(
    embeddings: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Add ``whitened``, each vector's projection onto the model's axes in standard deviations, and
    ``deviation``, its exact squared distance from the mean multiplied by ``model.rows ** 2``.

    Both are null for invalid vectors (see ``fit_whitening``). ``whitened`` is empty if the model
    has no components, and the decimal ``deviation`` is null beyond 38 digits. Rows are projected
    independently, so duplicates get identical results and nulls in other columns pass through.
    Empty input gives empty output, and existing columns with either name are overwritten.
    """
    fixed_point = model.fixed_point
    dimensions = len(model.sums)
    num_rows = max(model.rows, 1)
    # Subtract the integer part of the mean exactly, so that large offsets lose no precision.
    mean_parts = np.array([divmod(total, num_rows) for total in model.sums], np.int64)
    integer_mean, remainder = mean_parts.reshape(dimensions, 2).T
    axes = model.axes.reshape(len(model.eigenvalues), dimensions)
    sc = embeddings.sparkSession.sparkContext
    scaled_axes = sc.broadcast(axes / np.sqrt(model.eigenvalues)[:, None])

    def project(vectors: pa.Array) -> pa.Array:
        is_valid, quantized = fixed_point.of(vectors, dimensions)
        offsets = quantized - integer_mean
        values = np.einsum(
            "rd,kd->rk", offsets - remainder / num_rows, scaled_axes.value
        )
        coordinates = RaggedArray(
            values.ravel(), np.arange(len(values) + 1) * values.shape[1]
        )
        fields = coordinates.to_arrow(), _sum_squared_deviations(
            offsets, num_rows, remainder
        )
        results = pa.StructArray.from_arrays(fields, ["whitened", "deviation"])
        return results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    project_udf = arrow_udf(
        project, f"whitened array<double>, deviation decimal({_DECIMAL_PRECISION})"
    )
    return with_struct_fields(embeddings, project_udf(_as_double_vector(vector_col)))


def identity_error(whitened_df: DataFrame, vector_col: str = "whitened") -> float:
    """Return the largest absolute entry of the covariance minus the identity; 0 if no vectors."""
    vectors_df = whitened_df.select(col(vector_col).alias("vector"))
    exploded_df = vectors_df.selectExpr("vector", "posexplode(vector) AS (i, a)")
    pairs_df = exploded_df.selectExpr(
        "i", "a", "posexplode(slice(vector, 1, i + 1)) AS (j, b)"
    )
    errors_df = pairs_df.groupBy("i", "j").agg(
        expr("abs(covar_pop(a, b) - int(i = j)) AS error")
    )
    return errors_df.agg(F.max("error")).first()[0] or 0.0
