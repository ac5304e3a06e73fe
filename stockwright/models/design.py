"""Feature scaling and dummy encoding, fitted on training data and applied to any DataFrame."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, col, expr, lit

from stockwright import limits
from stockwright.functions.numbers import is_complete_row, double
from stockwright.sources.storage import materialize


@dataclass(frozen=True)
class Design:
    """Design matrix layout: numeric columns, then indicators, dropping each first level."""

    numeric: list[str]
    levels: dict[str, list[str]]
    means: list[float]
    scales: list[float]
    rows: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
    ) -> Design:
        """Fit means, population standard deviations (1 if constant) and levels on complete rows."""
        moment_exprs = [
            f"IF(min({c}) < max({c}), array(avg({c}), stddev_pop({c})),"
            f" array(coalesce(double(min({c})), 0D), 1D))"
            for c in numeric_cols
        ]
        num_rows, *moments = df.selectExpr("count(*)", *moment_exprs).first()
        means = [mean for mean, _ in moments]
        scales = [scale for _, scale in moments]
        return cls(
            list(numeric_cols), _levels(df, categorical_cols), means, scales, num_rows
        )

    @classmethod
    def unscaled(cls, numeric_cols: Sequence[str], num_rows: int) -> Design:
        """Create a numeric-only design for a model that does not need scaling."""
        return cls(
            list(numeric_cols),
            {},
            [0.0] * len(numeric_cols),
            [1.0] * len(numeric_cols),
            num_rows,
        )

    @property
    def terms(self) -> list[str]:
        """The term names, in design matrix order."""
        indicators = [
            f"{c}_{level}" for c, levels in self.levels.items() for level in levels[1:]
        ]
        return self.numeric + indicators

    @property
    def codes(self) -> list[str]:
        """The names of the level code columns added by ``encode``."""
        return [f"_level_{column}" for column in self.levels]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add level codes (1-based; 0 if unseen) and the ``complete`` and ``known_levels`` flags."""
        code_exprs = {
            code_col: coalesce(
                array_position(lit(levels).cast("array<string>"), col(c)), lit(0)
            )
            for code_col, (c, levels) in zip(
                self.codes, self.levels.items(), strict=True
            )
        }
        known_levels_expr = " AND ".join(
            [f"{self.rows} > 0", *(f"{code_col} > 0" for code_col in self.codes)]
        )
        return df.withColumns(code_exprs).selectExpr(
            "*",
            f"{is_complete_row(self.numeric, self.levels)} AS complete",
            f"{known_levels_expr} AS known_levels",
        )

    def standardized(self) -> list[str]:
        """Return SQL that standardizes each numeric column with the training statistics."""
        return [
            f"(({column} - {double(mean)}) / {double(scale)})"
            for column, mean, scale in zip(
                self.numeric, self.means, self.scales, strict=True
            )
        ]

    def z_columns(self) -> list[str]:
        """Return the ``standardized`` expressions aliased as ``z_<column>``."""
        return [
            f"{z} AS z_{c}"
            for c, z in zip(self.numeric, self.standardized(), strict=True)
        ]

    def indicators(self) -> list[str]:
        """Return SQL for each indicator of encoded rows. First and unseen levels are all zeros."""
        return [
            f"int({code_col} = {code})"
            for code_col, levels in zip(self.codes, self.levels.values(), strict=True)
            for code in range(2, len(levels) + 1)
        ]

    def features(self, excluded_indices: Collection[int] = ()) -> str:
        """Return SQL for the feature array of encoded rows, leaving numeric columns unscaled."""
        terms = enumerate([*self.numeric, *self.indicators()])
        return f"array({', '.join(f'double({term})' for i, term in terms if i not in excluded_indices)})"

    def absent_from(self, df: DataFrame) -> list[int]:
        """Return the term indices of the levels that do not occur in ``df``."""
        present = {
            c: set(levels) for c, levels in _levels(df, list(self.levels)).items()
        }
        indicator_levels = [
            (c, level) for c, levels in self.levels.items() for level in levels[1:]
        ]
        indexed_levels = enumerate(indicator_levels, len(self.numeric))
        return [
            i for i, (column, level) in indexed_levels if level not in present[column]
        ]


def _levels(df: DataFrame, categorical_cols: Sequence[str]) -> dict[str, list[str]]:
    if not categorical_cols:
        return {}
    distinct_levels = limits.LEVEL_LIMIT.collect(
        df.unpivot([], list(categorical_cols), "column", "level").distinct()
    )
    return {
        c: sorted(level for column, level in distinct_levels if column == c)
        for c in categorical_cols
    }


def standardize(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Add ``z_<column>`` for each column, using statistics from ``fit_on`` (default: ``df``)."""
    return df.selectExpr(
        "*", *Design.fit(df if fit_on is None else fit_on, columns).z_columns()
    )


def one_hot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` with appended ``<column>_<level>`` indicators, dropping first levels."""
    df = materialize(df)
    design = Design.fit(df.dropna(subset=list(columns)), (), columns)
    indicators = zip(design.indicators(), design.terms, strict=True)
    return design.encode(df).select(
        *(column for column in df.columns if column not in columns),
        *(expr(indicator).alias(term) for indicator, term in indicators),
    )


def align_design(df: DataFrame, design: Design, *passthrough_cols: str) -> DataFrame:
    """Encode complete rows into the training layout, regardless of which levels they contain."""
    encoded_df = design.encode(df).filter("complete")
    return encoded_df.selectExpr(
        *passthrough_cols, f"{design.features()} AS features", "known_levels"
    )
