"""Size limits on aggregates that models collect to the driver, configurable per session.

Results are never truncated: exceeding a limit fails the job with an error naming the config key.
This usually means a column contains ids or dirty text where a category was expected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession


@dataclass(frozen=True)
class Limit:
    """A maximum count, overridable via the config key ``setting``; ``things`` labels errors."""

    setting: str
    default: int
    things: str

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))

    def check(self, spark: SparkSession, count: int) -> None:
        if count > self.value(spark):
            raise ValueError(
                f"Over {self.value(spark)} {self.things}; see {self.setting}"
            )

    def collect(self, df: DataFrame) -> list[Row]:
        """Collect all rows, raising if they exceed the limit. Fetches at most limit + 1 rows."""
        rows = df.take(self.value(df.sparkSession) + 1)
        self.check(df.sparkSession, len(rows))
        return rows


LEVEL_LIMIT = Limit("spark.stockwright.maxLevels", 4096, "category levels")
LEVEL_COMBINATION_LIMIT = Limit(
    "spark.stockwright.maxLevelCombinations", 250_000, "level combinations"
)
CLASS_LABEL_LIMIT = Limit("spark.stockwright.maxClassLabels", 100, "class labels")
CLUSTER_LIMIT = Limit("spark.stockwright.maxSilhouetteClusters", 256, "clusters")
CLUSTER_FEATURE_LIMIT = Limit(
    "spark.stockwright.maxSilhouetteFeatures", 6, "clustering features"
)
