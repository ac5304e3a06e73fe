"""Skew-aware joins that use broadcasting and hot key salting.

Two session settings tune them:

``spark.stockwright.broadcastBytes``
    The maximum estimated size at which a lookup table is broadcast.
``spark.stockwright.hotKeyRows``
    The row count above which a key is salted across multiple tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from stockwright.session import create_small_dataframe
from stockwright.sources.storage import materialize

BROADCAST_BYTES_SETTING = "spark.stockwright.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.stockwright.hotKeyRows"
_DEFAULTS = {BROADCAST_BYTES_SETTING: 16 * 1024 * 1024, HOT_KEY_ROWS_SETTING: 20_000}

# Any key outside the top 10,000 accounts for under 0.01% of the rows, which a shuffle can balance.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 65_536
_BYTES_PER_FIELD = 16
_SAMPLES_PER_SALT = 100


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def detect_hot_keys(
    df: DataFrame, key: str, rows_per_salt: int | None = None
) -> DataFrame | None:
    """Return the hot keys and their salt bucket counts (``_salts``), or None if there are none.

    ``rows_per_salt`` defaults to the session's hot key threshold; rows that are expensive to
    process may need a lower value. The result is capped at 10,000 rows and has a broadcast hint.
    """
    rows_per_salt = rows_per_salt or _get_int_setting(df, HOT_KEY_ROWS_SETTING)
    hot_key_counts = (
        df.groupBy(key)
        .count()
        .filter(f"count > {rows_per_salt}")
        .orderBy(desc("count"))
    )
    salt_counts = [
        (k, min(math.ceil(count / rows_per_salt), _MAX_SALTS))
        for k, count in hot_key_counts.take(_MAX_HOT_KEYS)
    ]
    if not salt_counts:
        return None
    return broadcast(
        create_small_dataframe(
            df.sparkSession, salt_counts, hot_key_counts.toDF(key, "_salts").schema
        )
    )


def split_hot_keys(
    df: DataFrame, key: str, salt_by: str
) -> tuple[DataFrame, list[str]]:
    """Add a ``_piece`` salt for keys with many distinct ``salt_by`` values; null for other keys.

    Also returns the columns to repartition by for an even distribution. Cardinalities are estimated
    from a hash-based sample, so callers' results must not depend on which keys are salted.
    """
    stride = max(_get_int_setting(df, HOT_KEY_ROWS_SETTING) // _SAMPLES_PER_SALT, 1)
    sample_df = (
        df.filter(f"xxhash64({key}, {salt_by}) % {stride} = 0")
        .select(key, salt_by)
        .distinct()
    )
    hot_keys = detect_hot_keys(
        sample_df, key, _get_int_setting(df, HOT_KEY_ROWS_SETTING) // stride
    )
    if hot_keys is None:
        return df.selectExpr("*", "bigint(NULL) AS _piece"), [key]
    salt_expr = f"pmod(xxhash64({salt_by}), _salts) AS _piece"
    return df.join(hot_keys, key, "left").selectExpr("* EXCEPT (_salts)", salt_expr), [
        key,
        "_piece",
    ]


def salt_join_inputs(
    rows: DataFrame, lookup_df: DataFrame, hot_keys: DataFrame, salt_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides of a join, using ``hot_keys`` from ``detect_hot_keys``.

    For each hot key, ``rows`` are salted by a hash of ``salt_by`` and the matching lookup rows are
    replicated once per salt value.
    """
    key = hot_keys.columns[0]
    salt_expr = f"pmod(xxhash64({salt_by}), coalesce(_salts, 1)) AS _salt"
    explode_salts_expr = "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt"
    return (
        rows.join(hot_keys, key, "left").selectExpr("* EXCEPT (_salts)", salt_expr),
        lookup_df.join(hot_keys, key, "left").selectExpr(
            "* EXCEPT (_salts)", explode_salts_expr
        ),
    )


class Lookup:
    """A lookup table with one row per key, materialized and sized once for reuse across joins.

    If it is too large to broadcast, ``join_hint`` sets the join strategy. "shuffle_hash" holds a
    partition of the table in memory, which avoids sorting the other side.
    """

    def __init__(self, df: DataFrame, key: str, join_hint: str = "merge"):
        self._table = materialize(df)
        self._key = key
        self._method = join_hint
        size_exprs = [str(_BYTES_PER_FIELD * len(df.columns))] + [
            f"coalesce(octet_length(string({name})), 0L)"
            for name, dtype in df.dtypes
            if dtype.startswith(("string", "binary", "array", "map", "struct"))
        ]
        self.rows, size_bytes = self._table.selectExpr(
            "count(*)", f"sum({' + '.join(size_exprs)})"
        ).first()
        self.is_small = (size_bytes or 0) <= _get_int_setting(
            df, BROADCAST_BYTES_SETTING
        )

    @property
    def table(self) -> DataFrame:
        """The table for an unsalted join: broadcast if small, otherwise AQE handles any skew."""
        return self._table.hint("broadcast" if self.is_small else self._method)

    def join(
        self,
        rows: DataFrame,
        salt_by: str,
        how: str = "inner",
        suffix: str = "",
        history: DataFrame | None = None,
    ) -> DataFrame:
        """Inner or left join ``rows`` to this table, appending ``suffix`` to its columns and key.

        A small table is broadcast. Otherwise both sides are shuffled, with hot keys salted by a
        hash of ``salt_by`` and the matching lookup rows replicated. A streaming DataFrame cannot be
        counted, so its hot keys are detected from the past rows in ``history``.
        """
        key = self._key + suffix
        lookup_df = self._table.toDF(
            *(column + suffix for column in self._table.columns)
        )
        if self.is_small:
            return rows.join(broadcast(lookup_df), key, how)

        if history is None and not rows.isStreaming:
            history = rows
        hot_keys = None if history is None else detect_hot_keys(history, key)
        if hot_keys is None:
            return rows.join(lookup_df.hint(self._method), key, how)

        salted_rows, salted_lookup = salt_join_inputs(
            rows, lookup_df, hot_keys, salt_by
        )
        return salted_rows.join(
            salted_lookup.hint(self._method), [key, "_salt"], how
        ).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    history: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table that is used only once. See ``Lookup.join``."""
    return Lookup(lookup_df, key).join(rows, salt_by, how, history=history)


def add_global_aggregates(
    df: DataFrame, source: DataFrame | None = None, **aggregates: str
) -> DataFrame:
    """Add global aggregates of ``source`` (default ``df``) to every row via one scalar subquery."""
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in aggregates.items()
    )
    subquery = (
        (df if source is None else source).selectExpr(f"struct({fields})").scalar()
    )
    return df.withColumn("_overall", subquery).selectExpr(
        "* EXCEPT (_overall)", "_overall.*"
    )
