"""A Parquet table with exactly-once micro-batch commits.

Each batch is written to a new folder, which becomes visible once the table's control file lists
it. Commits are therefore atomic, and their cost depends on the batch size rather than the table
size. Rows that share a key across batches are merged on read.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from stockwright.operators.skew import Lookup
from stockwright.session import (
    session_settings,
    get_shuffle_partitions,
    create_small_dataframe,
)
from stockwright.sources.storage import (
    mark_materialized,
    materialize,
    read_json,
    delete_folder,
    write_json,
)

Transform = Callable[[DataFrame], DataFrame]

# This many folders of one level are compacted into one of the next level, which keeps both the
# folder count and write amplification logarithmic in the number of batches.
_FOLDERS_PER_MERGE = 8
_RANGES_PER_TASK = 8
_PAGE_ROWS = 200
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": str(_PAGE_ROWS)}
# Lookup hashes are inlined in the plan; each costs about as much as scanning _ROWS_PER_PROBE rows.
MAX_PROBES = 50_000
_ROWS_PER_PROBE = 1_000
# Parquet skips pages per IN-list value only if Spark pushes the list down as equality predicates.
# Spark must evaluate the lists as set lookups, as switch statements exceed the JVM method size limit.
_HASHES_PER_LIST = 250
_PROBE_PUSHDOWN_CONF = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_HASHES_PER_LIST),
    "spark.sql.optimizer.inSetSwitchThreshold": "0",
}


def keep_latest_by(*keys: str) -> Transform:
    """Return an upsert merge function that keeps the last committed row for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        value_columns = [column for column in rows.columns if column not in keys]
        return rows.groupBy(*keys).agg(
            *(expr(f"max_by({c}, _version) AS {c}") for c in value_columns)
        )

    return merge


def _build_hash_filter_sql(hashes: Sequence[int]) -> str:
    """Build a SQL predicate matching the sorted hashes, as a binary search over short IN lists."""
    if len(hashes) <= _HASHES_PER_LIST:
        return f"_hash IN ({', '.join(map(str, hashes))})" if hashes else "false"
    left = hashes[: len(hashes) // 2]
    right = hashes[len(hashes) // 2 :]
    left_filter = f"_hash < {right[0]}"
    right_filter = f"_hash > {left[-1]}"
    return f"({left_filter} AND {_build_hash_filter_sql(left)} OR {right_filter} AND {_build_hash_filter_sql(right)})"


class StoredTable:
    """A single-writer table. ``merge`` must give the same result when applied incrementally.

    If ``key`` is set, files use small pages and are sorted by key hash to support ``matching``.

    Folders replaced by compaction are deleted after ``grace_seconds``, giving readers time to
    finish, but only if this instance wrote them. Folders from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge: Transform | None = None,
        key: str | None = None,
        grace_seconds: float = 3600,
    ):
        self._spark = spark
        self._folder = folder
        self._merge = merge
        self._hash = f"int(shiftright(xxhash64({key}), 32)) AS _hash" if key else None
        data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._columns = data_schema.names
        self._schema = (
            StructType(list(data_schema))
            .add("_version", "long")
            .add("_hash", "integer")
        )
        self._control_file = f"{folder}/_table.json"
        self._grace_seconds = grace_seconds
        self._last_listed: dict[str, float] = {}

    def _state(self) -> dict:
        defaults = {
            "version": 0,
            "batch_id": None,
            "newest": None,
            "parts": [],
            "rows": 0,
        }
        return defaults | (read_json(self._spark, self._control_file) or {})

    def _scan(self, part_names: Sequence[str]) -> DataFrame:
        if not part_names:
            return create_small_dataframe(self._spark, [], self._schema)
        paths = [f"{self._folder}/{name}" for name in part_names]
        return mark_materialized(self._spark.read.schema(self._schema).parquet(*paths))

    def _current(self) -> DataFrame:
        return self._scan([name for name, _ in self._state()["parts"]])

    def _merged(self, rows: DataFrame) -> DataFrame:
        rows = rows.drop("_hash")
        return (self._merge(rows) if self._merge else rows).selectExpr(*self._columns)

    def _write(self, rows: DataFrame, version: int) -> str:
        part_name = f"v{version:09}-{uuid.uuid4().hex[:8]}"
        rows = rows.selectExpr(*self._columns)
        version_expr = f"{version}L AS _version"
        writer = rows.selectExpr("*", version_expr).write
        if self._hash:
            # Partition by wide hash ranges, since a page that spans a gap is rarely skipped.
            range_width = 2**32 // (
                _RANGES_PER_TASK * get_shuffle_partitions(self._spark)
            )
            range_expr = f"_hash DIV {range_width} AS _stretch"
            # Hashes do not compress, so recompute them instead of shuffling them.
            bucketed_df = rows.selectExpr("*", self._hash).selectExpr(
                *self._columns, range_expr
            )
            rebalanced_df = bucketed_df.hint("rebalance", "_stretch")
            hashed_df = rebalanced_df.selectExpr(
                *self._columns, version_expr, self._hash
            )
            writer = hashed_df.sortWithinPartitions("_hash").write.options(
                **_SMALL_PAGE_OPTIONS
            )
        writer.parquet(f"{self._folder}/{part_name}")
        self._last_listed[part_name] = time.monotonic()
        return part_name

    def _expire(self, *states: dict) -> None:
        """Delete folders this instance wrote that have been unreferenced for the grace period."""
        referenced = {
            name
            for state in states
            for name, _ in [*state["parts"], (state["newest"], 0)]
        }
        now = time.monotonic()
        for name, last_listed in list(self._last_listed.items()):
            if name in referenced:
                self._last_listed[name] = now
            elif now - last_listed >= self._grace_seconds:
                delete_folder(self._spark, f"{self._folder}/{name}")
                del self._last_listed[name]

    @property
    def is_new(self) -> bool:
        """Whether the table has no commits yet."""
        return self._state()["version"] == 0

    @property
    def committed_rows(self) -> int:
        """Total rows committed to a table with a ``key``; an upper bound on its row count."""
        return self._state()["rows"]

    def read(self) -> DataFrame:
        """Return the current rows, with ``merge`` applied."""
        return self._merged(self._current())

    def unmerged(self) -> DataFrame:
        """Return the rows as stored, for callers that merge them in a separate step."""
        return self._current().selectExpr(*self._columns)

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the current rows to ``lookup_df`` on its columns, which must include the key.

        Key hashes are pushed down to the scan, which then reads a page or two per key and folder.
        Above ``MAX_PROBES`` keys, or one per thousand stored rows, hash pushdown is skipped.
        In both cases the scan is filtered by each column's min/max range, which prunes older
        folders when values, such as weeks or receipt numbers, increase over time.
        """
        keys = Lookup(lookup_df.distinct(), lookup_df.columns[0]).table
        ranges = keys.selectExpr(
            *(f"array(min({c}), max({c}))" for c in lookup_df.columns)
        ).first()
        rows = self._current()
        for column, (min_value, max_value) in zip(
            lookup_df.columns, ranges, strict=True
        ):
            rows = rows.filter(col(column).between(min_value, max_value))

        probe_limit = min(self._state()["rows"] // _ROWS_PER_PROBE, MAX_PROBES)
        hashes = [
            row[0]
            for row in keys.selectExpr(self._hash).distinct().take(probe_limit + 1)
        ]
        if len(hashes) > probe_limit:
            return self._merged(rows.join(keys, lookup_df.columns, "semi"))
        with session_settings(self._spark, _PROBE_PUSHDOWN_CONF):
            candidates_df = materialize(
                rows.filter(
                    f"_hash IS NULL OR {_build_hash_filter_sql(sorted(hashes))}"
                )
            )
        return self._merged(candidates_df.join(keys, lookup_df.columns, "semi"))

    def commit(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Commit a batch and return it as stored. A replay of the last batch is not rewritten."""
        state = self._state()
        last_batch_id = state["batch_id"]
        if (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        ):
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"{self._folder} is at batch {last_batch_id}; its checkpoint is older"
                )
            # Force evaluation: a stateful stream saves its state only when the batch is computed.
            rows.write.save(format="noop", mode="append")
            return self._scan([state["newest"]]).select(*self._columns)

        version = state["version"] + 1
        new_part = self._write(rows, version)
        parts = [*state["parts"], [new_part, 0]]
        while (
            len(parts) >= _FOLDERS_PER_MERGE
            and parts[-_FOLDERS_PER_MERGE][1] == parts[-1][1]
        ):
            part_names = [name for name, _ in parts[-_FOLDERS_PER_MERGE:]]
            compacted_part = self._write(self._merged(self._scan(part_names)), version)
            parts[-_FOLDERS_PER_MERGE:] = [[compacted_part, parts[-1][1] + 1]]
        last_batch_id = last_batch_id if batch_id is None else batch_id
        new_state = {
            "version": version,
            "batch_id": last_batch_id,
            "newest": new_part,
            "parts": parts,
        }
        new_state["rows"] = state["rows"] + (
            self._scan([new_part]).count() if self._hash else 0
        )
        write_json(self._spark, self._control_file, new_state)
        self._expire(state, new_state)
        return self._scan([new_part]).select(*self._columns)
