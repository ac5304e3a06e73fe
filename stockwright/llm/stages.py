"""Checkpoint the stages of a corpus pipeline so that an interrupted run can be resumed.

``progress.json`` in the output directory lists each completed stage with its directory and output
document count. A stage is recorded only after all its files are written. Nothing is deleted or
renamed: if an attempt leaves partial output in ``<stage>``, the retry writes to ``<stage>-2``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockwright.sources.storage import list_data_files, exists, read_json, write_json

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]
Writer = Callable[[DataFrame, str], None]

_PROGRESS_FILE = "progress.json"


@dataclass(frozen=True)
class CompletedStage:
    """Metadata for a stage's saved output. ``folder`` is relative to the output directory."""

    name: str
    folder: str
    documents: int
    schema: dict

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        reader = spark.read.schema(StructType.fromJson(self.schema))
        return reader.parquet(f"{output_dir}/{self.folder}")


def read_completed_stages(spark: SparkSession, output_dir: str) -> list[CompletedStage]:
    """Return the completed stages in ``output_dir``, in execution order."""
    progress = read_json(spark, f"{output_dir}/{_PROGRESS_FILE}") or {"stages": []}
    return [CompletedStage(**stage) for stage in progress["stages"]]


def _fingerprint_table(spark: SparkSession, table_path: str) -> int | None:
    files = list_data_files(spark, table_path)
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def _write_unpartitioned(result: DataFrame, path: str) -> None:
    result.write.parquet(path)


def _write_stage(
    result: DataFrame, name: str, output_dir: str, writer: Writer
) -> CompletedStage:
    spark = result.sparkSession
    candidates = chain([name], (f"{name}-{attempt}" for attempt in count(2)))
    folder = next(
        folder for folder in candidates if not exists(spark, f"{output_dir}/{folder}")
    )
    writer(result, f"{output_dir}/{folder}")
    doc_count = (
        spark.read.schema(result.schema).parquet(f"{output_dir}/{folder}").count()
    )
    return CompletedStage(name, folder, doc_count, result.schema.jsonValue())


def run_stages(
    docs: DataFrame,
    stages: Sequence[Stage],
    input_dir: str,
    tables: Sequence[str],
    output_dir: str,
    writers: Mapping[str, Writer] | None = None,
) -> DataFrame:
    """Run the stages not yet completed in ``output_dir``, each on the previous one's saved output.

    ``tables`` lists the tables read from ``input_dir``. Raises ``ValueError`` if their files or the
    completed stage names differ from the recorded run. Code and config changes are not detected.
    ``writers`` maps stage names to custom writers, for stages that need their own Parquet layout.
    """
    spark = docs.sparkSession
    path = f"{output_dir}/{_PROGRESS_FILE}"
    fingerprints = {
        table: _fingerprint_table(spark, f"{input_dir}/{table}") for table in tables
    }
    progress = read_json(spark, path)
    completed = read_completed_stages(spark, output_dir)
    stages_match = [stage.name for stage in completed] == [
        name for name, _ in stages[: len(completed)]
    ]
    if progress and not (progress["inputs"] == fingerprints and stages_match):
        raise ValueError(
            f"{output_dir} was begun with other inputs or stages; name a new folder"
        )

    if completed:
        docs = completed[-1].read(spark, output_dir)
    for name, stage in stages[len(completed) :]:
        writer = (writers or {}).get(name, _write_unpartitioned)
        completed.append(
            _write_stage(stage(spark, docs, input_dir), name, output_dir, writer)
        )
        write_json(
            spark,
            path,
            {"inputs": fingerprints, "stages": [asdict(s) for s in completed]},
        )
        docs = completed[-1].read(spark, output_dir)
    return docs
