"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output and the input directory. Its result is
written to shared storage as Parquet and read back by the next stage, so executor loss recomputes
at most part of one stage, and an interrupted run at most one stage. All stages except the last
preserve the input schema. Every stage accepts nulls in any column, texts of any length, extra
columns and empty input.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <inputs> <outputs>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from stockwright.llm import reports
from stockwright.llm.decontamination import drop_contaminated
from stockwright.llm.mixing import mix_sources, assign_cyclic_weights
from stockwright.llm.near_duplicates import drop_near_duplicates
from stockwright.llm.quality import drop_low_quality
from stockwright.llm.sharding import assign_shards, write_shards
from stockwright.llm.stages import read_completed_stages, run_stages
from stockwright.session import build_session
from stockwright.sources.storage import new_work_folder_path

INPUTS = ("documents.parquet", "benchmark.parquet")
SHUFFLE_SEED = 7


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive or incompressible. Does not deduplicate."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (80% similarity on 5-word shingles).

    Exact duplicate rows are reduced to one. Texts with no words never match other texts.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, reports.read_benchmark(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, cycling weights 5, 2, 1 over the sources (nulls last).

    Duplicate rows are sampled independently, and ties in size are broken by hash.
    """
    weights = assign_cyclic_weights(docs, reports.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, volume=reports.MIX_VOLUME)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents and add or replace ``size``, ``byte_offset``, ``shard`` and ``slot``.

    Copies of a document are shuffled independently to avoid consecutive repeats during training.
    """
    return assign_shards(docs, reports.SHARDS, shuffle_seed=SHUFFLE_SEED)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents, writing each result to ``<output_dir>/<stage>``.

    ``output_dir`` defaults to a new directory in shared storage. Pass the directory of an earlier
    run on the same inputs to resume it, skipping completed stages. The last stage's output is
    partitioned into one ``shard=<n>`` directory per shard.
    """
    run_dir = output_dir or new_work_folder_path(spark, "corpus")
    docs = reports.read_documents(spark, sf_dir)
    return run_stages(docs, STAGES, sf_dir, INPUTS, run_dir, {"sharding": write_shards})


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "inputs", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("outputs", help="the folder that gets one table per stage")
    options = parser.parse_args()
    session = build_session()
    run(session, options.inputs, options.outputs)
    for finished in read_completed_stages(session, options.outputs):
        print(
            f"{finished.documents:>15,} documents in {options.outputs}/{finished.folder}"
        )
