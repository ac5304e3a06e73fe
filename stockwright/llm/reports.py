"""Reports that run each corpus operator over a full table with its production settings.

Each report takes a SparkSession and an input directory containing ``documents.parquet`` (doc_id,
text, lang, source). The leak reports also read ``benchmark.parquet`` (item_id, text), and the
whitening report reads ``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    expr,
    get,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from stockwright.llm.decontamination import (
    to_completion_items,
    find_leaks,
    find_skipped_items,
)
from stockwright.llm.frames import checkpoint_and_cleanup, utf8_bytes
from stockwright.llm.language import identify_language, fit_language_filters
from stockwright.llm.licenses import find_licenses
from stockwright.llm.minhash import MinHash, Similarity
from stockwright.llm.mixing import plan_mix, assign_cyclic_weights
from stockwright.llm.near_duplicates import near_duplicate_groups
from stockwright.llm.periodic_runs import find_periodic_runs, summarize_runs
from stockwright.llm.pieces import decode_ids, encode_texts, load_vocabulary
from stockwright.llm.quality import evaluate_quality
from stockwright.llm.repeats import remove_repeats
from stockwright.llm.secret_scan import SECRET_PATTERNS, find_secrets
from stockwright.llm.sharding import assign_shards
from stockwright.llm.token_counts import compile_tokenizer, count_tokens
from stockwright.llm.whitening import FixedPoint, fit_whitening, identity_error, whiten

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
CONTEXT_TOKENS = 4096
COMPONENTS = 8
EMBEDDING_UNITS = FixedPoint(scale=1024, offset=100_000)


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the corpus from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the benchmark items from ``input_dir`` as question-answer pairs."""
    return to_completion_items(spark.read.parquet(f"{input_dir}/benchmark.parquet"))


def _read_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_documents(spark, input_dir).select("doc_id", "text")


def _n_bytes() -> Column:
    return octet_length(utf8_bytes("text")).cast("long").alias("n_bytes")


def shard_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's checksum and position in 16 contiguous, size-balanced shards."""
    docs = _read_texts(spark, input_dir).withColumn(
        "text_crc32", crc32(utf8_bytes("text"))
    )
    return assign_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "byte_offset",
    )


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's detected licenses (comma-separated) and maximum containment."""
    docs = _read_texts(spark, input_dir)
    licenses_by_doc = (
        find_licenses(docs)
        .groupBy(col("doc_id").alias("found_in"))
        .agg(
            array_join(sort_array(collect_list("license")), ",").alias("licenses"),
            count("*").alias("n_licenses"),
            F.max("containment").alias("containment"),
        )
    )
    scanned = docs.select("doc_id").join(
        licenses_by_doc, expr("doc_id <=> found_in"), "left"
    )
    return scanned.drop("found_in").fillna(
        {"licenses": "", "n_licenses": 0, "containment": 0.0}
    )


def license_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per document and detected license, with its containment and starting word."""
    return find_licenses(_read_texts(spark, input_dir))


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's sampled word count for a 150% mix with source weights 5, 2, 1."""
    docs = read_documents(spark, input_dir).select("doc_id", "text", "source")
    mix_plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), volume=MIX_VOLUME
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.85."""
    return near_duplicate_groups(
        _read_texts(spark, input_dir), MinHash(Similarity(0.85))
    )


def secret_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of known-pattern matches."""

    def format_spans(spans: Column) -> Column:
        fields = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(fields, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(_read_texts(spark, input_dir)).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, input_dir).select("doc_id", "text", "lang")
    predicted = identify_language(docs, fit_language_filters(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's token count and whether it exceeds a 4,096-token context window."""
    counted = count_tokens(_read_texts(spark, input_dir), compile_tokenizer())
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counted.select("doc_id", _n_bytes(), "n_tokens", over_limit)


def quality_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes the quality rules."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = "base_failed", "kept", "reason", "compression_ratio"
    return evaluate_quality(_read_texts(spark, input_dir)).select(
        "doc_id", *count_cols, *result_cols
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's contamination flag and leaked benchmark item ids (comma-separated).

    ``items_unjudged`` is the number of benchmark items skipped for being too short to match.
    """
    items = read_benchmark(spark, input_dir)
    return find_leaks(_read_texts(spark, input_dir), items).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "CAST(size(leaks) AS BIGINT) AS n_items",
        "array_join(CAST(leaks.item_id AS ARRAY<STRING>), ',') AS item_ids",
        "coalesce(array_max(leaks.score), 0D) AS score",
        f"{find_skipped_items(items).count()}L AS items_unjudged",
    )


def leak_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per document and leaked benchmark item (full, partial or paraphrased)."""
    leaks = find_leaks(_read_texts(spark, input_dir), read_benchmark(spark, input_dir))
    return leaks.selectExpr("doc_id", "inline(leaks)")


def repeated_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return per-document removal counts for repeats of 200+ bytes and a digest of the rest."""
    return remove_repeats(_read_texts(spark, input_dir)).select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - octet_length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return digests of each document's token ids (including EOS) and of the decoded text."""
    vocabulary = load_vocabulary()
    encoded = encode_texts(_read_texts(spark, input_dir), vocabulary, add_end=True)
    return decode_ids(encoded, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def periodic_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's periodic runs of 12+ words and a digest of the text without them."""
    return summarize_runs(find_periodic_runs(_read_texts(spark, input_dir)), "doc_id")


def whitened_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Project each valid embedding onto the top eight components and report the whitening error.

    With millions of vectors, ``deviation`` overflows a long and is null; use ``wide_deviation``.
    """
    embeddings = spark.read.parquet(f"{input_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
    model = fit_whitening(embeddings, COMPONENTS, EMBEDDING_UNITS)
    whitened = checkpoint_and_cleanup(whiten(embeddings, model).drop("embedding"))
    explained = lit(model.explained).cast("array<double>")
    return whitened.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, value)"
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.rows).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        col("value").alias("whitened"),
        get(explained, "place").alias("explained"),
        lit(identity_error(whitened)).alias("identity_error"),
        col("deviation").alias("wide_deviation"),
    )
