"""Detect license notices anywhere in a text using only Spark SQL.

Texts are converted to sequences of three-word shingles and split into overlapping windows. Each
window's MinHash bands are looked up in a broadcast index of the notices, and each candidate is
verified by exact shingle containment in the passage around the window. Only those passages are
shuffled, never the full texts. When related licenses match the same words, the best match is kept.

Notices are indexed in segments short enough that any occurrence fits entirely in one window. This
gives a lower bound on the Jaccard similarity ``j`` of segment and window. Each segment gets enough
bands ``b`` of ``r`` rows to bring ``(1 - j ** r) ** b`` below the accepted miss rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_overlap,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    forall,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    xxhash64,
)

from stockwright.llm.frames import checkpoint_and_cleanup
from stockwright.llm.license_notices import Notice, standard_notices
from stockwright.session import create_small_dataframe

# Limit the catalogue size because the notices and their index are broadcast.
MAX_CATALOGUE_CHARACTERS = 2_000_000

_WORD = r"[\p{L}\p{N}]+"
_WINDOW_SIZE = 8
_STRIDE = 4
_SEGMENT_SIZE = _WINDOW_SIZE - _STRIDE + 1
_POSITION_BUCKET_SIZE = 64


@dataclass(frozen=True)
class RetrievalSettings:
    """Match threshold and LSH parameters for candidate retrieval.

    A three-word notice is one shingle in a window of eight. Retrieving it takes 69 lookups per
    window with one row per band, compared with 585 with two rows per band.
    """

    min_containment: float = 0.8
    miss_rate: float = 1e-4
    rows_per_band: int = 1

    def __post_init__(self):
        if not (
            0 < self.min_containment <= 1
            and 0 < self.miss_rate < 1 <= self.rows_per_band
        ):
            raise ValueError(f"Settings out of range: {self}")

    def bands_for(self, segment_size: Column) -> Column:
        """Return the number of bands needed for a segment of ``segment_size`` distinct shingles."""
        min_overlap = ceil(segment_size * self.min_containment)
        jaccard = min_overlap / (_WINDOW_SIZE + segment_size - min_overlap)
        band_miss_prob = 1 - jaccard**self.rows_per_band
        return ceil(log(lit(self.miss_rate)) / log(band_miss_prob)).cast("int")


def _with_shingles(texts_df: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD), 0)
    return texts_df.withColumn("words", words).selectExpr(
        "* EXCEPT (text)",
        "transform(slice(words, 3, size(words)), (third, i) -> "
        "xxhash64(words[i], words[i + 1], third)) AS shingles",
    )


def _build_catalogue(
    spark: SparkSession, notices: Sequence[Notice], retrieval: RetrievalSettings
) -> DataFrame:
    """Build one row per notice with its ``shingles`` and match constraints.

    ``wording`` holds the distinct shingles. A match must start with a shingle in ``opening`` and
    span at most ``room`` shingles. For each word that is a number in the license name,
    ``versions`` lists the shingles that contain it.
    """
    rows = [(notice_id, *notice) for notice_id, notice in enumerate(notices)]
    schema = "notice int, license string, family string, text string, lead_in int"
    threshold_sql = f"CAST({retrieval.min_containment} AS DECIMAL(10, 9))"
    is_version = r"array_contains(regexp_extract_all(license, r'\d+', 0), word)"
    word_shingles_sql = "slice(shingles, greatest(i - 1, 1), least(i + 1, 3))"
    return checkpoint_and_cleanup(
        _with_shingles(create_small_dataframe(spark, rows, schema)).selectExpr(
            "* EXCEPT (words)",
            "array_distinct(shingles) AS wording",
            f"slice(wording, 1, int(floor(size(wording) * (1 - {threshold_sql}))) + 1) AS opening",
            f"int(ceil(size(shingles) / {threshold_sql})) AS room",
            f"array_compact(transform(words, (word, i) -> IF({is_version}, {word_shingles_sql}, NULL)))"
            " AS versions",
        )
    )


def _build_sliding_windows(
    shingled_df: DataFrame, width: int, stride: int
) -> tuple[DataFrame, list[str]]:
    """Return one row per window (``start`` and a column per shingle) and the shingle column names."""
    last_start_sql = f"greatest(size(shingles) - {width - stride + 1}, 0)"
    starts_sql = f"explode(IF(size(shingles) > 0, sequence(0, {last_start_sql}, {stride}), NULL)) AS start"
    shingle_cols = {
        f"member_{i}": expr(f"shingles[least(start + {i}, size(shingles) - 1)]")
        for i in range(width)
    }
    return shingled_df.selectExpr("*", starts_sql).withColumns(shingle_cols), list(
        shingle_cols
    )


def _with_band_keys(
    windows_df: DataFrame,
    shingle_cols: list[str],
    num_bands: Column,
    rows_per_band: int,
) -> DataFrame:
    """Explode each window into one row per band, with ``band`` as the join key.

    Exploding keeps the hashing in whole-stage codegen, which array lambdas do not support.
    """
    seeds = sequence(lit(0), (num_bands - 1) * rows_per_band, lit(rows_per_band))
    min_hashes = (
        expr(
            f"least({', '.join(f'xxhash64({name} ^ (seed + {row}))' for name in shingle_cols)})"
        )
        for row in range(rows_per_band)
    )
    return windows_df.withColumn("seed", explode(seeds)).withColumn(
        "band", xxhash64(*min_hashes)
    )


def _retrieve_candidates(
    texts_df: DataFrame, catalogue_df: DataFrame, retrieval: RetrievalSettings
) -> DataFrame:
    """Return each ``notice`` that shares a band with a window, and the surrounding ``passage``."""
    segments_df, shingle_cols = _build_sliding_windows(catalogue_df, _SEGMENT_SIZE, 1)
    segment_size = size(array_distinct(array(*shingle_cols)))
    segments_df = segments_df.withColumn("bands", retrieval.bands_for(segment_size))
    index_df = _with_band_keys(
        segments_df, shingle_cols, col("bands"), retrieval.rows_per_band
    )
    index_df = index_df.selectExpr(
        "band", "notice", f"room + {_WINDOW_SIZE} AS reach"
    ).distinct()

    num_bands = lit(segments_df.agg(F.max("bands")).first()[0] or 1)
    windows_df, shingle_cols = _build_sliding_windows(
        _with_shingles(texts_df).drop("words"), _WINDOW_SIZE, _STRIDE
    )
    probes_df = _with_band_keys(
        windows_df, shingle_cols, num_bands, retrieval.rows_per_band
    )
    # Align passages to a grid so the many windows of one occurrence deduplicate to a few passages.
    passage_start = expr("CAST(greatest(start DIV reach - 1, 0) * reach AS INT)")
    hits_df = probes_df.join(broadcast(index_df), "band").withColumn(
        "first", passage_start
    )
    passage_sql = "slice(shingles, first + 1, 3 * reach) AS passage"
    return hits_df.selectExpr("id", "notice", "first", passage_sql).distinct()


def _verify_candidates(
    candidates_df: DataFrame, retrieval: RetrievalSettings
) -> DataFrame:
    """Return verified matches, testing each passage position where a notice's opening starts."""

    def compute_containment(shingles_col: str) -> Column:
        return size(array_intersect(shingles_col, "wording")) / size("wording")

    # The shingle before a passage is unknown, but an overlapping passage covers that boundary.
    follows_opening = "IF(at = 0, first > 0, array_contains(opening, passage[at - 1]))"
    is_match_start = f"shingle = wording[0] OR array_contains(opening, shingle) AND NOT {follows_opening}"
    spans_df = (
        candidates_df.filter(
            compute_containment("passage") >= retrieval.min_containment
        )
        .selectExpr("*", "posexplode(passage) AS (at, shingle)")
        .filter(is_match_start)
        .selectExpr(
            "*", "slice(passage, at + 1, room) AS stretch", "first + at AS word_offset"
        )
        .withColumn("containment", compute_containment("stretch"))
        .withColumn("shared", array_intersect("stretch", "wording"))
    )
    has_versions = forall(
        "versions", lambda shingles: arrays_overlap(shingles, "stretch")
    )
    matches_df = spans_df.filter(
        (col("containment") >= retrieval.min_containment) & has_versions
    )
    return matches_df.selectExpr(
        "id",
        "family",
        "license",
        "containment",
        "bigint(word_offset) AS word_offset",
        "greatest(word_offset - lead_in, 0) AS claim_start",
        "word_offset + array_position(stretch, element_at(shared, -1)) + 2 AS claim_end",
        "(word_offset + claim_end) DIV 2 AS middle",
        "struct(lead_in > 0, size(shared), containment) AS strength",
    )


def _suppress_weaker_matches(matches_df: DataFrame) -> DataFrame:
    """Drop matches whose midpoint is covered by a stronger match from the same license family.

    Matches are compared within fixed-size position buckets, so group size does not grow with
    document length.
    """
    buckets_sql = f"explode(sequence(claim_start DIV {_POSITION_BUCKET_SIZE}, (claim_end - 1) DIV {_POSITION_BUCKET_SIZE})) AS cell"
    match_struct = struct(*matches_df.drop("id", "family").columns)
    grouped = matches_df.selectExpr("*", buckets_sql).groupBy("id", "family", "cell")
    is_suppressed = "rival.strength > strength AND rival.claim_start <= middle AND middle < rival.claim_end"
    return (
        grouped.agg(collect_set(match_struct).alias("rivals"))
        .selectExpr("*", "inline(rivals)")
        .filter(
            f"middle DIV {_POSITION_BUCKET_SIZE} = cell AND NOT exists(rivals, rival -> {is_suppressed})"
        )
    )


def find_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] | None = None,
    retrieval: RetrievalSettings = RetrievalSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    max_catalogue_characters: int = MAX_CATALOGUE_CHARACTERS,
) -> DataFrame:
    """Detect license notices and return one row per document and license.

    The output columns are ``doc_id``, ``license``, ``containment`` and ``word_offset``.
    Containment is the fraction of a notice's distinct shingles found in one span of text, ignoring
    case and punctuation. The span is at most ``1 / min_containment`` times as long as the notice
    and must include its version numbers; the offset is the number of words before it. Notices in
    a family are ranked only where they overlap: added clauses first, then by number of matched
    shingles, then by containment. All ties are kept. Each license is reported at the earliest
    offset with its highest containment.

    Texts are never truncated. Null texts, and texts or notices shorter than three words, never
    match. Rows with the same id, including null, are treated as one document, so duplicate rows
    have no effect. Empty input gives empty output, and other input columns are ignored. The
    notices are broadcast, so a total length above ``max_catalogue_characters`` raises
    ``ValueError``.
    """
    notices = standard_notices() if notices is None else notices
    if (
        total_chars := sum(len(notice.text or "") for notice in notices)
    ) > max_catalogue_characters:
        raise ValueError(
            f"The notices have {total_chars} characters, more than max_catalogue_characters"
        )
    catalogue_df = _build_catalogue(docs.sparkSession, notices, retrieval)

    # Include the text hash so different texts with the same id do not suppress each other's matches.
    doc_key = struct(col(id_col).alias("doc_id"), xxhash64(text_col).alias("text"))
    texts_df = docs.select(doc_key.alias("id"), col(text_col).alias("text"))
    candidates_df = _retrieve_candidates(texts_df, catalogue_df, retrieval).join(
        broadcast(catalogue_df), "notice"
    )
    return (
        _suppress_weaker_matches(_verify_candidates(candidates_df, retrieval))
        .groupBy("id.doc_id", "license")
        .agg(
            F.max("containment").alias("containment"),
            expr(
                "min_by(word_offset, struct(-containment, word_offset)) AS word_offset"
            ),
        )
    )
