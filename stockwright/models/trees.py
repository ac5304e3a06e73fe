"""Random forests and boosted trees, trained so that reruns give the same model.

MLlib trains them on short histories. Long ones get the same method and settings on binned blocks,
with other random draws. Only the number of training rows decides which.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, fields, replace
from functools import lru_cache, reduce
from typing import NamedTuple, get_args

import numpy as np
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from stockwright.functions.numbers import double
from stockwright.models import binned, branches
from stockwright.models.boosting import BoostedTrees, train_boosted_trees
from stockwright.models.branches import BranchTable
from stockwright.models.design import Design
from stockwright.operators.partial_sums import aggregate_partial_sums
from stockwright.operators.splits import random_sample
from stockwright.session import (
    map_concurrently,
    get_driver_heap_bytes,
    create_small_dataframe,
)
from stockwright.sources.storage import (
    materialize,
    read_json,
    shared_folder,
    new_work_folder_path,
    write_json,
    materialize_as_parquet,
)

Model = RandomForestRegressionModel | GBTRegressionModel | BoostedTrees | BranchTable

_MAX_MLLIB_BOOSTING_ROWS = 500_000
_MAX_MLLIB_FOREST_ROWS = 10_000
_SHUFFLED_BYTES_PER_GROVE = 6_000_000_000
_SUBFORESTS = 8
_GROVES_PER_PASS = 8
_NODES_PER_SUBFOREST = 250_000
_NODES_PER_BATCH = 2_000_000
_BYTES_PER_NODE = 400
_MAX_CONCURRENT_FITS = 64
_PASSES_PER_CHECKPOINT = 40
_MAX_ROWS_PER_PARTITION = 500_000
_MODEL_CLASSES = {kind.__name__: kind for kind in get_args(Model)}
# Decimal sums are exact, so a prediction does not depend on how the groves are dealt into waves.
_EXACT_DECIMAL_TYPE = "DECIMAL(37, 15)"


@dataclass(frozen=True)
class ForestSettings:
    """Only ``min_leaf`` stops a tree; ``max_depth`` is the most that MLlib can represent.

    A forest thus grows with its training rows. With ``max_rows``, its trees are grown on a random,
    repeatable sample of at most that many, while its terms still come from all of them.

    Two budgets count nodes, of about 400 bytes each, and have no effect on any result.
    ``growing_nodes`` bounds the groves that are fitted at once. They live on the submitting
    machine, and by default get a third of its heap. ``wave_nodes`` bounds those that are applied
    at once, which every executor must hold. A forest on over 10,000 rows needs neither, as tasks
    grow and apply it branch by branch.

    ``forest_store`` names a shared folder that keeps every finished grove, and changes no result
    either. A fit that was stopped carries on from there, and one on the same training rows and
    settings grows nothing, so new lanes or live shipments cost only their scoring.
    """

    trees: int = 400
    min_leaf: int = 5
    features_per_split: str = "sqrt"
    max_depth: int = 30
    max_bins: int = 64
    seed: int = 7
    max_rows: int | None = None
    growing_nodes: int | None = None
    wave_nodes: int = _NODES_PER_BATCH
    forest_store: str | None = None

    def __post_init__(self):
        counts = (
            self.trees,
            self.min_leaf,
            self.max_rows,
            self.growing_nodes,
            self.wave_nodes,
        )
        if any(count is not None and count < 1 for count in counts):
            raise ValueError(f"Counts must be at least 1: {self}")


@dataclass(frozen=True)
class BoostingSettings:
    """``rate`` is the share of the remaining error that each tree corrects."""

    trees: int = 400
    rate: float = 0.05
    depth: int = 3
    subsample: float = 0.9
    max_bins: int = 256
    seed: int = 7


@dataclass(frozen=True)
class Grove:
    """Some of an ensemble's trees: a model, or the folder in which it is stored."""

    source: Model | str
    kind: str
    trees: int
    nodes: int
    importances: list[float]

    @classmethod
    def of(cls, model: RandomForestRegressionModel | GBTRegressionModel) -> Grove:
        importances = model.featureImportances.toArray().tolist()
        return cls(
            model,
            type(model).__name__,
            model.getNumTrees,
            model.totalNumNodes,
            importances,
        )

    def model(self) -> Model:
        is_stored = isinstance(self.source, str)
        return _MODEL_CLASSES[self.kind].load(self.source) if is_stored else self.source

    def stored_in(self, folder: str) -> Grove:
        self.model().save(folder)
        return replace(self, source=folder)


@dataclass(frozen=True)
class SubforestStore:
    """A folder with the finished groves of one forest, by their numbers.

    Every attempt writes a folder of its own, which counts once a control file names it. So a stop
    never leaves part of a grove in use, and nothing has to be deleted.
    """

    spark: SparkSession
    folder: str

    def find(self, number: int) -> Grove | None:
        listed = read_json(self.spark, f"{self.folder}/grove-{number}.json")
        return listed and Grove(
            **listed | {"source": f"{self.folder}/{listed['source']}"}
        )

    def keep(self, number: int, grove: Grove) -> Grove:
        name = f"grove-{number}-{uuid.uuid4().hex[:8]}"
        stored = grove.stored_in(f"{self.folder}/{name}")
        listed = asdict(replace(stored, source=name))
        write_json(self.spark, f"{self.folder}/grove-{number}.json", listed)
        return stored


class Cases(NamedTuple):
    """Rows to predict, the column to add, and whether an unseen level counts as the first."""

    rows: DataFrame
    name: str
    unseen_as_first: bool = False


@dataclass(frozen=True)
class TreeEnsemble:
    """Groves whose predictions are averaged by tree count; none without training rows.

    ``design`` describes all training rows, of which ``fitted_rows`` went into the trees. The
    ``idle_terms``, given by their places, were zero in all of those and are hidden from the trees.
    """

    design: Design
    groves: list[Grove]
    fitted_rows: int = 0
    wave_nodes: int = _NODES_PER_BATCH
    idle_terms: Sequence[int] = ()

    @property
    def waves(self) -> list[list[Grove]]:
        """The groves in sets of at most ``wave_nodes`` nodes; a larger grove is a wave alone."""
        waves, room = [], 0
        for grove in self.groves:
            if grove.nodes > room:
                waves.append([])
                room = self.wave_nodes
            waves[-1].append(grove)
            room -= grove.nodes
        return waves

    @property
    def _in_branches(self) -> bool:
        return self.groves[0].kind == BranchTable.__name__

    def predict(
        self, df: DataFrame, name: str, unseen_as_first: bool = False
    ) -> DataFrame:
        """Add the prediction; null for an incomplete row and, unless allowed, an unseen level."""
        return self.predict_together(Cases(df, name, unseen_as_first))[0]

    def predict_together(self, *tables: Cases) -> list[DataFrame]:
        """``predict`` for several tables, with every grove read and broadcast only once.

        The full rows are written at most once, however many waves there are.
        """
        if not self.groves:
            return [
                cases.rows.selectExpr("*", f"double(NULL) AS {cases.name}")
                for cases in tables
            ]
        each = (self._encoded(cases, f"_row_{n}") for n, cases in enumerate(tables))
        encoded = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), each)
        if self._in_branches or len(self.waves) > 1:
            scored = self._summed_in_waves(encoded)
        else:
            scored = _with_prediction_sum(encoded, self.groves)
            # Unless stored, each of a chain of predictions would hold a Python worker per task.
            in_python = self.groves[0].kind == BoostedTrees.__name__
            scored = (
                materialize_as_parquet(scored)
                if len(tables) > 1 or in_python
                else scored
            )
        mean = f"IF(_allowed, double(_sum) / {sum(grove.trees for grove in self.groves)}, NULL)"
        return [
            scored.filter(f"_row_{n} IS NOT NULL").selectExpr(
                f"_row_{n}.*", f"{mean} AS {name}"
            )
            for n, (_, name, _) in enumerate(tables)
        ]

    def _encoded(self, cases: Cases, row_column: str) -> DataFrame:
        allowed = "complete" if cases.unseen_as_first else "complete AND known_levels"
        return self.design.encode(cases.rows).select(
            struct(*(f"`{column}`" for column in cases.rows.columns)).alias(row_column),
            expr(allowed).alias("_allowed"),
            _build_feature_vector(self.design, self.idle_terms).alias("_features"),
        )

    def _summed_in_waves(self, encoded: DataFrame) -> DataFrame:
        """Store the rows under ids. A wave reads only their features and gives an id and a sum."""
        rows = materialize_as_parquet(
            encoded.withColumn("_id", monotonically_increasing_id())
        )
        features = rows.filter("_allowed").select("_id", "_features")
        if self._in_branches:
            tables = [grove.model() for grove in self.groves]
            sums = branches.sum_leaf_predictions(
                tables, sum(grove.trees for grove in self.groves), features
            )
        else:
            sums = aggregate_partial_sums(
                (_with_prediction_sum(features, wave) for wave in self.waves),
                "_id",
                "_sum",
            )
        return rows.join(sums, "_id", "left")

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Each term's share of the impurity reduction, 0 if unused, ranked; ties go by name."""
        shares = np.zeros(len(self.design.terms))
        seen = np.delete(np.arange(len(shares)), list(self.idle_terms))
        for grove in self.groves:
            shares[seen] += grove.trees * np.array(grove.importances)
        shares = (shares / (shares.sum() or 1)).round(4).tolist()
        ranked = sorted(
            zip(self.design.terms, shares, strict=True), key=lambda x: (-x[1], x[0])
        )
        rows = [(term, share, rank) for rank, (term, share) in enumerate(ranked, 1)]
        return create_small_dataframe(
            spark, rows, "feature string, importance double, rank int"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Store the model, with its levels, in a new folder."""
        groves = [
            grove.stored_in(f"{folder}/part-{n}") for n, grove in enumerate(self.groves)
        ]
        write_json(spark, f"{folder}/model.json", asdict(replace(self, groves=groves)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeEnsemble:
        """Open a model that ``save`` stored. Its groves are read when they are applied."""
        stored = read_json(spark, f"{folder}/model.json")
        if stored is None:
            raise FileNotFoundError(f"{folder} holds no model")
        listed = enumerate(stored["groves"])
        groves = [
            Grove(**grove | {"source": f"{folder}/part-{n}"}) for n, grove in listed
        ]
        plain = {
            field.name: stored[field.name]
            for field in fields(cls)
            if field.name in stored
        }
        return cls(**plain | {"design": Design(**stored["design"]), "groves": groves})


def _with_prediction_sum(rows: DataFrame, groves: Sequence[Grove]) -> DataFrame:
    """Add ``_sum``, the total of what all trees of these groves predict from ``_features``."""
    models = map_concurrently(rows.sparkSession, Grove.model, groves)
    rows = rows.withColumn("_sum", lit(0).cast(_EXACT_DECIMAL_TYPE))
    for grove, model in zip(groves, models, strict=True):
        share = f"CAST({double(grove.trees)} * _prediction AS {_EXACT_DECIMAL_TYPE})"
        total = f"CAST(_sum + {share} AS {_EXACT_DECIMAL_TYPE}) AS _sum"
        rows = model.transform(rows).selectExpr("* EXCEPT (_sum, _prediction)", total)
    return rows


def _build_feature_vector(design: Design, idle_terms: Sequence[int]) -> Column:
    """Vectors cannot hold nulls, so an incomplete row gets zeros; its prediction is discarded."""
    zeros = f"array_repeat(0D, {len(design.terms) - len(idle_terms)})"
    return array_to_vector(
        expr(f"IF(complete, {design.features(set(idle_terms))}, {zeros})")
    )


def _partitions(rows: int, rows_per_task: int) -> int:
    """Every partition ships its own histograms, so their number grows with the square root of the
    rows until they are full."""
    return math.ceil(
        max(math.sqrt(rows / rows_per_task), rows / _MAX_ROWS_PER_PARTITION)
    )


def _build_training_examples(
    rows: DataFrame,
    design: Design,
    label: str,
    keys: Sequence[str],
    partitions: int,
    idle_terms: Sequence[int] = (),
) -> DataFrame:
    """Training vectors in a layout that depends on the rows alone, as MLlib samples by position."""
    needed = rows.select(
        *dict.fromkeys([*keys, *design.numeric, *design.levels, label])
    )
    laid_out = needed.repartition(partitions, *keys).sortWithinPartitions(*keys)
    return materialize(
        design.encode(laid_out).select(
            _build_feature_vector(design, idle_terms).alias("_features"),
            expr(f"double({label}) AS label"),
        )
    )


def _build_binned_blocks(
    rows: DataFrame,
    count: int,
    design: Design,
    label: str,
    keys: Sequence[str],
    max_bins: int,
    idle_terms: Sequence[int] = (),
) -> tuple[RDD[binned.Block], float, binned.Edges]:
    """All ``count`` rows as cached blocks, with the step of their labels and their bins' edges."""
    needed = rows.select(
        *dict.fromkeys([*keys, *design.numeric, *design.levels, label])
    )
    edges = binned.compute_bin_edges(needed, count, design.numeric, max_bins)
    edges += [[0.5]] * (len(design.terms) - len(idle_terms) - len(edges))
    features = expr(design.features(set(idle_terms)))
    return (
        *binned.build_training_blocks(
            design.encode(needed), count, features, label, edges
        ),
        edges,
    )


class GrowthPlan(NamedTuple):
    """How a forest is grown. Only ``partitions`` and ``groves`` shape its trees, and they depend
    on neither the cluster nor the budgets."""

    partitions: int
    groves: int
    concurrent_fits: int
    shelved: bool

    @classmethod
    def of(
        cls, rows: int, settings: ForestSettings, heap: int, cores: int
    ) -> GrowthPlan:
        """Fit as many groves at once as keep the ``cores`` busy and as the ``heap`` can hold."""
        partitions = _partitions(rows, rows_per_task=50_000)
        nodes_per_tree = 2 * math.ceil(rows / settings.min_leaf)
        nodes = settings.trees * nodes_per_tree
        groves = min(
            max(_SUBFORESTS, math.ceil(nodes / _NODES_PER_SUBFOREST)), settings.trees
        )
        budget = settings.growing_nodes or heap // 3 // _BYTES_PER_NODE
        by_memory = max(
            budget // (nodes_per_tree * math.ceil(settings.trees / groves)), 1
        )
        by_cores = max(math.ceil(cores / partitions), _SUBFORESTS)
        fits = min(groves, by_memory, by_cores, _MAX_CONCURRENT_FITS)
        return cls(partitions, groves, fits, shelved=nodes > budget)

    @classmethod
    def in_branches(cls, rows: int, terms: int, trees: int) -> GrowthPlan:
        """One grove at a time, each with a bounded shuffle. MLlib gets no partitions."""
        groves = math.ceil(trees * rows * (terms + 8) / _SHUFFLED_BYTES_PER_GROVE)
        return cls(0, min(groves, trees), 1, shelved=False)


def sample_forest_rows(
    rows: DataFrame, key: str, settings: ForestSettings
) -> DataFrame:
    """The rows on which ``fit_forest`` grows its trees."""
    if settings.max_rows is None:
        return rows
    return random_sample(rows, key, settings.max_rows, settings.seed + 1)


def _fingerprint_forest(
    sample: DataFrame, design: Design, settings: ForestSettings, plan: GrowthPlan
) -> str:
    """A name for all that shapes the trees, in whatever order the sampled rows come."""
    rows = sample.agg(F.sum(xxhash64(*sample.columns).cast("decimal(20)"))).first()[0]
    shaping = replace(
        settings, max_rows=None, growing_nodes=None, wave_nodes=1, forest_store=None
    )
    layout = plan.partitions, plan.groves, sample.sparkSession.version
    described = repr((rows, sample.columns, design.levels, shaping, layout))
    return hashlib.sha256(described.encode()).hexdigest()[:32]


def _resolve_features_per_split(settings: ForestSettings, terms: int) -> int:
    """What ``features_per_split`` means to MLlib: a rule's name, a count or a share."""
    rule = settings.features_per_split.lower()
    named = {
        "all": terms,
        "sqrt": terms**0.5,
        "log2": math.log2(terms),
        "onethird": terms / 3,
    }
    named["auto"] = named["all" if settings.trees == 1 else "onethird"]
    wanted = (
        named[rule]
        if rule in named
        else int(rule) if rule.isdigit() else float(rule) * terms
    )
    return min(max(math.ceil(wanted), 1), terms)


@contextmanager
def _mllib_grower(
    sample: DataFrame,
    forest: TreeEnsemble,
    label: str,
    key: str,
    settings: ForestSettings,
    plan: GrowthPlan,
) -> Iterator[Callable[[int], Grove]]:
    examples = _build_training_examples(
        sample, forest.design, label, [key], plan.partitions, forest.idle_terms
    )

    def grow(grove: int) -> Grove:
        learner = RandomForestRegressor(
            featuresCol="_features",
            predictionCol="_prediction",
            numTrees=len(range(grove, settings.trees, plan.groves)),
            minInstancesPerNode=settings.min_leaf,
            featureSubsetStrategy=settings.features_per_split,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            cacheNodeIds=True,
            checkpointInterval=_PASSES_PER_CHECKPOINT,
            # MLlib adds the partition number to the seed, so the groves' seeds must lie far apart.
            seed=settings.seed + (grove << 32),
        )
        return Grove.of(learner.fit(examples))

    yield grow


@contextmanager
def _branch_grower(
    sample: DataFrame,
    forest: TreeEnsemble,
    label: str,
    key: str,
    settings: ForestSettings,
    plan: GrowthPlan,
) -> Iterator[Callable[[int], Grove]]:
    spark = sample.sparkSession
    count = forest.fitted_rows
    blocks, step, edges = _build_binned_blocks(
        sample, count, forest.design, label, [key], settings.max_bins, forest.idle_terms
    )
    largest = sample.selectExpr(f"max(abs(double({label})))").first()[0] + step
    per_split = _resolve_features_per_split(settings, len(edges))
    rules = branches.Rules(
        edges, per_split, settings.min_leaf, settings.max_depth, settings.seed
    )

    @lru_cache(maxsize=1)
    def started(batch: int) -> branches.Trunks:
        """First splits shuffle no rows, so several groves can share the passes that find them."""
        trees = [
            n
            for n in range(settings.trees)
            if n % plan.groves // _GROVES_PER_PASS == batch
        ]
        return branches.split_crowded(blocks, count, trees, rules)

    def grow(grove: int) -> Grove:
        trees = range(grove, settings.trees, plan.groves)
        tops = started(grove // _GROVES_PER_PASS)
        table = BranchTable(new_work_folder_path(spark, "branches"), edges, largest)
        nodes, importances = branches.grow_trees(
            spark, blocks, count, trees, tops, rules, table
        )
        return Grove(table.folder, BranchTable.__name__, len(trees), nodes, importances)

    try:
        yield grow
    finally:
        blocks.unpersist()


def fit_forest(
    rows: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    label: str,
    key: str,
    settings: ForestSettings,
) -> TreeEnsemble:
    """A random forest on complete rows that ``key`` identifies.

    On a 0/1 label this is a classifier: variance picks the splits that Gini impurity would, and a
    leaf's mean is its probability. Trees are independent, so they are grown as several groves side
    by side, which keeps executors busy while one grove's splits are being chosen. Unless they all
    fit in memory, each finished grove moves to the shared folder. With a ``forest_store`` it always
    moves there, and only the groves that the store lacks are grown. MLlib collects a split for
    every node, so above 10,000 rows the trees are grown as ``branches`` on the executors instead.

    Every level of the rows becomes a term. One that ``forest_sample`` misses has no importance,
    and its rows are predicted like those of the first level. MLlib is not shown such terms, as it
    ends a branch wherever the few terms that it draws for a split are all constant.
    """
    spark, rows = rows.sparkSession, materialize(rows)
    design = Design.fit(rows, numeric, categorical)
    if design.rows == 0:
        return TreeEnsemble(design, [])
    fitted_rows = min(design.rows, settings.max_rows or design.rows)
    cores = spark.sparkContext.defaultParallelism
    plan, grower = (
        GrowthPlan.of(fitted_rows, settings, get_driver_heap_bytes(spark), cores),
        _mllib_grower,
    )
    if fitted_rows > _MAX_MLLIB_FOREST_ROWS:
        plan = GrowthPlan.in_branches(fitted_rows, len(design.terms), settings.trees)
        grower = _branch_grower
    sample = materialize(sample_forest_rows(rows, key, settings))
    idle_terms = design.absent_from(sample) if fitted_rows < design.rows else []

    shelf, finished = (
        SubforestStore(spark, new_work_folder_path(spark, "forest")),
        [None] * plan.groves,
    )
    if settings.forest_store:
        used = sample.select(key, *numeric, *categorical, label)
        name = _fingerprint_forest(used, design, settings, plan)
        shelf = SubforestStore(spark, f"{settings.forest_store}/{name}")
        finished = map_concurrently(spark, shelf.find, range(plan.groves))
    forest = TreeEnsemble(design, [], fitted_rows, settings.wave_nodes, idle_terms)
    if all(finished):
        return replace(forest, groves=finished)

    with grower(sample, forest, label, key, settings, plan) as grow:

        def finish(grove: int) -> Grove:
            if finished[grove]:
                return finished[grove]
            grown = grow(grove)
            return (
                shelf.keep(grove, grown)
                if plan.shelved or settings.forest_store
                else grown
            )

        groves = map_concurrently(
            spark, finish, range(plan.groves), plan.concurrent_fits
        )
    return replace(forest, groves=groves)


def fit_boosting(
    rows: DataFrame,
    numeric: Sequence[str],
    label: str,
    keys: Sequence[str],
    settings: BoostingSettings,
) -> TreeEnsemble:
    """Gradient-boosted trees for squared error, on complete rows that ``keys`` identify."""
    rows = materialize(rows)
    design = Design.unscaled(numeric, rows.count())
    if design.rows == 0:
        return TreeEnsemble(design, [])
    if design.rows > _MAX_MLLIB_BOOSTING_ROWS:
        # Residuals are checkpointed there.
        shared_folder(rows.sparkSession)
        examples = _build_binned_blocks(
            rows, design.rows, design, label, keys, settings.max_bins
        )
        model, gains = train_boosted_trees(*examples, settings)
        nodes = settings.trees * (2 ** (settings.depth + 1) - 1)
        shares = (gains / (gains.sum() or 1)).tolist()
        grove = Grove(model, BoostedTrees.__name__, settings.trees, nodes, shares)
        return TreeEnsemble(design, [grove], design.rows)
    learner = GBTRegressor(
        featuresCol="_features",
        predictionCol="_prediction",
        maxIter=settings.trees,
        # MLlib fits each tree to twice the residual.
        stepSize=settings.rate / 2,
        maxDepth=settings.depth,
        subsamplingRate=settings.subsample,
        maxBins=settings.max_bins,
        seed=settings.seed,
    )
    examples = _build_training_examples(
        rows, design, label, keys, _partitions(design.rows, rows_per_task=8_000)
    )
    return TreeEnsemble(design, [Grove.of(learner.fit(examples))], design.rows)
