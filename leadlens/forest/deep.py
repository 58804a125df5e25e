"""A random forest of unlimited depth, with trees grown in parallel and broadcast for scoring."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.forest.examples import TrainingSample
from leadlens.forest.panels import PackedTrees
from leadlens.forest.settings import MAX_MODEL_BYTES, ForestSettings
from leadlens.forest.sieves import (
    POINTS,
    CoarseFeature,
    can_use_bitsets,
    should_use_bitsets,
    sum_bitset_votes,
    likeness,
    rank_coarse_features,
)
from leadlens.forest.trees import PAIRS_PER_BATCH, FeatureSlots, Trees, grow_trees
from leadlens.functions.matrices import to_lists, to_matrix
from leadlens.functions.scores import THRESHOLD
from leadlens.functions.sql import with_sql_columns, aliased_columns, number_array
from leadlens.operators.encoding import (
    CATEGORIES_COL,
    NUMERIC_VALUES_COL,
    FeatureEncoder,
)
from leadlens.runtime import materialize, parallelism, workspace
from leadlens.sources import files

_NODE_COLUMNS = "first_tree int, slot array<int>, cut array<smallint>, left array<int>, share array<float>"
_NODE_BYTES = 14
_TREES_PER_TASK = 50

# A chunk of trees is flushed when it reaches either limit.
_TREES_PER_PIECE = 25
_NODES_PER_PIECE = 2**20

_BYTES_PER_BLOCK = 2**21
# Each task loads the whole forest, so it needs enough rows to amortize that cost.
_LEAST_ROWS_PER_TASK = 100_000
_MOST_ROWS_PER_TASK = 1_000_000

# CDF of Poisson(1), which models how many times a row appears in a bootstrap sample.
_BOOTSTRAP_STEPS = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(10))
)


@dataclass(frozen=True)
class BinnedExamples:
    """Training rows with `label`, `codes` (a bin or category per feature) and `draws` (bootstrap count per tree)."""

    examples: TrainingSample
    edges: Sequence[Sequence[float]]
    rows: DataFrame

    @classmethod
    def of(cls, examples: TrainingSample, max_bins: int, trees: int) -> BinnedExamples:
        """Bin numeric features by quantile and sample bootstrap counts for the given number of trees."""
        fractions = number_array(
            [step / (max_bins - 1) for step in range(max_bins - 1)]
        )
        numeric_indices = range(len(examples.encoder.numbers))
        quantiles = ", ".join(
            f"array_distinct(percentile({NUMERIC_VALUES_COL}[{i}], {fractions}))"
            for i in numeric_indices
        )
        edges = examples.rows.selectExpr(f"array({quantiles})", "count(*)").collect()[
            0
        ][0]
        hashes_sql = (
            f"transform(sequence(0, {trees - 1}), tree -> xxhash64(_key, tree))"
        )
        when_clauses = (
            f"WHEN lot < {int((p - 0.5) * 2**64)}L THEN {count}Y"
            for count, p in enumerate(_BOOTSTRAP_STEPS)
        )
        draws_sql = f"transform({hashes_sql}, lot -> CASE {' '.join(when_clauses)} ELSE {len(_BOOTSTRAP_STEPS)}Y END)"
        rows = examples.rows.selectExpr(
            "_label AS label",
            f"{_bin_codes_sql(edges)} AS codes",
            f"{draws_sql} AS draws",
        )
        return cls(examples, edges, materialize(rows))

    def traits(self, row_count: int) -> list[CoarseFeature]:
        """Return the features to sort `row_count` rows by before scoring, or an empty list if it would not help."""
        slots = _build_slots(self.examples.encoder, self.edges)
        if not can_use_bitsets(row_count, slots):
            return []
        exploded = self.rows.selectExpr(
            "label", "posexplode(codes) AS (column_no, code)"
        )
        counts = exploded.groupBy("column_no", "code").agg(
            *aliased_columns(row_count="count(*)", buyers="sum(label)")
        )
        return rank_coarse_features(np.array(counts.collect()), slots)


@dataclass(frozen=True)
class BinnedRows:
    """Rows binned once for scoring by many forests, sorted by similarity into `blocks` of about one byte per value."""

    blocks: DataFrame

    @classmethod
    def of(
        cls,
        encoded: DataFrame,
        group_sql: str,
        like: BinnedExamples,
        row_count: int,
        traits: Sequence[CoarseFeature] = (),
    ) -> BinnedRows:
        """Bin encoded rows using the edges of `like`. `group_sql` must give a grouping key from 0 to 127.

        `traits` are the leading sort keys. The sort order affects only scoring speed.
        """
        task_fn = partial(
            _bin_features_task,
            like.edges,
            _build_slots(like.examples.encoder, like.edges),
            traits,
        )
        rows = encoded.selectExpr(
            f"tinyint({group_sql}) AS group_no", NUMERIC_VALUES_COL, CATEGORIES_COL
        )
        parallel_tasks = min(
            math.ceil(row_count / _LEAST_ROWS_PER_TASK),
            parallelism(encoded.sparkSession),
        )
        num_tasks = max(1, parallel_tasks, math.ceil(row_count / _MOST_ROWS_PER_TASK))
        binned = rows.mapInArrow(
            task_fn, "likeness bigint, lot bigint, group_no tinyint, codes binary"
        )
        with workspace(encoded.sparkSession, "binned-rows") as store:
            # Sampling range bounds takes an extra pass. `lot` salts skewed keys to spread them across partitions.
            partitioned = (
                store(binned) if num_tasks > 1 else binned
            ).repartitionByRange(num_tasks, "likeness", "lot")
            ordered = partitioned.sortWithinPartitions("likeness").select(
                "group_no", "codes"
            )
            return cls(
                materialize(
                    ordered.mapInArrow(
                        _pack_blocks_task, "group_nos binary, codes binary"
                    )
                )
            )


@dataclass(frozen=True)
class DeepForest:
    """A fitted forest: bin edges and a `trees` DataFrame holding the nodes of a few trees per row.

    The DataFrame stays on the executors. The driver fetches and broadcasts one chunk at a time.
    """

    settings: ForestSettings
    encoder: FeatureEncoder
    edges: Sequence[Sequence[float]]
    trees: DataFrame

    @classmethod
    def fit(cls, examples: TrainingSample, settings: ForestSettings) -> DeepForest:
        """Fit a forest with class-weighted rows."""
        cached = cls.from_binned(
            BinnedExamples.of(examples, settings.max_bins, settings.n_estimators),
            settings,
        )
        try:
            return replace(cached, trees=materialize(cached.trees))
        finally:
            cached.release()

    @classmethod
    def from_binned(
        cls, binned: BinnedExamples, settings: ForestSettings
    ) -> DeepForest:
        """Like `fit`, but on binned examples shared by several forests. The trees are cached until `release`."""
        examples = binned.examples
        num_trees = settings.n_estimators
        max_leaves = min(
            math.ceil(examples.count / settings.min_samples_leaf),
            2 ** (settings.max_depth or 62),
        )
        # A bootstrap sample covers under 70% of the rows, and a tree has fewer than two nodes per leaf.
        if (
            num_trees * 2 * min(max_leaves, 0.7 * examples.count) * _NODE_BYTES
            > MAX_MODEL_BYTES
        ):
            raise ValueError(
                f"This forest could exceed {MAX_MODEL_BYTES} bytes; lower its max_rows: {settings}."
            )
        num_tasks = math.ceil(num_trees / _TREES_PER_TASK)
        trees_per_task = math.ceil(num_trees / num_tasks)
        replicated = with_sql_columns(
            binned.rows,
            {"first_tree": f"explode(sequence(0, {num_trees - 1}, {trees_per_task}))"},
        )
        replicated = with_sql_columns(
            replicated,
            {
                "draws": f"slice(draws, first_tree + 1, least({trees_per_task}, {num_trees} - first_tree))"
            },
        )
        buyer_weight = examples.balance.weight(1) / examples.balance.weight(0)
        task_fn = partial(
            _grow_trees_task,
            _build_slots(examples.encoder, binned.edges),
            settings,
            buyer_weight,
            examples.seed,
        )
        trees = replicated.repartitionById(
            num_tasks, F.expr(f"int(first_tree DIV {trees_per_task})")
        ).mapInArrow(task_fn, _NODE_COLUMNS)
        trees.persist(StorageLevel.DISK_ONLY).write.format("noop").mode("append").save()
        return cls(settings, examples.encoder, binned.edges, trees)

    @property
    def nodes(self) -> pa.Table:
        """The full `trees` DataFrame collected to the driver, for inspection."""
        return self.trees.toArrow().sort_by("first_tree")

    def _broadcast(self, lay_out: Callable[[list[Trees]], Sequence]) -> list[Broadcast]:
        """Convert each chunk of trees to plain arrays with `lay_out` and broadcast it."""
        sc = self.trees.sparkSession.sparkContext
        chunks = self.trees.mapInArrow(
            partial(_chunk_trees_task, lay_out), "first_tree int, piece binary"
        )
        broadcasts = {
            first_tree: sc.broadcast(pickle.loads(chunk))
            for first_tree, chunk in chunks.toLocalIterator()
        }
        return [broadcasts[first_tree] for first_tree in sorted(broadcasts)]

    @cached_property
    def _shared_nodes(self) -> list[Broadcast]:
        return self._broadcast(lambda chunk: list(map(tuple, chunk)))

    @cached_property
    def _shared_panels(self) -> list[Broadcast]:
        return self._broadcast(lambda chunk: tuple(PackedTrees.of(chunk)))

    def score(self, encoded: DataFrame) -> DataFrame:
        """Add `probability` to encoded rows, without a shuffle."""
        broadcasts = self._shared_panels
        edges = self.edges
        num_trees = self.settings.n_estimators
        slots = _build_slots(self.encoder, edges)

        def predict_probability(numbers: pa.Array, categories: pa.Array) -> pa.Array:
            codes = _build_code_matrix(numbers, categories, edges, slots)
            return pa.array(
                sum(
                    PackedTrees(*broadcast.value).votes(codes, slots)
                    for broadcast in broadcasts
                )
                / num_trees
            )

        return encoded.withColumn(
            "probability",
            F.arrow_udf(predict_probability, "double")(
                NUMERIC_VALUES_COL, CATEGORIES_COL
            ),
        )

    def count_predictions(self, rows: BinnedRows) -> DataFrame:
        """Return `row_count` and the number of `predicted` buyers per `group_no`, matching `score` exactly."""
        task_fn = partial(
            _count_predictions_task,
            self._shared_panels,
            self.settings.n_estimators,
            _build_slots(self.encoder, self.edges),
        )
        counts = rows.blocks.mapInArrow(
            task_fn, "group_no bigint, row_count bigint, predicted bigint"
        )
        return counts.groupBy("group_no").agg(
            *aliased_columns(row_count="sum(row_count)", predicted="sum(predicted)")
        )

    def explain(self, encoded: DataFrame) -> DataFrame:
        """Like `score`, but also add `base_probability` and the `contributions` of the encoder's features."""
        broadcasts = self._shared_nodes
        edges = self.edges
        num_trees = self.settings.n_estimators
        slots = _build_slots(self.encoder, edges)
        root_values_sql = "explode(slice(share, 1, size(share) - 2 * size(array_remove(`left`, 0)))) AS share"
        base_probability = (
            self.trees.selectExpr(root_values_sql).selectExpr("sum(share)").first()[0]
            / num_trees
        )

        def compute_contributions(numbers: pa.Array, categories: pa.Array) -> pa.Array:
            codes = _build_code_matrix(numbers, categories, edges, slots)
            tree_groups = (
                Trees(*arrays) for broadcast in broadcasts for arrays in broadcast.value
            )
            return to_lists(
                sum(trees.contributions(codes, slots) for trees in tree_groups)
                / num_trees
            )

        contributions = F.arrow_udf(compute_contributions, "array<double>")(
            NUMERIC_VALUES_COL, CATEGORIES_COL
        )
        return self.score(encoded).withColumns(
            {
                "base_probability": F.lit(float(base_probability)),
                "contributions": contributions,
            }
        )

    def release(self) -> None:
        """Unpersist the trees and destroy the broadcasts. Earlier `score` results can no longer be computed."""
        self.trees.unpersist()
        for name in ("_shared_nodes", "_shared_panels"):
            for broadcast in self.__dict__.pop(name, ()):
                broadcast.destroy()

    def save(self, path: str) -> None:
        """Write the nodes as Parquet, and the settings and bin edges as JSON."""
        spark = self.trees.sparkSession
        # Rows are large, so Parquet must check its page size after each one.
        writer = self.trees.write.option("parquet.page.size.row.check.min", 1)
        writer.parquet(f"{path}/nodes")
        files.write_json_document(
            spark,
            f"{path}/forest.json",
            {"settings": asdict(self.settings), "edges": self.edges},
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, encoder: FeatureEncoder
    ) -> DeepForest:
        """Load a forest written by `save`."""
        metadata = files.read_json_document(spark, f"{path}/forest.json")
        trees = spark.read.schema(_NODE_COLUMNS).parquet(f"{path}/nodes")
        return cls(
            ForestSettings(**metadata["settings"]), encoder, metadata["edges"], trees
        )


def _bin_codes_sql(edges: Sequence[Sequence[float]]) -> str:
    """Build SQL for a row's codes: each numeric bin index (the number of edges exceeded), then the categories."""
    bins = [
        f"size(filter({number_array(feature_edges)}, edge -> edge < {NUMERIC_VALUES_COL}[{i}]))"
        for i, feature_edges in enumerate(edges)
    ]
    return f"concat(CAST(array({', '.join(bins)}) AS array<int>), {CATEGORIES_COL})"


def _build_slots(
    encoder: FeatureEncoder, edges: Sequence[Sequence[float]]
) -> FeatureSlots:
    return FeatureSlots.of(
        [len(feature_edges) for feature_edges in edges],
        [feature.size for feature in encoder.texts],
    )


def _build_code_matrix(
    numbers: pa.Array,
    categories: pa.Array,
    edges: Sequence[Sequence[float]],
    slots: FeatureSlots,
) -> np.ndarray:
    bins = map(np.searchsorted, edges, to_matrix(numbers).T)
    return np.column_stack([*bins, to_matrix(categories)]).astype(
        slots.low.dtype, order="C"
    )


def _unpack_trees(batch: pa.RecordBatch) -> Iterator[Trees]:
    for columns in zip(*(batch[name] for name in Trees._fields)):
        yield Trees(*(column.values.to_numpy() for column in columns))


def _bin_features_task(
    edges: Sequence[Sequence[float]],
    slots: FeatureSlots,
    traits: Sequence[CoarseFeature],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bin each encoded row's features into a byte string of codes and add its sort keys."""
    for batch in filter(len, batches):
        codes = _build_code_matrix(
            batch[NUMERIC_VALUES_COL], batch[CATEGORIES_COL], edges, slots
        )
        binary_codes = pa.Array.from_buffers(
            pa.binary(codes[0].nbytes), len(codes), [None, pa.py_buffer(codes)]
        )
        sort_keys = {
            "likeness": likeness(codes, slots, traits),
            "lot": np.arange(len(codes)),
        }
        yield pa.record_batch(
            {
                **sort_keys,
                "group_no": batch["group_no"],
                "codes": binary_codes.cast(pa.binary()),
            }
        )


def _pack_blocks_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the rows' group numbers and codes into binary blocks."""
    group_nos, codes = bytearray(), bytearray()
    for batch in filter(len, batches):
        group_nos += batch["group_no"].to_numpy().tobytes()
        codes += b"".join(batch["codes"].to_numpy(zero_copy_only=False))
        if len(codes) >= _BYTES_PER_BLOCK:
            yield pa.record_batch(
                {"group_nos": [bytes(group_nos)], "codes": [bytes(codes)]}
            )
            group_nos, codes = bytearray(), bytearray()
    if codes:
        yield pa.record_batch(
            {"group_nos": [bytes(group_nos)], "codes": [bytes(codes)]}
        )


def _count_predictions_task(
    panels: Sequence[Broadcast],
    trees: int,
    slots: FeatureSlots,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count rows and predicted buyers per group for each batch of blocks."""
    for batch in filter(len, batches):
        group_nos = np.frombuffer(b"".join(batch["group_nos"].to_pylist()), np.int8)
        codes = np.frombuffer(
            b"".join(batch["codes"].to_pylist()), slots.low.dtype
        ).reshape(len(group_nos), -1)
        predictions = _predict_with_bitsets(
            [PackedTrees(*broadcast.value) for broadcast in panels], trees, codes, slots
        )
        row_counts = np.bincount(group_nos)
        groups = np.flatnonzero(row_counts)
        positive_counts = np.bincount(group_nos[predictions], minlength=len(row_counts))
        yield pa.record_batch(
            {
                "group_no": groups,
                "row_count": row_counts[groups],
                "predicted": positive_counts[groups],
            }
        )


def _predict_with_bitsets(
    panels: Sequence[PackedTrees], trees: int, codes: np.ndarray, slots: FeatureSlots
) -> np.ndarray:
    """Return the same result as `_predict`, but faster when adjacent rows are similar.

    Quantized votes decide a row once neither rounding error nor the remaining trees could change its
    prediction. The few rows that end too close to the threshold fall back to exact votes.
    """
    if not should_use_bitsets(panels[0], codes, slots):
        return _predict(panels, trees, codes, slots)
    predictions, undecided, num_evaluated = (
        np.zeros(len(codes), bool),
        np.arange(len(codes)),
        0,
    )
    margin, pending = np.full(len(codes), -THRESHOLD * POINTS * trees), []
    for packed_trees in panels:
        pending.append(packed_trees)
        num_evaluated += packed_trees.size
        # Too few trees so far to decide any row.
        if num_evaluated <= min(THRESHOLD, 1 - THRESHOLD) * trees:
            continue
        margin += sum_bitset_votes(pending, codes, slots)
        pending.clear()
        is_above = margin > num_evaluated / 2
        is_below = margin < -num_evaluated / 2 - (trees - num_evaluated) * POINTS
        if (is_decided := is_above | is_below).any():
            predictions[undecided[is_above]], remaining_rows = True, np.flatnonzero(
                ~is_decided
            )
            undecided, margin, codes = (
                values.take(remaining_rows, axis=0)
                for values in (undecided, margin, codes)
            )
        if not len(undecided):
            return predictions
    predictions[undecided] = _predict(panels, trees, codes, slots)
    return predictions


def _predict(
    panels: Iterable[PackedTrees], trees: int, codes: np.ndarray, slots: FeatureSlots
) -> np.ndarray:
    """Return whether each row's mean vote exceeds the threshold.

    Votes are in [0, 1], so a row exits early once the remaining trees cannot change its prediction.
    """
    votes = np.zeros(len(codes))
    undecided = np.arange(len(codes))
    remaining_trees = trees
    for packed_trees in panels:
        votes[undecided] = partial_votes = votes[undecided] + packed_trees.votes(
            codes.take(undecided, axis=0), slots
        )
        remaining_trees -= packed_trees.size
        undecided = undecided[
            (partial_votes / trees <= THRESHOLD)
            & ((partial_votes + remaining_trees) / trees > THRESHOLD)
        ]
        if not len(undecided):
            break
    return votes / trees > THRESHOLD


def _chunk_trees_task(
    lay_out: Callable[[list[Trees]], Sequence], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group rows of trees into serialized chunks of bounded size."""
    chunk: dict[int, Trees] = {}

    def serialize_chunk() -> pa.RecordBatch:
        payload = pickle.dumps(lay_out(list(chunk.values())))
        return pa.record_batch(
            {"first_tree": pa.array([min(chunk)], pa.int32()), "piece": [payload]}
        )

    for batch in batches:
        for first_tree, trees in zip(
            batch["first_tree"].to_pylist(), _unpack_trees(batch)
        ):
            chunk[first_tree] = trees
            num_trees, num_nodes = np.sum(
                [(group.roots, len(group.left)) for group in chunk.values()], axis=0
            )
            if num_trees >= _TREES_PER_PIECE or num_nodes >= _NODES_PER_PIECE:
                yield serialize_chunk()
                chunk.clear()
    if chunk:
        yield serialize_chunk()


def _grow_trees_task(
    slots: FeatureSlots,
    settings: ForestSettings,
    buyer_weight: float,
    seed: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Grow the trees whose bootstrap counts are in this partition. The result is independent of row order."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    first_tree = batches[0]["first_tree"][0].as_py()
    labels = np.concatenate([batch["label"] for batch in batches])
    codes, draws = (
        np.concatenate([to_matrix(batch[name]) for batch in batches])
        for name in ("codes", "draws")
    )
    codes = codes.astype(slots.low.dtype)
    trees_per_batch = math.ceil(PAIRS_PER_BATCH / len(labels))
    for offset in range(0, draws.shape[1], trees_per_batch):
        rng = np.random.default_rng([seed % 2**64, first_tree + offset])
        trees = grow_trees(
            codes,
            labels,
            draws[:, offset : offset + trees_per_batch].T.copy(),
            slots,
            settings,
            buyer_weight,
            rng,
        )
        node_arrays = [
            pa.ListArray.from_arrays([0, len(values)], values) for values in trees
        ]
        yield pa.record_batch(
            [pa.array([first_tree + offset], pa.int32()), *node_arrays],
            ["first_tree", *Trees._fields],
        )
