"""A gradient-boosted tree model with vectorized batch inference inside Spark tasks.

Models have thousands of trees, far more than fit into a generated SQL expression. They are broadcast instead
and applied to Arrow batches with array operations; no Python code runs per row.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yescast.functions.rates import sigmoid
from yescast.functions.sql_text import alias_expr
from yescast.models.inputs import InputLayout
from yescast.operators.calibration import Knots
from yescast.runtime import reliable_checkpoint
from yescast.schema import CLASSIFIER

# A tree is an array of nodes with the root at index 0. Values below the threshold go left, missing values
# follow ``missing_left``, and all other values go right.
NODE = np.dtype(
    [
        ("input_no", "i4"),
        ("threshold", "f8"),
        ("left_no", "i4"),
        ("right_no", "i4"),
        ("missing_left", "?"),
        ("leaf_value", "f8"),
    ]
)
LEAF = -1

# Caps a single model, and all models used in one pass over the data, at 290 MB.
MAX_NODES = 10_000_000


@dataclass(frozen=True, eq=False)
class BoostedModel:
    """A tree ensemble that scores a row as the sigmoid of ``base_margin`` plus its leaf value in each tree.

    ``knots`` define the isotonic calibration; ``slope`` and ``intercept`` define the sigmoid calibration.
    """

    layout: InputLayout
    base_margin: float
    trees: tuple[np.ndarray, ...] = ()
    kind: str = CLASSIFIER
    model_id: int = 0
    knots: Knots = ()
    slope: float | None = None
    intercept: float | None = None

    def __post_init__(self) -> None:
        validate_node_budget(self.n_nodes)

    @property
    def n_nodes(self) -> int:
        return sum(map(len, self.trees))

    def extended(self, trees: Sequence[np.ndarray]) -> BoostedModel:
        """Return a copy with as many of ``trees`` appended as the node budget allows."""
        n_to_add = np.searchsorted(
            np.cumsum(list(map(len, trees))), MAX_NODES - self.n_nodes, "right"
        )
        return replace(self, trees=(*self.trees, *trees[:n_to_add]))

    def first(self, n_trees: int) -> BoostedModel:
        """Return a copy truncated to the first ``n_trees`` trees."""
        return replace(self, trees=self.trees[:n_trees])

    def payload(self) -> dict:
        """Return the data needed for inference, in plain types that executors can unpickle without this package."""
        layout = self.layout
        return {
            "n_inputs": len(layout.inputs),
            "measures": layout.measures,
            "indicators": layout.indicators,
            "others": layout.others,
            "base_margin": self.base_margin,
            "trees": self.trees,
            "shapes": _shared_split_digests(self.trees),
        }

    def score(self, df: DataFrame) -> Column:
        """Return the uncalibrated acceptance rate for each feature row in ``df``."""
        if not self.trees:
            return sigmoid(F.lit(self.base_margin))
        payload_bc = df.sparkSession.sparkContext.broadcast(self.payload())

        @F.arrow_udf("double")
        def margin(features: pa.Array) -> pa.Array:
            *_, margins = iter_staged_margins(
                payload_bc.value, pa.RecordBatch.from_struct_array(features)
            )
            return pa.array(margins)

        return sigmoid(
            margin(F.expr(f"struct({', '.join(feature_columns(df, [self]))})"))
        )


def validate_node_budget(n_nodes: int) -> None:
    if n_nodes > MAX_NODES:
        raise ValueError(f"More than {MAX_NODES:,} tree nodes at once")


def batch_by_node_budget(node_counts: Iterable[int]) -> list[slice]:
    """Split models by node count into one or more contiguous batches that each fit the node budget."""
    batches, batch_nodes = [slice(0, 0)], 0
    for i, n_nodes in enumerate(node_counts):
        validate_node_budget(n_nodes)
        if batch_nodes + n_nodes > MAX_NODES:
            batches.append(slice(i, i))
            batch_nodes = 0
        batches[-1], batch_nodes = (
            slice(batches[-1].start, i + 1),
            batch_nodes + n_nodes,
        )
    return batches


def broadcast_models(spark: SparkSession, models: Sequence[BoostedModel]) -> Broadcast:
    """Validate the total node count and broadcast the model payloads."""
    validate_node_budget(sum(model.n_nodes for model in models))
    return spark.sparkContext.broadcast([model.payload() for model in models])


def with_scores(df: DataFrame, models: Sequence[BoostedModel], name: str) -> DataFrame:
    """Add an array column of all model scores, using one pass per batch of models within the node budget."""
    df = df.withColumn(name, F.array().cast("array<double>"))
    for batch in batch_by_node_budget(model.n_nodes for model in models):
        df = reliable_checkpoint(df) if batch.start else df
        df = df.withColumn(
            name, F.concat(name, F.array(*(model.score(df) for model in models[batch])))
        )
    return df


def score_with_selected_model(
    df: DataFrame, models: Sequence[BoostedModel], model_index: Column
) -> Column:
    """Score each row with the model at the zero-based ``model_index``, or return null if there is no such model."""
    payloads_bc = broadcast_models(df.sparkSession, models)

    @F.arrow_udf("double")
    def margin(indices: pa.Array, features: pa.Array) -> pa.Array:
        indices, margins = indices.fill_null(-1).to_numpy(), np.full(
            len(indices), np.nan
        )
        for index in np.intersect1d(indices, range(len(payloads_bc.value))):
            batch = pa.RecordBatch.from_struct_array(features.filter(indices == index))
            *_, margins[indices == index] = iter_staged_margins(
                payloads_bc.value[index], batch
            )
        return pa.array(margins, from_pandas=True)

    return sigmoid(
        margin(model_index, F.expr(f"struct({', '.join(feature_columns(df, models))})"))
    )


def feature_columns(df: DataFrame, models: Iterable[BoostedModel]) -> list[str]:
    """Return aliased SQL expressions for the columns ``iter_staged_margins`` needs to evaluate all ``models``."""
    sources = {
        name: sql
        for model in models
        for name, sql in model.layout.sources(df.schema).items()
    }
    return [alias_expr(sql, name) for name, sql in sources.items()] or ["0 AS _nothing"]


def make_leaf_node(value: float) -> tuple:
    """Return the ``NODE`` fields for a leaf with the given value."""
    return LEAF, 0.0, LEAF, LEAF, False, value


def iter_staged_margins(
    payload: dict, features: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield a batch's margins after 0, 1, 2, ... trees. The same array is updated in place and yielded each time."""
    inputs = build_input_matrix(payload, features)
    margins = np.full(len(features), float(payload["base_margin"]))
    yield margins
    # Trees with identical splits differ only in their leaf values, so traverse the first and reuse its leaf indices.
    leaf_cache = {}
    for tree, digest in zip(payload["trees"], payload["shapes"], strict=True):
        if (leaf_indices := leaf_cache.get(digest)) is None:
            leaf_indices = (
                _select_leaves(tree, inputs)
                if len(tree) <= 256
                else _descend(tree, inputs)
            )
        if digest:
            leaf_cache = {digest: leaf_indices}
        margins += tree["leaf_value"].take(leaf_indices)
        yield margins


def _shared_split_digests(trees: Sequence[np.ndarray]) -> list[bytes | None]:
    """Return a digest of each tree's splits, or None if no other tree has the same splits."""
    split_fields = [name for name in NODE.names if name != "leaf_value"]
    digests = [
        hashlib.sha256(b"".join(tree[name].tobytes() for name in split_fields)).digest()
        for tree in trees
    ]
    digest_counts = Counter(digests)
    return [digest if digest_counts[digest] > 1 else None for digest in digests]


def build_input_matrix(payload: dict, features: pa.RecordBatch) -> np.ndarray:
    """Build the matrix equivalent of ``InputLayout.vector``, with one row per model input.

    Encoding here means that only a few raw columns have to be sent to the task.
    """
    sentinel_index = payload["n_inputs"]
    inputs = np.zeros((sentinel_index + 1, len(features)))
    for name, column in zip(features.column_names, features.columns, strict=True):
        if name in payload["measures"]:
            inputs[payload["measures"][name]] = column.cast(
                pa.float64(), safe=False
            ).to_numpy(zero_copy_only=False)
        if index_by_category := payload["indicators"].get(name):
            codes = pc.index_in(
                column.cast(pa.string()), pa.array(index_by_category.keys())
            )
            indices = (
                pa.array(index_by_category.values())
                .take(codes)
                .fill_null(payload["others"].get(name, sentinel_index))
            )
            inputs[
                pc.if_else(column.is_valid(), indices, sentinel_index).to_numpy(),
                np.arange(len(features)),
            ] = 1.0
    return inputs


def _select_leaves(tree: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Find leaf indices in a small tree by testing all rows at every split, using wraparound uint8 arithmetic."""
    nodes = tree.tolist()

    def evaluate_subtree(node_index: int) -> np.ndarray:
        input_no, threshold, left_no, right_no, missing_left, _ = nodes[node_index]
        if input_no == LEAF:
            return np.array([node_index], np.uint8)
        # Comparisons with NaN are false, so test for the branch that missing values do not take.
        if missing_left:
            mask = inputs[input_no] >= threshold
            default = evaluate_subtree(left_no)
            other = evaluate_subtree(right_no)
        else:
            mask = inputs[input_no] < threshold
            default = evaluate_subtree(right_no)
            other = evaluate_subtree(left_no)
        return default + mask.view(np.uint8) * (other - default)

    return evaluate_subtree(0)


def _descend(tree: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Find leaf indices in a large tree by traversing it level by level, so the cost grows only with its depth."""
    # Indexing one contiguous array per field is faster than copying a whole node for each row.
    thresholds = tree["threshold"].copy()
    missing_left = tree["missing_left"].copy()
    is_split = tree["input_no"] != LEAF
    input_offsets = tree["input_no"].astype(np.intp) * inputs.shape[1]
    children = np.column_stack([tree["right_no"], tree["left_no"]]).astype(np.intp)
    node_indices = np.zeros(inputs.shape[1], np.intp)
    active_rows = np.flatnonzero(is_split.take(node_indices))
    while len(active_rows):
        nodes = node_indices.take(active_rows)
        values = inputs.take(input_offsets.take(nodes) + active_rows)
        goes_left = (values < thresholds.take(nodes)) | (
            np.isnan(values) & missing_left.take(nodes)
        )
        node_indices[active_rows] = nodes = children.take(2 * nodes + goes_left)
        active_rows = active_rows[is_split.take(nodes)]
    return node_indices
