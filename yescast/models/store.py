"""Model stores: directories with the Parquet tables ``stored_models``, ``tree_nodes`` and ``model_inputs``.

Training publishes a store, which contains everything needed for scoring. If ``model_inputs`` is absent, as for
externally exported models, the input layout is inferred from the input names.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from yescast.models.inputs import InputLayout
from yescast.models.trees import LEAF, NODE, BoostedModel, batch_by_node_budget
from yescast.operators.columns import union_by_name
from yescast.runtime import (
    collect_bounded,
    get_configured_limit,
    parallel_map,
    create_local_df,
    utc_now,
)
from yescast.schema import CLASSIFIER, FOLD, REGRESSOR, TABLE_SCHEMAS
from yescast.sources.files import SharedPath
from yescast.sources.tables import load_table, get_table_path

MAX_MODELS = 10_000

_PUBLISHED_NAME_PATTERN = re.compile(r".+_(\d{8}_\d{4})")


class ModelStore:
    """Reads the models in one directory. Metadata is read eagerly; ``load`` fetches trees on demand."""

    def __init__(self, spark: SparkSession, store_path: str) -> None:
        self._spark, self._folder = spark, store_path
        max_models = get_configured_limit("maxModels", MAX_MODELS)
        rows = collect_bounded(
            load_table(spark, store_path, "stored_models"), max_models, "stored models"
        )
        self.saved_at = {row.model_id: row.saved_at for row in rows}
        layout = None
        if SharedPath(spark, get_table_path(store_path, "model_inputs")).exists():
            layout = InputLayout.from_table(
                load_table(spark, store_path, "model_inputs")
            )
        self.listed = [
            BoostedModel(
                layout=layout or InputLayout.from_names(row.feature_names),
                base_margin=row.base_margin,
                kind=row.kind,
                model_id=row.model_id,
                knots=tuple(map(tuple, row.knots)),
                slope=row.slope,
                intercept=row.intercept,
            )
            for row in sorted(rows, key=lambda row: (row.saved_at, row.model_id))
        ]

    def of_kind(self, kind: str) -> list[BoostedModel]:
        """Return the models of the given kind in ascending order of save time, then model ID."""
        return [model for model in self.listed if model.kind == kind]

    def served(self) -> BoostedModel:
        """Return the latest classifier, falling back to the latest regressor."""
        models = self.of_kind(CLASSIFIER) or self.of_kind(REGRESSOR)
        if not models:
            raise LookupError(f"No model to serve in {self._folder}")
        return models[-1]

    def calibrated_members(self) -> list[BoostedModel]:
        """Return the ensemble members of the stored calibrated classifier."""
        return [
            model
            for model in self.of_kind(FOLD)
            if None not in (model.slope, model.intercept)
        ]

    def load(self, *models: BoostedModel) -> list[BoostedModel]:
        """Return the given models with their trees loaded."""
        return [model for batch in self.load_in_groups(models) for model in batch]

    def load_in_groups(
        self, models: Sequence[BoostedModel]
    ) -> Iterator[list[BoostedModel]]:
        """Yield the given models with their trees loaded, in batches sized by the node budget."""
        nodes = load_table(self._spark, self._folder, "tree_nodes")
        node_counts = dict(
            nodes.filter(_model_id_filter(models))
            .coalesce(1)
            .groupBy("model_id")
            .count()
            .collect()
        )
        for batch in batch_by_node_budget(
            node_counts.get(model.model_id, 0) for model in models
        ):
            trees = _trees_by_model(
                nodes.filter(_model_id_filter(models[batch])).toArrow()
            )
            yield [
                replace(model, trees=tuple(trees[model.model_id]))
                for model in models[batch]
            ]


def resolve_store_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` if it is a model store, otherwise the latest store published under it."""
    if SharedPath(spark, get_table_path(location, "stored_models")).exists():
        return location
    matches = list(
        filter(
            None,
            map(_PUBLISHED_NAME_PATTERN.fullmatch, SharedPath(spark, location).names()),
        )
    )
    if not matches:
        raise LookupError(f"No model to serve in {location}")
    latest_timestamp = max(match[1] for match in matches)
    paths = [
        f"{location.rstrip('/')}/{match[0]}"
        for match in matches
        if match[1] == latest_timestamp
    ]
    if len(paths) == 1:
        return paths[0]
    metadata_df = union_by_name(
        load_table(spark, path, "stored_models").withColumn("folder", F.lit(path))
        for path in paths
    )
    return max(metadata_df.select("saved_at", "model_id", "folder").collect()).folder


def save_models(
    spark: SparkSession, models: Sequence[BoostedModel], store_path: str
) -> None:
    """Atomically write models that share an input layout to a new store."""
    layouts = {model.layout for model in models}
    if len(layouts) != 1 or len({model.model_id for model in models}) != len(models):
        raise ValueError("Models saved together need the same inputs and different ids")
    saved_at = utc_now()
    metadata_rows = [
        (
            m.model_id,
            m.kind,
            saved_at,
            m.layout.names,
            m.base_margin,
            list(m.knots),
            m.slope,
            m.intercept,
        )
        for m in models
    ]
    tables = {
        "stored_models": create_local_df(
            spark, metadata_rows, TABLE_SCHEMAS["stored_models"]
        ),
        "tree_nodes": spark.createDataFrame(pa.concat_tables(map(_node_table, models))),
        "model_inputs": layouts.pop().to_table(spark),
    }
    with SharedPath(spark, store_path).written_whole() as staging_path:
        parallel_map(
            spark,
            lambda name: tables[name].write.parquet(get_table_path(staging_path, name)),
            tables,
        )


def publish_models(
    spark: SparkSession, models: Sequence[BoostedModel], root: str, name: str
) -> str:
    """Save models as the store ``<root>/<name>_yyyyMMdd_HHmm`` and return its path."""
    store_path = f"{root.rstrip('/')}/{name}_{utc_now():%Y%m%d_%H%M}"
    save_models(spark, models, store_path)
    return store_path


def _model_id_filter(models: Sequence[BoostedModel]) -> Column:
    return F.col("model_id").isin([model.model_id for model in models])


def _node_table(model: BoostedModel) -> pa.Table:
    sizes = np.array([len(tree) for tree in model.trees], np.int32)
    nodes = np.concatenate([np.empty(0, NODE), *model.trees])
    return pa.table(
        {
            "model_id": np.full(len(nodes), model.model_id, np.int64),
            "tree_no": np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
            "node_no": (
                np.arange(len(nodes)) - np.repeat(sizes.cumsum() - sizes, sizes)
            ).astype(np.int32),
            **{name: np.ascontiguousarray(nodes[name]) for name in NODE.names},
        }
    )


def _trees_by_model(table: pa.Table) -> dict[int, list[np.ndarray]]:
    table = table.sort_by(
        [(key, "ascending") for key in ("model_id", "tree_no", "node_no")]
    )
    nodes = np.empty(len(table), NODE)
    for name in NODE.names:
        nodes[name] = table[name].to_numpy()
    model_ids = table["model_id"].to_numpy()
    node_ids = table["node_no"].to_numpy()
    roots = np.flatnonzero(node_ids == 0)
    trees = defaultdict(list)
    for start, end in zip(roots, np.append(roots, len(nodes))[1:], strict=True):
        tree = nodes[start:end]
        # Stored node IDs may have gaps, so remap child references to array indices.
        for child_field in ("left_no", "right_no"):
            child_indices = np.searchsorted(node_ids[start:end], tree[child_field])
            tree[child_field] = np.where(tree["input_no"] == LEAF, LEAF, child_indices)
        trees[int(model_ids[start])].append(tree)
    return trees
