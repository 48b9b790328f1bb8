"""The encoded, materialised train/test split shared by all model fits in a run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from yescast.functions.sql_text import is_floating, quoted
from yescast.models.inputs import InputLayout, fit_input_layout
from yescast.operators.preparation import FeatureRecipe, training_rows
from yescast.operators.sampling import (
    SEED,
    TEST,
    TEST_FRACTION,
    TRAIN,
    exact_stratified_split,
)
from yescast.runtime import unique_shared_path, clone_session

# Sentinel for missing numeric values in feature vectors, outside the range of any real value.
MAX_FEATURE_MAGNITUDE = 1e300

# Spark ML keeps a task's rows in memory at ten times their stored size, so tasks are bounded by rows, not bytes.
ROWS_PER_TASK = 250_000

_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}

_RESERVED_COLUMNS = ("key", "label", "side", "fold", "features")


@dataclass(frozen=True)
class LabelledDataset:
    """A DataFrame of ``label`` and feature columns, with its total and positive row counts."""

    rows: DataFrame
    n: int
    n_accepts: int


@dataclass(frozen=True)
class TrainingSet:
    """The full dataset with ``key``, ``label`` and ``side`` columns, plus its train and test splits.

    The train split also has the ``features`` vector. The ``fingerprint`` indicates whether two sets have
    the same rows and split assignments.
    """

    layout: InputLayout
    rows: DataFrame
    train: LabelledDataset
    test: LabelledDataset
    fingerprint: str

    @classmethod
    def build(
        cls,
        dataset: DataFrame,
        recipe: FeatureRecipe,
        test_fraction: float = TEST_FRACTION,
        seed: int = SEED,
    ) -> TrainingSet:
        """Filter, encode and split a raw dataset. Category buckets are fitted on both train and test rows."""
        df = training_rows(dataset, recipe)
        layout = fit_input_layout(df, recipe)
        feature_fields = [df.schema[name] for name in layout.sources(df.schema)]
        if conflicts := [
            field.name
            for field in feature_fields
            if field.name.lower() in _RESERVED_COLUMNS
        ]:
            raise ValueError(
                f"These feature names are needed for other columns: {', '.join(conflicts)}"
            )
        labelled_df = df.selectExpr(
            f"{quoted(recipe.key)} AS key",
            f"int({quoted(recipe.label)}) AS label",
            *map(_clip_infinities, feature_fields),
        )
        split_df = exact_stratified_split(
            labelled_df, "label", "key", test_fraction, seed
        )
        path = unique_shared_path(dataset.sparkSession, "training_set")
        stored_df = _materialize_splits(_with_feature_vector(split_df, layout), path)

        # Each split's checksum is independent of row order.
        df, checksum = stored_df.drop("features"), F.expr(
            "string(sum(CAST(hash(*) AS decimal(10))))"
        )
        stats_df = df.groupBy("side").agg(
            F.count("*"), F.expr("count_if(label = 1)"), checksum
        )
        split_stats = dict.fromkeys((TRAIN, TEST), (0, 0, None)) | {
            split: stats for split, *stats in stats_df.collect()
        }
        train = LabelledDataset(
            _read_train_split(stored_df, path, split_stats[TRAIN][0]),
            *split_stats[TRAIN][:2],
        )
        test = LabelledDataset(df.filter(F.col("side") == TEST), *split_stats[TEST][:2])
        return cls(
            layout,
            df,
            train,
            test,
            "/".join(f"{n}:{checksum}" for n, _, checksum in split_stats.values()),
        )


def _materialize_splits(df: DataFrame, path: str) -> DataFrame:
    """Write the rows to Parquet partitioned by ``side``, then read them back with ``features`` as a vector."""
    df.write.option("maxRecordsPerFile", ROWS_PER_TASK).partitionBy("side").parquet(
        path
    )
    schema = df.drop("features").schema.toNullable().add("features", VectorUDT())
    return df.sparkSession.read.schema(schema).parquet(path)


def _read_train_split(stored_df: DataFrame, path: str, n_rows: int) -> DataFrame:
    """Read the train split, using one task per file if the default partitions would hold too many rows."""
    is_train = F.col("side") == TRAIN
    if (
        n_rows > ROWS_PER_TASK
        and n_rows > ROWS_PER_TASK * stored_df.filter(is_train).rdd.getNumPartitions()
    ):
        stored_df = (
            clone_session(stored_df.sparkSession, _ONE_FILE_PER_TASK)
            .read.schema(stored_df.schema)
            .parquet(path)
        )
    return stored_df.filter(is_train)


def _with_feature_vector(df: DataFrame, layout: InputLayout) -> DataFrame:
    """Add the feature vector: all inputs with nulls imputed low, then the numeric inputs with nulls imputed high.

    Spark ML does not support missing values. With both copies, it learns their direction at each tree split.
    The vector is populated only for train rows, using Spark's struct representation of a sparse vector.
    """
    input_exprs = layout.elements(df.schema)
    n_inputs = len(layout.inputs)
    numeric_indices = layout.measures.values()

    def build_numeric_entry(
        position: int, input_idx: int, fill_value: float
    ) -> tuple[str, str]:
        return (
            f"if({input_exprs[input_idx]} <=> 0, -1, {position})",
            f"coalesce({input_exprs[input_idx]}, {fill_value})",
        )

    # One entry per column: with one per input, the generated method grows too long for the JVM to compile.
    entries = [
        *(
            build_numeric_entry(idx, idx, -MAX_FEATURE_MAGNITUDE)
            for idx in numeric_indices
        ),
        *(
            (position, f"double({position} >= 0)")
            for position in layout.set_indicators(df.schema)
        ),
        *(
            build_numeric_entry(position, idx, MAX_FEATURE_MAGNITUDE)
            for position, idx in enumerate(numeric_indices, n_inputs)
        ),
    ]
    indices, values = (", ".join(entry[part] for entry in entries) for part in (0, 1))
    sparse_vector = f"""named_struct('type', 0Y, 'size', {n_inputs + len(numeric_indices)},
        'indices', filter(CAST(array({indices}) AS array<int>), _place -> _place >= 0),
        'values', array_remove(CAST(array({values}) AS array<double>), 0D))"""
    return df.withColumn(
        "features", F.expr(f"if(side = '{TRAIN}', {sparse_vector}, NULL)")
    )


def _clip_infinities(field: StructField) -> str:
    """Return SQL that clips infinities, which Spark ML rejects, to a magnitude too large to affect tree splits."""
    name = quoted(field.name)
    if not is_floating(field):
        return name
    return f"if(abs({name}) > {MAX_FEATURE_MAGNITUDE}, sign({name}) * {MAX_FEATURE_MAGNITUDE}, {name}) AS {name}"
