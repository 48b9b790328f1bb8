"""Harder versions of the test tables. All the damage done here is made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yescast.runtime import create_local_df
from yescast.schema import FLAG_FEATURES, TABLE_SCHEMAS

MODEL_TABLES = ("stored_models", "tree_nodes", "candidate_models")

# For each table that scales with data volume: columns exempt from edge-case values, skewed columns (one value
# fills about a third of the rows), and whether duplicate rows are allowed.
SCALABLE_TABLES = {
    "invitations": (["application_id"], ["application_id", "country"], True),
    "creator_features": ([], ["most_played_game", "refreshed_at"], True),
    "sponsorships": (
        ["application_id", "loaded_at"],
        ["campaign_id", "channel_id", "application_id"],
        True,
    ),
    "list_uploads": (["upload_id", "uploaded_at"], [], False),
    "list_entries": (["entry_id", "list_id"], ["list_id", "channel_id"], True),
    "holdout_predictions": (
        ["candidate_id", "application_id"],
        ["candidate_id", "prediction"],
        True,
    ),
    "tuning_trials": (
        ["trial_id", "study_id", "trial_no", "objective", "trial_state", "started_at"],
        ["score"],
        False,
    ),
    "trial_rounds": (["trial_id", "round_no"], ["aucpr"], False),
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "Other",
    "other",
    "a.b`c",
    "it's \\ ${x}",
    '"q",=',
    "Café",
    "\U0001f3ae",
    "～",
    "a\nb",
]
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, -0.0, 0.0, 0.5, 1.0, 700.0, -3.0]
EDGE_CASE_FILES = [
    b"",
    b" \t\r\n\n",
    b"channel_id",
    b"channel_id\n\xff",
    b'channel_id\n"never closed',
    b"channel_id\na,b",
    b"Channel_id\na",
    b'\xef\xbb\xbfnote=,"channel_id",channel_id\r"two\r\nlines ""x"" = y"z,,KEY,other\r\n \r\n""\nonly\\,"',
    b'\xef\xbb\xbfnote=,"channel_id",channel_id\r"two\r\nlines ""x"" = y"z,,KEY,other\r\n \r\n""\nonly\\,a"b,KEY\n',
]


def write_dirty_tables(source: Path, target: Path, seed: int = 7) -> None:
    """Copy the tables, injecting nulls, NaN, infinities, edge-case strings, hot keys and duplicate rows."""
    rng = random.Random(seed)
    tables = {
        name: pq.read_table(source / f"{name}.parquet")
        for name in (*SCALABLE_TABLES, *MODEL_TABLES)
    }
    rows = {name: table.to_pylist() for name, table in tables.items()}
    hot_channel_id = next(
        row["channel_id"] for row in rows["creator_features"] if row["channel_id"]
    )
    for row in rows["creator_features"][:40]:
        row["channel_id"] = hot_channel_id

    for name, (
        protected_cols,
        skewed_cols,
        allow_duplicates,
    ) in SCALABLE_TABLES.items():
        hot_values = rows[name][0] | {"channel_id": hot_channel_id}
        for row in rows[name]:
            for field in tables[name].schema:
                if field.name in skewed_cols and rng.random() < 1 / 3:
                    row[field.name] = hot_values[field.name]
                elif field.name not in protected_cols and rng.random() < 0.12:
                    row[field.name] = _random_edge_case_value(field, rng)
        if allow_duplicates:
            rows[name] += (
                rng.choices(rows[name], k=len(rows[name]) // 5) + [rows[name][1]] * 20
            )

    for i, content in enumerate(EDGE_CASE_FILES):
        file_bytes = content.replace(b"KEY", hot_channel_id.encode())
        rows["list_uploads"].append(
            rows["list_uploads"][0] | {"upload_id": -i, "file_bytes": file_bytes}
        )
    _inject_model_edge_cases(rows["stored_models"], rows["tree_nodes"])
    # This timestamp falls in the daylight saving time gap of the test session's time zone.
    rows["candidate_models"][0]["finished_at"] = datetime(2024, 3, 10, 2, 30)

    for name, table in tables.items():
        rng.shuffle(rows[name])
        pq.write_table(
            pa.Table.from_pylist(rows[name], table.schema),
            target / f"{name}.parquet",
            row_group_size=200,
        )


def make_table(
    spark: SparkSession, table_name: str, columns: str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame with the table's full schema, filling unspecified columns with nulls."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    field_names = StructType.fromDDL(TABLE_SCHEMAS[table_name]).names
    return create_local_df(
        spark,
        [list(map(row.get, field_names)) for row in records],
        TABLE_SCHEMAS[table_name],
    )


def write_empty_tables(source: Path, target: Path) -> None:
    """Copy the model tables in full and write schema-only copies of all other tables."""
    for name in (*SCALABLE_TABLES, *MODEL_TABLES):
        table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(
            table if name in MODEL_TABLES else table.slice(0, 0),
            target / f"{name}.parquet",
        )


def write_single_model_tables(source: Path, target: Path) -> None:
    """Copy the tables, reducing `stored_models` to a single uncalibrated classifier."""
    for name in (*SCALABLE_TABLES, *MODEL_TABLES):
        table = pq.read_table(source / f"{name}.parquet")
        if name == "stored_models":
            classifier = next(
                model for model in table.to_pylist() if model["kind"] == "CLASSIFIER"
            )
            table = pa.Table.from_pylist([classifier | {"knots": []}], table.schema)
        pq.write_table(table, target / f"{name}.parquet")


def _random_edge_case_value(field: pa.Field, rng: random.Random):
    if rng.random() < 0.4:
        return None
    if field.name == "status":
        return rng.choice(
            [" Accepted ", "INVITED", "accepted\t", "İnvited", "invited\n"]
        )
    if field.name in (*FLAG_FEATURES, "is_accept"):
        return rng.choice([-1, 2, 10])
    values_by_type = {
        pa.string(): EDGE_CASE_TEXTS,
        pa.float64(): EDGE_CASE_NUMBERS,
        pa.int64(): [0, -1, 2**40],
    }
    return rng.choice(values_by_type.get(field.type, [None]))


def _inject_model_edge_cases(models: list[dict], nodes: list[dict]) -> None:
    """Inject edge-case feature names, gaps in tree and node IDs, a null fold slope and a model with no trees."""
    rename_map = {
        "country_bucket_Other": "country_bucket_",
        "country_bucket_PL": f"country_bucket_{EDGE_CASE_TEXTS[5]}",
        "language_bucket_it": "language_bucket_a\nb",
        "is_overlay_0": "is_overlay_2",
    }
    for model in models:
        names = model["feature_names"]
        model["feature_names"] = [
            name if rename_map.get(name) in names else rename_map.get(name, name)
            for name in names
        ]
    next(model for model in models if model["kind"] == "FOLD")["slope"] = None
    models.append(
        models[0]
        | {"model_id": 1, "kind": "CLASSIFIER", "saved_at": datetime(2020, 1, 1)}
    )
    for node in nodes:
        for name in ("tree_no", "node_no", "left_no", "right_no"):
            node[name] = max(3 * node[name], -1)
