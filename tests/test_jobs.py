"""End-to-end job tests, from TOML configs to published models and result files."""

from __future__ import annotations

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.rough_tables import write_single_model_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_query,
    read_csv_folder,
)
from yescast.cli import main
from yescast.jobs.feature_tables import BuildConfig
from yescast.models.scorer import ISOTONIC, Calibration, Scorer
from yescast.operators.calibration import fit_isotonic
from yescast.operators.ordering import sort_rows
from yescast.plans import scoring as scoring_plans
from yescast.plans import scoring_sql
from yescast.plans.lists_sql import VALIDATE_UPLOADS_SQL
from yescast.runtime import create_local_df
from yescast.sources.catalog import create_unique_schema
from yescast.sources.files import SharedPath
from yescast.sources.results import write_ranked_csv
from yescast.sources.tables import load_table

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"
HEADER = ["channel_id", "predicted_rate", "segment"]


def run(job: str, config_dir: Path, config: str) -> int:
    (config_dir / f"{job}.toml").write_text(config)
    return main([job, str(config_dir / f"{job}.toml")])


def local(path) -> str:
    return f'{{ location = "LOCAL", file_name = "{path}" }}'


def make_training_toml(data_dir: str, output_dir: Path, extra_config: str = "") -> str:
    return f"""
        dataset = {local(f"{data_dir}/invitations.parquet")}
        publish_to = "{output_dir}/models"
        search = {{ n_trials = 2, tree_limit = 2 }}
        {extra_config}"""


@pytest.mark.parametrize(
    ("model_type", "objective"), [("CLASSIFIER", "f1_score"), ("REGRESSOR", "log_loss")]
)
def test_train_then_score_raw_files_with_published_model(
    spark, tiny_dir, tmp_path, model_type, objective
):
    extra_config = f'model_type = "{model_type}"\nobjectives = ["{objective}"]'
    assert (
        run("train", tmp_path, make_training_toml(tiny_dir, tmp_path, extra_config))
        == 0
    )
    (model_dir,) = (tmp_path / "models").iterdir()
    assert re.fullmatch(
        r"(classifier_model_f1_score|regressor_model_log_loss)_\d{8}_\d{4}",
        model_dir.name,
    )

    unique_channels_sql = "SELECT channel_id FROM creator_features GROUP BY ALL HAVING count(channel_id) = 1 LIMIT 2"
    channels = [channel for (channel,) in run_query(tiny_dir, unique_channels_sql)]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "good.csv").write_text(
        f"note=channel_id\na={channels[0]}\nb,{channels[1]}\nc,unknown"
    )
    (tmp_path / "inbox" / "bad.csv").write_text("channel\n1")
    config = f"""
        input_kind = "upload_files"
        input = {local(tmp_path / "inbox")}
        features = {local(f"{tiny_dir}/creator_features.parquet")}
        model = {local(model_dir)}"""
    assert run("score", tmp_path, f'{config}\noutput = "{tmp_path}/scored"') == 0
    assert run("watch", tmp_path, f'{config}\noutput = "{tmp_path}/watched"') == 0
    for output_dir in (
        tmp_path / "scored",
        *(tmp_path / "watched" / "files").iterdir(),
    ):
        (result_dir,) = (output_dir / "results").glob("upload_id=*")
        assert sorted(record[0] for record in read_csv_folder(result_dir)[1]) == sorted(
            channels
        )
        receipts = {
            name: (verdict, path)
            for _, name, verdict, path in read_csv_folder(output_dir / "receipts")[1]
        }
        assert receipts == {
            "good.csv": ("ok", f"results/{result_dir.name}"),
            "bad.csv": ("no_channel_id", ""),
        }


@pytest.mark.parametrize("job", ["score", "watch"])
def test_writes_one_receipt_per_file_and_one_result_per_valid_file(
    spark, tiny_dir, tmp_path, job
):
    (tmp_path / "inbox" / "subfolder").mkdir(parents=True)
    valid_files = [
        "_mine.csv",
        ".hidden",
        "x._COPYING_",
        ' a "b", 100% {c}* é=1.csv.gz',
    ]
    for name in valid_files:
        (tmp_path / "inbox" / name).write_text("channel_id\nunknown")
    (tmp_path / "inbox" / "empty.csv").touch()
    config = f"""
        input_kind = "upload_files"
        input = {local(tmp_path / "inbox")}
        features = {local(f"{tiny_dir}/creator_features.parquet")}
        model = {local(tiny_dir)}
        output = '{tmp_path}/out'"""
    if job == "watch":
        run(job, tmp_path, config)
    (tmp_path / "inbox" / "late.csv").touch()
    run(job, tmp_path, config)

    receipts = [
        (path.parent, *row)
        for path in tmp_path.glob("out/**/receipts")
        for row in read_csv_folder(path)[1]
    ]
    expected = [(name, "ok") for name in valid_files] + [
        ("empty.csv", "empty"),
        ("late.csv", "empty"),
    ]
    assert_same_rows([receipt[2:4] for receipt in receipts], expected)
    results = [
        read_csv_folder(output_dir / result_path)
        for output_dir, *_, result_path in receipts
        if result_path
    ]
    assert (
        results
        == [(HEADER, [])] * len(valid_files)
        == [*map(read_csv_folder, tmp_path.glob("out/**/upload_id=*"))]
    )


def test_monitor_job_writes_report(spark, tiny_dir, tmp_path):
    tables = "\n".join(
        f"{name} = {local(f'{tiny_dir}/{name}.parquet')}"
        for name in ("invitations", "sponsorships")
    )
    assert (
        run(
            "monitor",
            tmp_path,
            f"{tables}\nmodels = {local(tiny_dir)}\noutput = '{tmp_path}/report'",
        )
        == 0
    )
    header, records = read_csv_folder(tmp_path / "report")
    n_rows = sum(int(record[header.index("n")]) for record in records)
    assert [(n_rows,)] == run_query(
        tiny_dir, "SELECT count(*) FROM invitations WHERE is_accept IN (0, 1)"
    )


def test_train_job_reports_quality_gate_failure_without_publishing(
    spark, tiny_dir, tmp_path, capsys
):
    assert (
        run(
            "train",
            tmp_path,
            make_training_toml(tiny_dir, tmp_path, "gate = { precision = 1 }"),
        )
        == 1
    )
    assert "precision" in capsys.readouterr().out and not (tmp_path / "models").exists()


def test_build_job_prints_table_summaries(spark, tiny_dir, tmp_path, capsys):
    source = local(f"{tiny_dir}/sponsorships.parquet")
    assert (
        run(
            "build",
            tmp_path,
            f'schema = "{create_unique_schema(spark, "test")}"\nsources.sponsorships = {source}',
        )
        == 0
    )
    tables = re.findall(r"\.(\w+) *: +[\d,]+ rows", capsys.readouterr().out)
    assert tables == ["channel_history", "scripts_test", "sponsorships_full"]


@pytest.mark.parametrize(
    ("more", "message"),
    [
        ('objectives = ["log_loss"]', "Unknown objective"),
        ("trials = 3", "has no setting trials"),
        ('objectives = "f1_score"', "must be a Sequence"),
        ('recipe.outlier_rules = [{ column = "x" }]', "is incomplete"),
    ],
)
def test_invalid_training_config_fails_fast(spark, tmp_path, more, message):
    with pytest.raises(ValueError, match=message):
        run("train", tmp_path, make_training_toml("nowhere", tmp_path, more))


@pytest.mark.parametrize("is_mounted", [True, False])
def test_csv_writers_preserve_order_and_special_characters(
    spark, many_partitions, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(SharedPath, "mounted", lambda _: None)
    texts = [" padded ", 'a "quote", a comma', "two\nlines", "back\\slash", "星"]
    rows = [(min(n % 10, 2), n, texts[n % len(texts)]) for n in range(600)]
    sorted_df = sort_rows(
        create_local_df(spark, rows, "list_id int, n int, text string"),
        ["list_id"],
        [F.desc("n")],
    )
    write_ranked_csv(
        sorted_df,
        str(tmp_path / "out"),
        ["list_id"],
        ["text", "n"],
        spark.range(4).toDF("list_id"),
    )
    for list_id in range(4):
        expected = [
            [text, str(n)] for group, n, text in reversed(rows) if group == list_id
        ]
        assert read_csv_folder(tmp_path / "out" / f"list_id={list_id}") == (
            ["text", "n"],
            expected,
        )
    with pytest.raises(FileExistsError):
        write_ranked_csv(sorted_df, str(tmp_path / "out"), ["list_id"], ["text", "n"])


@pytest.mark.parametrize(
    "name",
    ["score_lists_isotonic_job", "score_calibrated_classifier", "compare_model_tiers"],
)
def test_scoring_with_single_uncalibrated_model(spark, tiny_dir, tmp_path, name):
    write_single_model_tables(Path(tiny_dir), tmp_path)
    result_df = getattr(scoring_plans, name)(spark, str(tmp_path))
    assert_matches_sql(
        result_df, str(tmp_path), getattr(scoring_sql, f"{name.upper()}_SQL")
    )


def test_scorer_loads_fitted_isotonic_calibration(spark, tiny_dir, tmp_path):
    features_df = load_table(spark, tiny_dir, "creator_features")
    path = str(tmp_path / "steps")
    scored_df = Scorer.load(spark, tiny_dir).rate(features_df)
    labelled_df = scored_df.selectExpr(
        "7L AS candidate_id",
        "int(raw_rate > 0.3) AS is_accept",
        "raw_rate AS prediction",
    )
    fit_isotonic(labelled_df, ["candidate_id"]).write.parquet(path)
    calibrated_rows = (
        Scorer.load(spark, tiny_dir, Calibration(ISOTONIC, path, 7))
        .rate(features_df)
        .collect()
    )
    assert all(row.predicted_rate == (row.raw_rate > 0.3) for row in calibrated_rows)
    with pytest.raises(LookupError):
        Scorer.load(spark, tiny_dir, Calibration(ISOTONIC, path, 8))
