"""End-to-end tests that run every CLI job on the sample data."""

import shlex
from dataclasses import replace
from unittest import mock

import pytest

from millrace import cli
from millrace.operators.boosting import BoostingSettings
from millrace.sources.catalog import register_parquet_tables
from tests import samples
from tests.support import write_csv_file, write_table

STREAM_ARGS = "--output {out} --checkpoint {own}/checkpoint"
QUARANTINE_ARGS = "--output {out} --quarantine {own}/quarantine"
IMPORTED_MODEL_ARGS = "--trees {model_trees} --output {out}"
FEED_ARGS = (
    "--job-name feed --database shop --destination {out} --progress {own}/progress"
)
TRAIN_VALIDATION_ARGS = "--train {flow}/split/out --validation {flow}/split/validation"

# Each job writes its main output to {out}; downstream jobs read it from {flow}/JOB/out.
COMMANDS = {
    "audit": [
        "alert --source {audit_records} --alerts {out} --quarantine {own}/quarantine",
        "console-changes --source {audit_records} --output {out}",
        "respond --source {audit_batches} " + QUARANTINE_ARGS,
        "deliver --alerts {flow}/alert/out --destination {out} --channel c --ledger {own}/ledger",
        "retry --destination {own}/box --channel c --ledger {flow}/deliver/ledger --output {out}",
        "report --source {audit_records} --output {out}",
        "stream-alerts --source {audit_records} --alerts {out} --quarantine {own}/quarantine"
        " --checkpoint {own}/checkpoint --files-per-batch 1",
        "stream-deliveries --source {audit_records} --destination {own}/box --channel c"
        " --ledger {out} --checkpoint {own}/checkpoint",
        "stream-alerts-once --source {audit_records} " + STREAM_ARGS,
        "stream-counts --source {audit_records} " + STREAM_ARGS,
    ],
    "fraud": [
        "ingest --source {export} " + QUARANTINE_ARGS,
        "infer-schema --source {export} --output {out}",
        "report --source {card_transactions} --output {out}",
        "screen --source {card_transactions} --output {out} --verdicts {own}/verdicts",
        "prepare --source {export} --output {out}",
        "split --source {export} --train {out} --test {own}/test",
        "split-by-id --source {card_transactions} --train {out} --test {own}/test",
        "assemble --source {card_transactions} " + QUARANTINE_ARGS,
        "train --source {flow}/prepare/out --model {out}",
        "holdout --source {card_transactions} --model {own}/model --output {out}",
        "train-and-register --source {export} --work {own}/work --registry {out} --threshold 0.9",
        "score --source {score_requests} --model {flow}/train/out --output {out}",
        "prepare-requests --source {score_requests} --train {flow}/split/out --output {out}",
        "drift --source {score_requests} --history {card_transactions} --output {out}",
        "score-imported --source {card_transactions} " + IMPORTED_MODEL_ARGS,
        "compare-cut-offs --source {card_transactions} " + IMPORTED_MODEL_ARGS,
        "gate-imported --source {card_transactions} --registry {own}/registry "
        + IMPORTED_MODEL_ARGS,
        "offer-imported --source {card_transactions} --trees {model_trees} --registry {out}"
        " --first 2024-01-31 --months-apart 1 --threshold 0.1",
        "serve-imported --source {score_requests} --registry {flow}/offer-imported/out"
        " --output {out}",
        "stream-scores --source {score_requests} --registry {flow}/train-and-register/out"
        " --model fraud-classifier " + STREAM_ARGS,
        "stream-imported-scores --source {score_requests} --trees {model_trees} "
        + STREAM_ARGS,
    ],
    "orders": [
        "publish " + FEED_ARGS,
        "publish-new --until 2024-03-06T12:00:00 " + FEED_ARGS,
        "merge --database shop --output {out}",
        "reconcile --database shop --output {out}",
        "stream --source {catalog_orders} --database shop --destination {out} --checkpoint {own}/c",
    ],
    "traffic": [
        "ingest --source {counters} " + QUARANTINE_ARGS,
        "clean {counter_files} --output {out} --rank-error 0.001",
        "drop-constants {counter_files} --output {out}",
        "report {counter_files} --output {out}",
        "pca-features {counter_files} " + QUARANTINE_ARGS,
        "scaled-features --source {short_counters} --bad-lines {own}/bad "
        + QUARANTINE_ARGS,
        "route --source {counters} " + QUARANTINE_ARGS,
        "split {counter_files} --quarantine {own}/quarantine " + TRAIN_VALIDATION_ARGS,
        "train {counter_files} --model {out} --output {own}/predictions",
        "boosting-curve --output {out} " + TRAIN_VALIDATION_ARGS,
        "tune --model {own}/model --registry {out} --trials 2 " + TRAIN_VALIDATION_ARGS,
        "predict --source {flow}/split/validation --registry {flow}/tune/out --output {out}",
        "compare-imported {counter_files} " + IMPORTED_MODEL_ARGS,
        "stream-distinct --source {traffic_readings} " + STREAM_ARGS,
        "stream-features --source {traffic_csv_lines} --history {flow}/pca-features/out "
        + STREAM_ARGS,
        "stream-predictions --source {traffic_csv_lines} --model {flow}/train/out "
        + STREAM_ARGS,
    ],
    "tuning": [
        "report --source {trial_logs} --output {out}",
        "register --source {trial_logs} --registry {out}",
    ],
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory, card_export, counter_file) -> dict[str, str]:
    input_dir = tmp_path_factory.mktemp("inputs")
    paths = {"export": card_export, "counters": counter_file}
    paths["counter_files"] = (
        f"--source {counter_file} --bad-lines {input_dir}/bad-lines"
    )
    rows_without_road_type = [fields[:3] for fields in samples.reading_fields()]
    paths["short_counters"] = write_csv_file(
        input_dir / "short.csv", rows_without_road_type
    )
    for name, rows in samples.all_tables().items():
        write_table(input_dir / name / "rows.parquet", name, rows)
        paths[name] = str(input_dir / name)
    shop_tables = {name: paths[f"catalog_{name}"] for name in ("customers", "orders")}
    register_parquet_tables(spark, "shop", str(input_dir / "shop"), shop_tables)
    return paths


@pytest.fixture
def two_trees():
    """Limit models to two trees, since these tests check option passing, not model quality."""
    original_estimator_params = BoostingSettings.estimator_params
    with mock.patch.object(
        BoostingSettings,
        "estimator_params",
        lambda settings: original_estimator_params(replace(settings, trees=2)),
    ):
        yield


@pytest.mark.parametrize("flow", cli.FLOWS)
def test_every_job_writes_output(spark, inputs, tmp_path, two_trees, flow):
    job_names = [command.split()[0] for command in COMMANDS[flow]]
    assert job_names == [job.__name__.replace("_", "-") for job in cli.FLOWS[flow].JOBS]
    for job_name, command in zip(job_names, COMMANDS[flow]):
        output_dir = tmp_path / job_name / "out"
        command_line = command.format(
            **inputs, flow=tmp_path, own=output_dir.parent, out=output_dir
        )
        cli.main([flow, *shlex.split(command_line)], spark)
        assert [*output_dir.rglob("part-*"), *output_dir.glob("*.jsonl")], job_name


def test_clean_applies_saved_parameters_to_new_readings(spark, counter_file, tmp_path):
    bad_lines_args = ["--bad-lines", f"{tmp_path}/bad-lines"]
    command_line = f"--source {counter_file} --output {tmp_path}"
    cli.main(["traffic", "report", *shlex.split(command_line), *bad_lines_args], spark)
    new_readings_path = write_csv_file(
        tmp_path / "today.csv", [["", "", "30", ""], ["", "999999", "30", ""]]
    )
    command_line = f"--source {new_readings_path} --output {tmp_path}/clean --fitted {tmp_path}/cleaning.json"
    cli.main(["traffic", "clean", *shlex.split(command_line), *bad_lines_args], spark)
    cleaned_rows = (
        spark.read.parquet(f"{tmp_path}/clean").select("traffic_volume").collect()
    )
    assert (
        cleaned_rows
        == spark.read.parquet(f"{tmp_path}/cleaning").select("median_volume").collect()
    )


def test_error_message_names_missing_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["fraud", "prepare", "--source", "export.csv"])
    assert "--output" in capsys.readouterr().err
