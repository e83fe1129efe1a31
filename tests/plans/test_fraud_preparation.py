"""Tests for card ingestion and preparation outputs, and train/test split invariants."""

import math
import statistics
from pathlib import Path

import pytest
from pyspark.ml.linalg import VectorUDT
from pyspark.sql.functions import array, col, lit, when

from millrace.functions.splits import split_by_id
from millrace.plans.fraud import drift, ingest, preparation
from millrace.plans.fraud.preparation import read_training_file
from millrace.plans.fraud.statistics import estimated_medians, screen_features
from millrace.plans.fraud.transactions import EXPORT_FEATURES, FEATURES, read_export
from millrace.session import session_options
from tests import samples
from tests.support import assert_rows, collect_by_key, table, write_csv_file


@pytest.fixture(scope="module")
def transactions(spark):
    return table(spark, "card_transactions", samples.transactions())


def get_finite_values(column: str) -> list[float]:
    values = (row[column] for row in samples.transactions())
    return [value for value in values if value is not None and math.isfinite(value)]


def test_ingestion_preserves_raw_text_of_quarantined_lines(spark, tmp_path):
    lines = table(spark, "card_csv_lines", samples.card_lines()).where("file_id = 0")
    ingest.ingest_lines(lines, f"{tmp_path}/typed", f"{tmp_path}/quarantine")
    typed = sorted(spark.read.parquet(f"{tmp_path}/typed").collect())
    assert [(row.amount, row.label) for row in typed] == [
        (1.5, 1),
        (None, 1),
        (-2000, 1),
        (3, 1),
    ]
    quarantined = sorted(spark.read.parquet(f"{tmp_path}/quarantine").collect())
    assert [row.status for row in quarantined] == ["bad_value"] * 4 + [
        "bad_shape"
    ] * 2 + ["bad_value"]
    assert all(
        row.line_text == samples.card_lines()[row.line_id]["line_text"]
        for row in quarantined
    )


def test_training_file_round_trips_prepared_rows(spark, card_export, tmp_path):
    prepared_df = preparation.prepare(spark, card_export, str(tmp_path))
    header = next(tmp_path.glob("*.csv")).read_text().splitlines()[0]
    assert header.split(",") == ["NormalizedAmount", *EXPORT_FEATURES[1:], "Class"]
    assert_rows(read_training_file(spark, str(tmp_path)), prepared_df.drop("txn_id"))

    low = min(get_finite_values("amount"))
    high = max(get_finite_values("amount"))
    expected = [
        ((amount - low) / (high - low),) for amount in get_finite_values("amount")
    ] + [(None,)] * 4
    assert_rows(prepared_df.select("normalized_amount"), expected)


def test_export_missing_required_columns_is_rejected(spark, tmp_path):
    path = write_csv_file(tmp_path / "export.csv", [EXPORT_FEATURES[:-1]])
    with pytest.raises(ValueError, match="lacks V28, Class"):
        read_export(spark, path)


def run_random_split(spark, export_path: str, output_dir: Path):
    return preparation.prepare_split(
        spark, export_path, f"{output_dir}/train", f"{output_dir}/test"
    )


def test_random_split_is_complete_imputed_and_deterministic(
    spark, card_export, tmp_path
):
    first_run = run_random_split(spark, card_export, tmp_path).collect()
    rerun_df = run_random_split(spark, card_export, tmp_path)
    assert_rows(rerun_df, first_run)
    assert len(first_run) == len(samples.transactions())
    assert {row.v6 for row in first_run if 5 <= row.txn_id <= 8} == {
        statistics.median(get_finite_values("v6"))
    }
    assert {row.v5 for row in first_run} == {None}
    for split in ("train", "test"):
        split_df = rerun_df.where(col("split") == split).drop("txn_id", "split")
        assert_rows(read_training_file(spark, f"{tmp_path}/{split}"), split_df)


@pytest.mark.parametrize("id_name", ["TxnId", "Ignored"])
def test_random_split_ignores_file_layout_row_order_and_partitioning(
    spark, tmp_path, id_name
):
    header = [id_name, *EXPORT_FEATURES, "Class"]
    rows = [[key, key % 150, *[1] * 28, key % 2] for key in [*range(300), *[7] * 150]]
    layouts = {"1": [rows], "16": [rows[::-1][start::3] for start in range(3)]}
    results = []
    for partitions, parts in layouts.items():
        (export_dir := tmp_path / partitions / "export").mkdir(parents=True)
        for index, part in enumerate(parts):
            write_csv_file(export_dir / f"{index}.csv", [header, *part])
        scan_options = {
            "spark.sql.files.minPartitionNum": partitions,
            "spark.sql.files.openCostInBytes": 1,
        }
        with session_options(spark, scan_options):
            split_df = run_random_split(spark, str(export_dir), export_dir.parent)
        results.append(
            (split_df if id_name == "TxnId" else split_df.drop("txn_id")).collect()
        )
    assert_rows(*results)


def test_duplicate_rows_are_assigned_to_splits_independently(spark, tmp_path):
    csv_rows = [[*EXPORT_FEATURES, "Class"], *[[1] * 30] * 2500]
    split_df = run_random_split(
        spark, write_csv_file(tmp_path / "export.csv", csv_rows), tmp_path
    )
    assert split_df.where("split = 'test'").count() == pytest.approx(500, abs=100)
    assert split_df.select("normalized_amount").distinct().collect() == [(0.5,)]


def test_holdout_rows_do_not_leak_into_fitted_parameters(transactions):
    is_test = split_by_id(col("txn_id"), "test") == "test"
    overrides = {
        name: when(is_test, 1e9).otherwise(col(name)) for name in ("amount", "v5", "v6")
    }
    _, fitted = preparation.split_and_fit(transactions)
    assert preparation.split_and_fit(transactions.withColumns(overrides))[1] == fitted


def test_only_complete_labelled_rows_are_vectorized(spark, tmp_path):
    rows = [
        samples.make_transaction(1, " 1", amount=0.0),
        samples.make_transaction(2, "-1"),
        samples.make_transaction(3, None, v9=samples.NAN, v28=None),
    ]
    source_df = table(spark, "card_transactions", rows)
    preparation.assemble_vectors(
        source_df, f"{tmp_path}/vectors", f"{tmp_path}/quarantine"
    )
    vectors_df = spark.read.parquet(f"{tmp_path}/vectors")
    assert vectors_df.schema["features"].dataType == VectorUDT()
    assert [(list(row.features), row.label) for row in vectors_df.collect()] == [
        ([0] + [1] * 28, 1)
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "txn_id", "status", "missing_count"
    )
    assert_rows(quarantine_df, [(2, "bad_label", 0), (3, "missing_feature", 2)])


def test_screening_drops_constant_and_correlated_features(
    spark, transactions, tmp_path
):
    dropped_df = screen_features(transactions, str(tmp_path)).where("verdict != 'kept'")
    constant_features = [(name, "constant", None, None) for name in ("v4", "v5")]
    assert_rows(dropped_df, [("v3", "correlated", "v2", -1), *constant_features])
    output_df = spark.read.parquet(str(tmp_path))
    assert output_df.columns == [*FEATURES[:3], *FEATURES[6:], "label"]
    assert output_df.drop("label").dropna().count() == len(samples.transactions())


def test_approximate_medians_are_within_rank_error(transactions):
    medians = collect_by_key(estimated_medians(transactions))
    assert (medians.pop("v5").median, medians.pop("v4").median) == (None, 3)
    for name, row in medians.items():
        assert row.value_count == len(get_finite_values(name))
        rank = sorted(get_finite_values(name)).index(row.median)
        assert rank == pytest.approx(row.value_count / 2, abs=row.value_count / 100 + 1)


def test_drift_is_flagged_only_for_shifted_or_all_nan_features(transactions):
    drifted_df = transactions.withColumns({"v7": col("v7") + 1, "v8": lit(samples.NAN)})
    requests = drifted_df.select("txn_id", array(*FEATURES)).toDF(
        "request_id", "features"
    )
    report = collect_by_key(drift.request_drift(transactions, requests))
    assert report.pop("v7").has_drifted and report.pop("v8").has_drifted
    assert {row.stability_index for row in report.values()} == {0}
