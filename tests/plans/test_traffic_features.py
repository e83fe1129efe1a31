"""Tests for traffic counter data cleaning and feature job outputs."""

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import lit, regexp_replace

from millrace.operators.layout import create_local_dataframe
from millrace.plans.traffic import (
    duckdb_sql,
    features,
    queries,
    readings,
    training_sets,
    vectors,
)
from millrace.plans.traffic.cleaning import Cleaning, CleanReadings
from tests import samples
from tests.support import assert_rows, collect_by_key, run_sql, table


@pytest.fixture(scope="module")
def raw(spark):
    return table(spark, "traffic_readings", samples.readings(samples.reading_fields()))


def percentile(values: list, percent: int):
    return sorted(values)[math.ceil(percent * len(values) / 100) - 1]


def is_near_percentile(
    estimate, values: list, percent: int, relative_error: float
) -> bool:
    count_lt = sum(x < estimate for x in values)
    count_le = sum(x <= estimate for x in values)
    rank = percent * len(values) / 100
    tolerance = relative_error * len(values) + 1
    return (
        count_lt < count_le
        and count_lt <= rank + tolerance
        and count_le >= rank - tolerance
    )


@pytest.mark.parametrize("gaps", [0, 150, 19_000, 30_000])
def test_outlier_bounds_are_computed_after_imputation(spark, gaps):
    volumes = list(range(300))
    rows = [(volume, None) for volume in volumes + [None] * gaps]
    fitted = Cleaning.fit(
        create_local_dataframe(spark, rows, "traffic_volume int, speed float")
    )
    imputed = volumes + [149] * gaps
    assert fitted == Cleaning(
        149, None, percentile(imputed, 1), percentile(imputed, 99)
    )


def test_drops_all_rows_when_no_volume_is_valid(raw):
    cleaned = CleanReadings.of(raw.withColumn("traffic_volume", lit("n/a")))
    assert cleaned.rows.isEmpty()
    report = cleaned.report().first()
    assert (report.median_volume, report.filled_volumes, report.kept_rows) == (
        None,
        0,
        0,
    )


def test_approximate_percentiles_are_within_rank_error(spark, any_data_dir):
    columns, rows = run_sql(any_data_dir, duckdb_sql.DISTINCT_READINGS)
    for name, percent, count, estimate in queries.quantiles_approx(
        spark, any_data_dir
    ).collect():
        values = [
            value for row in rows if (value := row[columns.index(name)]) is not None
        ]
        assert count == len(values)
        assert is_near_percentile(estimate, values, percent, 0.01)


def test_approximate_cleaning_applies_reported_estimates(spark, any_data_dir):
    _, distinct_rows = run_sql(any_data_dir, duckdb_sql.DISTINCT_READINGS)
    actual = queries.clean_approx(spark, any_data_dir).collect()
    median_volume, median_speed, low, high = estimates = actual[0][5:]
    imputed = [
        (
            key,
            time,
            median_volume if volume is None else volume,
            median_speed if speed is None else speed,
            road_type,
        )
        for key, time, volume, speed, road_type, _ in distinct_rows
    ]
    assert_rows(
        actual, [(*row, *estimates) for row in imputed if low <= row[2] <= high]
    )
    assert is_near_percentile(low, [row[2] for row in imputed], 1, 0.001)
    assert is_near_percentile(high, [row[2] for row in imputed], 99, 0.001)


def test_counter_file_readings_match_table_readings(spark, raw, counter_file, tmp_path):
    file_df = readings.read_counter_files(spark, counter_file, str(tmp_path))
    assert_rows(readings.cast_readings(file_df), readings.cast_readings(raw))


def test_malformed_counter_lines_are_not_truncated_or_padded(spark, tmp_path):
    reasons = {
        "2024-01-01 00:00:00,1,204,31.5,highway,1": "bad_field_count",
        "2024-01-01 00:00:00,204,31.5,2": "bad_field_count",
        '2024-01-01 00:00:00,204,31.5,"highway,3': "bad_quotes",
        "time,volume,speed,road,id": "bad_id",
    }
    (tmp_path / "lines.csv").write_text(
        "\n".join([*reasons, "", ',"1,204",,"a ""b""",5'])
    )
    paths = f"{tmp_path}/lines.csv", f"{tmp_path}/bad"
    raw_df = readings.read_counter_files(spark, *paths, numbered=True)
    assert raw_df.collect() == [(5, "", "1,204", "", 'a "b"')]
    assert (
        dict(spark.read.parquet(f"{tmp_path}/bad")["line_text", "reason"].collect())
        == reasons
    )


def test_malformed_lines_are_quarantined(spark, tmp_path):
    lines = table(spark, "traffic_csv_lines", samples.counter_lines())
    readings.ingest_lines(lines, f"{tmp_path}/typed", f"{tmp_path}/quarantine")
    assert (
        collect_by_key(spark.read.parquet(f"{tmp_path}/typed"))[2].road_type
        == 'new, "wide" road'
    )
    quarantined = sorted(spark.read.parquet(f"{tmp_path}/quarantine").collect())
    assert [row.status for row in quarantined] == ["bad_field_count"] * 2 + [
        "bad_quotes"
    ] * 2
    assert all(
        row.line_text == samples.counter_lines()[row.line_id]["line_text"]
        for row in quarantined
    )


def test_pca_matches_numpy_svd_of_full_matrix(spark, raw, handmade_dir, tmp_path):
    _, rows = run_sql(handmade_dir, duckdb_sql.STANDARDIZED_VECTORS)
    ids, standardized, _ = zip(*sorted(rows))
    _, singular_values, components = np.linalg.svd(standardized, full_matrices=False)
    components = np.array(
        [component * np.sign(max(component, key=abs)) for component in components[:3]]
    )

    output_path = f"{tmp_path}/features"
    actual = sorted(
        vectors.write_pca_features(raw, output_path, f"{tmp_path}/aside").collect()
    )
    assert tuple(row.reading_id for row in actual) == ids
    assert_allclose(
        [row[1:4] for row in actual], standardized @ components.T, atol=1e-9
    )
    stored = [
        (*row.pca_features, row[1]) for row in spark.read.parquet(output_path).collect()
    ]
    assert_rows(stored, [row[1:] for row in actual])

    loadings = sorted(queries.pca_components(spark, handmade_dir).collect())
    assert_allclose([row.loading for row in loadings], components.ravel(), atol=1e-9)
    variance_ratios = [
        row.explained_variance
        for row in loadings
        if row.feature_name == "road_type=ramp"
    ]
    assert_allclose(
        variance_ratios, singular_values[:3] ** 2 / (singular_values**2).sum()
    )


@pytest.mark.parametrize(
    ("hundreds", "dropped"), [("", []), ("1", ["speed_rush_hour_interaction"])]
)
def test_stored_vector_excludes_redundant_features(
    spark, raw, tmp_path, hundreds, dropped
):
    """Speeds above 100 have low relative variance, so the interaction is nearly collinear with rush hour."""
    input_df = raw.withColumn(
        "speed", regexp_replace("speed", "^(?=[0-9]{2})", hundreds)
    )
    scaled_df = vectors.write_scaled_features(
        input_df, f"{tmp_path}/features", f"{tmp_path}/quarantine"
    )
    assert [
        name for name, value in scaled_df.first().asDict().items() if value is None
    ] == dropped
    stored = spark.read.parquet(f"{tmp_path}/features").collect()
    expected_df = scaled_df.drop("reading_id", *dropped)
    assert_rows(
        [(*row.features_scaled, row.traffic_volume) for row in stored], expected_df
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "reading_id", "reason"
    )
    assert_rows(quarantine_df, [(902, "bad_time"), (904, "undefined_features")])


def test_constant_columns_are_not_written(spark, raw, tmp_path):
    features.drop_constant_columns(CleanReadings.of(raw).rows, str(tmp_path))
    calendar_columns = [name for name in features.CALENDAR_FEATURES if name != "year"]
    assert spark.read.parquet(str(tmp_path)).columns == [
        "reading_id",
        *readings.FIELDS,
        *calendar_columns,
    ]


def test_each_clean_reading_is_assigned_to_one_split_or_quarantined(
    spark, raw, tmp_path
):
    paths = [f"{tmp_path}/{name}" for name in ("train", "validation", "quarantine")]
    training_sets.write_sets(raw, *paths)
    train, validation, quarantined = (
        collect_by_key(spark.read.parquet(path)) for path in paths
    )
    assert sorted([*train, *validation, *quarantined]) == sorted(
        collect_by_key(CleanReadings.of(raw).rows)
    )
    assert [(key, row.reason) for key, row in quarantined.items()] == [
        (902, "bad_time")
    ]
