"""Tests for CSV I/O, keyed tables, topics, the model registry and the shared folder."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from millrace import workspace
from millrace.operators.layout import create_local_dataframe
from millrace.session import session_options
from millrace.sinks.folders import write_csv
from millrace.sinks.keyed_table import KeyedTable
from millrace.sinks.registry import ModelRegistry
from millrace.sinks.topics import open_topic
from millrace.sources import csv_files, files
from tests.support import assert_rows, collect_by_key

KEY_VALUE_SCHEMA = "key int, value string"


def make_key_value_df(spark, entries: dict):
    return create_local_dataframe(spark, entries.items(), KEY_VALUE_SCHEMA)


def test_csv_round_trip_preserves_strings_and_double_precision(spark, tmp_path):
    schema = "id int, number double, text string"
    rows = [(1, 0.1 + 0.2, ' a "b", \\c '), (2, -5e-324, "山"), (3, None, None)]
    write_csv(create_local_dataframe(spark, rows, schema), f"{tmp_path}/csv")
    for read_schema in (schema, None):
        df = csv_files.read_csv_with_header(spark, f"{tmp_path}/csv", read_schema)
        assert sorted(df.collect()) == rows


def test_headerless_fields_are_named_by_position(spark, tmp_path):
    (tmp_path / "lines.csv").write_text('1,"x,y"\n2\n3,z,surplus\n')
    df = csv_files.read_headerless_csv(spark, str(tmp_path), ["first", "second"])
    expected = [(2, "1", "x,y"), (1, "2", None), (3, "3", "z")]
    assert_rows(df.select("field_count", "first", "second"), expected)


def test_line_ids_preserve_order_across_file_splits(spark, tmp_path):
    for name, line_count in (("long", 3000), ("short", 700)):
        (tmp_path / name).write_text(
            "".join(f"{number}\n" for number in range(line_count))
        )
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = sorted(csv_files.read_lines(spark, str(tmp_path)).collect())
    values_per_file = [
        [int(line.line_text) for line in lines if line.file_id == file_id]
        for file_id in {line.file_id for line in lines}
    ]
    assert sorted(values_per_file) == [list(range(700)), list(range(3000))]


@pytest.mark.usefixtures("without_success_files")
def test_keyed_table_skips_revisions_before_latest_snapshot(spark, tmp_path):
    table = KeyedTable(
        f"{tmp_path}/table", ["key"], KEY_VALUE_SCHEMA, snapshot_interval=3
    )
    expected = {}
    assert table.read(spark).collect() == []
    for updates in (
        {1: "a", 2: "b", None: "n"},
        {2: "c"},
        {},
        {3: "d", None: "m"},
        {1: None},
    ):
        table.upsert(make_key_value_df(spark, updates))
        expected |= updates
        assert_rows(table.read(spark), expected.items())
    folders = {Path(path).parent.name for path in table.read(spark).inputFiles()}
    assert folders == {"revision=3", "revision=4"}


def test_uncommitted_revision_is_ignored_and_latest_can_be_replayed(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["key"], KEY_VALUE_SCHEMA, snapshot_interval=1)
    table.upsert(make_key_value_df(spark, {1: "a"}), 0)
    uncommitted_writer = make_key_value_df(spark, {1: "half"}).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{tmp_path}/revision=1")
    assert_rows(table.read(spark), [(1, "a")])
    table.upsert(make_key_value_df(spark, {2: "first try"}), 1)
    table.upsert(make_key_value_df(spark, {3: "replay"}), 1)
    assert collect_by_key(table.read(spark)).keys() == {1, 3}
    with pytest.raises(ValueError, match="past revision 0"):
        table.upsert(make_key_value_df(spark, {}), 0)


def test_folder_topic_overwrites_republished_batch(spark, tmp_path):
    topic = open_topic(str(tmp_path), "orders")
    for batch, value in (("one", "lost"), ("one", "kept"), ("two", "added")):
        topic.publish(make_key_value_df(spark, {0: value}).select("value"), batch)
    assert_rows(topic.read(spark), [("kept", "one"), ("added", "two")])


def test_kafka_records_include_batch_header(spark):
    with mock.patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        open_topic("kafka://a:9092,b:9092", "orders").publish(
            make_key_value_df(spark, {0: "{}"}), "job-1"
        )
    assert mock_save.call_args.kwargs == {
        "format": "kafka",
        "mode": "append",
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "topic": "orders",
    }
    assert mock_save.call_args.args[0]._df.collect() == [("{}", [("batch", b"job-1")])]


def test_registry_ignores_uncommitted_version(spark, tmp_path):
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    with pytest.raises(LookupError):
        registry.model_path("name")
    files.write_json(spark, f"{tmp_path}/model/part/weights.json", [1])
    assert registry.register("name", f"{tmp_path}/model", {"error": 2}) == 1
    (tmp_path / "registry/name/version=2/model").mkdir(parents=True)
    assert registry.metrics("name") == {"error": 2}

    files.write_json(spark, f"{tmp_path}/model/part/weights.json", [2])
    registry.register("name", f"{tmp_path}/model", {"error": 1})
    assert registry.versions("name") == [1, 3]
    assert files.read_json(
        spark, f"{registry.model_path('name')}/part/weights.json"
    ) == [2]
    assert files.read_json(
        spark, f"{registry.model_path('name', 1)}/part/weights.json"
    ) == [1]


def test_commit_json_does_not_overwrite_existing_file(spark, tmp_path):
    files.commit_json(spark, f"{tmp_path}/done.json", "first")
    with pytest.raises(FileExistsError):
        files.commit_json(spark, f"{tmp_path}/done.json", "second")
    assert files.read_json(spark, f"{tmp_path}/done.json") == "first"


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get("spark.checkpoint.dir")
    materialized_df = workspace.materialize(spark.range(5), "numbers")
    assert all(shared_folder in path for path in materialized_df.inputFiles())
    assert workspace.checkpoint(materialized_df).count() == 5
    assert shared_folder in spark.sparkContext.getCheckpointDir()


def test_checkpoint_uses_reconfigured_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert workspace.checkpoint(session.range(5)).count() == 5
    assert list(tmp_path.glob("*/rdd-*"))
    assert workspace.get_shared_folder(spark) in spark.sparkContext.getCheckpointDir()


def test_scratch_space_deletes_only_its_own_tables_on_exit(spark):
    retained_df = workspace.materialize(spark.range(5), "kept")
    with workspace.ScratchSpace(spark, "passing") as scratch:
        assert scratch.table(retained_df).count() == 5
    assert not list(Path(workspace.get_shared_folder(spark)).glob("passing-*"))
    assert retained_df.count() == 5


def test_missing_shared_folder_raises_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_spark)
