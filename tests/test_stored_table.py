from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from failsift.sources.stored_table import StoredTable
from failsift.sources.workspace import materialize, shared_folder
from tests.support.frames import make_df, physical_plan, collect_sorted_rows

SCHEMA = "key string, value bigint"


def test_upserts_and_deletions_across_compactions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    expected = {}
    assert collect_sorted_rows(table.read()) == []
    for batch in range(7):
        changes = [
            ("a", batch),
            ("", batch if batch % 2 else None),
            (f"k{batch}", batch),
        ]
        table.apply(
            batch, make_df(spark, changes, SCHEMA), delete_if=col("value").isNull()
        )
        expected.update(changes)
        assert collect_sorted_rows(table.read()) == sorted(
            row for row in expected.items() if None not in row
        )
        assert collect_sorted_rows(table.read_batch(batch)) == sorted(
            row for row in changes if None not in row
        )
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 1
    assert len(table.superseded_folders()) == 6


def test_compaction_limits_folder_count_without_rewriting_large_initial_load(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), SCHEMA, compact_after=5)
    table.apply(
        "load", spark.range(200_000).selectExpr("md5(string(id)) AS key", "0 AS value")
    )
    initial_files = set(table.read().inputFiles())
    for batch in range(1, 51):
        table.apply(batch, make_df(spark, [("a", batch)], SCHEMA))
        assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) <= 6
    assert initial_files <= set(table.read().inputFiles())
    assert collect_sorted_rows(table.read().filter("value > 0"), "value") == [
        (n,) for n in range(1, 51)
    ]
    assert collect_sorted_rows(table.read_batch(50)) == [("a", 50)]


def test_tombstones_survive_partial_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    table.apply(
        "load", spark.range(50_000).selectExpr("string(id) AS key", "id AS value")
    )
    for batch in range(6):
        table.apply(
            batch, make_df(spark, [(str(batch), 0)], SCHEMA), delete_if=lit(True)
        )
    assert len(table.superseded_folders()) >= 4
    assert collect_sorted_rows(table.read().filter("value < 7")) == [("6", 6)]


def test_read_near_pushes_down_partition_filter(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    table = StoredTable(
        spark, str(tmp_path), SCHEMA, compact_after=1, part=col("value") % 10
    )
    for batch in range(3):
        table.apply(
            batch, make_df(spark, [(str(batch), value) for value in range(20)], SCHEMA)
        )
    pruned_df = table.read_near(make_df(spark, [("x", 103), ("y", 7)], SCHEMA))
    assert collect_sorted_rows(pruned_df) == [
        (key, value) for key in "012" for value in (3, 7, 13, 17)
    ]
    assert "In(_part, [3,7])" in physical_plan(pruned_df)


def test_overwrite_replaces_all_rows_and_is_idempotent_per_batch(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for batch, key in enumerate("abc"):
        table.overwrite(min(batch, 1), make_df(spark, [(key, 1)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [("b", 1)]


def test_batch_replay_is_idempotent_after_reopening(spark, tmp_path):
    df = make_df(spark, [("a", 1)], SCHEMA)
    sum_expr = F.sum("value").alias("value")
    for batch in ("2025-03-10", "2025-03-03", "2025-03-10"):
        table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"])
        table.combine(batch, df, sum_expr)
    assert table.batches() == ["2025-03-10", "2025-03-03"]
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    df = make_df(spark, [("a", 1), ("b", 0)], SCHEMA).repartition(2)
    with pytest.raises(PySparkException):
        table.apply("first", df.withColumn("value", 1 / col("value")))
    assert not table.has("first")
    table.apply("first", df)
    table.apply("second", df)
    assert table.read().count() == 4


def test_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError):
        StoredTable(spark, str(tmp_path), SCHEMA).apply(
            "../x", make_df(spark, [], SCHEMA)
        )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert shared_folder(make_stub_session("local[2]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn"))
