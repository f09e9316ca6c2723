"""Tests that stored tables stay consistent after failed and retried writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from wagerlake.core.scratch import create_scratch_dir
from wagerlake.sources import warehouse as warehouse_module


@pytest.fixture
def rows(spark):
    return lambda start, end, value: spark.range(start, end, 1, 1).withColumn(
        "value", F.lit(value)
    )


def test_failed_write_leaves_table_unchanged(warehouse, rows):
    table = warehouse.table("mart")
    table.replace(rows(0, 2, "old"))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(rows(0, 2, F.raise_error("disk on fire").cast("string")), "today")
    assert_rows_equal(table.read(), [(0, "old"), (1, "old")])
    table.replace(rows(5, 6, "new"), "today")
    assert_rows_equal(table.read(), [(5, "new")])


def test_uncommitted_files_are_not_read(warehouse, rows):
    table = warehouse.table("log")
    table.append(rows(0, 1, "a"), "first")
    table.append(rows(1, 2, "b"), "second")
    next(Path(table.path).glob("*second*/_SUCCESS")).unlink()
    assert_rows_equal(table.read(), [(0, "a")])
    table.append(rows(1, 2, "b"), "second")
    table.append(rows(0, 1, "a"), "first")
    assert_rows_equal(table.read(), [(0, "a"), (1, "b")])


def test_latest_upsert_wins_before_and_after_compaction(warehouse, rows, monkeypatch):
    monkeypatch.setattr(warehouse_module, "COMPACTION_INTERVAL", 3)
    table = warehouse.table("state", key=["id"])
    expected = {}
    for step in range(6):
        table.upsert(rows(step, step + 3, step), f"step-{step}")
        expected.update(dict.fromkeys(range(step, step + 3), step))
        assert_rows_equal(table.read(), expected.items())
    table.upsert(rows(0, 9, -1), "step-1")
    assert_rows_equal(table.read(), expected.items())
    assert len(table.superseded_folders()) == 4


def test_small_upserts_do_not_rewrite_large_table(warehouse, rows, monkeypatch):
    monkeypatch.setattr(warehouse_module, "COMPACTION_INTERVAL", 2)
    table = warehouse.table("state", key=["id"])
    for num_rows in (50_000, 1, 1):
        table.upsert(rows(0, num_rows, 0))
    assert [
        Path(folder).name.split(".")[1] for folder in table.superseded_folders()
    ] == [
        "upsert",
        "upsert",
    ]


@pytest.mark.parametrize("key", [[], ["id"]], ids=["appends", "upserts"])
def test_compaction_limits_number_of_directories_read(
    warehouse, rows, monkeypatch, key
):
    monkeypatch.setattr(warehouse_module, "COMPACTION_INTERVAL", 3)
    table = warehouse.table("state", key, order=["id"])
    table.replace(rows(0, 50_000, -1))
    write = table.upsert if key else table.append
    for step in [*range(10), 4]:
        write(rows(step, step + 2, step), f"step-{step}")
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3

    overlaps = [(10, 9)] if key else [(step + 1, step) for step in range(10)]
    expected = [(step, step) for step in range(10)] + overlaps
    assert_rows_equal(table.read().where("value >= 0"), expected)
    Path(table.path, "_head").write_text("")
    assert_rows_equal(table.read().where("value >= 0"), expected)


def test_table_history_is_listed_only_if_head_file_is_truncated(
    warehouse, rows, monkeypatch
):
    table = warehouse.table("log")
    table.append(rows(0, 1, "a"), "first")
    with monkeypatch.context() as patch:
        patch.delattr(warehouse_module.files, "glob")
        for tag in ("second", "first", "second"):
            table.append(rows(1, 2, "b"), tag)
        assert_rows_equal(table.read(), [(0, "a"), (1, "b")])
    head_file = Path(table.path, "_head")
    head_file.write_text(head_file.read_text()[:20])
    for tag in ("first", "third", "second"):
        table.append(rows(2, 3, "c"), tag)
    assert_rows_equal(table.read(), [(0, "a"), (1, "b"), (2, "c")])


def test_invalid_table_operations_raise(warehouse, rows):
    with pytest.raises(FileNotFoundError, match="nothing_here"):
        warehouse.table("nothing_here").read()
    with pytest.raises(ValueError, match="key"):
        warehouse.table("log").upsert(rows(0, 1, 0))
    with pytest.raises(ValueError, match="key"):
        warehouse.table("state", key=["id"]).append(rows(0, 1, 0))
    with pytest.raises(ValueError, match="tag"):
        warehouse.table("log").append(rows(0, 1, 0), "../elsewhere")


def test_scratch_dir_is_under_checkpoint_dir(spark):
    scratch_dir = create_scratch_dir(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(checkpoint_dir) and scratch_dir != create_scratch_dir(
        spark
    )


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))
