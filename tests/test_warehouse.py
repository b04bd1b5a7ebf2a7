"""Tests for warehouse tables and scratch space."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from moundmart.operators.upserts import DELETED
from moundmart.sources import warehouse as tables
from moundmart.sources.folders import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    temporary_scratch,
)
from moundmart.sources.warehouse import TableSpec, Warehouse
from tests.comparing import get_layer_tag, collect_sorted_rows
from tests.samples import make_df

SCORES = TableSpec("scores", "raw", key=("id",))


@pytest.fixture
def scores(spark):
    return lambda *rows: make_df(spark, "id string, runs int", rows).coalesce(1)


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_merges_upsert_and_delete_without_rewriting_files(warehouse, scores):
    table = warehouse.table(SCORES)
    table.merge(scores(("a", 1), ("b", 2), ("c", 3), (None, 4)))
    snapshot_df = table.read()
    mtimes = {
        file: file.stat().st_mtime for file in local(table.path).rglob("*.parquet")
    }
    table.merge(scores(("a", None), ("d", 5), (None, 6)))
    table.apply(scores(("b", 2), ("d", 7)).withColumn(DELETED, F.col("id") == "b"))

    assert collect_sorted_rows(table.read()) == [
        (None, 6),
        ("a", None),
        ("c", 3),
        ("d", 7),
    ]
    assert collect_sorted_rows(snapshot_df) == [(None, 4), ("a", 1), ("b", 2), ("c", 3)]
    assert {file: file.stat().st_mtime for file in mtimes} == mtimes
    assert get_layer_tag(warehouse, "scores") == "raw"


def test_new_catalog_recovers_table_from_files(spark, warehouse, scores):
    warehouse.table(SCORES).merge(scores(("a", 1), ("b", 2)))
    warehouse.table(SCORES).merge(scores(("a", 3)))
    new_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.database}_again")
    assert collect_sorted_rows(new_warehouse.read(SCORES)) == [("a", 3), ("b", 2)]


def test_failed_write_leaves_table_unchanged(warehouse, scores):
    table = warehouse.table(SCORES)
    table.overwrite(scores(("a", 1)))
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(
            table.read().withColumn("runs", F.raise_error("disk full").cast("int"))
        )
    # A write can also fail partway, leaving data files without a _SUCCESS marker.
    uncommitted_path = (
        local(table.path) / f"{tables.LOAD}={tables.Load(3, tables.APPEND).label}"
    )
    writer = scores(("z", 9)).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(str(uncommitted_path))

    reopened_table = warehouse.reopened().table(SCORES)
    reopened_table.append(scores(("b", 2)))
    assert collect_sorted_rows(reopened_table.read()) == [("a", 1), ("b", 2)]
    assert uncommitted_path in map(local, warehouse.superseded_folders())


def test_only_overwrite_can_change_schema(warehouse, scores):
    table = warehouse.table(SCORES)
    with pytest.raises(LookupError):
        table.read()
    table.append(scores(("a", 1)))
    with pytest.raises(ValueError, match="columns"):
        table.append(scores(("b", 2)).drop("runs"))
    table.overwrite(scores(("b", 2)).drop("runs"))
    assert collect_sorted_rows(table.read()) == [("b",)]
    assert get_layer_tag(warehouse, "scores") == "raw"


def test_repeated_merges_trigger_compaction(warehouse, scores, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER_LOADS", 2)
    table = warehouse.table(SCORES)
    for runs in range(3):
        table.merge(scores(("a", runs), (f"b{runs}", runs)))
    assert (
        len(table.read().inputFiles()) < 3 == len(list(warehouse.superseded_folders()))
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", 2),
        ("b0", 0),
        ("b1", 1),
        ("b2", 2),
    ]


def test_repeated_appends_trigger_compaction_without_duplicating_rows(
    warehouse, scores, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER_LOADS", 2)
    table = warehouse.table(TableSpec("by_half", "raw", partition=("half", "runs % 2")))
    table.append(scores())
    assert warehouse.reopened().read(table.spec).columns == ["id", "runs"]
    for runs in (0, 2):
        table.append(scores(("a", runs), ("b", runs + 1)))
    assert len(list(local(table.path).glob("*compact/half=1/*.parquet"))) == 1
    expected = [("a", 0), ("a", 2), ("b", 1), ("b", 3)]
    assert collect_sorted_rows(warehouse.reopened().read(table.spec)) == expected
    assert collect_sorted_rows(
        table.written_after(1)
    ) == expected and table.only_grew_after(1)


def test_only_superseded_loads_from_current_run_are_discarded(warehouse, scores):
    warehouse.table(SCORES).overwrite(scores(("a", 1)))
    reopened_table = warehouse.reopened().table(SCORES)
    for runs in (2, 3):
        reopened_table.overwrite(scores(("a", runs)))
    reopened_table.discard_own_superseded()
    assert [
        tables.Load.at(folder).number for folder in warehouse.superseded_folders()
    ] == [1]
    assert collect_sorted_rows(reopened_table.read()) == [("a", 3)]


def test_large_table_lookup_returns_only_current_rows(warehouse, scores, monkeypatch):
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    table = warehouse.table(SCORES)
    table.merge(scores(("a", 1), ("b", 1), ("c", 2), ("d", None)))
    table.merge(scores(("a", 5)))
    lookup_df = scores(("", 1), ("", None)).select("runs")
    assert collect_sorted_rows(table.matching(lookup_df)) == [("b", 1), ("d", None)]
    assert collect_sorted_rows(table.matching(lookup_df, through=1)) == [
        ("a", 1),
        ("b", 1),
        ("d", None),
    ]


def test_only_temporary_scratch_folders_are_removed(spark):
    persistent_folder = create_scratch_folder(spark)
    with temporary_scratch():
        temporary_folder = create_scratch_folder(spark)
        assert local(temporary_folder).is_dir()
    assert local(persistent_folder).is_dir() and not local(temporary_folder).exists()


def test_cluster_requires_shared_checkpoint_directory(spark, tmp_path):
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=cluster_context, conf={}, _jvm=spark._jvm, _jsc=spark._jsc
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(session)
    session.conf[CHECKPOINT_SETTING] = str(tmp_path)
    assert local(create_scratch_folder(session)).parent == tmp_path
