"""Tests for query plans and hot-key handling on large, skewed data."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundmart.analytics import sequences, turns
from moundmart.operators.joins import skew_join, filter_by_keys
from moundmart.operators.versions import get_changed_since
from moundmart.quality import scoring
from moundmart.sources.exports import Exports
from moundmart.sources.lookups import LOOKUPS
from moundmart.sources.schemas import PITCHES, SITUATIONS
from moundmart.star.events import Scorebook
from moundmart.star.fact import Dimensions, resolve_fact_rows
from moundmart.star.queries import mart_star
from tests.comparing import assert_same_table, expected_table
from tests.samples import hour

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_splitting_long_plate_appearance_into_blocks_preserves_reports(
    spark, pool, odd
):
    scorebook = replace(Scorebook.of(Exports(spark, odd)), block_rows=10)
    assert scorebook.pitch_order.blocks > 5
    reports = {
        "plate_appearances": turns.turns_with_paths,
        "pitch_transitions": sequences.transitions,
        "approx_frequent_sequences": sequences.frequent_patterns,
        "pitch_order_check": scoring.disordered_turns,
    }
    for name, result in zip(
        reports,
        pool.map(
            lambda build_report: build_report(scorebook).toArrow(), reports.values()
        ),
    ):
        assert_same_table(result, expected_table(name, odd))


@pytest.mark.parametrize(
    ("join", "hashed"), [("SortMergeJoin", "0"), ("ShuffledHashJoin", "64m")]
)
def test_skew_join_splits_hot_key_between_aggregations(
    spark, configure, plan_of, join, hashed
):
    small_partition_conf = {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": hashed,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    configure(NO_BROADCAST | small_partition_conf)
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    skewed_df = skewed_df.withColumn("payload", F.md5(F.col("id").cast("string")))
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").agg(
        F.max("payload"), F.max("count").alias("size")
    )
    totals_df = totals_df.filter("size > 1")
    assert [row.size for row in totals_df.collect()] == [10_000]
    assert f"{join}(skew=true)" in plan_of(totals_df)


def test_duplicate_ids_are_removed_before_shuffle(spark, season, plan_of):
    map_side_plan = plan_of(Exports(spark, season).current(PITCHES)).split("Exchange")[
        1
    ]
    assert re.search(r"WindowGroupLimit .* Partial", map_side_plan)


def test_fact_build_broadcasts_only_lookups_and_shuffles_pitches_twice(
    spark, season, configure, plan_of
):
    configure(NO_BROADCAST)
    source = Exports(spark, season)
    plan = plan_of(resolve_fact_rows(Scorebook.of(source), Dimensions.of(source)))
    assert plan.count("BroadcastExchange") == len(LOOKUPS)
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    above_first_scan, first_scan, *_ = plan.split("FileScan")
    assert "situationId" in first_scan.splitlines()[0]
    assert above_first_scan.count("Exchange") == 2


def test_scans_use_predicate_pushdown_and_column_pruning(spark, season, plan_of):
    scorebook = Scorebook.of(Exports(spark, season), through=hour(6))
    plan = plan_of(scorebook.played_turns.select("date"), "formatted")
    scanned_columns = {
        *re.findall(r"[<,](\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    }
    assert scanned_columns == {"id", "export_hour", "situationId", "gameId", "date"}
    assert plan.count("LessThanOrEqual(export_hour,") == 3


def test_cutoff_is_pushed_down_to_the_only_wide_export_scan(
    spark, season, configure, plan_of
):
    configure(NO_BROADCAST)
    plan = plan_of(
        get_changed_since(Exports(spark, season).read(PITCHES), hour(22)), "formatted"
    )
    scans = re.findall(r"PushedFilters: (.*)\nReadSchema: (.*)", plan)
    (wide_scan_filters,) = (
        filters for filters, columns in scans if columns.count(":") > 3
    )
    assert (
        len(scans) == 2
        and "GreaterThanOrEqual(updatedAt,2024-08-10T22" in wide_scan_filters
    )


def test_filtering_by_small_key_batch_does_not_shuffle_table(
    spark, season, configure, plan_of
):
    configure(NO_BROADCAST)
    situations_df = Exports(spark, season).read(SITUATIONS)
    assert "Exchange hash" not in plan_of(
        filter_by_keys(situations_df, situations_df.select("id").limit(5))
    )


def test_mart_report_does_not_recompute_current_pitches(spark, season, plan_of):
    assert "situationId" not in plan_of(mart_star(spark, season), "formatted")


def test_plate_appearance_count_join_reuses_aggregation_partitioning(
    spark, season, configure, plan_of
):
    configure(NO_BROADCAST)
    plan = plan_of(Scorebook.of(Exports(spark, season)).played_turns)
    assert len(re.findall(r"Exchange hashpartitioning\(\w*situation_id", plan)) == 2
