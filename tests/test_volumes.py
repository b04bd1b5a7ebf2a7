"""How much the jobs shuffle and write on large tables, and that their rows stay the same."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundmart.functions.times import to_timestamp_literal
from moundmart.models import identities
from moundmart.operators import sieve, sizes
from moundmart.operators.joins import prefilter_by_keys, skew_join, sparse_join
from moundmart.operators.upserts import DELETED
from moundmart.operators.versions import latest
from moundmart.plans import build, fact_repair, queries
from moundmart.plans.raw_tables import raw_table
from moundmart.sources.exports import Exports
from moundmart.sources.folders import glob_paths, materialize, set_aside
from moundmart.sources.warehouse import TableSpec
from moundmart.star.dimensions import PITCHERS
from moundmart.star.events import Scorebook
from moundmart.star.fact import TURN_INPUTS
from tests.comparing import assert_same_table, expected_table, collect_sorted_rows
from tests.samples import make_df, game, hour, pitch, write_tables


@pytest.fixture
def sieving(monkeypatch, configure):
    """Treat small tables as large ones, with a filter so small that unrelated keys pass it."""
    monkeypatch.setattr(sieve, "SIEVE_ABOVE_BYTES", -1)
    monkeypatch.setattr(sieve, "FILTER_KEYS", 200)
    monkeypatch.setattr(sieve, "FILTER_BITS", 1_024)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def count_shuffled_rows(rows: DataFrame, column: str) -> int:
    """Compute a frame, and count the rows that are shuffled with a column."""

    def count(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count(node.plan())
        children = node.children()
        below = sum(count(children.apply(at)) for at in range(children.size()))
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            return below + node.metrics().apply("shuffleRecordsWritten").value()
        return below

    rows.collect()
    return count(rows._jdf.queryExecution().executedPlan())


def make_notes(spark, count: int, version: int = 0) -> DataFrame:
    columns = (
        "string(id) AS id",
        f"{version} AS version",
        f"md5(string(id + {version})) AS note",
    )
    return materialize(spark.range(count, numPartitions=1).selectExpr(*columns))


@pytest.mark.parametrize(("repeats", "most"), [(10, 30), (900, 1_900)])
def test_only_repeated_ids_are_shuffled_to_find_the_last_item(
    spark, sieving, repeats, most
):
    rows = make_notes(spark, 1_000).unionByName(make_notes(spark, repeats, 1))
    rows = rows.withColumn("id", F.nullif("id", F.lit("3")))
    last = partial(latest, key=["id"], order=["version"])
    chosen = sieve.apply_to_duplicate_keys(rows, ["id"], last)
    assert repeats <= count_shuffled_rows(chosen, "note") <= most
    assert_same_table(chosen, last(rows))


def test_a_batch_too_large_to_broadcast_does_not_shuffle_the_table(
    spark, sieving, monkeypatch
):
    monkeypatch.setattr(sizes, "BROADCAST_ROWS", 5)
    rows = prefilter_by_keys(
        make_notes(spark, 1_000), make_notes(spark, 20).select("id")
    )
    assert count_shuffled_rows(rows, "note") == 0
    found = {int(row.id) for row in rows.collect()}
    assert found >= set(range(20)) and len(found) < 40


def test_hexadecimal_keys_are_stored_in_little_more_than_half_their_length(
    spark, warehouse
):
    keys = set_aside(make_notes(spark, 20_000).select("note"))
    table = warehouse.table(TableSpec("keys", "staging"))
    table.append(keys)
    table.compact()
    assert max(map(sizes.estimated_bytes, (keys, table.read()))) < 20_000 * 32 * 0.65


def capture_scratch_writes(monkeypatch, module) -> list[DataFrame]:
    """The frames that a module writes to scratch space from now on."""
    frames = []

    def write(rows: DataFrame) -> DataFrame:
        frames.append(rows)
        return set_aside(rows)

    monkeypatch.setattr(module, "set_aside", write)
    return frames


@pytest.fixture
def redelivered(spark, tmp_path) -> Exports:
    """200 games, of which one comes twice in its export and one comes again later."""
    games = [*(game(f"g{number}") for number in range(200)), game("g0"), game("g1", 1)]
    return Exports(spark, write_tables(tmp_path, games=games))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_a_sparse_join_gives_the_rows_of_a_plain_one(spark, sieving, how):
    rows = make_notes(spark, 1_000).withColumn("id", F.nullif("id", F.lit("3")))
    other = make_df(
        spark, "id string, mark int", [("1", 1), ("1", 2), (None, 3), ("x", 4)]
    )
    joined = sparse_join(rows, other, ["id"], how, null_safe=["id"])
    assert count_shuffled_rows(joined, "note") < 10
    assert_same_table(joined, skew_join(rows, other, ["id"], how, null_safe=["id"]))


def test_corrections_shuffle_only_the_stale_fact_rows(spark, sieving):
    columns = (f"note AS {name}" for name in fact_repair.CORRECTABLE_COLUMNS)
    stored = make_notes(spark, 1_000).selectExpr(
        "nullif(id, '2') AS pitching_id", *columns
    )
    fresh = stored.filter("NOT pitching_id <=> '0'")
    fresh = fresh.withColumn("speed", F.expr("IF(pitching_id = '1', NULL, speed)"))
    stale, fresh = fact_repair._find_changed_rows(stored, fresh)
    assert (
        count_shuffled_rows(stale, "title") < 10
        and count_shuffled_rows(fresh, "title") == 0
    )
    assert {row.pitching_id for row in stale.collect()} == {"0", "1", None}
    assert "1" in {row.pitching_id for row in fresh.collect()}


def test_a_repair_of_a_large_fact_fills_the_same_keys(spark, odd, sieving):
    repaired = queries.fact_late_key_repair(spark, odd)
    assert_same_table(repaired, expected_table("fact_late_key_repair", odd))


def test_a_few_pitches_are_joined_to_their_own_turns_only(spark, sieving):
    turns = make_notes(spark, 1_000).withColumnRenamed("id", "situation_id")
    pitches = make_notes(spark, 10).selectExpr("id AS situation_id")
    plays = Scorebook(turns, pitches).narrowed_to(pitches).plays
    assert count_shuffled_rows(plays, "note") < 20 and len(plays.collect()) == 10


def test_a_build_finds_its_played_turns_without_shuffling_them(
    spark, sieving, monkeypatch
):
    written = capture_scratch_writes(monkeypatch, build)
    columns = (f"note AS {name}" for name in TURN_INPUTS)
    turns = make_notes(spark, 1_000).selectExpr(
        "nullif(id, '999') AS situation_id", *columns
    )
    pitches = make_notes(spark, 990).selectExpr("id AS situation_id")
    played = build.prepare_build_scorebook(Scorebook(turns, pitches), hour(1)).turns
    assert collect_sorted_rows(played, "situation_id") == collect_sorted_rows(pitches)
    assert sum(count_shuffled_rows(rows, "title") for rows in written) < 20


def test_turns_get_their_stored_keys_without_being_shuffled(spark, sieving):
    # The first two pitchers share a key, and only the first is stored.
    pitchers = [
        ("o", "Pat", None, "left||A"),
        ("o", "Pat", "left", "A"),
        ("o", None, "left", "A"),
    ]
    schema = ", ".join(f"{name} string" for name in PITCHERS.turn_columns)
    turns = make_df(spark, schema, pitchers * 3).withColumn(
        "built_at", to_timestamp_literal(hour(1))
    )
    turns = materialize(turns.withColumn("title", F.lit("final")))
    members = PITCHERS.members(turns.filter("throw IS NULL OR pitcher IS NULL"))
    keyed = PITCHERS.with_key_by_member(turns, members)
    assert count_shuffled_rows(keyed, "title") == 0
    assert keyed.filter("pitcher_key IS NOT NULL").count() == 3
    assert_same_table(keyed, PITCHERS.with_key(turns, members))


def test_only_a_compaction_shuffles_rows_to_their_partition(spark, warehouse):
    table = warehouse.table(
        TableSpec("halves", "staging", partition=("half", "int(id % 2)"))
    )
    table.append(spark.range(90, numPartitions=3))
    assert len(list(glob_paths(spark, f"{table.path}/*full/half=1/*.parquet"))) == 3
    table.compact()
    assert len(list(glob_paths(spark, f"{table.path}/*compact/half=1/*.parquet"))) == 1
    assert table.read().count() == 90


def test_reading_a_merged_table_shuffles_only_the_upserted_keys(
    spark, warehouse, sieving
):
    table = warehouse.table(raw_table("notes"))
    table.merge(make_notes(spark, 1_000))
    table.merge(make_notes(spark, 10, 1))
    table.apply(make_notes(spark, 4, 2).withColumn(DELETED, F.expr("id < '2'")))
    assert count_shuffled_rows(table.read(), "note") < 40
    assert collect_sorted_rows(table.read().groupBy("version").count()) == [
        (0, 990),
        (1, 6),
        (2, 2),
    ]


def test_a_scorebook_shuffles_only_corrected_pitches_by_id(spark, sieving, tmp_path):
    pitches = [pitch(f"p{number}", "s") for number in range(200)]
    pitches.append(pitch("p0", "moved") | {"export_hour": hour(1)})
    current = Scorebook.of(
        Exports(spark, write_tables(tmp_path, pitches=pitches))
    ).pitches
    assert count_shuffled_rows(current, "situationId") < 10
    assert collect_sorted_rows(current.groupBy("situation_id").count()) == [
        ("moved", 1),
        ("s", 199),
    ]


def test_a_full_export_shuffles_only_redelivered_items(redelivered, sieving):
    games = redelivered.current("games")
    assert count_shuffled_rows(games, "owner") < 10
    assert collect_sorted_rows(games.groupBy("export_hour").count()) == [
        (hour(0), 199),
        (hour(1), 1),
    ]


def test_rosters_with_only_a_namesake_in_common_are_not_paired(spark):
    # Each roster is a line in a grid, so any two have at most one name in common.
    lines = [(slope, start) for slope in range(13) for start in range(13)]
    rosters = {
        f"{a}-{b}": [f"{x}/{(a * x + b) % 13}" for x in range(9)] for a, b in lines
    }
    rosters["part"] = rosters["5-5"][:3]
    rows = [(lineup, "", names, 3) for lineup, names in rosters.items()]
    lineups = make_df(
        spark, "lineup string, team string, names array<string>, needed int", rows
    )
    pairs = collect_sorted_rows(identities._candidates(lineups))
    assert ("part", "5-5") in pairs and len(pairs) < 1_000
