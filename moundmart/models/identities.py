"""Entity resolution for owner accounts and player dimension rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundmart.functions.names import normalize_name
from moundmart.operators.components import build_edges_by_key, with_component
from moundmart.operators.joins import skew_join
from moundmart.operators.sieve import split_by_duplicate_keys
from moundmart.sources.folders import materialize
from moundmart.star.players import PLAYER_NATURAL_KEY

HANDS = ("left", "right")
# Two rosters belong to the same club if they share at least SHARED_NAMES names and at least
# 1/ONE_IN of the smaller roster. Lower thresholds apply when the team names match.
SHARED_NAMES, ONE_IN = 3, 3
NAMES_WITH_TEAM, ONE_IN_WITH_TEAM = 2, 4
# Names shorter than MIN_TYPO_LENGTH are never treated as typos. A single-edit variant is a typo
# if the other name has at least TYPO_FREQUENCY_RATIO times as many pitches.
MIN_TYPO_LENGTH = 5
TYPO_FREQUENCY_RATIO = 3
# Size of a roster's bitmask in 64-bit words. Each name sets one bit.
MASK_WORDS = 16


def resolve_owner_groups(history: DataFrame) -> DataFrame:
    """Group owners into connected components linked by a shared email hash or username."""
    versions = materialize(history.select("owner_id", "email", "username"))
    handles = versions.unpivot("owner_id", ["email", "username"], "kind", "handle")
    edges = build_edges_by_key(
        handles.filter("trim(handle) <> ''"), "owner_id", ["handle", "kind"]
    )
    owners = with_component(
        versions.select("owner_id").distinct(), "owner_id", edges, "group_id"
    )
    group_sizes = owners.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return skew_join(owners, group_sizes, ["group_id"])


def resolve_players(players: DataFrame) -> DataFrame:
    """Resolve each pitcher and batter row to a `person_id` with a canonical name and hand.

    Rows are never merged on name alone, since different players often share a name. Rosters (one
    scorer's players under one team name) are first clustered into clubs. Names are then matched
    within each club, ignoring case, character width, whitespace and a single typo. Rows without a
    valid name are not merged, nor are same-name players whose throwing hand differs by scorer.
    """
    df = materialize(_with_rosters(materialize(_with_normalized_names(players))))
    df = with_component(df, "roster", _build_roster_edges(df), "club")
    spelling_id = F.when(
        F.isnull("name"), _hash_columns("role", *PLAYER_NATURAL_KEY)
    ).otherwise(_hash_columns("club", "name"))
    df = materialize(df.withColumn("spelling", spelling_id))
    df = materialize(with_component(df, "spelling", _build_typo_edges(df), "namesakes"))
    valid_hand = F.when(F.lower("hand").isin(*HANDS), F.lower("hand"))
    df = materialize(
        _split_by_throwing_hand(df, F.when(F.col("role") == "pitcher", valid_hand))
    )

    canonical_names = _compute_weighted_mode(
        df, ["person_id"], F.col("player_name"), "person_name"
    )
    canonical_hands = _compute_weighted_mode(
        df, ["person_id", "role"], valid_hand, "person_hand"
    )
    df = skew_join(df, canonical_names, ["person_id"], "left")
    df = skew_join(df, canonical_hands, ["person_id", "role"], "left")
    return df.select(
        "role",
        "player_key",
        *PLAYER_NATURAL_KEY,
        "pitches",
        "person_id",
        "person_name",
        "person_hand",
    )


def _hash_columns(*columns: str) -> Column:
    """Hash the columns into an id that, unlike a surrogate key, distinguishes nulls."""
    return F.md5(F.to_json(F.struct(*columns)))


def _with_normalized_names(players: DataFrame) -> DataFrame:
    """Add normalized `team_name` and `name`. Names with no letters or in `HANDS` become null."""
    df = players.withColumns(
        {"name": normalize_name("player_name"), "team_name": normalize_name("team")}
    )
    name = F.col("name")
    return df.withColumns(
        {
            "name": F.when(name.rlike(r"\p{L}") & ~name.isin(*HANDS), name),
            "team_name": F.nullif("team_name", F.lit("")),
        }
    )


def _with_rosters(df: DataFrame) -> DataFrame:
    """Add a `roster` id, filling a null team if the scorer lists the player under only one team."""
    min_team = F.min("team_name")
    max_team = F.max("team_name")
    teams = df.groupBy("name", "owner").agg(
        F.when(min_team == max_team, min_team).alias("only_team")
    )
    return (
        skew_join(df, teams, ["name", "owner"], "left", null_safe=["owner"])
        .withColumn("team_name", F.coalesce("team_name", "only_team"))
        .withColumn("roster", _hash_columns("owner", "team_name"))
        .drop("only_team")
    )


def _split_by_throwing_hand(df: DataFrame, throwing_hand: Column) -> DataFrame:
    """Add `person_id`, splitting each same-name group by throwing hand.

    If a scorer never recorded a throwing hand, the group's most common hand is used.
    """
    scorer_hands = _compute_weighted_mode(
        df, ["namesakes", "owner"], throwing_hand, "arm"
    )
    default_hands = _compute_weighted_mode(
        df, ["namesakes"], throwing_hand, "usual_arm"
    )
    df = skew_join(
        df, scorer_hands, ["namesakes", "owner"], "left", null_safe=["owner"]
    )
    df = skew_join(df, default_hands, ["namesakes"], "left")
    df = df.withColumn("arm", F.coalesce("arm", "usual_arm"))
    return df.withColumn("person_id", _hash_columns("namesakes", "arm"))


def _build_roster_edges(df: DataFrame) -> DataFrame:
    """Build edges connecting all rosters whose exact name overlap meets the thresholds.

    One shared name is never enough, nor is a small overlap between two large rosters. Identical
    rosters are linked directly and deduplicated into one `lineup` for comparison with the others.
    """
    entries = df.select("roster", "team_name", "name").dropna()
    names = F.sort_array(F.collect_set("name")).alias("names")
    rosters = entries.groupBy("roster", "team_name").agg(names)

    def with_min_overlap(team: Column, min_names: int, size_divisor: int) -> DataFrame:
        min_overlap = F.greatest(
            F.ceil(F.size("names") / size_divisor), F.lit(min_names)
        )
        return rosters.select(
            "roster", team.alias("team"), "names", min_overlap.alias("needed")
        )

    any_team = with_min_overlap(F.lit(""), SHARED_NAMES, ONE_IN)
    same_team = with_min_overlap(F.col("team_name"), NAMES_WITH_TEAM, ONE_IN_WITH_TEAM)
    eligible = any_team.unionByName(same_team).filter("size(names) >= needed")
    eligible = materialize(
        eligible.withColumn("lineup", _hash_columns("team", "names"))
    )
    lineups = eligible.groupBy("lineup", "team", "names", "needed")
    lineups = materialize(lineups.agg(F.min("roster").alias("roster")))
    larger_lineups = lineups.selectExpr(
        "lineup AS larger", "roster AS partner", "names AS theirs"
    )
    pairs = skew_join(
        skew_join(_candidates(lineups), lineups, ["lineup"]), larger_lineups, ["larger"]
    )
    edges = pairs.filter("size(array_intersect(names, theirs)) >= needed").selectExpr(
        "greatest(roster, partner) AS node", "least(roster, partner) AS parent"
    )
    return edges.unionByName(build_edges_by_key(eligible, "roster", ["lineup"]))


def _candidates(lineups: DataFrame) -> DataFrame:
    """Pair each `lineup` with every `larger` one in its `team` that shares one of its rarest names.

    Prefix filtering skips a lineup's `needed` - 1 most frequent names, which cannot meet the
    overlap threshold on their own. Most joined pairs share just one coincidental name, so a
    bitmask overlap check in the join condition prunes them before they are shuffled.
    """
    lineups = lineups.withColumn("mask", _build_name_bitmask("names"))
    # Colliding names may all be shared but set only one bit, so lower the threshold accordingly.
    collisions = F.size("names") - _count_shared_bits("mask", "mask")
    lineups = lineups.withColumn("needed_bits", F.col("needed") - collisions)
    sort_key = F.struct(F.size("names").alias("size"), "lineup").alias("place")
    name = F.explode("names").alias("name")
    entries = lineups.select(sort_key, "team", "needed", "mask", "needed_bits", name)
    with_counts = skew_join(
        entries, entries.groupBy("name", "team").count(), ["name", "team"]
    )
    rank = F.row_number().over(
        Window.partitionBy("place").orderBy(F.desc("count"), "name")
    )
    prefix_entries = with_counts.withColumn("rank", rank).filter(
        "rank >= needed AND count > 1"
    )
    inverted_index = entries.selectExpr(
        "name", "team", "place AS holder", "mask AS held"
    )
    is_candidate = F.expr("place < holder") & (
        _count_shared_bits("mask", "held") >= F.col("needed_bits")
    )
    pairs = skew_join(
        prefix_entries, inverted_index, ["name", "team"], where=is_candidate
    )
    return pairs.selectExpr(
        "place.lineup AS lineup", "holder.lineup AS larger"
    ).distinct()


def _build_name_bitmask(names_col: str) -> Column:
    """Hash an array of names into a bitmask of `MASK_WORDS` words, setting one bit per name."""
    bit_indices = (
        f"transform({names_col}, name -> int(pmod(xxhash64(name), {64 * MASK_WORDS})))"
    )
    set_bit = (
        "(word, bit) -> word | IF(bit DIV 64 = place, shiftleft(1L, bit % 64), 0L)"
    )
    word_indices = f"sequence(0, {MASK_WORDS - 1})"
    return F.expr(
        f"transform({word_indices}, place -> aggregate({bit_indices}, 0L, {set_bit}))"
    )


def _count_shared_bits(left: str, right: str) -> Column:
    return F.expr(
        " + ".join(f"bit_count({left}[{i}] & {right}[{i}])" for i in range(MASK_WORDS))
    )


def _build_typo_edges(df: DataFrame) -> DataFrame:
    """Build an edge from each typo to its most frequent candidate correction in the same club.

    A typo is another name missing its last character, or a single-edit variant of a much more
    frequent name. Such names match after deleting at most one character from each, so these
    deletion variants serve as blocking keys. Each typo gets only one edge, so it cannot merge two
    distinct players.
    """
    deleted_pos = F.col("left_out")
    length = F.length("name")
    most_frequent = F.col("commonest")
    variants = (
        df.filter(length >= MIN_TYPO_LENGTH)
        .groupBy("club", "name", "spelling")
        .agg(F.sum("pitches").alias("pitches"))
        .withColumn("left_out", F.explode(F.sequence(F.lit(1), length + 1)))
        .withColumn(
            "remainder", F.xxhash64(F.overlay("name", F.lit(""), deleted_pos, 1))
        )
        .withColumns(
            {"lacks_last": deleted_pos == length, "is_whole": deleted_pos > length}
        )
    )
    blocking_keys = ["remainder", "club"]
    sort_key = F.struct("pitches", "spelling")
    variants, _ = split_by_duplicate_keys(variants, blocking_keys)
    top_spellings = variants.groupBy(*blocking_keys).agg(
        F.max(sort_key).alias("commonest"),
        F.max(F.when(F.col("lacks_last"), sort_key)).alias("longer"),
    )
    edit_correction = F.when(
        most_frequent["pitches"] >= TYPO_FREQUENCY_RATIO * F.col("pitches"),
        most_frequent,
    )
    correction = F.greatest(edit_correction, F.when(F.col("is_whole"), F.col("longer")))
    typos = skew_join(
        variants, top_spellings, blocking_keys, where=correction.isNotNull()
    )
    return (
        typos.groupBy("spelling")
        .agg(F.max(correction)["spelling"])
        .toDF("node", "parent")
    )


def _compute_weighted_mode(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return the non-null value with the most pitches per group. Ties go to the smallest value."""
    return (
        df.filter(value.isNotNull())
        .groupBy(*keys, value.alias(output_col))
        .agg(F.sum("pitches").alias("pitches"))
        .groupBy(*keys)
        .agg(
            F.min_by(output_col, F.struct(-F.col("pitches"), output_col)).alias(
                output_col
            )
        )
    )
