"""Entry points that run each data quality check and report against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moundmart.operators.frames import union_with_source
from moundmart.plans.queries import ONE_BUILD, TWO_BUILDS
from moundmart.plans.replay import Schedule, replay_star
from moundmart.quality import landed_files, losses, scoring
from moundmart.sources.exports import Exports
from moundmart.sources.schemas import FILE_ARCHIVE, PITCHES, PLAY_TABLES, SITUATIONS
from moundmart.sources.warehouse import Warehouse
from moundmart.star.events import INTEGER_FIELDS, Scorebook
from moundmart.star.fact import Dimensions, resolve_fact_rows
from moundmart.star.players import find_key_collisions


def completeness_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the mart retains at least 80% of the pitch events."""
    source = Exports(spark, data_dir)
    return losses.check_overall_completeness(
        Scorebook.of(source), Dimensions.of(source)
    )


def completeness_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check completeness per owner and month to reveal owners whose events are all dropped."""
    source = Exports(spark, data_dir)
    return losses.check_owner_completeness(Scorebook.of(source), Dimensions.of(source))


def mart_loss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pitches excluded from the mart by each combination of null keys."""
    source = Exports(spark, data_dir)
    return losses.count_loss_reasons(
        resolve_fact_rows(Scorebook.of(source), Dimensions.of(source))
    )


def orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games, situations and pitches dropped by the event join, each with a reason."""
    source = Exports(spark, data_dir)
    return losses.find_orphans({table: source.current(table) for table in PLAY_TABLES})


def event_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay until the situation and game of each export's new pitches arrive."""
    return losses.measure_parent_delays(Exports(spark, data_dir).tables(PLAY_TABLES))


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes in pitch events that have no match in their lookup table."""
    source = Exports(spark, data_dir)
    return losses.find_unmatched_codes(Scorebook.of(source), source.lookups)


def landing_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify landed files as readable, empty or corrupt, and count missing and duplicate ids."""
    return landed_files.build_file_report(
        Exports(spark, data_dir).read(FILE_ARCHIVE).drop("file_path")
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, missing and mixed-type fields in each hour's landed files."""
    return landed_files.detect_schema_drift(Exports(spark, data_dir).read(FILE_ARCHIVE))


def pitch_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find turns with missing, duplicate or unnumbered pitches, or decreasing balls or strikes."""
    return scoring.disordered_turns(Scorebook.of(Exports(spark, data_dir)))


def duplicate_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate pitches saved under different ids, along with the id to keep."""
    return scoring.find_duplicate_pitches(Exports(spark, data_dir).current(PITCHES))


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct players who share a surrogate key."""
    return find_key_collisions(Scorebook.of(Exports(spark, data_dir)).played_turns)


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants that split a player across dimension rows, with the preferred spelling."""
    return scoring.find_name_variants(Scorebook.of(Exports(spark, data_dir)))
