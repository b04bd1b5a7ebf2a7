"""Live pitch counts and speeds per game and pitcher."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundmart.operators.joins import skew_join, filter_by_keys
from moundmart.operators.upserts import diff_rows, get_newer_rows
from moundmart.sources.folders import materialize
from moundmart.sources.schemas import PITCHES, SITUATIONS
from moundmart.sources.warehouse import TableSpec, Warehouse
from moundmart.star.events import cast_event_fields
from moundmart.streaming.runner import run_stream

OUTING_KEY = ("game_id", "pitcher")
TOTALS = TableSpec("pitcher_totals", "mart", key=OUTING_KEY)
# Each pitch's current contribution to the totals, needed to recompute a maximum after a retraction.
PITCH_CONTRIBUTIONS = TableSpec("pitcher_total_shares", "staging", key=("id",))


def total_pitches(
    pitches: DataFrame,
    situations: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> None:
    """Maintain `TOTALS` from a stream of pitch records and the current situations.

    Each batch re-aggregates the outings that its pitches move into or out of. Totals are written
    before contributions, so a replayed batch can still find each pitch's previous outing.
    """
    outings = materialize(
        cast_event_fields(SITUATIONS, situations).select("situation_id", *OUTING_KEY)
    )
    outings = outings.withColumn("counts", F.lit(True))

    def apply_batch(batch: DataFrame) -> None:
        contributions = warehouse.table(PITCH_CONTRIBUTIONS)
        totals = warehouse.table(TOTALS)
        newer_rows = get_newer_rows(
            contributions.candidates(batch.select("id")), batch, ["id"], ["export_hour"]
        )
        if not totals.exists:
            contributions.merge(_with_outings(newer_rows, outings))
            totals.overwrite(_aggregate_totals(contributions.read()))
            return
        upserts = materialize(
            _with_outings(
                newer_rows, filter_by_keys(outings, batch.select("situation_id"))
            )
        )
        changed_rows = upserts.unionByName(
            contributions.matching(upserts.select("id"))
        ).filter("counts")
        affected_outings = materialize(changed_rows.select(*OUTING_KEY).distinct())
        unchanged_rows = contributions.matching(affected_outings).join(
            upserts, "id", "left_anti"
        )
        recomputed = _aggregate_totals(upserts.unionByName(unchanged_rows))
        totals.apply(
            diff_rows(totals.matching(affected_outings), recomputed, OUTING_KEY)
        )
        contributions.merge(upserts)

    stream = cast_event_fields(PITCHES, pitches, "export_hour")
    stream = stream.select("id", "export_hour", "situation_id", "speed")
    run_stream(stream, warehouse, "total_pitches", apply_batch, trigger_interval)


def _with_outings(pitches: DataFrame, outings: DataFrame) -> DataFrame:
    return skew_join(pitches, outings, ["situation_id"], "left").drop("situation_id")


def _aggregate_totals(contributions: DataFrame) -> DataFrame:
    by_outing = contributions.filter("counts").groupBy(*OUTING_KEY)
    return by_outing.agg(
        F.count("*").alias("pitches"),
        F.count("speed").alias("timed"),
        F.avg("speed").alias("mean_speed"),
        F.max("speed").alias("max_speed"),
    )
