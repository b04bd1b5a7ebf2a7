"""Sequence analysis within plate appearances: pitch type and count transitions, and trigrams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundmart.functions.results import (
    BALL_STATES,
    NUM_COUNT_STATES,
    OUTCOMES,
    encode_count_state,
    classify_outcome,
)
from moundmart.operators.frames import sum_over_group
from moundmart.sources.folders import materialize
from moundmart.star.events import PITCH_ORDER, Scorebook

# A plate appearance is a Markov chain: count states are indexed first, then the absorbing outcomes.
NUM_STATES = NUM_COUNT_STATES + len(OUTCOMES)
REPORTED_OUTCOMES = ("strikeout", "free_base", "hit")


def transitions(book: Scorebook) -> DataFrame:
    """Compute transition frequencies between consecutive pitch types for each pitcher."""
    pitches = book.pitches.selectExpr(
        "situation_id", *PITCH_ORDER, "breaking_ball AS to_type"
    )
    pairs = book.pitch_order.with_neighbours(pitches, from_type=("to_type", -1))
    return (
        book.in_turns(pairs.where("from_type <> '' AND to_type <> ''"))
        .groupBy("pitcher_key", "from_type", "to_type")
        .agg(F.count("*").alias("pairs"))
        .withColumn(
            "share",
            F.col("pairs") / sum_over_group("pairs", "pitcher_key", "from_type"),
        )
    )


def frequent_patterns(book: Scorebook, one_in: int = 1_000) -> DataFrame:
    """Return three-pitch sequences of type and result with support of at least 1 / `one_in`.

    Patterns are partially aggregated before the shuffle, so exact counts cost no more than a sketch.
    """
    token_expr = "concat(coalesce(breaking_ball, '?'), ':', coalesce(pitch_result, '?')) AS third"
    trigrams = book.pitch_order.with_neighbours(
        book.pitches.selectExpr("situation_id", *PITCH_ORDER, token_expr),
        first=("third", -2),
        second=("third", -1),
    )
    counts = materialize(
        book.in_turns(trigrams.where("first IS NOT NULL"))
        .groupBy(F.concat_ws(">", "first", "second", "third").alias("pattern"))
        .agg(F.count("*").alias("occurrences"))
    )
    counts = counts.withColumn("total", counts.select(F.sum("occurrences")).scalar())
    return counts.where(F.col("occurrences") * one_in >= F.col("total"))


def compute_outcome_probabilities(book: Scorebook) -> DataFrame:
    """Compute outcome probabilities per ball-strike count from each owner's observed transitions."""
    flat_index = F.col("origin") * NUM_STATES + F.col("target")
    chains = (
        book.in_turns(_count_transitions(book))
        .groupBy("owner", flat_index.alias("cell"))
        .agg(F.sum("moves").alias("moves"))
        .groupBy("owner")
        .agg(F.collect_list(F.struct("cell", "moves")).alias("chain"))
        .select("owner", "chain.cell", "chain.moves")
    )
    probability_fields = ", ".join(
        f"{name}_chance double" for name in REPORTED_OUTCOMES
    )
    schema = f"owner string, strikes int, balls int, moves bigint, {probability_fields}"
    return chains.mapInPandas(_solve_markov_chains, schema)


def _count_transitions(book: Scorebook) -> DataFrame:
    """Count transitions from each `origin` state to each `target` state per plate appearance.

    Plate appearances with an invalid ball-strike count or no outcome are excluded.
    """
    pitches = book.pitches.select(
        "situation_id",
        *PITCH_ORDER,
        "pitch_result",
        encode_count_state().alias("origin"),
    ).fillna({"origin": -1})
    outcome_pos = F.array_position(
        F.lit(list(OUTCOMES)), classify_outcome("pitch_result")
    )
    target = F.coalesce(
        "next_count", F.nullifzero(outcome_pos) + (NUM_COUNT_STATES - 1), F.lit(-1)
    )
    min_state = F.min(F.least("origin", "target")).over(
        Window.partitionBy("situation_id")
    )
    return (
        book.pitch_order.with_neighbours(pitches, next_count=("origin", 1))
        .groupBy("situation_id", "origin", target.alias("target"))
        .agg(F.count("*").alias("moves"))
        .withColumn("lowest_state", min_state)
        .where("lowest_state >= 0")
    )


def _solve_markov_chains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute absorption probabilities for each batch of per-owner Markov chains.

    Each chain has at most NUM_COUNT_STATES * NUM_STATES distinct transitions. Count states are
    eliminated one at a time by redistributing their incoming weight over their outgoing
    transitions. No subtraction is involved, so an unreachable outcome has probability exactly 0.
    """
    for batch in batches:
        weights = np.zeros((len(batch), NUM_COUNT_STATES * NUM_STATES))
        row_idx = np.repeat(np.arange(len(batch)), batch["cell"].map(len))
        weights[row_idx, np.concatenate(batch["cell"].values)] = np.concatenate(
            batch["moves"].values
        )
        weights = weights.reshape(-1, NUM_COUNT_STATES, NUM_STATES)
        transition_counts = weights.sum(axis=2)
        for state in range(NUM_COUNT_STATES):
            weights[:, state, state] = 0
            outgoing_weight = weights[:, state].sum(axis=1, keepdims=True)
            weights[:, state] /= np.where(outgoing_weight > 0, outgoing_weight, 1)
            weights += weights[:, :, [state]] * weights[:, [state], :]
            weights[:, :, state] = 0
        owner_idx, state = np.nonzero(transition_counts)
        probabilities = dict(
            zip(OUTCOMES, weights[owner_idx, state, NUM_COUNT_STATES:].T)
        )
        yield pd.DataFrame(
            {
                "owner": batch["owner"].values[owner_idx],
                "strikes": state // BALL_STATES,
                "balls": state % BALL_STATES,
                "moves": transition_counts[owner_idx, state].astype("int64"),
                **{f"{name}_chance": probabilities[name] for name in REPORTED_OUTCOMES},
            }
        )
