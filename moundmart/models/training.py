"""Shared training utilities: the holdout split, pitch type encoding and pitch mix features."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundmart.star.events import Scorebook


def held_out() -> Column:
    """Flag about 3/16 of turns as the evaluation holdout set. A turn is never split across sets."""
    return F.substring("situation_id", -1, 1).isin("0", "1", "2").alias("held_out")


@dataclass(frozen=True)
class PitchTypes:
    """A zero-based index of valid pitch types, which are the dimensions of the model vectors."""

    names: tuple[str | None, ...]

    @classmethod
    def of(cls, lookup: DataFrame) -> PitchTypes:
        valid_types = lookup.filter("is_missing = 'NO'").select(
            "pitching_type_english_name"
        )
        rows = valid_types.dropna().distinct().collect()
        # Vectors need at least one dimension, so fall back to a placeholder that matches no code.
        return cls(tuple(sorted(name for (name,) in rows)) or (None,))

    def __len__(self) -> int:
        return len(self.names)

    @cached_property
    def _codes(self) -> Column:
        return F.lit(list(self.names)).cast("array<string>")

    def number(self, code_col: str) -> Column:
        """Return the index of the pitch type code in `code_col`, or null for an unknown code."""
        return (
            F.nullifzero(F.array_position(self._codes, F.col(code_col)).cast("int")) - 1
        )

    def code(self, index: Column) -> Column:
        return F.get(self._codes, index.cast("int"))

    def counts(self) -> Column:
        """Return an aggregate that counts each pitch type index in the `type` column."""
        return F.array(*(F.expr(f"count_if(type = {n})") for n in range(len(self))))

    def sums(self, vector_col: str) -> Column:
        """Return an aggregate that sums a vector column element-wise."""
        return F.array(*(F.expr(f"sum({vector_col}[{n}])") for n in range(len(self))))


def count_pitches_by_type(
    pitches: DataFrame, types: PitchTypes, *aggs: Column
) -> DataFrame:
    """Return each pitcher's total and per-type pitch counts, plus `aggs`, ignoring null types."""
    by_pitcher = pitches.filter("type IS NOT NULL").groupBy("pitcher_key")
    return by_pitcher.agg(
        F.count("*").alias("pitches"), types.counts().alias("counts"), *aggs
    )


def compute_pitch_mix_vectors(
    scorebook: Scorebook, types: PitchTypes, min_pitches: int = 30
) -> DataFrame:
    """Return pitch type shares for pitchers with at least `min_pitches` pitches of a known type."""
    indexed = scorebook.pitches.select(
        "situation_id", types.number("breaking_ball").alias("type")
    )
    total = F.col("pitches")
    mix = F.transform("counts", lambda count: count / total)
    counts = count_pitches_by_type(scorebook.in_turns(indexed), types).filter(
        total >= min_pitches
    )
    return counts.select("pitcher_key", total, mix.alias("mix"))
