"""Star schema queries computed directly from a data directory, without warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moundmart.sources.exports import Exports
from moundmart.star.events import Scorebook
from moundmart.star.fact import (
    Dimensions,
    resolve_owners_as_of_save,
    resolve_with_defaults,
)
from moundmart.star.mart import build_initial_mart, materialize_mart_inputs
from moundmart.star.owners import build_owner_history


def pitch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed event per pitch that has a matching situation and game."""
    return Scorebook.of(Exports(spark, data_dir)).events


def fact_default_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact keys with unknown codes mapped to the no-data member and handedness optional."""
    exports = Exports(spark, data_dir)
    return resolve_with_defaults(Scorebook.of(exports), Dimensions.of(exports))


def fact_owner_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitch with the owner version valid at its save time."""
    exports = Exports(spark, data_dir)
    return resolve_owners_as_of_save(
        Scorebook.of(exports).events, build_owner_history(exports)
    )


def mart_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-column pitching mart of an initial build, without using a warehouse."""
    exports = Exports(spark, data_dir)
    return build_initial_mart(
        materialize_mart_inputs(Scorebook.of(exports)), Dimensions.of(exports)
    )
