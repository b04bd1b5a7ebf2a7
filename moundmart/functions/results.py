"""Column expressions for the scoring app's pitch results, counts and speeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result codes from the scoring app. Hits are ordered by number of bases.
HITS = ("oneBaseHit", "twoBaseHit", "threeBaseHit", "fourBaseHit")
OUTCOMES = {
    "hit": HITS,
    "free_base": ("baseOnBalls", "freePass", "hitByPitch", "interference"),
    "strikeout": ("outSwinging", "outLooking", "struckOut", "droppedThird"),
    "sacrifice": ("sacBunt", "sacFly"),
    "in_play": ("groundOut", "flyOut", "twinKilling", "reachedOnError", "choicePlay"),
}
AT_BAT_OUTCOMES = ("hit", "strikeout", "in_play")
HOME_RUN = HITS[-1]
MISSED_SWINGS = ("missedSwing", "outSwinging", "droppedThird")
CALLED_STRIKES = ("calledStrike", "outLooking")
CALLED_BALLS = ("calledBall", "baseOnBalls")

# Plausible pitch speed range, in km/h.
SLOWEST, FASTEST = 40, 170

# Side length of the square pitch location pad, which is centred on the strike zone.
PAD_SIZE = 300

# Before a pitch there are 0 to 2 strikes and 0 to 3 balls.
STRIKE_STATES, BALL_STATES = 3, 4
NUM_COUNT_STATES = STRIKE_STATES * BALL_STATES


def classify_outcome(last_result_col: str) -> Column:
    """Classify a plate appearance by its last pitch result, or as 'open' if it is incomplete."""
    result = F.col(last_result_col)
    outcome_cases = (
        F.when(result.isin(*codes), outcome) for outcome, codes in OUTCOMES.items()
    )
    return F.coalesce(*outcome_cases, F.lit("open"))


def count_bases(result_col: str) -> Column:
    """Return the number of bases for a hit, or 0 for any other result."""
    return F.array_position(F.lit(list(HITS)), F.col(result_col))


def encode_count_state() -> Column:
    """Encode `strikes` and `balls` as an integer below NUM_COUNT_STATES, or null if invalid."""
    strikes, balls = F.col("strikes"), F.col("balls")
    is_valid = strikes.between(0, STRIKE_STATES - 1) & balls.between(0, BALL_STATES - 1)
    return F.when(is_valid, strikes * BALL_STATES + balls)


def get_valid_speed() -> Column:
    """Return the pitch `speed`, or null if it is outside the plausible range."""
    speed = F.col("speed")
    return F.when(speed.between(SLOWEST, FASTEST), speed)
