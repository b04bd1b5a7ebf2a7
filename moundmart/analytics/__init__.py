"""Baseball reports on the mart and the scorebook.

Each report aggregates before applying window functions, so a window partition contains a player's
distinct pitch types, grid cells or days rather than individual pitches.
"""
