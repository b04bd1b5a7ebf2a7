"""Name normalization for matching. Uses a pandas UDF, as Spark SQL lacks Unicode normalization."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: Python's \s, excluding the four ASCII separators that it also matches.
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]+"


def _normalize_names(names: pd.Series) -> pd.Series:
    return (
        names.str.normalize("NFKC")
        .str.lower()
        .str.replace(_WHITESPACE_PATTERN, "", regex=True)
    )


def normalize_name(column: str) -> Column:
    """Normalize a name to NFKC, lowercase it and remove whitespace. Accents are preserved.

    Apply this to distinct names rather than to every event row.
    """
    # Marked nondeterministic only so that a filter on the result does not evaluate the UDF twice.
    return F.pandas_udf(_normalize_names, "string").asNondeterministic()(column)
