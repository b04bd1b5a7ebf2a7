"""Surrogate key generation and pseudonymization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: str) -> Column:
    """Return the MD5 hash of the given columns concatenated with '||'.

    Nulls are skipped, so two dimension members can share a key. Consumers persist these keys, so
    they must stay stable; the data quality reports list such collisions instead.
    """
    return F.md5(F.concat_ws("||", *parts))


def hash_email(email: Column) -> Column:
    """Return the SHA-256 hash of the unmodified email address, or '' if it is null or empty."""
    empty_string = F.lit("")
    return F.coalesce(F.sha2(F.nullif(email, empty_string), 256), empty_string)
