"""Quoting and escaping of untrusted identifiers and literals for Spark SQL."""

from __future__ import annotations


def identifier(name: str) -> str:
    """Quote a column or table name that may contain any characters."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(value: str) -> str:
    """Quote a string literal for statements that do not support parameter binding.

    Dollar signs are also escaped to prevent Spark's ${name} variable substitution.
    """
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", r"\u0024")
        + "'"
    )


def format_column_definition(name: str, data_type: str) -> str:
    """Format a column definition for a CREATE TABLE statement."""
    return f"IDENTIFIER({quote_literal(identifier(name))}) {data_type}"
