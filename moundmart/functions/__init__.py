"""Scalar column expressions that implement the warehouse's business rules.

None of them fails on bad data, and none depends on the session's time zone or ANSI mode.
"""
