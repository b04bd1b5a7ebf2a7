"""Fault injection helpers for failing a job mid-run."""

from __future__ import annotations

from moundmart.sources.warehouse import TableSpec, Warehouse


class InjectedFailure(Exception):
    pass


def fail_before_write(warehouse: Warehouse, spec: TableSpec) -> Warehouse:
    """Return a reopened warehouse that raises `InjectedFailure` before writing to the given table."""

    def raise_failure(rows) -> None:
        raise InjectedFailure(f"stopped before writing {spec.name}")

    failing_warehouse = warehouse.reopened()
    table = failing_warehouse.table(spec)
    table.overwrite = table.append = table.merge = table.apply = raise_failure
    return failing_warehouse
