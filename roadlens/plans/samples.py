"""Kept samples: one row per trip and instant, on a bucketed timeline.

Stored history holds replays and retransmissions. Every ordered measure works
on the *kept* samples: among rows sharing ``trip_id`` and ``timestamp`` the
one greatest on the remaining columns in record order, nulls lowest.
``trip_id`` is compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadlens.operators.timeline import Timeline, build_timeline
from roadlens.schemas import CAN_COLUMNS, FCDS_COLUMNS


def can_timeline(can: DataFrame, bucket_seconds: int | None = None) -> Timeline:
    return build_timeline(can.select(*CAN_COLUMNS), bucket_seconds=bucket_seconds, dedup=True)


def fcds_timeline(fcds: DataFrame, bucket_seconds: int | None = None) -> Timeline:
    return build_timeline(fcds.select(*FCDS_COLUMNS), bucket_seconds=bucket_seconds, dedup=True)


def _sql_list(cols: list[str]) -> str:
    return ", ".join(f'"{c}" DESC NULLS LAST' for c in cols)


def kept_sql(table: str, columns: list[str]) -> str:
    """SQL (DuckDB dialect) selecting the kept rows of a stored table."""
    rest = columns[2:]
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER ("
        f'PARTITION BY trip_id, "timestamp" ORDER BY {_sql_list(rest)}) AS _rn '
        f"FROM {table}) WHERE _rn = 1"
    )


# Kept vehicle-bus samples and kept fixes, as SQL common table expressions.
KEPT_CAN_SQL = kept_sql("can_samples", CAN_COLUMNS)
KEPT_FCDS_SQL = kept_sql("fcds_samples", FCDS_COLUMNS)
