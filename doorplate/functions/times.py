"""Convert between TIMESTAMP_NTZ and epoch microseconds, independently of the session time zone."""

from __future__ import annotations

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros_sql(timestamp: str) -> str:
    return f"bigint(cast({timestamp} - {_EPOCH} AS decimal(19, 6)) * 1000000)"


def from_micros_sql(micros: str) -> str:
    return f"{_EPOCH} + {micros} * INTERVAL '0.000001' SECOND"
