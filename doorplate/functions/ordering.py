"""SQL sort keys. All are ascending, so an aggregate can use them to select the first row."""

from __future__ import annotations

MAX_DATE = "DATE '9999-12-31'"
MIN_DATE = "DATE '0001-01-01'"

END_DATE_DESC = f"-unix_date(ifnull(end_date, {MAX_DATE}))"
LAST_UPDATE_DESC = f"-unix_date(ifnull(last_update_date, {MIN_DATE}))"

# Active records (null end_date) first, then by latest end date, then by latest update.
MOST_RECENT_FIRST = (END_DATE_DESC, LAST_UPDATE_DESC)


def nulls_last(*columns: str) -> tuple[str, ...]:
    """Return sort keys that order the columns ascending, with nulls last."""
    return tuple(
        sort_key for column in columns for sort_key in (f"isnull({column})", column)
    )
