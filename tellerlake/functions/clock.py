"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    year,
)

# Durations in microseconds, the resolution of Spark's timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
END_OF_TIME = datetime(9999, 12, 31, tzinfo=UTC)

_RUN_ID_FORMAT = "%Y%m%d%H%M%S"


def floor_timestamp(ts: Column | str, interval: int) -> Column:
    """Round ``ts`` down to an epoch-aligned multiple of ``interval`` microseconds."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(interval)))


def shift_timestamp(ts: Column | str, micros: Column | int) -> Column:
    """Shift ``ts`` by an exact number of microseconds."""
    return timestamp_micros(unix_micros(ts) + micros)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(floor(unix_seconds(ts) / (DAY // SECOND)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """Return the first day of the UTC month of ``ts``."""
    return trunc(utc_date(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return floor(pmod(unix_micros(ts), lit(DAY)) / HOUR).cast("int")


def is_in_supported_range(ts: Column | str) -> Column:
    """Check whether ``ts`` is in UTC years 1 to 9999, the range supported in partition names."""
    return year(utc_date(ts)).between(date.min.year, date.max.year)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


def run_date(run_ts: datetime) -> date:
    """Return the UTC start date of a run."""
    return run_ts.astimezone(UTC).date()


def format_run_id(run_ts: datetime) -> str:
    """Format a run's UTC start time as its id, so that ids sort chronologically."""
    return run_ts.astimezone(UTC).strftime(_RUN_ID_FORMAT)


def parse_run_id(run_id: str) -> datetime:
    """Parse a run id into its UTC start time, with second precision."""
    return datetime.strptime(run_id, _RUN_ID_FORMAT).replace(tzinfo=UTC)
