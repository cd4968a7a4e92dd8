"""UTC days and run times. Nothing here depends on the session's time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_INSTANT_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)
_MICROS_PER_DAY = 86_400_000_000


def now() -> datetime:
    """The current time in UTC."""
    return datetime.now(UTC)


def to_utc(run_time: datetime) -> datetime:
    """``run_time`` in UTC. A time without a zone is taken to be UTC already."""
    return run_time.astimezone(UTC) if run_time.tzinfo else run_time.replace(tzinfo=UTC)


def run_date(run_time: datetime) -> date:
    """The UTC day that names a run's snapshots."""
    return to_utc(run_time).date()


def run_id(run_time: datetime) -> str:
    """The name of a run's own folders. Repeating a run with the same time reuses them."""
    return to_utc(run_time).strftime("%Y%m%dT%H%M%S%fZ")


def audit_timestamp(run_time: datetime) -> Column:
    """The run time as the value of an audit column."""
    return F.lit(to_utc(run_time))


def utc_day(instant: Column | str) -> Column:
    """The UTC date of a timestamp."""
    micros = F.unix_micros(instant)
    midnight = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date((midnight / _MICROS_PER_DAY).cast("int"))


def iso_instant(text: Column) -> Column:
    """A real time written in ISO 8601 with ``Z`` or an offset; null for any other text."""
    return F.when(text.rlike(_ISO_INSTANT_PATTERN), text.try_cast("timestamp_ltz"))
