"""Calendar period, date and latency helpers that are independent of the session time zone."""

from dataclasses import dataclass
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_SECONDS_PER_HOUR = 3_600

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar months within one year, in the time zone `zone`."""

    year: int
    first_month: int
    last_month: int
    zone: str = "UTC"

    def __post_init__(self) -> None:
        if not 1 <= self.first_month <= self.last_month <= 12:
            raise ValueError(
                f"months must ascend within 1..12, got {self.first_month}..{self.last_month}"
            )

    def contains(self, epoch_s: Column) -> Column:
        """Check whether epoch seconds fall in the period, using a range predicate that supports pushdown."""
        return (epoch_s >= self._start_of(self.first_month)) & (
            epoch_s < self._start_of(self.last_month + 1)
        )

    def _start_of(self, month: int) -> int:
        year_offset, month_index = divmod(month - 1, 12)
        return int(
            datetime(
                self.year + year_offset, month_index + 1, 1, tzinfo=ZoneInfo(self.zone)
            ).timestamp()
        )


def epoch_date(epoch_s: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999 (e.g. for epoch milliseconds)."""
    epoch_day = F.floor(epoch_s / _SECONDS_PER_DAY).try_cast("int")
    return F.when(
        epoch_s.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        F.date_from_unix_date(epoch_day),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_date(F.unix_seconds(timestamp))


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of a timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, _SECONDS_PER_HOUR))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def latency_ms(start: Column | str, end: Column | str, exact: bool = False) -> Column:
    """Return the milliseconds from `start` to `end`, first truncating both to whole seconds unless `exact` is set."""
    if exact:
        return F.unix_millis(end) - F.unix_millis(start)
    return (F.unix_seconds(end) - F.unix_seconds(start)) * 1000
