"""Time helpers: archive names, run times, reporting months, candidate runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCHIVE_PREFIX = "MOSMIX_S_"
ARCHIVE_SUFFIX = "_240.kmz"
ARCHIVE_PATTERN = r"MOSMIX_S_(\d{10})_240\.km[lz]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_time_from_name(name="file_name") -> Column:
    """The run (issue) time encoded as yyyyMMddHH in an archive name."""
    digits = F.regexp_extract(_col(name), r"(\d{10})", 1)
    return F.to_timestamp_ntz(F.nullif(digits, F.lit("")), F.lit("yyyyMMddHH"))


def archive_name(run="time_of_prediction") -> Column:
    """Archive file name of a run: MOSMIX_S_<yyyyMMddHH>_240.kmz."""
    return F.concat(F.lit(ARCHIVE_PREFIX), F.date_format(_col(run), "yyyyMMddHH"), F.lit(ARCHIVE_SUFFIX))


def run_id(run="time_of_prediction") -> Column:
    """Partition value of a run: yyyyMMddHH text."""
    return F.date_format(_col(run), "yyyyMMddHH")


def parse_time_step(c="time_step") -> Column:
    """ISO text such as 2020-05-30T01:00:00.000Z as a zone-free UTC timestamp."""
    text = F.regexp_replace(_col(c), r"(Z|[+-]00:?00)$", "")
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")),
    ).cast("timestamp_ntz")


def reporting_month(run_date: dt.date) -> tuple[int, int]:
    """The month a daily market load refreshes.

    On days 1 and 2 the previous month is still being completed, so it is
    reloaded; from day 3 on the current month is.
    """
    if run_date.day < 3:
        first = run_date.replace(day=1) - dt.timedelta(days=1)
        return first.year, first.month
    return run_date.year, run_date.month


def market_file_name(year: int, month: int, suffix: str) -> str:
    """Monthly market file name, month not zero-padded: 2020_5_<suffix>.csv."""
    return f"{year}_{month}_{suffix}.csv"


def candidate_runs(now: dt.datetime, first: int = 3, last: int = 11) -> list[dt.datetime]:
    """Run hours ``first`` to ``last`` hours before ``now``, truncated to the hour."""
    return [(now - dt.timedelta(hours=i)).replace(minute=0, second=0, microsecond=0)
            for i in range(first, last + 1)]


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime, date or ISO text, independent of the session zone."""
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.to_timestamp_ntz(F.lit(str(value)))


_EPOCH = "1970-01-01 00:00:00"


def epoch_seconds(c) -> Column:
    """Seconds since 1970-01-01 of a zone-free timestamp."""
    return F.timestamp_diff("SECOND", F.to_timestamp_ntz(F.lit(_EPOCH)), _col(c))


def from_epoch_seconds(c) -> Column:
    """Zone-free timestamp from seconds since 1970-01-01."""
    return F.timestamp_add("SECOND", _col(c), F.to_timestamp_ntz(F.lit(_EPOCH)))
