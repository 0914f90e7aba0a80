"""Helpers for capture timestamps and dated file names, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Id exports are named movie_ids_MM_DD_YYYY.json.gz.
_EXPORT_FORMAT = "'movie_ids_'MM_dd_yyyy'.json.gz'"
_EXPORT_PATTERN = r"\Amovie_ids_([0-9]{2})_([0-9]{2})_(?!0000)([0-9]{4})\.json\.gz\z"

# The first and last millisecond of the years 1 to 9999.
_EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def from_epoch_ms(milliseconds: Column) -> Column:
    """Convert epoch milliseconds to a ``timestamp_ntz`` in UTC, or null outside the years 1 to 9999."""
    timestamp = F.timestamp_add(
        "MILLISECOND", milliseconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return F.when(milliseconds.between(*_EPOCH_MS_RANGE), timestamp)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour; ``date_trunc`` would convert via the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def latest_export_filename(as_of_date: Column) -> Column:
    """Return the previous day's export file name, the latest that can exist on ``as_of_date``."""
    return F.date_format(F.date_sub(as_of_date, 1), _EXPORT_FORMAT)


def export_date(file_name: Column) -> Column:
    """Parse the date from an export file name, returning null for other files and invalid dates."""
    iso_date = F.regexp_replace(file_name, _EXPORT_PATTERN, "$3-$1-$2")
    return F.when(file_name.rlike(_EXPORT_PATTERN), iso_date.try_cast("date"))
