"""Timestamp parsing and store-local calendar columns.

All timestamps are ``TIMESTAMP_NTZ``, holding either UTC or store-local time, so nothing here
depends on the session time zone.
"""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    convert_timezone,
    expr,
    get,
    lit,
    make_dt_interval,
    regexp_replace,
    split,
    timestamp_add,
    to_date,
    trunc,
    unix_micros,
    when,
)

from tillhouse.functions.text import padded_pattern

# Fallback for stores missing from the time zone table.
DEFAULT_ZONE = "America/New_York"

# Local hours covered by each daypart.
DAYPARTS = {
    "open-noon": range(0, 12),
    "noon-5": range(12, 17),
    "5-close": range(17, 24),
}

# Lookback window of a POS vendor export, in days.
EXPORT_DAYS = 30

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_YEAR = r"(?!0000)\d{4}"
_TIME = r"\d\d:\d\d(?::\d\d(?:\.\d{1,6})?+)?+"
_DATE = rf"(?:({_YEAR})-(\d\d)-(\d\d)|(\d\d)/(\d\d)/({_YEAR}))"
_ZONE = r"(?:[Zz]|([+-])([01]\d|2[0-3]):([0-5]\d))"
_TIMESTAMP = padded_pattern(rf"{_DATE}(?:[Tt ]({_TIME}){_ZONE}?+)?+")

# Replacements that reorder the capture groups of _TIMESTAMP. Unmatched groups are empty, so a missing offset is 0.
_ISO_REPLACEMENT = "$1$6-$2$4-$3$5 $7"
_OFFSET_REPLACEMENT = r"$8\0$9$10"

# Fast path: most timestamps are plain ISO 8601, with or without an offset, and are much cheaper to cast directly.
_ISO_PREFIX = rf"\A{_YEAR}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?+"
_ISO_WITH_ZONE = rf"{_ISO_PREFIX}(?:Z|[+-](?:0\d|1[0-4]):[0-5]\d)\z"
_ISO_WITHOUT_ZONE = rf"{_ISO_PREFIX}\z"


def to_utc_ntz(ts: Column) -> Column:
    """Convert a time-zone-aware ``TIMESTAMP`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(ts), lit("1970-01-01").cast("timestamp_ntz")
    )


def read_instant(text: Column) -> Column:
    """Parse text to a UTC timestamp, returning null if it is invalid.

    Accepts ``YYYY-MM-DD`` or ``MM/DD/YYYY``, alone or followed by ``T`` or a space,
    ``HH:MM[:SS[.ffffff]]`` and an optional ``Z`` or ``+HH:MM``. Values without an offset are treated as UTC.
    """
    naive_ts = regexp_replace(text, _TIMESTAMP, _ISO_REPLACEMENT).try_cast(
        "timestamp_ntz"
    )
    offset_hhmm = regexp_replace(text, _TIMESTAMP, _OFFSET_REPLACEMENT).cast("int")
    offset = make_dt_interval(
        hours=(offset_hhmm / 100).cast("int"), mins=offset_hhmm % 100
    )
    return (
        when(text.rlike(_ISO_WITH_ZONE), to_utc_ntz(text.try_cast("timestamp_ltz")))
        .when(text.rlike(_ISO_WITHOUT_ZONE), text.try_cast("timestamp_ntz"))
        .when(text.rlike(_TIMESTAMP), naive_ts - offset)
    )


def export_start(end: Column) -> Column:
    """Return the start of the export window that ends at ``end``."""
    return end - expr(f"INTERVAL {EXPORT_DAYS} DAYS")


@cache
def _zone_names() -> str:
    java = SparkSession.active().sparkContext._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    # Java lists a few non-IANA zones and omits three IANA zones that Spark still supports.
    return " ".join(
        [
            *(name for name in zone_ids if not name.startswith("SystemV/")),
            "EST",
            "HST",
            "MST",
        ]
    )


def is_zone(name: Column) -> Column:
    """Return true for a valid IANA time zone name. Offsets and abbreviations such as ``PST`` are rejected."""
    return array_contains(split(lit(_zone_names()), " "), name)


def to_local_time(ts_utc: Column, zone: Column) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return convert_timezone(lit("UTC"), zone, ts_utc)


def weekday_name(weekday: Column) -> Column:
    """Return the English name for a weekday index, where Monday is 0."""
    return get(lit(list(WEEKDAYS)), weekday)


def daypart(hour: Column) -> Column:
    """Map a local hour to its daypart."""
    return coalesce(
        *(when(hour < hours.stop, name) for name, hours in DAYPARTS.items())
    )


def calendar_columns(ts_local: Column) -> dict[str, Column]:
    """Derive ``date``, ``hour``, ``day_of_week`` and ``daypart`` from a local timestamp."""
    date = ts_local.cast("date")
    hour = F.hour(ts_local)
    return {
        "date": date,
        "hour": hour,
        "day_of_week": weekday_name(F.weekday(date)),
        "daypart": daypart(hour),
    }


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def month_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(moment), "month")
