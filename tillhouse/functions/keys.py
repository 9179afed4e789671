"""Surrogate keys for dimensions. Each is derived from the natural key alone, so fact tables need no lookup join."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    hour,
    lit,
    lower,
    minute,
    regexp_replace,
    sha1,
    substring,
    unix_date,
    xxhash64,
)

# Key format: the SHA-1 prefix lengths in hex digits, the modulus that fits a store ID into
# a 32-bit integer, and the default key for sales with no cashier.
KEY_DIGITS = 10
LOCATION_DIGITS = 8
LOCATION_MODULUS = 2147483647
UNKNOWN_STAFF = "unknown"

MINUTES_PER_DAY = 24 * 60


def _short_hash(text: Column, digits: int = KEY_DIGITS) -> Column:
    return substring(sha1(text), 1, digits)


def location_id(name: Column) -> Column:
    """Hash a cleaned store name to an integer ID. A null name is treated as an empty string."""
    hex_digest = _short_hash(lower(coalesce(name, lit(""))), LOCATION_DIGITS)
    return (conv(hex_digest, 16, 10).cast("bigint") % LOCATION_MODULUS).cast("int")


def store_key(name: Column) -> Column:
    """Hash a cleaned store name to a 64-bit key that distinguishes names whose :func:`location_id` collides."""
    return xxhash64(lower(name))


def staff_key(staff_id: Column) -> Column:
    """Return the pseudonymized key for a cleaned cashier ID."""
    return coalesce(_short_hash(staff_id), lit(UNKNOWN_STAFF))


def product_key(product_id: Column) -> Column:
    """Return the surrogate key for a cleaned product ID."""
    return _short_hash(product_id)


def calendar_key(instant: Column) -> Column:
    """Convert a UTC timestamp to whole minutes since the Unix epoch, rounding down even before 1970."""
    epoch_days = unix_date(instant.cast("date")).cast("bigint")
    return epoch_days * MINUTES_PER_DAY + hour(instant) * 60 + minute(instant)


def folder_name(store: Column) -> Column:
    """Build a short, filesystem-safe directory name for a store, such as ``east-gate-6f1ed002ab``."""
    slug = substring(regexp_replace(lower(store), "[^a-z0-9]+", "-"), 1, 60)
    return coalesce(concat(slug, lit("-"), _short_hash(store)), lit("no-store"))
