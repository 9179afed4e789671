"""Test the scalar expressions against plain Python. The malformed values are synthetic."""

import datetime as dt
import hashlib
import math
import random
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from tillhouse.functions import chance, keys, money, text, times, values

batch_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def apply_function(spark, function, inputs, data_type="STRING"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_maps(spark, function, expected, data_type="STRING"):
    assert (
        dict(zip(expected, apply_function(spark, function, expected, data_type)))
        == expected
    )


@pytest.mark.parametrize("clean", [text.clean_text, text.clean_id])
def test_text_is_trimmed_and_title_cased(spark, clean):
    expected = {
        None: None,
        "": None,
        " \t\xa0\u2003\n": None,
        "\u3000o'dell 3.5g\x85": "O'Dell 3.5G",
        "ADULT-USE": "Adult-Use",
        "In-Store ": "In-Store",
        "McCoy": "Mccoy",
        "TK00-007": "Tk00-007",
        "0042": "0042",
        "two  blanks": "Two  Blanks",
        "CRÈME 抹茶tonic": "Crème 抹茶Tonic",
        "ßig ǆem ﬁne": "Ssig ǅem Fine",
        "ΟΔΟΣ": "Οδος",
        "a~ b~c ~": "A~ B~C ~",
        "x" * 5000 + "-y": "X" + "x" * 4999 + "-Y",
    }
    assert_maps(spark, clean, expected)


@pytest.mark.parametrize("clean", [text.clean_text, text.clean_id])
def test_cleaning_matches_python_on_random_text(spark, clean):
    rng = random.Random(1)
    words = {
        "".join(rng.choices("aAbBzZ09 -'~.$\\_\t\xa0éÉßǆ茶🌿", k=rng.randrange(8)))
        for _ in range(20_000)
    }
    assert_maps(spark, clean, {word: word.strip().title() or None for word in words})


def test_read_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "12": 12.0,
        " +9.00\xa0": 9.0,
        ".75": 0.75,
        "5.": 5.0,
        "-1.5E1": -15.0,
        "1e-999": 0.0,
        "9" * 20: 1e20,
    }
    invalid = [
        None,
        "",
        ".",
        "-",
        "$18.50",
        "1,204.75",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "1d",
        "1_0",
        "1 0",
        "٣",
    ]
    assert_maps(spark, values.read_number, valid | dict.fromkeys(invalid))


@batch_settings
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_numbers_round_trip(spark, numbers):
    assert apply_function(spark, values.read_number, map(repr, numbers)) == numbers


def test_quantities_truncate_and_counts_round_half_to_even(spark):
    truncated = {
        "3.9": 3,
        "-3.9": -3,
        "2147483647.9": 2147483647,
        "2147483648": None,
        "x": None,
    }
    assert_maps(spark, values.read_quantity, truncated)
    assert_maps(
        spark,
        values.read_count,
        {"2.5": 2, "3.5": 4, "-2.6": -3, "2147483647.5": None, "x": None},
    )


def test_parses_boolean_flags(spark):
    valid = {
        "TRUE": True,
        " t\xa0": True,
        "Yes": True,
        "1": True,
        "False": False,
        "N": False,
        "0": False,
    }
    invalid = dict.fromkeys([None, "", "?", "1.0", "truely", "on"])
    assert_maps(spark, values.read_flag, valid | invalid)
    assert_maps(spark, values.is_set, valid | dict.fromkeys(invalid, False))


def test_parses_only_supported_timestamp_formats(spark):
    noon = dt.datetime(2026, 3, 4, 12)
    valid = {
        "2026-03-04": noon.replace(hour=0),
        "\t03/04/2026\xa0": noon.replace(hour=0),
        "2026-03-04t12:00z": noon,
        "03/04/2026 07:00-05:00": noon,
        "2026-03-04T11:30:00-00:30": noon,
        " 2026-03-04T11:30:00-00:30": noon,
        "2026-03-05T11:00:00+23:00": noon,
        "2026-03-04 12:00:00.5": noon.replace(microsecond=500000),
        "2024-02-29T12:00:00.000001Z": dt.datetime(2024, 2, 29, 12, 0, 0, 1),
    }
    invalid_dates = [
        None,
        "",
        "now",
        "2026",
        "2026-3-4",
        "2026-02-29",
        "0000-01-01",
        "13/01/2026",
    ]
    invalid_times = ["Z", "T", "T12", "T24:00:00Z", " 12:00:60", "T12:00:00.1234567"]
    invalid_offsets = ["T12:00:00+0100", " 12:00:00 UTC", "T12:00:00+01:60"]
    invalid = invalid_dates + [
        f"2026-03-04{suffix}" for suffix in invalid_times + invalid_offsets
    ]
    assert_maps(spark, times.read_instant, valid | dict.fromkeys(invalid))


@batch_settings
@given(
    st.lists(st.datetimes(dt.datetime(2, 1, 1), dt.datetime(9998, 1, 1)), min_size=50),
    st.randoms(),
)
def test_timestamps_round_trip(spark, instants, rng):
    def format_with_random_offset(instant):
        zone = dt.timezone(dt.timedelta(minutes=rng.randint(-1439, 1439)))
        return instant.replace(tzinfo=dt.timezone.utc).astimezone(zone).isoformat()

    assert (
        apply_function(
            spark, times.read_instant, map(format_with_random_offset, instants)
        )
        == instants
    )


@pytest.mark.parametrize(
    "zone", ["America/New_York", "America/St_Johns", "Pacific/Kiritimati"]
)
def test_local_calendar_columns_across_dst_transitions(spark, zone):
    def build_calendar_struct(instant):
        return struct(
            *times.calendar_columns(times.to_local_time(instant, lit(zone))).values()
        )

    def compute_expected(instant):
        local = instant.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(zone))
        daypart = (
            "open-noon"
            if local.hour < 12
            else "noon-5" if local.hour < 17 else "5-close"
        )
        return local.date(), local.hour, times.WEEKDAYS[local.weekday()], daypart

    start_dates = dt.datetime(2025, 11, 1), dt.datetime(2026, 3, 7)
    instants = [
        start + dt.timedelta(minutes=30 * step)
        for start in start_dates
        for step in range(144)
    ]
    assert_maps(
        spark,
        build_calendar_struct,
        {instant: compute_expected(instant) for instant in instants},
        "TIMESTAMP_NTZ",
    )


def test_is_zone_accepts_only_iana_time_zones(spark):
    assert_maps(
        spark,
        times.is_zone,
        {"Europe/Paris": True, "UTC": True, "Moon/Base": False, "": False, "7": False},
    )
    assert_maps(
        spark,
        times.is_zone,
        dict.fromkeys(["PST", "IST", "Z", "GMT+5", "UTC+3"], False),
    )


def test_surrogate_keys_are_truncated_sha1_hashes(spark):
    names = ["Mill", "Côte 3Rd", ""]
    digests = {name: hashlib.sha1(name.encode()).hexdigest()[:10] for name in names}
    ids = {
        name: int(hashlib.sha1(name.lower().encode()).hexdigest()[:8], 16) % (2**31 - 1)
        for name in names
    }
    assert_maps(spark, keys.product_key, digests)
    assert_maps(spark, keys.staff_key, digests | {None: "unknown"})
    assert_maps(spark, keys.location_id, ids | {None: ids[""]})


def test_calendar_key_floors_to_minute_before_and_after_epoch(spark):
    epoch = dt.datetime(1970, 1, 1)
    expected = {
        epoch + dt.timedelta(seconds=offset): offset // 60
        for offset in (-86401, -60, -30, 0, 59, 1756721700)
    }
    assert_maps(spark, keys.calendar_key, expected, "TIMESTAMP_NTZ")


def test_cents_round_half_away_from_zero(spark):
    rounding_cases = {
        1.005: 1.01,
        -1.005: -1.01,
        0.1 + 0.2: 0.3,
        1.015 - 1: 0.02,
        1e300: 1e300,
    }
    assert_maps(spark, money.cents, rounding_cases, "DOUBLE")
    tolerance_cases = {10.01 - 10: False, 0.0149: False, 1.015 - 1: True, -0.02: True}
    assert_maps(spark, money.exceeds_one_cent, tolerance_cases, "DOUBLE")


@pytest.mark.parametrize("partitions", [1, 7])
def test_cents_sum_is_exact_regardless_of_partitioning(spark, partitions):
    amounts = [
        Decimal(10**15),
        *[Decimal("0.07")] * 5000,
        Decimal("0.005"),
        Decimal(-(10**15)),
    ]
    df = spark.createDataFrame(
        [(float(amount),) for amount in amounts] + [(None,)], "amount DOUBLE"
    )
    total = df.repartition(partitions).agg(money.cents_sum("amount")).first()[0]
    assert (
        total == float(sum(amounts).quantize(Decimal("0.01"), ROUND_HALF_UP)) == 350.01
    )


def test_cents_sum_handles_empty_input_and_huge_amounts(spark):
    assert apply_function(spark, money.cents_sum, [], "DOUBLE") == [0.0]
    assert apply_function(spark, money.cents_sum, [1e300, 1e300, 0.5], "DOUBLE") == [
        2e300
    ]


def test_discount_rate_is_clamped_between_zero_and_one(spark):
    expected = {
        (10.0, 100.0): 0.1,
        (5.0, 0.0): 0.0,
        (-5.0, 10.0): 0.0,
        (20.0, 10.0): 1.0,
        (-5.0, -10.0): 0.5,
    }
    assert_maps(
        spark,
        lambda pair: money.discount_rate(pair.off, pair.of),
        expected,
        "STRUCT<off DOUBLE, of DOUBLE>",
    )


def test_binomial_tail_matches_exact_sum(spark):
    def compute_tail(successes):
        return chance.binomial_tail(successes, lit(900).cast("long"), lit(0.02))

    counts = [19, 20, 21, 45, 120]
    expected = [
        sum(math.comb(900, n) * 49 ** (900 - n) for n in range(successes, 901))
        / 50**900
        for successes in counts
    ]
    assert apply_function(spark, compute_tail, counts, "BIGINT") == pytest.approx(
        expected, rel=1e-9, abs=0
    )
