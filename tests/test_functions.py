"""Tests for scalar column functions, checked against Python's standard library and worked examples."""

import hashlib
import json
import math
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.odd_fleet import EDGE_CASE_TEXTS, compute_certificate
from tests.support import at, make_df, collect_column
from wattledger.functions import energy, identity, numbers, power, times
from wattledger.functions.json_values import parse_json_fields
from wattledger.settings import AccountingSettings, ForecastSettings, Quota, RiskPolicy


@pytest.fixture
def check(spark):
    """Assert that an expression over the column ``x`` maps each input to its expected value."""

    def assert_results(expression, cases):
        df = make_df(
            spark, [{"place": index, "x": value} for index, value in enumerate(cases)]
        )
        results = collect_column(df.withColumn("y", expression), "y", "place")
        assert dict(zip(cases, results)) == cases

    return assert_results


def test_parse_instant_accepts_only_complete_valid_timestamps(check):
    invalid = [
        "",
        "2025-04-08",
        "2025-04-08T00:00:00",
        "2025-04-08 00:00:00Z",
        "2025-04-08T00:00:00Z\n",
        " 2025-04-08T00:00:00Z",
        "2025-04-08T00:00:00.1234567Z",
        "2025-04-08T00:00:00+0800",
        "2025-04-08T24:00:00Z",
        "2025-04-08T00:00:60Z",
        "2025-02-29T00:00:00Z",
        "0000-01-01T00:00:00Z",
        "1744070400000",
    ]
    valid = {
        "2025-04-08T00:00:00Z": at(0),
        "2025-04-08T08:00:30.0+08:00": at(0.5),
        "2025-04-07T20:30:00.000001-03:30": at(0) + times.MICROSECOND,
        "2024-02-29T00:00:00Z": datetime(2024, 2, 29, tzinfo=UTC),
    }
    check(times.parse_instant("x"), valid | dict.fromkeys(invalid))


def test_timestamps_are_floored_before_and_after_epoch(check):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)
    check(
        times.floor_to_step("x", 15),
        {at(29.9): at(15), pre_epoch: datetime(1969, 12, 31, 23, 45, tzinfo=UTC)},
    )
    check(
        times.format_iso_millis("x"),
        {at(0): "2025-04-08T00:00:00.000Z", pre_epoch: "1969-12-31T23:59:59.999Z"},
    )


def test_format_local_time(check):
    cases = {
        "2025-09-28T16:30:00.923Z": "2025-09-29 00:30:00",
        "2025-03-08T18:30:00Z": "2025-03-09 02:30:00",  # Falls in a DST gap in the session time zone
        "bad": "bad",
        "": None,
    }
    check(times.format_local_time("x"), cases)


def test_class_period_bounds_are_inclusive(check):
    epsilon = times.MICROSECOND
    cases = {
        at(10) - epsilon: 0,
        at(10): 1,
        at(60): 1,
        at(60) + epsilon: 0,
        at(495): 8,
        at(545) + epsilon: 0,
    }
    check(times.class_period("x"), cases)
    check(times.class_period("x", "UTC"), {at(10): 0, at(490): 1})


def test_parse_decimal(check):
    valid = {"7": 7.0, " +12.5 ": 12.5, "1e2": 100.0, ".5": 0.5, "5.": 5.0}
    invalid = ["", "1.5f", "0x1p3", "12,5", "nan", "inf", "1_0", "\t7", "1e", "٣", None]
    check(F.expr(numbers.parse_decimal("x")), valid | dict.fromkeys(invalid))
    check(
        F.expr(numbers.parse_padded_decimal("x")),
        {" 7\r\n": 7.0, "　7": 7.0, "1\n2": None, "7 W": None},
    )


def test_parse_lenient_number_matches_python_float(check):
    def python_float(text):
        try:
            return float(text)
        except ValueError:
            return None

    texts = [
        "1_000",
        "1__0",
        "_1",
        "1_",
        "1_0.0_1e1_0",
        "1._5",
        "\t7\n",
        "-INF",
        "+Infinity",
        "1.0d",
        "infinit",
    ]
    check(
        F.expr(numbers.parse_lenient_number("x")),
        {text: python_float(text) for text in texts},
    )
    check(
        F.isnan(F.expr(numbers.parse_lenient_number("x"))),
        {"nan": True, " -NaN": True, "nano": False},
    )


def test_parse_integer_rejects_fractions_and_overflow(check):
    int_cases = {
        "8": 8,
        " 8.0 ": 8,
        "1e2": 100,
        "7.5": None,
        "2147483648": None,
        "1e999999999": None,
        "x": None,
    }
    check(F.expr(numbers.parse_integer("x", "int")), int_cases)
    bigint_cases = {
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        f"{2**60}.5": None,
        f"{2**53 + 1}.0": 2**53 + 1,
    }
    check(F.expr(numbers.parse_integer("x", "bigint")), bigint_cases)


def test_parse_json_fields_accepts_only_well_formed_objects(check):
    # Synthetic test data, intentionally malformed.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},{"a": 2}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a',
    ]
    non_objects = ['[{"a": 1}]', "null", "3", '"{}"', "", None]
    objects = ["{}", ' {"a": null}\n', '{"a": {"b": 1, "b": 2}}', '{"_checksum": 1}']
    cases = dict.fromkeys(malformed + non_objects, False) | dict.fromkeys(objects, True)
    check(parse_json_fields("x", ["a"]).isNotNull(), cases)
    check(
        parse_json_fields("x", ["a"])["a"].cast("string"),
        {'{"a": 1, "A": 3, "a": 2}': "2", '{"A": 3}': None},
    )


# These are dummy keys for testing only.
@pytest.mark.parametrize("key", ["short", "k" * 64, "ключ" * 20])
def test_certificate_matches_hmac_sha256(check, key):
    addresses = ["02:00:5E:10:C0:DE", "02-00-5e-10-c0-de", " aa", "straße", ""]
    check(
        identity.certificate("x", key),
        {address: compute_certificate(address, key) for address in addresses},
    )


def test_device_id_to_mac(check):
    invalid_ids = dict.fromkeys(
        [str(2**48), "9" * 30, "-1", "+1", " 1", "1.0", "", "pc"]
    )
    check(
        identity.device_id_to_mac("x"),
        {"2200601411806": "02:00:5E:10:C0:DE", **invalid_ids},
    )
    check(identity.device_id_to_scrambled_mac("x"), {"0255": "00:00:03:0F:3F:FF"})


def test_fingerprint_matches_hash_of_python_json_dumps(check):
    def expected_fingerprint(text):
        document = json.dumps(
            dict.fromkeys(identity.FINGERPRINT_FIELDS, text), sort_keys=True
        )
        return hashlib.sha256(document.encode()).hexdigest()[:16]

    texts = [
        "plain/text",
        "ends with,",
        "é" * 5000,
        "".join(map(chr, range(300))),
        *EDGE_CASE_TEXTS,
    ]
    device_struct = F.struct(
        *(F.col("x").alias(field) for field in identity.FINGERPRINT_FIELDS)
    )
    check(
        identity.fingerprint(device_struct),
        {text: expected_fingerprint(text) for text in texts},
    )


def test_risk_levels(check):
    check(
        identity.risk_level("x"),
        {15 / 16: "low", 14 / 16: "medium", 12 / 16: "medium", 11 / 16: "high"},
    )


def test_power_estimates(check):
    gpu_cases = {
        "RTX 4090": 250.0,
        "rtx 3060": 137.5,
        "MX250 RTX": 15.0,
        "4090": 42.5,
        None: 42.5,
    }
    check(power.estimated_gpu_watts("x", "50"), gpu_cases)
    cpu_cases = {
        "Intel Xeon": 93.0,
        "AMD Threadripper": 85.2,
        "AMD Ryzen 5": 51.8,
        "Ryzen 9": 51.0,
        None: 51.0,
    }
    check(F.round(power.estimated_cpu_watts("x", "NULL", "100"), 6), cpu_cases)
    check(
        F.round(power.estimated_system_watts(F.lit(10), F.lit(20), "x"), 6),
        {1024.0: 76.035},
    )


def test_high_load_takes_precedence_when_thresholds_are_equal(check):
    cases = {5.0: "HIGH", math.nextafter(5.0, 0): "HIGH", 4.99: "LOW", None: None}
    check(energy.load_level("x", F.lit(5.0), F.lit(5.0)), cases)


def test_co2_uses_configured_step_and_emission_factor(check):
    check(
        energy.co2_kg("x", AccountingSettings(step_minutes=30, emission_factor=0.25)),
        {2000.0: 0.25},
    )


@pytest.mark.parametrize(
    ("settings", "values"),
    [
        (AccountingSettings, {"step_minutes": 7}),
        (ForecastSettings, {"window": 0}),
        (ForecastSettings, {"step_minutes": 30, "lookback_minutes": 45}),
        (Quota, {"daily_limit_kwh": 0}),
        (RiskPolicy, {"baseline": "median"}),
        (RiskPolicy, {"low_risk_above": 0.5}),
    ],
)
def test_invalid_settings_are_rejected(settings, values):
    with pytest.raises(ValueError):
        settings(**values)
