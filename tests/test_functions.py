"""Edge-case tests for the column expression helpers."""

from __future__ import annotations

import math
import random
from datetime import date
from decimal import Decimal, localcontext

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartload.functions import amounts, clock, geodesy, privacy, wide_numbers
from tests.builders import epoch_ms

# Dummy encryption key.
KEY = bytes(range(100, 116))


@pytest.fixture
def apply(spark):
    def evaluate(function, values, schema="value string"):
        df = spark.createDataFrame(
            [value if isinstance(value, tuple) else (value,) for value in values],
            schema,
        )
        return [row[0] for row in df.select(function(*df.columns)).collect()]

    return evaluate


def test_date_rolls_over_at_midnight_in_the_business_time_zone(apply):
    midnight = epoch_ms("03-09 00:00")
    days = apply(
        clock.day_of_millis,
        [midnight - 1, midnight, -8 * clock.HOUR_MS - 1, None],
        "value bigint",
    )
    assert days == [date(2025, 3, 8), date(2025, 3, 9), date(1969, 12, 31), None]
    assert clock.start_millis(date(2025, 3, 9)) == midnight


def test_timestamp_round_trips_in_session_time_zone_dst_gap(apply):
    assert apply(clock.parse_clock, ["2025-03-09 02:30:00"]) == [
        epoch_ms("03-09 02:30")
    ]
    assert apply(
        clock.clock_text, [epoch_ms("03-09 02:30:00.999")], "value bigint"
    ) == ["2025-03-09 02:30:00"]


def test_invalid_or_malformed_timestamps_parse_to_null(apply):
    invalid = [
        "2025-02-29 00:00:00",
        "2025-03-01 24:00:00",
        "2025-3-01 00:00:00",
        "2025-03-01T00:00:00",
        "",
        None,
    ]
    assert set(apply(clock.parse_clock, [*invalid, "2025-03-01 00:00:00\n"])) == {None}
    compact = [
        "20250301080000",
        "202503010800",
        "00000000000000",
        "20250301256100",
        "2025-03-01 08:00:00",
    ]
    assert apply(clock.parse_compact_clock, compact) == [
        epoch_ms("03-01 08:00"),
        None,
        None,
        None,
        None,
    ]


def test_ratios_round_half_up_exactly(apply):
    pairs = [(57, 200), (1, 8), (-1, 8), (1, 0), (None, 3)]
    ratios = apply(
        lambda numerator, denominator: amounts.rounded_ratio(numerator, denominator, 2),
        pairs,
        "part bigint, whole bigint",
    )
    assert ratios == [Decimal("0.29"), Decimal("0.13"), Decimal("-0.13"), None, None]


def test_masking_redacts_valid_values_and_nulls_invalid_ones(apply):
    # Synthetic names, phone numbers and email addresses.
    assert apply(privacy.mask_name, ["Ann Lee", "𠁴三", "", None]) == [
        "A*",
        "𠁴*",
        "*",
        None,
    ]
    assert apply(
        privacy.mask_phone, ["13800001234", "13800001234\n", "12800001234"]
    ) == ["138****1234", None, None]
    assert apply(
        privacy.mask_email, ["a.b@example.org", "a@example", " a@example.org"]
    ) == ["***@example.org", None, None]


def test_pseudonyms_differ_by_salt_and_preserve_nulls(apply):
    pseudonyms_a, pseudonyms_b = (
        apply(
            lambda value, salt=salt: privacy.pseudonymize(value, salt=salt),
            ["x", "x", None],
        )
        for salt in "ab"
    )
    assert pseudonyms_a[0] == pseudonyms_a[1] != pseudonyms_b[0]
    assert pseudonyms_a[2] is None


def test_encryption_round_trips_with_a_fresh_iv_each_time(apply):
    plaintexts = ["same", "same", "", "车牌 🚚", None]
    ciphertexts = apply(lambda text: privacy.encrypt(text, KEY), plaintexts)
    assert ciphertexts[0][:24] != ciphertexts[1][:24]
    assert [len(ciphertext) // 2 for ciphertext in ciphertexts[:4]] == [
        len(text.encode()) + 28 for text in plaintexts[:4]
    ]
    assert (
        apply(lambda ciphertext: privacy.decrypt(ciphertext, KEY), ciphertexts)
        == plaintexts
    )


def test_decryption_matches_the_published_gcm_test_vector(apply):
    ciphertext = (
        "00" * 12
        + "0388dace60b6a392f328c2b971b2fe78"
        + "ab6e47d42cec13bdf53a67b21257bddf"
    )
    # All values after the first are deliberately corrupted.
    values = [ciphertext, ciphertext[:-1] + "0", ciphertext[:20], "not hex", ""]
    assert apply(lambda value: privacy.decrypt(value, bytes(16)), values) == [
        "\0" * 16,
        None,
        None,
        None,
        None,
    ]


def test_encrypt_rejects_invalid_key_length(spark):
    with pytest.raises(ValueError, match="AES key"):
        privacy.encrypt(F.lit("x"), b"short")


def test_big_integer_conversions_are_exact(apply):
    rng = random.Random(1)
    numbers = [
        0,
        1,
        10**17,
        10**18,
        10**20,
        2**64,
        2**256 - 1,
        *(rng.getrandbits(bits) for bits in range(8, 257, 8)),
    ]
    decimal_strings = apply(
        wide_numbers.hex_to_decimal, [f"{number:064X}" for number in numbers]
    )
    assert decimal_strings == list(map(str, numbers))
    with localcontext(prec=100):
        scaled = [f"{(Decimal(number) / 10**18).normalize():f}" for number in numbers]
    assert (
        apply(
            lambda value: wide_numbers.shift_decimal_point(value, 18), decimal_strings
        )
        == scaled
    )


def test_distances_match_known_geodesics(apply):
    expected_distances = {
        (0.0, 0.0, 1.0, 0.0): 111319.49,
        (0.0, 0.0, 0.0, 90.0): 10001966.0,
        (179.5, 0.0, -179.5, 0.0): 111319.49,
        (144.42486789, -37.95103342, 143.92649554, -37.65282114): 54972.271,
        (30.0, 40.0, 30.0, 40.0): 0.0,
        (0.0, 0.0, 179.7, 0.1): None,
        (0.0, None, 1.0, 1.0): None,
    }
    metres = apply(
        geodesy.distance_metres,
        list(expected_distances),
        "a double, b double, c double, d double",
    )
    assert metres == pytest.approx(list(expected_distances.values()), abs=2e-3)


def test_distances_match_spherical_approximation_within_flattening_tolerance():
    lon, lat, to_lon, to_lat = np.random.default_rng(1).uniform(-80, 80, (4, 500))
    phi, to_phi = np.radians([lat, to_lat])
    angle = np.arccos(
        np.sin(phi) * np.sin(to_phi)
        + np.cos(phi) * np.cos(to_phi) * np.cos(np.radians(to_lon - lon))
    )
    metres = geodesy.geodesic_metres(lon, lat, to_lon, to_lat)
    assert metres == pytest.approx(6_371_009 * angle, rel=0.006)
    assert metres == pytest.approx(
        geodesy.geodesic_metres(to_lon, to_lat, lon, lat), rel=1e-7
    )
    assert all(
        math.isclose(value, float(f"{value:.8g}"), rel_tol=1e-15) for value in metres
    )


def test_query_plans_do_not_leak_key_or_salt(spark):
    # Dummy secrets for the test.
    key = b"a key of 16 byte"
    salt = "some secret salt"
    privacy_exprs = privacy.decrypt(
        privacy.encrypt("text", key), key
    ), privacy.pseudonymize("text", salt=salt)
    df = spark.range(1).selectExpr("string(id) AS text").select(*privacy_exprs)
    assert df.collect()[0][0] == "0"
    plans = df._jdf.queryExecution().toString().lower()
    assert not any(secret in plans for secret in (key.hex(), key.decode(), salt))
