"""Test vehicle jobs against expected values computed in plain Python."""

from __future__ import annotations

import random
from datetime import date

import pytest

from cartload.plans.vehicles import protection, queries
from tests.builders import collect_sorted_rows

METRES_PER_EQUATOR_DEGREE = 111319.4908


def make_position_message(
    message_id: int,
    timestamp: str | None,
    lon: float | None,
    lat: float = 0.0,
    plate: str | None = "A",
) -> dict:
    return {
        "message_id": message_id,
        "op": "r",
        "ts_ms": 1,
        "vehicleno": plate,
        "fix": {"date_time": timestamp, "lon": lon, "lat": lat},
    }


def test_daily_mileage_sums_segments_in_event_time_order(world):
    rng = random.Random(4)
    track = sorted(
        (f"2025030112{rng.randrange(60):02}00", n, rng.uniform(1, 2))
        for n in range(500)
    )
    messages = [make_position_message(n, timestamp, lon) for timestamp, n, lon in track]
    world.add("vehicle_messages", *rng.sample(messages, 500), *messages[:100])
    total_degrees = sum(abs(end[2] - start[2]) for start, end in zip(track, track[1:]))
    expected = (
        "A",
        date(2025, 3, 1),
        500,
        pytest.approx(total_degrees * METRES_PER_EQUATOR_DEGREE, rel=1e-8),
        0,
    )
    assert collect_sorted_rows(world.query(queries.vehicle_daily_mileage)) == [expected]


def test_daily_mileage_handles_invalid_positions_day_boundaries_and_near_antipodal_points(
    world,
):
    world.add(
        "vehicle_messages",
        make_position_message(1, "20250301235958", -90.0),
        make_position_message(2, "20250301235959", 89.7, 0.1),
        make_position_message(3, "20250302000000", 10.0),
        *(
            make_position_message(10 + n, "20250302000001", *coordinates)
            for n, coordinates in enumerate(
                [(0.0, 0.0), (None, 1.0), (30.0, 110.0), (float("nan"), 1.0)]
            )
        ),
        *(
            make_position_message(20 + n, timestamp, 11.0)
            for n, timestamp in enumerate([None, "", "202503020001", "20250302246000"])
        ),
        make_position_message(30, "20250302000001", 11.0, plate=None),
    )
    assert collect_sorted_rows(world.query(queries.vehicle_daily_mileage)) == [
        ("A", date(2025, 3, 1), 2, 0.0, 1),
        ("A", date(2025, 3, 2), 1, 0.0, 0),
    ]


def test_decodes_only_complete_words_from_valid_hex_payloads(world):
    one_point_five_hex = f"{15 * 10**17:064x}"
    max_uint256_hex = "F" * 64
    # All but the first payload are deliberately malformed or too short.
    payloads = [
        f"0x{one_point_five_hex}{max_uint256_hex}abc",
        f"0X{max_uint256_hex}",
        f"0x{max_uint256_hex}g",
        f"0x{max_uint256_hex}\n",
        max_uint256_hex,
        "0x",
        None,
    ]
    messages = [
        {"message_id": n, "data_hex": payload} for n, payload in enumerate(payloads)
    ]
    world.add("vehicle_messages", *messages, messages[0])
    digits = str(2**256 - 1)
    assert collect_sorted_rows(world.query(queries.hex_payload_words)) == [
        (0, 0, f"0x{one_point_five_hex}", "1500000000000000000", "1.5"),
        (0, 1, f"0x{max_uint256_hex}", digits, f"{digits[:-18]}.{digits[-18:]}"),
    ]


def test_stored_messages_are_encrypted_and_require_correct_key(world):
    # Synthetic plates and keys.
    key, wrong_key = bytes(range(50, 66)), bytes(16)
    messages = [
        {"message_id": n, "vehicleno": plate, "data_hex": "0xff"}
        for n, plate in enumerate(["ZV-1", "ZV-1", "", None])
    ]
    world.add("vehicle_messages", *messages, messages[0])
    encrypted_df = protection.store_encrypted(world.inputs, world.warehouse, key)

    assert not {"ZV-1", "0xff", key.hex()} & {
        value for row in encrypted_df.collect() for value in row
    }
    assert encrypted_df.select("plate_cipher").distinct().count() == 4
    assert collect_sorted_rows(
        protection.decrypt_plates(encrypted_df, world.warehouse, key)
    ) == [(0, "ok", "ZV-1"), (1, "ok", "ZV-1"), (2, "ok", ""), (3, "missing", None)]
    assert collect_sorted_rows(
        protection.decrypt_plates(encrypted_df, world.warehouse, wrong_key), "outcome"
    ) == [("missing",), *[("rejected",)] * 3]
    quarantined_df = world.warehouse.read("vehicle_plate_rejected")
    assert collect_sorted_rows(quarantined_df, "plate_cipher") == collect_sorted_rows(
        encrypted_df.dropna(subset="plate_cipher"), "plate_cipher"
    )
    ciphertext_sizes = collect_sorted_rows(
        world.query(queries.vehicle_column_encryption),
        "message_id",
        "plate_cipher_bytes",
        "payload_cipher_bytes",
    )
    assert ciphertext_sizes == [(0, 32, 32), (1, 32, 32), (2, 28, 32), (3, None, 32)]
