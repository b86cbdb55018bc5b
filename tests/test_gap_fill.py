"""Tests for gap filling: shuffle volume and irregular interval sets. All readings are synthetic."""

import random
from datetime import datetime, timedelta

import pytest

from tagmill.functions.clock import DAY, HOUR
from tagmill.plans.meter.continuity import interpolate_gaps
from tagmill.queries.meter import meter_gap_fill
from tests.brute_force import meter
from tests.helpers import START, assert_rows_equal, deliveries, get_shuffle_row_counts
from tests.odd_data import element, write_tables
from tests.samples import channel, channels, interval_set


def timed_interval_set(start: datetime, seconds: int, *values: object) -> str:
    start_iso, end_iso = (
        f"{time.isoformat()}Z" for time in (start, start + timedelta(seconds=seconds))
    )
    readings = "".join(element("Reading", VALUE=str(value)) for value in values)
    content = element("TimePerod", StartTime=start_iso, EndTime=end_iso) + element(
        "Readings", readings
    )
    return element("ContiguousIntervalSet", content)


def test_readings_far_from_gap_are_not_shuffled_individually(spark):
    daily_sets = [interval_set(day, *range(96)) for day in range(1, 10)]
    files_df = deliveries(
        spark, channels(channel("1:1", *daily_sets, interval_set(10, "", *range(95))))
    )
    gaps_df = interpolate_gaps(files_df)
    assert_rows_equal(
        gaps_df.select("previous_value", "next_value", "filled_value"),
        [(95.0, 0.0, 47.5)],
    )
    assert max(get_shuffle_row_counts(gaps_df)) <= 2 * 10


def test_interpolates_from_readings_inside_overlapping_set(spark):
    long_set = timed_interval_set(START, 3 * DAY, *range(72))
    inner_gap = timed_interval_set(START + timedelta(hours=36.5), 60, "")
    long_set_with_gap = timed_interval_set(START, DAY, 100, "", 100, 100)
    inner_set = timed_interval_set(START + timedelta(hours=2.5), 8 * HOUR, *range(8))
    document = channels(
        channel("1:1", long_set, inner_gap),
        channel("2:1", long_set_with_gap, inner_set),
    )
    gaps_df = interpolate_gaps(deliveries(spark, document)).drop(
        "period_start", "reading_pos", "slot_start"
    )
    assert_rows_equal(gaps_df, [("1:1", 36.0, 37.0, 36.5), ("2:1", 3.0, 4.0, 3.5)])


@pytest.mark.parametrize(
    "origin", [START, datetime(1969, 12, 29)], ids=["recent", "around 1970"]
)
def test_gap_fill_matches_reference_on_random_interval_sets(spark, tmp_path, origin):
    rng = random.Random(origin.year)

    def make_random_set() -> str:
        start = origin + timedelta(
            hours=4 * rng.randrange(36), seconds=rng.choice([0, 0, -1, 1])
        )
        seconds = rng.choice(
            [1, 7, HOUR, 4 * HOUR, DAY, DAY, DAY + 1, 3 * DAY, 400_000 * DAY]
        )
        size = rng.choice([1, 2, 7, 24, 97])
        missing_rate = rng.choice([0, 0, 0.05, 0.5, 1])
        values = [
            "N/A" if rng.random() < missing_rate else rng.random() for _ in range(size)
        ]
        return timed_interval_set(start, seconds, *values)

    channel_ids = [None, "", *[f"{i}:1" for i in range(150)]]
    texts = [
        channels(channel(rng.choice(channel_ids), make_random_set(), make_random_set()))
        for _ in range(400)
    ]
    texts += [
        None,
        "",
        "no xml",
        channels(),
        channels(channel("0:1", timed_interval_set(origin, DAY))),
    ]
    files = [
        (file_id, None, f"{file_id}.xml", START, text)
        for file_id, text in enumerate(texts)
    ]
    input_dir = write_tables(tmp_path, meter_files=files + files[::10])
    assert_rows_equal(meter_gap_fill(spark, input_dir), meter.meter_gap_fill(input_dir))
