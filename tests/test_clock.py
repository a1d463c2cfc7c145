"""Tests for UTC and local time conversions against hand-computed cases and Python's zoneinfo."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from fieldsky.functions import clock
from tests.builders import at, table


def evaluate(spark, timestamps, *expressions):
    df = table(
        spark,
        "n int, t timestamp_ntz",
        ({"n": n, "t": ts} for n, ts in enumerate(timestamps)),
    )
    return [
        row[0] if len(row) == 1 else tuple(row)
        for row in df.orderBy("n").select(*expressions).collect()
    ]


def test_nonexistent_and_ambiguous_times_resolve_to_standard_time(spark):
    cases = {
        "2017-10-14 23:59": "2017-10-15 02:59",
        "2017-10-15 00:30": "2017-10-15 03:30",
        "2017-10-15 01:30": "2017-10-15 03:30",
        "2018-02-17 22:59:59.5": "2018-02-18 00:59:59.5",
        "2018-02-17 23:30": "2018-02-18 02:30",
    }
    assert evaluate(spark, map(at, cases), clock.to_instant("t")) == list(
        map(at, cases.values())
    )


@pytest.mark.parametrize(
    "name",
    ["America/Sao_Paulo", "Europe/Berlin", "Australia/Lord_Howe", "Asia/Kathmandu"],
)
def test_conversions_match_zoneinfo_over_full_year(spark, name):
    zone = ZoneInfo(name)
    timestamps = [
        datetime(2017, 1, 1) + timedelta(minutes=30 * n) for n in range(365 * 48)
    ]

    def convert_with_zoneinfo(ts):
        instants = [
            ts.replace(tzinfo=zone, fold=fold).astimezone(UTC) for fold in (0, 1)
        ]
        wall_time = ts.replace(tzinfo=UTC).astimezone(zone).replace(tzinfo=None)
        return max(instants).replace(tzinfo=None), wall_time, wall_time.date()

    conversions = [
        convert("t", name)
        for convert in (clock.to_instant, clock.to_wall_clock, clock.local_date)
    ]
    assert evaluate(spark, timestamps, *conversions) == list(
        map(convert_with_zoneinfo, timestamps)
    )


def test_day_starts_at_1am_when_dst_skips_midnight(spark):
    starts = evaluate(
        spark, [at("2017-10-15"), at("2017-10-16")], clock.start_of_day("t")
    )
    assert starts == [at("2017-10-15 03:00"), at("2017-10-16 02:00")]


def test_pre_epoch_timestamps_round_down(spark):
    expressions = (
        clock.epoch_seconds("t"),
        clock.epoch_micros("t"),
        clock.hour_start("t"),
    )
    assert evaluate(spark, [at("1969-12-31 23:59:59.25")], *expressions) == [
        (-1, -750_000, at("1969-12-31 23:00"))
    ]
