"""Test rebuilding silver when the merged feed messages are too large to broadcast."""

from unittest import mock

from fieldsky.layouts import ERA2, ERA3
from fieldsky.plans import silver
from fieldsky.schema import LOGGER_FEED
from tests.builders import at, bronze, table, values


def test_only_rows_near_corrected_years_are_conformed_twice(spark, lake, no_broadcasts):
    timestamps = [
        "2015-12-31 24:00",
        "2016-06-01 09:00",
        "2022-06-01 09:00",
        "2023-01-01 09:00",
    ]
    bronze_by_layout = bronze(
        spark, ERA3, 2022, ({"timestamp_text": ts, "tar_avg": "1"} for ts in timestamps)
    )
    bronze_by_layout |= bronze(
        spark,
        ERA2,
        2015,
        ({"dia": day, "horas": "2400", "tar": "2"} for day in ("365", "100")),
    )
    corrected_timestamps = [at("2016-01-01 02:00"), at("2016-06-01 12:00")]
    messages = (
        {"message_id": message_id, "recorded_at": ts}
        for message_id, ts in enumerate(corrected_timestamps)
    )
    silver.merge_feed(
        lake,
        table(
            spark,
            LOGGER_FEED,
            messages,
            station_id=1,
            received_at=at("2017-01-01"),
            tar_avg=9,
        ),
    )

    with mock.patch.object(silver, "conform", wraps=silver.conform) as conform_spy:
        silver.rebuild(lake, bronze_by_layout)
    assert values(lake.silver.read(), "tar_avg", by=["recorded_at"]) == [
        2.0,
        9.0,
        9.0,
        1.0,
        1.0,
    ]
    assert [
        values(call.args[0][ERA3], "timestamp_text")
        for call in conform_spy.call_args_list
    ] == [timestamps, timestamps[:2]]
    assert values(silver.sheet_rows(lake, bronze_by_layout), "obs_year") == [
        2015,
        2022,
        2023,
    ]
