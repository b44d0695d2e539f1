"""Test that data quality checks detect the anomalies they target."""

from datetime import date
from itemflow.operators.quality import volume_by_day
from tests.comparing import assert_same_rows


def test_volume_drop_and_spike_raise_alerts(spark):
    volumes = {"WEB": [30] * 8 + [61, 30], "IOS": [30] * 9 + [0], "TV": [3] * 9 + [0]}
    rows = [
        (f"{platform}-{day}-{index}", f"2026-01-{day:02}T12:00:00Z", platform)
        for platform, counts in volumes.items()
        for day, count in enumerate(counts, start=1)
        for index in range(count)
    ]
    volume_df = volume_by_day(
        spark.createDataFrame(
            rows * 2, "message_id string, received_at string, platform string"
        )
    )
    expected = [
        (date(2026, 1, 9), "WEB", 61, 30, "spike"),
        (date(2026, 1, 10), "IOS", 0, 30, "drop"),
    ]
    assert_same_rows(volume_df.filter("alert IS NOT NULL"), expected)
