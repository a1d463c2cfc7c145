"""Test that the approximate profiles stay within their documented error bounds."""

import numpy as np
import pytest
from pytest import approx

from fieldsky.operators import sketches
from fieldsky.queries import climate
from fieldsky.queries.marts_sql import DAILY_SUMMARY, LOCAL_DATE
from fieldsky.schema import MEASURES, STATIONS
from tests.builders import table, values
from tests.support import run_sql, to_tuples

WITH_REGION = """
SELECT * REPLACE (coalesce(region_name, 'unknown') AS region_name) FROM {} LEFT JOIN stations USING (station_id)"""


@pytest.fixture(params=["archive", "hostile"])
def folder(request, data_root, hostile_tables):
    return str(data_root / "sf0.01") if request.param == "archive" else hostile_tables


def collect_samples(folder, source_sql, group_keys, columns):
    """Return an array of all values for each combination of grouping keys and column name."""
    sql = f"SELECT {group_keys}, name, list(value) FROM (UNPIVOT ({source_sql}) ON {', '.join(columns)}) GROUP BY ALL"
    return {row[:-1]: np.array(row[-1]) for row in to_tuples(run_sql(sql, folder))}


def assert_quantiles(row, sample, levels, rank_error):
    quantiles = [row[name] for name in levels]
    assert row.n_values == len(sample)
    assert quantiles == sorted(quantiles)
    for quantile, level in zip(quantiles, levels.values()):
        assert sample.min() - 1e-9 <= quantile <= sample.max() + 1e-9
        assert (sample < quantile - 1e-9).sum() <= (level + rank_error) * len(
            sample
        ) + 1
        assert (sample <= quantile + 1e-9).sum() >= (level - rank_error) * len(
            sample
        ) - 1


def test_measure_quantiles(spark, folder):
    exact_samples = collect_samples(
        folder, "FROM observations", f"month({LOCAL_DATE})", MEASURES
    )
    for row in climate.approx_measure_quantiles(spark, folder).collect():
        sample = exact_samples.pop((row.month_no, row.measure))
        assert (row.min_value, row.max_value) == (sample.min(), sample.max())
        assert_quantiles(row, sample, sketches.PROFILE_QUANTILES, 0.005)
    assert not exact_samples


def test_regional_climatology(spark, folder):
    daily_sql = WITH_REGION.format(f"({DAILY_SUMMARY})")
    exact_samples = collect_samples(
        folder, daily_sql, "region_name, dayofyear(obs_date)", sketches.NORMAL_METRICS
    )
    for row in climate.approx_regional_climatology(spark, folder).collect():
        sample = exact_samples.pop((row.region_name, row.doy, row.figure))
        assert row.mean_value == approx(sample.mean())
        assert_quantiles(row, sample, sketches.NORMAL_QUANTILES, 0.01)
    assert not exact_samples


def test_coverage_counts(spark, folder):
    sql = f"""
        SELECT coalesce(region_name, 'all'), coalesce(year(day), 0), count(*), count(DISTINCT (station_id, day)),
               count(DISTINCT (station_id, recorded_at))
        FROM (SELECT *, {LOCAL_DATE} AS day FROM ({WITH_REGION.format("observations")}))
        GROUP BY ROLLUP (region_name, year(day))"""
    exact_counts = {row[:2]: row[2:] for row in to_tuples(run_sql(sql, folder))}
    for row in climate.approx_coverage_counts(spark, folder).collect():
        n_rows, *distinct_counts = exact_counts.pop((row.region_name, row.obs_year))
        assert (row.n_rows, [row.approx_station_days, row.approx_readings]) == (
            n_rows,
            approx(distinct_counts, rel=0.05),
        )
    assert not exact_counts


def test_sketches_are_accurate_at_high_cardinality_and_ignore_duplicates(spark):
    n_rows = 200_000
    readings_df = spark.range(0, n_rows, 1, 5).selectExpr(
        "1L AS station_id",
        "TIMESTAMP_NTZ '2020-06-02' + id * INTERVAL 1 SECOND AS recorded_at",
        "double(id) AS tar_avg",
        *[f"double(NULL) AS {measure}" for measure in MEASURES[1:]],
    )
    (profile,) = sketches.measure_quantiles(readings_df).collect()
    assert_quantiles(profile, np.arange(n_rows), sketches.PROFILE_QUANTILES, 0.005)

    empty_stations_df = table(spark, STATIONS, [])
    counts = values(
        sketches.coverage_counts(readings_df, empty_stations_df), "approx_readings"
    )
    counts_with_duplicates = values(
        sketches.coverage_counts(readings_df.union(readings_df), empty_stations_df),
        "approx_readings",
    )
    assert counts == counts_with_duplicates == approx([n_rows] * 3, rel=0.05)
