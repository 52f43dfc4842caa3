"""Test that approximate reports stay within their stated error bounds."""

import numpy as np
import pytest

from pressbox.plans import audits, reports
from pressbox.quality import feeds
from tests.support.frames import query_duckdb, collect_dicts


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_runners_within_tolerance(spark, folder):
    exact_rows = query_duckdb(
        folder,
        """SELECT year(officialdate) AS season, month(officialdate) AS month, count(*) AS num_rows,
            count(DISTINCT runnerid) AS runners, count(DISTINCT playid) AS play_ids
        FROM runner_play JOIN game USING (gamepk)
        WHERE officialdate IS NOT NULL GROUP BY ROLLUP (season, month)""",
    )
    rows = collect_dicts(reports.approx_distinct_runners(spark, folder))
    estimates = {(row["season"], row["month"]): row for row in rows}
    assert len(rows) == len(exact_rows)
    for expected in exact_rows:
        period = expected["season"], expected["month"]
        assert estimates[period]["level"] == period.count(None)
        assert estimates[period]["num_rows"] == expected["num_rows"]
        for column in ("runners", "play_ids"):
            assert estimates[period][column] == pytest.approx(
                expected[column], rel=0.05, abs=3
            )


def test_approx_delivery_lag_within_tolerance(spark, folder):
    exact_rows = query_duckdb(
        folder,
        """SELECT date_trunc('month', arrived_at)::DATE AS month,
            list(trunc((epoch_us(arrived_at) - epoch_us(gamedate)) / 1e6)::BIGINT) AS lags
        FROM game_feed JOIN feed_files USING (file_seq) WHERE gamedate IS NOT NULL GROUP BY ALL""",
    )
    lags_by_month = {row["month"]: np.array(row["lags"]) for row in exact_rows}
    rows = collect_dicts(audits.approx_delivery_lag(spark, folder))
    assert len(rows) == len(lags_by_month)
    for row in rows:
        lags = lags_by_month[row["arrival_month"]]
        assert (row["num_records"], row["max_lag"]) == (len(lags), lags.max())
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_lag"]
            assert estimate in lags
            assert 100 * (lags <= estimate).mean() >= percentile - 1
            assert 100 * (lags < estimate).mean() <= percentile + 1


def test_frequent_runners_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_id_expr = "CASE WHEN n < 333 THEN -1 WHEN n < 343 THEN -2 WHEN n < 347 THEN -3 ELSE id END"
    feed_df = spark.range(200_000).selectExpr("id", "id % 1000 AS n")
    feed_df = feed_df.selectExpr(f"{skewed_id_expr} AS runnerid").union(
        feed_df.selectExpr("NULL")
    )
    rows = feeds.frequent_runners(feed_df).collect()
    assert {row.total_records for row in rows} == {200_000}
    estimates = {row.runnerid: row.est_records for row in rows}
    assert estimates == pytest.approx({-1: 66_600, -2: 2000}, abs=500)
    assert feeds.frequent_runners(feed_df.filter("runnerid IS NULL")).isEmpty()
