"""Approximate player counts stay within 5 % of the exact counts, 0 where exact is 0."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from playmetrics import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approximate_counts_within_tolerance(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    if not os.path.isdir(data):
        pytest.skip(f"no {folder} data set")
    daily = jobs.approx_daily_active_users(spark, data).join(
        jobs.daily_activity(spark, data), "calendar_date"
    )
    content = jobs.approx_content_players(spark, data).join(
        jobs.content_reach(spark, data), ["game_mode", "content_id"]
    )
    for df, approx, exact in ((daily, "approx_daily_active_users", "daily_active_users"),
                              (content, "approx_unique_players", "unique_players")):
        bad = df.where(
            (F.abs(F.col(approx) - F.col(exact)) > F.lit(0.05) * F.col(exact))
            | ((F.col(exact) == 0) & (F.col(approx) != 0))
        )
        assert bad.count() == 0
