"""Quadrants from saved profiles."""

from __future__ import annotations

import pytest

from tessera.plans import saved
from tests.conftest import assert_matches_sql, data_root, duck_for
from tests.test_plans import plan_text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql_without_reading_ratings(spark, folder, tmp_path):
    d = f"{data_root()}/{folder}"
    saved.save_profiles(spark, d, str(tmp_path / "profiles"))
    placed = saved.quadrants_from_profiles(spark, str(tmp_path / "profiles"))
    assert "movie_ratings" not in plan_text(placed)
    assert_matches_sql(placed, duck_for(d), saved.SAVED_PROFILE_QUADRANTS_SQL)
    low = saved.quadrants_from_profiles(spark, str(tmp_path / "profiles"), [0], [0], 0)
    assert {r.quadrant for r in low.select("quadrant").distinct().collect()} == {1}
