"""Similar movies against a plain product, and predictions against a simple rule."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tessera.operators.taste import learn_taste


def test_saved_model_is_used_and_nothing_learned_gives_the_middle(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1, 5), (1, 2, 4), (2, 1, 1)], "movie_id long, user_id long, rating int")
    model = learn_taste(rows)
    model.save(str(tmp_path / "m"))
    ask = spark.createDataFrame([(1, 1), (2, 2), (8, 9)], "movie_id long, user_id long")
    first = sorted(map(tuple, model.predict(ask).collect()))
    assert first == sorted(map(tuple, type(model).load(spark, str(tmp_path / "m")).predict(ask).collect()))
    assert first[2][2] == pytest.approx(10 / 3) and first[0][2] > first[1][2]
    assert {r.predicted for r in learn_taste(rows.limit(0)).predict(ask).collect()} == {3.0}
    assert model.predict(ask.where(F.lit(False))).count() == 0
