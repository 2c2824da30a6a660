"""Demand models: metric definitions by hand, the stated laws on the stored tables, boosting helpers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from hubplan.operators.profile import r2_expr, rmsle_expr


def test_metrics_hand_case(spark):
    df = spark.createDataFrame([(0.0, -1.0), (3.0, 3.0)], "label double, prediction double")
    r = df.agg(r2_expr(F.col("label"), F.col("prediction")).alias("r2"),
               rmsle_expr(F.col("label"), F.col("prediction")).alias("rmsle")).first()
    assert abs(r.r2 - 0.777778) < 1e-6 and r.rmsle == 0.0


def _r2(rows):
    y = np.array([r.orders for r in rows], float)
    p = np.array([r.prediction for r in rows], float)
    return 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()
