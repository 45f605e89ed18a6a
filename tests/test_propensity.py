"""The purchase propensity model ranks held-out sessions better than chance."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clicklens import jobs
from tests.conftest import data_root


def test_held_out_ranking(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.01")
    jobs.ingest_user_visit_action(spark, base, str(tmp_path))  # a session that has observed a write must score as well
    scored = jobs.session_purchase_propensity(spark, base)
    n_sessions = jobs.session_rollup(spark, base).count()
    assert scored.count() == n_sessions
    test = scored.where(F.col("split") == "test").withColumn("label", F.col("label").cast("double"))
    assert 0.1 * n_sessions < test.count() < 0.3 * n_sessions
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(test)
    assert auc > 0.6
    bounds = scored.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
