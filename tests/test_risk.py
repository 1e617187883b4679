"""The termination-risk model learns a planted signal and scores every active study once."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.conftest import data_dir
from trialstar.jobs import analytics
from trialstar.plans import risk
from trialstar.sources.warehouse import Warehouse


def _features(spark, n=2000, seed=7, leak=False):
    # Made-up studies for this test: industry-led, small studies stop early far more often.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        industry = rnd.random() < 0.5
        small = rnd.random() < 0.5
        p_stop = 0.85 if (industry and small) else 0.1
        status = "TERMINATED" if rnd.random() < p_stop else "COMPLETED"
        if i % 10 == 0:
            status = "RECRUITING"
        rows.append((f"k{i:05d}", f"NCT{i:08d}", status, "INTERVENTIONAL", "(none)", "PARALLEL",
                     "TREATMENT", "NONE", "ALL",
                     1.0, 0.0, 0.0, 0.0, 0.0, 18.0, 65.0,
                     "INDUSTRY" if industry else "OTHER", 0.7, 1.0, 1.0, 0.7 if small else 3.0, 0.0,
                     float(status != "TERMINATED") if leak else 0.0))
    cols = ["study_key", "nct_id", "overall_status", "study_type", "allocation",
            "intervention_model", "primary_purpose", "masking", "sex",
            *risk.FLAGS, "minimum_age", "maximum_age",
            "lead_sponsor_class", *risk.COUNTS, "log_enrollment"]
    return spark.createDataFrame(rows, cols)


def test_planted_signal_is_found_on_held_out_studies(spark):
    features = _features(spark)
    model = risk.fit(features)
    assert model.n_train > 0 and model.n_holdout > 0
    assert model.holdout_auc is not None and model.holdout_auc > 0.8
    scored = risk.score_active(model, features)
    assert scored.count() == features.where(F.col("overall_status") == "RECRUITING").count()
    hi = scored.where(F.col("lead_sponsor_class") == "INDUSTRY").agg(F.avg("termination_risk"))
    lo = scored.where(F.col("lead_sponsor_class") == "OTHER").agg(F.avg("termination_risk"))
    assert hi.first()[0] > lo.first()[0]
    weights = model.weights(model.score(features))
    assert weights["lead_sponsor_class_vec_INDUSTRY"] > 0 > weights["num_sites"]
    reasons = scored.where(F.col("lead_sponsor_class") == "INDUSTRY").first().reasons
    assert reasons[0].feature == "lead_sponsor_class_vec_INDUSTRY" and len(reasons) <= risk.REASONS


def test_enrollment_that_tells_the_outcome_is_ignored(spark):
    plain, leaking = (risk.fit(_features(spark, leak=leak)).holdout_auc for leak in (False, True))
    assert plain == leaking


def test_every_active_study_is_scored_once(spark):
    root = data_dir("sf0.01")
    out = analytics.termination_risk_model(spark, root)
    s = Warehouse(spark, root).staging
    active = s.study_flags().where("is_active").select("study_key")
    assert out.select("study_key").distinct().count() == out.count()
    assert sorted(r[0] for r in out.select("study_key").collect()) == \
        sorted(r[0] for r in active.collect())
    probs = [r[0] for r in out.select("termination_risk").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_no_finished_study_gives_no_risk(spark):
    features = _features(spark, 200).where("overall_status = 'RECRUITING'")
    got = risk.score_active(risk.fit(features), features).collect()
    assert got and all(r.termination_risk is None and r.reasons is None for r in got)
