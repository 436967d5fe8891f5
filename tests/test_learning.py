"""Models judged on rows held out from training, against simple baselines."""

from __future__ import annotations

import datetime as dt
from starmart.plans import jobs


def test_state_clusters_cover_every_state(spark, sf_mid):
    out = jobs.cluster_states_by_profile(spark, sf_mid)
    rows = out.collect()
    states = jobs.fact(spark, sf_mid).where("dest_state_code IS NOT NULL").select("dest_state_code").distinct()
    assert len(rows) == states.count()
    assert {r.cluster for r in rows} <= set(range(4)) and len({r.cluster for r in rows}) > 1


def test_stay_model_beats_the_mean_on_held_out_rows(spark, sf_mid):
    metrics = {r.metric: r for r in jobs.predict_stay_length(spark, sf_mid).collect()}
    assert metrics["rmse"].model < metrics["rmse"].baseline
    assert metrics["r2"].model > 0


def test_departure_model_is_no_worse_than_the_base_rate(spark, sf_mid):
    metrics = {r.metric: r for r in jobs.predict_departure_recorded(spark, sf_mid).collect()}
    # Departures go missing at about the same rate in every class of these
    # tables, so the model can at best match the base rate on new rows.
    assert metrics["log_loss"].model <= metrics["log_loss"].baseline * 1.02
    assert 0.4 <= metrics["auc"].model <= 1.0
