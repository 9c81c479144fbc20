"""Jobs that train on an updated table materialize the merge once instead of on every read."""

import pytest

from starcast.plans import maintenance
from tests.comparison import get_executed_plan


def interrupt_with_plan_type(ratings):
    raise InterruptedError(
        "merges again" if "Join" in get_executed_plan(ratings) else "plain scan"
    )


def test_prediction_refresh_reads_materialized_ratings(spark, odd_data, monkeypatch):
    plans = []

    def fake_predict(_, ratings):
        plans.append(get_executed_plan(ratings))
        interrupt_with_plan_type(ratings)

    monkeypatch.setattr(maintenance, "predict_item_cf", fake_predict)
    with pytest.raises(InterruptedError):
        maintenance.prediction_refresh_job(spark, odd_data)
    assert len(plans) == 2 and "Join" not in "".join(plans)


def test_delivery_scoring_reads_materialized_ratings(spark, odd_data, monkeypatch):
    monkeypatch.setattr(
        maintenance,
        "predict_hybrid",
        lambda _, ratings, *__: interrupt_with_plan_type(ratings),
    )
    with pytest.raises(InterruptedError, match="plain scan"):
        maintenance.delivery_scoring_job(spark, odd_data)
