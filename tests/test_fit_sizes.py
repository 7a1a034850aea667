"""Check that training scales the task count rather than the task size, without changing the fitted model."""

from __future__ import annotations

from pyspark.sql.functions import expr

from kerbside.learning import predictions
from kerbside.learning.additive import AdditiveModel
from kerbside.operators.tasks import TASK_ROWS_SETTING
from tests import building as b
from tests.plans import shuffles, writes

N_ROWS = 3000
N_TASKS = 12


def assert_fitted_in_enough_tasks(spark, task):
    def fit_model(rows_per_task):
        session = b.make_session(spark, {TASK_ROWS_SETTING: rows_per_task})
        train_df = session.range(N_ROWS).selectExpr(
            "string(id div 2) AS service_no",
            *[
                f"id % 3 AS {name}"
                for name in predictions.FEATURES
                if name != "service_no"
            ],
            "id % 7 AS error_minutes",
            "id % 5 = 0 AS is_ghost",
        )
        return AdditiveModel.fit(train_df, expr(task.target), task.stages, task.loss)

    with writes() as written:
        partitioned_model = fit_model(N_ROWS // N_TASKS)
    *earlier_steps, service_shuffles = map(shuffles, written.values())
    assert all(step[-1][1] >= N_TASKS for step in (*earlier_steps, service_shuffles))
    assert [keys for keys, _ in service_shuffles] == [", ".join(task.stages[-1])]
    assert list(map(b.rows_of, partitioned_model.effects)) == list(
        map(b.rows_of, fit_model(N_ROWS).effects)
    )


def test_eta_correction_training_scales_task_count(spark):
    assert_fitted_in_enough_tasks(spark, predictions.ETA_CORRECTION)


def test_eta_interval_training_scales_task_count(spark):
    assert_fitted_in_enough_tasks(spark, predictions.ETA_INTERVAL)


def test_ghost_risk_training_scales_task_count(spark):
    assert_fitted_in_enough_tasks(spark, predictions.GHOST_RISK)
