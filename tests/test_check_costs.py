"""Test that data quality checks on the feed's models process a bounded number of keys per task."""

from __future__ import annotations

import pytest

from kerbside import Models
from kerbside.operators.slices import TimeSlices
from kerbside.quality import checks
from kerbside.sources.scratch import spool
from tests import building as b
from tests.plans import get_physical_plan, shuffles
from tests.traces import CLEAN_INPUT_TABLES


@pytest.fixture
def models(spark, tmp_path):
    """Return models over a small dataset, with partitioning sized for 50 million polls."""
    models = Models.over(spark, b.write_tables(tmp_path, **CLEAN_INPUT_TABLES))
    models.slices = TimeSlices(n_rows=50_000_000)
    return models


def test_duplicate_key_check_uses_many_shuffle_partitions(models):
    assert (
        dict(shuffles(checks.duplicate_keys(models)))["bus_stop_code, polled_at"]
        >= 1000
    )


def test_checks_on_materialized_observations_use_many_shuffle_partitions(models):
    models.keep("int_bus_observations")
    report_df = checks.quality_report(
        models,
        [check for check in checks.CHECKS if check.model == "int_bus_observations"],
    )
    assert dict(shuffles(report_df))["bus_stop_code, polled_at"] >= 1000


def test_accepted_values_check_pushes_down_slot_range_filter(spark, models):
    models.use(
        "stg_arrivals",
        spool(spark.sql("SELECT explode(array(0, 1, 2, 3, 4, 4, NULL)) AS slot")),
    )
    violations_df = checks.find_check(
        "stg_arrivals", "accepted_values:slot"
    ).violations(models)
    assert b.rows_of(violations_df) == [("0", 1), ("4", 2)]
    assert "Or(LessThan(slot,1),GreaterThan(slot,3))" in get_physical_plan(
        violations_df
    )
    non_contiguous_check = checks.AcceptedValues("stg_arrivals", "slot", (0, 1, 3, 4))
    assert b.rows_of(non_contiguous_check.violations(models)) == [("2", 1)]
