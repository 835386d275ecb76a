"""Plans that must not compute the features more than once."""

from __future__ import annotations

import pytest

from tickframe.plans import datasets


@pytest.mark.parametrize("report", [datasets.chronological_order, datasets.chronological_split])
def test_reports_read_stored_rows(spark, small_tables, report):
    plan = report(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "bars.parquet" not in plan
