"""Plan properties: no Python in the hot path, pushed-down scans, partitioning-free draws."""

import pytest

from settlewise.jobs import draw_jobs, extract_jobs, risk_jobs

JOBS = [
    risk_jobs.risk_publish, risk_jobs.risk_stats, risk_jobs.risk_by_desk_product, risk_jobs.top_risk_allocations,
    risk_jobs.approx_distinct_counterparties, risk_jobs.counterparty_exposure, extract_jobs.orphan_counts,
    draw_jobs.impute_counterparty, draw_jobs.daily_entity_pool, draw_jobs.sample_exact_fraction,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = _plan(risk_jobs.risk_publish(spark, sf_dir))
    assert "ReadSchema: struct<block_trade_id:string,base_product:string>" in plan
    assert "trade_type" not in plan and "settlement_depository" not in plan


def test_statistics_shuffle_per_block_not_per_row(spark, sf_dir):
    plan = _plan(risk_jobs.risk_stats(spark, sf_dir))
    # The allocation side is aggregated by block id before it meets the blocks.
    assert "partial_count" in plan and "partial_sum" in plan
