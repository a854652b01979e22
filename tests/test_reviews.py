import pytest

from settlewise.jobs import review_jobs, risk_jobs
from settlewise.operators import reviews

from compare import assert_same_rows
from sql_tables import duck

SQL_CASES = [
    (review_jobs.entity_name_drift, review_jobs.ENTITY_NAME_DRIFT_SQL),
    (review_jobs.reconcile_allocations, review_jobs.RECONCILE_ALLOCATIONS_SQL),
    (review_jobs.risk_outlook, review_jobs.RISK_OUTLOOK_SQL),
    (review_jobs.trader_risk_deviation, review_jobs.TRADER_RISK_DEVIATION_SQL),
    (review_jobs.blocks_as_registered, review_jobs.BLOCKS_AS_REGISTERED_SQL),
    (review_jobs.dk_risk_backtest, review_jobs.DK_RISK_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir).sql(sql))


def test_groups_hold_every_scored_row(spark, odd_dir):
    groups = review_jobs.group_settlement_risk(spark, odd_dir).collect()
    scored = risk_jobs.dk_risk(spark, odd_dir).selectExpr("count(*)", "sum(dk_risk)").first()
    assert sum(g.allocations for g in groups) == scored[0]
    assert sum(g.total_dk_risk for g in groups) == pytest.approx(scored[1])
    assert len({g.group_lei for g in groups}) == len(groups) > 1


def test_profile_of_small_tables(spark):
    cells = spark.createDataFrame([("b", None), ("a", None), ("", None), ("a", None), ("b", None), (None, None)], "x string, y string")
    got = {r.column_name: tuple(r)[2:] for r in reviews.profile({"t": cells, "none": cells.limit(0).toDF("v", "w")}).collect()}
    assert got["x"] == (6, 1, 1, 3, 0, 1, "", "b", "a", 2)
    assert got["y"] == (6, 6, 0, 0, None, None, None, None, None, None)
    assert got["v"] == got["w"] == (0, 0, 0, 0, None, None, None, None, None, None)
