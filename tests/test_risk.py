import datetime as dt

import pytest
from pyspark.sql import functions as F

from settlewise.jobs import risk_jobs
from settlewise.operators import risk

from compare import assert_same_rows
from sql_tables import duck

SQL_CASES = [
    (risk_jobs.value_risk, risk_jobs.VALUE_RISK_SQL),
    (risk_jobs.ctpty_risk, risk_jobs.CTPTY_RISK_SQL),
    (risk_jobs.product_risk, risk_jobs.PRODUCT_RISK_SQL),
    (risk_jobs.due_date_risk, risk_jobs.DUE_DATE_RISK_SQL),
    (risk_jobs.risk_factors, risk_jobs.RISK_FACTORS_SQL),
    (risk_jobs.dk_risk, risk_jobs.DK_RISK_SQL),
    (risk_jobs.risk_stats, risk_jobs.RISK_STATS_SQL),
    (risk_jobs.risk_report, risk_jobs.RISK_REPORT_SQL),
    (risk_jobs.risk_publish, risk_jobs.RISK_REPORT_SQL),
    (risk_jobs.register_risk_views, risk_jobs.REGISTER_RISK_VIEWS_SQL),
    (risk_jobs.top_risk_allocations, risk_jobs.TOP_RISK_ALLOCATIONS_SQL),
    (risk_jobs.risk_by_desk_product, risk_jobs.RISK_BY_DESK_PRODUCT_SQL),
    (risk_jobs.approx_distinct_counterparties, risk_jobs.APPROX_DISTINCT_COUNTERPARTIES_SQL),
    (risk_jobs.unconfirmed_due_soon, risk_jobs.UNCONFIRMED_DUE_SOON_SQL),
    (risk_jobs.attach_global_stats, risk_jobs.ATTACH_GLOBAL_STATS_SQL),
    (risk_jobs.attach_block, risk_jobs.ATTACH_BLOCK_SQL),
    (risk_jobs.counterparty_exposure, risk_jobs.COUNTERPARTY_EXPOSURE_SQL),
    (risk_jobs.risk_by_settlement_day, risk_jobs.RISK_BY_SETTLEMENT_DAY_SQL),
    (risk_jobs.confirmation_lag, risk_jobs.CONFIRMATION_LAG_SQL),
    (risk_jobs.counterparty_concentration, risk_jobs.COUNTERPARTY_CONCENTRATION_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir).sql(sql))


def test_band_edges(spark):
    rows = [(-5.0,), (100.0,), (100.01,), (1e9,), (1e9 + 1,), (None,)]
    df = spark.createDataFrame(rows, "notional double")
    got = [r[0] for r in df.select(risk.value_risk_col("notional", "1.0").cast("double")).collect()]
    assert got == [1.0, 1.0, 1.2, 6.0, 7.0, 0.0]


def test_product_weights(spark):
    df = spark.createDataFrame([("Spot",), ("Other",), ("spot",), ("Spot ",), (None,)], "p string")
    got = [r[0] for r in df.select(risk.product_risk_col("p").cast("double")).collect()]
    assert got == [1.0, 3.9, 0.0, 0.0, 0.0]


def test_due_date_edges(spark):
    as_of = dt.datetime(2017, 3, 12, 12)
    days = [-1, 0, 1, 2, 3, 4]
    rows = [(as_of + dt.timedelta(days=d, hours=11),) for d in days] + [(None,)]
    df = spark.createDataFrame(rows, "s timestamp_ntz")
    got = [r[0] for r in df.select(risk.due_date_risk_col("s", as_of)).collect()]
    assert got == [6, 5, 4, 3, 3, 1, 1]


def test_equal_scores_normalise_to_null(spark):
    scored = spark.createDataFrame([("a", 2.0), ("b", 2.0)], "allocation_id string, dk_risk double")
    stats = spark.createDataFrame([(2.0, 2.0, 2.0, 0.0)], "min_dk_risk double, max_dk_risk double, avg_dk_risk double, stddev_risk double")
    got = risk.normalise(scored, stats).collect()
    assert all(r["min_max_dk_risk"] is None for r in got)


def test_report_laws(spark, sf_dir):
    rep = risk_jobs.risk_report(spark, sf_dir)
    agg = rep.agg(F.min("min_max_dk_risk"), F.max("min_max_dk_risk"), F.min("dk_risk"), F.max("dk_risk")).first()
    assert agg[0] == 0.0 and agg[1] == 20.0
    assert 0.0 <= agg[2] and agg[3] <= 327.6


def test_quantiles_present_and_monotone(spark, sf_dir):
    q = risk_jobs.dk_risk_quantiles(spark, sf_dir).orderBy("q").collect()
    scores = sorted(r[0] for r in risk_jobs.dk_risk(spark, sf_dir).select("dk_risk").collect())
    n = len(scores)
    values = [r["value"] for r in q]
    assert values == sorted(values)
    for r in q:
        assert r["value"] in scores
        lo = scores.index(r["value"])
        hi = n - 1 - scores[::-1].index(r["value"])
        target = r["q"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
