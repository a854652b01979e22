import math

import pytest
from pyspark.sql import functions as F

from settlewise.jobs.common import served_tables
from settlewise.operators.forecast import forecast_unconfirmed

DAY = "2017-04-10"


def test_forecast_beats_the_overall_share(spark, sf_dir):
    allocations, blocks = served_tables(spark, sf_dir)
    due = F.col("settlement_date") < DAY
    got = forecast_unconfirmed(allocations, blocks, DAY).collect()
    later = allocations.filter(~due).select("allocation_id", F.col("settlement_confirm_number").isNull().alias("open")).collect()
    share = allocations.filter(due).select(F.avg(F.col("settlement_confirm_number").isNull().cast("int"))).first()[0]
    assert sorted(r.allocation_id or "" for r in got) == sorted(r.allocation_id or "" for r in later)
    assert all(0 < r.probability < 1 for r in got)
    chance, times = {r.allocation_id: r.probability for r in got}, {}
    for r in got:
        times[r.allocation_id] = times.get(r.allocation_id, 0) + 1
    once = [r for r in later if times[r.allocation_id] == 1]
    loss = lambda p: -sum(math.log(p(r) if r.open else 1 - p(r)) for r in once) / len(once)
    assert loss(lambda r: chance[r.allocation_id]) < 0.9 * loss(lambda r: share)


@pytest.mark.parametrize("confirmed,overall", [([1, 2, 3], 0.125), ([None] * 3, 0.875), ([], 0.5)])
def test_forecast_without_both_outcomes(spark, confirmed, overall):
    # Made-up allocations of two blocks and of none; the later ones' confirmations must not matter.
    rows = [("b1", "old", "2017-04-09 23:59:59", n) for n in confirmed] + [
        ("b1", "x", "2017-04-10 00:00:00", 1), ("b2", "y", "2017-05-01 00:00:00", None), (None, "z", "2017-05-01 00:00:00", 7)]
    df = spark.createDataFrame(rows, "block_trade_id string, allocation_id string, settlement_date string, settlement_confirm_number int").withColumn(
        "settlement_date", F.col("settlement_date").cast("timestamp_ntz"))
    blocks = spark.createDataFrame([("b1", "", "d"), ("b2", None, None), ("b2", "custom", "e")], "block_trade_id string, transaction_location string, trading_desk string")
    got = {r.allocation_id: r.probability for r in forecast_unconfirmed(df, blocks, DAY).collect()}
    assert got == {"x": overall, "y": overall, "z": overall}
