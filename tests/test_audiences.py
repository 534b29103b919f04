"""Audiences and delivery alerts against DuckDB statements of the same results, and worked by hand on made-up rows."""

import datetime as dt

import pytest

from adtrail import jobs
from adtrail.functions.events import MICROS_PER_DAY
from adtrail.operators.ranking import with_rank_scores
from adtrail.plans import delivery
from adtrail.sources.schemas import SEARCH_ADS_DAILY, WEB_EVENTS, WEB_PURCHASES
from adtrail.sources.tables import AdTables, read_ad_tables

from .conftest import data_dir
from .oracle import assert_same, duck


def event(day, name, device="a", suffix="20210104"):
    return (int(day * MICROS_PER_DAY), name, device, [], ("X",), ("mobile",), ("s", "m", "c"), suffix)


def sent(order, day, revenue, device="a"):
    return (order, int(day * MICROS_PER_DAY), device, ("s", "m", "c"), revenue)


def tables(spark, events, purchases):
    return spark.createDataFrame(events, WEB_EVENTS), spark.createDataFrame(purchases, WEB_PURCHASES)


@pytest.mark.parametrize("module, name", [
                                          (delivery, "campaign_delivery_alerts")])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_duckdb(spark, module, name, dataset):
    root = data_dir(dataset)
    assert_same(getattr(jobs, name)(spark, root), duck(root), getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("values", [[], [7], [3, 3, 3], list(range(10)), [1] * 50 + [2] * 3 + [9], [(n * n) % 1009 - 500 for n in range(3000)]])
def test_scores_are_exact_shares_of_lower_values(spark, values):
    df = spark.createDataFrame([(v, -v) for v in values], "up long, down long")
    found = sorted(tuple(r) for r in with_rank_scores(df, {"up": "a", "down": "b"}).collect())
    lower = {v: sum(other < v for other in values) for v in set(values)}
    higher = {v: sum(other > v for other in values) for v in set(values)}
    assert found == sorted((v, -v, 1 + 5 * lower[v] // len(values), 1 + 5 * higher[v] // len(values)) for v in values)


def test_stopped_campaigns_and_unusual_days_raise_alerts(spark, sf001):
    start, given = dt.date(2021, 1, 1), read_ad_tables(spark, sf001)

    def fact(day, tag, spend, clicks):
        return (start + dt.timedelta(day), "c", "s", tag and f"utm_campaign={tag}", spend, 1, None, clicks, None, None)

    rows = [fact(day, "steady", 100, 5 + day % 2) for day in range(30)] + [fact(30, "steady", 100, 60), fact(33, None, 1, None)]
    ads = AdTables(social=given.social.limit(0), adsets=given.adsets, campaigns=given.campaigns, search=spark.createDataFrame(rows, SEARCH_ADS_DAILY))
    found = {(r.measure, (r.ad_date - start).days): r for r in delivery.campaign_delivery_alerts(ads).where("utm_campaign = 'steady'").collect()}
    assert len(found) == 4 * 34
    assert {day for (name, day), r in found.items() if name == "clicks" and r.alert} == {30}
    # spend was the same each day until it stopped, which is no deviation that can be measured
    stopped = found["spend", 31]
    assert (stopped.total, stopped.expected, stopped.spread, stopped.deviation, stopped.alert) == (0, 100.0, 0.0, None, True)
    assert found["spend", 27].expected is None and found["spend", 28].expected == 100.0
    assert not any(r.alert for (name, _), r in found.items() if name == "value")
