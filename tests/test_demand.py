"""City demand forecasts against the tickets then sold, which the job may not see."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle_compare import duckdb_over
from transit_dw import jobs
from transit_dw.plans import demand as DE
from transit_dw.sources.operational import Sources


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecasts_are_closer_than_weekday_means(spark, scale):
    sold = {r[:3]: r[3:] for r in duckdb_over(data_dir(scale)).execute(DE.DEMAND_AND_PLAIN_FORECAST_SQL).fetchall()}
    got = {(r.city, r.state, r.demand_date): r.tickets for r in jobs.forecast_city_demand(spark, data_dir(scale)).collect()}
    assert got.keys() == sold.keys() and min(got.values()) >= 0
    assert sum(abs(got[k] - n) for k, (_, n) in sold.items()) <= sum(abs(float(plain) - n) for plain, n in sold.values())


def test_forecasts_do_not_see_the_days_they_are_for(spark):
    src = Sources(spark, data_dir("sf0.001"))
    last = src.route.agg(F.to_date(F.max("starts_at"))).first()[0]
    early = src.route.where(F.to_date("starts_at") <= F.date_sub(F.lit(last), 28)).select("route_id")
    seen, blind = (sorted(map(tuple, DE.forecast_city_demand(t, src.route, src.address, src.tourism_event).collect()))
                   for t in (src.ticket, src.ticket.join(early, "route_id", "left_semi")))
    assert seen == blind and seen
