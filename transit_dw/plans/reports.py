"""Reports over the operational tables and the warehouse.

Fact reports aggregate on the fact's own keys first (partial aggregation before any shuffle),
then join the small dimensions to the aggregated rows and aggregate again, so the dimension
joins see one row per key combination instead of one per ticket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_dw.functions import expressions as X
from transit_dw.operators.joins import broadcast_if_small

MONEY_SUM = "decimal(30,2)"


def _micros_between(start: str, end: str) -> F.Column:
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k (a distributed top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- operational reports

def vehicle_maintenance_cost(maintenance: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Raw maintenance spending per vehicle and year, before the expense key drops any job."""
    jobs = (maintenance.where(F.col("serviced_on").isNotNull())
            .select("maintenance_id", "description", "serviced_on", "cost", "vehicle_id").distinct())
    per_year = (jobs.groupBy("vehicle_id", F.year("serviced_on").alias("year"))
                .agg(F.count(F.lit(1)).alias("jobs"), F.sum(X.money_cents("cost")).alias("cost_cents"),
                     F.count_distinct("serviced_on").alias("service_days")))
    vehicles = vehicle.select("vehicle_id", "vehicle_type")
    return (per_year.join(vehicles, "vehicle_id")
            .select("vehicle_id", "vehicle_type", "year", "jobs", F.col("cost_cents").cast("long"),
                    F.col("service_days").cast("long")))


def employee_pay_summary(payroll: DataFrame, employee: DataFrame) -> DataFrame:
    """Yearly pay and tax per employee, exact repeated payroll rows counted once."""
    rows = payroll.where(F.col("paid_on").isNotNull()).distinct()
    per_year = (rows.groupBy("employee_id", F.year("paid_on").alias("year"))
                .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"),
                     F.sum("tax").alias("tax")))
    return (per_year.join(employee.select("employee_id").distinct(), "employee_id")
            .select("employee_id", "year", "payments", "amount", "tax"))


def _pairs_per_route(ticket: DataFrame) -> DataFrame:
    """Distinct (passenger, route) ticket pairs counted per route."""
    return (ticket.select("passenger_id", "route_id").distinct()
            .groupBy("route_id").agg(F.count(F.lit(1)).alias("tickets")))


def route_occupancy(route: DataFrame, ticket: DataFrame) -> DataFrame:
    """Tickets, distinct passengers and fare revenue per trip; trips without tickets give zeros.

    A ticket is a distinct (passenger, trip) pair, so per trip the two counts coincide.
    """
    counts = _pairs_per_route(ticket)
    tickets = F.coalesce("tickets", F.lit(0)).cast("long")
    return (route.select("route_id", "starts_at", "fare").join(counts, "route_id", "left")
            .select("route_id", "starts_at", tickets.alias("tickets"), tickets.alias("passengers"),
                    (F.col("fare") * tickets).cast(MONEY_SUM).alias("fare_revenue")))


def passenger_trip_counts(ticket: DataFrame, route: DataFrame, passenger: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` passengers with most trips (ties by lower id), with their spending."""
    pairs = ticket.select("passenger_id", "route_id").distinct()
    per_passenger = (pairs.join(route.select("route_id", "fare"), "route_id")
                     .groupBy("passenger_id")
                     .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare").cast(MONEY_SUM).alias("spent")))
    named = per_passenger.join(passenger.select("passenger_id", "name").distinct(), "passenger_id")
    ranked = _ranked(named, [F.col("trips").desc(), F.col("passenger_id").asc()], k)
    return ranked.select("rank", "passenger_id", "name", "trips", "spent")


LEAD_BUCKETS = (("after_departure", None, 0), ("under_1h", 0, 3600), ("1h_to_1d", 3600, 86400),
                ("1d_to_7d", 86400, 7 * 86400), ("over_7d", 7 * 86400, None))


def advance_purchase_profile(ticket: DataFrame, route: DataFrame) -> DataFrame:
    """Tickets per bucket of time between payment and departure, with their share."""
    lead = _micros_between("paid_at", "starts_at")
    bucket = None
    for name, lo, hi in LEAD_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lead >= F.lit(lo * 1_000_000))
        if hi is not None:
            cond = cond & (lead < F.lit(hi * 1_000_000))
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    rows = (ticket.where(F.col("paid_at").isNotNull()).select("paid_at", "route_id")
            .join(route.select("route_id", "starts_at"), "route_id"))
    counts = rows.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("tickets"))
    total = F.sum("tickets").over(Window.partitionBy())
    return counts.select("bucket", "tickets", (F.col("tickets") / total).cast("double").alias("share"))


def driver_workload(route: DataFrame, driver: DataFrame) -> DataFrame:
    """Trips, scheduled hours (negative durations as 0) and overnight trips per driver and month."""
    drivers = driver.select(F.col("employee_id").alias("driver_id")).distinct()
    hours = F.greatest(_micros_between("starts_at", "ends_at"), F.lit(0)) / F.lit(3_600_000_000.0)
    overnight = F.to_date("ends_at") > F.to_date("starts_at")
    return (route.join(drivers, "driver_id", "left_semi")
            .groupBy("driver_id", F.year("starts_at").alias("year"), F.month("starts_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum(hours).alias("hours"),
                 F.count_if(overnight).alias("overnight"))
            .select("driver_id", "year", "month", "trips", F.col("hours").cast("double"),
                    F.col("overnight").cast("long")))


def origin_destination_matrix(route: DataFrame, address: DataFrame, ticket: DataFrame) -> DataFrame:
    """Trips, distinct tickets and mean fare between each origin and destination city."""
    places = broadcast_if_small(address.select("address_id", "city", "state"))
    origin = places.select(F.col("address_id").alias("origin_id"), F.col("city").alias("origin_city"),
                           F.col("state").alias("origin_state"))
    dest = places.select(F.col("address_id").alias("destination_id"), F.col("city").alias("dest_city"),
                         F.col("state").alias("dest_state"))
    counts = _pairs_per_route(ticket)
    trips = (route.select("route_id", "origin_id", "destination_id", "fare")
             .join(origin, "origin_id").join(dest, "destination_id")
             .join(counts, "route_id", "left"))
    return (trips.groupBy("origin_city", "origin_state", "dest_city", "dest_state")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(F.sum("tickets"), F.lit(0)).cast("long").alias("tickets"),
                 F.avg(F.col("fare").cast("double")).alias("avg_fare")))


# ---------------------------------------------------------------- warehouse reports

def _calendar(dim_calendario: DataFrame, *cols: str) -> DataFrame:
    return broadcast_if_small(dim_calendario.select("id_calendario", *cols))


def revenue_by_month_state(fato_receita: DataFrame, dim_calendario: DataFrame,
                           dim_localidade: DataFrame) -> DataFrame:
    """Revenue and tickets per payment month and destination state."""
    pre = (fato_receita.groupBy("id_calendario", "id_destino")
           .agg(F.sum("valor_receita").alias("revenue"), F.count(F.lit(1)).alias("tickets")))
    loc = broadcast_if_small(dim_localidade.select(F.col("id_localidade").alias("id_destino"), "uf"))
    joined = pre.join(_calendar(dim_calendario, "ano", "mes"), "id_calendario").join(loc, "id_destino")
    return (joined.groupBy("ano", "mes", "uf")
            .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("tickets").cast("long").alias("tickets")))


def event_revenue_uplift(fato_receita: DataFrame, dim_localidade: DataFrame) -> DataFrame:
    """Revenue per destination city on trip days with and without an event there."""
    pre = (fato_receita.groupBy("id_destino", F.col("id_evento").isNotNull().alias("with_event"))
           .agg(F.sum("valor_receita").alias("revenue"), F.count(F.lit(1)).alias("tickets")))
    loc = broadcast_if_small(dim_localidade.select(F.col("id_localidade").alias("id_destino"),
                                                   "municipio", "uf"))
    agg = (pre.join(loc, "id_destino").groupBy("municipio", "uf", "with_event")
           .agg(F.sum("tickets").cast("long").alias("tickets"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")))
    return agg.select("municipio", "uf", "with_event", "tickets", "revenue",
                      (F.col("revenue").cast("double") / F.col("tickets")).alias("avg_fare"))


def event_category_revenue(fato_receita: DataFrame, dim_evento: DataFrame) -> DataFrame:
    """Revenue attached to events per event category and state."""
    pre = (fato_receita.where(F.col("id_evento").isNotNull()).groupBy("id_evento")
           .agg(F.sum("valor_receita").alias("revenue"), F.count(F.lit(1)).alias("tickets")))
    ev = dim_evento.select("id_evento", "categoria_evento", "estado_evento")
    return (pre.join(ev, "id_evento").groupBy("categoria_evento", "estado_evento")
            .agg(F.sum("tickets").cast("long").alias("tickets"),
                 F.count_distinct("id_evento").cast("long").alias("events"),
                 F.sum("revenue").cast(MONEY_SUM).alias("revenue")))


def weekday_revenue(fato_receita: DataFrame, dim_calendario: DataFrame) -> DataFrame:
    """Revenue, tickets and distinct days per weekday of payment."""
    pre = (fato_receita.groupBy("id_calendario")
           .agg(F.sum("valor_receita").alias("revenue"), F.count(F.lit(1)).alias("tickets")))
    joined = pre.join(_calendar(dim_calendario, "dia_semana", "data_completa"), "id_calendario")
    return (joined.groupBy("dia_semana")
            .agg(F.sum("tickets").cast("long").alias("tickets"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
                 F.count_distinct("data_completa").cast("long").alias("days")))


def top_destinations_by_revenue(fato_receita: DataFrame, dim_localidade: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` destinations with most revenue (ties by lower id), ranked."""
    per_dest = (fato_receita.groupBy("id_destino")
                .agg(F.sum("valor_receita").cast(MONEY_SUM).alias("revenue"),
                     F.count(F.lit(1)).alias("tickets")))
    loc = dim_localidade.select(F.col("id_localidade").alias("id_destino"), "municipio", "uf")
    ranked = _ranked(per_dest.join(loc, "id_destino"), [F.col("revenue").desc(), F.col("id_destino").asc()], k)
    return ranked.select("rank", "id_destino", "municipio", "uf", "revenue", "tickets")


def expense_by_month_type(fato_despesa: DataFrame, dim_calendario: DataFrame) -> DataFrame:
    """Stored expenses per month and expense type."""
    pre = (fato_despesa.groupBy("id_calendario", "tipo_despesa")
           .agg(F.sum("valor_despesa").alias("expense"), F.count(F.lit(1)).alias("entries")))
    joined = pre.join(_calendar(dim_calendario, "ano", "mes"), "id_calendario")
    return (joined.groupBy("ano", "mes", "tipo_despesa")
            .agg(F.sum("expense").cast(MONEY_SUM).alias("expense"), F.sum("entries").cast("long").alias("entries")))


def monthly_margin(fato_receita: DataFrame, fato_despesa: DataFrame, dim_calendario: DataFrame) -> DataFrame:
    """Revenue, expense and margin per month present in either fact."""
    cal = _calendar(dim_calendario, "ano", "mes")

    def per_month(fact: DataFrame, measure: str, name: str) -> DataFrame:
        pre = fact.groupBy("id_calendario").agg(F.sum(measure).alias(name))
        return pre.join(cal, "id_calendario").groupBy("ano", "mes").agg(F.sum(name).cast(MONEY_SUM).alias(name))

    rev = per_month(fato_receita, "valor_receita", "revenue")
    exp = per_month(fato_despesa, "valor_despesa", "expense")
    zero = F.lit(0).cast(MONEY_SUM)
    both = rev.join(exp, ["ano", "mes"], "full")
    revenue = F.coalesce("revenue", zero)
    expense = F.coalesce("expense", zero)
    return both.select("ano", "mes", revenue.alias("revenue"), expense.alias("expense"),
                       (revenue - expense).cast("decimal(31,2)").alias("margin"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Fact reports build on ``model.WAREHOUSE_SQL_CTES``; the others read the source tables.

VEHICLE_MAINTENANCE_COST_SQL = """
WITH m AS (SELECT DISTINCT maintenance_id, description, serviced_on, cost, vehicle_id FROM maintenance
           WHERE serviced_on IS NOT NULL)
SELECT m.vehicle_id, v.vehicle_type, CAST(year(m.serviced_on) AS INTEGER) AS year, count(*) AS jobs,
       CAST(sum(CAST(printf('%.15g', m.cost) AS DECIMAL(38,2)) * 100) AS BIGINT) AS cost_cents,
       count(DISTINCT m.serviced_on) AS service_days
FROM m JOIN vehicle v ON m.vehicle_id = v.vehicle_id GROUP BY ALL"""
EMPLOYEE_PAY_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT * FROM payroll WHERE paid_on IS NOT NULL)
SELECT p.employee_id, CAST(year(p.paid_on) AS INTEGER) AS year, count(*) AS payments,
       sum(p.amount) AS amount, sum(p.tax) AS tax
FROM p WHERE p.employee_id IN (SELECT employee_id FROM employee) GROUP BY ALL"""
ROUTE_OCCUPANCY_SQL = """
WITH t AS (SELECT route_id, count(DISTINCT passenger_id) AS n FROM ticket GROUP BY route_id)
SELECT r.route_id, r.starts_at, COALESCE(t.n, 0) AS tickets, COALESCE(t.n, 0) AS passengers,
       CAST(r.fare * COALESCE(t.n, 0) AS DECIMAL(30,2)) AS fare_revenue
FROM route r LEFT JOIN t ON r.route_id = t.route_id"""
PASSENGER_TRIP_COUNTS_SQL = """
WITH pr AS (SELECT DISTINCT passenger_id, route_id FROM ticket),
s AS (SELECT pr.passenger_id, count(*) AS trips, CAST(sum(r.fare) AS DECIMAL(30,2)) AS spent
      FROM pr JOIN route r ON pr.route_id = r.route_id GROUP BY 1),
n AS (SELECT s.*, p.name FROM s JOIN (SELECT DISTINCT passenger_id, name FROM passenger) p USING (passenger_id))
SELECT CAST(row_number() OVER (ORDER BY trips DESC, passenger_id) AS INTEGER) AS rank, passenger_id, name, trips, spent
FROM n ORDER BY trips DESC, passenger_id LIMIT 100"""
ADVANCE_PURCHASE_PROFILE_SQL = """
WITH x AS (
  SELECT epoch_us(r.starts_at) - epoch_us(t.paid_at) AS lead FROM ticket t JOIN route r ON t.route_id = r.route_id
  WHERE t.paid_at IS NOT NULL),
b AS (SELECT CASE WHEN lead < 0 THEN 'after_departure' WHEN lead < 3600000000 THEN 'under_1h'
                  WHEN lead < 86400000000 THEN '1h_to_1d' WHEN lead < 604800000000 THEN '1d_to_7d'
                  ELSE 'over_7d' END AS bucket FROM x)
SELECT bucket, count(*) AS tickets, count(*) / sum(count(*)) OVER () AS share FROM b GROUP BY bucket"""
DRIVER_WORKLOAD_SQL = """
SELECT driver_id, CAST(year(starts_at) AS INTEGER) AS year, CAST(month(starts_at) AS INTEGER) AS month,
       count(*) AS trips, sum(greatest(epoch_us(ends_at) - epoch_us(starts_at), 0) / 3600000000.0) AS hours,
       count(*) FILTER (WHERE CAST(ends_at AS DATE) > CAST(starts_at AS DATE)) AS overnight
FROM route WHERE driver_id IN (SELECT employee_id FROM driver) GROUP BY ALL"""
ORIGIN_DESTINATION_MATRIX_SQL = """
WITH t AS (SELECT route_id, count(DISTINCT passenger_id) AS n FROM ticket GROUP BY route_id)
SELECT o.city AS origin_city, o.state AS origin_state, d.city AS dest_city, d.state AS dest_state,
       count(*) AS trips, COALESCE(sum(t.n), 0) AS tickets, avg(r.fare) AS avg_fare
FROM route r JOIN address o ON r.origin_id = o.address_id JOIN address d ON r.destination_id = d.address_id
LEFT JOIN t ON t.route_id = r.route_id GROUP BY ALL"""
REVENUE_BY_MONTH_STATE_SQL = """
SELECT c.ano, c.mes, l.uf, CAST(sum(f.valor_receita) AS DECIMAL(30,2)) AS revenue, count(*) AS tickets
FROM fato_receita f JOIN dim_calendario c USING (id_calendario)
JOIN dim_localidade l ON f.id_destino = l.id_localidade GROUP BY ALL"""
EVENT_REVENUE_UPLIFT_SQL = """
SELECT l.municipio, l.uf, f.id_evento IS NOT NULL AS with_event, count(*) AS tickets,
       CAST(sum(f.valor_receita) AS DECIMAL(30,2)) AS revenue,
       CAST(sum(f.valor_receita) AS DOUBLE) / count(*) AS avg_fare
FROM fato_receita f JOIN dim_localidade l ON f.id_destino = l.id_localidade GROUP BY ALL"""
EVENT_CATEGORY_REVENUE_SQL = """
SELECT e.categoria_evento, e.estado_evento, count(*) AS tickets, count(DISTINCT f.id_evento) AS events,
       CAST(sum(f.valor_receita) AS DECIMAL(30,2)) AS revenue
FROM fato_receita f JOIN dim_evento e USING (id_evento) GROUP BY ALL"""
WEEKDAY_REVENUE_SQL = """
SELECT c.dia_semana, count(*) AS tickets, CAST(sum(f.valor_receita) AS DECIMAL(30,2)) AS revenue,
       count(DISTINCT c.data_completa) AS days
FROM fato_receita f JOIN dim_calendario c USING (id_calendario) GROUP BY ALL"""
TOP_DESTINATIONS_BY_REVENUE_SQL = """
, d AS (SELECT id_destino, CAST(sum(valor_receita) AS DECIMAL(30,2)) AS revenue, count(*) AS tickets
        FROM fato_receita GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, id_destino) AS INTEGER) AS rank, d.id_destino,
       l.municipio, l.uf, d.revenue, d.tickets
FROM d JOIN dim_localidade l ON d.id_destino = l.id_localidade ORDER BY revenue DESC, id_destino LIMIT 20"""
EXPENSE_BY_MONTH_TYPE_SQL = """
SELECT c.ano, c.mes, f.tipo_despesa, CAST(sum(f.valor_despesa) AS DECIMAL(30,2)) AS expense, count(*) AS entries
FROM fato_despesa f JOIN dim_calendario c USING (id_calendario) GROUP BY ALL"""
MONTHLY_MARGIN_SQL = """
, r AS (SELECT c.ano, c.mes, sum(valor_receita) AS revenue FROM fato_receita JOIN dim_calendario c USING (id_calendario) GROUP BY ALL),
e AS (SELECT c.ano, c.mes, sum(valor_despesa) AS expense FROM fato_despesa JOIN dim_calendario c USING (id_calendario) GROUP BY ALL)
SELECT COALESCE(r.ano, e.ano) AS ano, COALESCE(r.mes, e.mes) AS mes,
       CAST(COALESCE(r.revenue, 0) AS DECIMAL(30,2)) AS revenue, CAST(COALESCE(e.expense, 0) AS DECIMAL(30,2)) AS expense,
       CAST(COALESCE(r.revenue, 0) - COALESCE(e.expense, 0) AS DECIMAL(31,2)) AS margin
FROM r FULL JOIN e ON r.ano = e.ano AND r.mes = e.mes"""
STREAM_DAILY_SALES_SQL = """
SELECT CAST(t.paid_at AS DATE) AS sale_date, count(*) AS tickets, CAST(sum(r.fare) AS DECIMAL(30,2)) AS revenue
FROM ticket t JOIN route r ON t.route_id = r.route_id WHERE t.paid_at IS NOT NULL GROUP BY 1"""
