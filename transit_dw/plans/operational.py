"""Jobs over the operational tables: constraint checks, id allocation, lookups and clean-up
findings (shared tax ids and plates, repeated tickets, drivers that are not drivers)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_dw.functions import expressions as X
from transit_dw.operators import quality as Q
from transit_dw.operators.joins import broadcast_if_small
from transit_dw.operators.loading import append_or_refuse, append_rows, insert_ignore_any_key, sample_rows
from transit_dw.session import run_concurrently
from transit_dw.tables import OPERATIONAL

CHECKED_TABLES = ("vehicle", "employee", "driver", "admin_staff", "maintenance", "passenger",
                  "address", "payroll", "route", "ticket")
NUMERIC_KEY_TABLES = ("vehicle", "employee", "maintenance", "passenger", "address", "payroll", "route")


def null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts of every required column, zero included."""
    parts = [Q.null_counts(tables[t], t, OPERATIONAL[t].required) for t in CHECKED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary and unique key values held by more than one row."""
    parts = [Q.duplicate_keys(tables[t], t, key) for t in CHECKED_TABLES for key in OPERATIONAL[t].keys]
    return reduce(DataFrame.unionByName, parts)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan rows and values per declared foreign key, zero included."""
    parts = []
    for t in CHECKED_TABLES:
        for fk in OPERATIONAL[t].foreign_keys:
            oc = Q.orphan_counts(tables[t], fk.column, tables[fk.parent], fk.parent_column)
            parts.append(oc.select(F.lit(f"{t}.{fk.column}").alias("child"),
                                   F.lit(f"{fk.parent}.{fk.parent_column}").alias("parent"),
                                   "orphan_rows", "orphan_values"))
    return reduce(DataFrame.unionByName, parts)


def type_limit_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Over-long text and overflowing money, per column with violations."""
    parts = [Q.limit_violations(tables[t], OPERATIONAL[t])
             for t in ("vehicle", "employee", "passenger", "address", "route")]
    return reduce(DataFrame.unionByName, parts)


def quarantine_violations(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Writes each table's rows that break a constraint to ``<folder>/<table>``, with those they break.

    Returns the written rows per table.
    """
    def quarantine(t: str) -> DataFrame:
        rows = Q.violating_rows(tables[t], OPERATIONAL[t], tables)
        rows.write.parquet(f"{folder}/{t}")
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{t}")

    return run_concurrently({t: (lambda t=t: quarantine(t)) for t in CHECKED_TABLES})


def violation_summary(violating: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table, constraint), from the rows that ``quarantine_violations`` gives."""
    parts = [rows.select(F.lit(t).alias("table_name"), F.explode("broken").alias("constraint")) for t, rows in violating.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "constraint").agg(F.count(F.lit(1)).alias("violations"))


def violation_rows(violating: dict[str, DataFrame]) -> DataFrame:
    """One row per violating row of any table: its key, the constraints it breaks and all its values as JSON."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    parts = [rows.select(F.lit(t).alias("table_name"), Q.key_text(OPERATIONAL[t].primary_key).alias("row_key"),
                         F.col("broken").alias("constraints"),
                         F.to_json(F.struct(*OPERATIONAL[t].column_names), options).alias("row_values"))
             for t, rows in violating.items()]
    return reduce(DataFrame.unionByName, parts)


def next_free_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """One more than the largest id of each table with a numeric key, 1 when empty."""
    parts = []
    for t in NUMERIC_KEY_TABLES:
        key = OPERATIONAL[t].primary_key[0]
        parts.append(tables[t].agg((F.coalesce(F.max(key), F.lit(0)) + 1).cast("long").alias("next_id"))
                     .select(F.lit(t).alias("table_name"), "next_id"))
    return reduce(DataFrame.unionByName, parts)


def sample_routes(route: DataFrame, k: int = 100, seed: str = "transit") -> DataFrame:
    """A repeatable pseudo-random sample of ``k`` routes."""
    return sample_rows(route.select("route_id", "starts_at", "destination_id", "origin_id"),
                       "route_id", k, seed)


def route_destinations(route: DataFrame, address: DataFrame) -> DataFrame:
    """Each route with a known destination: its city, state and trip date."""
    dest = broadcast_if_small(address.select(F.col("address_id").alias("destination_id"), "city", "state"))
    return (route.select("route_id", "destination_id", "starts_at").join(dest, "destination_id")
            .select("route_id", "destination_id", "city", "state", "starts_at",
                    X.timestamp_to_date("starts_at").alias("trip_date")))


def event_routes(route: DataFrame, address: DataFrame, tourism_event: DataFrame) -> DataFrame:
    """Routes flagged when their destination has an event on the trip's start day.

    Events are counted per (city, state, day) first, so the join adds one row per route.
    """
    per_day = (tourism_event.select("city", "state", X.iso_date("event_date").alias("trip_date"))
               .where(F.col("trip_date").isNotNull())
               .groupBy("city", "state", "trip_date").agg(F.count(F.lit(1)).alias("event_count")))
    routes = route_destinations(route, address)
    joined = routes.join(per_day, ["city", "state", "trip_date"], "left")
    count = F.coalesce("event_count", F.lit(0)).cast("long")
    return joined.select("route_id", "city", "state", "trip_date", count.alias("event_count"),
                         (count > 0).alias("has_event"))


def _shared_groups(df: DataFrame, id_col: str, value: F.Column, value_name: str) -> DataFrame:
    pairs = df.select(F.col(id_col), value.alias(value_name)).distinct()
    groups = (pairs.groupBy(value_name)
              .agg(F.min(id_col).alias("first_id"), F.count_distinct(id_col).alias("group_size"))
              .where(F.col("group_size") > 1))
    return (pairs.join(groups, value_name)
            .select(id_col, value_name, "first_id", F.col("group_size").cast("long")))


def duplicate_cpf_passengers(passenger: DataFrame) -> DataFrame:
    """Passengers sharing a tax id once dots and hyphens are removed."""
    return _shared_groups(passenger, "passenger_id", X.normalize_cpf("cpf"), "cpf_normalized")


def duplicate_plates(vehicle: DataFrame) -> DataFrame:
    """Vehicles sharing a plate once hyphens are removed, case ignored, cut to seven characters."""
    return _shared_groups(vehicle, "vehicle_id", X.normalize_plate("plate"), "plate_normalized")


def ticket_key_conflicts(ticket: DataFrame) -> DataFrame:
    """Tickets repeating one passenger on one trip, and the payment time a first-wins load keeps."""
    return (ticket.groupBy("passenger_id", "route_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("paid_at").alias("distinct_paid_at"),
                 F.min("paid_at").alias("kept_paid_at"))
            .where(F.col("rows") >= 2)
            .select("passenger_id", "route_id", "rows", F.col("distinct_paid_at").cast("long"),
                    "kept_paid_at"))


def driver_assignment_errors(route: DataFrame, driver: DataFrame, admin_staff: DataFrame,
                             employee: DataFrame) -> DataFrame:
    """Trips whose driver is not a registered driver, and what the id is instead."""
    drivers = driver.select(F.col("employee_id").alias("driver_id")).distinct()
    admins = admin_staff.select(F.col("employee_id").alias("driver_id"), F.lit(True).alias("_admin")).distinct()
    staff = employee.select(F.col("employee_id").alias("driver_id"), F.lit(True).alias("_emp")).distinct()
    wrong = (route.select("route_id", "driver_id").join(drivers, "driver_id", "left_anti")
             .join(admins, "driver_id", "left").join(staff, "driver_id", "left"))
    problem = (F.when(F.col("_admin"), F.lit("administrator"))
               .when(F.col("_emp"), F.lit("employee")).otherwise(F.lit("unknown")))
    return wrong.select("route_id", "driver_id", problem.alias("problem"))


def register_passengers(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch passengers to append: id and tax id both new, lowest id winning each tax id."""
    return insert_ignore_any_key(batch, stored, [["passenger_id"], ["cpf"]], ["passenger_id"])


def load_batches(batches: dict[str, DataFrame], folder: str) -> DataFrame:
    """Appends each delivered batch to its stored table ``<folder>/<table>``, or refuses it as a whole.

    A batch is refused if any row repeats a declared key of a stored row or of another batch row. Each table
    is judged alone; the result has a row per table with the rows sent, clashing, appended and now stored.
    """
    done = run_concurrently({t: (lambda t=t, rows=rows: append_or_refuse(rows, f"{folder}/{t}", OPERATIONAL[t].keys))
                             for t, rows in batches.items()})
    spark = next(iter(batches.values())).sparkSession
    return spark.createDataFrame([(t, *counts.values()) for t, counts in done.items()],
                                 "table_name string, batch_rows long, clashing_rows long, appended_rows long, stored_rows long")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _null_sql() -> str:
    parts = []
    for t in CHECKED_TABLES:
        for c in OPERATIONAL[t].required:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}")
    return "\nUNION ALL ".join(parts)


def _dup_sql() -> str:
    parts = []
    for t in CHECKED_TABLES:
        for key in OPERATIONAL[t].keys:
            kv = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in key)
            nn = " AND ".join(f"{c} IS NOT NULL" for c in key)
            parts.append(f"SELECT '{t}' AS table_name, '{','.join(key)}' AS key_columns, {kv} AS key_value, "
                         f"count(*) AS rows FROM {t} WHERE {nn} GROUP BY {', '.join(key)} HAVING count(*) > 1")
    return "\nUNION ALL ".join(parts)


def _orphan_sql() -> str:
    parts = []
    for t in CHECKED_TABLES:
        for fk in OPERATIONAL[t].foreign_keys:
            parts.append(
                f"SELECT '{t}.{fk.column}' AS child, '{fk.parent}.{fk.parent_column}' AS parent, "
                f"count(*) AS orphan_rows, count(DISTINCT c.{fk.column}) AS orphan_values "
                f"FROM {t} c WHERE c.{fk.column} IS NOT NULL AND c.{fk.column} NOT IN "
                f"(SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL)")
    return "\nUNION ALL ".join(parts)


NULL_VIOLATIONS_SQL = _null_sql()
DUPLICATE_KEYS_SQL = _dup_sql()
ORPHAN_REFERENCES_SQL = _orphan_sql()
TYPE_LIMIT_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT 'vehicle' AS table_name, 'plate' AS column_name, count(*) FILTER (WHERE length(plate) > 7) AS violating_rows,
         max(length(plate)) FILTER (WHERE length(plate) > 7) AS max_length FROM vehicle
  UNION ALL SELECT 'employee', 'name', count(*) FILTER (WHERE length(name) > 100),
         max(length(name)) FILTER (WHERE length(name) > 100) FROM employee
  UNION ALL SELECT 'employee', 'cpf', count(*) FILTER (WHERE length(cpf) > 11),
         max(length(cpf)) FILTER (WHERE length(cpf) > 11) FROM employee
  UNION ALL SELECT 'employee', 'salary', count(*) FILTER (WHERE abs(salary) >= 1e18), NULL FROM employee
  UNION ALL SELECT 'passenger', 'name', count(*) FILTER (WHERE length(name) > 100),
         max(length(name)) FILTER (WHERE length(name) > 100) FROM passenger
  UNION ALL SELECT 'passenger', 'cpf', count(*) FILTER (WHERE length(cpf) > 11),
         max(length(cpf)) FILTER (WHERE length(cpf) > 11) FROM passenger
  UNION ALL SELECT 'address', 'postcode', count(*) FILTER (WHERE length(postcode) > 8),
         max(length(postcode)) FILTER (WHERE length(postcode) > 8) FROM address
  UNION ALL SELECT 'address', 'state', count(*) FILTER (WHERE length(state) > 2),
         max(length(state)) FILTER (WHERE length(state) > 2) FROM address
  UNION ALL SELECT 'route', 'fare', count(*) FILTER (WHERE abs(fare) >= 1e18), NULL FROM route
) WHERE violating_rows > 0"""
NEXT_FREE_IDS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, COALESCE(max({OPERATIONAL[t].primary_key[0]}), 0) + 1 AS next_id FROM {t}"
    for t in NUMERIC_KEY_TABLES)
SAMPLE_ROUTES_SQL = """
SELECT route_id, starts_at, destination_id, origin_id FROM route
ORDER BY md5('transit:' || CAST(route_id AS VARCHAR)), route_id LIMIT 100"""
ROUTE_DESTINATIONS_SQL = """
SELECT r.route_id, r.destination_id, a.city, a.state, r.starts_at, CAST(r.starts_at AS DATE) AS trip_date
FROM route r JOIN address a ON r.destination_id = a.address_id"""
EVENT_ROUTES_SQL = """
WITH ev AS (
  SELECT city, state, TRY_CAST(event_date AS DATE) AS d, count(*) AS n FROM tourism_event
  WHERE regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(event_date AS DATE) IS NOT NULL
  GROUP BY ALL)
SELECT r.route_id, a.city, a.state, CAST(r.starts_at AS DATE) AS trip_date,
       COALESCE(ev.n, 0) AS event_count, COALESCE(ev.n, 0) > 0 AS has_event
FROM route r JOIN address a ON r.destination_id = a.address_id
LEFT JOIN ev ON ev.city = a.city AND ev.state = a.state AND ev.d = CAST(r.starts_at AS DATE)"""
DUPLICATE_CPF_PASSENGERS_SQL = """
WITH p AS (SELECT DISTINCT passenger_id, replace(replace(cpf, '.', ''), '-', '') AS cpf_normalized FROM passenger),
g AS (SELECT cpf_normalized, min(passenger_id) AS first_id, count(DISTINCT passenger_id) AS group_size
      FROM p GROUP BY 1 HAVING count(DISTINCT passenger_id) > 1)
SELECT p.passenger_id, p.cpf_normalized, g.first_id, g.group_size FROM p JOIN g USING (cpf_normalized)"""
DUPLICATE_PLATES_SQL = """
WITH v AS (SELECT DISTINCT vehicle_id, substr(upper(replace(plate, '-', '')), 1, 7) AS plate_normalized FROM vehicle),
g AS (SELECT plate_normalized, min(vehicle_id) AS first_id, count(DISTINCT vehicle_id) AS group_size
      FROM v GROUP BY 1 HAVING count(DISTINCT vehicle_id) > 1)
SELECT v.vehicle_id, v.plate_normalized, g.first_id, g.group_size FROM v JOIN g USING (plate_normalized)"""
TICKET_KEY_CONFLICTS_SQL = """
SELECT passenger_id, route_id, count(*) AS rows, count(DISTINCT paid_at) AS distinct_paid_at,
       min(paid_at) AS kept_paid_at
FROM ticket GROUP BY passenger_id, route_id HAVING count(*) >= 2"""
DRIVER_ASSIGNMENT_ERRORS_SQL = """
SELECT route_id, driver_id,
       CASE WHEN driver_id IN (SELECT employee_id FROM admin_staff) THEN 'administrator'
            WHEN driver_id IN (SELECT employee_id FROM employee) THEN 'employee' ELSE 'unknown' END AS problem
FROM route WHERE driver_id NOT IN (SELECT employee_id FROM driver WHERE employee_id IS NOT NULL)"""


def append_passengers(added: DataFrame, table_path: str) -> DataFrame:
    """Appends ``added`` to the stored passenger table and returns the appended rows; a repeated
    id or tax id is an error."""
    return append_rows(added, table_path, [["passenger_id"], ["cpf"]])


STREAM_TICKET_DEDUP_SQL = """
SELECT passenger_id, route_id, min(paid_at) AS paid_at FROM ticket GROUP BY passenger_id, route_id"""
