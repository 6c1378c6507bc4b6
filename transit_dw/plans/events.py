"""Tourism events: from fetched calendar pages to clean event records, and event checks.

Pages are independent, so card extraction is a ``mapInArrow`` over the page table with no
shuffle: each task parses its own pages with the standard HTML parser and emits one row per
card. Everything after that (date and place parsing, error classification, clean-up,
de-duplication, window checks) is plain DataFrame work.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_dw.functions import expressions as X
from transit_dw.functions import html_cards, text
from transit_dw.operators.joins import broadcast_if_small
from transit_dw.session import materialize
from transit_dw.tables import CARD_CLASS

CARD_SCHEMA = "page_id long, card_no int, date_text string, name string, place string, category string"
CARD_FIELDS = ("date_text", "name", "place", "category")
EVENT_COLUMNS = ["event_date", "event_name", "city", "state", "category"]

# Executors need the card reader even where this package is not installed.
cloudpickle.register_pickle_by_value(html_cards)
cloudpickle.register_pickle_by_value(text)


def extract_event_cards(pages: DataFrame, card_class: str = CARD_CLASS) -> DataFrame:
    """One row of raw text fields per card per page, ``card_no`` from 1 in page order."""
    return pages.select("page_id", "html").mapInArrow(lambda batches: html_cards.cards_of_pages(batches, card_class), CARD_SCHEMA)


def classify_cards(cards: DataFrame) -> DataFrame:
    """Cards with their parsed date, city and state, and ``error`` (null for a valid card).

    The error is the first that applies: missing_field, bad_date, bad_place.
    """
    date = X.parse_pt_date("date_text")
    city, state, one_slash = X.split_city_state("place")
    missing = F.lit(False)
    for f in CARD_FIELDS:
        missing = missing | F.col(f).isNull()
    error = (F.when(missing, F.lit("missing_field"))
             .when(date.isNull(), F.lit("bad_date"))
             .when(~one_slash, F.lit("bad_place")))
    return cards.select("*", date.alias("event_date"), city.alias("city"), state.alias("state"),
                        error.alias("error"))


def card_errors(classified: DataFrame) -> DataFrame:
    """Cards that cannot become event records, with the reason."""
    return (classified.where(F.col("error").isNotNull())
            .select("page_id", "card_no", "date_text", "name", "place", "error"))


def card_events(classified: DataFrame) -> DataFrame:
    """One event per valid card, repeats kept, no clean-up (page_id and card_no kept)."""
    return (classified.where(F.col("error").isNull())
            .select("page_id", "card_no", "event_date", F.col("name").alias("event_name"),
                    "city", "state", "category"))


def clean_events(events: DataFrame) -> DataFrame:
    """Drops records with an empty name, city or state (an empty category stays), then repeats."""
    return (events.where((F.col("event_name") != "") & (F.col("city") != "") & (F.col("state") != ""))
            .select(*EVENT_COLUMNS).distinct())


def pages_to_events(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean five-column events from raw pages, and the error cards as a side output."""
    classified = classify_cards(extract_event_cards(pages))
    return clean_events(card_events(classified)), card_errors(classified)


def events_per_page(pages: DataFrame, classified: DataFrame) -> DataFrame:
    """Cards and error cards per page; pages without cards give zeros."""
    counts = classified.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("card_count"),
        F.count(F.col("error")).alias("error_count"))
    return (pages.select("page_id", "window_start", "window_end")
            .join(counts, "page_id", "left")
            .select("page_id", "window_start", "window_end",
                    F.coalesce("card_count", F.lit(0)).cast("long").alias("card_count"),
                    F.coalesce("error_count", F.lit(0)).cast("long").alias("error_count")))


def events_in_windows(pages: DataFrame, events: DataFrame) -> DataFrame:
    """Events of valid cards inside the date window their page was requested for.

    The page table is one row per page, so this is an equi-join on ``page_id`` followed by
    a range filter; no range join across pages is needed.
    """
    windows = pages.select("page_id", X.dmy_date("window_start").alias("window_lo"),
                           X.dmy_date("window_end").alias("window_hi"))
    joined = events.join(windows, "page_id")
    return (joined.where(F.col("event_date").between(F.col("window_lo"), F.col("window_hi")))
            .select("page_id", "card_no", "window_lo", "window_hi", "event_date", "event_name",
                    "city", "state"))


def rows_per_page(pages: DataFrame, events: DataFrame) -> DataFrame:
    """Valid cards per page (zero for pages without one)."""
    counts = events.groupBy("page_id").agg(F.count(F.lit(1)).alias("rows_written"))
    return (pages.select("page_id").join(counts, "page_id", "left")
            .select("page_id", F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written")))


def duplicate_event_records(tourism_event: DataFrame) -> DataFrame:
    """Event records present more than once (all five columns equal, null equal to null)."""
    cols = ["event_date", "event_name", "city", "state", "category"]
    return (tourism_event.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def fold_text(c) -> F.Column:
    """Case, accents and surrounding white space removed, for near-match comparison."""
    return text.fold_udf(F.col(c) if isinstance(c, str) else c)


def event_place_mismatches(tourism_event: DataFrame, address: DataFrame) -> DataFrame:
    """Event (city, state) pairs with no exact address match but a folded one.

    Such events never attach to revenue, which matches city and state exactly.
    """
    places = (tourism_event.where(F.col("city") != "").select("city", "state").distinct())
    addr = address.select("city", "state")
    exact = places.join(addr.distinct(), ["city", "state"], "left_anti")
    per_place = addr.groupBy("city", "state").agg(F.count(F.lit(1)).alias("n"))
    folded_addr = (per_place.select(fold_text("city").alias("fc"), fold_text("state").alias("fs"), "n")
                   .groupBy("fc", "fs").agg(F.sum("n").alias("address_matches")))
    folded = exact.select("city", "state", fold_text("city").alias("fc"), fold_text("state").alias("fs"))
    return folded.join(folded_addr, ["fc", "fs"]).select("city", "state", "address_matches")


def standardize_places(tourism_event: DataFrame, address: DataFrame, folder: str) -> DataFrame:
    """Gives every place one spelling in both tables: the one with the most rows in them together.

    Spellings are one place if city and state are equal without case, accents and surrounding white space; ties
    go to the lowest spelling. Writes both tables to ``<folder>/<table>.parquet``, otherwise unchanged, and returns
    a row for each spelling that was replaced, with the rows changed. Over its own output the job changes nothing.
    """
    one, none = F.lit(1), F.lit(0)
    both = address.select("city", "state", one.alias("address_rows"), none.alias("event_rows")).unionByName(
        tourism_event.select("city", "state", none.alias("address_rows"), one.alias("event_rows")))
    spellings = materialize(
        both.dropna(subset=["city", "state"]).groupBy("city", "state")
        .agg(F.sum("address_rows").alias("address_rows"), F.sum("event_rows").alias("event_rows"))
        .withColumns({"place": fold_text("city"), "region": fold_text("state")}))
    rank = F.struct((-F.col("address_rows") - F.col("event_rows")).alias("rows"), F.col("city"), F.col("state"))
    standard = spellings.groupBy("place", "region").agg(F.min(rank).alias("best")).select(
        "place", "region", F.col("best.city").alias("standard_city"), F.col("best.state").alias("standard_state"))
    replaced = materialize(spellings.join(standard, ["place", "region"]).where("city != standard_city or state != standard_state")
                           .select("city", "state", "standard_city", "standard_state", "address_rows", "event_rows"))
    names = broadcast_if_small(replaced.select("city", "state", "standard_city", "standard_state"))
    for table, rows in {"address": address, "tourism_event": tourism_event}.items():
        new = {c: F.coalesce(f"standard_{c}", c).alias(c) for c in ("city", "state")}
        rows.join(names, ["city", "state"], "left").select(*[new.get(c, F.col(c)) for c in rows.columns]).write.parquet(
            f"{folder}/{table}.parquet")
    return replaced


# Reference SQL (DuckDB) of the event-record checks over the source tables.
DUPLICATE_EVENT_RECORDS_SQL = """
SELECT event_date, event_name, city, state, category, count(*) AS copies
FROM tourism_event GROUP BY ALL HAVING count(*) > 1"""
STANDARDIZE_PLACES_SQL = """
WITH s AS (SELECT city, state, count(*) FILTER (WHERE a) AS address_rows, count(*) FILTER (WHERE NOT a) AS event_rows
  FROM (SELECT city, state, true AS a FROM address UNION ALL SELECT city, state, false FROM tourism_event) GROUP BY city, state),
r AS (SELECT *, first_value(struct_pack(city, state)) OVER (
    PARTITION BY lower(trim(strip_accents(city))), lower(trim(strip_accents(state)))
    ORDER BY address_rows + event_rows DESC, city, state) AS best FROM s)
SELECT city, state, best.city AS standard_city, best.state AS standard_state, address_rows, event_rows
FROM r WHERE city <> best.city OR state <> best.state"""
