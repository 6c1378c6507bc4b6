import datetime as dt

from tiny import tiny_sources
from transit_dw.functions import html_cards
from transit_dw.functions.html_cards import extract_cards
from transit_dw.plans import events as EV
from transit_dw.sources.operational import Sources
from transit_dw.tables import CARD_CLASS

# Made-up calendar markup for the tests, shaped like the fetched result pages.
CARD = """<div class="{cls}">
  <a href="/evento/1"><div class="box">
    <span class="inicio">01 fev 25</span> a <span class="final">{date}</span>
    <div class="evento"><span class="nome">{name}</span></div>
    <span class="localizacao mt">{place}</span>
    {category}
    <p class="resumo">Programação sujeita a alterações.
  </div></a>
</div>"""


def card(date="02 fev 25", name="Festa &amp; Feira", place="Niterói / RJ", category="Cultural", cls=CARD_CLASS):
    cat = "" if category is None else f'<div class="categoria">{category}</div>'
    return CARD.format(cls=cls, date=date, name=name, place=place, category=cat)


def page(*cards):
    head = ("<html><head><script>var t = '<div class=\"" + CARD_CLASS + "\"><span class=\"final\">01 jan 25"
            "</span></div>';</script></head><body><div class=\"row\">")
    return head + "".join(cards) + "</div></body></html>"


def test_reference_card_fields():
    [f] = extract_cards(page(card()), CARD_CLASS)
    assert f == {"date_text": "02 fev 25", "name": "Festa & Feira", "place": "Niterói / RJ", "category": "Cultural"}


def test_text_pieces_are_stripped_and_joined():
    [f] = extract_cards(page(card(name="Festa <b>Junina</b>", place="\t Lagoa Taú  /\tPE ")), CARD_CLASS)
    assert f["name"] == "FestaJunina" and f["place"] == "Lagoa Taú  /\tPE"


def test_near_miss_class_script_and_missing_field():
    html = page(card(cls=CARD_CLASS + " destaque"), card(category=None), card(name="A "))
    got = extract_cards(html, CARD_CLASS)
    assert len(got) == 2
    assert got[0]["category"] is None and got[1]["name"] == "A"


def test_page_without_cards():
    assert extract_cards("<html><body><p>Nada</body></html>", CARD_CLASS) == []
    assert extract_cards("", CARD_CLASS) == []


def test_pages_to_events_end_to_end(spark):
    pages = spark.createDataFrame([
        (1, "u1", "01/02/2025", "28/02/2025", dt.datetime(2026, 1, 1),
         page(card(), card(), card(date="31 fev 25"), card(place="A/B/C"), card(place="Rio"),
              card(name=""), card(category=""), card(date="05 FEV 69"))),
        (2, "u2", "01/01/2024", "31/01/2024", dt.datetime(2026, 1, 1), page(card(), card(category=None))),
        (3, "u3", "01/01/2024", "31/01/2024", dt.datetime(2026, 1, 1), "<html></html>"),
    ], "page_id long, url string, window_start string, window_end string, fetched_at timestamp_ntz, html string")
    events, errors = EV.pages_to_events(pages)
    got = sorted(tuple(r) for r in events.collect())
    assert got == [(dt.date(1969, 2, 5), "Festa & Feira", "Niterói", "RJ", "Cultural"),
                   (dt.date(2025, 2, 2), "Festa & Feira", "Niterói", "RJ", ""),
                   (dt.date(2025, 2, 2), "Festa & Feira", "Niterói", "RJ", "Cultural")]
    errs = sorted((r.page_id, r.card_no, r.error) for r in errors.collect())
    assert errs == [(1, 3, "bad_date"), (1, 4, "bad_place"), (1, 5, "bad_place"), (2, 2, "missing_field")]
    classified = EV.classify_cards(EV.extract_event_cards(pages))
    per_page = sorted((r.page_id, r.card_count, r.error_count) for r in EV.events_per_page(pages, classified).collect())
    assert per_page == [(1, 8, 3), (2, 2, 1), (3, 0, 0)]
    inside = EV.events_in_windows(pages, EV.card_events(classified))
    assert sorted((r.page_id, r.card_no) for r in inside.collect()) == [(1, 1), (1, 2), (1, 6), (1, 7)]
    written = sorted(tuple(r) for r in EV.rows_per_page(pages, EV.card_events(classified)).collect())
    assert written == [(1, 5), (2, 1), (3, 0)]


def test_duplicate_event_records_null_equals_null(spark):
    df = spark.createDataFrame([("2025-01-01", "A", "R", "RJ", None)] * 3 + [("2025-01-01", "A", "R", "RJ", "")],
                               "event_date string, event_name string, city string, state string, category string")
    got = [(r.category, r.copies) for r in EV.duplicate_event_records(df).collect()]
    assert got == [(None, 3)]


def test_event_place_mismatches_folds_case_accents_spaces(spark):
    ev = spark.createDataFrame([("2025-01-01", "A", " NITEROI ", "rj", None), ("2025-01-01", "A", "Niterói", "RJ", None),
                                ("2025-01-01", "A", "", "RJ", None), ("2025-01-01", "A", "Lugar", "SP", None)],
                               "event_date string, event_name string, city string, state string, category string")
    addr = spark.createDataFrame([(1, "Niterói", "RJ"), (2, "Niterói", "RJ")], "address_id long, city string, state string")
    got = [(r.city, r.state, r.address_matches) for r in EV.event_place_mismatches(ev, addr).collect()]
    assert got == [(" NITEROI ", "rj", 2)]


def test_places_get_their_most_frequent_spelling(spark, scratch):
    def place(i, city, state="RJ"):
        return i, "24000000", city, 1, state, "Rua A", "x"

    src = tiny_sources(spark, address=[place(1, "Niterói"), place(2, "NITEROI"), place(3, " Macaé"), place(4, "Búzios", "rj")],
                       tourism_event=[("2025-01-01", "Feira", "NITEROI", "RJ", None), ("2025-01-01", "Feira", "NITEROI", "RJ", None),
                                      ("2025-01-02", "Baile", "Macaé", "RJ", ""), ("2025-01-02", "Baile", "Búzios", "RJ", "")])
    got = {(r.city, r.state): (r.standard_city, r.standard_state, r.address_rows, r.event_rows)
           for r in EV.standardize_places(src.tourism_event, src.address, scratch).collect()}
    # Ties go to the lowest spelling: a space sorts before letters, and "RJ" before "rj".
    assert got == {("Niterói", "RJ"): ("NITEROI", "RJ", 1, 0), ("Macaé", "RJ"): (" Macaé", "RJ", 0, 1), ("Búzios", "rj"): ("Búzios", "RJ", 1, 0)}
    new = Sources(spark, scratch)
    assert (new.address.count(), new.tourism_event.count()) == (4, 4)
    assert EV.event_place_mismatches(new.tourism_event, new.address).count() == 0
    assert EV.standardize_places(new.tourism_event, new.address, f"{scratch}/again").count() == 0


def test_pages_are_read_one_at_a_time():
    import pyarrow as pa

    card = f'<div class="{CARD_CLASS}"><span class="final">1 de maio</span></div>'
    pages = pa.RecordBatch.from_pydict({"page_id": [1, 2, 3], "html": [card * 2, None, card]})
    found = [batch.to_pylist() for batch in html_cards.cards_of_pages(iter([pages]), CARD_CLASS)]
    assert [[(c["page_id"], c["card_no"], c["date_text"], c["name"]) for c in page] for page in found] == [
        [(1, 1, "1 de maio", None), (1, 2, "1 de maio", None)], [(3, 1, "1 de maio", None)]]
