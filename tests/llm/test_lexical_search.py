"""Ranked search against a plain version over every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from transit_dw.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_search(docs, items, most):
    bags = [(doc, Counter(terms(text))) for doc, text in docs]
    bags = [(doc, bag, sum(bag.values())) for doc, bag in bags if bag]
    total, holders = sum(n for _, _, n in bags), Counter(t for _, bag, _ in bags for t in bag)
    out = []
    for item, text in items:
        found = []
        for doc, bag, n in bags:
            m = 25 + 75 * n * len(bags) // total
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * holders[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms(text) if bag[t])
            if score > 0 and doc is not None:
                found.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:most], 1)]
    return out


@pytest.mark.parametrize("block", [20_000_000, 60])
def test_search_ranks_as_the_plain_version_does(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARACTERS", block)
    pick = random.Random(4)
    words = ["Stone", "river", "élan", "ÉLAN", "x2", "lamp", "the", "the", "the", "漢字", "o", "road"]
    docs = [(i, pick.choice([" ", "-", "\n"]).join(pick.choices(words, k=pick.randrange(1, 12)))) for i in range(300)]
    copies = [(i, "river river stone") for i in range(400, 460)]
    docs += copies + [(500, None), (501, ""), (502, "!? _"), (None, "river lamp"), (503, "Lamp " * 200_000 + "stone")]
    items = [(1, "River stone, river!"), (2, "the ÉLAN"), (3, "unknown"), (4, None), (5, "漢字 x2 o"), (6, "lamp")]
    table = spark.createDataFrame([(*d, 1, "own") for d in docs], "doc_id long, text string, score long, terms string").repartition(5)
    wanted = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = sorted(map(tuple, lexical_search.search_documents(table, wanted, 10).collect()))
    assert got == sorted(plain_search(docs, items, 10))


def test_empty_tables_give_no_rows(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert lexical_search.search_documents(docs, items).collect() == []
    assert lexical_search.search_documents(docs, some).collect() == []
