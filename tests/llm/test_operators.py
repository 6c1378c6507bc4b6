"""The text operators on small invented tables, against plain versions, round trips and held-out texts."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transit_dw.llm import (contamination, fingerprints, language_model, main_text, packing,
                            piece_counts, quality, repeats, text_arrays, token_files, token_ids)
from transit_dw.llm.tables import shared_folder

WORDS = "the of and river stone märchen élan house under seven lamp road winter over glass field quiet paper north wind".split()
SCHEMA = "doc_id long, text string, part string, data string"


def prose(seed: int, words: int) -> str:
    pick = np.random.Generator(np.random.PCG64(seed))
    return " ".join(WORDS[i] + ("x", "y", "z", *6 * [""])[j] for i, j in zip(pick.integers(0, len(WORDS), words), pick.integers(0, 9, words)))


@pytest.fixture(scope="module")
def rows():
    """Copies, an edited copy, shared passages, nulls, a repeated row, a repeated id and odd white space."""
    base, shared = prose(1, 200), prose(2, 40)
    edited = base.replace(base.split()[50], "changed", 1)
    return [(1, base), (2, base.upper()), (3, edited), (4, prose(3, 90) + shared), (5, shared + prose(4, 90)), (6, None), (7, ""),
            (8, "ab " * 300), (9, "  it's a\n\n\ttest, é!! 1,2  \n"), (9, "  it's a\n\n\ttest, é!! 1,2  \n"), (10, base), (10, prose(5, 60)), (None, base)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "own", "own") for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_ids_of_whole_texts(rows, name):
    texts = [t or "" for _, t in rows] + ["don't,can't!'s 'tis  　x    y€, ×! <|endoftext|>", "A" * 70_000,
                                           "a b <|endoftext|>c<|endoftext|><|endoftext|> d\n", "<|ENDOFTEXT|> <|startoftext|>'s", "cut <|endof", "text|> here"]
    cache, plain = token_ids.WordCache(tokenizer(name)), Tokenizer.from_file(tokenizer(name))
    ids, offsets = cache.encode(*text_arrays.text_bytes(pa.array(texts)))
    want = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.Generator(np.random.PCG64(bits)).integers(0, 1 << bits, 1001, dtype=np.uint32)
    assert (token_files.unpack(token_files.pack(ids, bits), bits, len(ids)) == ids).all()


def test_token_files_hold_every_document_in_order(spark, docs, rows, empty):
    def read(table):
        folder = shared_folder(spark, "test-tokens")
        return token_files.read_token_files(token_files.write_token_files(table, tokenizer("word_bpe_49k.json"), 2, folder), folder).collect()

    plain, start = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), 0
    want = []
    for doc, text in sorted(((-1 if i is None else i, t or "") for i, t in rows)):
        ids = plain.encode(text, add_special_tokens=False).ids + [2]
        want.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(map(tuple, read(docs)), key=lambda r: r[1]) == want
    assert read(empty) == []


def test_the_plan_equals_best_fit_decreasing_one_by_one():
    sizes = np.random.Generator(np.random.PCG64(3)).integers(1, 101, 700).tolist()
    free: list[int] = []
    for size in sorted(sizes, reverse=True):
        fits = [k for k, f in enumerate(free) if f >= size]
        if fits:
            free[min(fits, key=lambda k: free[k])] -= size
        else:
            free.append(100 - size)
    plan = packing.packing_plan(Counter(sizes), 100)
    assert (plan[:, 2]).max() + 1 <= len(free) and len(free) == 1 + max(int(s + (n - 1) // e) for s, e, n in _runs(plan, Counter(sizes)))


def _runs(plan, counts):
    """First sequence, pieces in each, and number of pieces of each row of a plan."""
    for length in counts:
        own = plan[plan[:, 0] == length]
        for row, stop in zip(own, [*own[1:, 1], counts[length]]):
            yield int(row[2]), int(row[3]), int(stop - row[1])


def test_packed_sequences_have_no_gap(docs, empty):
    found = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), 0, 64).collect()
    ends: dict[int, int] = {}
    for row in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64
    assert packing.pack_documents(empty, tokenizer("byte_bpe_50k.json"), 0).collect() == []


def test_repeats_are_removed_as_by_hand(docs, rows, empty):
    def plain(texts, length=100):
        seen, out = set(), {}
        for doc, text in texts:
            covered = bytearray(len(text))
            for at in range(len(text) - length + 1):
                if (part := text[at : at + length]) in seen:
                    covered[at : at + length] = b"\1" * length
                seen.add(part)
            out[doc] = bytes(c for c, gone in zip(text, covered) if not gone)
        return out

    single = [(i, (t or "").encode()) for i, t in rows if i is not None and i < 9]
    got = {r.doc_id: bytes(r.text) for r in repeats.remove_repeats(docs.where("doc_id < 9"), as_text=False).collect()}
    assert got == plain(single)
    whole = repeats.remove_repeats(docs)
    assert whole.count() == len(rows) and set(docs.columns) <= set(whole.columns)
    assert {r.part for r in whole.select("part").collect()} == {"own"}
    assert repeats.remove_repeats(empty).count() == 0


def test_edited_test_items_are_found(spark, docs, empty):
    item = prose(3, 90)[:200]
    broken = item.replace("o", "u", 3).replace(" ", ", ", 4)
    items = spark.createDataFrame([(1, broken), (2, prose(99, 40)), (3, None), (4, ""), (5, "..")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contamination.find_passages(docs, items).collect()] == [(4, 1)]
    assert contamination.find_passages(empty, items).count() == 0
    assert contamination.find_passages(docs, items.where("item_id > 2")).count() == 0
    short = items.union(spark.createDataFrame([(6, "a's: TEST")], items.schema)).union(spark.createDataFrame([(7, "it's a test")], items.schema))
    assert {(r.doc_id, r.item_id) for r in contamination.find_passages(docs, short).collect()} == {(4, 1), (9, 7)}


def test_short_items_do_not_shorten_the_pieces_of_others():
    long = [(i, prose(i, 40).encode()[:180]) for i in range(5)]
    alone, = contamination.by_piece_length(long, 0.08)
    both = contamination.by_piece_length([*long, (9, b"glass"), (10, b"a")], 0.08)
    assert [index.ids for index in both] == [[10], [9], [0, 1, 2, 3, 4]] and both[-1].size == alone.size


def test_edit_distance_is_exact():
    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            last, row = row, [i]
            for j, b in enumerate(text):
                row.append(min(last[j] + (a != b), last[j + 1] + 1, row[j] + 1))
        return min(row)

    pick = np.random.Generator(np.random.PCG64(1))
    for _ in range(40):
        item, text = (bytes(pick.integers(97, 100, n).tolist()) for n in (9, 20))
        assert contamination.edit_distance(item, text, 9)[0] == plain(item, text)


def test_piece_counts_are_greedy(docs, rows):
    vocabulary = [b" ri", b" river", b"ver", b"vers", b"er", b" the", b"st", b"sto", b"one", b"ne", b" h", b"hou", b"ous"]
    known = {*vocabulary, *(bytes([b]) for b in range(256))}

    def plain(word):
        count = at = 0
        while at < len(word):
            at = max(end for end in range(at + 1, len(word) + 1) if word[at:end] in known)
            count += 1
        return count

    want = sorted(sum(plain(b" " + w) for w in re.findall(rb"[^ \t\n\v\f\r]+", (t or "").encode())) for _, t in rows)
    assert sorted(r.n_tokens for r in piece_counts.count_tokens(docs, vocabulary).collect()) == want


def test_grades_hold_on_texts_not_seen(spark):
    # Invented ratings: texts with marks after each word are junk, those with an invented insult are toxic.
    def text(i):
        return (prose(i, 60), prose(i, 60).replace(" ", "### "), prose(i, 60) + " zounderhead")[i % 3]

    docs = spark.createDataFrame([(i, text(i)) for i in range(360)] + [(400, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 1), int(i % 3 == 2)) for i in range(300)] + [(1, None, 0)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.accepted for r in quality.grade_texts(docs, quality.train(docs, labels)).where("doc_id >= 300 and doc_id < 400").collect()}
    assert np.mean([accepted == (i % 3 == 0) for i, accepted in found.items()]) > 0.95
    assert quality.grade_texts(docs, quality.train(docs, labels.limit(0))).where("not accepted").count() == 0


def test_language_model_probabilities_sum_to_one(spark, docs, empty):
    model = language_model.train(docs, shared_folder(spark, "test-model"))
    words = np.unique(np.concatenate([language_model.text_words(pa.array([r.text]))[0] for r in docs.collect()]))
    for text in ("river", "river stone", "the nowhere"):
        before = language_model.text_words(pa.array([text]))[0][:-1]
        texts = np.column_stack([np.tile(before, (len(words) + 1, 1)), np.append(words, np.uint64(12345 << 32))])
        _, _, score = model.score(texts.ravel(), np.arange(len(texts) + 1) * texts.shape[1])
        assert abs((10 ** score.reshape(texts.shape)[:, -1]).sum() - 1) < 1e-6
    scored = language_model.score_texts(docs, model)
    again = language_model.score_texts(docs.withColumn("n_tokens", F.lit("own")).withColumn("score", F.lit(1)), model)
    assert again.columns == scored.columns and again.count() == docs.count()
    assert scored.count() == docs.count() and scored.where("score >= 0 or isnan(score)").count() == 0
    assert language_model.score_texts(empty, language_model.train(empty, shared_folder(spark, "test-model"))).count() == 0


def test_language_model_sees_two_words_before(spark):
    texts = ["old river bend", "new river mouth"] * 20 + [prose(i, 30) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.train(docs, shared_folder(spark, "test-model"))
    seen, other = (model.score(*language_model.text_words(pa.array([t])))[2][2] for t in ("old river bend", "new river bend"))
    assert seen > other + 0.5


def test_main_text_of_a_page(spark):
    page = ("<nav><a>Home</a></nav><article><h1>Fog &amp; ice</h1><p>A  short<br>note<p>More.</article><div class='comments'><p>I liked this note very much.</p></div>"
            "<script>var a = '<p>no</p>';</script><footer>The Fog Post, printed each day in our own house</footer>")
    pages = spark.createDataFrame([(1, "a", page), (2, "b", None), (3, "c", "<nav>x"), (4, None, "")], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()}
    assert found == {1: ("Fog & ice\n\nA short note\n\nMore.", 30), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


def test_the_page_tree_asks_about_links_and_neighbours():
    def asked(tree):
        return set() if isinstance(tree, bool) else {main_text.FEATURES[tree[0]]} | asked(tree[2]) | asked(tree[3])

    questions = asked(main_text.train_tree(main_text.EXAMPLES))
    assert "link density" in questions and any("before" in q or "after" in q for q in questions)


# Invented pages whose class names mislead or are missing; main text is marked by a leading "+".
@pytest.mark.parametrize("page", [
    "<article><h1>+Ferry</h1><div class='form-group'><p>+{long}</p></div><p>+{other}</p></article>",
    "<article><h1>+Ferry</h1><p>+{long}</p><section id='related-work'><p>+{other}</p></section></article>",
    "<body><div><h1>+Ferry news</h1><p>+{long}</p><p>+Nobody minded.</p><p>+{other}</p></div></body>",
    "<div><a>Home</a> <a>News</a> <a>Sport</a></div><div><p>+{long}</p><p>+{other}</p></div><div><a>Terms</a> <a>Privacy</a> <a>Jobs</a></div>",
    "<div><p>+{long}</p><p>+{other}</p></div><div>Copyright 2024 Ferry News Ltd</div>",
    "<article><p>+{long}</p><ul><li>+One</li><li>+Two</li><li>+Three</li><li>+Four</li><li>+Five</li></ul><p>+{other}</p></article><div>&copy; 2024 Ferry News</div>",
    "<div class='post-header'><h1>+Ferry</h1></div><div class='post'><p>+{long}</p></div><div class='comment-list'><p>{other}</p></div>",
    "<article><p>+{long}</p><p>+He smiled.</p></article><footer>Ferry News</footer>", "<article><p>+{long}</p><p>+That was all he said.</p></article>",
    "<article><p>+{long}</p><p>+{other}</p><p>+Not so.</p><p>+It was me.</p></article><aside>{long} {other}</aside><div id='comments'>{other}</div>",
    "<p>+Hello.</p>"])
def test_main_text_where_names_mislead(spark, page):
    page = page.format(long="The ferry was late again on Tuesday because the captain had lost his keys in the harbour.",
                       other="He found them in the evening, and the last boat left at nine with only four people on it.")
    want = [b[0][1:] for b in main_text.text_blocks(page) if b[0][0] == "+"]
    pages = spark.createDataFrame([(1, "a", page.replace("+", ""))], "page_id long, url string, html string")
    assert main_text.extract_main_text(pages).first().text.split("\n\n") == want
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    "<html><head><meta charset=utf-8><title>No</title><script>if (a<b) '<p>no</p>'</script><body><p>Fog.</p><p>Ice.</p>",
    "<head><title>No</title><link href=a><p>Fog.<p>Ice.",
    "<head><title>No</title></head><p>Fog.</p><svg width='1'/><p>Ice.</p><svg><text>no</text></svg>",
    "<p>Fog.</p><iframe src='a' /><p>Ice.</p>",
    "<header><p>Fog.</p></header><svg><path d='a'/><text>no</text></svg><p>Ice.</p>"])
def test_elements_without_an_end_tag_leave_the_text_after_them(page):
    assert [b[0] for b in main_text.text_blocks(page)] == ["Fog.", "Ice."]


def test_fingerprints_tell_edited_from_other_texts(spark, docs, rows, empty):
    found = fingerprints.compare_with_edited(docs).collect()
    assert len(found) == len(rows) and all(0 <= v <= 1 for r in found for v in (r.near_edited, r.near_next))
    by_text = {}
    for r in found:
        by_text.setdefault((r.doc_id, r.n_chars), set()).add(r.fingerprint)
    assert all(len(v) == 1 for v in by_text.values())
    assert fingerprints.compare_with_edited(empty).count() == 0


def test_the_gram_test_never_rules_out_a_place_within_the_edit_budget():
    rng = np.random.default_rng(5)
    for size in (1, 3, 12, 80, 200):
        item = rng.integers(97, 105, size, dtype=np.uint8)
        index = contamination.ItemIndex([1], [item.tobytes()], 0.08)
        for _ in range(30):
            text = item.copy()
            text[rng.integers(0, size, index.budgets[0])] = 122
            around = np.concatenate([rng.integers(97, 105, 9, dtype=np.uint8), text])
            assert contamination.edit_distance(item.tobytes(), around.tobytes(), index.budgets[0])[0] <= index.budgets[0]
            assert index.may_hold(0, contamination.four_gram_codes(around))
