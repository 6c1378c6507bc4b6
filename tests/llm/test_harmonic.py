"""Harmonic packing against whole texts encoded at once. All texts are made up for the tests."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from transit_dw.llm.harmonic import cut_to_classes, pack_harmonic

SCHEMA = "doc_id long, text string, start string, length string"


def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_documents_are_cut_into_whole_sequences_and_powers_of_two():
    document, start, length = cut_to_classes(np.array([1, 64, 150, 16]), 64)
    assert list(zip(document.tolist(), start.tolist(), length.tolist())) == [
        (0, 0, 1), (1, 0, 64), (2, 0, 64), (2, 64, 64), (2, 128, 16), (2, 144, 4), (2, 148, 2), (3, 0, 16)]


@pytest.mark.parametrize("capacity", [8, 64, 1024])
def test_every_token_has_one_place_and_nothing_is_padded(spark, capacity):
    texts = [(i, f"made up text number {i} " * (i % 37)) for i in range(120)]
    rows = [*texts, (200, None), (201, ""), (202, "again and again"), (202, "again and again"), (None, "no id"), (203, "long text " * 60_000)]
    docs = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA).repartition(3)
    pieces = pack_harmonic(docs, path(), 0, capacity).collect()
    encode = Tokenizer.from_file(path()).encode
    ids = {doc: np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4") for doc, text in rows}
    copies = {doc: sum(r[0] == doc for r in rows) for doc in ids}
    places = {}
    for p in pieces:
        part = ids[p.doc_id][p.start : p.start + p.length]
        assert len(part) == p.length and p.doc_tokens == len(ids[p.doc_id]) and p.ids_crc32 == zlib.crc32(part)
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc, tokens in ids.items():
        spans = sorted((p.start, p.length) for p in pieces if p.doc_id == doc)
        assert spans[0][0] == 0 and sum(n for _, n in spans) == copies[doc] * len(tokens)
    for spans in places.values():
        spans.sort()
        total = sum(n for _, n in spans)
        assert [s for s, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert total <= capacity and total & (total - 1) == 0 and len({n for _, n in spans}) == 1


def test_empty_tables_and_other_capacities(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert pack_harmonic(docs, path(), 0).collect() == []
    with pytest.raises(ValueError):
        pack_harmonic(docs, path(), 0, 1000)
