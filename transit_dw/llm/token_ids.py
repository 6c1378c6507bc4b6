"""Token ids of whole texts, with each distinct word encoded once per worker.

Sub-word tokenizers first cut a text into words and encode each word alone. Cutting the text at
places where that first step always cuts gives the same ids, and most words recur, so a worker
keeps the ids of the words it has met and hands only new ones to the tokenizer.
"""

from __future__ import annotations

import os
import re

import numpy as np

from transit_dw.llm.text_arrays import HashIndex, kept_for_stage, lower_ascii, span_hashes

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[33:127] = True
#: Bytes that follow white space and surely start a character other than white space.
_NEXT = _MARK.copy()
_NEXT[0xC3:0xE0] = _NEXT[0xE4:0xF5] = True
#: ASCII punctuation but the apostrophe, which opens English contractions.
_POINT = _MARK & ~_LETTER
_POINT[48:58] = _POINT[39] = False
_TWO_BYTES = np.zeros(256, bool)
_TWO_BYTES[0xC3:0xE0] = True
_BREAK = np.zeros(256, bool)
_BREAK[[32, 10]] = True


def word_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Offsets at which a text can be cut without changing its token ids.

    These are the starts of texts, a space or line feed beside a character that is surely no white
    space, and ASCII punctuation after a letter.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data):
        wide = np.zeros(len(data), bool)  # last byte of a two-byte character that is no white space
        wide[1:] = _TWO_BYTES[data[:-1]]
        before = _MARK[data] | wide
        after = _NEXT[data]
        letter = _LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        gap, point = _BREAK[data], _POINT[data]
        cut[1:-1] = gap[1:] & before[:-1] | point[1:] & letter[:-1]
        cut[:-2] |= gap[:-1] & after[1:]
    cut[ends] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class WordCache:
    """Encodes texts with a ``tokenizers`` file, remembering up to ``most_words`` words.

    A special token written out in a text becomes its one id, as the tokenizer does it.
    """

    def __init__(self, path: str, most_words: int = 3_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Of tokens that begin alike the longest wins.
        special = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, special))) if special else None
        self.folds_case = self._encode(["A"])[0] == self._encode(["a"])[0]
        self.most_words = most_words
        self._forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.index = HashIndex()
        self.first, self.length = np.zeros(1 << 12, np.int64), np.zeros(1 << 12, np.int32)
        self.ids, self.used = np.zeros(1 << 14, np.uint32), 0

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        at = self.index.count
        self.index.add(keys)
        while self.index.count > len(self.first):
            self.first, self.length = (np.concatenate([x, np.zeros_like(x)]) for x in (self.first, self.length))
        for i in range(0, len(words), 20_000):
            found = self._encode(words[i : i + 20_000])
            lengths = np.fromiter(map(len, found), np.int32, len(found))
            flat = np.fromiter((x for ids in found for x in ids), np.uint32, int(lengths.sum()))
            while self.used + len(flat) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.used : self.used + len(flat)] = flat
            self.length[at : at + len(found)] = lengths
            self.first[at : at + len(found)] = self.used + np.cumsum(lengths) - lengths
            at, self.used = at + len(found), self.used + len(flat)

    def _special_places(self, data: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
        """Start and end of each special token written out in the texts."""
        buffer = data.tobytes()
        if self.special is None or not self.special.search(buffer):
            return []
        return [m.span() for a, b in zip(ends.tolist(), ends[1:].tolist()) for m in self.special.finditer(buffer, a, b)]

    def encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the offset of each text's first id."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
        if self.index.count > self.most_words:
            self._forget()
        starts, special = word_starts(data, ends), self._special_places(data, ends)
        if self.folds_case:
            data, given = lower_ascii(data), data
            for a, b in special:
                data[a:b] = given[a:b]
        if special:
            at = np.array(special)
            inside = np.searchsorted(at[:, 0], starts, "left") > np.searchsorted(at[:, 1], starts, "right")
            starts = np.union1d(starts[~inside], at[at < len(data)])
        stops = np.append(starts[1:], len(data))
        keys = span_hashes(data, starts, stops) | np.uint64(1)
        number = self.index.find(keys)
        if (new := np.flatnonzero(number < 0)).size:
            fresh, where = np.unique(keys[new], return_index=True)
            buffer, where = data.tobytes(), new[where]
            self._learn(fresh, [buffer[a:b].decode() for a, b in zip(starts[where].tolist(), stops[where].tolist())])
            number[new] = self.index.find(keys[new])
        lengths = self.length[number].astype(np.int64)
        after = np.cumsum(lengths)
        ids = self.ids[np.arange(after[-1]) + np.repeat(self.first[number] - (after - lengths), lengths)]
        return ids, np.concatenate([[0], after])[np.searchsorted(starts, ends)]


def word_cache(path: str) -> WordCache:
    """This worker's cache for one tokenizer file, used again by the tasks of a stage."""
    return kept_for_stage(path, lambda: WordCache(path))


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text."""
    return np.insert(ids, offsets[1:], np.uint32(end_id)), offsets + np.arange(len(offsets))
