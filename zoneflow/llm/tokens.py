"""Token ids of whole texts, with each distinct chunk of text tokenized once.

Natural text repeats its words, and byte-level tokenizers never merge across some
borders: before the white space in front of a word, and between an ASCII letter and
ASCII punctuation other than an apostrophe.  A text is cut there, chunks not seen
lately go through the tokenizer, and numpy lays the ids out again.  The result equals
encoding the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zoneflow.llm.words import BLOCK_BYTES, blocks, hash_ranges, string_buffers

#: White space outside ASCII, and four control characters that some splitters treat as such.
OTHER_SPACE = "[\x1c-\x1f\x85\xa0  -     　]"
TABLE_SLOTS = 1 << 21
KNOWN_CHUNKS = 1 << 20

_SPACE, _LETTER, _PUNCTUATION = 4, 1, 2
_KIND = np.zeros(256, np.uint8)
for _byte in range(33, 127):
    _KIND[_byte] = _LETTER if chr(_byte).isalpha() else 0 if chr(_byte).isdigit() or chr(_byte) == "'" else _PUNCTUATION
_KIND[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = _SPACE


def _chunk_starts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Where chunks begin; each ends where the next begins."""
    n = len(data)
    kind = _KIND[data]
    space = kind == _SPACE
    begins_text = np.zeros(n + 1, bool)
    begins_text[offsets] = True
    begin = begins_text[:n].copy()
    begin[1:] |= space[1:] & ~space[:-1]
    begin[:-1] |= space[:-1] & ~(space[1:] | begins_text[1:n])
    begin[1:] |= kind[1:] * kind[:-1] == _LETTER * _PUNCTUATION
    return np.flatnonzero(begin)


class _ByteLetters(dict):
    """A character's letters in byte-level vocabularies, asked of the library once."""

    def __init__(self):
        from tokenizers.pre_tokenizers import ByteLevel

        self.level = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self.level.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class TextEncoder:
    """Encodes Arrow string arrays with one tokenizer file.

    Strings of added tokens inside a text, such as <|endoftext|>, become those tokens, as
    the tokenizers library does by default.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Texts that are encoded whole. Added tokens may be looked for after lower-casing, so case does not count.
        self.whole = "|".join([OTHER_SPACE, *(f"(?i:{t})" for t in added)])
        self.model = self.tokenizer.model
        self.letters = _ByteLetters()
        self.lower = self._ids(["Word"]) == self._ids(["word"]) and self._ids([" word"]) == self._ids(["word"])
        probes = ["word", " word", "Word", " Stra\xdfe", "\xc9t\xe9", " a"]
        self.direct = [self._word_ids(p) for p in probes] == self._ids(probes)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(TABLE_SLOTS, np.uint64)
        self.slots = np.zeros(TABLE_SLOTS, np.int32)
        self.flat = np.zeros(1 << 20, np.uint32)
        self.begins = np.zeros(KNOWN_CHUNKS, np.int64)
        self.known = 0

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _word_ids(self, chunk: str) -> list[int]:
        """Ids of one word of Latin letters, which normalizing and splitting leave whole."""
        chunk = chunk.lstrip(" ").lower() if self.lower else chunk
        return [t.id for t in self.model.tokenize(chunk.translate(self.letters))]

    def _encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        if not self.direct:
            return self._ids(chunks)
        out: list = [None] * len(chunks)
        rest = []
        for i, chunk in enumerate(chunks):
            word = chunk[1:] if chunk[0] == " " else chunk
            if word.isalpha() and (word.isascii() or max(word) < "Ā"):
                out[i] = self._word_ids(chunk)
            else:
                rest.append(i)
        for i, ids in zip(rest, self._ids([chunks[i] for i in rest])):
            out[i] = ids
        return out

    def _learn(self, chunks: list[str]) -> int:
        """Appends the chunks' ids to the store; returns the first one's slot."""
        ids = self._encode_chunks(chunks)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        at, used, n = self.known, int(self.begins[self.known]), int(lengths.sum())
        while used + n > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        while at + len(ids) + 1 > len(self.begins):
            self.begins = np.concatenate([self.begins, np.zeros_like(self.begins)])
        self.flat[used : used + n] = np.fromiter(chain.from_iterable(ids), np.uint32, n)
        self.begins[at + 1 : at + 1 + len(ids)] = used + np.cumsum(lengths)
        self.known += len(ids)
        return at

    def encode(self, texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(from, to, ids, first): ids of texts from..to, text i at ids[first[i]:first[i + 1]].

        Texts come in blocks of about ``limit`` bytes, one whole text at least.
        """
        odd = pc.fill_null(pc.match_substring_regex(texts, self.whole), False).to_numpy(zero_copy_only=False)
        offsets, data = string_buffers(texts)
        for a, b in blocks(offsets, limit):
            part = odd[a:b]
            ids, first = self._block(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]])
            if part.any():
                pieces = [ids[first[i] : first[i + 1]] for i in range(b - a)]
                for i in np.flatnonzero(part):
                    pieces[i] = np.array(self._ids([texts[a + int(i)].as_py()])[0], np.uint32)
                ids = np.concatenate(pieces)
                first = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
            yield a, b, ids, first

    def _block(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = _chunk_starts(offsets, data)
        ends = np.append(starts[1:], len(data))
        hashes = hash_ranges(data, starts, ends, self.lower)
        if self.known > KNOWN_CHUNKS:
            self._forget()
        place = (hashes & np.uint64(TABLE_SLOTS - 1)).astype(np.int64)
        slot = self.slots[place]
        missing = np.flatnonzero(self.keys[place] != hashes)
        if len(missing):
            new, example, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            example = missing[example]
            raw = data.tobytes()
            chunks = [raw[s:e].decode() for s, e in zip(starts[example].tolist(), ends[example].tolist())]
            at = self._learn(chunks)
            slot[missing] = at + which
            place = (new & np.uint64(TABLE_SLOTS - 1)).astype(np.int64)
            self.slots[place] = at + np.arange(len(new))
            self.keys[place] = new
        begin = self.begins[slot]
        length = self.begins[slot + 1] - begin
        at = np.zeros(len(slot) + 1, np.int64)
        np.cumsum(length, out=at[1:])
        ids = self.flat[np.arange(at[-1]) + np.repeat(begin - at[:-1], length)]
        return ids, at[np.searchsorted(starts, offsets)]


_encoders: dict[str, TextEncoder] = {}


def text_encoder(path: str) -> TextEncoder:
    """The encoder of this worker process for a tokenizer file; what it has learnt is kept between tasks."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
