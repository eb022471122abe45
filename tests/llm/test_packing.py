import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_ROWS
from zoneflow.llm.packing import pack_documents, packed_sequences, plan_packing


def fewest(lengths, capacity):
    """The fewest sequences, by trying every way to fill them."""

    @lru_cache(None)
    def search(left):
        if not left:
            return 0
        first, rest = left[0], left[1:]
        best = 1 + search(rest)

        def fill(room, at, others):
            nonlocal best
            best = min(best, 1 + search(others))
            for i in range(at, len(others)):
                if others[i] <= room:
                    fill(room - others[i], i, others[:i] + others[i + 1 :])

        fill(capacity - first, 0, rest)
        return best

    return search(tuple(sorted(lengths, reverse=True)))


def places(lengths, capacity):
    """(sequence, offset, length) of every piece of a plan."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    table, number = plan_packing(counts, capacity)
    out = []
    for length in np.flatnonzero(counts):
        own = table[table[:, 0] == length]
        for rank in range(counts[length]):
            _, first_rank, sequence, each, offset = own[np.searchsorted(own[:, 1], rank, "right") - 1]
            out.append((sequence + (rank - first_rank) // each, offset + (rank - first_rank) % each * length, length))
    return out, number


def check_gapless(placed, capacity):
    rows = defaultdict(list)
    for sequence, offset, length in placed:
        rows[int(sequence)].append((int(offset), int(length)))
    for parts in rows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(rows)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
def test_plans_are_gapless_and_near_the_fewest(lengths):
    placed, number = places(lengths, 20)
    assert check_gapless(placed, 20) == number
    assert number <= fewest(lengths, 20) + 1


def test_dominance_beats_plain_best_fit():
    """Large pieces that can share with one other only are paired exactly."""
    lengths = [14, 6, 13, 7, 12, 8, 11, 9] * 25
    _, number = places(lengths, 20)
    assert number == 100


def test_pieces_hold_the_whole_texts(odd_docs, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    placed = pack_documents(odd_docs, path, keep_ids=True).cache()
    rows = placed.collect()
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for own, text in ODD_ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        cut = len(ids) % 2048 or 2048
        bounds = [0, *range(cut, len(ids) + 1, 2048)]
        for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
            expected.append((str(own), piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    assert sorted((str(r["doc_id"]), r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == sorted(expected)
    check_gapless([(r["sequence_id"], r["offset"], r["length"]) for r in rows], 2048)
    sequences = {r["sequence_id"]: r["ids"] for r in packed_sequences(placed).collect()}
    assert all(sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == r["ids"] for r in rows)


def test_no_rows(odd_docs, tokenizers_dir):
    assert pack_documents(odd_docs.limit(0), f"{tokenizers_dir}/byte_bpe_50k.json").collect() == []
