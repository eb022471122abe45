import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_ROWS
from zoneflow.llm import token_files as tf


@pytest.mark.parametrize("largest", [200, 256, 70_000, 2**32 - 1])
def test_every_token_is_read_alone(largest):
    ids = np.random.default_rng(4).integers(0, largest, 3000, dtype=np.uint32)
    ids[:3] = 0, largest, 255
    file = tf.TokenFile(tf.pack_file(ids, np.array([0, 1200, 3000]), pa.array(["b", None])))
    assert file.docs().to_pylist() == ["b", None]
    assert (file.ids() == ids).all()
    assert [file[i] for i in range(len(ids))] == ids.tolist()
    assert file.first.tolist() == [0, 1200, 3000]
    with pytest.raises(IndexError):
        file[3000]


def test_files_hold_the_whole_texts_in_order(odd_docs, tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    files = tf.write_token_files(odd_docs, tf.token_folder(odd_docs), path, file_tokens=2000)
    rows = tf.read_token_files(files).orderBy("start").collect()
    assert files.columns == ["path"] and files.count() > 1
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in rows]
    assert ids == sorted(ids)
    assert [r["start"] for r in rows] == np.cumsum([0] + [r["n_tokens"] for r in rows])[:-1].tolist()
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for own, text in ODD_ROWS:
        tokens = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((str(own), len(tokens), zlib.crc32(np.array(tokens, "<u4").tobytes())))
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["ids_crc32"]) for r in rows) == sorted(expected)


def test_no_rows(odd_docs, tokenizers_dir):
    none = odd_docs.limit(0)
    files = tf.write_token_files(none, tf.token_folder(none), f"{tokenizers_dir}/word_bpe_49k.json")
    assert tf.read_token_files(files).collect() == []
