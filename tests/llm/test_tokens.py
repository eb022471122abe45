import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from zoneflow.llm.tokens import TextEncoder

#: Made up for the tests: texts with the strings of added tokens, whole, in capitals and cut short.
TEXTS = ["one <|endoftext|> two", "<|startoftext|>One<|endoftext|>", "a<|ENDOFTEXT|>b <|endoftext", None, "plain words <| only |>", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_added_tokens_inside_texts_equal_the_library(tokenizers_dir, name):
    path = f"{tokenizers_dir}/{name}"
    found = [ids[first[i] : first[i + 1]].tolist() for a, b, ids, first in TextEncoder(path).encode(pa.array(TEXTS)) for i in range(b - a)]
    library = Tokenizer.from_file(path)
    assert found == [library.encode(text or "", add_special_tokens=False).ids for text in TEXTS]
