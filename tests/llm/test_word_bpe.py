"""Word BPE against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from meterflow.llm.word_bpe import TOKENIZER_FILE, WordCodec, encode_documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def odd_texts() -> list[str]:
    r = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyzéßñ'0!#-ABCΣ  \n\x1c\x85 "
    texts = ["".join(r.choice(letters) for _ in range(r.randint(0, 80))) for _ in range(4000)]
    texts += ["ab" * n for n in range(0, 200, 7)] + ["x" * 5000, "the" * 3000]
    texts += ["a<|endoftext|>B <|startoftext|>", "<|ENDOFTEXT|>", "I'LL we've", "é İ ŒUVRE", " \x00​"]
    return texts


def test_ids_equal_the_library(library):
    with open(PATH, encoding="utf-8") as f:
        codec = WordCodec(f.read())
    texts = odd_texts()
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert codec.encode(texts) == expected
    assert codec.encode(texts[::-1]) == expected[::-1]


def test_documents_round_trip(spark, library):
    texts = [None, *odd_texts()[:50], *odd_texts()[-6:]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = {r.doc.doc_id: r for r in encode_documents(docs, PATH).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_documents(docs.limit(0), PATH).collect() == []
