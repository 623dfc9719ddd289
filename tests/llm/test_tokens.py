import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.llm import tokens


@pytest.fixture(scope="module")
def tokenizer_json():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=40))
def test_packed_values_come_back(values):
    values = np.array(values, dtype=np.uint32)
    control, data = tokens.pack(values)
    assert len(control) == -(-len(values) // 4)
    assert (tokens.unpack(control, data, len(values)) == values).all()


def test_word_by_word_ids_equal_those_of_whole_texts(tokenizer_json, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "MEMORY_WORDS", 12)
    whole, words = Tokenizer.from_str(tokenizer_json), tokens.WordEncoder(tokenizer_json, 1)
    texts = ["It's I'LL don't 'tis", "a<|endoftext|>b", "ΣΑΣ Σας İstanbul", "étude É", "½ x²y 12ab34 a_b", "a\x1cb \x85x\xa0y",
             "中文字 한국어 ̀abc", "😀👍🏽", "ABC...def!!123", "", " \n ", "the cat sat on the mat and saw seven other words here again"] * 2
    for text in texts:
        ids, counts = words.encode([text.encode(), None])
        expected = whole.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == [*expected, 1, 1] and counts.tolist() == [len(expected) + 1, 1]


def test_files_hold_all_documents_in_order(spark, documents, no_documents, tokenizer_json, tmp_path):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer_json)
    tokens.write_tokens(documents, "doc_id", "text", tokenizer_json, 1, str(tmp_path / "t"))
    out = sorted(tokens.with_starts(tokens.read_tokens(spark, str(tmp_path / "t"))).collect(), key=lambda r: r["key"])
    start = 0
    for row, doc in zip(out, sorted(documents.collect(), key=lambda r: r["doc_id"]), strict=True):
        ids = [*whole.encode(doc["text"] or "", add_special_tokens=False).ids, 1]
        assert (row["key"], row["start"], row["n_tokens"], row["ids"]) == (doc["doc_id"], start, len(ids), ids)
        start += len(ids)
    tokens.write_tokens(no_documents, "doc_id", "text", tokenizer_json, 1, str(tmp_path / "none"))
    assert tokens.with_starts(tokens.read_tokens(spark, str(tmp_path / "none"), digest=True)).count() == 0
