"""Token counts, ids and decoded texts equal those of the tokenizer libraries."""

import os

import numpy as np
import pytest

from tests.llm.data import ODD_TEXTS, documents, sentences
from tripflow.llm.token_counts import PieceCounter, count_tokens
from tripflow.llm.word_bpe import decode_ids, encode_texts

TEXTS = ODD_TEXTS + sentences(300, 1) + ["aaaaaaaa aaaa " * 5, "ab" * 999]


def test_counts_equal_sentencepiece(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    got = {row.doc_id: (row.n_bytes, row.n_tokens) for row in count_tokens(documents(spark, TEXTS)).collect()}
    assert got == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(TEXTS)}


def test_a_step_may_not_merge_past_a_better_pair():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    words = sentences(200, 2)
    alone, together = PieceCounter(file), PieceCounter(file)
    assert [alone.count([w])[0] for w in words] == together.count(words)


def test_ids_and_decoded_texts_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    model = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in decode_ids(encode_texts(documents(spark, TEXTS))).collect():
        ids = model.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == model.decode(ids, skip_special_tokens=False)


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).where("doc_id < 0")
    assert count_tokens(docs).count() == 0 and decode_ids(encode_texts(docs)).count() == 0
