"""Cleaning a corpus whose ids are repeated or null; all texts, addresses and insults are made up for the tests."""

import random

import corpus_pipeline
from tests.llm.data import sentences


def clean(spark, folder, rows, labels=()):
    """The texts that are left of ``(doc_id, text)`` before packing, each stage written and read again."""
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars long")
    spark.createDataFrame(list(labels), "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    assert docs.where("n_chars != length(text)").count() == 0
    return sorted((row.doc_id is None, row.doc_id, row.text) for row in docs.collect() if row.doc_id is None or row.doc_id >= 1000)


def test_rows_with_repeated_and_null_ids_are_cleaned_each(spark, scratch_dir):
    rnd, texts = random.Random(4), sentences(600, 10, 30)
    known = [(i, f"{t} blockhead {rnd.choice(texts)}" if i % 4 == 0 else t) for i, t in enumerate(texts)]
    passage = " ".join(f"p{i}" for i in range(20))
    words = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcdefgh"]
    rows = [(1000, f"{words[0]} x@mail.example.com"), (1000, f"{words[1]} 192.0.2.1"), (1001, "you blockhead"),
            (1001, words[2]), (1002, f"{words[3]} {passage}"), (1003, f"{words[4]} {passage}"), (1003, f"{words[5]} {passage}"),
            (None, "what a blockhead"), (None, words[6]), (None, words[6]), (None, f"{words[7]} {passage} y@mail.example.com")]
    left = clean(spark, scratch_dir, known + rows, [(i, int(i % 4 == 0)) for i in range(600)])
    assert [(i, text) for _, i, text in left] == [
        (1000, f"{words[0]} [EMAIL]"), (1000, f"{words[1]} [IP]"), (1001, words[2]), (1002, f"{words[3]} {passage}"),
        (1003, words[4]), (1003, words[5]), (None, words[6]), (None, f"{words[7]} [EMAIL]")]


def test_the_whole_pipeline_names_the_text_of_each_piece(spark, scratch_dir):
    passage, words = " ".join(f"p{i}" for i in range(15)), [" ".join(f"{name}{i}" for i in range(30)) for name in "abc"]
    rows = [(7, f"{words[0]}\n  {passage}", "mine"), (7, f"{words[1]}\n\n\t{passage}\n  {words[2]}", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    assert [piece.doc_id for piece in pieces] == [7, 7] and all(piece.n_tokens > 0 for piece in pieces)
    found = {}
    for piece in pieces:
        text = spark.read.parquet(piece.text_file).where(f"{corpus_pipeline.KEY} = {piece[corpus_pipeline.KEY]}").first()
        found[text.row_key] = text.text
    # One of the two loses the shared passage and keeps its line breaks.
    assert found in ({"mine": rows[0][1], None: f"{words[1]}\n\n\t{words[2]}"}, {"mine": words[0], None: rows[1][1]})


def test_an_empty_corpus_stays_empty(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string, n_chars int").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
