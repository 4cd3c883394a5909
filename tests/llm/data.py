"""Rows that the tests of text operators share; all of it is made up."""

import random

ODD_TEXTS = [None, "", " \n\t ", "one", "same text here", "same text here", "  two  blanks ", "▁ literal ▁▁ marks", "x" * 5000,
             "Ünïcode ΑΣ 日本語 🙂 ﬁ", "<s> hi </s> <|endoftext|>Hello", "it's 12345 ½ !!!???", "\x1ca\x85b\xa0c"]


def sentences(count: int, seed: int, words: int = 40) -> list[str]:
    """Random texts over a small vocabulary."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choice("abdeinorst") for _ in range(rnd.randint(1, 9))) for _ in range(400)]
    return [" ".join(rnd.choice(vocabulary) for _ in range(rnd.randint(1, words))) for _ in range(count)]


def documents(spark, texts, extra: bool = True):
    """A table of texts with ids from 0; the other columns have names that operators might use themselves."""
    rows = [(i, text, None, "x", i, i) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, range string, entry string, `order` long, node long")
    return table if extra else table.select("doc_id", "text")
