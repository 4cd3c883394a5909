"""Near copies, components and repeated passages equal brute force over small tables."""

import random
from collections import defaultdict

import pytest

from tests.llm.data import ODD_TEXTS, documents, sentences
from tripflow.llm import simhash
from tripflow.llm.components import connected_components
from tripflow.llm.repeated_passages import remove_repeated_passages


def smallest(ids, links):
    """The smallest id that each id can reach."""
    root = {i: i for i in ids}

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_chains_and_stars(spark):
    random.seed(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 300), (300, 250), (7, 7)]
    random.shuffle(links)
    edges = spark.createDataFrame([(b, a) if a % 2 else (a, b) for a, b in links] + [(None, 5)], "x long, y long")
    got = {row.node: row.component for row in connected_components(edges).collect()}
    assert got == smallest({n for link in links for n in link}, links)


@pytest.mark.parametrize("block", [1024, 4])
def test_near_copies_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)  # small blocks split the entries of the large group
    base = sentences(1, 5, 400)[0].split() * 3
    copies = [" ".join([*base[:i], "other", *base[i + 1:]]) for i in range(0, 120, 2)]
    texts = ODD_TEXTS + copies + sentences(60, 6) + ["", None]
    prints = [simhash.fingerprint(t.encode() if t else None) % 2 ** 64 for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    got = {row.doc_id: row.component_id for row in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert got == smallest(range(len(texts)), links)


def test_near_copies_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (None, "alone in here")], "doc_id long, text string")
    rows = {(row.doc_id, row.component_id) for row in simhash.near_duplicates(docs).collect()}
    assert rows == {(None, 4), (4, 4), (None, None)}
    assert simhash.near_duplicates(docs.where("doc_id < 0")).count() == 0


def test_repeated_passages_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tripflow.llm.repeated_passages.RANGE_BYTES", 3000)  # many ranges
    shared = sentences(4, 7, 60)
    texts = ODD_TEXTS + [f"{a} {shared[i % 4]} {b}" for i, (a, b) in enumerate(zip(sentences(60, 8), sentences(60, 9)))]
    texts += texts[-5:]
    words, first = [(t or "").encode().split() for t in texts], defaultdict(lambda: len(texts))
    for i, own in enumerate(words):
        for k in range(len(own) - 4):
            first[tuple(own[k:k + 5])] = min(i, first[tuple(own[k:k + 5])])
    for row in remove_repeated_passages(documents(spark, texts), window=5).collect():
        own, gone = words[row.doc_id], set()
        for k in range(len(own) - 4):
            if first[tuple(own[k:k + 5])] < row.doc_id:
                gone.update(range(k, k + 5))
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept == b" ".join(w for k, w in enumerate(own) if k not in gone).decode()
        assert {k for start, end in row.removed for k in range(start, end)} == gone
    assert remove_repeated_passages(documents(spark, ["x"]).where("doc_id < 0")).count() == 0
