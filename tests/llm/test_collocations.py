"""Phrases and their scores equal a count over all windows of words."""

import re
from collections import Counter

import pytest

from tests.llm.data import ODD_TEXTS, sentences
from tripflow.llm import collocations


def by_hand(rows, least, share, most):
    """Rows of (lang, text) to the expected result, by plain counting."""
    found = []
    for lang in {row[0] or "und" for row in rows}:
        counts, n = Counter(), 0
        for text in (text or "" for own, text in rows if (own or "und") == lang):
            lower = re.sub("[A-Z]", lambda m: m.group().lower(), text)
            for words in (re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower)):
                n += len(words)
                counts.update(tuple(words[i:i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1))
        phrases = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= least}
        covered = {part for phrase, a in phrases.items() if len(phrase) == 3 for part in (phrase[:2], phrase[1:])
                   if 100 * a >= share * counts[part]}
        scored = []
        for phrase, a in phrases.items():
            if phrase not in covered:
                score, k = min((1_000_000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k)
                               for k in range(1, len(phrase)))
                text = " ".join(phrase)
                scored.append((-score, -a, text.encode(), text, counts[phrase[:k]], counts[phrase[k:]]))
        found += [(lang, rank, text, -a, l, r, n, -score)
                  for rank, (score, a, _, text, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize("group_bytes, hot_share", [(10**9, 1e-4), (2000, 0.004)])
def test_phrases_equal_plain_counts(spark, monkeypatch, group_bytes, hot_share):
    monkeypatch.setattr(collocations, "GROUP_BYTES", group_bytes)  # many groups
    monkeypatch.setattr(collocations, "HOT_SHARE", hot_share)  # stripes of common words are cut to parts
    texts = [text.replace("a ", "a, ").replace("b ", "B\t").replace("t e", "t of the e") for text in sentences(900, 4)]
    langs = ["en", "de", None, "und"]
    rows = [(langs[i % 4], text) for i, text in enumerate(texts + ODD_TEXTS + ["of the of the end"] * 40)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, word string, n int")
    got = collocations.collocations(docs, least=2, most=150).collect()
    expected = by_hand(rows, 2, 50, 150)
    assert sorted(map(tuple, got)) == expected
    assert len(expected) > 200


def test_no_rows_give_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(spark.createDataFrame([("en", None), (None, "a b")], docs.schema)).count() == 0
