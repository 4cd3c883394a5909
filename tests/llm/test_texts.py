"""Personal data, toxicity, packing and chat formatting; all names, numbers and insults are made up for the tests."""

import itertools
import random
import re

import numpy as np
import pytest

from tests.llm.data import ODD_TEXTS, documents, sentences
from tripflow.llm import chat_format
from tripflow.llm.packing import best_fit, pack_sequences
from tripflow.llm.personal_data import find_personal_data, find_spans, luhn
from tripflow.llm.toxicity import LETTERS, Restorer, Scorer, add_up, alphabet, runs_of, score_toxicity

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    """Spans by the patterns alone, in their simplest form."""
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            if (kind == "email" or kind == "ip" and max(map(int, match.group().split("."))) <= 255
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                yield kind, *match.span()


def test_spans_equal_plain_patterns():
    rnd = random.Random(1)
    for _ in range(20_000):
        text = "".join(rnd.choice("aB1234@@..-+ ()_%0") for _ in range(rnd.randint(1, 50)))
        got = {(s["kind"], s["start"], s["end"]) for s in find_spans(text) if s["kind"] in PATTERNS}
        assert got == set(plain_spans(text)), text


def test_long_runs_of_digits_and_many_spans():
    zeros = "0" * 5000
    assert [(s["kind"], s["end"]) for s in find_spans(f"{zeros}.1.1.1")] == [("ip", 5006)]
    assert find_spans(f"{zeros}256.1.1.1") == []
    # An invented phone directory; comparing all spans with each other would take minutes.
    assert len(find_spans("call (555) 123-4567 or a@b.example.com, 192.0.2.1\n" * 20_000)) == 60_000


def test_checksums_context_and_masks(spark):
    texts = [*ODD_TEXTS, "Card 4111 1111 1111 1111, mail a.b@mail.example.com", "IBAN GB82 WEST 1234 5698 7654 32 here",
             "GB83 WEST 1234 5698 7654 32", "call (555) 123-4567 now", "part 555-123-4567", "a" * 50_000 + "@" + "1" * 50_000]
    rows = {row.doc_id: row for row in find_personal_data(documents(spark, texts)).collect()}
    masked = [rows[i].masked for i in range(len(ODD_TEXTS), len(texts))]
    assert masked[:5] == ["Card [CARD], mail [EMAIL]", "IBAN [IBAN] here", texts[-4], "call [LOCAL_PHONE] now", texts[-2]]
    assert [rows[i].masked for i in range(len(ODD_TEXTS))] == ODD_TEXTS


def model(text, letters=LETTERS):
    """Counts of the letter runs of a text."""
    runs = runs_of(f" {text}  ", letters)
    return add_up(runs, np.ones(len(runs), np.int64))


def test_disguised_words_are_restored():
    words = "the dreadful blockhead said that other people listen " * 50
    restorer = Restorer(model(words))
    for spelling in ("bl0ckh34d", "b.l.o.c.k.h.e.a.d", "blooockheeead", "8l0ckhead"):
        assert restorer.restore(spelling) == "blockhead"
    assert restorer.restore("日") is None


def test_the_likeliest_reading_equals_a_search_of_all():
    restorer = Restorer(model("the little title lies in that boat as it sails to these islands " * 3))
    for spelling in ("t1tl3", "1|l3s", "b0@t", "7h3$3", "5a1l5", "aass"):
        options = [[letter * n for letter in restorer.letters[char] for n in range(1, min(len(list(run)), 2) + 1)]
                   for char, run in itertools.groupby(spelling)]
        chances = {}
        for word in map("".join, itertools.product(*options)):
            codes = [0, 0, 0, *map(restorer.codes.get, word), 0]
            chances[word] = sum(restorer.chance(tuple(codes[i:i + 3]), codes[i + 3]) for i in range(len(word) + 1))
        assert chances[restorer.restore(spelling)] == pytest.approx(max(chances.values()))


def test_more_disguises_and_any_letters():
    """All insults are there to be found; no text is about anyone."""
    words = "you are a moron he said that the asset is on the way or at home in the class болван сказал что " * 50
    letters = alphabet(["moron", "болван", "日本"])
    scorer = Scorer(model(words, letters), {"moron": 1.0, "болван": 2.0}, letters)
    texts = {"you,moron,you": 1, "so/moron/or": 1, "m  o  r  o  n": 1, "mo\u200bron": 1, "m\u043er\u043en": 1, "\uff4d\uff4f\uff52\uff4f\uff4e": 1,
             "б0лван": 2, "б.о.л.в.а.н": 2, "more on": 0, "on, the, way": 0, "сказал": 0, "1,000,000": 0, "日本": 0}
    assert {text: scorer.evidence(text) for text in texts} == texts


def test_toxicity_is_learned_and_seen_through_disguise(spark):
    rnd, texts = random.Random(4), sentences(600, 10, 30)
    bad = [i % 4 == 0 for i in range(600)]
    texts = [f"{t} blockhead {rnd.choice(texts)}" if b else t for t, b in zip(texts, bad)]
    texts += ["you b l o c k h e a d", "you bl0ckh34d", "", None]
    labels = spark.createDataFrame([(i, int(b), None) for i, b in enumerate(bad)] + [(None, 1, None), (3000, None, None)],
                                   "doc_id long, toxic int, text string")
    rows = {row.doc_id: row for row in score_toxicity(documents(spark, texts), labels).collect()}
    held = [(rows[i].predicted, b) for i, b in enumerate(bad) if rows[i].held_out]
    assert len(held) > 100 and all(p == b for p, b in held)
    assert [rows[i].predicted for i in range(600, 604)] == [1, 1, 0, 0]
    assert score_toxicity(documents(spark, texts).where("doc_id < 0"), labels.where("doc_id < 0")).count() == 0


def test_accounts_end_before_the_words_that_follow():
    for account in ("ES91 2100 0418 4502 0005 1332", "ES9121000418450200051332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034",
                    "PL61 1090 1014 0000 0712 1981 2874", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"):
        for before, after in (("", ""), ("to ", " BIC CAIX"), ("", " EUR 50"), ("REF12 ", " BANK OF X"), ("AB12 CDEF GHIJ ", " A")):
            found = [(s["kind"], before + account == (before + account + after)[:s["end"]], s["start"])
                     for s in find_spans(before + account + after)]
            assert found == [("iban", True, len(before))], before + account + after


def test_spaced_out_words_have_borders():
    words = "you are a moron i said that the asset is on the way or at home am i stupid he read a book in the class " * 50
    scorer = Scorer(model(words), {"moron": 1.0, "stupid": 2.0, "ass": 4.0})
    texts = {"you are a m o r o n": 1, "s t u p i d m o r o n": 3, "I m 0 r 0 n": 1, "à m o r o n": 1, "m - o - r - o - n !": 1,
             "y o u a r e s t u p i d , i s a i d": 2, "t h e a s s e t": 0, "a b c": 0, "t h e c l a s s": 0}
    assert {text: scorer.evidence(text) for text in texts} == texts


def test_doubled_long_and_accented_disguises_are_seen(spark):
    rnd, texts = random.Random(5), sentences(800, 11, 30)
    insults = ["blockhead", "crétinûle", "dümmlingß"]
    bad = [i % 4 == 0 for i in range(800)]
    texts = [f"{t} {insults[i // 4 % 3]} {rnd.choice(texts)}" if b else t for i, (t, b) in enumerate(zip(texts, bad))]
    texts += ["you bblloocckkhheeaadd", "you blockheadd", f"you bl{'o' * 90}ckhead", "you cr3t1nûl3", "you d.ü.m.m.l.i.n.g.ß", "you"]
    labels = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bad)], "doc_id long, toxic int")
    rows = {row.doc_id: row.predicted for row in score_toxicity(documents(spark, texts), labels).collect()}
    assert [rows[i] for i in range(800, 806)] == [1, 1, 1, 1, 1, 0]


@pytest.mark.parametrize("seed", range(5))
def test_packed_sequences_hold_their_pieces(seed):
    rnd = random.Random(seed)
    sizes = [rnd.choice([1, rnd.randint(1, 64), rnd.randint(1, 8)]) for _ in range(rnd.randint(1, 300))]
    place, lengths = best_fit(sizes, (8, 16, 64))
    used = np.bincount(place, weights=sizes, minlength=len(lengths))
    assert all(0 < u <= n and not any(u <= m < n for m in (8, 16, 64)) for u, n in zip(used, lengths))
    assert sum(sizes) >= 0.75 * sum(lengths) or len(sizes) < 20


def test_texts_of_similar_sizes_share_long_sequences():
    for sizes in ([600] * 1300, [600] * 1300 + [400] * 5, [1500] * 100 + [540] * 5, list(range(550, 700)) * 9):
        place, lengths = best_fit(sizes)
        used = np.bincount(place, weights=sizes)
        assert (used <= lengths).all() and sum(sizes) >= 0.85 * sum(lengths)


def test_every_token_is_packed_once(spark):
    counts = spark.createDataFrame([(1, 20_000), (2, 0), (3, None), (None, 7), (4, 8192), (4, 8192)], "doc_id long, n_tokens long")
    rows = pack_sequences(counts).collect()
    assert sorted((r.start, r.n_tokens) for r in rows if r.doc_id == 1) == [(0, 8192), (8192, 8192), (16384, 3616)]
    assert sum(r.n_tokens for r in rows) == 20_000 + 7 + 2 * 8192
    assert {r.doc_id for r in rows if r.sequence_id is None} == {2, 3}
    assert pack_sequences(counts.where("doc_id < 0")).count() == 0


def test_chats_read_back(spark):
    # Made-up turns full of control strings and backslashes.
    bits = [*chat_format.CONTROLS, "\\", "\\\\", "n", "\n", "<", "|", "é", " "]
    rnd = random.Random(2)
    for _ in range(3000):
        turns = [{"role": rnd.choice(["user", "assistant", "a\nb", "\\n", "<s>", ""]),
                  "text": "".join(rnd.choices(bits, k=rnd.randint(0, 8)))} for _ in range(rnd.randint(0, 4))]
        text, spans = chat_format.render(turns)
        assert chat_format.parse(text) == turns
        loss = [chat_format.unescape(text[s["start"]:s["end"]]) for s in spans]
        assert loss == [t["text"] for t in turns if t["role"] == "assistant"]


def test_layouts_give_the_same_turns(spark):
    by_turn = spark.createDataFrame([(1, 1, "assistant", "fine", 0), (1, 0, "user", "how", 0), (2, 0, None, None, 0)],
                                    "conv_id long, turn int, role string, text string, extra int")
    sharing = spark.sql("select 1L as conv_id, array(named_struct('from', 'human', 'value', 'how'), "
                        "named_struct('from', 'gpt', 'value', 'fine')) as conversations, 'x' as role")
    prompts = spark.sql("select 1L as conv_id, 'how' as prompt, 'fine' as response")
    tasks = spark.sql("select 1L as conv_id, 'how' as instruction, '' as input, 'fine' as output")
    texts = {row.conv_id: row.formatted for row in chat_format.format_conversations([by_turn]).collect()}
    rows = chat_format.format_conversations([sharing, prompts, tasks]).collect()
    assert [row.formatted for row in rows] == [texts[1]] * 3 and texts[2] == "<|turn|>\n<|end|>"
    with pytest.raises(ValueError, match="unknown"):
        chat_format.canonical_turns(spark.range(1))
    assert chat_format.format_conversations([by_turn.where("conv_id < 0")]).count() == 0
