"""Score texts for toxicity, seeing through disguised spelling.

A word written with digits and symbols for letters, with blanks or marks between its letters or with
repeated letters is a lattice of the words it may stand for; in a row of single characters each may begin
a word.  A character language model of the corpus picks the likeliest (Viterbi); plain and restored words are
then scored with weights learned from labels.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import map_columns, slices
from tripflow.session import checkpointed

# Labelled texts that word weights are learned from, about; counts of the language model cover all texts.
SAMPLE_ROWS = 10_000
THRESHOLD = 0.3
# Standard errors by which a word must be likelier in toxic texts.
CERTAINTY = 3.0
# Spellings remembered by a task before it starts afresh; bounds memory, not results.
REMEMBERED = 250_000
# Characters whose runs are counted at once; each takes about 50 bytes meanwhile.
COUNTED_CHARS = 500_000
# Letters that digits and symbols stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
_EDGES = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))
# Letters of other scripts that look like those of a to z.
_TWINS = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "к": "k", "м": "m", "т": "t", "н": "h", "в": "b",
          "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t"}
_MIXED = re.compile(f"[a-z].*[{''.join(_TWINS)}]|[{''.join(_TWINS)}].*[a-z]|^[{''.join(_TWINS)}]+$")
# Characters without width, and full-width forms of ASCII characters.
_UNSEEN = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]")
_WIDE = re.compile("[\uff01-\uff5e]")
_BETWEEN = re.compile(r"[^\w@$€|+]+|_+")
_SPACED = re.compile(r"(?<!\S)(?:\S[ \t]{1,3}){2,}\S(?!\S)")
_DOUBLED = re.compile(r"(.)\1")
_REPEATED = re.compile(r"(.)\1{2,}")
_MARKS = re.compile(r"[.\-_*'~]")
LETTERS = "abcdefghijklmnopqrstuvwxyz"


class Runs(NamedTuple):
    """Runs of four characters that occur in texts, in order, and how often; a run is a number to the base ``letters`` + 1."""

    runs: np.ndarray
    counts: np.ndarray


def alphabet(words: Iterable[str]) -> str:
    """a to z and the other letters of some words."""
    return LETTERS + "".join(sorted({char for word in words for char in word if char.isalpha()} - set(LETTERS)))


def add_up(runs: np.ndarray, counts: np.ndarray) -> Runs:
    """Runs and counts with each run once."""
    order = np.argsort(runs, kind="stable")
    starts = np.flatnonzero(np.diff(runs[order], prepend=-1))
    return Runs(runs[order][starts], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0])


def runs_of(text: str, letters: str = LETTERS) -> np.ndarray:
    """The runs of four characters of a lower-case text; all but ``letters`` count as blanks."""
    base, classes = len(letters) + 1, np.zeros(0x110000, np.int64)
    classes[list(map(ord, letters))] = np.arange(1, base)
    c = classes[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
    return ((c[:-3] * base + c[1:-2]) * base + c[2:-1]) * base + c[3:]


def count_letters(docs: DataFrame, letters: str = LETTERS) -> Runs:
    """Counts of the runs of four characters that occur in the column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, seen = batch.column(0).to_pylist(), Runs(np.zeros(0, np.int64), np.zeros(0, np.int64))
            for start, end in slices(texts, COUNTED_CHARS):
                runs = np.sort(runs_of(f" {' '.join(t or '' for t in texts[start:end]).lower()}  ", letters))
                starts = np.flatnonzero(np.diff(runs, prepend=-1))
                counts = np.diff(starts, append=len(runs))
                seen = add_up(np.concatenate([seen.runs, runs[starts]]), np.concatenate([seen.counts, counts]))
            yield pa.RecordBatch.from_arrays([pa.array(seen.runs), pa.array(seen.counts)], names=["run", "n"])

    total = docs.select("text").mapInArrow(run, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    return add_up(total["run"].to_numpy(np.int64), total["n"].to_numpy(np.int64))


class Restorer:
    """Reads disguised words under a character language model: the counts of runs of four characters."""

    def __init__(self, seen: Runs, letters: str = LETTERS):
        self.seen, self.base, self.known = seen, len(letters) + 1, {}
        self.before = add_up(seen.runs // self.base, seen.counts)
        self.codes = {letter: code for code, letter in enumerate(letters, 1)}
        # A digit or symbol for a letter also stands for the letter with an accent, and for its twins.
        plain = {letter: _TWINS.get(letter, unicodedata.normalize("NFD", letter)[0]) for letter in letters}
        self.letters = {letter: letter for letter in letters} | {
            char: "".join(letter for letter in letters if plain[letter] in meant) for char, meant in LOOKALIKES.items()}
        for char, twin in _TWINS.items():
            self.letters[char] = self.letters.get(char, "") + twin

    def chance(self, before: tuple[int, int, int], code: int) -> float:
        """The log of the chance that a character follows three others."""
        context = (before[0] * self.base + before[1]) * self.base + before[2]
        run = context * self.base + code
        if run not in self.known:
            count, total = (float(table.counts[at]) if (at := np.searchsorted(table.runs, value)) < len(table.runs)
                            and table.runs[at] == value else 0.0 for table, value in ((self.seen, run), (self.before, context)))
            self.known[run] = math.log((count + 0.01) / (total + 0.01 * self.base))
        return self.known[run]

    def restore(self, word: str) -> str | None:
        """The likeliest word that a lower-case spelling stands for; None if it can't be a word."""
        lattice = []
        for char, run in groupby(_MARKS.sub("", word)):
            letters, size = self.letters.get(char, ""), len(list(run))
            if not letters:
                return None
            lattice.append([letter * times for letter in letters for times in range(1, min(size, 2) + 1)])
        return self._likeliest(lattice)

    def read_spaced(self, chars: str) -> list[str]:
        """The likeliest words that a row of single lower-case characters spells; they may begin at any of them."""
        lattice, before = [], ""
        for char in chars:
            options = [border + letter for letter in self.letters.get(char, "") for border in ("", " ")]
            if char in self.codes:
                options += [""] * (char == before)
            else:  # a mark may stand between letters or words, anything else between words
                options += [" "] if options or char.isalnum() else ["", " "]
            lattice.append(options)
            before = char
        return self._likeliest(lattice).split()

    def _likeliest(self, lattice: list[list[str]]) -> str:
        """The likeliest text that takes one of the options of each place."""
        paths = {(0, 0, 0): (0.0, None)}  # the last three characters, and the best way there
        for options in [*lattice, ["\0"]]:
            new: dict[tuple, tuple] = {}
            for state, (score, way) in paths.items():
                for letters in options:
                    after, total = state, score
                    for letter in letters:
                        code = self.codes.get(letter, 0)
                        total += self.chance(after, code)
                        after = (after[1], after[2], code)
                    if after not in new or total > new[after][0]:
                        new[after] = (total, (way, letters))
            paths = new
        way, parts = max(paths.values(), key=lambda path: path[0])[1], []
        while way:
            way, letters = way
            parts.append(letters)
        return "".join(reversed(parts)).rstrip("\0")


def with_words(seen: Runs, words: Iterable[str], letters: str = LETTERS) -> Runs:
    """Counts of runs of four as if some words, which are likelier to be spaced out, made up a tenth of the text."""
    codes, base = {letter: code for code, letter in enumerate(letters, 1)}, len(letters) + 1
    ended = seen.runs // base % base == 0
    # The last two characters of words, and the last one.
    pairs = add_up(seen.runs[ended] // base // base, seen.counts[ended] / max(seen.counts.sum(), 1))
    lasts = add_up(pairs.runs % base, pairs.counts)
    runs, counts = [seen.runs], [seen.counts.astype(float)]
    first, second, within = Counter(), Counter(), Counter()
    for word in words:
        c = [*(codes.get(char, 0) for char in word), 0, 0]
        first[c[0]] += 1
        second[c[0] * base + c[1]] += 1
        within.update(((a * base + b) * base + d) * base + e for a, b, d, e in zip([0, *c], c, c[1:], c[2:]))
    for found, table, width in ((first, pairs, base ** 2), (second, lasts, base ** 3)):
        for code, n in found.items():
            runs.append(table.runs * width + code)
            counts.append(table.counts * n)
    runs.append(np.fromiter(within, np.int64, len(within)))
    counts.append(np.fromiter(within.values(), float, len(within)))
    scale = 0.1 * seen.counts.sum() / max(sum(map(np.sum, counts[1:])), 1)
    return add_up(np.concatenate(runs), np.concatenate([counts[0], *(scale * n for n in counts[1:])]))


class Scorer:
    """Sums the weights of the distinct words of a text, plain or disguised."""

    def __init__(self, runs: Runs, weights: dict[str, float], letters: str = LETTERS):
        self.restorer, self.weights, self.seen = Restorer(runs, letters), weights, {}
        self.spaced = Restorer(with_words(runs, weights, letters), letters)
        self.longest = max((len(word) for word in weights if word.isalpha()), default=0)
        # First and last letters of weighted words; most spellings can be read as none of them.
        self.ends = {word[0] + word[-1] for word in weights}

    def _words(self, token: str) -> list[str]:
        """The weighted words that a token, or a run of single characters with blanks between them, stands for."""
        if " " in token or "\t" in token:
            return [word for word in self.spaced.read_spaced("".join(token.split())) if word in self.weights]
        if word := self._word(token):
            return [word]
        # Words without blanks between them, such as lists.
        parts = [] if token.isalpha() else _BETWEEN.split(token)
        return [word for part in parts if len(parts) > 1 and len(part) > 2 and (word := self._word(part))]

    def _word(self, token: str) -> str | None:
        """The weighted word that a token stands for, if any."""
        plain = token.strip(_EDGES)
        if plain in self.weights:
            return plain
        if plain.isalpha() and not _DOUBLED.search(plain) and (plain.isascii() or not _MIXED.search(plain)):
            return None
        for spelling in {token.rstrip(".,;:?!\"')"), plain}:
            spelling = _REPEATED.sub(r"\1\1", _MARKS.sub("", spelling))
            # Without marks, and with runs cut to two, a weighted word is spelled with at most twice its letters.
            if (3 <= len(spelling) <= 2 * self.longest and self._may_end(spelling)
                    and (word := self.restorer.restore(spelling)) in self.weights):
                return word
        return None

    def _may_end(self, spelling: str) -> bool:
        """Whether a spelling can begin and end like a weighted word."""
        first, last = (self.restorer.letters.get(spelling[at], "") for at in (0, -1))
        return any(a + b in self.ends for a in first for b in last)

    def evidence(self, text: str | None) -> float:
        text = text or ""
        if not text.isascii():
            text = _WIDE.sub(lambda match: chr(ord(match.group()) - 0xfee0), _UNSEEN.sub("", text))
        text = text.lower()
        tokens = set(text.split())
        tokens.update(match.group() for match in _SPACED.finditer(text))
        new = tokens.difference(self.seen)
        if len(self.seen) + len(new) > REMEMBERED:
            self.seen.clear()
            new = tokens
        for token in new:
            self.seen[token] = self._words(token)
        words = set().union(*map(self.seen.__getitem__, tokens))
        return sum(self.weights[word] for word in sorted(words))


def word_weights(sample: DataFrame) -> dict[str, float]:
    """Words that are surely likelier in toxic texts, with their log odds less the margin of error.

    ``sample`` has ``text, toxic``.  A word counts once for each word that it follows, so that copies of a
    text don't add up.  The result is no larger than the vocabulary of the bounded sample.
    """
    words = F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.regexp_replace(w, r"(?U)^\W+|\W+$", ""))
    pairs = (sample.select("toxic", words.alias("words"))
             .select("toxic", F.explode(F.arrays_zip(F.col("words").alias("word"), F.expr(
                 "concat(array(''), words)").alias("before"))).alias("pair"))
             .select("toxic", "pair.word", F.xxhash64("pair.before").alias("before")).where("length(word) > 2").distinct())
    seen = pairs.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    bad, good = seen.agg(F.sum("bad"), F.sum("good")).first()
    bad_n, good_n = F.col("bad") + 0.5, F.col("good") + 0.5
    weight = (F.log(bad_n / good_n) - F.log(F.lit(((bad or 0) + 1.0) / ((good or 0) + 1.0)))
              - CERTAINTY * F.sqrt(1 / bad_n + 1 / good_n))
    return {row.word: row.weight for row in seen.select("word", weight.alias("weight")).where("weight > 0").collect()}


def fit_odds(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log odds of toxicity as a line over the evidence (logistic regression).

    Without any evidence, nothing speaks against a text.
    """
    if not len(evidence):
        return 0.0, -20.0
    x, line = np.c_[evidence, np.ones(len(evidence))], np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (toxic - chance) - 0.1 * line
        line = line + np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return max(float(line[0]), 0.0), float(line[1])


def held_out(id_column: str = "doc_id"):
    """The quarter of ids whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs`` (``doc_id, text``), and its columns ``keep``.

    ``labels`` has ``doc_id, toxic`` (0 or 1).  Rows with null values or held-out ids are not learned from.
    The score is the estimated chance of label 1; null and empty texts get that of a text without
    suspicious words.  Without any labels, no text is toxic.  Repeated rows and null ids give a row
    each; other columns are ignored.
    """
    docs = docs.select("doc_id", "text", *keep)
    known = (labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = SAMPLE_ROWS / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    # The sample's size is bounded, so it may be broadcast.
    sample = checkpointed(docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic"))
    weights = word_weights(sample.where("text is not null"))
    letters = alphabet(weights)
    model = docs.sparkSession.sparkContext.broadcast((count_letters(docs, letters), weights, letters))

    def evidence() -> Callable:
        scorer = Scorer(*model.value)
        return lambda ids, texts, *more: (ids, list(map(scorer.evidence, texts)), *more)

    seen = map_columns(sample, "doc_id long, evidence double, toxic int", evidence).toPandas()
    slope, offset = fit_odds(seen["evidence"].to_numpy(), seen["toxic"].to_numpy())
    scored = map_columns(docs.select("doc_id", "text", held_out().alias("held_out"), *keep),
                         f"doc_id {dict(docs.dtypes)['doc_id']}, evidence double, held_out boolean", evidence, keep=keep)
    return (scored.select("doc_id", "held_out", *keep, (1 / (1 + F.exp(-(F.col("evidence") * slope + offset)))).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, with words weighted by the labels that are not held out."""
    read = spark.read.parquet
    return score_toxicity(read(f"{tables_dir}/documents.parquet"), read(f"{tables_dir}/labels.parquet"))
