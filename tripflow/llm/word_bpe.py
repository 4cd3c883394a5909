"""Encode texts to token ids with a word-level BPE vocabulary, and decode ids to text.

Speculate and verify: greedy longest matches propose a word's tokens.  A proposal is the true encoding
if no merge would ever cross the border between two adjacent tokens, which is tested for all new pairs
of a batch together.  Only words with a failing pair are merged exactly.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm.batches import map_columns
from tripflow.llm.merging import NEVER, PairTable, merge_rows
from tripflow.llm.token_counts import model_path

# Words remembered by a task before it starts afresh; bounds memory, not results.
REMEMBERED = 200_000
# Follows the last byte of a word.
END = 256
# A character outside the range for which letters and numbers are listed in the split pattern.
_UNCOMMON = re.compile("[^\x00-\u024f\u2010-\u2027\u20ac]")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(moved)}


class WordEncoder:
    """One vocabulary: lower-cased, NFC-normalised words with an end-of-word mark, special tokens kept whole."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as source:
            spec = json.load(source)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        if ([n["type"] for n in spec["normalizer"]["normalizers"]] != ["NFC", "Replace", "Lowercase"]
                or [s["type"] for s in steps] != ["Split", "ByteLevel"] or spec["decoder"] is not None):
            raise ValueError("the vocabulary must be lower-cased words over byte characters")
        self.end = model["end_of_word_suffix"]
        pattern = steps[0]["pattern"]["Regex"]
        for kind in "LN":
            pattern = pattern.replace(f"\\p{{{kind}}}", "".join(
                c for c in map(chr, range(0x250)) if unicodedata.category(c)[0] == kind))
        # Python's own \s also holds four separators that are no white space in Unicode.
        self.pattern = re.compile(pattern.replace(r"\s", "\t-\r \x85\xa0"))
        self.library = Tokenizer.from_file(file)
        self.ids: dict[str, int] = model["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        size = 1 + max([*self.ids.values(), *self.special.values()])
        self.texts = np.full(size, "", object)
        for text, i in [*self.ids.items(), *self.special.items()]:
            self.texts[i] = text
        units = byte_characters()
        self.units = np.array([[self.ids[units[b]], self.ids[units[b] + self.end]] for b in range(256)])
        self._grow({char: b for b, char in units.items()})
        parts = np.array([(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in model["merges"]], np.int64)
        rank = np.arange(len(parts))
        self.table = PairTable(parts[:, 0], parts[:, 1], rank, parts[:, 2], symbols=size)
        made = np.full(size, -1, np.int64)
        made[parts[:, 2]] = rank
        if (np.maximum(made[parts[:, 0]], made[parts[:, 1]]) >= rank).any():
            raise ValueError("merges must follow those of their parts")
        left, right = (np.full(size, -1, np.int64) for _ in range(2))
        left[parts[:, 2]], right[parts[:, 2]] = parts[:, 0], parts[:, 1]
        self.starts, self.finals = self._edges(made, left), self._edges(made, right)
        self.seen = {token: np.array([i], "<u4").tobytes() for token, i in self.special.items()}

    @staticmethod
    def _edges(made: np.ndarray, child: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The symbols that stand at one edge of each token while it is built, last first: symbol, and the
        ranks at which it appears and is merged away."""
        symbol, gone, levels = np.arange(len(made)), np.full(len(made), NEVER), []
        while (symbol >= 0).any():
            levels.append((symbol, np.where(symbol >= 0, made[symbol], -1), gone))
            gone = made[symbol]
            symbol = np.where(symbol >= 0, child[symbol], -1)
        return levels

    def compatible(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether no merge crosses the border when each pair's texts stand next to each other in a word."""
        crossed = np.zeros(len(first), bool)
        for x, born_x, gone_x in self.finals:
            own = np.flatnonzero(x[first] >= 0)
            for y, born_y, gone_y in self.starts:
                both = own[y[second[own]] >= 0]
                a, b = first[both], second[both]
                rank, _ = self.table.find(x[a], y[b])
                # They stand together for a while, and this merge comes before those inside the two texts.
                # Equal ranks merge from the left: a merge inside the first text precedes one across the border.
                crossed[both] |= ((rank < gone_x[a]) & (rank <= gone_y[b]) & (rank != NEVER)
                                  & (born_x[a] < gone_y[b]) & (born_y[b] < gone_x[a]))
        return ~crossed

    def _grow(self, byte: dict[str, int]) -> None:
        """A prefix tree of the vocabulary: (node, byte) leads to the next node; END follows a word's last byte."""
        step, tokens = {}, [-1]
        for text, token in self.ids.items():
            final = text.endswith(self.end) and text != self.end
            node = 0
            for key in [*map(byte.__getitem__, text.removesuffix(self.end) if final else text), *([END] if final else [])]:
                node = step.setdefault((node, key), len(tokens))
                if node == len(tokens):
                    tokens.append(-1)
            tokens[node] = token
        edges = np.array([(node, key, child) for (node, key), child in step.items()], np.int64)
        self.tree = PairTable(edges[:, 0], edges[:, 1], edges[:, 2], edges[:, 2], symbols=END + 1)
        self.token_at = np.array(tokens, np.int64)

    def propose(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest matches of all words together: tokens and the word of each, in order.

        ``text`` holds the bytes of the words, each followed by END at ``ends``.
        """
        word, at, node = np.arange(len(starts)), starts.copy(), np.zeros(len(starts), np.int64)
        best, best_end, found = np.full(len(starts), -1), starts.copy(), []
        while len(word):
            _, child = self.tree.find(node, text[np.minimum(at, ends[word])])
            child[at > ends[word]] = -1
            on = child >= 0
            token = np.where(on, self.token_at[child], -1)
            at = at + on
            # Only a token with the end-of-word mark may take a word's last byte.
            better = (token >= 0) & (at != ends[word])
            best, best_end, node = np.where(better, token, best), np.where(better, at, best_end), np.where(on, child, 0)
            if not on.all():
                stop = np.flatnonzero(~on)
                found.append((word[stop], best[stop]))
                at[stop] = best_end[stop]
                keep = on | (at <= ends[word])
                if not keep.all():
                    word, at, node, best, best_end = (x[keep] for x in (word, at, node, best, best_end))
        words, tokens = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(words, kind="stable")
        return tokens[order], words[order]

    def _learn(self, words: list[str]) -> None:
        """Encode new words and remember their ids: propose, test adjacent pairs, merge the failing words exactly."""
        spelled = [word.encode() for word in words]
        sizes = np.fromiter(map(len, spelled), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        text = np.full(ends[-1] + 1, END, np.int64)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = np.frombuffer(b"".join(spelled), np.uint8)
        tokens, row = self.propose(text, ends - sizes, ends)
        inner = np.flatnonzero(row[1:] == row[:-1])
        bad = np.zeros(len(words), bool)
        bad[row[inner[~self.compatible(tokens[inner], tokens[inner + 1])]]] = True
        self._remember([w for w, b in zip(words, bad.tolist()) if not b], tokens[~bad[row]],
                       np.bincount(row, minlength=len(words))[~bad])
        if bad.any():
            final = np.zeros(len(text), np.int64)
            final[ends - 1] = 1
            chosen = inside & np.repeat(bad, sizes + 1)
            symbols = self.units[text[chosen], final[chosen]]
            self._remember([w for w, b in zip(words, bad.tolist()) if b], *merge_rows(symbols, sizes[bad], self.table))

    def _remember(self, words: list[str], tokens: np.ndarray, lengths: np.ndarray) -> None:
        packed, ends = tokens.astype("<u4").tobytes(), np.cumsum(lengths) * 4
        self.seen.update(zip(words, map(packed.__getitem__, map(slice, (ends - lengths * 4).tolist(), ends.tolist()))))

    def _words(self, text: str) -> list[str]:
        """Normalise a text and split it to words; rare characters are left to the tokenizer library's tables."""
        if _UNCOMMON.search(text):
            text = self.library.normalizer.normalize_str(text)
            return [text[start:end] for _, (start, end) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        return self.pattern.findall(text.lower())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as packed little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            if text and any(token in text for token in self.special):
                parts = self.split_special.split(text)
                split.append([w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._words(part))])
            else:
                split.append(self._words(text or ""))
        new = set().union(*split).difference(self.seen)
        if len(self.seen) + len(new) > REMEMBERED:
            self.seen = {token: np.array([i], "<u4").tobytes() for token, i in self.special.items()}
            new = set().union(*split).difference(self.seen)
        if new:
            self._learn(list(new))
        return [b"".join(map(self.seen.__getitem__, words)) for words in split]

    def decode(self, packed: list[bytes | None]) -> list[str]:
        """The texts of packed ids: their tokens' texts, joined by blanks."""
        return [" ".join(self.texts[np.frombuffer(ids, "<u4")].tolist()) if ids else "" for ids in packed]


@lru_cache(maxsize=1)
def word_encoder(file: str) -> WordEncoder:
    """The encoder of a vocabulary, kept by each Python worker with the words it has seen."""
    return WordEncoder(file)


def encode_texts(docs: DataFrame, vocabulary: str = "word_bpe_49k.json", tokenizer_dir: str | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id and token ids of every text: ``doc_id, ids`` with the ids packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids (an empty value); repeated rows and null ids give a row each; other
    columns are ignored.  Special tokens of the vocabulary are recognised inside texts.
    """
    def prepare() -> Callable:
        encoder = word_encoder(model_path(tokenizer_dir, vocabulary))
        return lambda ids, texts: (ids, encoder.encode(texts))

    kind = dict(docs.dtypes)[id_column]
    return map_columns(docs.select(F.col(id_column), F.col(text_column)), f"doc_id {kind}, ids binary", prepare)


def decode_ids(encoded: DataFrame, vocabulary: str = "word_bpe_49k.json", tokenizer_dir: str | None = None) -> DataFrame:
    """Add the text of packed ids: ``doc_id, ids, decoded``; null or empty ids give an empty text."""
    def prepare() -> Callable:
        encoder = word_encoder(model_path(tokenizer_dir, vocabulary))
        return lambda doc_ids, ids: (doc_ids, ids, encoder.decode(ids))

    kind = dict(encoded.dtypes)["doc_id"]
    return map_columns(encoded.select("doc_id", "ids"), f"doc_id {kind}, ids binary, decoded string", prepare)


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document: its number of tokens and digests of its ids and its decoded text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return decode_ids(encode_texts(docs)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
