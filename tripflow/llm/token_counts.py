"""Count the tokens of texts under a SentencePiece BPE model.

Pre-tokens (a word with the blanks before it) of a batch are kept as ragged numpy arrays and merged
together: in each step every pre-token merges its lowest-rank pair.  Counts of known pre-tokens are
remembered within a task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import map_columns
from tripflow.llm.merging import PairTable, merge_rows

BLANK = "▁"
# Pre-tokens remembered by a task before it starts afresh; bounds memory, not results.
REMEMBERED = 500_000
_WORDS = re.compile(" *[^ ]+| +")


class PieceCounter:
    """Token counts of texts for one SentencePiece BPE model with byte fallback and no text normalisation."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2 as proto
        model = proto.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces):
            raise ValueError("the model must be BPE with byte fallback, a leading blank and unchanged text")
        normal = {piece.piece: piece.score for piece in model.pieces if piece.type == 1}
        if any(piece.type == 4 for piece in model.pieces) or any(re.search(f"[^{BLANK}]{BLANK}", p) for p in normal):
            raise ValueError("the model has pieces that span words")
        known = set(normal) | {c for piece in normal for c in piece}
        self.ids = {piece: i for i, piece in enumerate(sorted(known))}
        rank = {score: i for i, score in enumerate(sorted({*normal.values()}, reverse=True))}
        pairs = [(self.ids[piece[:i]], self.ids[piece[i:]], rank[score], self.ids[piece])
                 for piece, score in normal.items() for i in range(1, len(piece))
                 if piece[:i] in self.ids and piece[i:] in self.ids]
        # The symbol of each character; a character in no piece is minus its number of bytes.
        points = np.arange(0x110000)
        self.symbol = -1 - (points >= 0x80) - (points >= 0x800) - (points >= 0x10000)
        for symbol, i in self.ids.items():
            if len(symbol) == 1:
                self.symbol[ord(symbol)] = i
        self.symbol[32] = self.ids[BLANK]
        self.table = PairTable(*np.array(pairs, np.int64).T, symbols=len(self.ids))
        # A symbol that is no piece by itself counts as its UTF-8 bytes.
        self.cost = np.ones(len(self.ids), np.int64)
        for symbol, i in self.ids.items():
            if symbol not in normal:
                self.cost[i] = len(symbol.encode())
        self.seen: dict[str, int] = {}

    def _learn(self, words: list[str]) -> None:
        """Merge new pre-tokens together and remember their token counts."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols, lengths = merge_rows(self.symbol[chars], np.fromiter(map(len, words), np.int64, len(words)), self.table)
        costs = np.where(symbols < 0, -symbols, self.cost[np.maximum(symbols, 0)])
        total = np.r_[0, np.cumsum(costs)]
        ends = np.cumsum(lengths)
        self.seen.update(zip(words, (total[ends] - total[ends - lengths]).tolist()))

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; none for a null or empty one."""
        split = []
        for text in texts:
            text = f" {text}".replace(BLANK, " ") if text else ""
            if "  " in text:
                split.append(_WORDS.findall(text))
            else:
                split.append([f" {word}" for word in text[1:].split(" ")] if text else [])
        new = set().union(*split).difference(self.seen)
        if len(self.seen) + len(new) > REMEMBERED:
            self.seen.clear()
            new = set().union(*split)
        if new:
            self._learn(list(new))
        return [sum(map(self.seen.__getitem__, words)) for words in split]


def model_path(tokenizer_dir: str | None, name: str) -> str:
    """A tokenizer's file; the folder defaults to the one that TOKENIZER_DIR names where this runs."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def piece_counter(file: str) -> PieceCounter:
    """The counter of a model, kept by each Python worker with the pre-tokens it has seen."""
    return PieceCounter(file)


def count_tokens(docs: DataFrame, model: str = "piece_bpe_32k.model", tokenizer_dir: str | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, UTF-8 bytes and tokens of every text: ``doc_id, n_bytes, n_tokens``.

    A null or empty text has no bytes and no tokens; repeated rows and null ids give a row each; other
    columns are ignored.  The model file must lie in ``tokenizer_dir`` on every executor.
    """
    def prepare() -> Callable:
        counter = piece_counter(model_path(tokenizer_dir, model))
        return lambda ids, texts, sizes: (ids, sizes, counter.count(texts))

    kind = dict(docs.dtypes)[id_column]
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                       F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"))
    return map_columns(rows, f"doc_id {kind}, n_bytes long, n_tokens long", prepare)


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it holds more tokens than a model's context of ``limit``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return count_tokens(docs).withColumn("over_limit", F.col("n_tokens") > limit)
