"""Pack texts into training sequences of several permitted lengths, wasting few places.

Variable-capacity best fit: texts go, longest first, to the open sequence they fill best.  If none has
room, each permitted length is filled on trial with texts that no open sequence expects, and the one that
costs least for each token is opened.  In the end each sequence is cut down to the shortest permitted
length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.token_counts import count_tokens
from tripflow.session import checkpointed

LENGTHS = (512, 1024, 2048, 4096, 8192)
# Texts packed together by one task, about.
GROUP_ROWS = 4000


def cost(length: int) -> float:
    """Relative cost of training on a sequence: linear layers, and attention that grows with the square."""
    return length * (1 + length / 65536)


class _Spare:
    """Sizes of texts that are still unpacked and that no open sequence expects."""

    def __init__(self, sizes: list[int]):
        self.number = Counter(sizes)
        self.sizes = sorted(self.number)

    def put(self, size: int, number: int) -> None:
        """Set how many texts of a size there are."""
        if number and not self.number[size]:
            insort(self.sizes, size)
        elif self.number[size] and not number:
            del self.sizes[bisect_left(self.sizes, size)]
        self.number[size] = number

    def fill(self, room: int) -> list[tuple[int, int]]:
        """Sizes, and how many of each, that fill a room if the largest that fits always comes next."""
        at, chosen = len(self.sizes), []
        while at := bisect_right(self.sizes, room, 0, at):
            at -= 1
            size = self.sizes[at]
            chosen.append((size, min(self.number[size], room // size)))
            room -= size * chosen[-1][1]
        return chosen


def best_fit(sizes: list[int], lengths: tuple[int, ...] = LENGTHS) -> tuple[list[int], list[int]]:
    """The sequence of each piece, and each sequence's length; pieces hold 1 to ``max(lengths)`` tokens."""
    lengths = tuple(sorted(lengths))
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    place, used, room = [0] * len(sizes), [], []  # room: (free places, sequence), sorted
    left, spare = Counter(sizes), _Spare(sizes)
    for i in order:
        size = sizes[i]
        left[size] -= 1
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, own = room.pop(at)
            spare.put(size, min(spare.number[size], left[size]))
        else:
            spare.put(size, left[size])  # no open sequence has room for this size, whatever it expected
            least, free, expected = float("inf"), 0, []
            for length in lengths[bisect_left(lengths, size):]:
                if cost(length) / length >= least:  # nor would a longer one cost less, even if full
                    break
                chosen = spare.fill(length - size)
                price = cost(length) / (size + sum(n * number for n, number in chosen))
                if price < least:
                    least, free, expected = price, length, chosen
            for n, number in expected:
                spare.put(n, spare.number[n] - number)
            own = len(used)
            used.append(0)
        place[i] = own
        used[own] += size
        if free > size:
            insort(room, (free - size, own))
    return place, [lengths[bisect_left(lengths, n)] for n in used]


def _pack(rows: pd.DataFrame, lengths: tuple[int, ...]) -> pd.DataFrame:
    longest, pieces = max(lengths), []
    for doc_id, tokens in rows.sort_values(["n_tokens", "doc_id"])[["doc_id", "n_tokens"]].itertuples(index=False):
        for start in range(0, max(tokens, 1), longest):
            pieces.append((doc_id, start, min(longest, tokens - start)))
    full = [piece for piece in pieces if piece[2]]
    place, length = best_fit([piece[2] for piece in full], lengths)
    group = int(rows["group"].iloc[0]) << 32
    packed = [(*piece, group + own, length[own]) for piece, own in zip(full, place)]
    packed += [(*piece, None, None) for piece in pieces if not piece[2]]
    out = pd.DataFrame(packed, columns=["doc_id", "start", "n_tokens", "sequence_id", "sequence_length"])
    return out.astype({"doc_id": "Int64", "sequence_id": "Int64", "sequence_length": "Int64"})


def pack_sequences(counts: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Pack texts (``doc_id, n_tokens``) into sequences of the permitted lengths.

    Returns ``doc_id, start, n_tokens, sequence_id, sequence_length``, a row for each piece: a text longer than
    the longest sequence is cut to pieces of that length and a rest, starting at token ``start``.  Every
    token is in one piece.  Texts without tokens (or null counts) have a row with no sequence.  Repeated
    rows are packed each; null ids stay null.  Texts are dealt to tasks evenly, however often an id or a
    length repeats, and each task packs its own.
    """
    # Written first, so that a row keeps its number if a task is run again.
    rows = checkpointed(counts.select(F.col("doc_id").cast("long"),
                                      F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")))
    groups = max(1, -(-rows.count() // GROUP_ROWS))
    return (rows.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))).groupBy("group")
            .applyInPandas(lambda own: _pack(own.astype({"doc_id": "Int64"}), lengths),
                           "doc_id long, start long, n_tokens long, sequence_id long, sequence_length long"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Count the tokens of texts (``doc_id, text``) and pack them; see ``pack_sequences``."""
    return pack_sequences(count_tokens(docs))


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's places in training sequences of 512 to 8192 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
