"""Remove passages that an earlier document already holds.

Every window of a fixed number of words gets a Rabin-Karp hash.  Documents are dealt out by ranges of
their id; each range sends its sorted distinct window hashes, cut by hash value, to be counted against
those of all other ranges, and gets back which of them an earlier range holds too.  Repeated windows
merge into maximal intervals of words, which are removed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

# Bytes of text that one range of documents holds, about; a range is a task's unit of work.
RANGE_BYTES = 8_000_000
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def window_hashes(texts: list[list[bytes]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes (modulo 2^64) of every window of ``size`` words of each text, and the windows of each text.

    Words enter by a hash of their own.
    """
    known = {word: xxhash.xxh3_64_intdigest(word) for word in set().union(*texts)}
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    values = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.uint64, lengths.sum())
    counts = np.maximum(lengths - size + 1, 0)
    if not counts.any():
        return np.zeros(0, np.uint64), counts
    windows = np.zeros(len(values) - size + 1, np.uint64)
    for i in range(size):
        windows *= _BASE
        windows += values[i:len(values) - size + 1 + i]
    # Spread the differences of reordered words, which sit in the high bits, over all bits.
    windows = (windows ^ (windows >> np.uint64(31))) * _MIX
    windows ^= windows >> np.uint64(29)
    starts = np.repeat(np.cumsum(lengths) - lengths - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return windows[starts], counts


def _range_windows(texts: list[bytes | None], size: int) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The texts' words between ASCII white space, the hashes of all windows and each text's number of windows."""
    words = [text.split() if text else [] for text in texts]
    return words, *window_hashes(words, size)


def _pack(values: np.ndarray) -> bytes:
    """Sorted hashes as differences, byte plane by byte plane: the high planes are zeros and compress away."""
    steps = np.diff(values, prepend=np.uint64(0))
    return steps.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def _send(rows: pa.Table, size: int, parts: int) -> pa.Table:
    """A range's distinct window hashes, cut to ``parts`` equal spans of hash values."""
    hashes = np.unique(_range_windows(rows["text"].to_pylist(), size)[1])
    part = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    return pa.table({"range": np.full(len(full), rows["range"][0].as_py(), np.int64), "part": full,
                     "hashes": pa.array([_pack(hashes[cuts[i]:cuts[i + 1]]) for i in full], pa.binary())})


def _count(rows: pd.DataFrame) -> pd.DataFrame:
    """For each range's hashes in one span: a bit for each, set if an earlier range holds it too."""
    rows = rows.sort_values("range")
    hashes = [_unpack(packed) for packed in rows["hashes"]]
    flat = np.concatenate(hashes)
    order = np.argsort(flat, kind="stable")
    repeated = np.zeros(len(flat), bool)
    repeated[order[1:]] = flat[order[1:]] == flat[order[:-1]]
    marks = np.split(repeated, np.cumsum(list(map(len, hashes)))[:-1])
    return pd.DataFrame({"range": rows["range"].to_numpy(), "part": rows["part"].to_numpy(),
                         "count": list(map(len, hashes)), "earlier": [np.packbits(mark).tobytes() for mark in marks]})


def _without_spans(text: bytes, spans: list[list[int]]) -> bytes:
    """The text without some intervals of words and the white space after each of those words."""
    edges = [match.start() for match in _WORD.finditer(text)] + [len(text)]
    starts = [0, *(edges[end] for _, end in spans)]
    left = b"".join(text[start:edges[span[0]]] for start, span in zip(starts, spans)) + text[starts[-1]:]
    return left.rstrip() if starts[-1] == len(text) else left


def _cut(rows: pa.Table, marks: pa.Table, size: int, layout: bool) -> pa.Table:
    """Remove the words of a range's documents that repeated windows cover."""
    texts = rows["text"].to_pylist()
    words, hashes, counts = _range_windows(texts, size)
    distinct, place = np.unique(hashes, return_inverse=True)
    earlier = [np.unpackbits(np.frombuffer(mark["earlier"], np.uint8), count=mark["count"]).astype(bool)
               for mark in sorted(marks.to_pylist(), key=lambda mark: mark["part"])]
    earlier = np.concatenate([*earlier, np.zeros(0, bool)])
    # Within the range, a window is repeated if a document with a smaller id starts it.
    orders = np.repeat(rows["order"].to_numpy(), counts)
    first = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(first, place, orders)
    repeated = earlier[place] | (first[place] < orders)
    kept, removed, spans = [], [], []
    for text, own, marked in zip(texts, words, np.split(repeated, np.cumsum(counts)[:-1]) if len(words) else []):
        covered = np.zeros(len(own), bool)
        if marked.any():
            edge = np.zeros(len(own) + 1, np.int64)
            at = np.flatnonzero(marked)
            edge[at] += 1
            edge[at + size] -= 1
            covered = np.cumsum(edge)[:-1] > 0
        removed.append(int(covered.sum()))
        spans.append(np.flatnonzero(np.diff(np.r_[0, covered, 0])).reshape(-1, 2).tolist())
        if layout:
            kept.append(_without_spans(text, spans[-1]) if spans[-1] else text)
        else:
            kept.append(b" ".join(compress(own, (~covered).tolist()) if spans[-1] else own))
    return pa.table({"doc_id": rows["doc_id"], "n_words": pa.array(map(len, words), pa.int64()),
                     "n_removed": pa.array(removed, pa.int64()), "removed": pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                     "kept": pa.array(kept, pa.binary()).cast(pa.string()), "others": rows["others"]})


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text",
                             layout: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Remove each word covered by a window of ``window`` words that also starts in a document with a smaller id.

    Returns ``doc_id, n_words, n_removed, removed, kept`` for every row: ``removed`` lists the maximal
    intervals of removed words (start, end exclusive), ``kept`` the other words joined by single blanks.  With
    ``layout``, ``kept`` is the given text without the removed words, and the other white space stays.
    Windows are judged on the given texts, not on what is left.  Null, blank and short texts keep all
    they have.  Rows with the same id don't count as earlier than each other; null ids count as later
    than all others.  Ids are whole numbers.  The columns ``keep`` are returned too; others are ignored.
    """
    order = F.coalesce(F.col(id_column).cast("long"), F.lit(2 ** 63 - 1))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"),
                       order.alias("order"), F.struct(F.lit(0).alias("none"), *keep).alias("others"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, -(-size // RANGE_BYTES))
    # The limits of the ranges are as many numbers as there are ranges.
    limits = (rows.agg(F.percentile_approx("order", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
              if ranges > 1 else None) or []

    @F.pandas_udf("long")
    def range_of(orders: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, orders.to_numpy()))

    dealt = rows.withColumn("range", range_of("order"))
    # As many spans of hash values as ranges, so that neither side outgrows a task.
    sent = (dealt.groupBy("range")
            .applyInArrow(lambda own: _send(own, window, ranges), "range long, part long, hashes binary"))
    marks = sent.groupBy("part").applyInPandas(_count, "range long, part long, count long, earlier binary")
    columns = "doc_id long, n_words long, n_removed long, removed array<array<long>>, kept string"
    return (dealt.groupBy("range").cogroup(marks.groupBy("range"))
            .applyInArrow(lambda own, found: _cut(own, found, window, layout),
                          StructType([*_parse_datatype_string(columns).fields, dealt.schema["others"]]))
            .select("doc_id", "n_words", "n_removed", "removed", "kept", *[F.col("others")[c].alias(c) for c in keep]))


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 13-word windows of earlier documents: words, removed words, digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
