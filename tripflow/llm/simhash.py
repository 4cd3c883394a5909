"""Find near-duplicate texts by 64-bit similarity fingerprints of their word shingles.

Fingerprints that differ in few bits share most of their eight positional bytes.  An inverted index on
byte positions brings together fingerprints that share enough of them; each pair's shared bytes are
then tallied, pairs below the guaranteed number are dropped, and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import map_columns
from tripflow.llm.components import connected_components
from tripflow.session import checkpointed

# Fingerprints of one index entry that a task compares with each other; larger entries are split to
# blocks of this size, and every pair of blocks is a piece of work of its own.
BLOCK = 1024


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number.

    A-Z are lower-cased and ASCII white space separates words.  Each bit is set if more than half of
    the hashes of the text's shingles have it set, repeats included.  A text shorter than a shingle
    is one shingle; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:len(words) - last].tolist(), ends[last:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):  # bounds the unpacked bits of a long text
        ones += np.unpackbits(hashes[part:part + 65536].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` of every row; see ``fingerprint``."""
    def prepare() -> Callable:
        return lambda ids, texts: (ids, [fingerprint(text, shingle) for text in texts])

    kind = dict(docs.dtypes)[id_column]
    return map_columns(docs.select(F.col(id_column), F.col(text_column).cast("binary")),
                       f"doc_id {kind}, fingerprint long", prepare)


def byte_postings(prints: DataFrame, max_bits: int) -> DataFrame:
    """Index entries of each fingerprint: the values of its bytes at a few positions.

    At most ``max_bits`` bytes differ between linked fingerprints, so one half of the positions holds
    at least half of the shared ones, rounded up.  All sets of that many positions within a half
    therefore bring every linked pair together.
    """
    size = (8 - max_bits + 1) // 2
    sets = [places for half in (range(4), range(4, 8)) for places in combinations(half, size)]

    def entry(number: int, places: tuple[int, ...]):
        value = F.lit(number).cast("long")
        for place in places:
            value = F.shiftleft(value, 8).bitwiseOR(F.shiftrightunsigned("fingerprint", 8 * place).bitwiseAND(F.lit(255)))
        return value

    return prints.select("*", F.explode(F.array(*(entry(i, places) for i, places in enumerate(sets)))).alias("entry"))


def _linked(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links that join the same fingerprints as all pairs within ``max_bits`` of the same entry and blocks.

    Rows of an entry lie together; each row is compared with the row 1, 2, ... places further on.
    """
    rows = rows.sort_values(["entry", "low", "high"])
    key = rows[["entry", "low", "high"]].to_numpy()
    prints, nodes = rows["fingerprint"].to_numpy().view(np.uint64), rows["node"].to_numpy()
    ends = np.flatnonzero(np.r_[(key[1:] != key[:-1]).any(axis=1), True]) if len(rows) else np.zeros(0, int)
    last = np.repeat(ends, np.diff(np.r_[-1, ends]))
    root, at, step, links = np.arange(len(rows)), np.arange(len(rows)), 0, []
    shared_bytes = 8 - max_bits
    while len(at := at[at + (step := step + 1) <= last[at]]):
        differ = prints[at] ^ prints[at + step]
        tally = (differ[:, None].view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = at[(tally >= shared_bytes) & (np.bitwise_count(differ) <= max_bits)]
        for a in near[root[near] != root[near + step]].tolist():
            b = a + step
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((nodes[a], nodes[b]))
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``max_bits`` (0 to 7) differing bits.

    Returns ``doc_id, fingerprint, component_id`` for every row, where the component is the smallest id
    that can be reached.  Null, empty and blank texts have fingerprint 0 and are linked like any other.
    Rows with a null id get the component of their equals, or null if those have no id either.  Ids are
    whole numbers; other columns are ignored.

    Equal fingerprints are one node, so large groups of copies cost nothing.
    """
    prints = checkpointed(fingerprints(docs, shingle, id_column, text_column))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("node"))
    postings = byte_postings(nodes.where("node is not null"), max_bits)
    shared = postings.groupBy("entry").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    paired = (postings.join(shared, "entry")
              .withColumn("block", F.pmod(F.xxhash64("fingerprint"), blocks))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("entry", "fingerprint", "node", F.least("block", "other").cast("long").alias("low"),
                      F.greatest("block", "other").cast("long").alias("high")))
    tasks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = (paired.groupBy(F.pmod(F.xxhash64("entry", "low", "high"), F.lit(tasks)).alias("task"))
             .applyInPandas(lambda rows: _linked(rows, max_bits), "a long, b long"))
    groups = (nodes.join(connected_components(links), "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint (three-word shingles) and group of near copies, at most 3 bits apart."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
