"""Mine word collocations: phrases of two and three words that occur together more than their parts suggest.

Counting follows the stripes pattern.  Each pair of words keys a stripe, an associative counter of the
words that follow it (or of the end of its piece of text).  Tasks build the stripes of their own texts, and
stripes with the same key are merged elementwise.  A merged stripe holds all that is needed: its sum is
the count of the pair, its entries are the counts of the pair's extensions, and its largest entry tells
whether an extension makes the pair redundant.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.batches import map_columns, slices
from tripflow.session import work_dir

# Characters of text whose stripes a task builds at once, and bytes of text for each group of merged stripes.
SLICE_CHARS = 4_000_000
GROUP_BYTES = 12_000_000
# A word with this share of all words is hot; so there are at most as many hot words as this goes into one.
HOT_SHARE = 1 / 10_000

# Marks the end of a piece among its words; the byte occurs in no UTF-8 text.
_END = b"\xff"
_SPELLING = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + b".,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * _END)
# The stripes that one task sends to one group, as lists: ``words`` holds each word (and language) once, the other
# columns are places in it, and every stripe has its number of entries in ``sizes``.
_STRIPES = ("group long, words array<binary>, lang array<int>, first array<int>, second array<int>, cut array<boolean>, "
            "sizes array<int>, next array<int>, counts array<int>")
_MERGED = "lang string, first binary, second binary, total long, next array<binary>, counts array<long>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def pieces(text: bytes | None) -> list[bytes]:
    """The words of a text, with A-Z in lower case, and a mark after each piece."""
    return (text or b"").translate(_SPELLING).replace(_END, b" \xff ").split() + [_END]


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, word, n``: occurrences of every word in ``docs`` (``lang, text``, the text as bytes)."""
    def work(langs: list, texts: list) -> tuple:
        counts = defaultdict(Counter)
        for lang, text in zip(langs, texts):
            counts[lang].update(pieces(text))
        rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items() if word != _END]
        return tuple(zip(*rows)) or ([], [], [])

    return (map_columns(docs, "lang string, word binary, n long", lambda: work)
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


def _lists(values: pa.Array, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), values)


def _stripes_of(langs: list, texts: list, parts_of: dict, groups: int) -> list[pa.Array]:
    """The stripes of some texts, packed for the groups that merge them."""
    split = list(map(pieces, texts))
    names = sorted(set(langs))
    vocabulary = sorted(set(chain.from_iterable(split)) | {_END, *map(str.encode, names)})  # the mark sorts last
    place = {word: i for i, word in enumerate(vocabulary)}
    size, end = len(vocabulary), len(vocabulary) - 1
    words = np.fromiter(chain(map(place.__getitem__, chain.from_iterable(split)), (end, end)), np.int64)
    number = {lang: i for i, lang in enumerate(names)}
    lang = np.repeat([number[lang] for lang in langs], list(map(len, split)))
    del split, place
    at = np.flatnonzero((words[:-2] != end) & (words[1:-1] != end))
    pairs, pair = np.unique((lang[at] * size + words[at]) * size + words[at + 1], return_inverse=True)
    entries, counts = np.unique(pair * size + words[at + 2], return_counts=True)
    pair, following = entries // size, entries % size
    lang, first, second = pairs // size // size, pairs // size % size, pairs % size
    hashes = np.fromiter(map(crc32, vocabulary), np.uint64, size)
    # A stripe whose words are both hot is cut by the next word's hash, alike in every task.
    shares = np.array([parts_of.get((name, word), 1) for name in names for word in vocabulary], np.int64)
    parts = np.minimum(shares[lang * size + first], shares[lang * size + second])
    lang = np.array([bisect_left(vocabulary, name.encode()) for name in names], np.int64)[lang]
    part = hashes[following] % parts[pair].astype(np.uint64)
    group = ((hashes[lang] * _MIX + hashes[first]) * _MIX + hashes[second])[pair] + part
    group = ((group * _MIX >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)
    order = np.lexsort((part, pair, group)) if len(parts_of) else np.argsort(group, kind="stable")
    group, pair, part, following, counts = (x[order] for x in (group, pair, part, following, counts))
    stripe = np.flatnonzero(np.diff(pair, prepend=-1) | np.diff(part.astype(np.int64), prepend=-1) | np.diff(group, prepend=-1))
    key, of = pair[stripe], group[stripe]
    # The words of each group, and for each use of a word its place among them.
    uses = [of * size + lang[key], of * size + first[key], of * size + second[key], group * size + following]
    used = np.sort(np.concatenate(uses))
    used = used[np.flatnonzero(np.diff(used, prepend=-1))]
    sent, offsets = np.unique(used // size, return_index=True)
    start = np.zeros(groups, np.int64)
    start[sent] = offsets
    local = [pa.array((np.searchsorted(used, use) - start[own]).astype(np.int32)) for use, own in zip(uses, [of, of, of, group])]
    stripes, cells = np.searchsorted(of, sent), np.searchsorted(group, sent)
    sizes = np.diff(np.append(stripe, len(group)))
    return [pa.array(sent), _lists(pa.array(vocabulary, pa.binary()).take(pa.array(used % size)), offsets),
            *[_lists(column, stripes) for column in local[:3]], _lists(pa.array(parts[key] > 1), stripes),
            _lists(pa.array(sizes.astype(np.int32)), stripes), _lists(local[3], cells), _lists(pa.array(counts.astype(np.int32)), cells)]


def build_stripes(docs: DataFrame, parts_of: dict, groups: int) -> DataFrame:
    """The stripes of ``docs`` (``lang, text``, the text as bytes), several for the same pair of words.

    ``parts_of`` gives for hot words (language, word) the number of parts that their stripes are cut to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for start, end in slices(texts, SLICE_CHARS):
                yield pa.RecordBatch.from_arrays(
                    _stripes_of(langs[start:end], texts[start:end], parts_of, groups),
                    ["group", "words", "lang", "first", "second", "cut", "sizes", "next", "counts"])

    return docs.mapInArrow(run, _STRIPES)


def _merge(table: pa.Table, least: int) -> pa.Table:
    """Merge a group's stripes with the same key elementwise; entries under ``least`` only count towards the sum."""
    columns = {name: table[name].combine_chunks() for name in table.column_names if name != "group"}
    coded = columns["words"].flatten().dictionary_encode()
    words, code = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    offset = np.append(0, np.cumsum(columns["words"].value_lengths().to_numpy()))[:-1]

    def flat(name: str) -> np.ndarray:
        return columns[name].flatten().to_numpy(zero_copy_only=False)

    def codes(name: str) -> np.ndarray:
        return code[flat(name) + np.repeat(offset, columns[name].value_lengths().to_numpy())]

    size = len(words)
    langs, lang = np.unique(codes("lang"), return_inverse=True)
    keys, key = np.unique((lang * size + codes("first")) * size + codes("second"), return_inverse=True)
    entries, entry = np.unique(np.repeat(key, flat("sizes")) * size + codes("next"), return_inverse=True)
    merged = np.bincount(entry, flat("counts")).astype(np.int64)
    key_of, following = entries // size, entries % size
    totals = np.bincount(key_of, merged, len(keys)).astype(np.int64)
    whole = np.ones(len(keys), bool)
    whole[key[flat("cut")]] = False  # other parts may add to the sum
    kept = np.flatnonzero((totals >= least) | ~whole)
    # Whatever is often enough belongs to a pair that is, so the remaining entries follow the kept keys.
    often = (merged >= least) & (following != words.index(pa.scalar(_END, words.type)).as_py())
    starts = np.searchsorted(key_of[often], kept)
    keys = keys[kept]
    return pa.table({"lang": words.take(pa.array(langs[keys // size // size])).cast(pa.string()),
                     "first": words.take(pa.array(keys // size % size)), "second": words.take(pa.array(keys % size)),
                     "total": totals[kept], "next": _lists(words.take(pa.array(following[often])), starts),
                     "counts": _lists(pa.array(merged[often]), starts)})


def merge_stripes(stripes: DataFrame, least: int) -> DataFrame:
    """One stripe for each pair of words that occurs ``least`` times, with its sum and its frequent entries.

    A stripe that is cut to parts still has a row for each of them.
    """
    return stripes.groupBy("group").applyInArrow(lambda table: _merge(table, least), _MERGED)


def _kept(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to shared storage: it is read several times, and its size then decides how it is joined."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _score(a: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * a * a / (left * right))``, exact for counts up to 10^16."""
    a, left, right = (c.cast("decimal(16,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, least: int = 10, share: int = 50, most: int = 2000, lang_column: str = "lang",
                 text_column: str = "text") -> DataFrame:
    """The strongest phrases of two and three words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are cut at ``.,;:!?`` and line breaks, and A-Z count as lower case.  A phrase that occurs ``a``
    times, at least ``least``, is cut in two where its score is lowest (ties: the shorter first part): with
    parts that occur ``l`` and ``r`` times the score is ``floor(1000000 * a * a / (l * r))``.  A pair that at
    least ``share`` percent of the time belongs to one longer phrase is left out.  ``n`` is the number of
    words in the language.  ``most`` phrases are returned by score, then ``a``, then the phrase's bytes.

    Null texts are empty, a null language is ``und``, repeated rows count each time, other columns are
    ignored, and an empty table gives no phrases.
    """
    rows = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"),
                       F.col(text_column).cast("binary").alias("text"))
    words = _kept(count_words(rows), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    size, count = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0, words.agg(F.sum("n")).first()[0] or 0
    groups = max(1, -(-size // GROUP_BYTES))
    # At most 1 / HOT_SHARE words; each gets parts by its share of all words.
    hot = words.where(F.col("n") >= max(1, HOT_SHARE * count)).collect() if groups > 1 else []
    parts_of = {(r["lang"], bytes(r["word"])): -(-r["n"] * groups // count) for r in hot}
    stripes = _kept(merge_stripes(build_stripes(rows, parts_of, groups), least), "stripes")

    pairs = (stripes.groupBy("lang", "first", "second")
             .agg(F.sum("total").alias("a"), F.max(F.array_max("counts")).alias("extended")).where(F.col("a") >= least))
    triples = stripes.select("lang", "first", "second", F.explode(F.arrays_zip("next", "counts")).alias("entry")).select(
        "lang", "first", "second", F.col("entry.next").alias("third"), F.col("entry.counts").alias("a"))
    # The longest extension to the left: the same entries, by the pair that they end with.
    before = triples.groupBy("lang", F.col("second").alias("first"), F.col("third").alias("second")).agg(
        F.max("a").alias("preceded"))
    longer = F.greatest("extended", "preceded")
    alone = (pairs.join(before, ["lang", "first", "second"], "left")
             .where(longer.isNull() | (100 * longer < share * F.col("a"))))
    heads = pairs.select("lang", "first", "second", F.col("a").alias("head"))
    tails = pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("tail"))
    candidates = (triples.join(heads, ["lang", "first", "second"]).join(tails, ["lang", "second", "third"])
                  .select("lang", "first", F.col("third").alias("last"), "a", "head", "tail",
                          F.concat_ws(" ", *[F.col(c).cast("string") for c in ("first", "second", "third")]).alias("phrase"))
                  .unionByName(alone.select("lang", "first", F.col("second").alias("last"), "a", F.concat_ws(
                      " ", F.col("first").cast("string"), F.col("second").cast("string")).alias("phrase")),
                      allowMissingColumns=True))
    often = words.where(F.col("n") >= least)
    scored = (candidates.join(often.select("lang", F.col("word").alias("first"), F.col("n").alias("n_first")), ["lang", "first"])
              .join(often.select("lang", F.col("word").alias("last"), F.col("n").alias("n_last")), ["lang", "last"]))
    a, rest = F.col("a"), F.coalesce("tail", "n_last")
    early = F.struct(_score(a, F.col("n_first"), rest).alias("score"), F.lit(1).alias("k"), F.col("n_first").alias("l"),
                     rest.alias("r"))
    late = F.when(F.col("head").isNotNull(), F.struct(
        _score(a, F.coalesce("head", "a"), F.col("n_last")).alias("score"), F.lit(2).alias("k"), F.col("head").alias("l"),
        F.col("n_last").alias("r")))
    best = scored.select("lang", "phrase", "a", F.least(early, late).alias("cut")).select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n",
                                              F.col("score").cast("long"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
