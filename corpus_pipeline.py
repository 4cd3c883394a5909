"""Clean a corpus for training in five stages, each written to shared storage before the next begins.

Toxic documents go, one document of each group of near copies stays, passages that an earlier document
holds are cut, personal data is masked, and what is left is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.packing import pack_documents
from tripflow.llm.personal_data import find_personal_data
from tripflow.llm.repeated_passages import remove_repeated_passages
from tripflow.llm.simhash import near_duplicates
from tripflow.llm.toxicity import score_toxicity
from tripflow.session import work_dir

# Each row's own key, as ids may be repeated or null.  The first stage adds it, in the order of the table's rows.
KEY = "corpus_row_key"


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with their keys; those that have none are written first, so that rows keep theirs if read again."""
    if KEY in docs.columns:
        return docs
    path = work_dir(spark, "keyed")
    docs.withColumn(KEY, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _with_text(changed: DataFrame, text: Column, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed``, which has all but the texts, with new texts and their lengths."""
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return changed.select(*[new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def _others(docs: DataFrame) -> Column:
    """All columns but the text as one, so that their names can't clash with those of an operator."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are predicted to be toxic."""
    rows = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    scored = score_toxicity(rows, spark.read.parquet(f"{sf_dir}/labels.parquet"), keep=("row",))
    return scored.where("predicted = 0").select("row.*").withColumn(KEY, F.monotonically_increasing_id())


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    docs = _keyed(spark, docs)
    copies = near_duplicates(docs, id_column=KEY).where("doc_id != component_id")
    return docs.join(copies.select(F.col("doc_id").alias(KEY)), KEY, "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 13 words and more that an earlier document holds."""
    docs = _keyed(spark, docs)
    cut = remove_repeated_passages(docs.select(KEY, "text", _others(docs)), id_column=KEY, layout=True, keep=("row",))
    return _with_text(cut.select("kept", "row.*"), F.col("kept"), docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with its kind."""
    found = find_personal_data(docs.select("doc_id", "text", _others(docs)), keep=("row",))
    return _with_text(found.select("masked", "row.*"), F.col("masked"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences; each piece names its document's row and the file with its text."""
    docs = _keyed(spark, docs)
    packed = pack_documents(docs.select(F.col(KEY).alias("doc_id"), "text")).withColumnRenamed("doc_id", KEY)
    return docs.select(KEY, "doc_id", F.input_file_name().alias("text_file")).join(packed, KEY)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables.

    Returns the pieces of training sequences; ``text_file`` is the Parquet file that holds a piece's cleaned
    text, in the row with the same ``corpus_row_key``.
    """
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
