"""File readers: typed, inferred and tolerant CSV; Parquet bound by column name; seeds; file listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tripflow.sources.monthly import concat_by_name, scans_by_schema, side_by_side

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Types that a column of text may turn out to hold, tried in this order, each with a look that its values have.  A cast
# that fails costs far more than a look, so only texts with the look are cast.
_INFERRED = {"bigint": r"^[\x00-\x20\x7f]*[+-]?[0-9]+[\x00-\x20\x7f]*$",
             "double": r"^\s*[+-]?[0-9.]+([eE][+-]?[0-9]+)?\s*$",
             "timestamp_ntz": r"^[\x00-\x20\x7f]*[+-]?[0-9]{4,}([\x00-\x20\x7f]*$|-)"}


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_csv_typed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                   timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """CSV with a header, columns bound by name and cast to the declared types.

    A reader schema binds by position, so every column is first read as text;
    each declared column is then cast by name (an empty field is null).
    Timestamps are parsed as wall-clock values.  Casts are strict.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(_paths(paths))
    by_lower = {c.lower(): c for c in raw.columns}
    out = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        text = F.nullif(F.col(f"`{src}`"), F.lit(""))
        if isinstance(f.dataType, T.TimestampNTZType):
            value = F.to_timestamp_ntz(text, F.lit(timestamp_format))
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
            number = text.cast(T.DecimalType(38, 10))
            value = F.when(text.isNull() | (number == F.floor(number)), number.cast(f.dataType)).otherwise(
                F.raise_error(F.concat(F.lit(f"{f.name} is no whole number: "), text)).cast(f.dataType))
        else:
            value = text.cast(f.dataType)
        out.append(value.alias(f.name))
    return raw.select(*out)


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str], sampling_ratio: float = 1.0) -> DataFrame:
    """CSV with a header and column types inferred from (a share of) the data."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("samplingRatio", sampling_ratio).csv(_paths(paths)))


def _too_long(line: Column, columns: int) -> Column:
    """Whether a CSV line has more fields than the header has columns; separators within quotes don't count."""
    bare = F.regexp_replace(line, r'"(?:\\.|[^"\\])*"', "")
    return F.coalesce(F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) >= columns, F.lit(False))


def _text_lines(spark: SparkSession, paths: str | Sequence[str]) -> list[DataFrame]:
    """The lines of CSV files as text columns, one scan for all files with the same header.

    Lines with more fields than the header are left out; a shorter line has nulls at its end.  ``_file`` is
    the path of a line's file.
    """
    def header(path: str) -> str:
        line = spark.read.text(path).first()  # one line of each file
        return line[0] if line else ""

    groups: dict[str, list[str]] = {}
    for path, line in zip(_paths(paths), side_by_side(header, _paths(paths))):
        groups.setdefault(line, []).append(path)
    scans = []
    for group in groups.values():
        columns = spark.read.option("header", True).csv(group).columns
        text = T.StructType([T.StructField(c, T.StringType()) for c in (*columns, "_broken")])
        scans.append(spark.read.schema(text).option("header", True).option("enforceSchema", True)
                     .option("columnNameOfCorruptRecord", "_broken").csv(group)
                     .select("*", F.col("_metadata.file_path").alias("_file"))
                     .where(~_too_long(F.col("_broken"), len(columns))).drop("_broken"))
    return scans


def read_csv_tolerant(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """CSV bound to the declared columns by header name; lines that do not parse are dropped.

    Files may order their columns differently: files with equal headers are one
    scan.  A line is dropped if it has more fields than the header or a value that does not fit its type.
    A declared column that a file or a short line lacks is null.
    """
    frames = []
    for lines in _text_lines(spark, paths):
        names = {c.lower(): c for c in lines.columns}
        fields = {f.name: F.nullif(F.col(f"`{names[f.name.lower()]}`"), F.lit("")) if f.name.lower() in names
                  else F.lit(None).cast("string") for f in schema.fields}
        values = {f.name: F.try_to_timestamp(fields[f.name], F.lit(TIMESTAMP_FORMAT)).cast(f.dataType)
                  if isinstance(f.dataType, T.TimestampType) else fields[f.name].try_cast(f.dataType) for f in schema.fields}
        sound = F.lit(True)
        for name, value in values.items():
            sound = sound & (fields[name].isNull() | value.isNotNull())
        frames.append(lines.where(sound).select(*[v.alias(n) for n, v in values.items()], "_file"))
    return concat_by_name(frames)


def read_csv_by_name(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """CSV bound by header name, with types inferred from all values; ``_file`` names each row's file.

    A column is bigint, double or a wall-clock timestamp if all its values are, else text; empty text is
    null.  Lines with more fields than their header are dropped before types are inferred; shorter ones
    lack their last values.
    """
    frames = [lines.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in lines.columns])
              for lines in _text_lines(spark, paths)]
    texts = concat_by_name(frames)
    columns = [c for c in texts.columns if c != "_file"]
    # Tested as one column of values, whose code stays small enough to be compiled.
    values = texts.select(F.posexplode(F.array(*[F.col(f"`{c}`") for c in columns])).alias("place", "value")).where("value is not null")
    fits = [F.every(F.when(F.col("value").rlike(look), F.col("value").try_cast(kind)).isNotNull()).alias(kind)
            for kind, look in _INFERRED.items()]
    found = {row["place"]: row for row in values.groupBy("place").agg(*fits).collect()}  # one row for each column
    kinds = [next((kind for kind in _INFERRED if i in found and found[i][kind]), "string") for i in range(len(columns))]
    return texts.select(*[F.col(f"`{c}`").cast(kind).alias(c) for c, kind in zip(columns, kinds)], "_file")


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A small lookup CSV with header and declared types.

    Only an empty field is null; texts such as 'NA', 'N/A' and 'NV' stay text.
    """
    return spark.read.schema(schema).option("header", True).csv(path)


def list_files(spark: SparkSession, root: str, glob: str = "*.parquet") -> DataFrame:
    """Files below ``root`` matching ``glob``: (path, length).  Only metadata is read, not contents.

    A missing ``root`` lists no files.
    """
    try:
        return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
                .option("recursiveFileLookup", "true").load(root).select("path", "length"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], "path string, length bigint")


def file_sizes(spark: SparkSession, root: str, glob: str = "*.parquet") -> DataFrame:
    """Size of each matching file in MiB, two decimals."""
    return list_files(spark, root, glob).select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.round(F.col("length") / F.lit(1048576.0), 2).alias("size_mib"))


def uncompressed_sizes(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Bytes of each text file after decompression: line bytes plus one newline per line.

    The count is one too high for a file whose last line lacks its newline.
    """
    lines = spark.read.option("lineSep", "\n").text(_paths(paths))
    return (lines.groupBy(F.col("_metadata.file_path").alias("file_path"))
            .agg(F.sum(F.octet_length("value") + 1).cast("bigint").alias("uncompressed_bytes"))
            .select(F.regexp_extract("file_path", r"([^/]+)$", 1).alias("file_name"), "file_path",
                    "uncompressed_bytes"))


def read_parquet_by_name(spark: SparkSession, paths: str | Sequence[str],
                         order: Sequence[str] | None = None) -> DataFrame:
    """Read Parquet files or folders whose columns drift, binding columns by name.

    Paths are grouped by their schema; each group is one scan; the groups are
    then unioned by name.  A column missing from a file is null there and
    integer columns stored as double in other files widen to double.
    """
    return concat_by_name(scans_by_schema(spark, _paths(paths)), order)


def parquet_files(spark: SparkSession, root: str) -> list[str]:
    """Paths of the Parquet data files below ``root`` (a listing, bounded by the number of files)."""
    return sorted(r.path for r in list_files(spark, root).select("path").collect())
