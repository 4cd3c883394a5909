"""File layouts: landing raw files by month, converting CSV to Parquet, day-partitioned copies, n-file rewrites."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.columns import FILE_NAME_PATTERN, file_month, file_service, file_year
from tripflow.schemas import EXACT_TIMES
from tripflow.session import checkpointed, work_dir
from tripflow.sources.files import list_files, read_csv_by_name, read_csv_tolerant
from tripflow.sources.monthly import wider_type


def with_file_month(df: DataFrame, name_col) -> DataFrame:
    """Add service, year and month parsed from a monthly file name such as yellow_tripdata_2024-03."""
    return (df.withColumn("service", file_service(name_col))
            .withColumn("year", file_year(name_col))
            .withColumn("month", file_month(name_col)))


def land_raw(raw: DataFrame, root: str, file_col: str = "source_file", compression: str = "gzip") -> DataFrame:
    """Write raw rows unchanged as CSV under ``root/service=/year=/month=`` of the file that delivered them.

    Service, year and month come from the file name, so late rows stay with
    their file.  Files get the codec's extension (``.csv.gz``).  Returns the rows
    of each (service, year, month) below ``root``, counted from the landed files.
    """
    tagged = with_file_month(raw, F.col(file_col))
    (tagged.write.mode("append").option("header", True).option("compression", compression)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).options(**EXACT_TIMES)
     .partitionBy("service", "year", "month").csv(root))
    return (raw.sparkSession.read.option("header", True).csv(root)
            .groupBy("service", "year", "month").agg(F.count(F.lit(1)).alias("row_count")))


def converted_months(spark: SparkSession, root: str) -> DataFrame:
    """(service, year, month) already present below a Parquet root; empty when the root is missing."""
    schema = "service string, year int, month int"
    if list_files(spark, root).limit(1).count() == 0:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).select("service", "year", "month").distinct()


def _with_held_types(new: DataFrame, folder: str) -> DataFrame:
    """``new`` with the column types of the Parquet ``folder`` that it will join, so that the folder stays readable.

    Types come from the data, so a later month may need a wider one: months already there are then
    rewritten with it.  Numbers widen to double, everything else to text.
    """
    spark = new.sparkSession
    if list_files(spark, folder).limit(1).count() == 0:
        return new
    held, types = spark.read.parquet(folder), {}
    before = {f.name: f.dataType for f in held.schema.fields}
    for f in new.schema.fields:
        try:
            types[f.name] = wider_type(before.get(f.name, f.dataType), f.dataType)
        except TypeError:
            types[f.name] = T.StringType()
    if any(types.get(name, kind) != kind for name, kind in before.items()):
        wide = held.select(*[F.col(f"`{c}`").cast(types.get(c, before[c])).alias(c) for c in held.columns])
        (checkpointed(wide).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "month").parquet(folder))
    return new.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in new.columns])


def csv_to_parquet(spark: SparkSession, sources: Mapping[str, Sequence[str]],
                   schemas: Mapping[str, T.StructType] | None, root: str) -> DataFrame:
    """Convert monthly CSV files to Parquet under ``root/service=/year=/month=``.

    ``sources`` maps a service to its CSV paths; service, year and month come
    from each file's path.  Months already converted are skipped, lines that
    do not parse are dropped, and the result lists each converted month with
    the number of Parquet rows written (counted from the written files).
    """
    # Months already converted, fixed before writing (bounded by the number of months).
    done_rows = [tuple(r) for r in converted_months(spark, root).collect()]
    done = spark.createDataFrame(done_rows, "service string, year int, month int")
    for service, paths in sources.items():
        # Files of finished months are not opened.
        paths = [p for p in paths if not any(f"{s}_tripdata_{y:04d}-{m:02d}" in p for s, y, m in done_rows)]
        if not paths:
            continue
        rows = read_csv_tolerant(spark, paths, schemas[service]) if schemas else read_csv_by_name(spark, paths)
        if not schemas:
            rows = _with_held_types(rows, f"{root}/service={service}")
        new = with_file_month(rows, F.regexp_extract(F.col("_file"), FILE_NAME_PATTERN, 0)).drop("_file")
        new.write.mode("append").partitionBy("service", "year", "month").parquet(root)
    if list_files(spark, root).limit(1).count() == 0:
        return spark.createDataFrame([], "service string, year int, month int, row_count bigint")
    out = spark.read.parquet(root).join(F.broadcast(done), ["service", "year", "month"], "left_anti")
    return out.groupBy("service", "year", "month").agg(F.count(F.lit(1)).alias("row_count"))


def write_partitioned_by_day(df: DataFrame, path_or_table: str, ts: str, cluster_by: Sequence[str] = (),
                             day_col: str = "trip_date", as_table: bool = True) -> None:
    """Copy rows into day partitions of ``ts`` with rows sorted by ``cluster_by`` inside each day.

    Rows are range-partitioned on (day, cluster columns, ``ts``, a hash of the
    row), so each task writes a contiguous slice and even a day, a day's
    vendor or a single timestamp holding a third of all rows is split across
    tasks; the sort lets Parquet row-group statistics skip data on the cluster
    columns.
    """
    dated = df.withColumn(day_col, F.to_date(ts))
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    laid_out = (dated.repartitionByRange(day_col, *cluster_by, ts, spread)
                .sortWithinPartitions(day_col, *cluster_by))
    writer = laid_out.write.mode("overwrite").format("parquet").partitionBy(day_col)
    if as_table:
        writer.saveAsTable(path_or_table)
    else:
        writer.save(path_or_table)


def write_n_files(df: DataFrame, path: str, n: int) -> DataFrame:
    """Rewrite ``df`` as exactly ``n`` Parquet files of about equal size; list them.

    Each task deals its rows to ``n`` parts in turn.  The parts are kept as compressed Parquet until one task
    each writes them to their files, so that task reads far less than the rows would take in a shuffle.
    Returns (file_name, row_count, size_mib).
    """
    spark, parts = df.sparkSession, work_dir(df.sparkSession, "parts")
    # The row's number within its task; tasks start at different parts, so many small ones are even too.
    turn = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + F.spark_partition_id()
    (df.withColumn("_part", (turn % n).cast("int")).write.partitionBy("_part").option("compression", "zstd").parquet(parts))
    dealt = spark.read.schema(T.StructType([*df.schema.fields, T.StructField("_part", T.IntegerType())])).parquet(parts)
    files = [dealt.where(F.col("_part") == i).drop("_part").coalesce(1) for i in range(n)]
    # A union of single partitions would else be one partition, and so one file.
    setting = "spark.sql.unionOutputPartitioning"
    previous = spark.conf.get(setting, "true")
    spark.conf.set(setting, "false")
    try:
        reduce(DataFrame.union, files).write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(setting, previous)
    sizes = list_files(spark, path).select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "length")
    counts = (spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file_name"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    return (counts.join(sizes, "file_name", "inner")
            .select("file_name", "row_count", F.round(F.col("length") / F.lit(1048576.0), 2).alias("size_mib")))
