"""Materialisation of DataFrames as tables and files.

Tables are Parquet catalog tables inside a namespace whose location is a
shared folder.  Incremental writers never overwrite a table that the same plan
reads: they compute the new content of the touched partitions into a staging
table first, then swap those partitions in with a dynamic partition overwrite.
Partitions that an interval replacement leaves empty are cleared with a static
``INSERT OVERWRITE`` of no rows.  One writer per table at a time; a swap is
atomic per partition, not across partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.joins import broadcast_if_small
from tripflow.session import checkpointed
from tripflow.sources.monthly import wider_type


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if it is missing (optionally rooted at a shared folder)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(namespace)}{where}")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_table_as(df: DataFrame, table: str, partition_by: Sequence[str] = (),
                    cluster_by: Sequence[str] = ()) -> None:
    """Create or replace ``table`` with the rows of ``df``.

    ``cluster_by`` sorts rows within each written file so Parquet row-group
    statistics can skip data on those columns.
    """
    if partition_by:
        # Gathers each partition's rows in few tasks and splits large partitions, so
        # the number of files follows the data and not the number of tasks.
        df = df.hint("rebalance", *partition_by)
    if cluster_by:
        df = df.sortWithinPartitions(*partition_by, *cluster_by)
    # saveAsTable in overwrite mode drops and recreates the table, so every
    # old partition goes; no writer option is stored with the table.
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def external_table(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Name files as a table without copying them; dropping the table leaves the files."""
    spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")
    spark.sql(f"CREATE TABLE {quote(table)} USING {fmt} LOCATION '{path}'")
    return spark.table(table)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Name a model without materialising it; readers recompute it from its inputs."""
    df.createOrReplaceTempView(name)
    return df


def append_table(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Add rows; the first write creates the table.  A rerun adds the rows again.

    New columns are added to the table, absent ones are null.  A column whose
    type is wider than the table's raises TypeError, as its values might not fit.
    """
    spark = df.sparkSession
    if table_exists(spark, table):
        held = {f.name.lower(): f.dataType for f in spark.table(table).schema.fields}
        for f in df.schema.fields:
            kind = held.get(f.name.lower(), f.dataType)
            if kind != f.dataType and wider_type(kind, f.dataType) != kind:
                raise TypeError(f"{f.name} is {f.dataType.simpleString()}, but {kind.simpleString()} in {table}")
        add_new_columns(spark, table, df)
        align_to(df, table).write.insertInto(table)
    else:
        writer = df.write.format("parquet").mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite)."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.select(*spark.table(table).columns).write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def _sql_literal(value) -> str:
    if value is None:
        raise ValueError("a partition value cannot be null here")
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("'", "\\'") + "'"


# The partition that holds the rows of one batch of a stream.
BATCH = "batch_id"


def write_batch(rows: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write the rows of a stream's batch; a batch that runs again replaces what it wrote before.

    So a job that dies between writing and committing a batch leaves no row twice after its restart.  The rows
    lie in partitions of their own (``batch_id``, after ``partition_by``), and a batch that runs again must
    give rows for the same partitions.  Each checkpoint needs its own table, as a new one counts from 0.
    """
    spark, rows = rows.sparkSession, rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
    if not table_exists(spark, table):
        rows.limit(0).write.format("parquet").partitionBy(*partition_by, BATCH).saveAsTable(table)
    add_new_columns(spark, table, rows)
    overwrite_partitions(align_to(rows, table), table)


def clear_partitions(spark: SparkSession, table: str, columns: str | Sequence[str], values: Sequence) -> None:
    """Empty the given partitions of ``table`` (static overwrite with no rows).

    ``values`` has a value for each partition, or a tuple if there are several partition columns.
    """
    columns = [columns] if isinstance(columns, str) else list(columns)
    cols = [c for c in spark.table(table).columns if c not in columns]
    nothing = ", ".join(f"CAST(NULL AS {spark.table(table).schema[c].dataType.simpleString()}) AS `{c}`"
                        for c in cols)
    for v in values:
        named = zip(columns, v if isinstance(v, tuple) else (v,))
        spark.sql(f"INSERT OVERWRITE TABLE {quote(table)} PARTITION "
                  f"({', '.join(f'`{c}` = {_sql_literal(x)}' for c, x in named)}) SELECT {nothing} WHERE false")


def _staging_name(table: str) -> str:
    return f"{table}__staging_{uuid.uuid4().hex[:10]}"


def _swap_in(new_content: DataFrame, table: str) -> str:
    """Write ``new_content`` to a staging table, then overwrite the matching partitions of ``table``.

    Returns the staging table's name; the caller drops it when done.
    """
    spark = new_content.sparkSession
    staging = _staging_name(table)
    create_table_as(new_content.select(*spark.table(table).columns), staging,
                    partition_by=partition_columns(spark, table))
    overwrite_partitions(spark.table(staging), table)
    return staging


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")


@contextmanager
def staged_table(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """The rows of ``df`` kept as a table beside ``table``, in compressed columns, until the block ends."""
    staging = _staging_name(table)
    create_table_as(df, staging, partition_by=partition_by)
    try:
        yield df.sparkSession.table(staging)
    finally:
        drop_table(df.sparkSession, staging)


def add_new_columns(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Widen ``table`` with the columns of ``df`` that it lacks; old rows read them as null."""
    have = {c.lower() for c in spark.table(table).columns}
    new = [f for f in df.schema.fields if f.name.lower() not in have]
    if new:
        spec = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {quote(table)} ADD COLUMNS ({spec})")


def partition_filter(columns: Sequence[str], values: Sequence[tuple]) -> Column:
    """A predicate selecting the listed partitions; Spark prunes the scan with it."""
    if len(columns) == 1:
        return F.col(columns[0]).isin([v[0] for v in values])
    cond = F.lit(False)
    for v in values:
        term = F.lit(True)
        for c, x in zip(columns, v):
            term = term & (F.col(c) == F.lit(x))
        cond = cond | term
    return cond


def align_to(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the table's columns in the table's order; columns it lacks are null."""
    schema = df.sparkSession.table(table).schema
    have = {c.lower(): c for c in df.columns}
    return df.select(*[(F.col(f"`{have[f.name.lower()]}`") if f.name.lower() in have else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in schema.fields])


def existing_partitions(spark: SparkSession, table: str, columns: Sequence[str],
                        candidates: Sequence[tuple]) -> set[tuple]:
    """Which candidate partitions already hold files, answered from the partition listing alone."""
    previous = spark.conf.get("spark.sql.optimizer.metadataOnly")
    spark.conf.set("spark.sql.optimizer.metadataOnly", "true")
    try:
        rows = (spark.table(table).where(partition_filter(columns, candidates))
                .select(*columns).distinct().collect())
    finally:
        spark.conf.set("spark.sql.optimizer.metadataOnly", previous)
    return {tuple(r) for r in rows}


def merge_into(batch: DataFrame, table: str, key: str, partition_by: Sequence[str],
               materialised: bool = False) -> None:
    """Upsert ``batch`` into ``table`` on ``key``; the first run creates the table.

    ``key`` must determine the partition (true for trip_id and the pickup month,
    since the key contains the pickup time).  The batch is checkpointed once
    (unless the caller passes one already ``materialised``).
    Partitions new to the table are written directly; only partitions that
    already hold rows are read, merged and swapped in through a staging table.
    New batch columns are added to the table and are null for old rows.
    """
    spark = batch.sparkSession
    if not table_exists(spark, table):
        create_table_as(batch, table, partition_by=partition_by)
        return
    add_new_columns(spark, table, batch)
    if not materialised:
        batch = checkpointed(batch)
    # Partition values only: bounded by the number of partitions the batch touches.
    touched = [tuple(r) for r in batch.select(*partition_by).distinct().collect()]
    if not touched:
        return
    existing = existing_partitions(spark, table, partition_by, touched)
    fresh = [p for p in touched if p not in existing]
    if fresh:
        overwrite_partitions(align_to(batch.where(partition_filter(partition_by, fresh)), table), table)
    if existing:
        merging = batch.where(partition_filter(partition_by, sorted(existing)))
        old = spark.table(table).where(partition_filter(partition_by, sorted(existing)))
        kept = old.join(merging.select(key), key, "left_anti")
        drop_table(spark, _swap_in(kept.unionByName(align_to(merging, table)), table))


def replace_range(new_rows: DataFrame, table: str, ts: str, start: Column, end: Column,
                  partition_col: str, partition_values: Sequence) -> None:
    """Replace the rows with ``start <= ts < end`` by ``new_rows``; rows outside survive.

    ``start`` and ``end`` are literal columns of the grain of ``ts`` (timestamp
    or date).  ``partition_values`` lists the partitions that the range
    overlaps.  Partitions without files take the new rows directly; in the
    others, rows outside the range are carried over, the new rows are added
    through a staging table, and partitions left with no rows are emptied.
    """
    spark = new_rows.sparkSession
    in_range = (F.col(ts) >= start) & (F.col(ts) < end)
    fresh = new_rows.where(in_range)
    if not table_exists(spark, table):
        create_table_as(fresh, table, partition_by=[partition_col])
        return
    touched = list(partition_values)
    existing = {v[0] for v in existing_partitions(spark, table, [partition_col], [(v,) for v in touched])}
    new_parts = [v for v in touched if v not in existing]
    if new_parts:
        # Partitions without files take the new rows directly: nothing to carry over or clear.
        overwrite_partitions(align_to(fresh.where(F.col(partition_col).isin(new_parts)), table), table)
    if not existing:
        return
    kept_parts = sorted(existing)
    old = spark.table(table).where(F.col(partition_col).isin(kept_parts))
    carried = old.where(~in_range | F.col(ts).isNull())
    incoming = align_to(fresh.where(F.col(partition_col).isin(kept_parts)), table)
    staging = _swap_in(carried.unionByName(incoming), table)
    # Partition values only: bounded by the number of partitions the range overlaps.
    written = {r[0] for r in spark.table(staging).select(partition_col).distinct().collect()}
    clear_partitions(spark, table, partition_col, [v for v in kept_parts if v not in written])
    drop_table(spark, staging)


def replace_partitions(new_rows: DataFrame, table: str, values: Sequence) -> None:
    """Give the partitions ``values`` of ``table`` exactly the rows of ``new_rows``; all others keep their files.

    Partitions without new rows are emptied.  ``new_rows`` is read twice and must not come from ``table``;
    the table has one partition column.
    """
    spark, (column,) = new_rows.sparkSession, partition_columns(new_rows.sparkSession, table)
    new_rows = new_rows.where(F.col(column).isin(list(values)))
    overwrite_partitions(align_to(new_rows, table), table)
    # Partition values only: no more than the caller listed.
    filled = {row[0] for row in new_rows.select(column).distinct().collect()}
    held = existing_partitions(spark, table, [column], [(v,) for v in values])
    clear_partitions(spark, table, column, [v for v, in sorted(held) if v not in filled])


def replace_by_key(batch: DataFrame, table: str, key: str) -> None:
    """Delete every row whose ``key`` occurs in the batch, then insert the batch.

    The table must be partitioned by ``key`` so that the delete is a partition
    overwrite; repeated keys in the target are all removed.  Raises ValueError
    for any other layout, where an overwrite would take rows of other keys.
    """
    if partition_columns(batch.sparkSession, table) != [key]:
        raise ValueError(f"{table} is not partitioned by {key} alone")
    overwrite_partitions(batch, table)


def replace_matching(batch: DataFrame, table: str, key: Column) -> None:
    """Delete every row whose ``key`` occurs in the batch, then insert the batch, whatever the table's layout.

    ``key`` is computed from columns that both have; rows where it is null match nothing.  Only partitions with
    a matching or a new row are rewritten, the files of all others stay.  A table without partitions is
    rewritten whole.  Applying a batch again changes nothing.
    """
    spark, parts = batch.sparkSession, partition_columns(batch.sparkSession, table)
    batch, held = checkpointed(align_to(batch, table)), spark.table(table)
    keys = broadcast_if_small(batch.select(key.alias("_key")).where("_key is not null").distinct())
    if not parts:
        staging = _staging_name(table)
        create_table_as(held.withColumn("_key", key).join(keys, "_key", "left_anti").select(held.columns).unionByName(batch), staging)
        spark.table(staging).write.mode("overwrite").insertInto(table)
        drop_table(spark, staging)
        return
    matching = held.withColumn("_key", key).join(keys, "_key", "left_semi").select(*parts)
    # Partition values only: no more than the table has partitions.
    touched = [tuple(row) for row in matching.unionByName(batch.select(*parts)).distinct().collect()]
    if touched:
        old = held.where(partition_filter(parts, touched)).withColumn("_key", key)
        staging = _swap_in(old.join(keys, "_key", "left_anti").select(held.columns).unionByName(batch), table)
        written = {tuple(row) for row in spark.table(staging).select(*parts).distinct().collect()}
        clear_partitions(spark, table, parts, [values for values in touched if values not in written])
        drop_table(spark, staging)


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 100_000,
               properties: dict[str, str] | None = None, num_partitions: int | None = None) -> None:
    """Drop and recreate ``table`` in a JDBC database, inserting in batches of ``batch_size`` rows.

    ``num_partitions`` caps the number of concurrent connections.
    """
    writer = (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("truncate", "false"))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
