"""A stored message topic as a stream: Parquet files read by offset, each topic partition in offset order.

Spark's file stream remembers files, not offsets, and promises no order within a partition.  This source keeps
the next offset of each topic partition in the query's checkpoint, as a broker subscription does.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tripflow.schemas import MESSAGE_SCHEMA

FORMAT = "topic_files"
# Offsets of one topic partition that a task reads, so that it can put them in order in memory.
TASK_OFFSETS = 1_000_000


@dataclass
class OffsetRange(InputPartition):
    """Offsets ``first`` to ``end`` (exclusive) of a topic partition, which lie in ``files``."""

    partition: int
    first: int
    end: int
    files: tuple[str, ...]


def _spans(file: pq.ParquetFile) -> dict[int, tuple[int, int]]:
    """The first and last offset of each topic partition in a file, from its footer where that is clear."""
    found: dict[int, tuple[int, int]] = {}
    names = [file.metadata.schema.column(i).name for i in range(file.metadata.num_columns)]
    at, offset_at = names.index("msg_partition"), names.index("msg_offset")
    for group in range(file.metadata.num_row_groups):
        part, offsets = (file.metadata.row_group(group).column(i).statistics for i in (at, offset_at))
        if part and offsets and part.has_min_max and offsets.has_min_max and part.min == part.max:
            spans = [(part.min, offsets.min, offsets.max)]
        else:
            table = file.read_row_group(group, columns=["msg_partition", "msg_offset"]).group_by("msg_partition")
            ends = table.aggregate([("msg_offset", "min"), ("msg_offset", "max")])
            spans = zip(*(ends[c].to_pylist() for c in ("msg_partition", "msg_offset_min", "msg_offset_max")))
        for partition, first, last in spans:
            before = found.get(partition, (first, last))
            found[partition] = (min(first, before[0]), max(last, before[1]))
    return found


class TopicStreamReader(DataSourceStreamReader):
    """Plans batches by offset: ``{partition: next offset}``."""

    def __init__(self, options: dict):
        path = options["path"]
        self.files, self.root = fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
        self.start = options.get("startingoffsets", "latest")
        if self.start not in ("earliest", "latest"):
            raise ValueError(f"startingOffsets is {self.start!r}, not earliest or latest")
        self.most = int(options.get("maxoffsetspertrigger", 0))
        self.spans: dict[str, dict[int, tuple[int, int]]] = {}
        self.position: dict[str, int] | None = None

    def _look(self) -> dict[int, tuple[int, int]]:
        """The first and last offset of every topic partition; a file's footer is read once."""
        info = self.files.get_file_info(self.root)
        found = [info] if info.is_file else self.files.get_file_info(fs.FileSelector(self.root, recursive=True))
        for file in found:
            if file.is_file and file.path.endswith(".parquet") and file.path not in self.spans:
                with self.files.open_input_file(file.path) as opened:
                    self.spans[file.path] = _spans(pq.ParquetFile(opened))
        ends: dict[int, tuple[int, int]] = {}
        for spans in self.spans.values():
            for partition, (first, last) in spans.items():
                before = ends.get(partition, (first, last))
                ends[partition] = (min(first, before[0]), max(last, before[1]))
        return ends

    def initialOffset(self) -> dict:
        ends = self._look()
        self.position = {str(p): first if self.start == "earliest" else last + 1 for p, (first, last) in ends.items()}
        return self.position

    def latestOffset(self) -> dict:
        if self.position is None:
            self.initialOffset()  # a new query: a restarted one plans its last batch again before it asks for more
        ends = {str(p): span for p, span in self._look().items()}
        limit = self.most or sys.maxsize
        return {p: min(last + 1, max(first, self.position.get(p, first)) + limit) for p, (first, last) in ends.items()}

    def partitions(self, start: dict, end: dict) -> list[OffsetRange]:
        self._look()
        self.position, tasks = dict(end), []
        for name, stop in end.items():
            partition = int(name)
            held = {file: spans[partition] for file, spans in self.spans.items() if partition in spans}
            # A topic partition that appears later is read from its first message.
            begin = start.get(name, min((first for first, _ in held.values()), default=stop))
            for first in range(begin, stop, TASK_OFFSETS):
                until = min(stop, first + TASK_OFFSETS)
                files = tuple(file for file, span in held.items() if span[0] < until and span[1] >= first)
                if files:
                    tasks.append(OffsetRange(partition, first, until, files))
        return tasks

    def read(self, partition: OffsetRange) -> Iterator[pa.RecordBatch]:
        offset = pc.field("msg_offset")
        wanted = (pc.field("msg_partition") == partition.partition) & (offset >= partition.first) & (offset < partition.end)
        names = [field.split()[0] for field in MESSAGE_SCHEMA.split(", ")]
        rows = ds.dataset(list(partition.files), filesystem=self.files).to_table(columns=names, filter=wanted)
        at = rows.schema.get_field_index("publish_time")
        rows = rows.set_column(at, "publish_time", rows["publish_time"].cast(pa.timestamp("us", "UTC")))
        yield from rows.sort_by("msg_offset").to_batches(max_chunksize=10_000)


class TopicFiles(DataSource):
    """The data source; options are those of ``read_topic``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return MESSAGE_SCHEMA

    def streamReader(self, schema) -> TopicStreamReader:
        return TopicStreamReader({key.lower(): value for key, value in self.options.items()})


def read_topic(spark: SparkSession, path: str, start: str = "latest", most: int | None = None) -> DataFrame:
    """Stream the messages stored below ``path``, a Parquet file or a folder that may still receive files.

    A new query starts at the ``earliest`` or ``latest`` offset; a restarted one goes on from its checkpoint,
    whatever ``start`` says.  ``most`` limits the offsets that a batch takes of each topic partition.  Offsets
    grow within a topic partition and may have gaps; a file that arrives later holds later offsets.  Paths are
    those that PyArrow opens: local ones and addresses of object stores and HDFS.
    """
    spark.dataSource.register(TopicFiles)
    reader = spark.readStream.format(FORMAT).option("path", path).option("startingOffsets", start)
    return (reader.option("maxOffsetsPerTrigger", most) if most else reader).load()
