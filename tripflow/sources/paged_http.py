"""Reading numbered pages of a JSON feed with a Python data source.

The page count of each endpoint is unknown, but Spark plans input partitions
up front.  ``fetch_pages`` therefore reads in waves: each wave is one
Spark read whose partitions are (endpoint, page range) chunks fetched by the
executors; a chunk stops at its first empty page.  After each wave the driver
learns only which endpoints met an empty page (one small grouped result) and
plans the next wave for the others.  Pages after an endpoint's first empty
page are discarded downstream by ``pages_before_first_empty``.  A page that is
missing or broken before that page, or an endpoint that never ends, is an error.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Iterator, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tripflow.session import work_dir
from tripflow.sources.paged_feed import first_ends

PAGE_SCHEMA = "endpoint string, page int, body string"
DEFAULT_URL = "{endpoint}?page={page}"


class PageChunk(InputPartition):
    def __init__(self, endpoint: str, first: int, last: int):
        super().__init__((endpoint, first, last))
        self.endpoint, self.first, self.last = endpoint, first, last


def fetch(url: str, timeout: float = 60.0) -> str | None:
    """The page body, or None when the page does not exist."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.read().decode("utf-8")
    except (FileNotFoundError, urllib.error.URLError) as err:
        missing = isinstance(err, FileNotFoundError) or isinstance(getattr(err, "reason", None), FileNotFoundError)
        if missing or getattr(err, "code", None) == 404:
            return None
        raise


def ends_chunk(body: str | None) -> bool:
    """Whether later pages of a chunk needn't be fetched: this one is missing or an empty array."""
    return body is None or body.strip().replace(" ", "") == "[]"


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.starts = json.loads(options["starts"])
        self.pages = int(options.get("pages", "64"))
        self.last = int(options["last"])
        self.chunk = int(options.get("chunk", "8"))
        self.url = options.get("url", DEFAULT_URL)

    def partitions(self) -> Sequence[InputPartition]:
        chunks = []
        for endpoint, first in self.starts.items():
            end = min(first + self.pages - 1, self.last)
            chunks += [PageChunk(endpoint, page, min(page + self.chunk - 1, end)) for page in range(first, end + 1, self.chunk)]
        return chunks

    def read(self, partition: PageChunk) -> Iterator[tuple]:
        for page in range(partition.first, partition.last + 1):
            body = fetch(self.url.format(endpoint=partition.endpoint, page=page))
            yield (partition.endpoint, page, body)
            if ends_chunk(body):
                return


class PagedFeedSource(DataSource):
    """``spark.read.format("paged_json")``: ``pages`` pages of each endpoint from its start (JSON object ``starts``)."""

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedFeedReader(self.options)


def fetch_pages(spark: SparkSession, starts: Mapping[str, int], url: str = DEFAULT_URL, wave: int = 64, chunk: int = 8,
                max_page: int = 100_000) -> tuple[DataFrame, dict[str, str]]:
    """Fetch each endpoint's pages from its start up to and including its first empty page.

    Returns the pages, and for endpoints that came to no end the reason.  Each wave is written to the shared
    folder, so pages are fetched once even though later steps read them again.
    """
    spark.dataSource.register(PagedFeedSource)
    active, failed, folder = dict(starts), {}, work_dir(spark, "feed-pages")
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(f"{folder}/wave=0")
    for number in count(1):
        for endpoint in [e for e, first in active.items() if first > max_page]:
            failed[endpoint] = f"no empty page among the first {max_page}"
            del active[endpoint]
        if not active:
            return spark.read.schema(PAGE_SCHEMA).parquet(f"{folder}/wave=*"), failed
        path = f"{folder}/wave={number}"
        (spark.read.format("paged_json").option("starts", json.dumps(active)).option("pages", wave).option("last", max_page)
         .option("chunk", chunk).option("url", url).load().write.parquet(path))
        # One small row for each endpoint.
        for row in first_ends(spark.read.schema(PAGE_SCHEMA).parquet(path)).collect():
            if row["broken"] is not None and (row["empty"] is None or row["broken"] < row["empty"]):
                failed[row["endpoint"]] = f"page {row['broken']} is missing or not a JSON array"
            if row["endpoint"] in failed or row["empty"] is not None:
                del active[row["endpoint"]]
        active = {endpoint: first + wave for endpoint, first in active.items()}


def read_feed_pages(spark: SparkSession, endpoints: Sequence[str], url: str = DEFAULT_URL, wave: int = 64,
                    chunk: int = 8, max_page: int = 100_000) -> DataFrame:
    """Fetch every endpoint's pages up to and including its first empty page.

    Raises ValueError if a page before the first empty one is missing or no JSON array, or if an endpoint is
    still active at ``max_page``.
    """
    pages, failed = fetch_pages(spark, dict.fromkeys(endpoints, 1), url, wave, chunk, max_page)
    if failed:
        raise ValueError(f"feed is incomplete: {dict(list(failed.items())[:5])}")
    return pages
