"""The paged data source over file:// pages: reads until the first empty page of each endpoint."""

import os

import pytest

from tripflow.plans.api import feed_trips
from tripflow.plans.feed_load import IncompleteFeed, load_new_pages, loaded_pages
from tripflow.schemas import FEED_TRIPS
from tripflow.session import fresh_namespace
from tripflow.sources.paged_http import read_feed_pages


def write_pages(root, endpoint, bodies):
    folder = os.path.join(root, endpoint)
    os.makedirs(folder)
    for i, body in enumerate(bodies, start=1):
        if body is not None:
            with open(os.path.join(folder, f"{i}.json"), "w") as fh:
                fh.write(body)
    return "file://" + folder


def row(n):
    # A made-up feed object.
    return f'{{"vendor_name":"VTS","Trip_Pickup_DateTime":"2009-06-0{n} 10:00:00","Tip_Amt":{n}}}'


def test_reads_until_first_empty_page(spark, scratch_dir):
    a = write_pages(scratch_dir, "a", [f"[{row(1)}]", f"[{row(2)}]", "[]", f"[{row(4)}]"])
    b = write_pages(scratch_dir, "b", [f"[{row(5)},{row(6)}]"] + [f"[{row(7)}]"] * 9 + ["[]"])
    pages = read_feed_pages(spark, [a, b], url="{endpoint}/{page}.json", wave=4, chunk=2)
    fetched = sorted((r["endpoint"][-1], r["page"]) for r in pages.collect())
    assert ("a", 4) not in fetched and ("a", 3) in fetched and ("b", 11) in fetched
    trips = feed_trips(pages)
    assert trips.count() == 2 + 2 + 9


@pytest.mark.parametrize("bodies", [[f"[{row(1)}]", None, "[]"], [f"[{row(1)}]", "{broken", "[]"], [f"[{row(1)}]"] * 6],
                         ids=["missing page", "broken page", "no end"])
def test_incomplete_feeds_stop_the_job(spark, scratch_dir, bodies):
    feed = write_pages(scratch_dir, "a", bodies)
    with pytest.raises(ValueError):
        read_feed_pages(spark, [feed], url="{endpoint}/{page}.json", wave=4, chunk=2, max_page=6 if len(bodies) == 6 else 99)


def test_a_load_goes_on_where_it_stopped(spark, scratch_dir):
    namespace, _ = fresh_namespace(spark, "feed")
    table, url = f"{namespace}.rides", "{endpoint}/{page}.json"
    a = write_pages(scratch_dir, "a", [f"[{row(1)}]", f"[{row(2)},{row(2)}]"])
    b = write_pages(scratch_dir, "b", ["[]", f"[{row(9)}]"])
    with pytest.raises(IncompleteFeed):
        load_new_pages(spark, [a, b], table, url)
    assert spark.table(table).count() == 3
    os.remove(f"{scratch_dir}/a/1.json")  # a page that is loaded isn't asked for again
    for page, body in ((3, f"[{row(3)}]"), (4, "[]")):
        with open(f"{scratch_dir}/a/{page}.json", "w") as file:
            file.write(body)
    assert load_new_pages(spark, [a, b], table, url).count() == 4
    assert load_new_pages(spark, [a, b], table, url).count() == 4
    assert sorted((r.page, r.row_count, r.batch_id) for r in loaded_pages(spark, table).collect()) == [(1, 1, 0), (2, 2, 0), (3, 1, 1)]
    with pytest.raises(IncompleteFeed):
        load_new_pages(spark, [a, b], table, url, full_refresh=True)
    assert spark.table(table).count() == 0


def test_feeds_without_objects_or_with_stray_elements(spark):
    pages = spark.createDataFrame([("a", 1, "[]")], "endpoint string, page int, body string")
    assert feed_trips(pages).schema == FEED_TRIPS and feed_trips(pages).count() == 0
    with pytest.raises(ValueError, match="no objects"):
        feed_trips(spark.createDataFrame([("a", 1, f"[{row(1)}, 7]")], pages.schema))
