"""The command-line runner writes a job's result."""

import os

from tests.conftest import tables
from tripflow.__main__ import JOBS, main
from tripflow.session import RECOMMENDED_CONF


def test_runner_writes_the_result(spark, scratch_dir):
    # The runner applies its settings to the shared session; put them back afterwards.
    saved = {k: spark.conf.get(k, None) for k in RECOMMENDED_CONF}
    out = os.path.join(scratch_dir, "zero_fares")
    try:
        main(["zero_fare_count", "--tables", tables(), "--output", out])
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert spark.read.parquet(out).columns == ["zero_fare_trips"]


def test_runner_lists_the_table_jobs():
    assert {"build_trip_warehouse", "monthly_zone_revenue", "load_paged_api"} <= set(JOBS)
