"""Writers: merges with new columns, interval replacement, key reloads, conversion reruns and file layouts."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.columns import ntz_literal
from tripflow.session import fresh_namespace
from tripflow.sinks import writers as W
from tripflow.sinks.layouts import csv_to_parquet, land_raw, write_n_files
from tripflow.sources.files import read_csv_by_name, read_csv_tolerant, read_csv_typed, read_parquet_by_name, uncompressed_sizes
from tripflow.sources.monthly import read_monthly_files


@pytest.fixture()
def namespace(spark, scratch_dir):
    name = f"t_{uuid.uuid4().hex[:8]}"
    W.ensure_namespace(spark, name, os.path.join(scratch_dir, name))
    return name


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_merge_updates_inserts_and_adds_columns(spark, namespace):
    table = f"{namespace}.t"
    target = spark.createDataFrame([("a", 1, "m1"), ("b", 2, "m1")], "k string, v int, p string")
    W.merge_into(target, table, "k", ["p"])
    batch = spark.createDataFrame([("b", 20, "m1", "x"), ("c", 3, "m2", "y")], "k string, v int, p string, extra string")
    W.merge_into(batch, table, "k", ["p"])
    assert rows(spark.table(table), "k", "v", "extra") == [("a", 1, None), ("b", 20, "x"), ("c", 3, "y")]
    W.merge_into(batch, table, "k", ["p"])
    assert spark.table(table).count() == 3


def test_merge_leaves_untouched_partitions(spark, namespace):
    table = f"{namespace}.t"
    W.merge_into(spark.createDataFrame([("a", 1, "m1"), ("z", 9, "m9")], "k string, v int, p string"), table, "k", ["p"])
    W.merge_into(spark.createDataFrame([("a", 5, "m1")], "k string, v int, p string"), table, "k", ["p"])
    assert rows(spark.table(table), "k", "v") == [("a", 5), ("z", 9)]


def test_replace_range_keeps_rest_of_day_and_empties_range(spark, namespace):
    table = f"{namespace}.staged"
    def trips(times):
        return (spark.createDataFrame([(dt.datetime.fromisoformat(t),) for t in times], "ts timestamp_ntz")
                .withColumn("day", F.to_date("ts")))
    W.create_table_as(trips(["2024-03-10 05:00:00", "2024-03-10 07:00:00", "2024-03-10 12:00:00"]), table,
                      partition_by=["day"])
    lo, hi = ntz_literal("2024-03-10 06:00:00"), ntz_literal("2024-03-10 12:00:00")
    W.replace_range(trips([]), table, "ts", lo, hi, "day", [dt.date(2024, 3, 10)])
    assert [r[0].hour for r in spark.table(table).orderBy("ts").collect()] == [5, 12]
    W.create_table_as(trips(["2024-03-11 07:00:00"]), table, partition_by=["day"])
    W.replace_range(trips([]), table, "ts", ntz_literal("2024-03-11 00:00:00"), ntz_literal("2024-03-12 00:00:00"),
                    "day", [dt.date(2024, 3, 11)])
    assert spark.table(table).count() == 0


def test_replace_by_key_removes_repeated_keys(spark, namespace):
    table = f"{namespace}.raw"
    W.create_table_as(spark.createDataFrame([(1, "f1"), (1, "f1"), (2, "f2")], "v int, f string"), table,
                      partition_by=["f"])
    W.replace_by_key(spark.createDataFrame([(7, "f1")], "v int, f string"), table, "f")
    W.replace_by_key(spark.createDataFrame([(7, "f1")], "v int, f string"), table, "f")
    assert rows(spark.table(table), "v", "f") == [(2, "f2"), (7, "f1")]


def test_append_twice_doubles_rows(spark, namespace):
    table = f"{namespace}.raw"
    df = spark.createDataFrame([(1,)], "v int")
    W.append_table(df, table)
    W.append_table(df, table)
    assert spark.table(table).count() == 2


def test_n_files_are_even(spark, scratch_dir):
    listing = write_n_files(spark.range(1000).withColumn("s", F.lit("x")), os.path.join(scratch_dir, "n"), 4)
    counts = [r["row_count"] for r in listing.collect()]
    assert len(counts) == 4 and sum(counts) == 1000 and all(200 <= c <= 300 for c in counts)


def test_csv_to_parquet_drops_bad_lines_and_skips_done_months(spark, scratch_dir):
    src = os.path.join(scratch_dir, "yellow_tripdata_2024-03.csv")
    os.makedirs(src)
    # Made-up rows: two good lines, one with a non-numeric id and one with an extra field.
    with open(os.path.join(src, "part.csv"), "w") as fh:
        fh.write("VendorID,PULocationID,fare\n1,10,2.5\n2,11,3.0\n1,abc,1.0\n1,12,1.0,extra\n")
    schema = spark.createDataFrame([], "VendorID bigint, PULocationID bigint, fare double").schema
    root = os.path.join(scratch_dir, "parquet")
    first = csv_to_parquet(spark, {"yellow": [src]}, {"yellow": schema}, root)
    assert [tuple(r) for r in first.collect()] == [("yellow", 2024, 3, 2)]
    assert csv_to_parquet(spark, {"yellow": [src]}, {"yellow": schema}, root).count() == 0
    assert spark.read.parquet(root).count() == 2


def test_land_raw_counts_by_file_month(spark, scratch_dir):
    raw = spark.createDataFrame([(1, "green_tripdata_2024-01.parquet"), (2, "green_tripdata_2024-01.parquet"),
                                 (3, "green_tripdata_2024-02.parquet")], "v int, source_file string")
    root = os.path.join(scratch_dir, "landing")
    got = sorted(tuple(r) for r in land_raw(raw, root).collect())
    assert got == [("green", 2024, 1, 2), ("green", 2024, 2, 1)]
    names = [f for _, _, fs in os.walk(root) for f in fs if f.startswith("part-")]
    assert names and all(n.endswith(".csv.gz") for n in names)
    assert spark.read.option("header", True).csv(root).count() == 3


def test_parquet_by_name_widens_and_fills(spark, scratch_dir):
    a, b = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    spark.createDataFrame([(1, 5)], "x bigint, y bigint").write.parquet(a)
    spark.createDataFrame([(2.5,)], "x double").write.parquet(b)
    files = [os.path.join(d, f) for d in (a, b) for f in os.listdir(d) if f.endswith(".parquet")]
    df = read_parquet_by_name(spark, files, order=["x", "y"])
    assert df.schema["x"].dataType.simpleString() == "double"
    assert sorted(tuple(r) for r in df.collect()) == [(1.0, 5), (2.5, None)]


def test_uncompressed_sizes_count_newlines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "f.csv")
    with open(path, "w") as fh:
        fh.write("ab\ncde\n")
    assert uncompressed_sizes(spark, path).first()["uncompressed_bytes"] == 7


def test_seed_keeps_na_texts(spark, scratch_dir):
    from tripflow.schemas import ZONES
    from tripflow.sources.files import load_seed
    path = os.path.join(scratch_dir, "zones.csv")
    with open(path, "w") as fh:
        fh.write('locationid,borough,zone,service_zone\n264,"Unknown","NV","N/A"\n265,"N/A","NA","N/A"\n')
    rows = sorted(tuple(r) for r in load_seed(spark, path, ZONES).collect())
    assert rows == [(264, "Unknown", "NV", "N/A"), (265, "N/A", "NA", "N/A")]


def test_uncompressed_sizes_of_gzip_files(spark, scratch_dir):
    import gzip
    path = os.path.join(scratch_dir, "yellow_tripdata_2024-01.csv.gz")
    with gzip.open(path, "wt") as fh:
        fh.write("a,b\n1,2\n")
    assert uncompressed_sizes(spark, path).first()["uncompressed_bytes"] == 8


def test_typed_csv_binds_by_name(spark, scratch_dir):
    from pyspark.sql import types as T
    from tripflow.sources.files import read_csv_typed
    path = os.path.join(scratch_dir, "t.csv")
    with open(path, "w") as fh:
        fh.write("b,when,a\n2.5,2024-03-10 02:30:00,7\n,,\n")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.DoubleType()),
                           T.StructField("when", T.TimestampNTZType())])
    rows = read_csv_typed(spark, path, schema).collect()
    assert tuple(rows[0]) == (7, 2.5, dt.datetime(2024, 3, 10, 2, 30)) and tuple(rows[1]) == (None, None, None)


def test_replace_range_fills_a_new_partition_directly(spark, namespace):
    table = f"{namespace}.staged"
    def trips(times):
        return (spark.createDataFrame([(dt.datetime.fromisoformat(t), 1) for t in times], "ts timestamp_ntz, v int")
                .withColumn("day", F.to_date("ts")))
    W.create_table_as(trips(["2024-03-10 05:00:00"]), table, partition_by=["day"])
    W.replace_range(trips(["2024-03-11 07:00:00", "2024-03-11 08:00:00", "2024-03-12 01:00:00"]), table, "ts",
                    ntz_literal("2024-03-11 00:00:00"), ntz_literal("2024-03-12 00:00:00"), "day",
                    [dt.date(2024, 3, 11)])
    got = sorted(r[0].isoformat() for r in spark.table(table).select("ts").collect())
    assert got == ["2024-03-10T05:00:00", "2024-03-11T07:00:00", "2024-03-11T08:00:00"]


def test_appends_keep_columns_in_either_order(spark, namespace):
    one = spark.createDataFrame([(1, "a")], "n bigint, x string")
    two = spark.createDataFrame([(2, 0.5)], "n bigint, y double")
    rows = []
    for order in ((one, two), (two, one)):
        table = f"{namespace}.appended_{len(rows)}"
        for df in order:
            W.append_table(df, table)
        rows.append(sorted(spark.table(table).select("n", "x", "y").collect()))
    assert rows[0] == rows[1] == [(1, "a", None), (2, None, 0.5)]
    with pytest.raises(TypeError):
        W.append_table(spark.createDataFrame([(1.5,)], "n double"), table)


def test_replace_by_key_refuses_other_layouts(spark, namespace):
    W.create_table_as(spark.createDataFrame([(1, "f1"), (2, "f2")], "v int, f string"), f"{namespace}.flat")
    with pytest.raises(ValueError):
        W.replace_by_key(spark.createDataFrame([(7, "f1")], "v int, f string"), f"{namespace}.flat", "f")


def test_files_do_not_multiply_with_tasks(spark, namespace):
    rows = spark.range(20_000).selectExpr("id", "cast(id % 5 as int) as part")
    W.create_table_as(rows.repartition(32), f"{namespace}.few_files", partition_by=["part"])
    assert len(spark.table(f"{namespace}.few_files").inputFiles()) <= 10


def test_landed_rows_read_back_unchanged(spark, scratch_dir):
    name = "fhv_tripdata_2024-01.parquet"
    raw = spark.createDataFrame([(" B1 ", name), ("", name), (None, name), ("x,y", name)], "base string, source_file string")
    counts = land_raw(raw, f"{scratch_dir}/landed")
    # Spark's reader takes an empty text for a null unless it is given another name.
    back = (spark.read.option("header", True).option("emptyValue", "<empty>").csv(f"{scratch_dir}/landed")
            .replace("<empty>", "").select("base", "source_file"))
    assert counts.first()["row_count"] == 4
    assert sorted(map(str, back.collect())) == sorted(map(str, raw.collect()))


def test_csv_columns_are_bound_by_name(spark, scratch_dir):
    for i, text in enumerate(("a,b\n1,x\n2,y,z\nq,w\n", "b,a\nx,3\n")):
        with open(f"{scratch_dir}/{i}.csv", "w") as file:
            file.write(text)
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    rows = read_csv_tolerant(spark, [f"{scratch_dir}/{i}.csv" for i in range(2)], schema).select("a", "b").collect()
    assert sorted(map(tuple, rows)) == [(1, "x"), (3, "x")]
    with open(f"{scratch_dir}/2.csv", "w") as file:
        file.write("a,b\n1.5,x\n")
    with pytest.raises(Exception, match="no whole number"):
        read_csv_typed(spark, f"{scratch_dir}/2.csv", schema).collect()


def test_monthly_files_with_drifting_types(spark, scratch_dir):
    for month, kind in ((1, "bigint"), (2, "double")):
        (spark.sql(f"select cast({month} as {kind}) as passenger_count, 1L as VendorID").coalesce(1).write
         .parquet(f"{scratch_dir}/yellow_tripdata_2024-0{month}.parquet"))
    rows = read_monthly_files(spark, scratch_dir, "2024-01-01", "2024-02-01")
    assert dict(rows.dtypes)["passenger_count"] == "double" and rows.count() == 2


def test_csv_types_are_inferred_by_header_name(spark, scratch_dir):
    # Made-up files: other column orders, a line with a field too many, and codes that only look like numbers.
    for name, text in (("a", "n,code,at\n1,1d,2024-01-01 00:00:00\n9,9,9,9\n"), ("b", "at,code,n\n,2d,2.5\n")):
        with open(f"{scratch_dir}/{name}.csv", "w") as file:
            file.write(text)
    found = read_csv_by_name(spark, [f"{scratch_dir}/a.csv", f"{scratch_dir}/b.csv"]).drop("_file")
    assert dict(found.dtypes) == {"n": "double", "code": "string", "at": "timestamp_ntz"}
    assert rows(found, "n", "code") == [(1.0, "1d"), (2.5, "2d")]


def test_rows_are_replaced_by_key_in_any_layout(spark, scratch_dir):
    rows = [(1, "a ", "x"), (2, "A", "y"), (3, "b", "x"), (4, None, "y"), (5, "b", "z"), (6, "a", "w")]
    schema, key = "id int, base string, part string", F.upper(F.trim("base"))
    batch = spark.createDataFrame([(7, "A", "x"), (8, "A", "v"), (7, "A", "x")], schema)
    for parts in ([], ["part"]):
        table = f"{fresh_namespace(spark, 'replace')[0]}.trips"
        W.create_table_as(spark.createDataFrame(rows, schema), table, partition_by=parts)
        untouched = {r[0] for r in spark.table(table).where("part = 'z'").select(F.input_file_name()).collect()}
        for _ in range(2):
            W.replace_matching(batch, table, key)
            assert sorted(r.id for r in spark.table(table).collect()) == [3, 4, 5, 7, 7, 8]
        if parts:
            assert {r[0] for r in spark.table(table).where("part = 'z'").select(F.input_file_name()).collect()} == untouched


def test_a_batch_written_again_replaces_its_rows(spark):
    table = f"{fresh_namespace(spark, 'batches')[0]}.events"
    for batch_id, values in ((0, [1, 2]), (1, [3]), (1, [3]), (0, [1, 2])):
        W.write_batch(spark.createDataFrame([(v, v % 2) for v in values], "v int, odd int"), table, batch_id, ["odd"])
    W.write_batch(spark.createDataFrame([(9, 0, "new")], "v int, odd int, more string"), table, 2, ["odd"])
    assert {(r.v, r.more) for r in spark.table(table).collect()} == {(1, None), (2, None), (3, None), (9, "new")}
    assert spark.table(table).count() == 4


def test_short_lines_stay_and_quotes_hide_separators(spark, scratch_dir):
    with open(f"{scratch_dir}/a.csv", "w") as file:
        file.write('a,b,c\n1,x\n2,"y,z",4\n3,"u,v,w"\n4,x,5,\n5\n')
    rows = read_csv_by_name(spark, f"{scratch_dir}/a.csv").select("a", "b", "c").collect()
    assert sorted(row.a for row in rows) == [1, 2, 3, 5]
    assert {row.a: row.c for row in rows} == {1: None, 2: 4, 3: None, 5: None}


def test_later_months_may_widen_inferred_types(spark, scratch_dir):
    root, lines = f"{scratch_dir}/parquet", {1: "1,5", 2: "1.5,6", 3: "2,n/a", 4: "3,7"}
    for month, line in lines.items():
        path = f"{scratch_dir}/green_tripdata_2024-0{month}.csv"
        with open(path, "w") as file:
            file.write(f"distance,zone\n{line}\n")
        assert [tuple(row) for row in csv_to_parquet(spark, {"green": [path]}, None, root).collect()] == [("green", 2024, month, 1)]
        rows = spark.read.parquet(root).select("month", "distance", "zone").orderBy("month").collect()
        assert [float(row.distance) for row in rows] == [1.0, 1.5, 2.0, 3.0][:month]
        assert [str(row.zone) for row in rows] == ["5", "6", "n/a", "7"][:month]


def test_landed_times_keep_their_microseconds(spark, scratch_dir):
    raw = spark.sql("select timestamp_ntz'2024-01-01 01:01:01.123456' as at, 'fhv_tripdata_2024-01.parquet' as source_file")
    land_raw(raw, f"{scratch_dir}/landed")
    assert "01:01:01.123456" in spark.read.option("header", True).option("inferSchema", False).csv(f"{scratch_dir}/landed").first()["at"]


def test_n_files_are_even_if_many_tasks_have_few_rows(spark, scratch_dir):
    for rows in (40, 3):
        spread = spark.range(0, rows, 1, rows).withColumn("s", F.lit("x"))
        listing = write_n_files(spread, os.path.join(scratch_dir, f"n{rows}"), 4).collect()
        assert sorted((r["row_count"] for r in listing), reverse=True) == ([10] * 4 if rows == 40 else [1] * 3)


def test_inferred_types_hold_every_value(spark, scratch_dir):
    path = os.path.join(scratch_dir, "types.csv")
    with open(path, "w") as fh:  # made-up values at the edges of each type
        fh.write("whole,number,time,mixed,suffix,none\n +7 ,1e3,2024,2024-01-02,1d,\n-12,.5,2024-1-2 03:04:05,12,2,\n")
    types = dict(read_csv_by_name(spark, path).dtypes)
    assert [types[c] for c in ("whole", "number", "time", "mixed", "suffix", "none")] == [
        "bigint", "double", "timestamp_ntz", "string", "string", "string"]
