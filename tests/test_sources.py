"""Delimited-text readers and writers: separators, encodings, quoting and headers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adpulse.operators.airings import snapshot
from adpulse.plans import matching
from adpulse.plans.airings import snapshot_refresh
import pytest

from adpulse.sources.files import read_header_csv, read_headerless_csv, write_headerless_csv
from adpulse.sources.sinks import append_table, overwrite_partitions, read_back, replace_table
from adpulse.sources.tables import spread


def test_tab_separated_names_keep_commas(spark, scratch_dir):
    # Made-up market spellings, one per line, with unquoted commas inside names.
    path = os.path.join(scratch_dir, "names.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Vin Springs, VE\nPort  Lo Falls (BR)\n")
    rows = read_headerless_csv(spark, path, "name string", sep="\t").collect()
    assert [r[0] for r in rows] == ["Vin Springs, VE", "Port  Lo Falls (BR)"]


def test_latin1_and_quoted_fields_round_trip(spark, scratch_dir):
    # Made-up place rows with accents, commas, quotes and a line break inside a field.
    rows = [("Cañon City", 1, "Pueblo, CO"), ('Say "hi"', 2, None), ("Line\nbreak", 3, "  padded  ")]
    df = spark.createDataFrame(rows, "name string, key int, market string")
    path = os.path.join(scratch_dir, "latin1")
    write_headerless_csv(df, path, encoding="ISO-8859-1")
    back = read_headerless_csv(spark, path, "name string, key int, market string", encoding="ISO-8859-1", multiline=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    raw = b"".join(open(os.path.join(path, f), "rb").read() for f in os.listdir(path) if f.startswith("part-"))
    assert "ñ".encode("latin-1") in raw


def test_header_line_is_not_a_row(spark, scratch_dir):
    path = os.path.join(scratch_dir, "feed.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('id,sponsors\n"1","A, B"\n"2",""\n')
    rows = read_header_csv(spark, path, "id string, sponsors string").collect()
    assert [tuple(r) for r in rows] == [("1", "A, B"), ("2", None)]


def test_table_writes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    schema = "k string, day date, n long"
    df = spark.createDataFrame([("a", None, 1)], schema).selectExpr("k", "cast('2016-10-01' as date) day", "n")
    stored = replace_table(df, path, ["day"])
    assert stored.columns == ["k", "day", "n"]
    append_table(df, path, ["day"])
    assert read_back(spark, path, df.schema).count() == 2
    other = spark.createDataFrame([("b", None, 5)], schema).selectExpr("k", "cast('2016-10-02' as date) day", "n")
    overwrite_partitions(other, path, ["day"])
    assert sorted(tuple(r) for r in read_back(spark, path, df.schema).select("k", "n").collect()) == [
        ("a", 1), ("a", 1), ("b", 5)]
    replace_table(other, path, ["day"])
    assert [tuple(r) for r in read_back(spark, path, df.schema).select("k").collect()] == [("b",)]


def test_snapshot_refresh_from_feed_csv(spark, data_root, scratch_dir):
    folder = str(data_root / "odd")
    feed = spark.read.parquet(f"{folder}/ad_airings.parquet")
    crosswalk = spark.read.parquet(f"{folder}/market_crosswalk.parquet")
    csv_path, target = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "airings")
    (feed.coalesce(1).write.option("header", "true").option("quoteAll", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(csv_path))
    refreshed = snapshot_refresh(spark, csv_path, crosswalk, target)
    blank_to_null = feed.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in feed.columns])
    expected = snapshot(blank_to_null, crosswalk)
    assert sorted(map(tuple, refreshed.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    smaller = os.path.join(scratch_dir, "feed_small")
    feed.limit(10).coalesce(1).write.option("header", "true").csv(smaller)
    assert snapshot_refresh(spark, smaller, crosswalk, target).count() <= 10


def test_crosswalk_build_writes_a_loadable_csv(spark, data_root, scratch_dir):
    folder = str(data_root / "odd")
    built = matching.market_crosswalk_build(spark, folder).select("addata_dma", "masterdata_dma")
    csv_path = os.path.join(scratch_dir, "crosswalk_csv")
    write_headerless_csv(built, csv_path)
    # An empty spelling reads back as null, like every empty CSV field.
    expected = sorted((tuple(v if v != "" else None for v in r) for r in built.collect()), key=str)
    for _ in range(2):
        loaded = matching.load_crosswalk_file(spark, csv_path, os.path.join(scratch_dir, "crosswalk"))
        assert sorted(map(tuple, loaded.collect()), key=str) == expected


def test_spread_splits_copies_of_one_line(spark):
    # One made-up line repeated, read as a single partition.
    lines = spark.createDataFrame([("c00/1.tweets", '{"a": 1}')] * 800, "file_name string, value string").coalesce(1)
    assert spread(lines).rdd.getNumPartitions() == 1
    spark.conf.set("adpulse.scan.partitions", "4")
    try:
        spread_out = spread(lines)
        sizes = spread_out.rdd.glom().map(len).collect()
    finally:
        spark.conf.unset("adpulse.scan.partitions")
    assert sum(sizes) == 800
    assert len([s for s in sizes if s > 0]) > 1
    assert spread_out.columns == lines.columns


def test_backslash_escaped_fields(spark, scratch_dir):
    # Made-up lines of an export that escapes quotes with a backslash.
    lines = [r'"say \"hi\"","a,b"', r'"plain","c\\"', ',"x"']
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{scratch_dir}/escaped")
    rows = read_headerless_csv(spark, f"{scratch_dir}/escaped", "a string, b string", escape="\\").collect()
    assert {tuple(r) for r in rows} == {('say "hi"', "a,b"), ("plain", "c\\"), (None, "x")}


def test_failed_write_leaves_the_old_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "safe")
    for partition_by in ([], ["day"]):
        own = f"{path}{len(partition_by)}"
        replace_table(spark.createDataFrame([("a", 1), ("b", 2)], "day string, n int"), own, partition_by)
        broken = spark.range(100, numPartitions=4).selectExpr("'a' AS day", "CASE WHEN id = 99 THEN raise_error('stop') ELSE 3 END AS n")
        with pytest.raises(Exception, match="stop"):
            replace_table(broken, own, partition_by)
        old = read_back(spark, own, broken.schema)
        assert sorted(tuple(r) for r in old.collect()) == [("a", 1), ("b", 2)]
        # Partitions that are gone, and even all rows, leave the table.
        assert [tuple(r) for r in replace_table(spark.createDataFrame([("b", 2)], broken.schema), own, partition_by).collect()] == [("b", 2)]
        assert replace_table(spark.createDataFrame([], broken.schema), own, partition_by).count() == 0
        assert replace_table(spark.createDataFrame([], broken.schema), f"{own}_new", partition_by).count() == 0
