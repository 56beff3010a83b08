"""CSV files read in blocks give the rows that Spark's own reader gives."""

import random

import pytest
from pyspark.sql import functions as F

from marquee.session import fresh_folder
from marquee.sources import files
from marquee.sources.files import ORDER_FILE, ORDER_ROW, scan_csv, scan_csv_flag_corrupt

# Fields made up for the test, also malformed ones: stray quotes, text after a closing quote, a byte that isn't UTF-8.
FIELDS = ["\udcff", "é", "", "a", "long word", '5" disc', 'end"', '""', '"q"', '"a,b"', '"two\nlines"', '"\n"', '"say ""hi"""', '"""\n,"""', '"x" y', " ", ' "z"', '"a\n\n,b\n"']


@pytest.fixture
def blocks(spark, monkeypatch):
    """Every file counts as large, and blocks are so small that most records are cut."""
    monkeypatch.setattr(files, "LARGE_CSV_BYTES", 0)
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_blocks_give_the_rows_of_whole_files(spark, blocks, monkeypatch, end):
    pick, folder = random.Random(5), fresh_folder(spark, "blocks")
    for name in "ab":
        lines = ["n,x,y,z"] + [",".join([str(i), *pick.choices(FIELDS, k=pick.choice([3, 3, 3, 2, 4]))]) for i in range(1500)]
        lines[700] = '700,"' + "far\n" * 1200 + '",y,z'
        lines[900] = ""
        with open(f"{folder}/{name}.csv", "w", newline="", encoding="utf-8", errors="surrogateescape") as f:
            f.write("\n".join(lines).replace("\n", end))
    got = scan_csv(spark, folder, ordered=True)
    flagged = scan_csv_flag_corrupt(spark, folder, ["n", "x", "y", "z"])
    assert got.rdd.getNumPartitions() > 8
    n_corrupt = flagged.where("corrupt").count()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1499")
    rows = [tuple(r)[:4] for r in got.orderBy(ORDER_FILE, ORDER_ROW).collect()]
    corrupt = sorted(map(str, flagged.collect()))
    monkeypatch.setattr(files, "LARGE_CSV_BYTES", 1 << 40)
    whole = scan_csv(spark, folder, ordered=True)
    assert rows == [tuple(r)[:4] for r in whole.orderBy(ORDER_FILE, ORDER_ROW).collect()] and len(rows) > 2900
    assert corrupt == sorted(map(str, scan_csv_flag_corrupt(spark, folder, ["n", "x", "y", "z"]).collect()))
    assert n_corrupt == sum("corrupt=True" in row for row in corrupt) > 0
    assert whole.where(F.length("x") > 4000).count() == 2
