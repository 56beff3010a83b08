"""Column summaries and conversion losses against DuckDB SQL, and quartiles of many values."""

import random

import pytest
from pyspark.sql import functions as F

from marquee.operators.stats import box_outliers, box_summary
from marquee.plans import columns
from marquee.session import fresh_folder
from oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(columns.numeric_column_summary_job, columns.NUMERIC_COLUMN_SUMMARY_SQL),
                                     (columns.ingest_conversion_loss_job, columns.INGEST_CONVERSION_LOSS_SQL)], ids=["summary", "loss"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_lost_values_are_listed(spark, odd):
    path = f"{fresh_folder(spark, 'lost')}/table"
    report = columns.ingest_conversion_loss_job(spark, odd, path)
    lost = spark.read.parquet(path)
    assert "unknown" in {r["value"] for r in lost.where("column_name = 'budget'").collect()}
    listed = {tuple(r) for r in lost.groupBy("source", "column_name").agg(F.sum("n_rows")).collect()}
    assert listed == {(r.source, r.column_name, r.n_lost) for r in report.collect() if r.n_lost}


def test_quartiles_do_not_depend_on_how_values_are_ranked(spark):
    """Groups of one value, of many distinct values, and of one value on most rows; a null group counts too."""
    r = random.Random(3)
    rows = [(g, r.gauss(0, 50) if g != "one" else 4.0) for g in ["one", None, *"abbbbbbb"] for _ in range(300)]
    rows += [("a", 1.5)] * 2000 + [("single", -3.25), ("nothing", None)] + [("b", 1e6)] * 3
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    for summary in (box_summary, box_outliers):
        few, many = (sorted(summary(df, ["g"], "v", few_values=n).collect(), key=str) for n in (10**6, 0))
        assert len(few) == len(many) > 3
        for a, b in zip(few, many):
            assert all(x == y if isinstance(x, str) or x is None else abs(x - y) < 1e-9 * max(1, abs(x)) for x, y in zip(a, b)), (a, b)
    whole = box_summary(df, [], "v", few_values=0).first()
    assert whole.n == sum(v is not None for _, v in rows)
