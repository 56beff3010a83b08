"""The pass over the processed sources against DuckDB SQL, and its laws."""

import pytest
from pyspark.sql import functions as F

from marquee.plans import sanity
from marquee.session import fresh_folder
from marquee.sources.files import scan_parquet_ordered
from oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_outcomes(spark, request, which):
    folder, out = request.getfixturevalue(which), fresh_folder(spark, "sanity")
    report = sanity.sources_sanity_pass(spark, folder, out)
    assert_same(report, duck(folder), sanity.SOURCES_SANITY_PASS_SQL)
    again = sanity.sanity_pass({s: scan_parquet_ordered(spark, f"{out}/clean/{s}") for s in sanity.SOURCE_ORDER}, fresh_folder(spark, "again"))
    assert {r.outcome for r in again.collect()} == {"clean"}
    apart = sum(spark.read.parquet(f"{out}/quarantine/{s}").count() for s in sanity.SOURCE_ORDER)
    assert apart == report.where("outcome <> 'clean'").agg(F.sum("n_rows")).first()[0]
