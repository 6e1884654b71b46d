"""Plans that must not shuffle or read more than their job needs."""

from __future__ import annotations

from pyspark.sql import functions as F

from keelson import jobs
from keelson.functions.cleanse import fold
from keelson.operators import lookups as LK
from keelson.plans import pipeline as P
from keelson.plans import reports as R
from keelson.sources.tables import work_folder


def test_members_are_planned_with_their_measured_size(spark, sf0001):
    wh = P.Warehouse(spark, sf0001, work_folder(spark))
    names = [fold(F.col(c)).alias(n) for c, n in ((LK.LOOKUP, "_l"), (LK.TYP_NAME, "_n"))]
    wh.known_from = wh.lookups().select(*names, F.lit(None).cast("date").alias(LK.KNOWN_FROM)).distinct()
    size = int(wh.dated_lookups()._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    assert size < 2**20


def scans(frame) -> int:
    return frame._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet")


def test_difference_of_batches_reads_staging_once(spark, sf0001):
    assert scans(jobs.batch_to_batch_diff(spark, sf0001)) == 1


def test_expected_rows_read_staging_once(spark, sf0001):
    staging, control = jobs._staging(spark, sf0001), jobs._t(spark, sf0001, "etl_control")
    assert scans(R.expected_rows(staging, control)) == 2  # one of each table


def test_allowances_are_cleaned_once_per_value(spark, sf0001):
    plan = jobs.lenient_allowances(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 3  # one for each of the three columns
