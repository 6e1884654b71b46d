"""Ingest of delivered extract files."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from keelson.sources.staging import DeliveryRejected, ingest
from keelson.sources.tables import TableStore, work_folder


def store(spark):
    return TableStore(spark, work_folder(spark), {})


def test_two_deliveries_keep_every_row(spark, sf0001):
    delivered = spark.read.parquet(f"{sf0001}/job_app_extract.parquet")
    st = store(spark)
    ingest(delivered, st, "staging")
    twice = ingest(delivered, st, "staging")
    assert twice.count() == 2 * delivered.count()
    assert twice.columns == delivered.columns
    one_day = twice.where(F.col("SourceExtractedDate") == "2024-01-31")
    assert "PartitionFilters" in one_day._jdf.queryExecution().executedPlan().toString()


def test_column_names_match_ignoring_case(spark, sf0001):
    delivered = spark.read.parquet(f"{sf0001}/job_app_extract.parquet").withColumnRenamed("ReqID", "REQID")
    assert ingest(delivered, store(spark), "staging").count() == delivered.count()


def test_missing_or_extra_column_is_rejected_before_writing(spark, sf0001):
    delivered = spark.read.parquet(f"{sf0001}/job_app_extract.parquet")
    st = store(spark)
    with pytest.raises(DeliveryRejected):
        ingest(delivered.drop("OfferBase"), st, "staging")
    with pytest.raises(DeliveryRejected):
        ingest(delivered.withColumn("Extra", F.lit("x")), st, "staging")
    assert st.read_appends("staging") is None


def test_null_load_time_fails_and_commits_nothing(spark, sf0001):
    delivered = spark.read.parquet(f"{sf0001}/job_app_extract.parquet")
    broken = delivered.withColumn("LoadedAt", F.when(F.col("ApplicationID").endswith("1"), None)
                                  .otherwise(F.col("LoadedAt")))
    st = store(spark)
    with pytest.raises(PySparkException):
        ingest(broken, st, "staging")
    assert st.read_appends("staging") is None
