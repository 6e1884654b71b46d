"""Streams over a delivered extract that is one file or a folder of several."""

from __future__ import annotations

import glob
import os
import shutil
from collections import Counter

import pytest

from keelson import jobs


@pytest.fixture(scope="module", params=["file", "folder"])
def delivered(request, spark, sf0001, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("delivered"))
    for name in ("etl_control", "job_app", "lookup_member"):
        shutil.copy(f"{sf0001}/{name}.parquet", folder)
    table = f"{folder}/job_app_extract.parquet"
    spark.read.parquet(f"{sf0001}/job_app_extract.parquet").repartition(1 if request.param == "file" else 3).write.parquet(f"{folder}/written")
    parts = glob.glob(f"{folder}/written/part-*")
    if request.param == "file":
        shutil.copy(parts[0], table)
    else:
        assert len(parts) == 3
        os.mkdir(table)
        for part in parts:
            shutil.copy(part, table)
    return folder


def rows(frame) -> Counter:
    return Counter(tuple(r) for r in frame.collect())


def test_streamed_profile_equals_the_profile_of_the_table(spark, delivered):
    found = rows(jobs.stream_batch_profile(spark, delivered))
    assert found and found == rows(jobs.batch_profile(spark, delivered))


def test_streamed_late_rows_equal_those_of_the_table(spark, delivered):
    found = rows(jobs.stream_late_redelivery_alerts(spark, delivered))
    assert found and found == rows(jobs.late_redeliveries(spark, delivered))


def test_streamed_lookups_gain_members(spark, delivered):
    assert jobs.stream_lookup_members(spark, delivered).count() > jobs._members(spark, delivered).count()
