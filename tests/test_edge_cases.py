"""Inputs at the edge of what is accepted: bodies, dates, folder tables and long chains."""

from __future__ import annotations

import datetime
import tempfile

import pytest

from reelframe.functions.dates import parse_release_date
from reelframe.functions.payload import is_object, parse_body
from reelframe.schemas import RESPONSE_SCHEMA
from reelframe.streaming import jobs


# Corrupted bodies, made up for this test.
@pytest.mark.parametrize(
    "body, whole",
    [
        ('{"id":1}', True), (' {"id":1}\n', True), ('{"id":1} junk', False), ('{"id":1}{"id":2}', False), ('{"id":1},{"id":2}', False),
        ('{"id":1}}', False), ('{"id":1}]', False), ('{"id":1},"x":2', False), ('{"id":1,"id":2}', False), ("[1]", False), ("", False), (None, False),
    ],
)
def test_only_one_whole_object_is_accepted(spark, body, whole):
    row = spark.createDataFrame([(body,)], "body string").select(is_object(parse_body("body")).alias("ok")).first()
    assert row.ok is whole


def test_a_date_ends_where_its_text_does(spark):
    rows = spark.createDataFrame([("2019-01-02",), ("2019-01-02\n",), ("2019\n",)], "d string").select(parse_release_date("d").alias("d")).collect()
    assert [r.d for r in rows] == [datetime.date(2019, 1, 2), None, None]


def test_streams_read_a_folder_of_part_files_like_one_file(spark, sf001):
    log = spark.read.schema(RESPONSE_SCHEMA).parquet(f"{sf001}/api_responses.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log.repartition(3).write.parquet(f"{folder}/api_responses.parquet")
    found = [jobs.stream_status_windows(spark, f, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect() for f in (sf001, folder)]
    assert found[0] and sorted(found[0]) == sorted(found[1])
