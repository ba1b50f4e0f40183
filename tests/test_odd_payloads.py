"""Payloads that only look like valid ones. All are made up for the test."""

import datetime as dt

import pytest

from tickwise.functions.json import with_object
from tickwise.operators import ticks
from tickwise.plans import ingestion

STAMP = '"ingestion_timestamp":"2025-03-10T01:00:00+00:00"'


@pytest.mark.parametrize("text, is_object", [
    ('{"a":1}', True), (' {"a":1}\n', True), ('{"a":{"b":[1]}}', True), ('{}', True), ('{"a":"]} x"}', True),
    ('{"a":1}] x', False), ('{"a":1},5', False), ('{"a":1} x', False), ('{"a":1}}', False), ('[{"a":1}]', False),
    ('"a"', False), ('{"a":', False), ('', False), (None, False), ('{"a":1,"a":2}', True)])
def test_only_whole_objects_are_parsed(spark, text, is_object):
    rows = with_object(spark.createDataFrame([(text,)], "value string"), "value", "found")
    assert rows.filter("found is not null").count() == is_object


def test_fields_of_another_type_are_reasons(spark):
    quote = '{"u":%s,"s":%s,"b":"1","B":2,"a":"3","A":"4",' + STAMP + "}"
    values = [quote % ("7", '"A"'), quote % ('"7"', '"A"'), quote % ("7", "5"), quote % ("7", '{"x":1}'), quote % ("7.5", '"A"'),
              (quote % ("7", '"A"')).replace(STAMP, '"ingestion_timestamp":2025')]
    records = spark.createDataFrame(
        [("ticks.quotes", 0, k, None, value, dt.datetime(2025, 3, 10)) for k, value in enumerate(values)],
        "topic string, bus_partition int, bus_offset long, msg_key string, value string, publish_time timestamp")
    found = {r.bus_offset: r.reasons for r in ticks.reject_invalid_ticks(records).collect()}
    assert found == {1: ["update_id"], 2: ["symbol"], 3: ["symbol"], 4: ["update_id"], 5: ["ingestion_timestamp"]}


def test_no_frames_make_no_messages(spark, tmp_path):
    spark.createDataFrame([], "frame_id long, conn_id int, received_at timestamp, frame string").write.parquet(
        str(tmp_path / "ws_frames.parquet"))
    assert ingestion.ingest_ws_frames(spark, str(tmp_path)).count() == 0
