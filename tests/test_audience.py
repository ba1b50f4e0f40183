"""Audience jobs against reference SQL, and hand-built cases for CSV imports and outbox pages."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tickwise.operators import dispatch
from tickwise.plans import audience
from tickwise.plans.sql import reference_sql
from tickwise.sources.member_csv import read_member_csv

NAMES = ["search_members", "group_roster", "unassigned_members", "member_group", "group_signal_matrix",
         "audience_summary", "dispatch_log", "dispatch_totals", "recent_dispatches", "dispatch_details",
         "notify_subscribers"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_audience_matches_reference_sql(spark, name, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(getattr(audience, name)(spark, root), root, reference_sql()[name])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["build_outbox", "send_dispatches"])
def test_outbox_rows_match_reference_sql(spark, name, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    rows = getattr(audience, name)(spark, root).drop("html")
    assert_same(rows, root, reference_sql()["build_outbox_rows"])


def test_outbox_escapes_names_and_messages(spark):
    # Made-up dispatch for the test: a recipient name and message with HTML characters.
    df = spark.createDataFrame(
        [("d1", "2025-01-01 00:00:00", "", "Hi", "a < b & \"c\" 'd'",
          [("m1", "<b>", "x@example.com"), ("m1", "again", "y@example.com"), ("m2", "Ann", "z@example.com")]),
         ("d2", "2025-01-01 00:00:00", "S", "  ", "body", [("m1", "A", "x@example.com")]),
         ("d3", "2025-01-01 00:00:00", "S", "Hi", "body", [])],
        "dispatch_id string, requested_at string, signal_name string, subject string, message string, "
        "recipients array<struct<id:string,name:string,email:string>>")
    rows = {(r.dispatch_id, r.recipient_id): r for r in dispatch.build_outbox(df).collect()}
    assert set(rows) == {("d1", "m1"), ("d1", "m2")}
    first = rows[("d1", "m1")]
    assert first.position == 0 and first.email == "x@example.com" and first.signal_name == "Custom Alert"
    assert "&lt;b&gt;" in first.html and "<b>" not in first.html.replace("<body", "")
    assert "a &lt; b &amp; &quot;c&quot; &#x27;d&#x27;" in first.html
    assert first.html.startswith("<!DOCTYPE html>")
    problems = {r.dispatch_id: r.reasons for r in dispatch.dispatch_problems(df).collect()}
    assert problems == {"d2": ["blank_subject"], "d3": ["no_recipients"]}


def _uploads(spark, files):
    return spark.createDataFrame(
        [(i + 1, f"2025-01-01 00:00:0{i}", f"f{i}.csv", text) for i, text in enumerate(files)],
        "upload_id bigint, uploaded_at string, file_name string, content string"
    ).withColumn("uploaded_at", F.col("uploaded_at").cast("timestamp"))


def test_csv_parsing_handles_bom_quotes_and_line_ends(spark):
    # Made-up upload for the test, with a byte-order mark, CRLF, a quoted comma and an embedded line break.
    text = "\ufeff E-Mail ,Full Name,\r\n A@example.com ,\"Doe, Jane\",x\r\nb@example.com,\"Two\nLines\"\r\n\tc@example.com\t\r\n"
    rows = sorted(read_member_csv(_uploads(spark, [text])).collect(), key=lambda r: r.row_no)
    assert [r.row_no for r in rows] == [1, 2, 3]
    assert rows[0].fields == {"e-mail": "A@example.com", "full name": "Doe, Jane"}
    assert rows[1].fields == {"e-mail": "b@example.com", "full name": "Two\nLines"}
    assert rows[2].fields == {"e-mail": "c@example.com", "full name": ""}
