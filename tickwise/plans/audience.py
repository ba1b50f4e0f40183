"""Audience jobs: member imports, groups, dispatches and alert notifications."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import audience, baselines, capture, dispatch, member_import
from tickwise.session import work_folder
from tickwise.sources import entities
from tickwise.sources.member_csv import read_member_csv as parse_uploads
from tickwise.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def read_member_csv(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded member CSV files as rows of normalised header names and stripped values."""
    return parse_uploads(_t(spark, root, "member_uploads"))


def _decisions(spark: SparkSession, root: str) -> DataFrame:
    uploads = _t(spark, root, "member_uploads")
    return member_import.import_decisions(parse_uploads(uploads), uploads, _t(spark, root, "members"))


def import_members(spark: SparkSession, root: str) -> DataFrame:
    """For every uploaded CSV row: the email, name and whether it becomes a new member, and why not."""
    return _decisions(spark, root).drop("uploaded_at")


def import_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded file: imported, skipped and resulting member totals."""
    uploads = _t(spark, root, "member_uploads")
    return member_import.import_summary(_decisions(spark, root), uploads, _t(spark, root, "members"))


def import_member_csv(spark: SparkSession, root: str) -> DataFrame:
    """Import the uploaded CSV files into the members table; returns the imported rows.

    The new members table (old rows plus imported ones with new ids) and the
    per-file counts are written to a fresh folder under the checkpoint root.
    """
    decisions = _decisions(spark, root).cache()
    folder = work_folder(spark, "import_member_csv")
    members = _t(spark, root, "members")
    entities.write_entities(members.unionByName(member_import.imported_members(decisions)),
                            os.path.join(folder, "members"))
    uploads = _t(spark, root, "member_uploads")
    member_import.import_summary(decisions, uploads, members).write.mode("errorifexists").parquet(
        os.path.join(folder, "summary"))
    return (decisions.filter(F.col("status") == "imported")
            .select("upload_id", "row_no", "email", "name", F.array().cast("array<string>").alias("tags")))


def search_members(spark: SparkSession, root: str, text: str = "ka") -> DataFrame:
    """Members whose name or email contains the search text, with initials."""
    return audience.search_members(_t(spark, root, "members"), text)


def group_roster(spark: SparkSession, root: str) -> DataFrame:
    """Each group's existing members."""
    return audience.group_roster(_t(spark, root, "groups"), _t(spark, root, "members"))


def unassigned_members(spark: SparkSession, root: str) -> DataFrame:
    """Members in no group."""
    return audience.unassigned_members(_t(spark, root, "members"), _t(spark, root, "groups"))


def member_group(spark: SparkSession, root: str) -> DataFrame:
    """Each member's first group in stored order, or null."""
    return audience.member_group(_t(spark, root, "members"), _t(spark, root, "groups"))


def group_signal_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Every group and signal pair with a subscribed flag."""
    return audience.group_signal_matrix(_t(spark, root, "groups"), _t(spark, root, "signals"))


def audience_summary(spark: SparkSession, root: str) -> DataFrame:
    """Signal, member and group totals with members and signals per group."""
    return audience.audience_summary(_t(spark, root, "signals"), _t(spark, root, "members"), _t(spark, root, "groups"))


def build_outbox(spark: SparkSession, root: str) -> DataFrame:
    """One personalised HTML message per distinct recipient of each valid dispatch."""
    return dispatch.build_outbox(_t(spark, root, "dispatches"))


def dispatch_log(spark: SparkSession, root: str) -> DataFrame:
    """One history row per dispatch folded from its delivery outcomes."""
    return dispatch.dispatch_log(_t(spark, root, "dispatches"), _t(spark, root, "deliveries"))


def resume_dispatches(spark: SparkSession, root: str) -> DataFrame:
    """Every message still owed after failed or interrupted sends."""
    return dispatch.owed_messages(_t(spark, root, "dispatches"), _t(spark, root, "deliveries"))


def load_audience_store(spark: SparkSession, root: str) -> DataFrame:
    """Members, signals and groups written to a store of JSON files, and loaded again together with its missing history."""
    store = work_folder(spark, "audience_store")
    for kind in ("members", "signals", "groups"):
        entities.write_entities(_t(spark, root, kind), os.path.join(store, kind))
    return entities.load_store(spark, store)


def dispatch_totals(spark: SparkSession, root: str) -> DataFrame:
    """Dispatches, messages sent and failures."""
    return dispatch.dispatch_totals(dispatch_log(spark, root))


def recent_dispatches(spark: SparkSession, root: str) -> DataFrame:
    """The newest 200 history rows."""
    return dispatch.recent_dispatches(dispatch_log(spark, root))


def dispatch_details(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered or failed recipient with the error text."""
    return dispatch.dispatch_details(_t(spark, root, "dispatches"), _t(spark, root, "deliveries"))


def send_dispatches(spark: SparkSession, root: str) -> DataFrame:
    """Render the outbox of every valid dispatch and log the outcomes; returns the outbox.

    Writes the outbox, the rejected dispatches with their reasons, and the
    newest 200 history rows to a fresh folder under the checkpoint root.
    """
    dispatches = _t(spark, root, "dispatches")
    folder = work_folder(spark, "send_dispatches")
    outbox = dispatch.build_outbox(dispatches)
    outbox.write.mode("errorifexists").parquet(os.path.join(folder, "outbox"))
    dispatch.dispatch_problems(dispatches).write.mode("errorifexists").parquet(os.path.join(folder, "rejected"))
    log = dispatch.dispatch_log(dispatches, _t(spark, root, "deliveries"))
    dispatch.recent_dispatches(log).write.mode("errorifexists").parquet(os.path.join(folder, "history"))
    return spark.read.parquet(os.path.join(folder, "outbox"))


def notify_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Flagged windows of enabled signals fanned out to members of subscribed groups.

    Writes the notification table with a rendered message per row to a fresh
    folder under the checkpoint root and returns the notification rows.
    """
    alerts = baselines.signal_alerts(_t(spark, root, "trade_metrics"), _t(spark, root, "spread_metrics"),
                                     _t(spark, root, "signals"))
    rows = baselines.alert_recipients(alerts, _t(spark, root, "groups"), _t(spark, root, "members"))
    label = F.concat(F.upper(F.substring("kind", 1, 1)), F.substr("kind", F.lit(2)), F.lit(" alert on "),
                     F.col("symbol"))
    message = F.format_string("%s for the window starting %s UTC.", label,
                              F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"))
    folder = work_folder(spark, "notify_subscribers")
    (rows.withColumn("html", dispatch.render_html(F.col("name"), F.col("symbol"), message))
     .write.mode("errorifexists").parquet(folder, compression="zstd"))
    return spark.read.parquet(folder).drop("html")


def notification_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Every notification of ``notify_subscribers`` as a message ready to be sent.

    The outbox is written to a fresh folder under the checkpoint root and returned.
    """
    signals = _t(spark, root, "signals")
    alerts = baselines.signal_alerts(_t(spark, root, "trade_metrics"), _t(spark, root, "spread_metrics"), signals)
    messages = dispatch.alert_messages(alerts, signals, _t(spark, root, "groups"), _t(spark, root, "members"))
    folder = work_folder(spark, "notification_outbox")
    # The pages repeat nearly all of their text, which zstd packs several times smaller than the default codec.
    messages.write.mode("errorifexists").parquet(folder, compression="zstd")
    return spark.read.parquet(folder)


def replay_capture(spark: SparkSession, root: str) -> DataFrame:
    """Signal alerts that a capture of raw frames raises, each with the number of members it reaches."""
    signals = _t(spark, root, "signals")
    alerts = capture.capture_alerts(_t(spark, root, "ws_frames"), signals)
    return capture.with_recipients(alerts, _t(spark, root, "groups"), _t(spark, root, "members"))
