"""Message dispatches: personalised outbox rows and the send history.

A dispatch names its recipients in order. The outbox holds one rendered HTML
message per distinct recipient of every valid dispatch; delivery outcomes are
folded into one history row per dispatch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.text import has_visible_text, html_escape
from tickwise.operators.baselines import alert_recipients

# Signal name shown when a dispatch names none, and how many history rows are kept.
DEFAULT_SIGNAL_NAME = "Custom Alert"
HISTORY_LIMIT = 200

# The message page: signal name as the heading, a greeting, then the message.
_PAGE = ("<!DOCTYPE html>\n<html lang=\"en\"><head><meta charset=\"utf-8\"><title>%s</title></head>\n"
         "<body>\n<h1>%s</h1>\n<p>Dear %s,</p>\n<pre>%s</pre>\n"
         "<footer>You follow this signal through one of your groups.</footer>\n</body></html>")

# An alert's page around the member's name: signal name and greeting, then kind, symbol and start of the window.
_ALERT_OPENING = "<!DOCTYPE html><html><body><h1>%s</h1><p>Hello "
_ALERT_CLOSING = ",</p><p>%s alert for %s in the window from %s UTC.</p></body></html>"


def signal_label(signal_name: Column) -> Column:
    """The dispatch's signal name, or the default when it is empty."""
    return F.when(F.coalesce(signal_name, F.lit("")) == "", F.lit(DEFAULT_SIGNAL_NAME)).otherwise(signal_name)


def render_html(name: Column, signal: Column, message: Column) -> Column:
    """The complete HTML page for one recipient; name, signal and message are escaped."""
    esc_signal = html_escape(signal)
    return F.format_string(_PAGE, esc_signal, esc_signal, html_escape(F.coalesce(name, F.lit(""))),
                           html_escape(message))


def _problems() -> Column:
    return F.array_compact(F.array(
        F.when(F.coalesce(F.size("recipients"), F.lit(0)) <= 0, F.lit("no_recipients")),
        F.when(~has_visible_text(F.col("subject")), F.lit("blank_subject")),
        F.when(~has_visible_text(F.col("message")), F.lit("blank_message"))))


def dispatch_problems(dispatches: DataFrame) -> DataFrame:
    """Dispatches that cannot be sent, with the reasons: no recipients, blank subject or message."""
    return dispatches.select("dispatch_id", _problems().alias("reasons")).filter(F.size("reasons") > 0)


def build_outbox(dispatches: DataFrame) -> DataFrame:
    """One rendered message per valid dispatch and distinct recipient id (first position wins)."""
    valid = dispatches.filter(F.size(_problems()) == 0)
    entries = valid.select("dispatch_id", "subject", "message", signal_label(F.col("signal_name")).alias("signal"),
                           F.posexplode("recipients").alias("position", "r"))
    first = (entries.groupBy("dispatch_id", F.col("r.id").alias("recipient_id"))
             .agg(F.min_by(F.struct("position", "r", "subject", "message", "signal"), "position").alias("f")))
    return first.select(
        "dispatch_id", "recipient_id", F.col("f.position").cast("int").alias("position"),
        F.col("f.r.email").alias("email"), F.col("f.r.name").alias("name"), F.col("f.subject").alias("subject"),
        F.col("f.signal").alias("signal_name"),
        render_html(F.col("f.r.name"), F.col("f.signal"), F.col("f.message")).alias("html"))


def unique_deliveries(deliveries: DataFrame) -> DataFrame:
    """One delivery per (dispatch, position); repeated logs of an attempt are identical."""
    return deliveries.dropDuplicates(["dispatch_id", "position"])


def dispatch_log(dispatches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One history row per dispatch with deliveries: sent emails, failures (in position order), count sent."""
    sent = F.col("status") == "sent"
    folded = (unique_deliveries(deliveries).groupBy("dispatch_id").agg(
        F.sort_array(F.collect_list(F.when(sent, F.struct("position", "email")))).alias("_sent"),
        F.sort_array(F.collect_list(F.when(~sent, F.struct("position", "email", "error")))).alias("_err"),
        F.count_if(sent).cast("int").alias("count")))
    return (dispatches.join(folded, "dispatch_id")
            .select(F.col("dispatch_id").alias("id"), F.col("requested_at").alias("ts"), "signal_name", "subject",
                    "message",
                    F.transform("_sent", lambda s: s["email"]).alias("sent_to"),
                    F.transform("_err", lambda e: F.struct(e["email"].alias("email"),
                                                           e["error"].alias("error"))).alias("errors"),
                    "count"))


def dispatch_totals(log: DataFrame) -> DataFrame:
    """One row: dispatches, messages sent and failures; zero when there are none."""
    return log.agg(F.count(F.lit(1)).alias("dispatches"),
                   F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("sent"),
                   F.coalesce(F.sum(F.size("errors")), F.lit(0)).cast("bigint").alias("failed"))


def recent_dispatches(log: DataFrame, n: int = HISTORY_LIMIT) -> DataFrame:
    """The newest ``n`` history rows, ties by id."""
    return (log.select("id", "ts", "signal_name", "subject", "sent_to", "count")
            .orderBy(F.col("ts").desc(), F.col("id").asc()).limit(n))


def dispatch_details(dispatches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per delivered or failed recipient of an existing dispatch, with the error text."""
    delivered = F.col("status") == "sent"
    return (unique_deliveries(deliveries).join(dispatches.select("dispatch_id", "subject"), "dispatch_id")
            .select("dispatch_id", "position", "email", "subject",
                    F.when(delivered, F.lit("delivered")).otherwise(F.lit("failed")).alias("outcome"),
                    F.when(~delivered, F.col("error")).alias("error")))


def owed_messages(dispatches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Recipients of valid dispatches whom no attempt has reached, with their failures and the last error.

    A recipient who is listed several times is served once any entry is. Sending these messages resumes a dispatch
    that failed or broke off, without repeats.
    """
    valid = dispatches.filter(has_visible_text(F.col("subject")) & has_visible_text(F.col("message")))
    entries = (valid.select("dispatch_id", F.posexplode("recipients").alias("position", "r")).filter("r.id is not null"))
    tried = entries.join(unique_deliveries(deliveries).select("dispatch_id", "position", "status", "error", "attempted_at"),
                         ["dispatch_id", "position"], "left")
    failed = F.col("status") != "sent"
    return (tried.groupBy("dispatch_id", F.col("r.id").alias("recipient_id"))
            .agg(F.min(F.struct("position", "r.email", "r.name")).alias("first"), F.count_if(failed).alias("failures"),
                 F.max_by("error", F.when(failed, F.struct("attempted_at", "position"))).alias("last_error"),
                 F.count_if(F.col("status") == "sent").alias("_sent"))
            .filter("_sent = 0")
            .select("dispatch_id", "recipient_id", "first.position", "first.email", "first.name",
                    F.col("failures").cast("int").alias("failures"), "last_error"))


def alert_messages(alerts: DataFrame, signals: DataFrame, groups: DataFrame, members: DataFrame) -> DataFrame:
    """One message per kind, signal, window and reached member, under the signal's name.

    The page is a single line; text put into it is escaped. Missing names are empty. Repeated alerts and members
    are dropped, and the texts around a member's name written, before the alerts are fanned out.
    """
    def shown(text: Column) -> Column:
        return html_escape(F.coalesce(text, F.lit("")), "&#39;")

    named = signals.select(F.col("id").alias("signal_id"), F.coalesce("name", F.lit("")).alias("signal")).dropDuplicates(["signal_id"])
    opening = F.format_string(_ALERT_OPENING, shown(F.col("signal")))
    closing = F.format_string(_ALERT_CLOSING, F.col("kind"), shown(F.col("symbol")),
                              F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"))
    pages = (alerts.dropDuplicates(["kind", "signal_id", "window_start"]).join(named, "signal_id")
             .withColumns({"subject": F.concat("kind", F.lit(" alert: "), "signal"), "opening": opening, "closing": closing}))
    receivers = members.dropDuplicates(["id"]).withColumn("name", shown(F.col("name")))
    return (alert_recipients(pages, groups, receivers, "subject", "opening", "closing")
            .select("kind", "signal_id", "symbol", "window_start", "member_id", "email", "subject",
                    F.concat("opening", "name", "closing").alias("html")))
