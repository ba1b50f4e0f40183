"""Subscriber groups, members and signals as tables.

Group membership lives in array columns; every question about it explodes the
arrays into (group, member) or (group, signal) links and answers with joins.
Ids of deleted members or signals may dangle in the arrays and repeat; the
joins drop dangling ids and ``array_distinct`` counts a repeat once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.text import initials



def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``_order``: the row's place in storage (file path, then row index in the file)."""
    return df.withColumn("_order", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def member_links(groups: DataFrame) -> DataFrame:
    """(group_id, member_id) for each distinct member id of each group."""
    return groups.select(F.col("id").alias("group_id"),
                         F.explode(F.array_distinct("member_ids")).alias("member_id"))


def group_roster(groups: DataFrame, members: DataFrame) -> DataFrame:
    """Each group's existing members with name and email; dangling ids vanish."""
    contacts = members.select(F.col("id").alias("member_id"), "name", "email")
    return member_links(groups).join(contacts, "member_id").select("group_id", "member_id", "name", "email")


def unassigned_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members whose id appears in no group."""
    linked = member_links(groups).select(F.col("member_id").alias("id"))
    return members.join(linked, "id", "left_anti").select("id", "name", "email")


def member_group(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Each member's first group in stored group order, or null."""
    ordered = with_stored_order(groups)
    links = ordered.select(F.col("id").alias("group_id"), "_order",
                           F.explode(F.array_distinct("member_ids")).alias("member_id"))
    first = links.groupBy("member_id").agg(F.min_by("group_id", "_order").alias("group_id"))
    return (members.select(F.col("id").alias("member_id"))
            .join(first, "member_id", "left").select("member_id", "group_id"))


def group_signal_matrix(groups: DataFrame, signals: DataFrame) -> DataFrame:
    """Every (group, signal) pair with whether the group subscribes to the signal.

    The result is all pairs by definition; Spark picks how to make them.
    """
    grid = groups.select(F.col("id").alias("group_id"), "signal_ids").crossJoin(
        signals.select(F.col("id").alias("signal_id")))
    return grid.select("group_id", "signal_id",
                       F.coalesce(F.array_contains("signal_ids", F.col("signal_id")), F.lit(False)).alias("subscribed"))


def audience_summary(signals: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """Per group: existing members and distinct signals; with global totals on every row."""
    existing = members.select(F.col("id").alias("member_id")).distinct()
    counts = (member_links(groups).join(existing, "member_id")
              .groupBy("group_id").agg(F.count(F.lit(1)).cast("int").alias("members")))
    active = signals.agg(F.count_if(F.col("enabled"))).scalar()
    paused = signals.agg(F.count_if(~F.col("enabled"))).scalar()
    total_members = members.agg(F.count(F.lit(1))).scalar()
    total_groups = groups.agg(F.count(F.lit(1))).scalar()
    return (groups.select(F.col("id").alias("group_id"),
                          F.size(F.array_distinct(F.coalesce("signal_ids", F.array()))).cast("int").alias("signals"))
            .join(counts, "group_id", "left")
            .select("group_id", F.coalesce("members", F.lit(0)).alias("members"), "signals",
                    active.alias("active_signals"), paused.alias("paused_signals"),
                    total_members.alias("total_members"), total_groups.alias("total_groups")))


def search_members(members: DataFrame, text: str) -> DataFrame:
    """Members whose name or email contains ``text`` (case-insensitive), with display initials."""
    needle = F.lit(text.lower())
    hit = (F.lower(F.coalesce("name", F.lit(""))).contains(needle)
           | F.lower(F.coalesce("email", F.lit(""))).contains(needle))
    return members.filter(hit).select("id", "name", "email", initials(F.col("name")).alias("initials"))
