"""Reports on user records: exports, misread cards, edit activity and duplicate registrations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    left,
    lit,
    lower,
    nullif,
    struct,
    trim,
)

from rollbook.functions.numbers import zero_if_null
from rollbook.functions.text import bracket_quote, last_digits, normalize_code
from rollbook.operators.changes import get_column_changes
from rollbook.operators.components import connected_components, link_to_min_member
from rollbook.operators.joins import lookup_join
from rollbook.operators.near_matches import nearest_within_one_edit
from rollbook.schemas import USER_ATTRIBUTES
from rollbook.sources.scratch import materialize


def normalize_email() -> Column:
    """Trim and lowercase the email, returning null if it is blank."""
    return nullif(lower(trim("email")), lit(""))


def normalize_phone() -> Column:
    """Trim the phone number, returning null if it is blank."""
    return nullif(trim("phone"), lit(""))


def directory(users: DataFrame) -> DataFrame:
    """Format users with the padded and quoted fields that badge printers and mailers expect."""
    return users.select(
        "user_id",
        concat(lit("EXT"), last_digits("user_id", 12)).alias("badge_no"),
        normalize_code("role").alias("role_code"),
        left(trim("full_name"), lit(20)).alias("short_name"),
        bracket_quote("full_name").alias("quoted_name"),
        concat_ws("|", "email", "phone").alias("contact"),
        concat("full_name", lit("\n"), "email").alias("mail_label"),
        coalesce("phone", lit("unknown")).alias("phone_or_default"),
    )


def match_unknown_cards(staged: DataFrame, users: DataFrame) -> DataFrame:
    """Fuzzy-match each unregistered staged card to registered cards within edit distance 1."""
    unmatched = materialize(
        staged.groupBy("user_external_ref")
        .agg(count("*").alias("row_count"))
        .join(users, col("user_external_ref") == col("external_ref"), "left_anti")
        .withColumn("text", normalize_code("user_external_ref"))
    )
    cards = users.select(
        normalize_code("external_ref").alias("text"), col("user_id").alias("id")
    )
    return unmatched.join(
        nearest_within_one_edit(unmatched, cards), "text", "left"
    ).select(
        "user_external_ref",
        "row_count",
        zero_if_null("candidates").alias("candidates"),
        col("id").alias("user_id"),
        "distance",
    )


def summarize_edit_activity(row_changes: DataFrame) -> DataFrame:
    """Summarize edits by editor and user attribute, including how many set the value to null."""
    return (
        get_column_changes(row_changes, list(USER_ATTRIBUTES))
        .groupBy("changed_by", "column_name")
        .agg(
            count("*").alias("edits"),
            count_distinct("user_id").alias("users"),
            count_if("set_to_null").alias("set_to_null"),
            F.max("changed_at").alias("last_edit_at"),
        )
    )


def cluster_users_by_contact(users: DataFrame) -> DataFrame:
    """Cluster users who are linked, directly or transitively, by a shared email or phone.

    ``cluster_id`` is the smallest ``user_id`` in the cluster.
    """
    contact = explode(
        create_map(lit("email"), normalize_email(), lit("phone"), normalize_phone())
    )
    contacts = (
        users.select("user_id", contact)
        .dropna(subset="value")
        .select("user_id", struct("key", "value").alias("contact"))
    )
    edges = link_to_min_member(contacts, "contact", "user_id")
    members = connected_components(edges, "user_id", "smallest").toDF(
        "user_id", "cluster_id"
    )
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return users.join(
        lookup_join(members, cluster_sizes, "cluster_id"), "user_id", "left"
    ).select(
        "user_id",
        coalesce("cluster_id", "user_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
