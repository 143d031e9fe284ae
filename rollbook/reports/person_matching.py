"""Entity resolution: score user records that are likely to refer to the same person.

Name comparison ignores case, accents, punctuation and word order, and includes all of a user's
names from the student history. A score depends only on the two names and on which attributes match,
so comparisons run on *match groups* (the ``circle`` column): users with the same name and the same
values for a subset of attributes. Every candidate pair of groups is scored. Each member of a group
is then linked to the smallest user ID of each matching group, including its own. Even a name shared
by a third of all users therefore produces only one edge per user, and any two matching users still
end up in the same connected component.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    sort_array,
    struct,
    try_divide,
    when,
)

from rollbook.functions.text import strip_accents
from rollbook.operators.alike_names import find_similar_names
from rollbook.operators.components import connected_components
from rollbook.operators.joins import lookup_join, bloom_prefilter
from rollbook.reports.people import normalize_email, normalize_phone
from rollbook.sources.scratch import materialize

# How strongly a match on each field alone indicates the same person.
_NAME_WEIGHT = 0.7
_ATTRIBUTE_WEIGHTS = {"email": 0.45, "phone": 0.4, "program": 0.05}
_CONTACT_COLUMNS = ("email", "phone")
# Names of unrelated people reach this similarity just by sharing one of two words.
_BASELINE_SIMILARITY = 0.6
# Similarities and scores are rounded, which can push a pair over the threshold.
_ROUNDING_TOLERANCE = 0.001


def match_people(
    users: DataFrame, history: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Return pairs ``user_a < user_b`` with match features, a ``score`` in [0, 1] and a group ID.

    Users share a ``group_id``, their smallest user ID, if and only if they are transitively
    connected by pairs scoring at least ``min_score``. Each user's best match is included.

    Near-identical names alone meet the default threshold. A shared email or phone alone does not,
    since families share them. Its weight does not depend on how many users have it.
    """
    if min_score <= _ATTRIBUTE_WEIGHTS["program"]:
        raise ValueError(f"A score of {min_score} would match everyone in a program.")
    members = materialize(_assign_match_groups(_build_match_records(users, history)))
    aggregations = F.min("user_id").alias("earliest"), count("*").alias("size")
    groups = materialize(members.groupBy("circle").agg(*aggregations))
    matches = materialize(
        _score_candidate_pairs(groups, min_score).filter(_match_score() >= min_score)
    )

    feature_columns = [
        "name_similarity",
        *(f"same_{name}" for name in _ATTRIBUTE_WEIGHTS),
    ]
    endpoints = "user_id", "earliest"
    edges = materialize(
        lookup_join(members, matches, "circle", "inner")
        .filter(col("user_id") != col("earliest"))
        .groupBy(
            least(*endpoints).alias("user_a"), greatest(*endpoints).alias("user_b")
        )
        .agg(*(F.max(name).alias(name) for name in feature_columns))
        .withColumn("score", _match_score())
    )
    components = connected_components(edges, "user_a", "user_b").toDF(
        "user_a", "group_id"
    )
    return lookup_join(edges, components, "user_a")


def _build_match_records(users: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per user and distinct tokenized name, with normalized attributes."""
    current = users.select(
        "user_id",
        "external_ref",
        normalize_email().alias("email"),
        normalize_phone().alias("phone"),
        col("program_id").alias("program"),
        _words("full_name").alias("name"),
    )
    former = history.select(
        "student_sk", "external_ref", _words("full_name").alias("name")
    )
    aliases = lookup_join(former, current.drop("name"), "external_ref", "inner").drop(
        "student_sk"
    )
    return current.unionByName(aliases).drop("external_ref").distinct()


def _words(column: str) -> Column:
    tokens = regexp_extract_all(strip_accents(lower(column)), lit(r"[\p{L}\p{M}]+"), 0)
    return array_distinct(coalesce(tokens, array()))


def _assign_match_groups(records: DataFrame) -> DataFrame:
    """Assign each record to one match group per attribute subset, keyed by name and values."""
    attributes = list(_ATTRIBUTE_WEIGHTS)
    subset_keys = [
        struct(
            *(when(lit(name in subset), col(name)).alias(name) for name in attributes)
        )
        for size in range(len(attributes) + 1)
        for subset in combinations(attributes, size)
    ]
    exploded = records.withColumn(
        "shared", explode(array_distinct(array(*subset_keys)))
    )
    return exploded.select("user_id", struct("name", "shared").alias("circle"))


def _score_candidate_pairs(groups: DataFrame, min_score: float) -> DataFrame:
    """Pair each group with each candidate group's smallest user ID and compute match features."""
    # A single-member group has no internal pairs to link.
    self_pairs = groups.filter(col("size") > 1).select("circle.*", "earliest")
    groups = groups.select("circle.*", "earliest")
    groups = groups.withColumn("block", col("shared").dropFields("program"))
    # Each group with a program is a subset of one without, so the groups without a program
    # contain every name in a block exactly once.
    names = groups.filter(col("shared.program").isNull()).select(
        "block",
        "name",
        array_distinct(array(*_word_order_variants(col("name")))).alias("spellings"),
        _max_edit_ratio(col("block"), min_score).alias("share"),
    )
    similar_names = materialize(find_similar_names(names))
    candidates = bloom_prefilter(groups, similar_names, ["block", "name"])
    other_candidates = candidates.drop("block").withColumnRenamed("name", "other")
    name, other = col("name"), col("other")
    max_length = greatest(length(concat_ws(" ", name)), length(concat_ws(" ", other)))
    similarity = F.round(coalesce(1 - try_divide("edits", max_length), lit(0.0)), 4)
    return (
        candidates.drop("earliest")
        .join(similar_names, ["block", "name"])
        .join(other_candidates, ["other", "shared"])
        .drop("block")
        .unionByName(self_pairs.withColumn("other", name))
        .withColumn("edits", _name_edit_distance(name, other))
        .select(
            struct("name", "shared").alias("circle"),
            "earliest",
            similarity.alias("name_similarity"),
            *(
                col("shared")[key].isNotNull().alias(f"same_{key}")
                for key in _ATTRIBUTE_WEIGHTS
            ),
        )
    )


def _max_edit_ratio(contacts: Column, min_score: float) -> Column:
    """Return the maximum edits per character for a match sharing these contacts and a program."""
    non_match_prob = lit(1 - _ATTRIBUTE_WEIGHTS["program"])
    for name in _CONTACT_COLUMNS:
        non_match_prob = non_match_prob * (
            1 - _ATTRIBUTE_WEIGHTS[name] * contacts[name].isNotNull().cast("int")
        )
    min_name_score = (1 - (1 - min_score) / non_match_prob) / _NAME_WEIGHT
    ratio = greatest(
        (1 - min_name_score) * (1 - _BASELINE_SIMILARITY) + _ROUNDING_TOLERANCE,
        lit(0.0),
    )
    return when(F.round(1 - non_match_prob, 4) >= min_score, 1.0).otherwise(ratio)


def _word_order_variants(name: Column) -> list[Column]:
    """Return the name with its tokens in original, reversed and sorted order."""
    return [
        concat_ws(" ", tokens) for tokens in (name, reverse(name), sort_array(name))
    ]


def _name_edit_distance(left: Column, right: Column) -> Column:
    """Return the minimum Levenshtein distance across the word-order variants of two names."""
    distances = (
        levenshtein(a, b)
        for a in _word_order_variants(left)
        for b in _word_order_variants(right)
    )
    return when(left == right, 0).otherwise(least(*distances))


def _match_score() -> Column:
    """Combine the match features into a noisy-OR probability, assuming they are independent."""
    name_score = (col("name_similarity") - _BASELINE_SIMILARITY) / (
        1 - _BASELINE_SIMILARITY
    )
    non_match_prob = 1 - _NAME_WEIGHT * greatest(name_score, lit(0))
    for name, weight in _ATTRIBUTE_WEIGHTS.items():
        non_match_prob = non_match_prob * (1 - weight * col(f"same_{name}").cast("int"))
    return F.round(1 - non_match_prob, 4)
