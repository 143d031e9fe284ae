from __future__ import annotations

import itertools
import math
import random
import string
from collections import Counter
from functools import cache

import pytest
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    greatest,
    length,
    lit,
    try_divide,
)

from rollbook.operators import alike_names
from rollbook.operators.components import connected_components
from rollbook.operators.near_matches import nearest_within_one_edit
from rollbook.plans.users import export_directory
from rollbook.reports import person_matching
from rollbook.reports.people import cluster_users_by_contact
from rollbook.reports.person_matching import match_people
from rollbook.schemas import DIM_STUDENT_SCD2, DIM_USER
from rollbook.sources.extract import Extract
from tests.helpers import row_multiset, make_df, listed, make_table_df, capture_writes

# All names, email addresses and phone numbers below are synthetic test data.
PERSON_COLUMNS = "user_id external_ref full_name email phone program_id"
FORMER_NAME_COLUMNS = "student_sk external_ref full_name"


@cache
def edits(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


def test_nearest_within_one_edit_matches_brute_force():
    texts = [
        "".join(word) for n in range(5) for word in itertools.product("a𠮷 ", repeat=n)
    ]
    reference_rows = list(enumerate(["", *random.Random(13).choices(texts, k=40)]))
    expected = []
    for text in texts:
        matches = sorted(
            (edits(text, other), key)
            for key, other in reference_rows
            if edits(text, other) <= 1
        )
        if matches:
            expected.append((text, len(matches), matches[0][1], matches[0][0]))

    probes = make_df("text string", [(text,) for text in texts * 2])
    actual = nearest_within_one_edit(
        probes, make_df("id int, text string", reference_rows)
    )
    assert sorted(listed(actual)) == sorted(expected)


def test_long_text_is_skipped_without_candidate_of_similar_length():
    probes = make_df("text string", [("ab" * 50_000,), ("xy" * 200,)])
    reference_df = make_df("id int, text string", [(1, "ab"), (2, "xy" * 200 + "z")])
    assert listed(nearest_within_one_edit(probes, reference_df), "id distance") == [
        (2, 1)
    ]


def test_connected_components_on_chains_stars_and_random_edges(at_any_size):
    rng = random.Random(14)
    edges = list(itertools.pairwise(range(300)))
    edges += itertools.pairwise(rng.sample(range(300, 600), 300))
    edges += [(999, leaf) for leaf in range(600, 999)]
    edges += [tuple(rng.choices(range(1000, 1400), k=2)) for _ in range(220)]

    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members)) for node, members in components.items() if len(members) > 1
    ]
    actual = connected_components(make_df("a bigint, b bigint", edges), "a", "b")
    assert sorted(listed(actual)) == sorted(expected)


def test_users_cluster_only_on_equal_contacts_of_same_type():
    contacts = [
        (1, " A@x ", None),
        (2, "a@x", "55"),
        (3, "", " 55"),
        (4, "", " "),
        (5, "55", " "),
    ]
    clusters = cluster_users_by_contact(
        make_table_df(DIM_USER, "user_id email phone", contacts)
    )
    assert sorted(listed(clusters)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]


def test_finds_injected_duplicates_without_false_positives(at_any_size):
    rng = random.Random(15)

    def random_word():
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 8))).title()

    def add_typo(name):
        pos = rng.choice([n for n, letter in enumerate(name) if letter != " "])
        return name[:pos] + rng.choice(["", "x", name[pos] * 2]) + name[pos + 1 :]

    def reorder_name(name):
        return ", ".join(reversed(name.split())).upper()

    # A third of the users share a placeholder email, and each consecutive pair shares a phone.
    people = [
        (
            n,
            f"C{n}",
            f"{random_word()} {random_word()}",
            f"{n}@x" if n % 3 else "none@x",
            f"{n // 2}",
            n % 4,
        )
        for n in range(600)
    ]
    mutations = itertools.cycle(
        [add_typo, reorder_name, lambda name: reorder_name(add_typo(name))]
    )
    duplicates = [
        (1000 + n, f"D{n}", next(mutations)(people[n][2]), None, None, 9)
        for n in range(150)
    ]

    matches = match_people(
        make_table_df(DIM_USER, PERSON_COLUMNS, people + duplicates),
        make_table_df(DIM_STUDENT_SCD2, FORMER_NAME_COLUMNS, []),
    )
    assert sorted(listed(matches, "user_a user_b")) == [
        (n, 1000 + n) for n in range(150)
    ]


def test_former_names_and_shared_attributes_contribute_to_score():
    people = [
        (1, "C1", "Mira Stone", "m@x", None, 1),
        (2, "C2", "Míra Quill", "q@x", None, 2),
        (3, "C3", "Jo Lane", None, "1", 1),
        (4, "C4", "Jo Lane", None, "2", 2),
        (5, "C5", "Lane Jo", None, "2", 3),
        (6, "C6", "?", None, None, None),
        (7, "C7", "", None, None, None),
    ]
    history = make_table_df(
        DIM_STUDENT_SCD2, FORMER_NAME_COLUMNS, [(1, "C1", "Mira Quill")]
    )
    matches = match_people(make_table_df(DIM_USER, PERSON_COLUMNS, people), history)
    scores = {(a, b): score for a, b, score in listed(matches, "user_a user_b score")}
    assert set(scores) == {(1, 2), (3, 4), (3, 5), (4, 5)}
    assert scores[4, 5] > scores[3, 5]


def pair_score(left, right):
    name_variants = [
        {" ".join(order) for order in (words, words[::-1], sorted(words))}
        for words in (left[2].split(), right[2].split())
    ]
    distance = min(itertools.starmap(edits, itertools.product(*name_variants)))
    edits.cache_clear()
    attribute_matches = [a is not None and a == b for a, b in zip(left[3:], right[3:])]
    similarity = round(1 - distance / max(len(left[2]), len(right[2])), 4)
    non_match_prob = 1 - 0.7 * max(0, similarity - 0.6) / 0.4
    return 1 - non_match_prob * math.prod(
        1 - w * s for w, s in zip((0.45, 0.4, 0.05), attribute_matches)
    )


def test_groups_and_best_scores_match_brute_force():
    def make_person(n):
        name = rng.choice(
            ["al ng", "bea lund", "carmen rossi", "dominic van winterberg"]
        )
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(1, len(name) - 1)
            name = name[:pos] + rng.choice("xyz") + name[pos + rng.randrange(2) :]
        contacts = (rng.choice([None, str(rng.randrange(12))]) for _ in range(2))
        name = " ".join(name.split()[:: rng.choice([1, -1])])
        return n, f"C{n}", name, *contacts, rng.randrange(2)

    rng = random.Random(17)
    people, best_scores, groups = list(map(make_person, range(90))), Counter(), {}
    for left, right in itertools.combinations(people, 2):
        if (score := pair_score(left, right)) >= 0.5:
            a, b = left[0], right[0]
            best_scores |= Counter({a: score, b: score})
            merged = groups.get(a, {a}) | groups.get(b, {b})
            groups |= dict.fromkeys(merged, merged)

    actual_best_scores, actual_groups = Counter(), {}
    tables = make_table_df(DIM_USER, PERSON_COLUMNS, people), make_table_df(
        DIM_STUDENT_SCD2, FORMER_NAME_COLUMNS, []
    )
    for a, b, score, group in listed(
        match_people(*tables), "user_a user_b score group_id"
    ):
        assert score == pytest.approx(pair_score(people[a], people[b]), abs=1e-3)
        actual_best_scores |= Counter({a: score, b: score})
        actual_groups |= {a: group, b: group}
    assert actual_groups == {user: min(group) for user, group in groups.items()}
    assert dict(actual_best_scores) == pytest.approx(dict(best_scores), abs=1e-3)


def misspellings(name, count, max_edits, rng):
    names = {name}
    while len(names) < count:
        text = name
        for _ in range(rng.randint(1, max_edits)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos] + rng.choice(["", *"xyz"]) + text[pos + rng.randrange(2) :]
            )
        names.add(" ".join(text.split()[:: rng.choice([1, -1])]))
    return sorted(names)


def assert_all_matching_pairs_are_linked(people, min_score=0.5):
    """Assert that exactly the pairs reaching `min_score` are linked. Names must be distinct."""
    expected = {}
    for left, right in itertools.combinations(people, 2):
        if (expected_score := round(pair_score(left, right), 4)) >= min_score:
            expected[left[0], right[0]] = expected_score
    tables = make_table_df(DIM_USER, PERSON_COLUMNS, people), make_table_df(
        DIM_STUDENT_SCD2, FORMER_NAME_COLUMNS, []
    )
    links = listed(match_people(*tables, min_score), "user_a user_b score")
    assert len(links) == len(expected) > 0
    assert {(a, b): score for a, b, score in links} == pytest.approx(expected, abs=1e-3)


def test_shared_contact_is_scored_regardless_of_name_variant_count(at_any_size):
    rng = random.Random(18)
    names = misspellings("sam lee", 30, 3, rng)
    names += misspellings("carmen de rossi", 40, 5, rng)
    people = [
        (n, f"C{n}", name, "sam@x" if n % 4 else None, "1" if n % 3 else None, n % 2)
        for n, name in enumerate(names)
    ]
    assert_all_matching_pairs_are_linked(people)


@pytest.mark.parametrize("min_score", [0.5, 0.3])
def test_allowed_edit_distance_scales_with_name_length(min_score):
    rng = random.Random(19)
    names = misspellings("dominique van winterberg", 20, 4, rng)
    names += misspellings(
        "maximiliana theodora featherstonehaugh cholmondeley", 12, 8, rng
    )
    people = [(n, f"C{n}", name, None, None, n % 2) for n, name in enumerate(names)]
    assert_all_matching_pairs_are_linked(people, min_score)


@pytest.mark.parametrize("texts_per_salt", [2, 256])
def test_find_similar_names_excludes_false_positive_candidates(
    monkeypatch, texts_per_salt
):
    monkeypatch.setattr(alike_names, "_TEXTS_PER_SALT", texts_per_salt)
    rng = random.Random(20)
    edit_ratios = [0.001, 0.13, 0.38, 1.0]
    texts = {"".join(rng.choices("aé𠮷", k=rng.randrange(12))) for _ in range(50)}
    texts |= set(misspellings("zoë 𠮷 de la rossi", 30, 4, rng))
    rows = [
        (block, text, ratio)
        for block, ratio in enumerate(edit_ratios)
        for text in texts
    ]
    names = make_df("block int, name string, share double", rows)
    expected = [
        (block, a, b)
        for block, ratio in enumerate(edit_ratios)
        for a, b in itertools.permutations(texts, 2)
        if edits(a, b) <= ratio * max(len(a), len(b))
    ]
    actual = alike_names.find_similar_names(
        names.withColumn("spellings", array("name"))
    )
    assert sorted(listed(actual)) == sorted(expected)


def test_signatures_of_unrelated_names_are_not_materialized(spark):
    rng = random.Random(21)
    words = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(200)]
    people = [
        (n, f"C{n}", f"{words[n]} {words[~n]}", None, None, None) for n in range(100)
    ]
    tables = make_table_df(DIM_USER, PERSON_COLUMNS, people), make_table_df(
        DIM_STUDENT_SCD2, FORMER_NAME_COLUMNS, []
    )
    with capture_writes() as written_paths:
        assert match_people(*tables).isEmpty()
    assert max(spark.read.parquet(path).count() for path in written_paths) == len(
        people
    )


def test_every_matching_pair_in_extract_shares_a_group(spark, data_dir):
    tables = [
        Extract(spark, data_dir).read(table) for table in (DIM_USER, DIM_STUDENT_SCD2)
    ]
    links = listed(match_people(*tables), "user_a user_b group_id")
    groups = {user: group for *pair, group in links for user in pair}

    left, right = (
        person_matching._build_match_records(*tables).alias(side) for side in "ab"
    )
    max_length = greatest(*(length(concat_ws(" ", f"{side}.name")) for side in "ab"))
    edit_ratio = try_divide(
        person_matching._name_edit_distance(col("a.name"), col("b.name")), max_length
    )
    attributes = "email", "phone", "program"
    features = {
        f"same_{name}": expr(f"(a.{name} = b.{name}) IS TRUE") for name in attributes
    }
    features["name_similarity"] = coalesce(1 - edit_ratio, lit(0))
    pairs = left.join(right, expr("a.user_id < b.user_id")).withColumns(features)
    matching_pairs = listed(
        pairs.filter(person_matching._match_score() >= 0.5), "a.user_id b.user_id"
    )
    assert matching_pairs and all(groups[a] == groups[b] for a, b in matching_pairs)


def test_link_count_is_linear_for_skewed_name(as_if_large):
    people = [
        (n, f"C{n}", "?" if n % 3 else "Sam Lee", f"{n}@x", None, 1) for n in range(900)
    ]
    tables = make_table_df(DIM_USER, PERSON_COLUMNS, people), make_table_df(
        DIM_STUDENT_SCD2, FORMER_NAME_COLUMNS, []
    )
    assert row_multiset(match_people(*tables), "group_id") == {(0,): 299}


def test_export_does_not_overwrite_existing_output(tmp_path):
    users = make_table_df(
        DIM_USER, "user_id full_name role email phone", [(7, "A]", " x", None, None)]
    )
    exported = export_directory(users, str(tmp_path / "badges"), "json")
    assert listed(exported) == [
        (7, "EXT000000000007", "X", "A]", "[A]]]", "", None, "unknown")
    ]
    with pytest.raises(Exception, match="already exists"):
        export_directory(users, str(tmp_path / "badges"))
