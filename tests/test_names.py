"""Tests for fuzzy matching of issuer names. The names are synthetic."""

from collections import defaultdict
from datetime import date
from itertools import combinations
from random import Random

import numpy as np
import pytest

from candlemill.operators.names import (
    generate_candidate_pairs,
    find_similar_names,
    link_issuers,
    find_nearest_names,
    trace_issuers,
)
from candlemill.queries.listings import link_issuer_names, trace_latest_issuers
from candlemill.schemas import LISTING
from tests.support import assert_same_rows, make_dataframe, read_records

NAME_SCHEMA = "node bigint, name string"


def is_within_edit_distance(
    left: str, right: str, max_edits: int = 2, chars_per_edit: int = 5
) -> bool:
    allowed_edits = min(max_edits, max(len(left), len(right)) // chars_per_edit)
    if abs(len(left) - len(right)) > allowed_edits:
        return False
    distances = positions = np.arange(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        distances = np.append(
            i,
            np.minimum(
                distances[1:] + 1,
                distances[:-1] + [left_char != right_char for right_char in right],
            ),
        )
        distances = np.minimum.accumulate(distances - positions) + positions
    return distances[-1] <= allowed_edits


def brute_force_name_groups(listing: list[tuple]) -> list[tuple]:
    editions = defaultdict(list)
    codes = defaultdict(set)
    for edition, code, issuer in (row for row in listing if row[2]):
        editions[issuer].append(edition)
        codes[issuer] |= {code} - {None}
    link_counts, groups = dict.fromkeys(editions, 0), {
        name: {name} for name in editions
    }
    for left, right in (
        pair for pair in combinations(editions, 2) if is_within_edit_distance(*pair)
    ):
        link_counts[left], link_counts[right] = (
            link_counts[left] + 1,
            link_counts[right] + 1,
        )
        groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return [
        (
            name,
            min(dates),
            max(dates),
            link_counts[name],
            canonical_name,
            len(set().union(*(codes[member] for member in groups[name]))),
        )
        for name, dates in editions.items()
        for _, canonical_name in [
            min((min(editions[member]), member) for member in groups[name])
        ]
    ]


def make_spelling_variants(seed: int, count: int, letters: str) -> list[str]:
    rng = Random(seed)
    names = [letters[0] * length for length in range(1, 14)]
    while len(names) < count:
        name = rng.choice(names)
        position = rng.randrange(len(name) + 1)
        variant = (
            name[:position]
            + rng.choice(["", *letters])
            + name[position + rng.randrange(2) :]
        )
        names += [variant] * (variant not in ("", *names))
    return names


def test_issuer_linking_matches_brute_force_on_sample(spark, sample):
    expected = brute_force_name_groups(
        [
            (row["edition"], row["code"], row["issuer"])
            for row in read_records(sample, "listing")
        ]
    )
    assert any(row[3] for row in expected)
    assert_same_rows(link_issuer_names(spark, sample), expected)


@pytest.mark.parametrize("limits", [(2, 5), (3, 4)])
def test_blocking_finds_all_matches_when_repeated_letters_cause_skew(spark, limits):
    names = list(enumerate(make_spelling_variants(0, 250, "a 😀\n")))
    expected = [
        (left_id, right_id)
        for (left_id, x), (right_id, y) in combinations(names, 2)
        if is_within_edit_distance(x, y, *limits)
    ]
    assert_same_rows(
        find_similar_names(
            make_dataframe(spark, names, NAME_SCHEMA), *limits, tile_side=8
        ),
        expected,
    )


def test_issuer_linking_handles_transitive_matches_ties_duplicates_and_blanks(spark):
    long_name = "".join(Random(0).choices("アイウエオ", k=700))
    early = date(2022, 1, 31)
    late = date(2023, 1, 31)
    chain = ["x" * step + "y" * (12 - step) for step in range(0, 13, 2)]
    rows = [(late, str(i % 3), name) for i, name in enumerate(chain)] + [
        (early, None, chain[3])
    ] * 2
    rows += [
        (late, None, name)
        for name in (
            "Acme😀",
            "Acmeｚ",
            "Acme",
            "acme",
            "ＡＣＭＥ",
            "",
            None,
            " ",
            long_name,
            long_name[2:],
        )
    ]
    listing = make_dataframe(
        spark, [(i, *row, None, None, None) for i, row in enumerate(rows)], LISTING
    )
    expected = brute_force_name_groups(rows)
    assert {
        (chain[0], late, late, 1, chain[3], 3),
        ("Acme😀", late, late, 2, "Acme", 0),
    } <= set(expected)
    assert_same_rows(link_issuers(listing), expected)


def test_shared_company_suffix_does_not_inflate_candidate_pairs(spark):
    rng = Random(0)
    syllables = [chr(codepoint) for codepoint in range(ord("ア"), ord("ン"))]
    names = make_dataframe(
        spark,
        [(i, "".join(rng.choices(syllables, k=7)) + " Holdings") for i in range(4000)],
        NAME_SCHEMA,
    )
    assert generate_candidate_pairs(names, 2, 5).count() < 4000


def brute_force_nearest_name(name: str, known_names: set[str]) -> tuple:
    for edits in range(3):
        if matches := [
            candidate
            for candidate in known_names
            if is_within_edit_distance(name, candidate, edits)
        ]:
            return name, min(matches), edits, len(matches)
    return name, None, None, 0


@pytest.mark.parametrize("letters, tile_side", [("ab", 4), ("abcdeｆ😀 \n", 256)])
def test_nearest_names_match_brute_force(spark, letters, tile_side):
    names = [*make_spelling_variants(3, 240, letters), "zzzzzz"]
    query_names = [*names[::2], names[-1]]
    known_names = names[:-1:3]
    input_dfs = (
        make_dataframe(
            spark, [(name,) for name in [*side, *side, "", None]], "name string"
        )
        for side in (query_names, known_names)
    )
    expected = [
        brute_force_nearest_name(name, set(known_names) - {""})
        for name in set(query_names) - {""}
    ]
    assert {row[2] for row in expected} == {None, 0, 1, 2}
    assert_same_rows(find_nearest_names(*input_dfs, tile_side=tile_side), expected)


def test_issuers_are_classified_as_known_respelled_or_new(spark):
    previous_names = ["Kiso", "Hoku Steel", "Haku Steel", "Umi"]
    latest_names = ["Kiso", "Huku Steel", "Ume", "Ume", None, ""]
    rows = [
        (date(2025, month, 28), name)
        for month, names in [(1, previous_names), (2, latest_names)]
        for name in names
    ]
    result = trace_issuers(make_dataframe(spark, rows, "edition date, issuer string"))
    respelled = ("Huku Steel", "respelled", "Haku Steel", 1, 2)
    assert_same_rows(
        result,
        [("Kiso", "known", "Kiso", 0, 1), respelled, ("Ume", "new", None, None, 0)],
    )


def test_issuer_tracing_matches_brute_force_on_sample(spark, sample):
    listing = read_records(sample, "listing")
    latest_edition = max(row["edition"] for row in listing)
    names_by_is_latest = defaultdict(set)
    for row in (row for row in listing if row["issuer"]):
        names_by_is_latest[row["edition"] == latest_edition].add(row["issuer"])
    expected = [
        brute_force_nearest_name(name, names_by_is_latest[False])
        for name in names_by_is_latest[True]
    ]
    assert_same_rows(trace_latest_issuers(spark, sample).drop("status"), expected)
