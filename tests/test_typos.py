"""Test the edit-distance join against a brute-force pairwise comparison. All email addresses are synthetic."""

import random
import string
from itertools import combinations

import pytest

from leadloom.operators.typos import (
    generate_candidate_pairs,
    normalize_emails,
    find_typo_pairs,
)
from tests.builders import make_df
from tests.support import collect_sorted_rows, stages_run


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def make_emails_df(spark, emails):
    return make_df(spark, "email string", [(email,) for email in emails])


@pytest.mark.parametrize("max_distance", [1, 2])
def test_typo_pairs_match_brute_force(spark, like_a_cluster, max_distance):
    rng = random.Random(max_distance)
    emails = [
        "",
        "a",
        "ab",
        "0123456789",
        "ann@mail.example",
        "customer.service@shop.test",
        "zoë\U0001f680@é.example",
    ]
    for _ in range(200):
        email = rng.choice(emails)
        pos = rng.randint(0, len(email))
        emails.append(
            email[:pos]
            + rng.choice(["", "x", "é", "\U0001f680", "ab"])
            + email[pos + rng.randint(0, 2) :]
        )
    emails += [f"user{i:02}@a.test" for i in range(40)]
    candidate_pairs = (
        (a, b)
        for a, b in combinations(sorted(set(emails)), 2)
        if abs(len(a) - len(b)) <= max_distance
    )
    expected = [
        (a, b, distance)
        for a, b in candidate_pairs
        if (distance := edit_distance(a, b)) <= max_distance
    ]
    actual_df = find_typo_pairs(
        make_emails_df(spark, [*emails, *emails[:9], None]), max_distance=max_distance
    )
    assert collect_sorted_rows(actual_df, "email_a", "email_b", "distance") == expected


def test_shared_prefix_and_domain_yield_fewer_candidate_pairs_than_emails(spark):
    rng = random.Random(3)
    names = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(600)]
    emails = [
        pattern.format(name)
        for name in names
        for pattern in ("{}@big.example", "newsletter.{}@big.example")
    ]
    assert generate_candidate_pairs(make_emails_df(spark, emails)).count() < len(emails)


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_splitting_or_tiling_oversized_blocks_preserves_all_matches(
    spark, max_distance
):
    rng = random.Random(max_distance)
    patterns = ["{}@big.example", "newsletter.{}@big.example", "ann@{}.example"]
    emails = [
        pattern.format("".join(rng.choices("abcdé", k=12)))
        for pattern in patterns
        for _ in range(60)
    ]
    for _ in range(600):
        email = rng.choice(emails)
        pos = rng.randint(0, len(email))
        emails.append(
            email[:pos]
            + rng.choice(["", "x", "\U0001f680", "ab"])
            + email[pos + rng.randint(0, 2) :]
        )
    emails += ["", *(f"user{chr(0x4E00 + i)}@a.test" for i in range(120))]
    emails_df = make_emails_df(spark, sorted(set(emails)))
    all_pairs_df = (
        emails_df.toDF("a")
        .crossJoin(emails_df.toDF("b"))
        .selectExpr("a", "b", "levenshtein(a, b) AS distance")
    )
    expected = set(
        collect_sorted_rows(
            all_pairs_df.where(f"a < b AND distance <= {max_distance}"), "a", "b"
        )
    )
    assert expected <= set(
        collect_sorted_rows(
            generate_candidate_pairs(
                emails_df, max_distance=max_distance, max_block=100
            ).distinct()
        )
    )


def test_shuffle_records_per_email_are_bounded(spark):
    emails_df = spark.range(20_000).selectExpr(
        "'sales.' || left(md5(string(id)), 10) || '@big.example' AS email"
    )
    with stages_run(spark) as stages:
        find_typo_pairs(emails_df).count()
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 20 * 20_000


def test_emails_are_trimmed_and_lowercased_and_empty_input_has_no_pairs(spark):
    assert collect_sorted_rows(
        normalize_emails(make_emails_df(spark, [" Ann@X.test ", "  ", None]))
    ) == [("ann@x.test",)]
    assert find_typo_pairs(make_emails_df(spark, [])).isEmpty()
