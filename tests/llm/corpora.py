"""Small test corpora. All texts, addresses, numbers and keys in the corpus tests are synthetic."""

import random

from pyspark.sql.functions import lit

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "É İ ẞ \U0001f680 a\u00a0b c\u2003d e\x1cf \u0301x",
    "same four words here",
    "same four words here",
    "x" * 100_000,
    "again " * 20_000,
]


def generate_words(seed, num_words):
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo".split()
    return [
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.25
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(num_words)
    ]


def join_words(*parts):
    return " ".join(word for part in parts for word in part)


def documents(spark, texts, ids=None):
    return make_df(
        spark,
        "doc_id bigint, text string",
        list(zip(ids or range(len(texts)), texts, strict=True)),
    )


def with_conflicting_columns(df, *column_names):
    """Add string columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns({name: lit("mine") for name in column_names})


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
