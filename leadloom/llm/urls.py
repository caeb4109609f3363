"""URL filtering with explicit allow/block rules, falling back to a classifier when no rule matches.

The model is a logistic regression on the hashed character n-grams of host and path. Its weights
are a fixed-size literal in the query plan, so classifying URLs needs neither a join nor a shuffle.
"""

from __future__ import annotations

import csv
import string
from collections.abc import Sequence
from dataclasses import dataclass
from importlib.resources import files

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession

from leadloom.functions.columns import sql_text
from leadloom.llm.expressions import (
    collection_literal,
    create_literal_df,
    let,
    expand_struct,
)
from leadloom.session import stage

_GRAM_LENGTHS = (3, 4, 5)
_NUM_BUCKETS = 2**16

_HOST = f"translate(regexp_extract(url, '://([^/?#]*)'), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_PARTS = {
    "host": f"coalesce({_HOST}, '')",
    "path": "coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)'), '')",
}


@dataclass(frozen=True)
class UrlRule:
    """Allow or block the paths that start with `path`, on a lower-case `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self) -> str:
        """Return the SQL predicate that matches this rule against `host` and `path`."""
        return f"endswith('.' || host, {sql_text('.' + self.host)}) AND startswith(path, {sql_text(self.path)})"


@dataclass(frozen=True)
class UrlModel:
    """Coefficients for the log-odds of blocking: an intercept and one weight per n-gram hash bucket."""

    intercept: float
    weights: Sequence[float]


def fit_url_model(labelled: DataFrame, penalty: float = 0.01) -> UrlModel:
    """Fit the model on `url` and the boolean or 0/1 label `blocked`.

    Rows with a null in either column are ignored. If no n-grams remain for training, the model blocks nothing.
    """
    buckets_sql = let(f"cast({_ngram_buckets_sql()} AS ARRAY<STRING>)", **_PARTS)
    train_df = labelled.dropna(subset=["url", "blocked"]).selectExpr(
        "double(blocked) AS label", f"{buckets_sql} AS buckets"
    )
    train_df = stage(train_df, "url-grams").where("size(buckets) > 0")
    weights = [0.0] * _NUM_BUCKETS
    if train_df.isEmpty():
        return UrlModel(0.0, weights)
    vectorizer = CountVectorizer(
        inputCol="buckets", outputCol="features", vocabSize=_NUM_BUCKETS
    ).fit(train_df)
    model = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=50, tol=1e-5
    ).fit(vectorizer.transform(train_df))
    for bucket, weight in zip(
        vectorizer.vocabulary, model.coefficients.toArray().tolist()
    ):
        weights[int(bucket)] = round(weight, 4)
    return UrlModel(round(model.intercept, 4), weights)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add each `url`'s `host`, `path`, matched `rule`, `verdict` and the model's `block_probability`.

    The longest matching rule takes precedence, with ties broken by input order. If none matches, `rule`
    is null and the URL is blocked when its probability exceeds `threshold`. A URL that is null or lacks
    `://` has an empty host and path, and is scored by the intercept alone. Rows are classified independently.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict must be 'allow' or 'block'")
    rule_exprs = [
        f"if({rule.fits()}, struct({sql_text(rule.host + rule.path)} AS name, '{rule.verdict}' AS verdict), NULL)"
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    add_weight_sql = f"(total, bucket) -> total + {collection_literal(list(model.weights), 'array<double>')}[bucket]"
    classification_sql = let(
        "struct(host AS host, path AS path, rule.name AS rule,"
        f" coalesce(rule.verdict, if(chance > {threshold}, 'block', 'allow')) AS verdict, chance AS block_probability)",
        **_PARTS,
        rule=f"coalesce({', '.join([*rule_exprs, 'cast(NULL AS STRUCT<name STRING, verdict STRING>)'])})",
        chance=f"1 / (1 + exp(-aggregate({_ngram_buckets_sql()}, double('{model.intercept}'), {add_weight_sql})))",
    )
    return expand_struct(pages, classification_sql)


def load_starter_urls(spark: SparkSession) -> DataFrame:
    """Load the small bundled dataset of `url` and `blocked`, for use until you have your own labels.

    The URLs are synthetic and individually labelled. They cover gambling, pharma spam, adult, piracy, phishing
    and advertising sites, benign sites, benign lookalike hosts, and hosts where the label depends on the path.
    """
    reader = csv.DictReader(
        files(__package__).joinpath("labelled_urls.csv").read_text("utf-8").splitlines()
    )
    rows = [{"url": row["url"], "blocked": row["blocked"] == "1"} for row in reader]
    return create_literal_df(spark, rows, "url string, blocked boolean")


def _ngram_buckets_sql() -> str:
    """Return SQL for the distinct hash buckets of the n-grams in `host` and `path`.

    Each n-gram is hashed with and without its URL part's name, so words learned from hosts generalise to paths.
    """
    bucket_exprs = [
        f"flatten(transform(regexp_extract_all({text}, '(?s)(?=(.{{{length}}})).'),"
        f" gram -> array(pmod(hash('{part}', gram), {_NUM_BUCKETS}), pmod(hash(gram), {_NUM_BUCKETS}))))"
        for part, text in (("host", "'.' || host"), ("path", "path"))
        for length in _GRAM_LENGTHS
    ]
    return f"array_distinct(concat({', '.join(bucket_exprs)}))"
