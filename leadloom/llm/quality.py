"""Document quality scoring with weak supervision.

Simple labeling rules vote for a document, against it, or abstain. Expectation-maximisation estimates
each rule's accuracy from their agreement alone (Dawid and Skene, "Maximum likelihood estimation of
observer error-rates using the EM algorithm", 1979). A document is then scored by its posterior
probability of being good, so a single negative vote from a noisy rule doesn't filter it out.

The model is fitted on vote pattern counts aggregated over all documents. There are at most
`3 ** len(rules)` patterns, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from leadloom.functions.columns import sql_text
from leadloom.llm.expressions import (
    TEXT_SQL,
    WORD_PATTERN,
    let,
    extract_matches,
    expand_struct,
)
from leadloom.session import stage

AGAINST, ABSTAIN, IN_FAVOUR = _VOTES = range(3)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
_WINDOW_WORDS = 8
_MAX_RULES = 12
_MAX_STEPS = 200
_TOLERANCE = 1e-7

# The most common function words in English, German, French and Spanish.
_FUNCTION_WORDS = (
    "the of and to a in is that it for with as was on "
    "der die und das den von zu mit ist nicht ein eine "
    "le la les de des et un une du dans pour que "
    "el los las y en del por con se una"
).split()


@dataclass(frozen=True)
class LabelingRule:
    """SQL predicates on the metrics for voting `against` or `in_favour`. If neither holds, the rule abstains."""

    name: str
    against: str
    in_favour: str = "false"

    def vote(self) -> str:
        """Return the vote as a SQL expression."""
        return f"CASE WHEN {self.against} THEN {AGAINST} WHEN {self.in_favour} THEN {IN_FAVOUR} ELSE {ABSTAIN} END"


LABELING_RULES = (
    LabelingRule("symbols", "n_symbols > 0.1 * n_words"),
    LabelingRule(
        "letters",
        "n_non_letters > 0.2 * word_chars",
        "n_non_letters < 0.08 * word_chars",
    ),
    LabelingRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    LabelingRule("shouting", "n_capitals > 0.4 * word_chars"),
    LabelingRule(
        "function_words",
        "n_words >= 20 AND n_function_words < 0.02 * n_words",
        "n_function_words > 0.1 * n_words",
    ),
    LabelingRule(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.75)",
        "n_distinct_words > pow(n_words, 0.9)",
    ),
    LabelingRule("stutter", "n_stutters > 0.2 * n_words"),
    LabelingRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    LabelingRule("repeated_phrases", "n_repeat_words > 0.2 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's vote probabilities given a good or bad one."""

    rules: Sequence[LabelingRule]
    good_share: float
    if_good: Sequence[Sequence[float]]
    if_bad: Sequence[Sequence[float]]

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        result = {}
        for rule, good_probs, bad_probs in zip(self.rules, self.if_good, self.if_bad):
            p_correct = (
                self.good_share * good_probs[IN_FAVOUR]
                + (1 - self.good_share) * bad_probs[AGAINST]
            )
            p_incorrect = (
                self.good_share * good_probs[AGAINST]
                + (1 - self.good_share) * bad_probs[IN_FAVOUR]
            )
            result[rule.name] = p_correct / (p_correct + p_incorrect)
        return result

    def chance_of_good(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document is good, given its vote pattern."""
        joint_good = self.good_share * math.prod(
            probs[vote] for probs, vote in zip(self.if_good, votes)
        )
        joint_bad = (1 - self.good_share) * math.prod(
            probs[vote] for probs, vote in zip(self.if_bad, votes)
        )
        return joint_good / (joint_good + joint_bad)

    def judge(self, metrics: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the `kept` flag and the posterior as `quality`. Rows that fail the base checks are never kept."""
        odds_against = [f"{(1 - self.good_share) / self.good_share}D"]
        for rule, good_probs, bad_probs in zip(self.rules, self.if_good, self.if_bad):
            odds_against.append(
                f"array({', '.join(f'{bad_probs[vote] / good_probs[vote]}D' for vote in _VOTES)})[{rule.vote()}]"
            )
        quality = F.expr(f"1 / (1 + {' * '.join(odds_against)})")
        return metrics.withColumns(
            {"kept": ~col("base_failed") & (quality >= threshold), "quality": quality}
        )


def assess_quality(
    documents: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id`, metrics, `kept` and `quality`, scanning the texts once.

    Rows are scored individually, even with null or duplicate ids. The threshold is inclusive.
    A null or empty text has 0 for every metric and therefore fails the base checks.
    """
    metrics = stage(
        with_quality_metrics(documents.select("doc_id", "text")).drop("text"),
        "quality-measures",
    )
    return fit_label_model(metrics, rules).judge(metrics, threshold)


def with_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the metrics used by the labeling rules, and `base_failed` for texts that are too short or too repetitive."""
    function_words = ", ".join(map(sql_text, _FUNCTION_WORDS))
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(characters)",
        "n_symbols": _char_count_sql("[#*$%&|<>]"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_sql(),
        "n_lines": "size(lines)",
        "n_non_letters": _char_count_sql(r"\P{L}"),
        "n_capitals": _char_count_sql(r"\p{Lu}"),
        "n_distinct_words": "size(array_distinct(words))",
        "n_function_words": f"size(filter(words, word -> word IN ({function_words})))",
        "n_stutters": "size(filter(words, (word, place) -> word = get(words, place + 1)))",
    }
    metrics_sql = let(
        f"struct({', '.join(f'bigint({expr}) AS {name}' for name, expr in metric_exprs.items())})",
        lines=rf"filter(split({TEXT_SQL}, '\n'), line -> line RLIKE {sql_text(WORD_PATTERN)})",
        words=extract_matches(TEXT_SQL, WORD_PATTERN),
        characters="concat_ws('', words)",
        marks=r"regexp_replace(characters, '\\p{Ll}+', '')",
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return expand_struct(documents, metrics_sql).withColumn(
        "base_failed", F.expr(base_failed)
    )


def fit_label_model(
    metrics: DataFrame, rules: Sequence[LabelingRule] = LABELING_RULES
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows, without ground-truth labels."""
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(
            f"Give 1 to {_MAX_RULES} rules, so that the table of vote patterns stays small"
        )
    patterns = (
        metrics.groupBy(array(*(F.expr(rule.vote()) for rule in rules)))
        .count()
        .collect()
    )
    counts = {tuple(votes): count for votes, count in sorted(patterns)}
    # Each negative vote lowers the initial posterior, which determines which latent class is the good one.
    posteriors = {votes: 0.99 * 0.3 ** votes.count(AGAINST) for votes in counts}
    for _ in range(_MAX_STEPS):
        model = _estimate_model_params(rules, counts, posteriors)
        previous, posteriors = posteriors, {
            votes: model.chance_of_good(votes) for votes in counts
        }
        if all(
            abs(posteriors[votes] - previous[votes]) < _TOLERANCE for votes in counts
        ):
            break
    return model


def _estimate_model_params(
    rules: Sequence[LabelingRule],
    counts: Mapping[tuple, int],
    posteriors: Mapping[tuple, float],
) -> LabelModel:
    def estimate_probs(
        weights: Mapping[tuple, float], prior: Sequence[float]
    ) -> list[list[float]]:
        vote_counts = [list(prior) for _ in rules]
        for votes, weight in weights.items():
            for rule_counts, vote in zip(vote_counts, votes):
                rule_counts[vote] += weight
        return [
            [weight / sum(rule_counts) for weight in rule_counts]
            for rule_counts in vote_counts
        ]

    good_counts = {votes: count * posteriors[votes] for votes, count in counts.items()}
    bad_counts = {votes: count - good_counts[votes] for votes, count in counts.items()}
    # The priors assume rules are better than random. This avoids splitting a small or clean corpus into two classes.
    good_share = (sum(good_counts.values()) + 4) / (sum(counts.values()) + 5)
    return LabelModel(
        rules,
        good_share,
        estimate_probs(good_counts, (0.5, 2, 2)),
        estimate_probs(bad_counts, (2, 2, 0.5)),
    )


def _char_count_sql(character_class: str) -> str:
    return f"length(concat_ws('', {extract_matches('marks', character_class + '+')}))"


def _repeated_word_count_sql() -> str:
    """Build SQL to count words in repeated n-grams. Candidates are found by sorting hashes, then compared as text."""
    hashes = "transform(words, word -> xxhash64(word))"
    for width in (2**exponent for exponent in range(int(math.log2(_WINDOW_WORDS)))):
        combined_hashes = f"zip_with(halves, slice(halves, {width + 1}, size(halves)), (a, b) -> a ^ shiftleft(b, {width}))"
        hashes = let(combined_hashes, halves=hashes)
    adjacent_hashes = (
        "shiftright(get(keys, place - 1), 32), shiftright(get(keys, place + 1), 32)"
    )
    start = "int(key & 4294967295)"
    ngram = f"struct(concat_ws(' ', slice(words, {start} + 1, {_WINDOW_WORDS})) AS phrase, {start} AS start)"
    is_duplicate = "one.phrase IN (get(suspects, place - 1).phrase, get(suspects, place + 1).phrase)"
    newly_covered = f"least({_WINDOW_WORDS}, get(twins, place + 1) - start)"
    return let(
        f"aggregate(transform(twins, (start, place) -> {newly_covered}), 0, (total, more) -> total + more)",
        whole=f"slice({hashes}, 1, greatest(size(words) - {_WINDOW_WORDS - 1}, 0))",
        keys="sort_array(transform(whole, (code, place) -> coalesce(code & -4294967296 | place, 0)))",
        suspects=f"sort_array(transform(filter(keys, (key, place) -> shiftright(key, 32) IN ({adjacent_hashes})),"
        f" key -> {ngram}))",
        twins=f"sort_array(transform(filter(suspects, (one, place) -> {is_duplicate}), one -> one.start))",
    )
