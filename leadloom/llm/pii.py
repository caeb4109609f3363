"""Detection and redaction of personally identifiable information (PII).

Permissive regexes generate candidate spans, which may overlap. Boosted trees score each candidate
from its format and preceding words, and a per-kind threshold, calibrated on held-out examples, selects
the spans to redact. Matches of the four strict *base* patterns that pass validation are always selected.

Everything runs as a single row-level expression, so text is never shuffled. The patterns are possessive
and anchored at the start of a run, which keeps matching linear and avoids stack overflows on very long runs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.columns import sql_text
from leadloom.llm.boosting import boosted_trees_sql
from leadloom.llm.expressions import (
    TEXT_SQL,
    cumulative_max_ends,
    let,
    extract_matches,
    replace_spans,
    prefix_scan,
    expand_struct,
)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "bank_account", "secret")

_CONTEXT_CHARACTERS = 64
_SCORE_STEPS = 20
# Cost of a false negative relative to a false positive.
_FALSE_NEGATIVE_COST = 3


@dataclass(frozen=True)
class CandidatePattern:
    """A regex that generates candidate spans of one PII kind when preceded by a match of `lead`."""

    kind: str
    pattern: str
    is_base: bool = False
    lead: str = ""


# Matches an equals sign or a colon, or "is" or "was" followed by a word containing a digit.
_ASSIGNMENT_PATTERN = r"""(?:[=:] ?| (?:is|was) (?=["']?[^\s"',;/=:\d]*+\d))["']?"""

CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_base=True,
    ),
    CandidatePattern("ip", r"\d(?<!\d\d)\d*+(?:\.\d++){3}", is_base=True),
    CandidatePattern("card", r"\d(?:[ -]?\d)++", is_base=True),
    CandidatePattern("phone", r"\+\d[ ().\d-]+\d", is_base=True),
    CandidatePattern(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(](?i:at)[\])] ?[\w-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[\w-]++)++",
    ),
    CandidatePattern(
        "ip",
        r"\p{XDigit}(?<![\w:].)\p{XDigit}{0,3}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!\w)",
    ),
    CandidatePattern(
        "card",
        r"\d(?<!\d\d)(?:\d{11,18}+|\d{3}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\d)",
    ),
    CandidatePattern(
        "phone",
        r"[+(\d](?<![\w+(].)\d{0,4}[ .-]?\(?\d{2,4}\)?[ ./-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    ),
    CandidatePattern("national_id", r"\d(?<!\d\d)\d\d[ -]?\d\d[ -]?\d{4}(?!\d)"),
    CandidatePattern(
        "bank_account",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){3,7}+(?: ?\d{1,3})?(?!\w)",
    ),
    CandidatePattern("secret", r"(?<![\w-])(?=[\w-]{16})(?=[a-z_-]*+[A-Z\d])[\w-]++"),
    CandidatePattern("secret", r"""[^\s"',;/=:]{6,}+""", lead=_ASSIGNMENT_PATTERN),
)

# SQL validation predicates per kind, evaluated on the candidate's text (`found`) and its `digits`.
_VALIDATION_CHECKS = {
    "ip": r"forall(split(found, '\\.'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
    "card": "length(digits) BETWEEN 12 AND 19 AND luhn_check(digits)",
    "phone": "length(digits) BETWEEN 9 AND 15",
}

# Context keywords that indicate each kind of PII, and keywords that indicate non-PII numbers and codes.
_PASSWORD_CUES = "password|passwd|pwd|passphrase|passcode|passwort"
_CUES = {
    "email": "e-?mail|write|contact",
    "ip": "ip|ipv6|address|host|client",
    "card": "card|visa|mastercard|amex|carte|karte|tarjeta",
    "phone": "(?:tele)?phones?|tel|call|dial|mobile|cell|fax|hotline|telefon|téléphone|teléfono",
    "national_id": "ssns?|social security|tax id",
    "bank_account": "iban|account|konto|compte|cuenta",
    "secret": f"{_PASSWORD_CUES}|secret|token|key|bearer",
}
_NON_PII_CUES = "order|invoice|isbn|sku|serial|part|tracking|ref|version|build|commit|sha|checksum|total|timestamp"


def _match_flag_sql(text_sql: str, pattern: str) -> str:
    return f"int({text_sql} RLIKE {sql_text(pattern)})"


def _cue_distance_sql(cues: str) -> str:
    """Build SQL counting the words between the last cue and the candidate. Numbers are skipped so a cue covers a list."""
    cue_pattern = sql_text(rf"(?iu)(?<!\p{{L}})(?:{cues})(?!\p{{L}})")
    word_count_sql = (
        rf"regexp_count(element_at(split(before, {cue_pattern}), -1), r'\p{{L}}+')"
    )
    return f"if(before RLIKE {cue_pattern}, {word_count_sql}, {_CONTEXT_CHARACTERS})"


def _build_feature_exprs(kind: str) -> dict[str, str]:
    """Build SQL features from a candidate's text (`found`), its `digits` and the context `before` and `after` it."""
    return {
        **{f"is_{name}": str(int(name == kind)) for name in KINDS},
        "well_formed": f"int({_VALIDATION_CHECKS.get(kind, 'true')})",
        "characters": "length(found)",
        "digit_count": "length(digits)",
        "capitals": "regexp_count(found, '[A-Z]')",
        "small_letters": "regexp_count(found, '[a-z]')",
        "gaps": "regexp_count(found, '[ -]')",
        "dots": "regexp_count(found, '[.]')",
        "colons": "regexp_count(found, ':')",
        "bracketed": _match_flag_sql("found", r"[\[(]\w+[\])]"),
        "international": _match_flag_sql("found", r"^\+"),
        "key_prefix": _match_flag_sql(
            "found", r"^(?:AKIA|ASIA|AIza|gh[pos]_|[sp]k[_-]|xox[bp]-)"
        ),
        "wordlike": _match_flag_sql("found", r"\A[\p{L}_.()!?-]{1,24}\z"),
        "since_cue": _cue_distance_sql(_CUES[kind]),
        "since_password_cue": (
            _cue_distance_sql(_PASSWORD_CUES)
            if kind == "secret"
            else str(_CONTEXT_CHARACTERS)
        ),
        "since_harmless_cue": _cue_distance_sql(_NON_PII_CUES),
        "assigned": _match_flag_sql("before", r"""[=:] ?["']?\z"""),
        "continues_left": _match_flag_sql("before", r"(?:\w|\d[.,-]|/)\z"),
        "continues_right": _match_flag_sql("after", r"^(?:\w|[.,-]\d|/)"),
    }


@dataclass(frozen=True)
class SpanModel:
    """A SQL expression for the probability that a `candidate` is PII, and the per-kind thresholds it must exceed."""

    probability: str
    thresholds: Mapping[str, float]


def fit_span_model(examples: DataFrame, max_candidates: int = 50_000) -> SpanModel:
    """Train a model on texts with PII labeled in `spans`, an array of `kind`, `start` and `end` structs.

    A candidate is positive if it exactly matches a labeled span. Thresholds are calibrated on all
    candidates from rows where the boolean `calibrates` is true, or from a quarter of the rows if that
    column is missing. Kinds with no calibration candidates default to 0.5. The trees are trained on
    at most `max_candidates` candidates from the remaining rows.
    """
    if "calibrates" not in examples.columns:
        examples = examples.withColumn(
            "calibrates", F.expr("pmod(xxhash64(text), 4) = 0")
        )
    exact_match_sql = " AND ".join(
        f"span.{field} = candidate.{field}" for field in ("kind", "start", "end")
    )
    candidate_sql = f"explode({_candidates_sql()}) AS candidate"
    candidates = examples.selectExpr(
        "xxhash64(text) AS draw", "calibrates", "spans", candidate_sql
    )
    candidates = candidates.withColumn(
        "label",
        F.expr(f"int(coalesce(exists(spans, span -> {exact_match_sql}), false))"),
    )
    feature_cols = [
        f"candidate.features.{name}" for name in _build_feature_exprs(KINDS[0])
    ]
    train_sample = (
        candidates.where("calibrates IS NOT TRUE")
        .orderBy("draw", "candidate")
        .limit(max_candidates)
    )
    train_data = np.array(
        train_sample.select("label", *feature_cols).collect(), np.int64
    ).reshape(-1, len(feature_cols) + 1)
    probability_sql = boosted_trees_sql(
        train_data[:, 1:], train_data[:, 0], feature_cols
    )

    held_out = candidates.where("calibrates")
    score_counts = held_out.groupBy(
        "candidate.kind", F.expr(f"floor({_SCORE_STEPS} * {probability_sql})"), "label"
    ).count()
    score_counts = score_counts.collect()
    return SpanModel(
        probability_sql,
        {
            kind: _select_threshold([row[1:] for row in score_counts if row[0] == kind])
            for kind in KINDS
        },
    )


def with_pii_spans(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add a `spans` column of structs with `kind`, `start`, exclusive `end` (both in code points) and `is_base`.

    Spans are sorted by start, then in `KINDS` order. Base spans are always kept, even if they overlap;
    other spans are dropped if contained in a retained span. Null or empty texts have no spans.
    Each row is processed independently, regardless of its other columns.
    """
    threshold_cases = " ".join(
        f"WHEN '{kind}' THEN {value}D" for kind, value in model.thresholds.items()
    )
    is_selected_sql = f"candidate.is_base OR {model.probability} > CASE candidate.kind {threshold_cases} END"
    rank_sql = f"array_position(array({', '.join(map(sql_text, KINDS))}), one.kind)"
    sort_key_sql = (
        "struct(one.start AS start, -one.end AS lack, NOT one.is_base AS is_added,"
        f" {rank_sql} AS rank, one.kind AS kind, one.end AS end)"
    )
    span_sql = "struct(one.kind AS kind, one.start AS start, one.end AS end, NOT one.is_added AS is_base)"
    spans_sql = let(
        f"sort_array(transform(kept, one -> struct(one.start AS start, one.rank AS rank, {span_sql} AS span))).span",
        chosen=f"sort_array(transform(filter({_candidates_sql()}, candidate -> {is_selected_sql}), one -> {sort_key_sql}))",
        reach=cumulative_max_ends("chosen"),
        kept="filter(chosen, (one, nth) -> NOT one.is_added OR one.end > coalesce(get(reach, nth - 1), 0))",
    )
    return expand_struct(documents, f"struct({spans_sql} AS spans)")


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add `spans` using `with_pii_spans`, and replace each span in `text` with a placeholder such as `[EMAIL]`.

    Overlapping spans share the first span's placeholder. Texts without spans, including nulls, are unchanged.
    """
    redacted_sql = replace_spans(
        "split(text, '')", "spans", "'[' || upper(span.kind) || ']'"
    )
    return with_pii_spans(documents, model).withColumn(
        "text", F.expr(f"if(size(spans) = 0, text, {redacted_sql})")
    )


def _candidates_sql() -> str:
    return f"concat({', '.join(map(_pattern_candidates_sql, CANDIDATE_PATTERNS))})"


def _pattern_candidates_sql(generator: CandidatePattern) -> str:
    """Build SQL for one pattern's candidates, deriving offsets from the lengths of matches and the gaps between them."""
    pattern = generator.lead + generator.pattern
    features_sql = ", ".join(
        f"{expr} AS {name}"
        for name, expr in _build_feature_exprs(generator.kind).items()
    )
    # Each match has at least two characters, so this many preceding matches fill the context window.
    lookback = _CONTEXT_CHARACTERS // 2
    preceding_text_sql = f"array_join(slice(tails, greatest(nth - {lookback}, 0) + 1, least(nth, {lookback})), '')"
    candidate_sql = let(
        f"struct('{generator.kind}' AS kind, ends[nth] - length(found) AS start, ends[nth] AS end,"
        f" {generator.is_base} AND features.well_formed = 1 AS is_base, features AS features)",
        found=f"regexp_replace(hit, {sql_text('^' + generator.lead)}, '')",
        digits="regexp_replace(found, '[^0-9]', '')",
        before=f"right({preceding_text_sql} || gaps[nth], {_CONTEXT_CHARACTERS}) || left(hit, length(hit) - length(found))",
        after="left(left(gaps[nth + 1], 2) || coalesce(get(hits, nth + 1), ''), 2)",
        features=f"struct({features_sql})",
    )
    candidate_array_sql = let(
        f"transform(hits, (hit, nth) -> {candidate_sql})",
        gaps=f"split(text, {sql_text(pattern)})",
        tails=f"transform(hits, (hit, nth) -> right(gaps[nth] || hit, {_CONTEXT_CHARACTERS}))",
        ends=prefix_scan(
            "transform(hits, (hit, nth) -> length(gaps[nth]) + length(hit))"
        ),
    )
    return let(
        f"if(size(hits) = 0, array(), {candidate_array_sql})",
        hits=extract_matches(TEXT_SQL, pattern),
    )


def _select_threshold(score_counts: Sequence[tuple[int, int, int]]) -> float:
    """Return the lowest-cost threshold for (score bucket, label, count) rows, breaking ties toward 0.5."""

    def cost(cutoff: int) -> tuple[int, float]:
        false_negatives = sum(
            count for bucket, label, count in score_counts if label and bucket < cutoff
        )
        false_positives = sum(
            count
            for bucket, label, count in score_counts
            if not label and bucket >= cutoff
        )
        return _FALSE_NEGATIVE_COST * false_negatives + false_positives, abs(
            cutoff - _SCORE_STEPS / 2
        )

    return min(range(1, _SCORE_STEPS), key=cost) / _SCORE_STEPS
