"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Every window of a
document is compressed with both, and is flagged as toxic if the bytes saved by the toxic dictionary
reach a threshold. Held-out labels are used to select that threshold and calibrate the probability.

Raw text gives a weak signal, since random syllable matches outweigh a few abusive words. Two
steps remove that noise. Text is encoded as *stems*: fixed-width codes of each word's prefixes,
which can't match partially and are robust to inflection. Each class's training text is then
filtered to its discriminative stems. When toxic texts are just non-toxic ones with abuse added,
the non-toxic class has few discriminative stems, and the toxic dictionary dominates the score.

A token longer than the longest stem may contain several words, as in compounds and in scripts
without spaces, so stems are extracted at each of its character offsets.
"""

from __future__ import annotations

import operator
import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    exp,
    explode,
    expr,
    lit,
    log1p,
    signum,
    xxhash64,
)

from leadloom.llm.expressions import TEXT_SQL, unique_column_name
from leadloom.operators.joins import broadcast_if_small, materialize_for_join, lookup
from leadloom.session import stage

_STEM_BYTES = np.array([4, 5, 6, 8])
_CODE_BYTES = 8
_WINDOW_BYTES = 64 * _CODE_BYTES
# Lookup tables indexed by a word's remaining bytes (up to the code size): applicable stem lengths and their bit shifts.
_REMAINING_BYTES = np.arange(_CODE_BYTES + 1)[:, None]
_STEM_LENGTH_MASK = _REMAINING_BYTES > np.append(0, _STEM_BYTES[:-1])
_STEM_SHIFT_BITS = (
    8 * (_CODE_BYTES - np.minimum(_REMAINING_BYTES, _STEM_BYTES))
).astype(np.uint8)
_NON_ASCII_SYMBOL_PATTERN = re.compile(r"[^\x00-\x7f\w]")
# Non-ASCII separators are replaced with spaces before this table is used.
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Candidate thresholds for calibration, in bytes saved per window.
_SAVINGS_THRESHOLDS = (1, 2, 4, 6, 9)
# zstandard stores a block uncompressed unless it shrinks by a minimum margin. This padding provides that margin.
_PADDING = bytes(32)

_DICTIONARY_BYTES = 2**17
# Cap a stem's count per training document, so that one repetitive text can't make it discriminative.
_DENSITY_COUNT_CAP = 8
_EVIDENCE_COUNT_CAP = 3
# Minimum between-class density ratio and log-likelihood ratio for a discriminative stem.
_MIN_LIFT = 20
_MIN_EVIDENCE = 7
# Decay factor applied to a document's weight each time one of its stems is selected.
_RETAINED_WEIGHT_FRACTION = 0.75
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """The two compression dictionaries, the per-window savings threshold and the logistic regression weights."""

    toxic: bytes
    ordinary: bytes
    min_saving: int
    weights: Sequence[float]


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_per_class: int = 5000
) -> ToxicityModel:
    """Fit the model on `documents` joined by `doc_id` to `labels`, whose `toxic` column is 0 or 1.

    The dictionaries are trained on at most `max_per_class` documents per class, hash-sampled from
    80% of the ids. All labelled documents in the other 20% are used for calibration. Null ids and
    labels are ignored, and conflicting labels resolve to toxic. Without labels, all scores are low.
    """
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
        .dropna()
        .where("toxic IN (0, 1)")
    )
    labels = (
        labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts, "doc_id", "left_semi")
    )
    labels = stage(labels, "toxicity-labels")
    is_held_out = expr(f"pmod(xxhash64(doc_id, 'fold'), {_CALIBRATION_FOLDS}) = 0")

    non_toxic_ids, toxic_ids = (
        labels.where(~is_held_out & (col("toxic") == label))
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    sample = texts.join(broadcast(non_toxic_ids.union(toxic_ids)), "doc_id")
    non_toxic_dict, toxic_dict = map(
        _train_dictionary, _extract_discriminative_stems(sample)
    )

    held_out = texts.where(is_held_out).join(
        broadcast_if_small(labels.where(is_held_out)), "doc_id"
    )
    histogram = (
        held_out.select(
            "toxic",
            _compression_savings(toxic_dict, non_toxic_dict, _SAVINGS_THRESHOLDS).alias(
                "savings"
            ),
        )
        .selectExpr(
            "posexplode(savings.totals) AS (choice, saved)", "savings.windows", "toxic"
        )
        .groupBy(
            "choice",
            "toxic",
            *(
                F.round(feature, 1)
                for feature in _toxicity_features(col("saved"), col("windows"))
            ),
        )
        .count()
    )
    histogram = np.array(sorted(histogram.collect()), float).reshape(-1, 5)
    fits = [
        _fit_logistic_regression(histogram[histogram[:, 0] == i, 1:])
        for i in range(len(_SAVINGS_THRESHOLDS))
    ]
    (_, *weights), min_saving = min(zip(fits, _SAVINGS_THRESHOLDS))
    return ToxicityModel(toxic_dict, non_toxic_dict, min_saving, weights)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic, which depends only on the text.

    Null or empty text scores the same as any text without a toxic window. Identical texts get identical scores.
    """
    temp_col = unique_column_name()
    # The explode blocks predicate pushdown, so a later filter on the score doesn't compress every text twice.
    savings_df = documents.withColumn(
        temp_col,
        explode(
            array(_compression_savings(model.toxic, model.ordinary, [model.min_saving]))
        ),
    )
    features = (
        lit(1),
        *_toxicity_features(col(temp_col)["totals"][0], col(temp_col)["windows"]),
    )
    return savings_df.withColumn(
        "score", 1 / (1 + exp(-sum(map(operator.mul, features, model.weights))))
    ).drop(temp_col)


def encode_stems(text: str) -> np.ndarray:
    """Encode the 4-, 5-, 6- and 8-byte prefixes of each lower-cased word, up to its length, in text order.

    Words longer than 8 bytes are also encoded from each later character offset with at least 4 bytes remaining.
    """
    text = text.lower()
    if not text.isascii():
        text = _NON_ASCII_SYMBOL_PATTERN.sub(
            lambda match: _normalize_character(match[0]), text
        )
    raw = b" " + text.encode() + b" " * _CODE_BYTES
    starts, ends = _find_stem_spans(np.frombuffer(raw, np.uint8))
    remaining = np.minimum(ends - starts, _CODE_BYTES)
    prefixes = np.ndarray(len(raw) - _CODE_BYTES + 1, "<u8", raw, strides=1)[starts]
    stem_idx = np.flatnonzero(_STEM_LENGTH_MASK.take(remaining, axis=0))
    codes = prefixes.take(stem_idx // len(_STEM_BYTES)) << _STEM_SHIFT_BITS.take(
        remaining, axis=0
    ).take(stem_idx)
    # Mix the bits so that stems with common letters don't share bytes. The multipliers come from SplitMix64.
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        codes = (codes ^ (codes >> 32)) * np.uint64(multiplier)
    return codes.view(np.int64)


@cache
def _normalize_character(character: str) -> str:
    """Keep letters, numbers, combining marks and pictographs, and replace anything else with a space."""
    return (
        character
        if unicodedata.category(character).startswith(("L", "N", "M", "So"))
        else " "
    )


def _find_stem_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets where stems start, and the end offset of the word containing each."""
    starts, ends = (
        (np.flatnonzero(np.diff(_IS_WORD_BYTE.take(raw))) + 1).reshape(-1, 2).T
    )
    counts = np.where(
        ends - starts > _STEM_BYTES[-1], ends - starts - _STEM_BYTES[0] + 1, 1
    )
    offsets = np.arange(counts.sum()) + (starts + counts - counts.cumsum()).repeat(
        counts
    )
    is_char_boundary = raw.take(offsets) >> 6 != 0b10
    return offsets[is_char_boundary], ends.repeat(counts)[is_char_boundary]


def _extract_discriminative_stems(sample: DataFrame) -> list[list[np.ndarray]]:
    """Return the discriminative stems per document of a bounded sample, grouped as [non-toxic, toxic]."""

    @arrow_udf("codes array<long>, counts array<long>, total long")
    def count_stems(texts: pa.Array) -> pa.Array:
        stem_counts = (
            np.unique(encode_stems(text.as_py()), return_counts=True) for text in texts
        )
        return_type = pa.struct(
            {
                "codes": pa.list_(pa.int64()),
                "counts": pa.list_(pa.int64()),
                "total": pa.int64(),
            }
        )
        return pa.array(
            [(codes, counts, counts.sum()) for codes, counts in stem_counts],
            return_type,
        )

    sample = stage(
        sample.select("doc_id", "toxic", count_stems(expr(TEXT_SQL)).alias("stems")),
        "toxicity-sample",
    )
    toxic_count, total_count = sample.selectExpr(
        "count_if(toxic = 1) + 1D", "count(*) + 2D"
    ).first()
    occurrences = sample.selectExpr(
        "*", "inline(arrays_zip(stems.codes, stems.counts)) AS (stem, uses)"
    )
    discriminative_stems = (
        occurrences.withColumn(
            "density",
            expr(f"least(uses, {_DENSITY_COUNT_CAP}) / sqrt(stems.total + 100)"),
        )
        .groupBy("stem")
        .agg(
            expr(f"sum(least(uses, {_EVIDENCE_COUNT_CAP})) AS seen"),
            expr(f"sum(toxic * least(uses, {_EVIDENCE_COUNT_CAP})) AS in_toxic"),
            expr("sum(toxic * density) / sum(density) AS toxic_part"),
        )
        .withColumn(
            "toxic", expr(f"int(in_toxic / seen > {toxic_count / total_count}D)")
        )
        .withColumn("own", expr("if(toxic = 1, in_toxic, seen - in_toxic)"))
        .withColumn("part", expr("if(toxic = 1, toxic_part, 1 - toxic_part)"))
        .withColumn(
            "share",
            expr(
                f"if(toxic = 1, {toxic_count}D, {total_count - toxic_count}D) / {total_count}D"
            ),
        )
        .where(f"part / share >= {_MIN_LIFT} * (1 - part) / (1 - share)")
        .selectExpr(
            "stem",
            "toxic",
            "own * ln(own / seen / share) + zeroifnull((seen - own) * ln((1 - own / seen) / (1 - share))) AS evidence",
        )
        .where(f"evidence >= {_MIN_EVIDENCE}")
    )
    ranked_stems_sql = "sort_array(collect_set(struct(evidence, stem)), false).stem"
    matched = lookup(
        occurrences,
        materialize_for_join(discriminative_stems),
        ["stem", "toxic"],
        "inner",
    )
    rows = sorted(
        matched.groupBy("doc_id", "toxic").agg(expr(ranked_stems_sql)).collect()
    )
    return [
        _drop_redundant_stems(
            [np.array(stems) for _, label, stems in rows if label == target]
        )
        for target in (0, 1)
    ]


def _drop_redundant_stems(examples: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Drop stems that only co-occur with others, such as the rare words of a heavily duplicated toxic text.

    Stems are selected greedily by the total weight of their documents, and each selection decays those weights.
    """
    if not examples:
        return []
    codes, stem_idx = np.unique(np.concatenate(examples), return_inverse=True)
    doc_idx = np.repeat(
        np.arange(len(examples)), [len(example) for example in examples]
    )
    weights = np.ones(len(examples))
    selected = np.zeros(len(codes), bool)
    while (support := np.bincount(stem_idx, weights[doc_idx]) * ~selected).max() >= 1:
        selected[support.argmax()] = True
        weights[doc_idx[stem_idx == support.argmax()]] *= _RETAINED_WEIGHT_FRACTION
    return [example[selected[np.searchsorted(codes, example)]] for example in examples]


def _train_dictionary(examples: Sequence[np.ndarray]) -> bytes:
    """Train a zstandard dictionary on the examples, and append any stems that the trainer split or omitted."""
    samples = sorted({example.tobytes() for example in examples if len(example)})
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=64, d=_CODE_BYTES, split_point=1
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails when there are too few samples.
        dictionary = b""
    codes = sorted({code.tobytes() for example in examples for code in example})
    return dictionary + b"".join(code for code in codes if code not in dictionary)


def _make_compressor(dictionary: bytes, size: int) -> Callable[[bytes], bytes]:
    """Build a compressor that loads the dictionary as raw content, as its entropy tables would add noise to every window."""
    bits = size.bit_length()
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        window_log=bits,
        hash_log=bits,
        min_match=7,
        target_length=1,
    )
    # Pad the dictionary: a short one would get a small hash table, where collisions evict stems.
    padded = (dictionary + b"\xff" * 16).rjust(size, b"\xff")
    raw_dict = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    raw_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=raw_dict, compression_params=params
    ).compress


def _compression_savings(
    toxic_dict: bytes, non_toxic_dict: bytes, thresholds: Sequence[int]
) -> Column:
    """Return a struct of `windows`, the window count, and `totals`, the bytes saved in windows that reach each threshold."""
    return_type = pa.struct({"windows": pa.int64(), "totals": pa.list_(pa.int64())})

    @arrow_udf("windows long, totals array<long>")
    def compute_savings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        size = max(_DICTIONARY_BYTES, len(toxic_dict), len(non_toxic_dict))
        compress_toxic = _make_compressor(toxic_dict, size)
        compress_non_toxic = _make_compressor(non_toxic_dict, size)

        def compute_text_savings(text: str) -> tuple[int, list[int]]:
            encoded = encode_stems(text).tobytes()
            windows = (
                encoded[start : start + _WINDOW_BYTES] + _PADDING
                for start in range(0, len(encoded), _WINDOW_BYTES)
            )
            savings = [
                len(compress_non_toxic(window)) - len(compress_toxic(window))
                for window in windows
            ]
            return len(savings), [
                sum(x for x in filter(None, savings) if x >= threshold)
                for threshold in thresholds
            ]

        for texts in batches:
            yield pa.array(
                [compute_text_savings(text.as_py()) for text in texts], return_type
            )

    return compute_savings(expr(TEXT_SQL))


def _toxicity_features(
    bytes_saved: Column, window_count: Column
) -> tuple[Column, Column]:
    """Return the log-scaled savings and text length features.

    Length only applies to texts with a toxic window, and corrects for longer texts having more false positives.
    """
    return log1p(bytes_saved / _CODE_BYTES), signum(bytes_saved) * log1p(window_count)


def _fit_logistic_regression(histogram: np.ndarray) -> tuple[float, ...]:
    """Fit rows of (label, *features, count) and return the loss and weights. A weak prior regularises small samples."""
    labels, counts = histogram[:, 0], histogram[:, -1]
    prior, penalty = np.array([-3.0, 6.0, -0.5]), 0.2
    design, weights = (
        np.column_stack([np.ones(len(histogram)), histogram[:, 1:-1]]),
        prior,
    )

    def loss(candidate: np.ndarray) -> float:
        margins = design @ candidate
        return (
            counts @ (np.logaddexp(0, margins) - labels * margins)
            + penalty * np.sum((candidate - prior) ** 2) / 2
        )

    for _ in range(50):
        probabilities = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (counts * (probabilities - labels)) + penalty * (
            weights - prior
        )
        hessian = design.T * (
            counts * probabilities * (1 - probabilities)
        ) @ design + penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )
    return float(loss(weights)), *weights.tolist()
