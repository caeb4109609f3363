"""Near-duplicate passage detection and removal using compact windows.

Each text is tokenized into word shingles. For a given hash function, every span that contains a
node of the Cartesian tree of the token hashes and lies within its subtree has that node as its
min-hash. A single *compact window* therefore represents all of these spans, and only nodes whose
subtree can fit a passage are kept (Peng, Wang and Deng, "Near-duplicate sequence search at scale
for large language model memorization evaluation", SIGMOD 2023).

1. Link each window to the first occurrence of its min-hash in the corpus, rather than to all of them.
2. Interval-join each document's linked windows. Where windows from enough hash functions overlap,
   the span becomes a candidate against each source document that enough of them reference.
3. Verify the candidates by the Jaccard similarity of their shingles.
4. The first occurrence may share the min-hash but not the passage. Compare the affected spans with
   each other by digest, so that no exact duplicate is missed.
5. Search all other documents sharing the min-hashes for the spans that remain unmatched (see `holders`),
   so that a near-duplicate is found regardless of which documents precede its source.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, expr, min_by

from leadloom.llm.census import Records, map_with_global_aggregates
from leadloom.llm.expressions import (
    TEXT_SQL,
    replace_spans,
    split_words_with_whitespace,
    unique_column_name,
)
from leadloom.llm.holders import REGION_SCHEMA, find_similar_sources
from leadloom.llm.shingles import (
    hash_shingles,
    hash_words,
    map_in_slices,
    generate_odd_multipliers,
    offsets,
    limit_arrow_batch_size,
)
from leadloom.operators.joins import lookup
from leadloom.session import eager_shuffle_cleanup, stage

# Maximum span start positions per tree, which keeps the runtime linear in the text length.
_SECTION_SIZE = 4096
# Repetitive text produces a degenerate tree. Subtrees remaining at this depth are split and traversed together.
_DEEP_LEVEL = 24
_DEEP_SECTION_SIZE = 16
_TOKEN_BYTES = 4
_ROW_BATCH_SIZE = 256
_TEXT_BATCH_SIZE = 128
_TEXTS_PER_CHUNK = 4096
_SPAN_BATCH_SIZE = 4096
# Span states: shares enough min-hashes with any other documents, or with earlier documents alone.
_SHARED, _SHARED_WITH_EARLIER = 1, 2


@dataclass(frozen=True)
class PassageSettings:
    """Duplicate passage thresholds and MinHash parameters for candidate generation.

    A candidate must match on `min_hashes` of the `hashes` hash functions. If `hashes` is omitted, it is
    the smallest count at which a passage of minimum length and similarity shares `min_hashes` with its
    source with probability `recall` (seven by default). Recall is higher for longer or more similar
    passages, and exact duplicates are always found.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    hashes: int | None = None
    min_hashes: int = 2
    recall: float = 0.999

    def __post_init__(self) -> None:
        if not (0 < self.min_similarity <= 1 and 0 < self.recall < 1):
            raise ValueError("min_similarity must be in (0, 1] and recall in (0, 1)")
        if self.hashes is None:
            object.__setattr__(
                self,
                "hashes",
                compute_num_hashes(self.min_similarity, self.min_hashes, self.recall),
            )
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.min_hashes <= self.hashes
        ):
            raise ValueError(
                "A passage must hold a shingle, and min_hashes must be from 1 to hashes"
            )

    @property
    def span(self) -> int:
        """The number of tokens in a minimum-length span."""
        return self.min_words - self.shingle_words + 1


def compute_num_hashes(similarity: float, min_hashes: int, recall: float) -> int:
    """Return the fewest hash functions that give `min_hashes` collisions at `similarity` with probability `recall`."""

    def miss_probability(num_hashes: int) -> float:
        return sum(
            math.comb(num_hashes, n)
            * similarity**n
            * (1 - similarity) ** (num_hashes - n)
            for n in range(min_hashes)
        )

    num_hashes = min_hashes
    while miss_probability(num_hashes) > 1 - recall:
        num_hashes += 1
    return num_hashes


def find_duplicate_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Find passages duplicated from a document with a smaller ID, ignoring whitespace and ASCII case.

    Each row has `doc_id`, the matching `source_doc_id`, `start_word`, `end_word` (exclusive), and the
    `similarity` of its best-matching minimum-length span. A passage begins and ends with words that
    appear in the source. Passages from different sources may overlap.

    Matches within the same ID are ignored, so duplicate rows do not match each other. Null, empty and
    short texts produce no passages, and rows with a null ID are skipped.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"binary({TEXT_SQL}) AS text"
    ).where("doc_id IS NOT NULL")
    with eager_shuffle_cleanup(documents.sparkSession), limit_arrow_batch_size(
        documents.sparkSession
    ):
        windows = stage(_find_shared_windows(texts, settings), "shared-windows")
        candidates = stage(
            _generate_candidates(windows, settings), "passage-candidates"
        )
        verified = stage(
            _verify_candidates(candidates, texts, settings), "verified-passages"
        )
        exact_matches = _find_exact_matches(
            verified.where("digest IS NOT NULL").drop("source_id")
        )
        matches = stage(
            verified.where("digest IS NULL").drop("digest").unionByName(exact_matches),
            "first-matches",
        )
        regions = stage(
            _extract_search_regions(windows, matches, texts, settings), "shared-regions"
        )
        fallback_matches = find_similar_sources(
            regions, settings.span, settings.min_similarity
        )
    fallback_word_spans = fallback_matches.withColumn(
        "end", col("end") + settings.shingle_words - 1
    )
    return _merge_overlapping_spans(
        matches.drop("first", "last").unionByName(fallback_word_spans)
    )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the given passages from `text`. All rows are kept, and texts without passages are unchanged."""
    spans_col = unique_column_name()
    spans_by_doc = passages.groupBy("doc_id").agg(
        expr(
            f"sort_array(collect_set(struct(start_word AS start, end_word AS end))) AS {spans_col}"
        )
    )
    cleaned_text_sql = f"if({spans_col} IS NULL, text, {replace_spans(split_words_with_whitespace('text'), spans_col)})"
    return (
        documents.join(spans_by_doc, "doc_id", "left")
        .withColumn("text", expr(cleaned_text_sql))
        .drop(spans_col)
    )


def compute_compact_windows(
    hashes: np.ndarray, span: int, bounds: np.ndarray | None = None
) -> np.ndarray:
    """Return (left, root, right) for each Cartesian tree node whose subtree has at least `span` tokens.

    The root is the leftmost minimum of the 32-bit `hashes[left:right]`. For multiple texts, `bounds`
    holds their start and end offsets. All trees are traversed together, breadth-first.
    """
    subtrees = _split_into_sections(
        *(np.array([[0], [len(hashes)]]) if bounds is None else bounds),
        span,
        _SECTION_SIZE,
    )
    # Pack the index into the low bits so that the minimum also gives the argmin.
    keys = np.append(
        hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64),
        np.uint64(0),
    )
    levels = [np.empty((0, 3), np.int64)]
    while len(subtrees):
        left, right = subtrees.T
        min_keys = np.minimum.reduceat(keys[: right.max() + 1], subtrees.ravel())[::2]
        root = min_keys.astype(np.uint32).astype(np.int64)
        levels.append(np.column_stack([left, root, right]))
        children = np.column_stack([left, root, root + 1, right]).reshape(-1, 2)
        subtrees = children.compress(children[:, 1] - children[:, 0] >= span, axis=0)
        if len(levels) == _DEEP_LEVEL:
            subtrees = _split_into_sections(*subtrees.T, span, _DEEP_SECTION_SIZE)
    return np.concatenate(levels)


def _split_into_sections(
    starts: np.ndarray, ends: np.ndarray, span: int, section_size: int
) -> np.ndarray:
    """Split ranges into overlapping sections of up to `section_size` spans, with each span in exactly one section."""
    counts = np.maximum((ends - starts - span) // section_size + 1, 0)
    left = section_size * np.arange(counts.sum()) + np.repeat(
        starts - section_size * offsets(counts)[:-1], counts
    )
    return np.column_stack(
        [left, np.minimum(left + section_size + span - 1, np.repeat(ends, counts))]
    )


def _hash_text_shingles(
    texts: pa.Array, settings: PassageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of the concatenated texts, and each text's start and end offsets.

    Texts shorter than `min_words` get an empty range.
    """
    word_hashes, text_offsets = hash_words(texts)
    ends = np.where(
        np.diff(text_offsets) >= settings.min_words,
        text_offsets[1:] - settings.shingle_words + 1,
        text_offsets[:-1],
    )
    return hash_shingles(word_hashes, settings.shingle_words), np.stack(
        [text_offsets[:-1], ends]
    )


def _iter_minhash_windows(
    texts: pa.Array, settings: PassageSettings
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the windows' min-hashes, text indices, roots, and first and last start positions per hash function.

    Adjacent windows with the same min-hash, which are common in repetitive text, are merged.
    """
    (tokens, bounds), span = _hash_text_shingles(texts, settings), settings.span
    for multiplier in generate_odd_multipliers(settings.hashes, seed=2):
        hashes = multiplier * tokens
        nodes = compute_compact_windows(hashes >> 32, span, bounds)
        left, root, right = nodes[np.argsort(nodes[:, 1] * len(tokens) + nodes[:, 0])].T
        first, last = np.maximum(left, root - span + 1), np.minimum(root, right - span)
        extends_previous = (hashes[root[1:]] == hashes[root[:-1]]) & (
            first[1:] == last[:-1] + 1
        )
        run_starts = np.flatnonzero(np.append(True, ~extends_previous)[: len(root)])
        root, first, last = (
            root[run_starts],
            first[run_starts],
            np.maximum.reduceat(last, run_starts),
        )
        doc_idx = np.searchsorted(bounds[1], root, "right")
        yield hashes[root], doc_idx, *(
            (pos - bounds[0, doc_idx]).astype(np.int32) for pos in (root, first, last)
        )


def _find_shared_windows(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return each text's `windows` whose min-hash also occurs under another document ID.

    The first occurrence is in `source_id`, offset by `shift` tokens. A window's minimum-length spans
    start at positions `first` through `last`.
    """

    def extract_windows(documents: pa.RecordBatch) -> tuple[Records, tuple]:
        window_batches = [
            (key, (offset + doc_idx).astype(np.uint16), *positions)
            for offset in range(0, len(documents), _TEXT_BATCH_SIZE)
            for key, doc_idx, *positions in _iter_minhash_windows(
                documents["text"].slice(offset, _TEXT_BATCH_SIZE), settings
            )
        ]
        (key, doc_idx, root, first, last), doc_ids = (
            map(np.concatenate, zip(*window_batches)),
            documents["doc_id"].to_numpy(),
        )
        records = {
            "key": key,
            "first_id": doc_ids[doc_idx],
            "last_id": doc_ids[doc_idx],
            "root": root,
        }
        return records, (
            doc_ids,
            doc_idx,
            *map(_downcast, (root, root - first, last - first)),
        )

    def reduce_to_first_window(records: Records, group_starts: np.ndarray) -> Records:
        first_id = np.minimum.reduceat(records["first_id"], group_starts)
        is_first = records["first_id"] == np.repeat(
            first_id, np.diff(group_starts, append=len(records["key"]))
        )
        root = np.minimum.reduceat(
            np.where(is_first, records["root"], np.iinfo(np.int32).max), group_starts
        )
        return {
            "first_id": first_id,
            "last_id": np.maximum.reduceat(records["last_id"], group_starts),
            "root": root,
        }

    def emit_shared_windows(
        state: tuple, shared: np.ndarray, first_windows: Records
    ) -> Iterator[pa.RecordBatch]:
        doc_ids, doc_idx, *positions = state
        order = np.argsort(doc_idx[shared], kind="stable")
        root, root_offset, length = (
            values[shared].astype(np.int32) for values in positions
        )
        fields = (
            first_windows["first_id"],
            first_windows["root"] - root,
            root - root_offset,
            root - root_offset + length,
        )
        windows = pa.StructArray.from_arrays(
            [field[order] for field in fields], ["source_id", "shift", "first", "last"]
        )
        unique_doc_idx, counts = np.unique(doc_idx[shared], return_counts=True)
        windows_by_doc = pa.ListArray.from_arrays(
            offsets(counts).astype(np.int32), windows
        )
        yield pa.record_batch(
            {"doc_id": doc_ids[unique_doc_idx], "windows": windows_by_doc}
        )

    schema = "doc_id long, windows array<struct<source_id long, shift int, first int, last int>>"
    return map_with_global_aggregates(
        texts,
        extract_windows,
        reduce_to_first_window,
        emit_shared_windows,
        schema,
        _TEXTS_PER_CHUNK,
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _find_first_occurrences(
    df: DataFrame, key_col: str, position_col: str
) -> DataFrame:
    """For each key in multiple documents, return the smallest document ID and one position of the key in it.

    Aggregating numeric columns keeps this a hash aggregation. The minimum of a struct would sort every row twice.
    """
    return (
        df.groupBy(key_col)
        .agg(
            F.min("doc_id").alias("source_id"),
            min_by(position_col, "doc_id").alias("source_place"),
            F.max("doc_id").alias("last_id"),
        )
        .where("source_id < last_id")
        .drop("last_id")
    )


def _generate_candidates(windows: DataFrame, settings: PassageSettings) -> DataFrame:
    linked_windows_sql = (
        "filter(windows, one -> one.source_id != doc_id OR one.shift != 0)"
    )
    # The explode blocks pushdown of the size predicate, which would evaluate the array filter twice.
    linked_windows = windows.selectExpr(
        "doc_id", f"explode(array({linked_windows_sql})) AS windows"
    )
    schema = "doc_id long, source_id long, shift int, first long, last long, unsettled binary"
    join_batch = partial(_interval_join, settings=settings)
    return map_in_slices(
        linked_windows.where(f"size(windows) >= {settings.min_hashes}"),
        join_batch,
        schema,
        _ROW_BATCH_SIZE,
    )


def _extract_search_regions(
    windows: DataFrame, matches: DataFrame, texts: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Extract the spans that could still be a source or a duplicate, and flag those that need a source.

    Spans with exactly the same tokens as their source are excluded, since the source represents them.
    """

    def compute_span_states(documents: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        doc_idx, source_ids, _, first, last, doc_offsets = _flatten_windows(documents)
        states = np.zeros(doc_offsets[-1], np.uint8)
        for selector in (
            slice(None),
            source_ids != documents["doc_id"].to_numpy()[doc_idx],
        ):
            states += (
                _count_covering_ranges(first[selector], last[selector], doc_offsets[-1])
                >= settings.min_hashes
            )
        doc_states = [
            states[start:end].tobytes().rstrip(b"\0")
            for start, end in pairwise(doc_offsets.tolist())
        ]
        yield pa.record_batch({"doc_id": documents["doc_id"], "states": doc_states})

    def extract_regions(documents: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        (tokens, bounds), span, rows = (
            _hash_text_shingles(documents["text"], settings),
            settings.span,
            [],
        )
        for document, (start, end) in zip(
            documents.drop_columns("text").to_pylist(), bounds.T.tolist()
        ):
            states = np.frombuffer(bytearray(document["states"]), np.uint8)[
                : max(end - start - span + 1, 0)
            ]
            for first, last, max_state in document["matched"] or ():
                states[first : last + 1] = np.minimum(
                    states[first : last + 1], max_state
                )
            edges = np.flatnonzero(np.diff(states > 0, prepend=False, append=False))
            rows += [
                {
                    "doc_id": document["doc_id"],
                    "origin": first,
                    "tokens": tokens[start + first : start + stop + span - 1].tobytes(),
                    "unmatched": (states[first:stop] == _SHARED_WITH_EARLIER).tobytes(),
                }
                for first, stop in edges.reshape(-1, 2).tolist()
            ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    matches_by_doc = matches.groupBy("doc_id").agg(
        expr(
            f"collect_set(array(first, last, if(similarity = 1, 0, {_SHARED}))) AS matched"
        )
    )
    states = map_in_slices(
        windows, compute_span_states, "doc_id long, states binary", _ROW_BATCH_SIZE
    ).where("length(states) > 0")
    states_with_matches = (
        states.repartition("doc_id").distinct().join(matches_by_doc, "doc_id", "left")
    )
    return map_in_slices(
        texts.join(states_with_matches.hint("shuffle_hash"), "doc_id"),
        extract_regions,
        REGION_SCHEMA,
        _TEXT_BATCH_SIZE,
    )


def _flatten_windows(documents: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return each window's document index and fields, using batch-wide positions, and each document's offset."""
    source_ids, shift, first, last = (
        field.to_numpy() for field in documents["windows"].flatten().flatten()
    )
    window_counts = documents["windows"].value_lengths().to_numpy()
    doc_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    doc_offsets = offsets(np.maximum.reduceat(last, offsets(window_counts)[:-1]) + 2)
    return (
        doc_idx,
        source_ids,
        shift,
        first + doc_offsets[doc_idx],
        last + doc_offsets[doc_idx],
        doc_offsets,
    )


def _count_covering_ranges(
    first: np.ndarray, last: np.ndarray, length: int
) -> np.ndarray:
    """Count the inclusive ranges that cover each position."""
    return np.cumsum(
        np.bincount(first, minlength=length) - np.bincount(last + 1, minlength=length)
    )


def _interval_join(
    documents: pa.RecordBatch, settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    """Yield, per source and shift, the start positions `first` to `last` where enough of a document's windows overlap.

    A position whose windows are all linked, as in any exact duplicate, is flagged `unsettled` in one of its candidates.
    """
    doc_idx, source_ids, shift, first, last, doc_offsets = _flatten_windows(documents)
    coverage = _count_covering_ranges(first, last, doc_offsets[-1])

    eligible_starts = np.flatnonzero(coverage >= settings.min_hashes)
    low = np.searchsorted(eligible_starts, first)
    high = np.searchsorted(eligible_starts, last + 1)
    window_idx = np.flatnonzero(low < high)
    if not len(window_idx):
        return
    window_idx = window_idx[
        np.lexsort(
            (
                low[window_idx],
                shift[window_idx],
                source_ids[window_idx],
                doc_idx[window_idx],
            )
        )
    ]
    first = eligible_starts[low[window_idx]]
    last = eligible_starts[high[window_idx] - 1]

    # Merge ranges with the same source and shift if their tokens overlap, so those tokens are fetched only once.
    group_offsets = offsets(
        np.diff([doc_idx[window_idx], source_ids[window_idx], shift[window_idx]]).any(
            axis=0
        )
    ) * (doc_offsets[-1] + settings.span)
    running_max_end = np.maximum.accumulate(last + group_offsets) + settings.span
    run_starts = np.flatnonzero(
        np.append(True, (first + group_offsets)[1:] > running_max_end[:-1])
    )
    window_counts = np.diff(run_starts, append=len(window_idx))
    window_idx = window_idx[run_starts]
    first = first[run_starts]
    last = np.maximum.reduceat(last, run_starts)

    bounds = offsets(last - first + 1)
    starts = np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], np.diff(bounds))
    assigned_idx = np.empty(doc_offsets[-1], np.int64)
    assigned_idx[starts] = np.arange(len(starts))
    needs_exact_check = (coverage[starts] >= settings.hashes) & (
        assigned_idx[starts] == np.arange(len(starts))
    )
    # A single window is usually a coincidentally shared phrase. The fallback search catches any real matches.
    is_candidate = (window_counts >= settings.min_hashes) | np.logical_or.reduceat(
        needs_exact_check, bounds[:-1]
    )
    window_idx = window_idx[is_candidate]
    first = first[is_candidate]
    last = last[is_candidate]
    flags = needs_exact_check.tobytes()
    flag_ranges = zip(
        bounds[:-1][is_candidate].tolist(), bounds[1:][is_candidate].tolist()
    )
    yield pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(doc_idx[window_idx]),
            "source_id": source_ids[window_idx],
            "shift": shift[window_idx],
            "first": first - doc_offsets[doc_idx[window_idx]],
            "last": last - doc_offsets[doc_idx[window_idx]],
            # Set the type explicitly: the list may be empty, and all batches in a task must share a schema.
            "unsettled": pa.array(
                [flags[start:end] for start, end in flag_ranges], pa.binary()
            ),
        }
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return runs of similar spans, plus a `digest` row for each `unsettled` span that differs from its source.

    A run's spans start at positions `first` through `last`. A `similarity` of 1 applies to every span in the run.
    """

    @arrow_udf("binary")
    def pack_uint32_tokens(batch: pa.Array) -> pa.Array:
        chunks = (
            _hash_text_shingles(batch.slice(offset, _TEXT_BATCH_SIZE), settings)
            for offset in range(0, len(batch), _TEXT_BATCH_SIZE)
        )
        doc_tokens = (
            tokens[start:end]
            for tokens, bounds in chunks
            for start, end in bounds.T.tolist()
        )
        return pa.array(
            [tokens.astype(np.uint32).tobytes() for tokens in doc_tokens], pa.binary()
        )

    def with_tokens(
        df: DataFrame, join_key: str, shift: str, output_col: str
    ) -> DataFrame:
        start = f"greatest(first + {shift}, 0)"
        end = f"last + {shift} + {settings.span}"
        token_slice = expr(
            f"substring(tokens, {_TOKEN_BYTES} * {start} + 1, {_TOKEN_BYTES} * ({end} - {start}))"
        )
        return df.join(tokens.hint("merge"), col(join_key) == col("owner")).select(
            *df.columns, token_slice.alias(output_col)
        )

    tokens = texts.select(
        col("doc_id").alias("owner"), pack_uint32_tokens("text").alias("tokens")
    )
    # Zero-pad positions outside the source's bounds. For a self-match, all source tokens are zeroed.
    left_padding = f"rpad(X'', {_TOKEN_BYTES} * greatest(-first - shift, 0), X'00')"
    token_pairs = (
        with_tokens(
            with_tokens(candidates, "source_id", "shift", "theirs"),
            "doc_id",
            "0",
            "own",
        )
        # Without coalesce, a null check would be pushed into one join, preventing shuffle reuse between the two.
        .where(
            f"coalesce(length(own), 0) = {_TOKEN_BYTES} * (last - first + {settings.span})"
        ).withColumn(
            "theirs",
            expr(
                f"rpad(if(doc_id = source_id, X'', {left_padding} || theirs), length(own), X'00')"
            ),
        )
    )
    schema = "doc_id long, source_id long, first long, last long, start long, end long, similarity double, digest long"
    return map_in_slices(
        token_pairs, partial(_verify_batch, settings=settings), schema, _ROW_BATCH_SIZE
    )


def _verify_batch(
    candidates: pa.RecordBatch, settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    span = settings.span
    doc_tokens, source_tokens, needs_exact_check = (
        np.frombuffer(b"".join(candidates[name].to_pylist()), dtype)
        for name, dtype in (
            ("own", np.uint32),
            ("theirs", np.uint32),
            ("unsettled", bool),
        )
    )
    counts = pc.binary_length(candidates["unsettled"]).to_numpy()
    candidate_idx = np.repeat(np.arange(len(counts)), counts)
    word_pos = (
        np.arange(len(candidate_idx))
        + (candidates["first"].to_numpy() - offsets(counts)[:-1])[candidate_idx]
    )
    token_pos = np.arange(len(candidate_idx)) + candidate_idx * (span - 1)
    doc_spans = sliding_window_view(doc_tokens, span)
    source_spans = sliding_window_view(source_tokens, span)

    cumulative_mismatches = offsets(doc_tokens != source_tokens)
    similarity = np.ones(len(token_pos))
    has_mismatch = (
        cumulative_mismatches[token_pos + span] > cumulative_mismatches[token_pos]
    )
    for chunk in _iter_chunks(np.flatnonzero(has_mismatch)):
        doc_chunk = doc_spans[token_pos[chunk]]
        source_chunk = source_spans[token_pos[chunk]]
        union_size = _count_distinct_per_row(np.hstack([doc_chunk, source_chunk]))
        similarity[chunk] = (
            _count_distinct_per_row(doc_chunk)
            + _count_distinct_per_row(source_chunk)
            - union_size
        ) / union_size

    def build_batch(
        span_idx: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        id_columns = {
            name: candidates[name].take(candidate_idx[span_idx])
            for name in ("doc_id", "source_id")
        }
        return pa.record_batch(id_columns | {"first": word_pos[span_idx]} | columns)

    def flag_shared_tokens(span_idx: np.ndarray) -> np.ndarray:
        return (
            doc_spans[token_pos[span_idx], :, None]
            == source_spans[token_pos[span_idx], None]
        ).any(axis=2)

    match_idx = np.flatnonzero(similarity >= settings.min_similarity)
    if len(match_idx):
        follows_gap = np.diff(match_idx + candidate_idx[match_idx], prepend=-2) > 1
        run_starts = np.flatnonzero(
            follows_gap | np.diff(similarity[match_idx] == 1, prepend=False)
        )
        first_idx = match_idx[run_starts]
        last_idx = np.maximum.reduceat(match_idx, run_starts)
        yield build_batch(
            first_idx,
            last=word_pos[last_idx],
            start=word_pos[first_idx] + flag_shared_tokens(first_idx).argmax(axis=1),
            end=word_pos[last_idx]
            + settings.min_words
            - flag_shared_tokens(last_idx)[:, ::-1].argmax(axis=1),
            similarity=np.maximum.reduceat(similarity[match_idx], run_starts),
            digest=pa.nulls(len(run_starts), pa.int64()),
        )
    # A near-duplicate span may still be the first occurrence of its exact word sequence.
    for chunk in _iter_chunks(np.flatnonzero(needs_exact_check & has_mismatch)):
        start = word_pos[chunk]
        digest = (
            doc_spans[token_pos[chunk]] @ generate_odd_multipliers(span, seed=3)
        ).view(np.int64)
        end = start + settings.min_words
        yield build_batch(
            chunk,
            last=start,
            start=start,
            end=end,
            similarity=similarity[chunk],
            digest=digest,
        )


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows)
    return np.count_nonzero(sorted_rows[:, 1:] != sorted_rows[:, :-1], axis=1) + 1


def _iter_chunks(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[start : start + _SPAN_BATCH_SIZE]
        for start in range(0, len(indices), _SPAN_BATCH_SIZE)
    )


def _find_exact_matches(spans: DataFrame) -> DataFrame:
    return (
        lookup(
            spans, _find_first_occurrences(spans, "digest", "start"), "digest", "inner"
        )
        .where("doc_id != source_id")
        .selectExpr(
            "doc_id", "source_id", "first", "last", "start", "end", "1D AS similarity"
        )
    )


def _merge_overlapping_spans(matches: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id", "source_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("passage", count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "source_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max("similarity").alias("similarity"),
        )
        .selectExpr(
            "doc_id",
            "source_id AS source_doc_id",
            "start AS start_word",
            "end AS end_word",
            "similarity",
        )
    )
