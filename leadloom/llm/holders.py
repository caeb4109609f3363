"""Exact similarity search for the sources of token spans, over all earlier occurrences of their tokens.

Similar spans differ in only a few tokens, so a source must contain one of the query span's rarest tokens,
called an *anchor* (the prefix filter of Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection", WWW 2008). A span with too many tokens that appear in no earlier document gets no
anchors, so documents that only share a common line are not compared with one another.

Span-posting pairs are never materialized by a join. Each anchor's spans and postings are hash-partitioned
into blocks, and each *tile* (a pair of blocks) goes to one task. There, a matrix product counts the tokens
each span shares with each posting's context, and only postings with enough overlap are verified. The blocks
of a frequent anchor are searched in growing batches, until the span has a source or no blocks remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array, struct, xxhash64

from leadloom.llm.census import Records, map_with_global_aggregates
from leadloom.llm.shingles import map_in_slices, offsets
from leadloom.operators.joins import materialize_for_join, lookup, union_by_name
from leadloom.operators.skew import get_shuffle_partitions
from leadloom.session import stage, stage_with_metrics

# A document's 64-bit tokens starting at `origin`, with one flag per span marking whether it needs a source.
REGION_SCHEMA = "doc_id long, origin long, tokens binary, unmatched binary"

_OCCURRENCE_SCHEMA = "token long, region long, doc_id long, place int, size int"
_ANCHOR_SCHEMA = "region long, doc_id long, token long, blocks long, place long, stretches array<long>"
_MATCH_SCHEMA = "region long, doc_id long, source_id long, stretch long, start long, end long, similarity double"
_TOKEN_BYTES = 8
_REGION_BATCH_SIZE = 2048
_SPAN_BATCH_SIZE = 4096
_TILE_BATCH_SIZE = 64
# Target postings per block. The search starts with one block and expands by the growth factor on each pass.
_BLOCK = 256
_GROWTH_FACTOR = 16
# Prevents floating-point error from rejecting a value that is exactly on a bound.
_EPSILON = 1e-9


def find_similar_sources(
    regions: DataFrame, span: int, min_similarity: float
) -> DataFrame:
    """Find a `source_id` for each unmatched run of `span` tokens that is similar to one with a smaller `doc_id`.

    Each row has the Jaccard `similarity` and the token range from `start` to `end` (exclusive), which is
    the span trimmed of leading and trailing tokens that are missing from the source.
    """
    regions = regions.withColumn("region", xxhash64("doc_id", "origin", "tokens"))
    anchors = _build_anchors(regions, span, min_similarity)
    anchors, (num_anchors, max_blocks) = stage_with_metrics(
        anchors, "anchors", "count(1)", "max(blocks)"
    )
    postings = stage(_build_posting_blocks(anchors, regions, span), "anchor-holders")
    search = partial(_search_tiles, span=span, min_similarity=min_similarity)
    match_dfs, start_block, end_block = [], 0, 1
    while num_anchors or not match_dfs:
        matches = (
            map_in_slices(
                _tiles(anchors, postings, regions, span, start_block, end_block),
                search,
                _MATCH_SCHEMA,
                _TILE_BATCH_SIZE,
            )
            .groupBy("region", "stretch")
            .agg(
                F.min(
                    struct("doc_id", "source_id", "start", "end", "similarity")
                ).alias("match")
            )
        )
        match_dfs.append(stage(matches, "holder-matches"))
        if not num_anchors or max_blocks <= end_block:
            break
        matched = (
            match_dfs[-1]
            .groupBy("region")
            .agg(collect_list("stretch").alias("matched"))
        )
        unmatched = (
            anchors.where(f"blocks > {end_block}")
            .join(matched, "region", "left")
            .withColumn(
                "stretches",
                expr("coalesce(array_except(stretches, matched), stretches)"),
            )
            .where("size(stretches) > 0")
            .drop("matched")
        )
        anchors, (num_anchors, max_blocks) = stage_with_metrics(
            unmatched, "anchors", "count(1)", "max(blocks)"
        )
        start_block = end_block
        end_block = end_block * _GROWTH_FACTOR
    return union_by_name(match_dfs).select("match.*")


def _flatten_regions(regions: pa.RecordBatch, span: int) -> tuple[np.ndarray, ...]:
    """Flatten regions into per-token arrays: token, region index, position, and whether an unmatched span starts."""
    tokens = np.frombuffer(b"".join(regions["tokens"].to_pylist()), np.int64)
    unmatched = np.frombuffer(
        bytes(span - 1).join([*regions["unmatched"].to_pylist(), b""]), bool
    )
    lengths = pc.binary_length(regions["tokens"]).to_numpy() // _TOKEN_BYTES
    region_idx = np.repeat(np.arange(len(regions)), lengths)
    return (
        tokens,
        region_idx,
        np.arange(len(tokens)) - offsets(lengths)[region_idx],
        unmatched,
    )


def _count_distinct_tokens(tokens: np.ndarray, span: int) -> np.ndarray:
    """Count distinct tokens per span, as `span` minus the tokens whose next occurrence is in the same span."""
    gaps = np.zeros(len(tokens), np.int32)
    for gap in range(span - 1, 0, -1):
        gaps[np.flatnonzero(tokens[gap:] == tokens[:-gap])] = gap
    repeat_idx = np.flatnonzero(gaps)
    start = np.maximum(repeat_idx + gaps[repeat_idx] - span + 1, 0)
    end = repeat_idx + 1
    repeats = np.cumsum(
        np.bincount(start, minlength=len(tokens))
        - np.bincount(end, minlength=len(tokens))
    )
    return span - repeats[: len(tokens) - span + 1]


def _min_over_covering_spans(
    values: np.ndarray, span: int, pad_value: int
) -> np.ndarray:
    """Given one value per span, return the minimum over the spans that cover each token."""
    minima = np.pad(values, span - 1, constant_values=pad_value)
    width = 1
    while step := min(width, span - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima


def _min_distinct_counts(
    sizes: np.ndarray, region_idx: np.ndarray, span: int
) -> np.ndarray:
    """Return, for each token, the minimum distinct token count of the spans that cover it."""
    valid_sizes = np.where(
        region_idx[: len(sizes)] == region_idx[span - 1 :], sizes, span
    )
    return _min_over_covering_spans(
        valid_sizes.astype(np.min_scalar_type(span)), span, span
    )


def _iter_token_occurrences(
    regions: pa.RecordBatch, span: int
) -> Iterator[pa.RecordBatch]:
    tokens, region_idx, positions, _ = _flatten_regions(regions, span)
    yield pa.record_batch(
        {
            "token": tokens,
            "region": regions["region"].take(region_idx),
            "doc_id": regions["doc_id"].take(region_idx),
            "place": positions.astype(np.int32),
            "size": _min_distinct_counts(
                _count_distinct_tokens(tokens, span), region_idx, span
            ).astype(np.int32),
        }
    )


def _build_anchors(regions: DataFrame, span: int, min_similarity: float) -> DataFrame:
    """Return each anchor with its position (`place`), its spans (`stretches`) and its number of posting `blocks`."""

    def extract_token_stats(batch: pa.RecordBatch) -> tuple[Records, tuple]:
        tokens, region_idx, _, _ = _flatten_regions(batch, span)
        ids = batch["doc_id"].to_numpy()[region_idx]
        sizes = _count_distinct_tokens(tokens, span)
        stats = {
            "holders": np.ones(len(tokens), np.int64),
            "min_size": _min_distinct_counts(sizes, region_idx, span),
        }
        state = batch.schema, batch.serialize(), sizes.astype(np.min_scalar_type(span))
        return {"key": tokens, "first_id": ids, "last_id": ids, **stats}, state

    def aggregate_stats(records: Records, starts: np.ndarray) -> Records:
        reducers = {
            "first_id": np.minimum,
            "last_id": np.maximum,
            "holders": np.add,
            "min_size": np.minimum,
        }
        return {
            name: reducer.reduceat(records[name], starts)
            for name, reducer in reducers.items()
        }

    choose = partial(
        _choose_anchors, span=span, min_similarity=min_similarity, block=_BLOCK
    )
    return map_with_global_aggregates(
        regions,
        extract_token_stats,
        aggregate_stats,
        choose,
        _ANCHOR_SCHEMA,
        _REGION_BATCH_SIZE,
    )


def _choose_anchors(
    state: tuple,
    shared: np.ndarray,
    facts: Records,
    span: int,
    min_similarity: float,
    block: int,
) -> Iterator[pa.RecordBatch]:
    """Apply the prefix filter: yield each token that could be the rarest one a span shares with a source."""
    regions = pa.ipc.read_record_batch(state[1], state[0])
    sizes = state[2].astype(np.int64)
    tokens, region_idx, positions, unmatched = _flatten_regions(regions, span)
    seen_earlier = facts["first_id"] < regions["doc_id"].to_numpy()[region_idx[shared]]
    freqs, min_size = np.zeros((2, len(tokens)), np.int64)
    freqs[shared], min_size[shared] = facts["holders"] * seen_earlier, facts["min_size"]
    cum_seen, encoded_pairs = offsets(freqs > 0), []
    starts = np.flatnonzero(
        unmatched[: len(sizes)]
        & ((cum_seen[span:] - cum_seen[:-span]) / sizes >= min_similarity)
    )
    for batch_starts in np.split(
        starts, range(_SPAN_BATCH_SIZE, len(starts), _SPAN_BATCH_SIZE)
    ):
        idx = batch_starts[:, None] + np.arange(span)
        idx = np.take_along_axis(idx, np.lexsort((tokens[idx], freqs[idx])), axis=1)
        is_new = np.diff(tokens[idx], prepend=~tokens[idx[:, :1]]) != 0
        rank = np.cumsum(is_new, axis=1) - 1
        max_overlap = sizes[batch_starts, None] - rank
        max_size = (
            np.floor(max_overlap / min_similarity + _EPSILON).astype(np.int64) - rank
        )
        selected = np.nonzero(
            is_new
            & (freqs[idx] > 0)
            & (np.maximum(max_overlap, min_size[idx]) <= max_size)
        )
        encoded_pairs.append(idx[selected] * len(tokens) + batch_starts[selected[0]])
    anchor_idx, span_idx = np.divmod(
        np.sort(np.concatenate(encoded_pairs)), len(tokens)
    )
    anchor_idx, counts = np.unique(anchor_idx, return_counts=True)
    yield pa.record_batch(
        {
            "region": regions["region"].take(region_idx[anchor_idx]),
            "doc_id": regions["doc_id"].take(region_idx[anchor_idx]),
            "token": tokens[anchor_idx],
            "blocks": (freqs[anchor_idx] - 1) // block + 1,
            "place": positions[anchor_idx],
            "stretches": pa.ListArray.from_arrays(
                offsets(counts).astype(np.int32), positions[span_idx]
            ),
        }
    )


def _with_region_tokens(
    rows: DataFrame, regions: DataFrame, first: str, last: str, span: int
) -> DataFrame:
    """Add the region's `origin` and the `tokens` covered by its spans from `first` to `last`."""
    slice_sql = f"substring(tokens, {_TOKEN_BYTES} * {first} + 1, {_TOKEN_BYTES} * ({last} - {first} + {span}))"
    return rows.join(regions.select("region", "origin", "tokens"), "region").withColumn(
        "tokens", expr(slice_sql)
    )


def _build_posting_blocks(
    anchors: DataFrame, regions: DataFrame, span: int
) -> DataFrame:
    """Partition each anchor's postings (`holders`) into blocks. A posting has the tokens of all spans covering it."""
    occurrences = map_in_slices(
        regions,
        partial(_iter_token_occurrences, span=span),
        _OCCURRENCE_SCHEMA,
        _REGION_BATCH_SIZE,
    )
    anchor_tokens = anchors.groupBy("token", "blocks").agg(
        F.max("doc_id").alias("last_id")
    )
    postings = lookup(
        occurrences, materialize_for_join(anchor_tokens), "token", "inner"
    ).where("doc_id < last_id")
    return (
        _with_region_tokens(
            postings, regions, f"greatest(place - {span - 1}, 0)", "place", span
        )
        .groupBy("token", expr("pmod(xxhash64(region, place), blocks) AS block"))
        .agg(
            sort_array(collect_list(struct("doc_id", "size", "tokens"))).alias(
                "holders"
            )
        )
    )


def _tiles(
    anchors: DataFrame,
    holders: DataFrame,
    regions: DataFrame,
    span: int,
    tried: int,
    reach: int,
) -> DataFrame:
    """Join blocks of `probes` (the spans around an anchor) to the anchor's posting blocks in [`tried`, `reach`)."""
    probe_blocks = (
        _with_region_tokens(
            anchors, regions, "stretches[0]", "element_at(stretches, -1)", span
        )
        .groupBy(
            "token",
            "blocks",
            expr("pmod(xxhash64(region, place), blocks) AS probe_block"),
        )
        .agg(
            collect_list(
                struct("region", "doc_id", "origin", "stretches", "tokens")
            ).alias("probes")
        )
        .withColumn(
            "block", expr(f"explode(sequence({tried}L, least({reach}L, blocks) - 1))")
        )
    )
    tiles = lookup(probe_blocks, holders, ["token", "block"], "inner")
    return tiles.repartition(
        get_shuffle_partitions(tiles), "token", "block", "probe_block"
    ).select("probes", "holders")


def _search_tiles(
    tiles: pa.RecordBatch, span: int, min_similarity: float
) -> Iterator[pa.RecordBatch]:
    matches = [
        match
        for tile in tiles.to_pylist()
        for match in search_tile(*tile.values(), span, min_similarity)
    ]
    if matches:
        names = [
            "region",
            "doc_id",
            "source_id",
            "stretch",
            "start",
            "end",
            "similarity",
        ]
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*matches)], names
        )


def search_tile(
    probes: list[dict], holders: list[dict], span: int, min_similarity: float
) -> Iterator[tuple]:
    """Yield each probe span's first matching posting as `_MATCH_SCHEMA` columns. `holders` must be sorted by id."""
    # Deduplicate postings by their tokens, since only the earliest is needed.
    holders = sorted(
        {posting["tokens"]: posting for posting in holders[::-1]}.values(),
        key=lambda x: x["doc_id"],
    )
    ids, sizes = (
        np.array([posting[name] for posting in holders]) for name in ("doc_id", "size")
    )
    posting_tokens = [np.frombuffer(posting["tokens"], np.int64) for posting in holders]
    vocab, codes = np.unique(np.concatenate(posting_tokens), return_inverse=True)
    posting_matrix = np.zeros((len(vocab), len(holders)), bool)
    posting_matrix[
        codes, np.repeat(np.arange(len(holders)), list(map(len, posting_tokens)))
    ] = True

    # Cached because repetitive text produces the same query at many positions.
    @cache
    def find_matches(
        tokens: bytes, span_starts: tuple[int, ...], num_earlier: int
    ) -> list[tuple]:
        probe_tokens = np.frombuffer(tokens, np.int64)
        starts = np.array(span_starts)
        matches = []
        sorted_tokens = np.sort(probe_tokens)
        rows = np.minimum(vocab.searchsorted(sorted_tokens), len(vocab) - 1)
        probe_matrix = _build_indicator_matrix(
            sorted_tokens.searchsorted(probe_tokens), len(sorted_tokens), starts, span
        )
        overlap = (probe_matrix * (vocab[rows] == sorted_tokens)) @ posting_matrix[
            rows, :num_earlier
        ].astype(np.float32)
        min_union = probe_matrix.sum(axis=1, dtype=float)[:, None] + np.maximum(
            sizes[:num_earlier] - overlap, 0
        )
        is_candidate = overlap >= min_similarity * min_union - _EPSILON
        while is_candidate.any():
            posting_idx = is_candidate.any(axis=0).argmax()
            span_idx = np.flatnonzero(is_candidate[:, posting_idx])
            is_match, *details = _compare(
                probe_tokens,
                starts[span_idx],
                posting_tokens[posting_idx],
                span,
                min_similarity,
            )
            is_candidate[:, posting_idx] = is_candidate[span_idx[is_match]] = False
            matches.append((ids[posting_idx], starts[span_idx[is_match]], *details))
        return matches

    for probe in probes:
        first, num_earlier = probe["stretches"][0], ids.searchsorted(probe["doc_id"])
        span_starts, origin = (
            tuple(position - first for position in probe["stretches"]),
            probe["origin"] + first,
        )
        for source_id, starts, start, end, similarity in find_matches(
            probe["tokens"], span_starts, num_earlier
        ):
            id_columns = np.repeat(
                [[probe["region"]], [probe["doc_id"]], [source_id]], len(starts), axis=1
            )
            yield *id_columns, first + starts, origin + start, origin + end, similarity


def _compare(
    own: np.ndarray,
    starts: np.ndarray,
    theirs: np.ndarray,
    span: int,
    min_similarity: float,
) -> tuple:
    """Compare the given probe spans with every span of a posting, since words may have been reordered.

    Return a match mask and, for each matching span, the bounds of the shared tokens and the best similarity.
    """
    tokens = np.concatenate([own, theirs])
    codes = np.sort(tokens).searchsorted(tokens)
    posting_starts = np.arange(len(own), len(tokens) - span + 1)
    probe_matrix = _build_indicator_matrix(codes, len(codes), starts, span)
    posting_matrix = _build_indicator_matrix(codes, len(codes), posting_starts, span)
    overlap = (probe_matrix @ posting_matrix.T).astype(float)
    similarity = overlap / (
        probe_matrix.sum(axis=1)[:, None] + posting_matrix.sum(axis=1) - overlap
    )
    is_match = similarity.max(axis=1) >= min_similarity
    starts = starts[is_match]
    similarity = similarity[is_match]
    shared = posting_matrix[
        similarity.argmax(axis=1)[:, None], codes[starts[:, None] + np.arange(span)]
    ]
    return (
        is_match,
        starts + shared.argmax(axis=1),
        starts + span - shared[:, ::-1].argmax(axis=1),
        similarity.max(axis=1),
    )


def _build_indicator_matrix(
    codes: np.ndarray, count: int, starts: np.ndarray, span: int
) -> np.ndarray:
    """Build a binary matrix with one row per span start, marking which of the `count` codes the span contains."""
    matrix = np.zeros((len(starts), count), np.float32)
    matrix[
        np.arange(len(starts))[:, None], codes[starts[:, None] + np.arange(span)]
    ] = 1
    return matrix
