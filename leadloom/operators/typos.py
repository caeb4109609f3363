"""An exact edit-distance join, for finding addresses that differ only by a typo.

Two strings within k edits share at least one of k + 1 segments, and their remainders are still within
k edits (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Strings that share a segment form a block.
Small blocks are compared directly, and oversized blocks are split again. Split points are chosen where
a sample of the block varies most, so a common domain or prefix never forms a segment by itself.
Sampling affects only performance: any choice of split points finds every pair.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    collect_set,
    expr,
    levenshtein,
    struct,
)

from leadloom.functions.columns import sql_name
from leadloom.operators.joins import broadcast_if_small, lookup, union_by_name
from leadloom.operators.skew import repartition_by_keys
from leadloom.session import (
    eager_shuffle_cleanup,
    stage,
    stage_with_metrics,
    temporary_defaults,
)

# A block's sample size is about _SAMPLE_FACTOR * sqrt(block size), capped at _MAX_SAMPLE.
_SAMPLE_FACTOR = 8
_MAX_SAMPLE = 8192
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20)}
_TEXTS_PER_BATCH = 50_000
_PAIRS_PER_BATCH = 50_000


def normalize_emails(df: DataFrame) -> DataFrame:
    """Trim and lowercase `email`, dropping rows where the result is null or empty."""
    return df.withColumn("email", expr("lower(trim(email))")).where("email != ''")


def find_typo_pairs(
    addresses: DataFrame, column: str = "email", max_distance: int = 2
) -> DataFrame:
    """Return every pair of distinct strings within `max_distance` as `<column>_a`, `<column>_b` and `distance`.

    Uses Levenshtein distance over code points. The first string of a pair sorts before the second.
    Strings are compared without normalization; nulls and duplicates are dropped.
    """
    distance = levenshtein("a", "b", max_distance).cast("long")
    return (
        generate_candidate_pairs(addresses, column, max_distance, keep=distance > 0)
        .distinct()
        .withColumn("distance", distance)
        .toDF(f"{column}_a", f"{column}_b", "distance")
    )


def generate_candidate_pairs(
    addresses: DataFrame,
    column: str = "email",
    max_distance: int = 2,
    *,
    max_block: int = 8192,
    keep: Column | None = None,
) -> DataFrame:
    """Return a superset of the pairs `a` < `b` within `max_distance`, possibly with duplicates.

    A block of more than `max_block` strings is split again. If its strings are too similar to split,
    it is compared in tiles of about that size. Pairs that fail the `keep` predicate are dropped before staging.
    """
    if min(max_distance, max_block) < 1:
        raise ValueError("The distance and the block size must be positive")
    texts = (
        addresses.selectExpr(f"string({sql_name(column)}) AS text").dropna().distinct()
    )
    with eager_shuffle_cleanup(addresses.sparkSession), temporary_defaults(
        addresses.sparkSession, _SMALL_BATCH_CONF
    ):
        texts, (text_count,) = stage_with_metrics(texts, "distinct-texts", "count(1)")
        # Shuffle one segment at a time so its shuffle files are cleaned up before the next.
        pending_passes, pair_dfs = [
            (texts.selectExpr("0L AS key", "text", "text AS rest"), text_count)
        ], []
        while pending_passes:
            oversized_dfs, remaining_count = [], 0
            for block_rows, row_count in pending_passes:
                block_plans, split_row_count, tile_row_count = _plan_oversized_blocks(
                    block_rows, row_count, max_distance, max_block
                )
                planned_rows = lookup(block_rows, block_plans, "key")
                candidates = _pairs_in_tiles(
                    planned_rows.where("cuts IS NULL"),
                    row_count - split_row_count + tile_row_count,
                    max_distance,
                )
                pair_dfs.append(
                    stage(
                        candidates if keep is None else candidates.where(keep),
                        "close-texts",
                    )
                )
                if split_row_count:
                    oversized_dfs.append(
                        stage(
                            planned_rows.where("cuts IS NOT NULL").drop("parts"),
                            "crowded-texts",
                        )
                    )
                    remaining_count += split_row_count
            segment_indices = range(max_distance + 1) if oversized_dfs else ()
            pending_passes = [
                (
                    _block_by_segment(union_by_name(oversized_dfs), i, max_distance),
                    remaining_count * (i + 1),
                )
                for i in segment_indices
            ]
    return union_by_name(pair_dfs)


def _block_by_segment(
    block_rows: DataFrame, segment_index: int, max_distance: int
) -> DataFrame:
    """Derive blocking keys from one segment of each string, as delimited by `cuts`, keeping the remainder in `rest`.

    Edits before a segment can shift it to the right. At least one unedited segment is preceded by no more
    edits than segments, so shifts of up to `segment_index` positions are sufficient.
    """

    def build_shifted_sql(shift: int) -> str:
        start = f"cuts[{segment_index}] + {shift}"
        if segment_index == max_distance:
            return f"xxhash64(key, {segment_index}, substring(rest, {start} + 1)), left(rest, {start})"
        segment = f"substring(rest, {start} + 1, cuts[{segment_index + 1}] - cuts[{segment_index}])"
        return f"xxhash64(key, {segment_index}, {segment}), left(rest, {start}) || substring(rest, cuts[{segment_index + 1}] + {shift + 1})"

    return block_rows.selectExpr(
        "text",
        f"stack({segment_index + 1}, {', '.join(map(build_shifted_sql, range(segment_index + 1)))}) AS (key, rest)",
    )


def _plan_oversized_blocks(
    block_rows: DataFrame, row_count: int, max_distance: int, max_block: int
) -> tuple[DataFrame, int, int]:
    """Assign each oversized block split points (`cuts`), falling back to a number of `parts` for tiled comparison.

    Also return the number of strings to split and the number of rows in the remaining blocks' tiles.
    """

    @arrow_udf("array<int>")
    def split_points_udf(samples: pa.Array) -> pa.Array:
        return pa.array(
            [_choose_split_points(sample.as_py(), max_distance) for sample in samples],
            pa.list_(pa.int32()),
        )

    oversized_counts = (
        repartition_by_keys(block_rows.select("key"), ["key"], row_count)
        .groupBy("key")
        .count()
        .where(f"count > {max_block}")
    )
    oversized_counts = stage(oversized_counts, "crowded-blocks")
    is_sampled = f"pmod(xxhash64(key, text), count) < least({_SAMPLE_FACTOR} * sqrt(count), {_MAX_SAMPLE})"
    split_points = (
        lookup(block_rows, broadcast_if_small(oversized_counts), "key", "inner")
        .where(is_sampled)
        .groupBy("key")
        .agg(collect_set("rest").alias("sample"))
        .select("key", split_points_udf("sample").alias("cuts"))
    )
    block_plans, metrics = stage_with_metrics(
        oversized_counts.join(split_points, "key", "left").withColumn(
            "parts", expr(f"int(ceil(count / {max_block}))")
        ),
        "block-cuts",
        "coalesce(sum(if(cuts IS NULL, 0, count)), 0)",
        "coalesce(sum(if(cuts IS NULL, count * parts, 0)), 0)",
    )
    return broadcast_if_small(block_plans.drop("count")), *metrics


def _choose_split_points(sample: Sequence[str], max_distance: int) -> list[int] | None:
    """Return the segment start offsets that minimize pair collisions in the sample.

    Return None if every split has a segment on which more than half the pairs collide.
    """

    @cache
    def count_collisions(start: int, end: int) -> int:
        return sum(
            math.comb(count, 2)
            for count in Counter(text[start:end] for text in sample).values()
        )

    def find_earliest_end(segment_index: int, start: int) -> int:
        def is_selective(end: int) -> bool:
            return all(
                count_collisions(start + shift, end + shift) <= max_collisions
                for shift in range(segment_index + 1)
            )

        return bisect_left(range(max_length + 1), True, start, key=is_selective)

    max_length, max_collisions, best_starts = (
        max(map(len, sample)),
        math.comb(len(sample), 2),
        None,
    )
    while max_collisions:
        max_collisions, starts = max_collisions // 2, [0]
        for segment_index in range(max_distance + 1):
            starts.append(find_earliest_end(segment_index, starts[-1]))
        if starts.pop() > max_length:
            break
        best_starts = starts
    return best_starts


def _pairs_in_tiles(
    block_rows: DataFrame, row_count: int, max_distance: int
) -> DataFrame:
    """Generate candidate pairs within each block.

    Each pair of a block's `parts` forms a tile, with `side` -1 and 1. A part compared with itself has `side` 0.
    """
    tile_key = "xxhash64(key, least(part, other), greatest(part, other)) AS tile"
    tiles = (
        block_rows.selectExpr("key", "text", "coalesce(parts, 1) AS parts")
        .selectExpr(
            "key",
            "text",
            "pmod(hash(text), parts) AS part",
            "explode(sequence(0, parts - 1)) AS other",
        )
        .selectExpr(tile_key, "binary(text) AS text", "int(sign(part - other)) AS side")
    )
    return (
        repartition_by_keys(tiles, ["tile"], row_count)
        .groupBy("tile")
        .agg(collect_list(struct("text", "side")).alias("members"))
        .where("size(members) > 1")
        .mapInArrow(
            partial(_iter_candidate_batches, max_distance=max_distance),
            "one binary, other binary",
        )
        .selectExpr(
            "string(least(one, other)) AS a", "string(greatest(one, other)) AS b"
        )
        .where("a < b")
    )


def _parity_signatures(texts: pa.Array) -> list[np.ndarray]:
    """Compute two 64-bit parity signatures per string: one flips a bit per character, the other per bigram."""
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    code_points = np.frombuffer(
        "\0".join(["", *decoded, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    lengths = np.fromiter(map(len, decoded), np.int64) + 1
    starts = np.cumsum(lengths) - lengths
    bigram_hashes = (
        code_points[:-1] * 0x9E3779B1 + code_points[1:]
    ) * 0x2545F4914F6CDD1D
    return [
        np.bitwise_xor.reduceat(np.uint64(1) << bit_positions, starts)
        for bit_positions in (code_points[1:] % 61, bigram_hashes >> 58)
    ]


def _iter_candidate_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs, processing similarly sized tiles in chunks of about `_TEXTS_PER_BATCH` strings."""
    for batch in filter(len, batches):
        tile_sizes = batch["members"].value_lengths().to_numpy()
        order = np.argsort(-tile_sizes)
        for chunk_indices in np.split(
            order,
            np.flatnonzero(np.diff(np.cumsum(tile_sizes[order]) // _TEXTS_PER_BATCH))
            + 1,
        ):
            yield from _match_parity_signatures(
                batch["members"].take(chunk_indices), max_distance
            )


def _match_parity_signatures(
    tiles: pa.Array, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Pair strings within each tile by the Hamming distance between their parity signatures.

    An edit flips at most two character bits and four bigram bits. Tiles must be sorted largest first.
    They are concatenated so that all strings `offset` positions apart are compared in one vectorized step.
    """
    (texts, sides), tile_sizes = (
        tiles.flatten().flatten(),
        tiles.value_lengths().to_numpy(),
    )
    (char_signatures, bigram_signatures), sides = (
        _parity_signatures(texts),
        sides.to_numpy(),
    )
    tile_ids = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
    offsets = np.arange(1, tile_sizes[0])
    matches, pair_count = [], 0
    for offset, end in zip(
        offsets.tolist(),
        np.cumsum(tile_sizes)[np.searchsorted(-tile_sizes, -offsets) - 1].tolist(),
    ):
        indices = np.flatnonzero(
            np.bitwise_count(
                bigram_signatures[: end - offset] ^ bigram_signatures[offset:end]
            )
            <= 4 * max_distance
        )
        indices = indices[
            np.bitwise_count(
                char_signatures[indices] ^ char_signatures[indices + offset]
            )
            <= 2 * max_distance
        ]
        indices = indices[
            (tile_ids[indices] == tile_ids[indices + offset])
            & (sides[indices] + sides[indices + offset] == 0)
        ]
        matches.append((indices, indices + offset))
        pair_count += len(indices)
        if pair_count >= _PAIRS_PER_BATCH or offset == len(offsets):
            yield pa.record_batch(
                [
                    texts.take(np.concatenate(index_arrays))
                    for index_arrays in zip(*matches)
                ],
                ["one", "other"],
            )
            matches, pair_count = [], 0
