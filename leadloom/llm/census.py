"""Corpus-wide aggregate lookups for chunks of rows that have hundreds of keys per row.

This is an aggregation by key followed by a join back, but keys are shuffled in packed arrays, since one
Spark row per key would dominate the cost. Each chunk is pre-aggregated by key before the shuffle,
so even a hot key that appears in every document produces just one record per chunk.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from leadloom.llm.shingles import map_in_slices, generate_odd_multipliers, offsets
from leadloom.operators.skew import get_shuffle_partitions

# Equal-length arrays by column name. The `key` column holds 64-bit hashes.
Records = dict[str, np.ndarray]
# Reduces key-sorted records to one per key, given each group's start offset. Must be associative.
Combine = Callable[[Records, np.ndarray], Records]

_MESSAGE_SCHEMA = "chunk binary, part long, body binary"


def map_with_global_aggregates(
    df: DataFrame,
    extract_records: Callable[[pa.RecordBatch], tuple[Records, Any]],
    combine: Combine,
    finalize: Callable[[Any, np.ndarray, Records], Iterator[pa.RecordBatch]],
    schema: str,
    chunk_rows: int,
) -> DataFrame:
    """Extract each chunk's records, `combine` them by key across all chunks, and pass the totals to `finalize`.

    Records have a `first_id` and a `last_id`, and a key matches only if `first_id < last_id` after aggregation.
    `finalize` receives the state from `extract_records`, the indices of the matched records, and their totals.
    The distinct keys of each shuffle partition must fit in one task's memory.
    """
    num_partitions = get_shuffle_partitions(df)

    def build_requests(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        records, state = extract_records(batch)
        if not len(records["key"]):
            return
        # Rehash to avoid skew: keys are range-partitioned, and min-hashes are all small values.
        records["key"] = records["key"].view(np.uint64) * generate_odd_multipliers(
            1, seed=5
        )
        partials, inverse = _reduce_by_key(records, combine)
        bounds = np.searchsorted(
            (partials["key"] >> 32) * num_partitions >> 32,
            np.arange(num_partitions + 1),
        ).tolist()
        bodies = {
            partition: pickle.dumps((start, _take_records(partials, slice(start, end))))
            for partition, (start, end) in enumerate(pairwise(bounds))
            if start < end
        }
        # A content hash keeps the chunk ID stable on recomputation. The state is routed through an arbitrary partition.
        serialized_state = pickle.dumps((state, inverse, len(partials["key"])))
        chunk_id = xxhash.xxh3_128_digest(
            serialized_state + xxhash.xxh3_128_digest(partials["key"])
        )
        bodies[-1 - int.from_bytes(chunk_id[:4], "big") % num_partitions] = (
            serialized_state
        )
        yield pa.record_batch(
            {
                "chunk": [chunk_id] * len(bodies),
                "part": list(bodies),
                "body": list(bodies.values()),
            }
        )

    def build_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = []
        for batch in batches:
            is_state = batch["part"].to_numpy() < 0
            yield batch.filter(is_state)
            requests += [
                (msg["chunk"], *pickle.loads(msg["body"]))
                for msg in batch.filter(~is_state).to_pylist()
            ]
        if not requests:
            return
        chunk_ids, starts, partials = zip(*requests)
        bounds = offsets([len(records["key"]) for records in partials])
        totals, inverse = _reduce_by_key(_concat_records(partials), combine)
        is_matched = totals["first_id"] < totals["last_id"]
        bodies = []
        del totals["key"], totals["last_id"]
        for start, chunk_inverse in zip(starts, np.split(inverse, bounds[1:-1])):
            indices = np.flatnonzero(is_matched[chunk_inverse])
            bodies.append(
                pickle.dumps(
                    {
                        "code": start + indices,
                        **_take_records(totals, chunk_inverse[indices]),
                    }
                )
            )
        yield pa.record_batch(
            {"chunk": list(chunk_ids), "part": [0] * len(chunk_ids), "body": bodies}
        )

    def finalize_chunk(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        messages = batch["messages"][0].as_py()
        state, inverse, num_keys = next(
            pickle.loads(msg["body"]) for msg in messages if msg["part"] < 0
        )
        totals = _concat_records(
            [pickle.loads(msg["body"]) for msg in messages if msg["part"] >= 0]
        )
        totals_index = np.full(num_keys, -1)
        totals_index[totals["code"]] = np.arange(len(totals["code"]))
        if len(indices := np.flatnonzero(totals_index[inverse] >= 0)):
            yield from finalize(
                state, indices, _take_records(totals, totals_index[inverse[indices]])
            )

    responses = (
        map_in_slices(df, build_requests, _MESSAGE_SCHEMA, chunk_rows)
        .repartitionById(num_partitions, expr(f"int(pmod(part, {num_partitions}))"))
        .mapInArrow(build_responses, _MESSAGE_SCHEMA)
        .repartition(num_partitions, "chunk")
        .groupBy("chunk")
        .agg(collect_list(struct("part", "body")).alias("messages"))
    )
    return map_in_slices(responses.select("messages"), finalize_chunk, schema, 1)


def _reduce_by_key(records: Records, combine: Combine) -> tuple[Records, np.ndarray]:
    """Return one combined record per key, sorted by key, and the output index of each input record."""
    order = np.argsort(records["key"])
    # Pop arrays one at a time, here and in `_concat_records`, to avoid holding two copies of the records in memory.
    sorted_records = {name: records.pop(name)[order] for name in list(records)}
    is_first = np.append(True, sorted_records["key"][1:] != sorted_records["key"][:-1])
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.cumsum(is_first) - 1
    return {
        "key": sorted_records["key"][is_first],
        **combine(sorted_records, np.flatnonzero(is_first)),
    }, inverse


def _take_records(records: Records, indices: np.ndarray | slice) -> Records:
    return {name: values[indices] for name, values in records.items()}


def _concat_records(batches: list[Records]) -> Records:
    return {
        name: np.concatenate([batch.pop(name) for batch in batches])
        for name in list(batches[0])
    }
