"""Pack token pieces into as few training sequences as possible without splitting them further.

Pieces are partitioned round-robin into groups of bounded size, so each group reflects the corpus's
length distribution, and each group is packed by bin completion. This takes one shuffle and wastes
about half a sequence per group, out of thousands.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct
from pyspark.sql.types import StructType

from leadloom.llm.bin_completion import pack_bins
from leadloom.session import stage

_ROWS_PER_BATCH = 1024


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    expected: int | None = None,
    group_size: int = 8192,
    search_steps: int | None = 200_000,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset`, packing each sequence contiguously from 0.

    Every row is assigned exactly once, including duplicates. Pieces of equal `length` are assigned in
    `doc_id`, `piece` order. Rows whose length is null or outside 1 to `capacity` get nulls in both columns.

    `expected` is the estimated number of pieces; if omitted, they are materialized and counted first.
    `search_steps` limits each group's search for a packing better than best-fit decreasing. With None,
    every group is searched until its packing is proven optimal, which can take exponential time.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_counter = count(TaskContext.get().partitionId() << 32)
        for group in _rebatch(batches, 2 * group_size):
            indices_by_length = defaultdict(list)
            for row_index, length in reversed(
                list(enumerate(group["length"].to_pylist()))
            ):
                if 0 < (length or 0) <= capacity:
                    indices_by_length[length].append(row_index)
            lengths = [
                length
                for length, row_indices in indices_by_length.items()
                for _ in row_indices
            ]
            sequence_ids = [None] * len(group)
            offsets = [None] * len(group)
            for bin_lengths, sequence_id in zip(
                pack_bins(lengths, capacity, search_steps), id_counter
            ):
                offset = 0
                for length in bin_lengths:
                    row_index = indices_by_length[length].pop()
                    sequence_ids[row_index], offsets[row_index] = sequence_id, offset
                    offset += length
            packed_table = group.append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield from packed_table.append_column(
                "offset", pa.array(offsets, pa.int64())
            ).to_batches(_ROWS_PER_BATCH)

    pieces = pieces.drop("sequence_id", "offset")
    if expected is None:
        pieces = stage(pieces, "pieces")
        expected = pieces.count()
    partitioned_pieces = pieces.repartition(
        max(1, math.ceil(expected / group_size))
    ).sortWithinPartitions("doc_id", "piece")
    return partitioned_pieces.mapInArrow(
        pack_partition,
        StructType(list(pieces.schema))
        .add("sequence_id", "long")
        .add("offset", "long"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Assemble packed pieces into one row per sequence: its `ids`, and the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _rebatch(batches: Iterator[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    """Rebatch a partition into tables of at most `max_rows` rows, even if the row count estimate was wrong."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) > max_rows:
            yield buffer.slice(0, max_rows)
            buffer = buffer.slice(max_rows)
    if buffer is not None:
        yield buffer
