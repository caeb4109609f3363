"""Vectorized word and shingle hashing for operators that work on Arrow batches."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from leadloom.session import temporary_defaults


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to about 4 MB, regardless of row size."""
    return temporary_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}
    )


def map_in_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
    max_rows: int,
) -> DataFrame:
    """Apply `func` to at most `max_rows` rows at a time to bound its memory usage."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), max_rows):
                yield from func(batch.slice(start, max_rows))

    return df.mapInArrow(process_batches, schema)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the ASCII-lowercased words of binary texts. Return a flat array of hashes and each text's offset into it."""
    word_hashes, word_starts = _hash_padded_text(
        b" ".join([b"", *texts.to_pylist(), b" " * 8]).lower()
    )
    return word_hashes, np.searchsorted(
        word_starts, offsets(pc.binary_length(texts).to_numpy() + 1)
    )


def hash_shingles(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash for every shingle of `length` consecutive words."""
    mixed = (
        np.convolve(word_hashes, generate_odd_multipliers(length, seed=1), "valid")
        if len(word_hashes) >= length
        else word_hashes[:0]
    )
    return mixed ^ (mixed >> 32)


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate random odd 64-bit multipliers that are reproducible across machines."""
    rng = random.Random(seed)
    return np.array([rng.getrandbits(64) | 1 for _ in range(count)], np.uint64)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for multiplier in generate_odd_multipliers(2, seed=4):
        values = (values ^ (values >> 32)) * multiplier
    return values ^ (values >> 32)


def _hash_padded_text(padded: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and byte offset in a text padded with one leading and eight trailing spaces.

    Words of up to 16 bytes are hashed from their length and their first and last eight bytes, read as integers.
    """
    codes = np.frombuffer(padded, np.uint8)
    is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    starts, ends = (np.flatnonzero(np.diff(is_space)) + 1).reshape(-1, 2).T.copy()
    lengths = (ends - starts).view(np.uint64)
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    hashes = _mix_bits(
        (uint64_view[starts] << 64 - 8 * np.minimum(lengths, 8)) + lengths
    )
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] = _mix_bits(
        hashes[over_8_bytes] ^ uint64_view[ends[over_8_bytes] - 8]
    )
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    words = (
        padded[start:end]
        for start, end in zip(
            starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist()
        )
    )
    hashes[over_16_bytes] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
    return hashes, starts
