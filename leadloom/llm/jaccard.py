"""Exact Jaccard similarity join of documents on their word n-gram sets, using a blocked sparse matrix product.

Documents are the rows of an incidence matrix and n-grams are its columns, so multiplying it by its
transpose gives all pairwise overlaps. Two set sizes determine the minimum overlap for a link, and
that bound prunes nearly all of the product before it is computed:

1. Identical sets are deduplicated. A row can have only a few unmatched n-grams, so it is pruned if
   more columns than that are unique to it. One block of columns is enough to prune most rows.
2. Two linked rows must share one of their few rarest columns (Bayardo, Ma and Srikant, "Scaling up all
   pairs similarity search", WWW 2007). These prefix columns are grouped into *buckets*, and links can
   only occur within a bucket.
3. Each bucket's rows are partitioned by size into blocks of bounded memory. Only blocks with compatible
   sizes are multiplied, each pair within one task, which also discards overlaps below the bound.

Tasks emit link counts and a spanning forest, never pairs. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    expr,
    min_by,
    monotonically_increasing_id,
    struct,
)

from leadloom.llm.expressions import TEXT_SQL
from leadloom.llm.incidence import IncidenceMatrix, count_overlaps
from leadloom.llm.shingles import (
    hash_shingles,
    hash_words,
    map_in_slices,
    offsets,
    limit_arrow_batch_size,
)
from leadloom.operators.components import connected_components, union_sets
from leadloom.operators.joins import materialize_for_join, lookup, salted_lookup
from leadloom.operators.skew import get_shuffle_partitions
from leadloom.session import eager_shuffle_cleanup, stage

_TEXT_BATCH_SIZE = 256
_TILE_BATCH_SIZE = 256
# Size of the first column block, as a multiple of the number of unmatched n-grams allowed per row.
_FIRST_BLOCK_FACTOR = 2.5


@dataclass(frozen=True)
class JaccardSettings:
    """Criteria for linking documents. The block row and entry limits affect partitioning only, not results."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    block_rows: int = 512
    block_entries: int = 2**19

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_similarity <= 1
            or min(self.shingle_words, self.block_rows, self.block_entries) < 1
        ):
            raise ValueError("min_similarity must be in (0, 1], and the sizes positive")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a fraction, so that every bound is exact."""
        return Fraction(self.min_similarity).limit_denominator(10**6).as_integer_ratio()

    @property
    def spare(self) -> str:
        """SQL for the maximum number of a row's `size` n-grams that can be missing from a linked row."""
        numerator, denominator = self.ratio
        return f"(size * {denominator - numerator} DIV {denominator})"


def find_jaccard_groups(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `n_links` (the number of rows linked to it).

    Rows are linked if their Jaccard similarity is at least `min_similarity`, and `component_id` is the
    smallest id in the connected component. Only A to Z are lowercased. A text shorter than a shingle counts
    as one shingle. A null or wordless text has no shingles and no links. Duplicate rows are preserved
    and linked to each other. A null id is ignored when choosing the component id.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"xxhash64({TEXT_SQL}) AS text_hash",
        f"binary({TEXT_SQL}) AS text",
    )
    with eager_shuffle_cleanup(documents.sparkSession), limit_arrow_batch_size(
        documents.sparkSession
    ):
        summaries = stage(_summarize_shingle_sets(texts, settings), "shingle-sets")
        distinct_sets = stage(_deduplicate_sets(summaries), "distinct-sets")
        incidence = stage(
            _compute_shingle_columns(
                texts,
                _prune_by_first_block(distinct_sets, summaries, settings),
                settings,
            ),
            "incidence",
        )
        reduced_rows = stage(
            _filter_shared_columns(incidence, settings), "shared-columns"
        )
        shapes = stage(_deduplicate_shapes(reduced_rows), "row-shapes")
        products = stage(
            _products(_build_blocks(shapes, settings), settings), "block-products"
        )
        linked = stage(
            _assign_components(reduced_rows, shapes, products, settings), "linked-rows"
        )
    component_ids = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = lookup(linked, component_ids, "component").select(
        "row", "component_id", "n_links"
    )
    set_results = distinct_sets.join(assignments, "row", "left").selectExpr(
        "digest",
        "coalesce(component_id, first_id) AS component_id",
        "coalesce(n_links, copies - 1) AS n_links",
    )
    return salted_lookup(summaries, set_results, "digest", spread_by="row").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "zeroifnull(n_links) AS n_links",
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each binary text, in ascending order."""
    words, word_offsets = hash_words(texts)
    shingles = hash_shingles(words, shingle_words)
    sets = []
    for start, end in pairwise(word_offsets.tolist()):
        if end - start >= shingle_words:
            hashes = np.sort(shingles[start : end - shingle_words + 1].view(np.int64))
            sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
        else:
            sets.append(
                hash_shingles(words[start:end], max(end - start, 1)).view(np.int64)
            )
    return sets


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        offsets([len(arr) for arr in arrays]).astype(np.int32), np.concatenate(arrays)
    )


def _summarize_shingle_sets(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return each text's unique `row` id, shingle set `size`, 128-bit `digest` and `columns` in the first block."""
    hash_cutoff = (
        min(int(_FIRST_BLOCK_FACTOR * (1 - settings.min_similarity) * 2**64), 2**64 - 1)
        - 2**63
    )

    def summarize(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = shingle_sets(batch["text"], settings.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "size": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "columns": _to_list_array(
                    [hashes[: hashes.searchsorted(hash_cutoff)] for hashes in sets]
                ),
            }
        )

    schema = (
        "doc_id long, text_hash long, size long, digest binary, columns array<long>"
    )
    return map_in_slices(texts, summarize, schema, _TEXT_BATCH_SIZE).withColumn(
        "row", monotonically_increasing_id()
    )


def _deduplicate_sets(summaries: DataFrame) -> DataFrame:
    """Keep one text per nonempty shingle set, with the number of `copies` and their smallest id as `first_id`."""
    return (
        summaries.where("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("row").alias("row"),
            count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            *(min_by(name, "row").alias(name) for name in ("doc_id", "text_hash")),
        )
    )


def _prune_by_first_block(
    rows: DataFrame, summaries: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Drop rows that have too many unshared columns in the first block to reach the similarity threshold."""
    singleton_counts = (
        summaries.selectExpr("row", "explode(columns) AS column")
        .groupBy("column")
        .agg(F.min("row").alias("row"), count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("row")
        .agg(count("*").alias("alone"))
    )
    return rows.join(singleton_counts, "row", "left").where(
        f"zeroifnull(alone) <= {settings.spare}"
    )


def _compute_shingle_columns(
    texts: DataFrame, rows: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Compute all `columns` of the given rows. Recomputing their shingles is cheaper than storing every set."""

    def add_columns(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        columns = _to_list_array(shingle_sets(batch["text"], settings.shingle_words))
        yield batch.drop_columns("text").append_column("columns", columns)

    join_keys = ["doc_id", "text_hash"]
    meta_cols = ["row", "size", "copies", "first_id"]
    candidates = lookup(
        texts,
        materialize_for_join(rows.select(*join_keys, *meta_cols)),
        join_keys,
        "inner",
        nulls_match=True,
    )
    schema = f"{' long, '.join(meta_cols)} long, columns array<long>"
    return map_in_slices(
        candidates.select(*meta_cols, "text").dropDuplicates(["row"]),
        add_columns,
        schema,
        _TEXT_BATCH_SIZE,
    )


def _filter_shared_columns(
    incidence: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Keep only the `columns` shared with other rows, rarest first, and drop rows left with too few.

    A linked row must share one of the first `prefix` columns. Rows with equal size and columns get the same `shape`.
    """
    cells = incidence.selectExpr("row", "explode(columns) AS column")
    shared_columns = (
        cells.groupBy("column").agg(count("*").alias("holders")).where("holders > 1")
    )
    reduced_rows = (
        lookup(cells, shared_columns.hint("shuffle_hash"), "column", "inner")
        .repartition("row")
        .groupBy("row")
        .agg(expr("collect_list(struct(holders, column)) AS cells"))
        .join(incidence.drop("columns"), "row")
        .withColumn("prefix", expr(f"{settings.spare} + 1 - (size - size(cells))"))
        .where("prefix > 0")
    )

    def sort_and_hash_columns(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        freqs, columns = (
            field.to_numpy() for field in batch["cells"].flatten().flatten()
        )
        bounds = pairwise(offsets(batch["cells"].value_lengths().to_numpy()).tolist())
        rows = [
            columns[start:end][np.lexsort((columns[start:end], freqs[start:end]))]
            for start, end in bounds
        ]
        shapes = pa.array(
            map(xxhash.xxh3_128_digest, rows, batch["size"].to_pylist()), pa.binary()
        )
        yield batch.drop_columns("cells").append_column(
            "columns", _to_list_array(rows)
        ).append_column("shape", shapes)

    schema = "row long, size long, copies long, first_id long, prefix long, columns array<long>, shape binary"
    return map_in_slices(reduced_rows, sort_and_hash_columns, schema, _TEXT_BATCH_SIZE)


def _deduplicate_shapes(reduced_rows: DataFrame) -> DataFrame:
    """Keep one row per shape, so that pages generated from the same template are multiplied only once."""
    representatives = reduced_rows.groupBy("shape").agg(
        F.min("row").alias("row"), F.sum("copies").alias("weight")
    )
    return reduced_rows.select("row", "size", "prefix", "columns").join(
        representatives, "row"
    )


def _assign_buckets(shapes: DataFrame) -> DataFrame:
    """Return the `buckets` of each row's prefix columns.

    Any grouping of columns is correct, but a row is replicated to each of its buckets. To limit that, a column is
    bucketed by the smallest row id that co-occurs with any of its rows, which is usually the same for near-duplicates.
    """
    cells = shapes.selectExpr(
        "row", "explode(slice(columns, 1, int(prefix))) AS column"
    )
    row_bounds = cells.groupBy("column").agg(
        F.min("row").alias("leader"), F.max("row").alias("last")
    )
    cells = stage(
        lookup(
            cells, row_bounds.where("leader < last").drop("last"), "column", "inner"
        ),
        "prefix-columns",
    )
    min_neighbors = cells.groupBy("row").agg(F.min("leader").alias("met"))
    buckets = (
        cells.join(min_neighbors, "row")
        .groupBy("column")
        .agg(F.min("met").alias("bucket"))
    )
    return (
        lookup(cells, buckets, "column", "inner")
        .groupBy("row")
        .agg(collect_set("bucket").alias("buckets"))
    )


def _build_blocks(shapes: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Group each bucket's `rows` by size `band`, split into enough `parts` to keep blocks small.

    Linked rows fall in the same or adjacent bands. Each row lists its lower-numbered buckets in `earlier`.
    """
    band_width = 1e-6 - math.log(settings.min_similarity)
    bucket_rows = stage(
        _assign_buckets(shapes)
        .join(shapes.select("row", "size"), "row")
        .selectExpr(
            "row",
            "size",
            f"floor(ln(size) / {band_width}D) AS band",
            "buckets",
            "explode(buckets) AS bucket",
        )
        .selectExpr(
            "row",
            "size",
            "band",
            "bucket",
            "filter(buckets, other -> other < bucket) AS earlier",
        ),
        "bucket-rows",
    )
    load_sql = f"greatest(count(*) / {settings.block_rows}, sum(size) / {settings.block_entries})"
    oversized = (
        bucket_rows.groupBy("bucket", "band")
        .agg(expr(f"ceil({load_sql}) AS parts"))
        .where("parts > 1")
    )
    return (
        lookup(bucket_rows.drop("size"), oversized, ["bucket", "band"])
        .join(shapes, "row")
        .groupBy(
            "bucket", "band", expr("pmod(xxhash64(row), coalesce(parts, 1)) AS part")
        )
        .agg(
            collect_list(struct("row", "size", "weight", "earlier", "columns")).alias(
                "rows"
            )
        )
        .withColumn("block", monotonically_increasing_id())
    )


def _products(blocks: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Multiply each block by itself and by the other size-compatible blocks in its bucket.

    Block pairs are first listed without their rows, so that a skewed bucket's pairs spread across all tasks.
    """
    blocks = stage(blocks, "row-blocks")
    block_keys = blocks.drop("rows")
    other_keys = block_keys.selectExpr(
        "bucket", "block AS other", "struct(band, part) AS place"
    ).withColumn("band", expr("explode(array(place.band, place.band + 1))"))
    pairs = lookup(block_keys, other_keys, ["bucket", "band"], "inner").where(
        "place < struct(band, part)"
    )
    pair_members = pairs.selectExpr(
        "struct(block, other) AS pair", "explode(array(block, other)) AS block"
    )
    off_diagonal = (
        pair_members.groupBy("block")
        .agg(collect_list("pair").alias("pairs"))
        .join(blocks, "block")
        .selectExpr("explode(pairs) AS pair", "rows")
        .repartition(get_shuffle_partitions(blocks), "pair")
        .groupBy("pair")
        .agg(collect_list("rows").alias("blocks"))
    )
    tiles = (
        blocks.where("size(rows) > 1")
        .selectExpr("array(rows) AS blocks")
        .union(off_diagonal.select("blocks"))
    )
    multiply = partial(_multiply_tiles, ratio=settings.ratio)
    return map_in_slices(
        tiles, multiply, "row long, links long, root long", _TILE_BATCH_SIZE
    )


def _multiply_tiles(
    tiles: pa.RecordBatch, ratio: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """Yield the weighted count of `links` and the union-find `root` of each row linked within a tile."""
    (numerator, denominator), results = ratio, []
    for tile in tiles["blocks"]:
        blocks = [block.values for block in tile]
        rows, sizes, weights = (
            [block.field(name).to_numpy() for block in blocks]
            for name in ("row", "size", "weight")
        )
        links = (numerator + denominator) * _count_block_overlaps(
            blocks, "columns"
        ) >= numerator * np.add.outer(sizes[0], sizes[-1])
        if len(blocks) == 1:
            links = np.triu(links, 1)
        if not links.any():
            continue
        # A pair of rows can share several buckets, so count it only in the first.
        left_idx, right_idx = np.nonzero(
            links & (_count_block_overlaps(blocks, "earlier") == 0)
        )
        rows = np.concatenate(rows)
        weights = np.concatenate(weights)
        right_idx += len(rows) - len(sizes[-1])
        link_counts = np.zeros(len(rows), np.int64)
        np.add.at(
            link_counts,
            np.append(left_idx, right_idx),
            weights[np.append(right_idx, left_idx)],
        )
        roots = rows[union_sets(np.arange(len(rows)), left_idx, right_idx)]
        results.append(np.stack([rows, link_counts, roots])[:, link_counts > 0])
    if results:
        yield pa.record_batch(
            list(np.ascontiguousarray(np.hstack(results))), ["row", "links", "root"]
        )


def _count_block_overlaps(blocks: list[pa.StructArray], field: str) -> np.ndarray:
    matrices = [IncidenceMatrix.of(block.field(field)) for block in blocks]
    return count_overlaps(matrices[0], matrices[-1])


def _assign_components(
    reduced_rows: DataFrame,
    shapes: DataFrame,
    products: DataFrame,
    settings: JaccardSettings,
) -> DataFrame:
    """Assign `component` and `n_links` to rows linked to a different set, whether or not it has the same shape."""
    numerator, denominator = settings.ratio
    labels = connected_components(
        products.selectExpr("row AS a", "root AS b")
    ).withColumnRenamed("node", "row")
    cross_shape_links = (
        products.groupBy("row").agg(F.sum("links").alias("links")).join(labels, "row")
    )
    shape_components = (
        shapes.selectExpr(
            "row",
            "shape",
            "weight",
            f"{numerator + denominator}L * size(columns) >= {2 * numerator} * size AS inside",
        )
        .join(cross_shape_links, "row", "left")
        .where("inside OR links > 0")
        .selectExpr(
            "shape",
            "weight",
            "inside",
            "links",
            "coalesce(component, row) AS component",
        )
    )
    return lookup(reduced_rows, shape_components, "shape", "inner").selectExpr(
        "row",
        "first_id",
        "component",
        "zeroifnull(links) + if(inside, weight, copies) - 1 AS n_links",
    )
