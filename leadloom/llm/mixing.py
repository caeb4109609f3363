"""Mix sources to target weights by sampling blocks with a fixed number of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output
shard samples its block count per source from a multinomial distribution weighted by the targets.
A source's draws are numbered across shards and mapped to block indices through a per-source
permutation, so blocks are sampled without replacement within an epoch. Shard slots are then joined
to blocks by index.

Draws beyond a source's target are discarded, a final shard covers any shortfall, and each source's
last block is truncated to the remaining word count, so every source meets its target exactly. All
randomness is hash-based, so results are deterministic regardless of input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    collect_list,
    count,
    explode,
    expr,
    struct,
)

from leadloom.functions.columns import sql_name
from leadloom.llm.expressions import (
    TEXT_SQL,
    WORD_PATTERN,
    collection_literal,
    create_literal_df,
    let,
    extract_matches,
    split_words_with_whitespace,
    unique_column_name,
)
from leadloom.operators.skew import get_shuffle_partitions
from leadloom.session import stage

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

# Limit the number of sources, since one row per source is collected to the driver and broadcast.
MAX_SOURCES = 100_000

_SWAP_ROUNDS = 24
_COPY_BATCH_SIZE = 2**16
_DOCUMENT_KEY_SQL = (
    "struct(doc_id, source, xxhash64(source IS NULL, source, text) AS digest)"
)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a weighted mix of sources.

    `sources` holds the `source_size` and `target` of each `source`. `sizes` holds the `size` of each
    `document`. Each row of `spans` maps `length` words of a `document`, beginning at word `start`, to
    an `offset` in the block assigned to a `shard` and `slot`; `epoch` is the zero-based index of the
    pass over the source.
    """

    documents: DataFrame
    sources: DataFrame
    sizes: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled) and `source`."""
        sampled_word_counts = self.spans.groupBy("document").agg(
            F.sum("length").alias("taken")
        )
        return _join_sources(
            self.sizes.join(sampled_word_counts, "document", "left"), self.sources
        ).selectExpr(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "zeroifnull(taken) AS taken",
            "source",
        )

    def texts(self) -> DataFrame:
        """Return one row per sampled document and epoch, with `text` reduced to the sampled words."""
        spans_col = unique_column_name()
        document_spans = self.spans.groupBy("document", "size", "epoch").agg(
            expr(
                f"if(sum(length) = size, NULL, sort_array(collect_list(struct(start, length)))) AS {spans_col}"
            )
        )
        sampled_words_sql = f"flatten(transform({spans_col}, cut -> slice(words, cut.start + 1, cut.length)))"
        sampled_text_sql = let(
            f"array_join({sampled_words_sql}, '')",
            words=split_words_with_whitespace("text"),
        )
        return (
            self._with_documents(document_spans.select("document", spans_col))
            .withColumn(
                "text", expr(f"if({spans_col} IS NULL, text, {sampled_text_sql})")
            )
            .select(*map(sql_name, self.documents.columns))
        )

    def blocks(self) -> DataFrame:
        """Return the mixed dataset: one block per `shard` and `slot`, with its `source` and `words`."""
        spans_col = unique_column_name()
        document_spans = self.spans.groupBy("document").agg(
            collect_list(struct("shard", "slot", "offset", "start", "length")).alias(
                spans_col
            )
        )
        segment_sql = "struct(cut.shard, cut.slot, cut.offset, slice(words, cut.start + 1, cut.length) AS words)"
        segments_sql = let(
            f"transform({spans_col}, cut -> {segment_sql})",
            words=extract_matches("text", WORD_PATTERN),
        )
        return (
            self._with_documents(document_spans)
            .selectExpr(
                "source", f"inline({segments_sql}) AS (shard, slot, offset, words)"
            )
            .groupBy("shard", "slot", "source")
            .agg(
                expr(
                    "flatten(sort_array(collect_list(struct(offset, words))).words) AS words"
                )
            )
        )

    def _with_documents(self, df: DataFrame) -> DataFrame:
        """Join `df` to the deduplicated documents on a string key.

        With a struct key, Spark would shuffle the text once to deduplicate and again to join.
        """
        join_key = unique_column_name()
        key_template = "concat_ws(':', {0}.doc_id, {0}.digest)"
        distinct_documents = self.documents.withColumn(
            join_key, expr(key_template.format(_DOCUMENT_KEY_SQL))
        ).dropDuplicates([join_key])
        return distinct_documents.join(
            df.withColumn(join_key, expr(key_template.format("document"))).drop(
                "document"
            ),
            join_key,
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the corpus word count, sampling each word at most `max_epochs` times.

    `weights` maps each `source` to its weight, defaulting to 0. It may also be a function that takes
    the list of sources, sorted by code point with null last, and returns their weights. Null is a
    valid source. Null or empty text has size 0 and is never sampled. Every row counts as a separate
    document, including duplicate rows and rows with a null or non-unique id.
    """
    if budget < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "The budget must not be negative, and epochs, blocks and shards must be positive"
        )
    sizes = documents.selectExpr(
        f"{_DOCUMENT_KEY_SQL} AS document",
        f"bigint(size({extract_matches(TEXT_SQL, WORD_PATTERN)})) AS size",
    )
    sizes = stage(_number_duplicates(sizes), "document-sizes")
    source_totals = sizes.groupBy("document.source").agg(
        F.sum("size").alias("words"), count("*").alias("documents")
    )
    source_totals = (
        source_totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(f"A mix can have at most {MAX_SOURCES} sources")

    source_names = [row.source for row in source_totals]
    source_weights = (
        weights(source_names)
        if callable(weights)
        else [weights.get(name, 0) for name in source_names]
    )
    word_counts = [row.words for row in source_totals]
    targets = allocate_capped_shares(
        Fraction(budget) * sum(word_counts),
        source_weights,
        [max_epochs * size for size in word_counts],
    )
    source_plans = [
        {
            "source": row.source,
            "number": source_index,
            "source_size": row.words,
            "target": float(target),
            "quota": round(target),
            "piles": math.isqrt(row.documents),
        }
        for source_index, (row, target) in enumerate(zip(source_totals, targets))
    ]
    schema = "source string, number int, source_size long, target double, quota long, piles long"
    sources = create_literal_df(documents.sparkSession, source_plans, schema)

    block_counts = [
        _count_required_blocks(source["quota"], source["source_size"], block_words)
        for source in source_plans
    ]
    slots = _assign_blocks(
        _assign_shard_slots(sources, block_counts, shard_blocks, seed),
        block_words,
        seed,
    )
    spans = (
        _split_into_blocks(_join_sources(sizes, sources), block_words, seed)
        .join(slots.hint("merge"), ["number", "block"])
        .where("offset < wanted")
        .withColumn("length", expr("int(least(length, wanted - offset))"))
        .select(
            "shard", "slot", "offset", "epoch", "document", "size", "start", "length"
        )
    )
    return MixPlan(
        documents, sources.select("source", "source_size", "target"), sizes, spans
    )


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing any excess over a cap until none remains or all caps are reached."""
    if len(weights) != len(caps) or any(weight < 0 for weight in weights):
        raise ValueError("Every source needs a weight, and none may be negative")
    weights = [Fraction(weight) for weight in weights]
    shares = [Fraction(0)] * len(caps)
    remaining_weight = sum(weights)
    for _, index in sorted(
        (caps[index] / weight, index) for index, weight in enumerate(weights) if weight
    ):
        shares[index] = min(
            Fraction(caps[index]), total * weights[index] / remaining_weight
        )
        total = total - shares[index]
        remaining_weight = remaining_weight - weights[index]
    return shares


def permutation_sql(index: str, size: str, key: str) -> str:
    """Return SQL for a pseudorandom permutation of 0 to `size` - 1, seeded by the SQL values in `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, CRYPTO 2012), which supports any domain size.
    """
    swap_round_sql = let(
        f"if(xxhash64({key}, turn, greatest(here, partner)) < 0, partner, here)",
        partner=f"pmod(pmod(xxhash64({key}, turn), {size}) - here, {size})",
    )
    return f"aggregate(sequence(1, {_SWAP_ROUNDS}), bigint({index}), (here, turn) -> {swap_round_sql})"


def _number_duplicates(sizes: DataFrame) -> DataFrame:
    """Add a `copy` index to distinguish duplicate rows. Counting and exploding them avoids a sort."""
    return (
        sizes.groupBy("document", "size")
        .count()
        .withColumn(
            "first", expr(f"explode(sequence(0, count - 1, {_COPY_BATCH_SIZE}))")
        )
        .withColumn(
            "copy",
            expr(
                f"explode(sequence(first, least(first + {_COPY_BATCH_SIZE}, count) - 1))"
            ),
        )
        .selectExpr("struct(document.*, copy) AS document", "size")
    )


def _count_required_blocks(quota: int, source_size: int, block_words: int) -> int:
    full_epochs, remaining_words = divmod(quota, max(source_size, 1))
    return full_epochs * math.ceil(source_size / block_words) + math.ceil(
        remaining_words / block_words
    )


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    return df.join(broadcast(sources), expr("document.source <=> source"))


def _split_into_blocks(
    document_sizes: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split each document into spans, one for each `block` of its source that it overlaps.

    A source with n documents is hashed into about sqrt(n) buckets (`pile`). Cumulative word counts are
    computed within and then across buckets, which limits each window partition to about sqrt(n) rows.
    """
    bucketed_documents = document_sizes.where("size > 0").selectExpr(
        "number", "document", "size", f"pmod(xxhash64({seed}, document), piles) AS pile"
    )
    bucket_offsets = (
        bucketed_documents.groupBy("number", "pile")
        .agg(F.sum("size").alias("words"))
        .selectExpr(
            "number",
            "pile",
            "sum(words) OVER (PARTITION BY number ORDER BY pile) - words AS pile_start",
        )
    )
    bucket_window = f"PARTITION BY number, pile ORDER BY xxhash64({seed}, document), document ROWS UNBOUNDED PRECEDING"
    block_indices = expr(
        f"sequence(place DIV {block_words}, (place + size - 1) DIV {block_words})"
    )
    span_start_sql = f"greatest(place, block * {block_words})"
    span_end_sql = f"least(place + size, (block + 1) * {block_words})"
    return (
        bucketed_documents.join(bucket_offsets, ["number", "pile"])
        .withColumn(
            "place", expr(f"pile_start + sum(size) OVER ({bucket_window}) - size")
        )
        .withColumn("block", explode(block_indices))
        .selectExpr(
            "number",
            "block",
            "document",
            "size",
            f"int({span_start_sql} - place) AS start",
            f"int({span_start_sql} % {block_words}) AS offset",
            f"{span_end_sql} - {span_start_sql} AS length",
        )
    )


def _assign_shard_slots(
    sources: DataFrame, block_counts: Sequence[int], shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a source to each `shard` and `slot`, with `draw` as the slot's index within that source."""
    total_blocks = sum(block_counts)
    cumulative_counts_sql = collection_literal(
        list(accumulate(block_counts)), "array<long>"
    )
    # Binary search the cumulative counts for the source whose range contains the random value `ticket`.
    search_steps_sql = ", ".join(
        str(2**power) for power in range(len(block_counts).bit_length(), -1, -1)
    )
    sampled_source_sql = let(
        f"aggregate(array({search_steps_sql}), 0, (low, step) -> if(get({cumulative_counts_sql}, low + step - 1) <= ticket, low + step, low))",
        ticket=f"pmod(xxhash64({seed}, id), {max(total_blocks, 1)}L)",
    )
    block_quota_sql = f"{collection_literal(list(block_counts), 'array<long>')}[number]"
    num_shards = math.ceil(total_blocks / shard_blocks)
    final_shard = sources.selectExpr(
        f"{num_shards}L AS shard", "number", f"{block_quota_sql} AS count"
    )
    shard_window = (
        f"PARTITION BY shard ORDER BY xxhash64({seed}, number, draw), number, draw"
    )
    return (
        sources.sparkSession.range(total_blocks)
        .selectExpr(
            f"id DIV {shard_blocks} AS shard", f"{sampled_source_sql} AS number"
        )
        .groupBy("shard", "number")
        .count()
        .unionByName(final_shard)
        .withColumn(
            "earlier",
            expr("sum(count) OVER (PARTITION BY number ORDER BY shard) - count"),
        )
        .where(f"earlier < {block_quota_sql}")
        # Repartition explicitly, or Spark would coalesce these few rows into one task before the explode.
        .repartition(min(num_shards + 1, get_shuffle_partitions(sources)), "shard")
        .selectExpr(
            "shard",
            "number",
            f"explode(sequence(earlier, least(earlier + count, {block_quota_sql}) - 1)) AS draw",
        )
        .withColumn("slot", expr(f"row_number() OVER ({shard_window}) - 1"))
        .join(broadcast(sources), "number")
    )


def _assign_blocks(slots: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign each slot a `block` and a word limit (`wanted`). A source's partial block comes last in each epoch."""
    full_blocks_sql = f"(source_size DIV {block_words})"
    blocks_per_epoch_sql = f"((source_size + {block_words - 1}) DIV {block_words})"
    return slots.selectExpr(
        "*",
        f"draw DIV {blocks_per_epoch_sql} AS epoch",
        f"draw % {blocks_per_epoch_sql} AS nth",
    ).selectExpr(
        "shard",
        "slot",
        "number",
        "epoch",
        f"if(nth < {full_blocks_sql}, {permutation_sql('nth', full_blocks_sql, f'{seed}, number, epoch')}, nth) AS block",
        f"quota - epoch * source_size - nth * {block_words} AS wanted",
    )
