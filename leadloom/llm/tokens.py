"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from leadloom.llm.expressions import TEXT_SQL

ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_TEXT_BATCH_SIZE = 1024
_WORDS_PER_CALL = 200
_REMEMBERED_BYTES = 64 * 2**20
_PUNCTUATION = ".,;:!?"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split the result into pieces of at most `max_length` tokens.

    Each piece has a `doc_id`, a zero-based `piece` index, the `start` and `length` of its tokens within
    the document, and the token `ids` as little-endian unsigned 32-bit integers. A null or empty text
    yields only the EOS token. Rows are tokenized independently, even with null or duplicate ids.

    Set `by_word` for a tokenizer that discards whitespace. Each distinct word is then encoded once
    per worker, which is several times faster. Only the driver needs access to the tokenizer file.
    """
    if max_length < 1:
        raise ValueError("capacity must be positive")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sample = pa.array([" It's  one,\n\ttwo 34 ."])
    encode = _WordEncoder(tokenizer) if by_word else partial(_encode_texts, tokenizer)
    if list(encode(sample)) != list(_encode_texts(tokenizer, sample)):
        raise ValueError(
            "This tokenizer encodes white space, so it can't be applied word by word"
        )
    # Workers reuse a broadcast variable across tasks, so the encoder's word cache persists too.
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encode)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        eos_bytes = np.array(eos_token_id, ID_TYPE).tobytes()
        bytes_per_id = ID_TYPE.itemsize
        for batch in batches:
            for row_offset in range(0, len(batch), _TEXT_BATCH_SIZE):
                doc_ids, texts = batch.slice(row_offset, _TEXT_BATCH_SIZE).columns
                pieces = []
                for doc_id, ids in zip(
                    doc_ids.to_pylist(), broadcast_encoder.value(texts)
                ):
                    ids += eos_bytes
                    for piece_index, start in enumerate(
                        range(0, len(ids) // bytes_per_id, max_length)
                    ):
                        piece_bytes = ids[
                            start * bytes_per_id : (start + max_length) * bytes_per_id
                        ]
                        pieces.append(
                            (
                                doc_id,
                                piece_index,
                                start,
                                len(piece_bytes) // bytes_per_id,
                                piece_bytes,
                            )
                        )
                columns = list(map(pa.array, zip(*pieces), _PIECE_TYPES))
                yield pa.record_batch(
                    columns, names=["doc_id", "piece", "start", "length", "ids"]
                )

    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT_SQL} AS text"
    ).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[bytes]:
    for text in texts:
        yield np.array(
            tokenizer.encode(text.as_py(), add_special_tokens=False).ids, ID_TYPE
        ).tobytes()


class _WordEncoder:
    """Encodes texts word by word, caching the token ids within a fixed memory budget.

    If the tokenizer treats a run of letters as one lowercased word, `Word,` is looked up as `word`
    and `,`, and uncached lowercase alphabetic words go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._room = _REMEMBERED_BYTES
        self._known: list[pa.RecordBatch] = []
        self._bare: Tokenizer | None = None
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if suffix and _preserves_letter_runs(tokenizer):
            self._bare = Tokenizer(tokenizer.model)
            self._bare.pre_tokenizer = WhitespaceSplit()
            vocabulary = self._bare.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def __call__(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        if self._bare is None:
            ids = self._recalled(words)
        else:
            trimmed = pc.ascii_rtrim(words, _PUNCTUATION)
            is_alpha = pc.ascii_is_alpha(trimmed)
            normalized = pc.if_else(is_alpha, pc.ascii_lower(trimmed), words)
            punctuation = pc.if_else(
                is_alpha, pc.ascii_ltrim(words, string.ascii_letters), ""
            )
            encoded_parts = self._recalled(pa.concat_arrays([normalized, punctuation]))
            ids = pc.binary_join_element_wise(
                encoded_parts[: len(words)], encoded_parts[len(words) :], b""
            )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                word_lists.offsets, ids.take(dict_encoded.indices)
            ),
            b"",
        ).to_pylist()

    def _recalled(self, words: pa.Array) -> pa.Array:
        """Look up each word's token ids in the cache, encoding and caching any misses."""
        if sum(batch.nbytes for batch in self._known) > self._room:
            # Evict the newer half of the cache, since the words seen first are the most common.
            del self._known[len(self._known) // 2 :]
        dict_encoded = words.dictionary_encode()
        cache = pa.Table.from_batches(self._known, _WORD_CACHE_SCHEMA)
        hit_indices = pc.index_in(cache["word"], dict_encoded.dictionary)
        indices = [hit_indices.drop_null().to_numpy()]
        ids = cache["ids"].filter(hit_indices.is_valid()).chunks
        is_miss = np.ones(len(dict_encoded.dictionary), bool)
        is_miss[indices[0]] = False
        is_alpha = pc.ascii_is_alpha(dict_encoded.dictionary).to_numpy(
            zero_copy_only=False
        ) & (self._bare is not None)
        for mask, encode in (
            (is_miss & is_alpha, self._by_model),
            (is_miss & ~is_alpha, self._by_tokenizer),
        ):
            if mask.any():
                new_words = dict_encoded.dictionary.filter(mask)
                indices.append(np.flatnonzero(mask))
                ids.append(encode(new_words))
                self._known.append(
                    pa.record_batch([new_words, ids[-1]], schema=_WORD_CACHE_SCHEMA)
                )
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate(indices))[dict_encoded.indices.to_numpy()]
        )

    def _by_model(self, words: pa.Array) -> pa.Array:
        encodings = (
            self._bare.encode_batch_fast([" ".join(batch)])[0]
            for batch in _batch_words(words)
        )
        ids = np.concatenate(
            [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        )
        byte_offsets = (
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1).astype(np.int32)
            * ID_TYPE.itemsize
        )
        return pa.Array.from_buffers(
            pa.binary(),
            len(words),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
        )

    def _by_tokenizer(self, words: pa.Array) -> pa.Array:
        return pa.array(
            [
                ids
                for batch in _batch_words(words)
                for ids in _encode_words(self._tokenizer, batch)
            ],
            pa.binary(),
        )


def _preserves_letter_runs(tokenizer: Tokenizer) -> bool:
    """Check whether a run of letters reaches the model unsplit, lowercased and separated from trailing punctuation."""
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    letters_and_punctuation = string.ascii_letters + _PUNCTUATION
    if None in (tokenizer.normalizer, tokenizer.pre_tokenizer) or not all(
        t.strip(letters_and_punctuation) for t in added_tokens
    ):
        return False
    parts = tokenizer.pre_tokenizer.pre_tokenize_str(
        tokenizer.normalizer.normalize_str(letters_and_punctuation)
    )
    return [part for part, _ in parts] == [string.ascii_letters.lower(), _PUNCTUATION]


def _batch_words(words: pa.Array) -> Iterator[list[str]]:
    return (
        words[start : start + _WORDS_PER_CALL].to_pylist()
        for start in range(0, len(words), _WORDS_PER_CALL)
    )


def _encode_words(tokenizer: Tokenizer, words: Sequence[str]) -> list[bytes]:
    """Encode words in one call and split the token ids by offset. This is twice as fast as one call per word."""
    encoding = tokenizer.encode(" ".join(words), add_special_tokens=False)
    ids = np.array(encoding.ids, ID_TYPE).tobytes()
    word_starts = np.cumsum([0, *(len(word) + 1 for word in words)])
    byte_offsets = (
        np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        * ID_TYPE.itemsize
    )
    return [ids[start:end] for start, end in pairwise(byte_offsets.tolist())]
