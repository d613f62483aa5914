"""Encode texts to token ids with a ``tokenizers`` file, caching the ids of repeated words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, islice, product
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starsift.llm.buffers import (
    dictionary_encode_slices,
    get_lengths,
    sizes_to_offsets,
    concat_ranges,
    iter_row_chunks,
    iter_byte_slices,
)
from starsift.llm.corpus import IdRangePartitioner, measure, shard_by_input_partition

# The dtype of token ids in binary columns.
ID_TYPE = np.dtype("<u4")
# Maximum number of text pieces in each Python worker's token cache, at about 150 bytes per entry.
MAX_REMEMBERED_PIECES = 650_000
_MAX_REMEMBERED_BYTES = 32
_PIECES_AT_ONCE = 128

_IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
_IS_MARK = np.isin(np.arange(256), list(b'!"#$%&()*,.:;?'))
_IS_VISIBLE = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IN_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
# The symbols that represent a space in byte-level and SentencePiece vocabularies.
_SPACE_SYMBOLS = ("Ġ", "▁")
_PROBE = "".join(
    map(
        "".join,
        product(
            ["the", "'s", "É", "12", " ", "\n", ".", ",", "(", "\u00a0", "世"], repeat=3
        ),
    )
)


class EncodedBatch(NamedTuple):
    """Token ids for a batch of consecutive documents."""

    shard: int
    doc_ids: np.ndarray
    counts: np.ndarray
    ids: np.ndarray


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)


def map_encoded(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    process_shard: Callable[[Iterable[EncodedBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    in_id_order: bool = True,
) -> DataFrame:
    """Encode each full text, append ``end_id``, and map each shard to rows of ``schema`` with ``process_shard``.

    With ``in_id_order``, shards hold consecutive document ids and are processed in ascending order, which
    requires shuffling the texts. The tokenizer file is read on the driver; executors do not need a copy.
    """
    # Workers reuse broadcast values across tasks, so storing the encoder in this one caches it per worker.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        if "encoder" not in tokenizer_broadcast.value:
            os.environ.setdefault(
                "TOKENIZERS_PARALLELISM", "false"
            )  # Spark allocates one core to this task
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        for rows, texts in iter_row_chunks(batches):
            counts, ids = tokenizer_broadcast.value["encoder"].encode(texts)
            terminated_ids = np.insert(ids, np.cumsum(counts), end_id)
            yield EncodedBatch(
                rows["shard"][0].as_py(),
                rows["doc_id"].to_numpy(),
                counts + 1,
                terminated_ids,
            )

    if in_id_order:
        corpus = measure(docs)
        shards = IdRangePartitioner(corpus).in_order(corpus.rows)
    else:
        shards = shard_by_input_partition(docs)
    return shards.mapInArrow(
        lambda batches: process_shard(encode_batches(batches)), schema
    )


class Encoder:
    """Caching encoder that returns the same ids as tokenizing full texts without special tokens.

    Most tokenizers never merge across word boundaries, so texts are split there and only cache misses
    are tokenized. If splitting changes the ids of a probe text, the encoder falls back to full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._remembered: dict[bytes, bytes] = {}
        # A word either ends with a token that has the end-of-word suffix, or starts with a space-prefixed token.
        self._word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        boundary_ids = [
            token_id
            for token, token_id in self._tokenizer.get_vocab().items()
            if (
                token.endswith(self._word_suffix)
                if self._word_suffix
                else token.startswith(_SPACE_SYMBOLS)
            )
        ]
        self._word_marks = np.array(boundary_ids, ID_TYPE)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_text = " a ".join([_PROBE, *added_tokens, ""]).encode()
        self.cuts_at_words = True
        self.cuts_at_words = [self.encode([probe_text])[1].tobytes()] == list(
            self._tokenize([probe_text])
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and the concatenated token ids."""
        data = b"".join(texts)
        text_offsets = sizes_to_offsets(get_lengths(texts))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        if self.cuts_at_words:
            is_split[_find_word_ends(np.frombuffer(data, np.uint8))] = True
        split_offsets = np.flatnonzero(is_split)

        pieces, piece_indices = dictionary_encode_slices(data, split_offsets)
        encoded = self._look_up(pieces)
        sizes = get_lengths(encoded) // ID_TYPE.itemsize
        ids = np.frombuffer(b"".join(encoded), ID_TYPE)[
            concat_ranges(sizes_to_offsets(sizes)[piece_indices], sizes[piece_indices])
        ]
        return (
            np.diff(
                sizes_to_offsets(sizes[piece_indices])[
                    np.searchsorted(split_offsets, text_offsets)
                ]
            ),
            ids,
        )

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        encoded = list(map(self._remembered.get, pieces))
        misses = [i for i, ids in enumerate(encoded) if ids is None]
        if (
            len(self._remembered) + len(misses) > MAX_REMEMBERED_PIECES
        ):  # evict the newest; frequent pieces are cached first
            self._remembered = dict(
                islice(self._remembered.items(), MAX_REMEMBERED_PIECES * 3 // 4)
            )
        word_misses = [
            i
            for i in misses
            if pieces[i][0] == ord(" ")
            and pieces[i][1:].decode(errors="replace").isalpha()
        ]
        other_misses = sorted(set(misses).difference(word_misses))
        tokenized = chain(
            self._tokenize_words([pieces[i] for i in word_misses]),
            self._tokenize([pieces[i] for i in other_misses]),
        )
        for i, ids in zip(word_misses + other_misses, tokenized):
            encoded[i] = ids
            if len(pieces[i]) <= _MAX_REMEMBERED_BYTES:
                self._remembered[pieces[i]] = ids
        return encoded

    def _tokenize_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Tokenize words as concatenated text, which halves the cost, then split the ids at each word's boundary token."""
        ids = b"".join(self._tokenize(map(b"".join, batched(words, _PIECES_AT_ONCE))))
        boundaries = (
            np.flatnonzero(np.isin(np.frombuffer(ids, ID_TYPE), self._word_marks))
            * ID_TYPE.itemsize
        )
        if len(boundaries) != len(words):
            return self._tokenize(words)
        offsets = (
            np.append(0, boundaries + ID_TYPE.itemsize)
            if self._word_suffix
            else np.append(boundaries, len(ids))
        )
        return iter_byte_slices(ids, offsets[:-1], offsets[1:])

    def _tokenize(self, pieces: Iterable[bytes]) -> Iterator[bytes]:
        for batch in batched(pieces, _PIECES_AT_ONCE):
            texts = [piece.decode(errors="replace") for piece in batch]
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                yield np.array(encoding.ids, ID_TYPE).tobytes()


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of whitespace after a visible character and of punctuation after a letter."""
    offsets = np.flatnonzero(data[2:] < ord("@")) + 2
    byte, previous = data[offsets], data[offsets - 1]
    after_visible = (
        _IS_VISIBLE[previous] | (previous >= 0x80) & ~_IN_WIDE_SPACE[data[offsets - 2]]
    )
    return offsets[
        _IS_SPACE[byte] & after_visible | _IS_MARK[byte] & _IS_LETTER[previous]
    ]
