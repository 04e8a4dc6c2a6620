"""Encoding whole texts by cutting them into words and encoding each distinct word once.

White space starts a new token in both kinds of vocabulary used here, so a text's ids are the ids of its
words in order. Arrow cuts the texts and numbers their distinct words; only those reach the tokenizer.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

#: The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A space before further white space (its Unicode definition) or at the end.
LONE_SPACE = r" ([\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|\z)"
#: Words that the white-space-dropping tokenizer's normalizer and splitter leave as they are.
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")
REMEMBERED = 500_000
SLICE_BYTES = 8 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def texts_of(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Texts as one large-string array, null as empty. Slices are copied: ``ascii_lower`` misreads them."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return pc.fill_null(column.cast(pa.large_string()).take(pa.array(np.arange(len(column)))), "")


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``SLICE_BYTES``, which bounds what cutting them into words takes."""
    for batch in batches:
        rows = max(1, batch.num_rows * SLICE_BYTES // max(SLICE_BYTES, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        pa.default_memory_pool().release_unused()


def spaced_words(texts: pa.Array) -> pa.Array:
    """Lists of each text's words with the space before them; joined, they are the text again.

    A space that more white space follows belongs to a longer token, so a text with one is kept whole.
    """
    mark = next(m for m in map(chr, range(1, 0xD800)) if not pc.any(pc.match_substring(texts, m)).as_py())
    whole = pc.match_substring_regex(texts, LONE_SPACE)
    return pc.split_pattern(pc.if_else(whole, texts, pc.replace_substring(texts, " ", mark + " ")), mark)


def folded_words(texts: pa.Array) -> pa.Array:
    """Lists of each text's words for a tokenizer that lower-cases and drops white space: A-Z lower-cased,
    and marks that end a word cut from it."""
    ended = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([,.!?;:]+)(\s|\z)", r"\1 \2\3")
    return pc.split_pattern(ended, " ")


@lru_cache(maxsize=2)
def byte_level_encoder(ranks: bytes) -> tiktoken.Encoding:
    """An encoder from the content of a rank file (base64 token and rank on each line)."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=2)
def folding_encoder(definition: bytes) -> Callable[[str], list[int]]:
    """A word encoder from a tokenizer's JSON. Plain words go straight to its merge table."""
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = True
    octets = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    letters = {ord(c): octets.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))}
    merge = tokenizer.model.tokenize

    def encode(word: str) -> list[int]:
        if PLAIN_WORD.fullmatch(word):
            return [token.id for token in merge(word.translate(letters))]
        return tokenizer.encode(word, add_special_tokens=False).ids
    return encode


class WordMemory:
    """The ids of words seen before by this process, as little-endian numbers of ``dtype``."""

    def __init__(self, encode: Callable[[str], list[int]], dtype: str) -> None:
        self.encode, self.dtype, self.known = encode, np.dtype(dtype), {}

    def encoded(self, words: pa.Array) -> pa.LargeBinaryArray:
        """The ids of each word; equal words are encoded once."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found = list(map(self.known.get, distinct))
        for i, ids in enumerate(found):
            if ids is None:
                found[i] = np.array(self.encode(distinct[i]), self.dtype).tobytes()
                if len(distinct[i]) < 64:
                    self.known[distinct[i]] = found[i]
        return pa.array(found, pa.large_binary()).take(coded.indices)

    def ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts whose words are given, and where each text's ids begin and end."""
        flat, at = flattened(self.encoded(words.flatten()), self.dtype)
        bounds = words.offsets.to_numpy()
        return flat, at[bounds - bounds[0]]


def flattened(items: pa.LargeBinaryArray, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all items together, and where each item's begin and end."""
    if not len(items):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = items.buffers()
    at = np.frombuffer(offsets, np.int64)[items.offset:items.offset + len(items) + 1] // dtype.itemsize
    return np.frombuffer(data or b"", dtype)[at[0]:at[-1]], at - at[0]


@lru_cache(maxsize=2)
def byte_level_memory(ranks: bytes, dtype: str) -> WordMemory:
    return WordMemory(byte_level_encoder(ranks).encode_ordinary, dtype)


@lru_cache(maxsize=2)
def folding_memory(definition: bytes) -> WordMemory:
    return WordMemory(folding_encoder(definition), "<u4")
