"""Byte-level BPE encoding and decoding of whole texts.

A long text is cut into chunks that overlap. Each chunk is pre-tokenised on its own, several
at a time, although a chunk may begin inside a word. The split pattern never looks back, so
once two neighbouring chunks have a boundary in common they agree from there on; the text is
divided at the first such boundary. Chunks that share none, as within one very long word,
are pre-tokenised again as one. The stretches between these boundaries have the same pieces
as the whole text, and the tokenizer encodes them one by one.
Decoding concatenates the bytes of the tokens.

Null is encoded like an empty text, to no tokens; null tokens decode to no bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
CHUNK_CHARS, OVERLAP_CHARS = 1 << 16, 1 << 10
_split = regex.compile(PATTERN)
#: White space this long is encoded as the piece it is: the tokenizer's own search for its end recurses.
_long_space = regex.compile(r"\s{1000,}+")


def stretches(text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[str]:
    """Cut a text at boundaries of the split pattern, about every ``chunk`` characters."""
    if len(text) <= chunk + overlap:
        return [text]
    spans = [(at, min(at + chunk + overlap, len(text))) for at in range(0, len(text), chunk)]
    with ThreadPoolExecutor(2) as pool:
        parts = list(pool.map(lambda span: _boundaries(text, *span), spans))
    cuts, found, reach = [0], parts[0], spans[0][1]
    for (start, end), part in zip(spans[1:], parts[1:]):
        shared = np.intersect1d(found[found >= start], part, assume_unique=True)
        # A stretch ends after a piece that isn't white space: that is split by what follows it.
        joint = next((int(at) for at in shared if at > cuts[-1] and not text[at - 1].isspace()), None)
        if joint is not None:
            cuts.append(joint)
            found, reach = part, end
        elif end > reach:  # one match reaches through the overlap: look twice as far, so that its length costs no more
            reach = min(len(text), 2 * end - cuts[-1])
            found = _boundaries(text, cuts[-1], reach)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def _boundaries(text: str, start: int, end: int) -> np.ndarray:
    """Where the pieces of a chunk begin. The last piece may be cut short, but begins right."""
    sizes = [len(piece) for piece in _split.findall(text, start, end, concurrent=True)]
    return start + np.cumsum([0, *sizes[:-1]])


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The content of a rank file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(2)
def _ranks(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


@lru_cache(2)
def _model(data: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_ranks(data), special_tokens={})


@lru_cache(2)
def _one_piece(data: bytes) -> tiktoken.Encoding:
    """Takes all it is given for one piece."""
    return tiktoken.Encoding("piece", pat_str=r"(?s).+", mergeable_ranks=_ranks(data), special_tokens={})


def _encode(data: bytes, text: str) -> list[int]:
    """Token ids of a stretch."""
    ids, at = [], 0
    for space in _long_space.finditer(text):
        # The last character before a word is split off: it may belong to the word.
        end = space.end() - (space.end() < len(text))
        ids += _model(data).encode_ordinary(text[at:space.start()]) + _one_piece(data).encode_ordinary(text[space.start():end])
        at = end
    return ids + _model(data).encode_ordinary(text[at:])


@lru_cache(2)
def _vocabulary(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in order of rank, and where each begins."""
    tokens = [token for token, _ in sorted(_ranks(data).items(), key=lambda x: x[1])]
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def encoder(ranks: bytes) -> Callable[[Column], Column]:
    """A function that turns a text column into a column of token ids (array of int)."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, ends = [np.zeros(0, np.int32)], [0]
        for text in texts:
            parts = [np.array(_encode(ranks, part), np.int32) for part in stretches(text.as_py() or "")]
            ids += parts
            ends.append(ends[-1] + sum(map(len, parts)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))

    return encode


def decoder(ranks: bytes) -> Callable[[Column], Column]:
    """A function that turns a column of token ids into the bytes of the text (binary)."""

    @F.arrow_udf("binary")
    def decode(tokens: pa.Array) -> pa.Array:
        data, at = _vocabulary(ranks)
        out = []
        for ids in tokens:
            ids = np.asarray(ids.values) if ids.is_valid else np.zeros(0, np.int32)
            size = at[ids + 1] - at[ids]
            ends = size.cumsum()
            where = np.arange(ends[-1] if len(ends) else 0) + np.repeat(at[ids] - ends + size, size)
            out.append(data[where].tobytes())
        return pa.array(out, pa.binary())

    return decode
