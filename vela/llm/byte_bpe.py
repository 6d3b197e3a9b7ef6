"""Byte-level BPE: texts to token ids and back, over Arrow batches.

A vocabulary is a rank file (one ``<base64 token> <rank>`` per line). It is read once
on the driver and travels with the task, so executors need no copy of the file. The
``tokenizers`` library does the merging; it works on characters, so every byte is
written as one printable character. Decoding reverses that table by ids alone.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts are cut into these pieces, each of which is merged by itself.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
KNOWN_PIECES = 700_000
CALL_TEXTS = 64


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it has one, else from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=4)
def _tokenizer(data: bytes):
    from tokenizers import Tokenizer, models, pre_tokenizers

    ranks, characters = parse_ranks(data), byte_characters()
    shown = {token: "".join(characters[b] for b in token) for token in ranks}
    # Any two neighbours whose joined bytes are a token may merge, so each token gets all its cuts.
    merges = [
        (shown[token[:k]], shown[token[k:]])
        for token in sorted(ranks, key=ranks.get)
        for k in range(1, len(token))
        if token[:k] in ranks and token[k:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(vocab={shown[t]: r for t, r in ranks.items()}, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


@functools.lru_cache(maxsize=4)
def _known_pieces(data: bytes) -> dict[str, bytes]:
    """Ids of pieces that this worker has met, as bytes. Merges never cross pieces."""
    return {}


@functools.lru_cache(maxsize=4)
def _token_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in one row, and where each id's bytes start and how many there are."""
    ranks = parse_ranks(data)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    sizes = np.array([len(t) for t in tokens], dtype=np.int64)
    return np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, type=kind))


def encode_texts(texts: list[str | None], data: bytes) -> list[np.ndarray]:
    """Token ids of each text; a missing text counts as empty."""
    tokenizer, known, out = _tokenizer(data), _known_pieces(data), []
    for i in range(0, len(texts), CALL_TEXTS):
        pieces = [PIECES.findall(t or "") for t in texts[i : i + CALL_TEXTS]]
        if len(known) > KNOWN_PIECES:
            known.clear()
        if new := list({p for text in pieces for p in text if p not in known}):
            found = tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, dtype=np.int32).tobytes()
            ends = (4 * np.searchsorted(np.array(found.word_ids), np.arange(len(new) + 1))).tolist()
            known.update((p, ids[a:b]) for p, a, b in zip(new, ends[:-1], ends[1:]))
        out += [np.frombuffer(b"".join(map(known.__getitem__, text)), dtype=np.int32) for text in pieces]
    return out


def decode_ids(ids: np.ndarray, data: bytes) -> bytes:
    """The bytes of a run of ids. A character split between tokens is whole again once joined."""
    store, starts, sizes = _token_bytes(data)
    n = sizes[ids]
    ends = np.cumsum(n)
    total = int(ends[-1]) if len(ends) else 0
    return store[np.arange(total) + np.repeat(starts[ids] - (ends - n), n)].tobytes()


def character_spans(text: str, ids: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end character of each token; tokens that split a character all cover it."""
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1  # of each byte
    ends = np.cumsum(_token_bytes(data)[2][ids])
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    return character[starts].astype(np.int32), (character[ends - 1] + 1).astype(np.int32)


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of a text column as ``array<int>``.

    A null or empty text gives an empty array. No text is cut, whatever its length, and
    no string in a text is taken for a special token.
    """

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        return _lists(encode_texts(texts.to_pylist(), ranks), pa.int32())

    return run.asNondeterministic()(text)  # so that Spark does not encode again for each use of the ids


def offsets(text: Column, ids: Column, ranks: bytes) -> Column:
    """Where each token lies in its text: ``struct<starts, ends>`` of characters, ends exclusive."""

    @F.arrow_udf("struct<starts: array<int>, ends: array<int>>")
    def run(texts: pa.Array, tokens: pa.Array) -> pa.Array:
        spans = [
            character_spans(t or "", np.array(i or [], dtype=np.int64), ranks)
            for t, i in zip(texts.to_pylist(), tokens.to_pylist())
        ]
        return pa.StructArray.from_arrays([_lists([s[k] for s in spans], pa.int32()) for k in (0, 1)], ["starts", "ends"])

    return run(text, ids)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that a column of token ids stands for, as ``binary``; null gives no bytes.

    Bytes, not a string: a cut inside a character leaves a run that is not valid UTF-8.
    """

    @F.arrow_udf("binary")
    def run(tokens: pa.Array) -> pa.Array:
        values = tokens.flatten().to_numpy(zero_copy_only=False)
        sizes = tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        return pa.array([decode_ids(values[e - n : e], ranks) for e, n in zip(ends, sizes)], type=pa.binary())

    return run(ids)
