"""Packing documents into token sequences of one length, in bounded memory.

Every partition keeps a fixed number of open sequences. A document goes where it leaves
the least room; when it fits nowhere, the fullest sequence takes as much of it as fits
and is emitted full. What is open at the end is merged into full sequences, and the last
tail is cut at powers of two, which need no padding. Nothing is shuffled.
"""

from __future__ import annotations

import functools
import json
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vela.llm.byte_bpe import byte_characters

OPEN_SEQUENCES = 64
CACHED_WORDS = 1_000_000
CALL_TEXTS, BATCH_PIECES = 64, 2000
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
ARROW = pa.schema([(c, pa.binary() if t == "binary" else pa.int64()) for c, t in (x.split() for x in SCHEMA.split(", "))])
BLANKS = re.compile(r"[ \n\t\r]+")
SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space for Python, characters like others for tokenizers
PUNCTUATION = string.punctuation.replace("'", "")  # an apostrophe can begin a token with letters
FOLDED = "\u0130"  # below it a letter's lower case is one letter, whatever stands around it

Piece = tuple[int | None, int, bytes, int]  # document, first token, ids as little-endian unsigned 32-bit numbers, tokens of the document


class KnownWords(dict):
    """Token ids by word. A new word gets an empty place, which its ids are written to later."""

    def __init__(self, *words):
        super().__init__(*words)
        self.new: dict[str, bytearray] = {}

    def __missing__(self, word: str) -> bytearray:
        self[word] = self.new[word] = ids = bytearray()
        return ids


class WordTokens:
    """Token ids by word, for tokenizers that drop white space and never merge across it.

    Most of the work is in rare words, so ids of words are kept, up to a bound. Where the
    tokenizer folds case and cuts off punctuation, ``Word.`` is put together from ``word``
    and ``.``, and each stem is merged once. Stems are letters only and go straight to the
    merges; the mark that ends a word there tells the words apart.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.known = KnownWords({"": b""})
        parts = json.loads(tokenizer)
        mark = parts["model"].get("end_of_word_suffix")
        self.merges = Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "pre_tokenizer": None, "post_processor": None, "added_tokens": []}))
        self.last = np.zeros(self.merges.get_vocab_size() + 1, dtype=bool)
        if mark:
            self.last[[i for token, i in self.merges.get_vocab().items() if token.endswith(mark)]] = True
        self.folds = bool(mark) and self._merge(["Aé.$"]) == [self._merge_letters(["aé"])[0] + self._merge([".$"])[0]]

    def _merge(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        return self._cut(found.ids, np.searchsorted(np.array(found.word_ids, dtype=np.int64), np.arange(len(words) + 1)))

    def _merge_letters(self, words: list[str]) -> list[bytes]:
        characters = byte_characters()
        words = [w if w.isascii() else "".join(map(characters.__getitem__, w.encode())) for w in words]
        ids = self.merges.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)[0].ids
        return self._cut(ids, np.append(0, np.flatnonzero(self.last[ids]) + 1))

    @staticmethod
    def _cut(ids: list[int], ends: np.ndarray) -> list[bytes]:
        data, ends = np.array(ids, dtype="<u4").tobytes(), (4 * ends).tolist()
        return [data[a:b] for a, b in zip(ends[:-1], ends[1:])]

    def _only_letters(self, word: str) -> bool:
        return self.folds and word.isalpha() and (word.isascii() or max(word) < FOLDED)

    def learn(self, words: dict[str, bytearray]) -> None:
        """Write the ids of new words where they are waited for, and keep them."""
        known, whole, cut, letters = self.known, [], [], set()
        for word in words:
            stem = word.rstrip(PUNCTUATION)
            if self._only_letters(stem):
                folded, end = stem.lower(), word[len(stem) :]
                cut.append((word, folded, end))
                if folded in words or folded not in known:
                    letters.add(folded)
                if end and end not in words and end not in known:
                    whole.append(end)
                    known[end] = b""
            else:
                whole.append(word)
        for some, merge in ((list(letters), self._merge_letters), (whole, self._merge)):
            if some:
                known.update(zip(some, merge(some), strict=True))
        for word, stem, end in cut:
            known[word] = known[stem] + known[end] if end else known[stem]
        for word, ids in words.items():
            ids += known[word]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CACHED_WORDS:
            self.known = KnownWords({"": b""})
        words = [BLANKS.split(t) if any(s in t for s in SEPARATORS) else t.split() for t in texts]
        parts = [list(map(self.known.__getitem__, ws)) for ws in words]
        new, self.known.new = self.known.new, {}
        self.learn(new)
        return [b"".join(p) for p in parts]


@functools.lru_cache(maxsize=2)
def _words(tokenizer: str) -> WordTokens:
    return WordTokens(tokenizer)


def pack_documents(documents: Iterable[tuple[int | None, bytes]], length: int, open_sequences: int = OPEN_SEQUENCES) -> Iterator[list[Piece]]:
    """Sequences of pieces from documents' ids, each ``length`` tokens but for the last few."""
    waiting: list[tuple[int, list[Piece]]] = []  # room left and pieces, least room first

    def cut(piece: Piece, n: int) -> tuple[Piece, Piece]:
        doc, start, ids, total = piece
        return (doc, start, bytes(ids[: 4 * n]), total), (doc, start + n, ids[4 * n :], total)

    def put(room: int, pieces: list[Piece]) -> None:
        at = next((i for i, (r, _) in enumerate(waiting) if r >= room), len(waiting))
        waiting.insert(at, (room, pieces))

    for doc, ids in documents:
        rest: Piece = (doc, 0, memoryview(ids), len(ids) // 4)  # a view, so that a cut copies its piece only
        while len(rest[2]) >= 4 * length:
            full, rest = cut(rest, length)
            yield [full]
        while n := len(rest[2]) // 4:
            at = next((i for i, (room, _) in enumerate(waiting) if room >= n), None)
            if at is None and len(waiting) < open_sequences:
                put(length - n, [cut(rest, n)[0]])
                break
            room, pieces = waiting.pop(at or 0)
            head, rest = cut(rest, min(n, room))
            pieces.append(head)
            if room > n:
                put(room - n, pieces)
            else:
                yield pieces

    merged, size = [], 0
    for piece in (p for _, pieces in waiting for p in pieces):
        while piece[2]:
            head, piece = cut(piece, min(len(piece[2]) // 4, length - size))
            merged.append(head)
            size += len(head[2]) // 4
            if size == length:
                yield merged
                merged, size = [], 0
    while size:
        room, tail = 1 << size.bit_length() - 1, []
        size -= room
        while room:
            head, rest = cut(merged.pop(0), room)
            tail.append(head)
            room -= len(head[2]) // 4
            if rest[2]:
                merged.insert(0, rest)
        yield tail


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence.

    ``tokenizer`` is the definition of a tokenizer that works word by word (the content of
    its JSON file). Every document ends with ``end_id``; a null or empty text is that id
    alone. ``ids`` are little-endian unsigned 32-bit numbers. Each id of a document is in
    exactly one piece, and pieces of a sequence follow each other without a gap.
    ``sequence_id`` is unique in the result. Repeated rows are documents of their own.
    """
    if length & (length - 1):
        raise ValueError("the sequence length must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _words(tokenizer), np.array([end_id], dtype="<u4").tobytes()

        def documents():
            for batch in batches:
                for i in range(0, len(batch), CALL_TEXTS):
                    ids, texts = (c.to_pylist() for c in batch.slice(i, CALL_TEXTS).columns)
                    yield from zip(ids, (x + end for x in words.encode([t or "" for t in texts])))

        rows, sequence = [], TaskContext.get().partitionId() << 33
        for pieces in pack_documents(documents(), length):
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids) // 4, ids, total, sequence, offset))
                offset += len(ids) // 4
            sequence += 1
            if len(rows) >= BATCH_PIECES:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), ARROW.types)], schema=ARROW)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), ARROW.types)], schema=ARROW)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(run, SCHEMA)
