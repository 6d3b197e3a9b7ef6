import numpy as np
import pytest
from tokenizers import Tokenizer

from vela.llm import packing


@pytest.mark.parametrize("length", [64, 2048])
def test_every_token_lies_in_one_piece(docs, texts, no_docs, tokenizers, length):
    path = f"{tokenizers}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    with open(path) as f:
        definition = f.read()
    rows = packing.pack(docs, definition, length=length).collect()
    documents, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        documents.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert documents.keys() == texts.keys()
    for i, pieces in documents.items():
        pieces.sort(key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1].tolist()]
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        sizes = np.cumsum([r.length for r in pieces]).tolist()
        assert [r.offset for r in pieces] == [0, *sizes[:-1]]
        assert sizes[-1] <= length and sizes[-1] & (sizes[-1] - 1) == 0
    assert packing.pack(no_docs, definition, length=length).collect() == []


def test_open_sequences_are_bounded_and_documents_mostly_whole():
    rng = np.random.default_rng(1)
    docs = [(i, b"abcd" * int(n)) for i, n in enumerate(rng.integers(1, 90, 3000))]
    pieces = [p for s in packing.pack_documents(docs, 128, open_sequences=16) for p in s]
    assert sum(len(p[2]) for p in pieces) == sum(len(d) for _, d in docs)
    assert len(pieces) < 1.4 * len(docs)


def test_an_endless_document_is_copied_once():
    # 30 million tokens: copying the rest for every sequence would take hours.
    pieces = [p for s in packing.pack_documents([(1, b"abcd" * 30_000_000), (2, b"efgh")], 2048) for p in s]
    assert sum(len(p[2]) for p in pieces) == 4 * 30_000_001
