"""Packing: an exact round trip of the token ids, full sequences and a steady mixture."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from trajspark.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(docs, pieces, tokenizer_file, length):
    """Every id of every document lies in one piece, and sequences are filled without gaps."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    sequences, parts = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        parts[p.doc.doc_id].append((p.start, p.doc_tokens, p.ids))
    for number, spans in sequences.items():
        end = 0
        for offset, size in sorted(spans):
            assert offset == end
            end += size
        assert end == length or number == max(sequences)
    assert set(sequences) == set(range(len(sequences)))
    texts = defaultdict(list)
    for r in docs.collect():
        texts[r.doc_id].append(r.text or "")
    for doc_id, own in texts.items():
        ids = tokenizer.encode(own[0], add_special_tokens=False).ids + [2]
        copies = Counter(p[:2] for p in parts[doc_id])
        assert sum(len(p[2]) for p in parts[doc_id]) == 4 * len(ids) * len(own)
        assert {total for _, total in copies} == {len(ids)}
        for start, _, data in parts[doc_id]:
            assert np.frombuffer(data, "<u4").tolist() == ids[start : start + len(data) // 4]


def test_odd_rows(odd_docs, tokenizer_file):
    pieces = packing.pack_documents(odd_docs, ["doc_id"], tokenizer_file, length=256).collect()
    check(odd_docs, pieces, tokenizer_file, 256)


def test_words_are_encoded_as_in_their_text(tokenizer_file, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 5)
    plain, texts = Tokenizer.from_file(tokenizer_file), [
        "Stop. STOP! stop?! don't it's, it's. 12. 3,4; é. é, x\u2026. a\u0301.", "...", "$$$ a$$$ b|c| <|endoftext|>. <|endoftext|>", "", None,
        "\u4e2d\u6587. a.b. (a). a.) A\u030a. i\u0307!", "stop. stop\x1c.", "<|ENDOFTEXT|> I\u0307 \u0130. \u212a",
    ]
    want = [plain.encode(x or "", add_special_tokens=False).ids for x in texts]
    for closing in (b"", b".,;:!?|&%$#*"):
        coder = packing.WordTokenizer(tokenizer_file, closing)
        for _ in range(2):
            assert [np.frombuffer(x, coder.dtype).tolist() for x in coder.encode(texts)] == want


def test_plain_words_are_encoded_together(tokenizer_file):
    """The tokenizer gets few texts, each of many new words, and words of none or two parts don't shift the others."""
    plain, coder, given = Tokenizer.from_file(tokenizer_file), packing.WordTokenizer(tokenizer_file), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    coder.tokenizer = Counted()
    letters = "abcdefghij"
    text = " ".join(a + b + c for a in letters for b in letters for c in letters)
    for words in (text, "ab \u0130k cd", "\u2003 a1 \u2003\u2003 b2 3"):
        want = plain.encode(words, add_special_tokens=False).ids
        assert [np.frombuffer(x, coder.dtype).tolist() for x in coder.encode([words])] == [want]
    assert len(given) < 20


def test_sources_keep_their_share(spark, tokenizer_file):
    rows = [(n, "river stone " * (1 + n % 9), "a" if n % 4 else "b") for n in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    source = {n: s for n, _, s in rows}
    for shares, part in ((None, None), ({"a": 1.0, "b": 3.0}, 0.75)):
        pieces = packing.pack_documents(docs, ["doc_id"], tokenizer_file, shares=shares, length=512).collect()
        check(docs, pieces, tokenizer_file, 512)
        tokens = Counter()
        for p in pieces:
            tokens[source[p.doc.doc_id]] += p.length
        want = part or tokens["b"] / tokens.total()
        seen = Counter()
        for number in range(12):
            for p in pieces:
                if p.sequence_id == number:
                    seen[source[p.doc.doc_id]] += p.length
            assert abs(seen["b"] - want * 512 * (number + 1)) <= 2 * 20


def test_empty_table(no_docs, tokenizer_file):
    assert packing.pack_documents(no_docs, no_docs.columns, tokenizer_file).collect() == []
