"""Jobs over a folder of small odd tables against plain Python."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tests.llm.conftest import odd_rows
from trajspark.llm import queries

SPACE = re.compile("[ \t-\r]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Made-up pages: repeated rows, rows without an id, null and empty texts.
PAGES = [(5, "u", "<p>one</p>"), (2, "u", "<p>one</p>"), (2, "u", "<p>one</p>"), (None, "v", "<p>one</p>"), (None, "v", "alone"),
         (None, "v", "alone"), (7, None, None), (3, "w", ""), (9, "x", "é漢字" * 1000), (9, "y", "another text, same id")]


@pytest.fixture(scope="module")
def folder(spark, odd_docs, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3).write.parquet(f"{path}/pages.parquet")
    return path


def texts() -> dict[int, str]:
    return {row[0]: row[1] or "" for row in odd_rows() if row[0] is not None}


def test_page_captures_has_a_row_per_page(spark, folder):
    def digest(html: str | None) -> tuple[int, str]:
        payload = (html or "").encode()
        return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()

    want, seen = [], {}
    for page_id, _, html in sorted(PAGES, key=lambda p: (p[0] is None, p[0] or 0)):
        again = (html or "") in seen
        want.append((page_id, *digest(html), "revisit" if again else "response", seen[html or ""] if again else None))
        seen.setdefault(html or "", page_id)
    found = queries.page_captures(spark, folder)
    assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert Counter(map(tuple, found.collect())) == Counter(want)


def test_exact_copies_keeps_the_smallest_id(spark, folder):
    same = {}
    for doc_id, text in sorted(texts().items()):
        same.setdefault(SPACE.sub(" ", text), []).append(doc_id)
    want = {(d, ids[0], len(ids), d == ids[0], hashlib.sha256(text.encode()).hexdigest()) for text, ids in same.items() for d in ids}
    rows = queries.exact_copies(spark, folder).collect()
    assert len(rows) == len(want) and set(map(tuple, rows)) == want


def test_text_log_probabilities_counts_and_base(spark, folder):
    tokens = {d: [*(w for w in SPACE.split(text.translate(LOWER)) if w), None] for d, text in texts().items()}
    held_out = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in tokens}
    counts = Counter(w for d, words in tokens.items() if not held_out[d] for w in words)
    total = sum(counts.values())
    rows = {r.doc_id: r for r in queries.text_log_probabilities(spark, folder).collect()}
    assert rows.keys() == tokens.keys()
    for d, words in tokens.items():
        r = rows[d]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[d], len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), abs=1e-4)
        assert r.score < 0


def test_source_mix_sizes_and_repeats(spark, folder):
    rows = queries.source_mix(spark, folder).collect()
    sizes = {d: len([w for w in SPACE.split(text) if w]) for d, text in texts().items()}
    assert len(rows) == len(sizes) and {r.doc_id: r["size"] for r in rows} == sizes
    assert all(0 <= r.taken <= 3 * r["size"] and r.target <= 3 * r.source_size for r in rows)
