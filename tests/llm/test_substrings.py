"""Repeated substrings against a scan of every string of every document."""

import hashlib
import os

import pytest

from countyscope.llm.substrings import LENGTH, remove_repeated_substrings


def plain_removal(rows):
    first = {}
    for doc_id, text in rows:
        for i in range(len(text) - LENGTH + 1 if doc_id is not None else 0):
            key = text[i:i + LENGTH]
            first[key] = min(doc_id, first.get(key, doc_id))
    for doc_id, text in rows:
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - LENGTH + 1 if doc_id is not None else 0):
            if first[text[i:i + LENGTH]] < doc_id:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        runs = sum(gone[i] > (gone[i - 1] if i else 0) for i in range(len(text)))
        rest = bytes(b for b, g in zip(text, gone) if not g)
        yield (doc_id or -1, len(text), sum(gone), runs, hashlib.sha256(rest).hexdigest())


def check(documents, **sizes):
    rows = [(r.doc_id, (r.text or "").encode()) for r in documents.select("doc_id", "text").collect()]
    got = remove_repeated_substrings(documents, **sizes).collect()
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == sorted(plain_removal(rows))


def test_given_documents(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    check(documents)
    check(documents, group_bytes=20_000, range_bytes=50_000)
    check(documents, group_bytes=20_000, range_bytes=50_000, deal_bits=3)


def test_odd_rows(odd_documents, no_documents):
    check(odd_documents)
    check(odd_documents, group_bytes=100, range_bytes=1000)
    check(no_documents)


@pytest.mark.parametrize("partitions", [1, 3])
def test_overlapping_and_periodic_texts(spark, partitions):
    import random

    pick = random.Random(5)
    base = "".join(pick.choice("abcd ") for _ in range(3000))
    texts = [base[500:900], "ab" * 200, base, base[:100] + "X" + base[101:400], "b" + "ab" * 90, "é" * 40, "é" * 26 + base[700:749],
             base[700:750], base[700:749], base, "z" * 49, "z" * 50, "z" * 300, "ab" * 25, base[2950:] + base[:60] + "é" * 25]
    texts += [base[i:i + 49 + i % 7] + str(i) for i in range(0, 2900, 37)]
    rows = [(i * 7 % 101, t) for i, t in enumerate(texts)] + [(None, base), (7, base[10:80]), (98, base[905:1500]), (98, base[1400:1460])]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    check(documents)
    check(documents, group_bytes=700, range_bytes=2000)
    check(documents, group_bytes=700, range_bytes=2000, deal_bits=2)


def test_ranges_are_evenly_filled():
    import random

    import pyarrow as pa

    from countyscope.llm.substrings import _Group

    text = random.Random(3).randbytes(400_000)
    questions = _Group(pa.table({"doc_id": [1], "text": [text]}), 4).asked(0, [], 1)
    sizes = [len(k) for k in questions.column("keys").to_pylist()]
    assert len(sizes) == 16 and max(sizes) < 1.2 * min(sizes)
