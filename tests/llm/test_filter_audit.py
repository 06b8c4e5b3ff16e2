"""The filter audit against applying every order of the filters to every document."""

from collections import Counter
from itertools import permutations

import pytest

from countyscope.llm import filter_audit


def _plain(documents, labels):
    """Report rows from single documents: (doc_id, text, lang)."""
    order = lambda i: (i is None, i)
    least = {}
    for i, text, _ in documents:
        least[text or ""] = min(least.get(text or "", (True, 0)), order(i))
    quality = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    found, shapley = Counter(), Counter()
    for i, text, lang in documents:
        text, part = text or "", lang or ""
        words = text.split(" ")  # the test's texts hold no other white space
        words = [w for w in words if w]
        failed = {f for f, fails in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
            any(c in "#$%&*|" for c in text), order(i) > least[text])) if fails}
        for names in permutations("ABCDE"):
            gone = False
            for step, f in enumerate(names, 1):
                key = (part, "".join(names), step)
                removed = f in failed and not gone
                found[key, "redundant"] += f in failed and gone
                gone = gone or removed
                found[key, "kept"] += not gone
                found[key, "removed"] += removed
                found[key, "unique_fails"] += failed == {f}
                found[key, "good_lost"] += removed and i in quality
                found[key, "toxic_lost"] += removed and i in toxic
                shapley[part, f] += removed
    return {key: {name: found[key, name] for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")}
            | {"shapley": shapley[key[0], key[1][key[2] - 1]]} for key in {k for k, _ in found}}


def _rows(report):
    return {(r.part, r.filter_order, r.step): {k: v for k, v in r.asDict().items() if k not in ("part", "filter_order", "step")}
            for r in report.collect()}


long = " ".join(f"w{i}" for i in range(210))
DOCUMENTS = [
    (9, long, "en"), (4, long, "fr"), (7, long, "en"), (2, "short", "en"), (5, "short", None), (1, None, "en"), (3, "", "fr"),
    (6, "word " * 300, "fr"), (8, long + " #", "en"), (10, "LOUD " + long.upper(), "en"), (0, long, "fr"), (None, long, "en"),
    (11, "é" * 40 + " A", None), (12, "x " * 200_000, "fr"), (13, "short", "en"),
]
LABELS = [(9, 1, 0), (0, 1, 0), (4, 0, 1), (2, 1, None), (6, None, 1), (99, 1, 1), (13, 1, 0)]


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")


def _write(spark, rows, path):
    schema = "doc_id long, text string, lang string, part int"
    spark.createDataFrame([(*r, 1) for r in rows], schema).coalesce(1).write.mode("append").parquet(path)


def test_smaller_ids_take_back_what_was_counted(spark, labels, tmp_path):
    """Files arrive one by one, and some after the first report; nothing is counted twice."""
    path, folder = str(tmp_path / "documents"), str(tmp_path / "audit")
    for row in DOCUMENTS[:6]:
        _write(spark, [row], path)
    filter_audit.add_documents(spark, path, labels, folder, batches=6)
    assert _rows(filter_audit.report(spark, folder)) == _plain(DOCUMENTS[:6], LABELS)
    _write(spark, DOCUMENTS[6:], path)
    filter_audit.add_documents(spark, path, labels, folder)
    expected = _plain(DOCUMENTS, LABELS)
    assert _rows(filter_audit.report(spark, folder)) == expected
    assert _rows(filter_audit.audit_filters(spark, path, labels)) == expected
    assert len(expected) == 3 * 600


def test_a_batch_that_runs_again_counts_once(spark, labels, tmp_path):
    count = filter_audit._BatchCounter(spark, labels, str(tmp_path))
    batches = [spark.createDataFrame(rows, "doc_id long, text string, lang string") for rows in (DOCUMENTS[:3], DOCUMENTS[3:])]
    for number in (0, 0, 1, 1):
        count(batches[number], number)
    assert _rows(filter_audit.report(spark, str(tmp_path))) == _plain(DOCUMENTS, LABELS)


def test_no_documents(spark, labels, tmp_path):
    _write(spark, [], str(tmp_path / "documents"))
    assert filter_audit.audit_filters(spark, str(tmp_path / "documents"), labels).count() == 0
