"""The filter audit against a version that runs every order over the documents one by one."""

from __future__ import annotations

import re
from itertools import permutations

from geosnap.llm import filteraudit

LABELS = "doc_id long, quality int, toxic int"


def _fails(texts: dict[int, str]) -> dict[int, set[str]]:
    found = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found[i] = {
            name
            for name, fails in {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": any(j < i and other == text for j, other in texts.items()),
            }.items()
            if fails
        }
    return found


def _plain(rows, labels) -> dict[tuple, tuple]:
    texts = {r.doc_id: r.text or "" for r in rows}
    fails, marks = _fails(texts), {r.doc_id: r for r in labels}
    expected = {}
    for part in {r.source or "" for r in rows}:
        ids = [r.doc_id for r in rows if (r.source or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, name in enumerate(order, 1):
                failing = {i for i in ids if name in fails[i]}
                gone = failing & left
                left -= gone
                removed_by[name] += len(gone)
                alone = sum(fails[i] == {name} for i in ids)
                good = sum(i in marks and marks[i].quality == 1 for i in gone)
                toxic = sum(i in marks and marks[i].toxic == 1 for i in gone)
                expected[part, order, step] = (len(left), len(gone), len(failing - gone), alone, good, toxic)
        for (p, order, step), counts in expected.items():
            if p == part:
                expected[p, order, step] = (*counts[:6], removed_by[order[step - 1]])
    return expected


def test_audit_equals_running_every_order(spark, docs, no_docs):
    more = spark.createDataFrame(
        [(100, "a b " * 150, "en", "", None, 0.0, "", 0), (101, "a b " * 150, "en", "s0", None, 0.0, "", 0),
         (102, " ".join(f"word{i}" for i in range(250)), "en", "s1", None, 0.0, "", 0),
         (103, " ".join(f"W{i}\v|" for i in range(250)), "en", "s1", None, 0.0, "", 0)], docs.schema)
    docs = docs.union(more)
    ids = [r.doc_id for r in docs.collect()]
    labels = spark.createDataFrame([(i, None if i % 7 == 0 else i % 2, i % 3 and i % 2) for i in ids[::2]] + [(999, 1, 1)], LABELS)
    found = filteraudit.audit_filters(docs, labels).collect()
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found}
    assert len(got) == len(found)
    assert got == _plain(docs.collect(), labels.collect())
    assert filteraudit.audit_filters(no_docs, labels).collect() == []
    assert len(filteraudit.audit_filters(docs, labels.limit(0)).collect()) == len(found)
