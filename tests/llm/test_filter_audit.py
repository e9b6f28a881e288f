"""Filter interactions against a plain simulation of every order, on small rows made up for the tests."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from strata.llm import filter_audit

LONG = " ".join(f"w{i}" for i in range(120))


def simulated(documents, labels):
    """Applies the filters one after the other to every document."""
    texts = [(i, lang or "", text or "") for i, lang, text, _ in documents]

    def fails(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
        found += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        return found + "E" * any(t == text and i is not None and j is not None and j < i for j, _, t in texts)

    failed = [fails(i, text) for i, _, text in texts]
    rated = {}
    for i, quality, toxic in labels:
        rated.setdefault(i, []).append((quality, toxic))
    expected = {}
    for part in {lang for _, lang, _ in texts}:
        own = [(failed[k], rated.get(texts[k][0], [])) for k in range(len(texts)) if texts[k][1] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                removed = [d for d in left if letter in d[0]]
                all_failing = sum(letter in f for f, _ in own)
                left = [d for d in left if letter not in d[0]]
                good = sum(any(q == 1 for q, _ in r) for _, r in removed)
                toxic = sum(any(t == 1 for _, t in r) for _, r in removed)
                alone = sum(f == letter for f, _ in own)
                expected[part, order, step] = [len(left), len(removed), all_failing - len(removed), alone, good, toxic]
                shapley[letter] += len(removed)
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return expected


def test_every_order_equals_a_simulation(spark):
    documents = [
        (5, "en", LONG, 1), (3, "en", LONG, 1), (9, "fr", LONG, 1), (9, "fr", LONG, 1), (None, "en", LONG, 1),
        (1, "en", None, 1), (2, None, "", 1), (4, "", "SHORT $", 1), (6, "en", "a b " * 80, 1), (7, "en", LONG + " |", 1),
        (8, "fr", "É é " + LONG.upper(), 1), (10, "fr", "x " * 200_000, 1), (11, "en", "A\x0bb\x1cc", 1), (3, "en", LONG, 1),
    ]
    labels = [(5, 1, 0), (9, 1, 1), (9, 0, 0), (1, 0, 1), (6, None, 1), (7, 1, None), (None, 1, 1), (99, 1, 1)]
    frame = spark.createDataFrame(documents, "doc_id long, lang string, text string, failed int")  # the last name clashes
    rated = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    counts = filter_audit.count_failures(frame, rated)
    got = filter_audit.audit_orders(counts, "ABCDE").collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == simulated(documents, labels)
    assert len(got) == 3 * 120 * 5
    assert filter_audit.audit_orders(filter_audit.count_failures(frame.limit(0), rated), "ABCDE").count() == 0


def test_refuses_too_many_filters(spark):
    for filters in ("", "AA", "ABCDEFG"):
        with pytest.raises(ValueError):
            filter_audit.audit_orders(spark.range(0), filters)
