"""Benchmark overlap, license notices and source mixing on small tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from incidentlens.llm.benchmark_overlap import benchmark_overlap
from incidentlens.llm.license_notices import license_notices
from incidentlens.llm.mixing import mix_sources, source_targets


def test_windows_of_a_benchmark(spark, docs):
    item = [f"w{k}" for k in range(20)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "Short, item"), (3, None), (None, "lonely")], "item_id long, text string")
    table = docs((1, "x " + "-".join(item[3:16]).upper() + " y"), (2, " ".join(item[:12])), (3, "a short item; short item"), (4, None), (5, "lonely"))
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in benchmark_overlap(table, benchmark).collect()}
    assert found == {1: (15, 13, ["1"]), 2: (12, 0, []), 3: (5, 4, ["2"]), 4: (0, 0, []), 5: (1, 1, [])}


def test_overlap_matches_brute_force(spark, docs):
    pick = random.Random(3)
    words = lambda n: [pick.choice("abc") for _ in range(n)]
    items = {k: words(pick.randint(1, 16)) for k in range(12)}
    texts = {k: words(pick.randint(0, 700)) for k in range(12)}
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in items.items()], "item_id long, text string")
    found = {r.doc_id: (r.n_hit, set(r.item_ids)) for r in benchmark_overlap(docs(*((k, " ".join(x)) for k, x in texts.items())), benchmark).collect()}
    for k, text in texts.items():
        hit, seen = set(), set()
        for item_id, item in items.items():
            n = min(13, len(item))
            windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)}
            for i in range(len(text) - n + 1):
                if tuple(text[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    seen.add(str(item_id))
        assert found[k] == (len(hit), seen)


def test_license_names_with_and_without_errors(docs):
    rows = license_notices(docs((1, "Under the MIT-License. MIT license!"), (2, "the gnu genral public licence"), (3, "a mitre licenses"), (4, None))).collect()
    found = {r.doc_id: [(s.label, s.first_word, s.last_word, s.errors) for s in r.spans] for r in rows}
    assert found[1] == [("mit", 2, 3, 0), ("mit", 4, 5, 0)]
    assert found[2] == [("gpl", 1, 4, 2)]
    assert found[3] == found[4] == []


def test_licenses_that_are_none(docs):
    texts = ["submit license applications", "permit license fee", "a kit license", "an it license", "the new general public license", "apache licenses"]
    rows = license_notices(docs(*enumerate(texts))).collect()
    assert {r.doc_id: [s.label for s in r.spans] for r in rows} == {0: [], 1: [], 2: [], 3: [], 4: [], 5: ["apache"]}


def test_targets_are_shared_by_weight_up_to_twice_a_source(spark):
    sized = spark.createDataFrame([(1, "a", 10), (2, "b", 1000), (3, "c", 1000), (4, None, 0)], "doc_id long, source string, size long")
    found = {r.source: r.target for r in source_targets(sized).collect()}
    # 3015 words are wanted; a stops at 20 and the null source at 0, so b and c share 2995.
    assert found == pytest.approx({"a": 20.0, "b": 2995 / 3, "c": 2995 * 2 / 3, None: 0.0})


def test_mix_is_near_its_targets_and_repeatable(docs):
    pick = random.Random(4)
    table = docs(*((k, "word " * pick.randint(0, 9), pick.choice(["a", "a", "a", "b", None])) for k in range(3000)))
    rows, again = (sorted(mix_sources(table).collect(), key=lambda r: r.doc_id) for _ in range(2))
    assert rows == again and len(rows) == 3000
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 5
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)


def test_documents_are_chosen_as_often_as_expected(docs):
    # 1,200 equal sources are as good as 400 seeds for each of the three weights.
    sizes = [1, 5, 20, 60, 200] * 8
    table = docs(*((1000 * s + k, "word " * n, f"{s:04}") for s in range(1200) for k, n in enumerate(sizes)))
    chosen: dict = {}
    for r in mix_sources(table, preference=F.length("text") / 1000).collect():
        chosen.setdefault((round(r.target), r.size), []).append((r.copies, r.expected))
    assert len(chosen) == 15
    for (target, size), found in chosen.items():
        copies, expected = (sum(x) / len(found) for x in zip(*found))
        assert copies == pytest.approx(expected, abs=0.05)
    odds = [chosen[min(chosen)[0], n][0][1] for n in (1, 5, 20, 60, 200)]
    assert odds == sorted(odds) and odds[-1] > 1.1 * odds[0]
