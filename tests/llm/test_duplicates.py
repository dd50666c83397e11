"""Exact and near duplicates and repeated lines, against brute-force versions."""

from __future__ import annotations

import hashlib
import random

from incidentlens.llm.exact_duplicates import exact_duplicates, owners
from incidentlens.llm.near_duplicates import near_duplicates


def made_up_words(pick: random.Random, n: int) -> list[str]:
    return ["".join(pick.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n)]


def test_equal_after_white_space(docs):
    rows = exact_duplicates(docs((3, "a  b\n c"), (1, "a b c"), (2, "a b  c "), (4, None), (5, ""), (6, "A b c"))).collect()
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}
    assert found == {3: (1, 2, False), 1: (1, 2, True), 2: (2, 1, True), 4: (4, 2, True), 5: (4, 2, False), 6: (6, 1, True)}
    assert {r.doc_id: r.text_sha256 for r in rows}[3] == hashlib.sha256(b"a b c").hexdigest()


def test_ids_may_be_missing_or_repeated(docs):
    rows = exact_duplicates(docs((None, "x"), (2, "x"), (2, "x"))).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in rows) == [(0, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True)]


def test_tries_that_spill_find_the_same_owners():
    pick = random.Random(1)
    texts = [("common start " * pick.randint(0, 3) + pick.choice("abc") * pick.randint(0, 40)).encode() for _ in range(3000)]
    rows = [(t, k, 1, t) for k, t in enumerate(texts)]
    expected = {t: (texts.index(t), texts.count(t)) for t in set(texts)}
    for limit in (10**9, 500, 20):
        assert {t: (owner, n) for owner, n, t in owners(rows, limit)} == expected


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for k, text in texts.items():
        words = (text or "").lower().split()
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {k: (len(sets[k]), root[k]) for k in texts}


def test_near_duplicates_match_brute_force(spark, docs):
    pick = random.Random(2)
    texts: dict[int, str | None] = {1: None, 2: "", 3: "two words", 4: "Two  words", 5: "two words more"}
    for group in range(6):
        words = made_up_words(pick, 120)
        for _ in range(6):
            # A chain: each copy is changed a little more.
            words[pick.randrange(len(words))] = "changed"
            texts[len(texts) + 1] = " ".join(words)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs(*texts.items())).collect()}
    assert found == brute_force(texts)


def test_near_duplicates_among_documents_of_one_template(docs):
    # Made-up texts: unrelated ones have a similarity of 0.74, the two of a pair 0.79.
    pick = random.Random(3)
    template = made_up_words(pick, 204)
    texts = {}
    for pair in range(150):
        own = made_up_words(pick, 8)
        for k in (2 * pair, 2 * pair + 1):
            texts[k] = " ".join([*template, *own, *made_up_words(pick, 28)])
    expected = {k: k - k % 2 for k in texts}
    assert {r.doc_id: r.component_id for r in near_duplicates(docs(*texts.items())).collect()} == expected


def test_near_duplicates_of_an_empty_table(spark, docs):
    assert near_duplicates(docs((1, "x")).where("false")).count() == 0
