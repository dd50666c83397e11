"""Runs of repeated words against a version that tries every period at every place."""

from __future__ import annotations

import hashlib
import random

from incidentlens.llm.periodic_runs import periodic_runs, run_summary, runs_of, text_runs


def brute_force(words: list, min_words: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_words, 2 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def made_up_words(pick: random.Random) -> list[bytes]:
    words = []
    while len(words) < pick.randint(0, 150):
        loop = [pick.choice([b"a", b"b", b"c", "é".encode()][: pick.randint(1, 4)]) for _ in range(pick.randint(1, 20))]
        words += (loop * pick.randint(1, 6))[: pick.randint(1, 90)]
    return words


def test_runs_match_brute_force():
    pick = random.Random(1)
    for _ in range(1500):
        words = made_up_words(pick)
        ids = [ord(w.decode()) for w in words]
        assert sorted(runs_of(ids), key=lambda run: (run[0], run[2])) == brute_force(words, 2)
        for least in (12, 5):
            assert text_runs(words, least) == brute_force(words, least)


def test_long_loops_take_time_in_proportion():
    pick = random.Random(2)
    loop = [str(pick.random()).encode() for _ in range(1001)]
    assert text_runs([b"x", *loop * 40, b"y"]) == [(1, 40040, 1001)]
    assert text_runs([b"same"] * 50_000) == [(0, 50_000, 1)]


def test_summary_of_odd_texts(docs):
    loop = "one two  three\n" * 5
    rows = run_summary(docs((1, f"start {loop}end"), (1, "a " * 11), (None, "a " * 12), (2, None), (3, ""), (4, f"{'a ' * 12}{'b ' * 12}"))).collect()
    found = sorted(((r.doc_id or 0, *r[1:6], *r[6:]) for r in rows), key=lambda r: (r[0], r[1]))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == [
        (0, 1, 0, 12, 1, 12000, sha("0,12,1\n"), sha("a")),
        (1, 0, None, None, None, None, sha(""), sha(" ".join("a" * 11))),
        (1, 1, 1, 15, 3, 5000, sha("1,15,3\n"), sha("start one two three end")),
        (2, 0, None, None, None, None, sha(""), sha("")),
        (3, 0, None, None, None, None, sha(""), sha("")),
        (4, 2, 0, 12, 1, 12000, sha("0,12,1\n12,12,1\n"), sha("a b")),
    ]
    assert periodic_runs(docs((1, "x")).where("false")).count() == 0
