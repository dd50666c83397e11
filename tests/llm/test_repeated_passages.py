"""Repeated passages and the sorting of suffixes, against brute-force versions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from incidentlens.llm.repeated_passages import repeated_passages, repeated_passages_from_dir
from incidentlens.llm.suffix_order import suffix_order


def brute_force(texts: list[str | None], length: int) -> list[tuple[int, list[tuple[int, int]], str]]:
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    found = []
    for d in data:
        covered = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                covered[i + 1 : i + length + 1] = True
        bounds = np.flatnonzero(covered[1:] != covered[:-1]).tolist()
        kept = bytes(b for b, c in zip(d, covered[1:]) if not c)
        found.append((len(d), list(zip(bounds[::2], bounds[1::2])), hashlib.sha256(kept).hexdigest()))
    return found


def made_up_corpus(pick: random.Random) -> list[str | None]:
    words = lambda n: " ".join("".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 9))) for _ in range(n))
    passages = [words(pick.randint(40, 300)) for _ in range(5)]
    texts: list[str | None] = [None, "", "short", "x" * 900, "x" * 450, words(300), "ab" * 500]
    for _ in range(60):
        parts = []
        for _ in range(pick.randint(1, 4)):
            passage = list(pick.choice(passages))
            for _ in range(pick.choice([0, 0, 1, 2])):
                passage[pick.randrange(len(passage))] = pick.choice("xyz")
            cut = pick.randrange(len(passage))
            parts += [words(pick.randint(0, 30)), "".join(passage[pick.choice([0, cut]) :])]
        texts.append(" ".join(parts))
    return texts + texts[-2:]


@pytest.mark.parametrize("length", [400, 272])
def test_passages_match_brute_force(docs, length):
    texts = made_up_corpus(random.Random(length))
    rows = repeated_passages(docs(*enumerate(texts)).repartition(4), length).collect()
    found = {r.doc_id: (r.n_bytes, [(s.start, s.end) for s in r.spans], r.kept_sha256) for r in rows}
    assert found == dict(enumerate(brute_force(texts, length)))


def test_counts_of_removed_bytes_and_repeated_rows(spark, docs, tmp_path):
    long = " ".join(f"word{k}" for k in range(500))
    docs((1, long), (1, long), (2, "own " + long[:700]), (None, "a" * 399), (None, None)).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans) for r in repeated_passages_from_dir(spark, str(tmp_path)).collect())
    assert found == [(0, 0, 0, 0), (0, 399, 0, 0), (1, len(long), len(long), 1), (1, len(long), len(long), 1), (2, 704, 700, 1)]
    assert repeated_passages(docs((1, "x")).where("false")).count() == 0


def test_suffix_order_matches_plain_sorting():
    pick = random.Random(3)
    for letters, n in (("ab", 3000), ("abcdefgh", 3000), ("a", 300), ("ab", 0)):
        data = "".join(pick.choice(letters) for _ in range(n)).encode() * 3
        starts = np.array(pick.sample(range(len(data) - 90), min(2000, len(data) - 90)) if data else [], np.int64)
        order, repeats = suffix_order(np.frombuffer(data, np.uint8), starts, 90)
        strings = [data[s : s + 90] for s in starts[order].tolist()]
        assert strings == sorted(strings) and sorted(order) == list(range(len(starts)))
        assert repeats.tolist() == [k > 0 and strings[k] == strings[k - 1] for k in range(len(strings))]
