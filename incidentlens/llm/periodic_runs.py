"""Stretches of text that repeat themselves with a fixed period, such as a loop in generated text.

A suffix automaton of a text's words links every prefix to its suffixes. Appending a word makes it
the last occurrence of everything on the path from the prefix to the root; an access operation on
a link-cut tree recolours that path. Each segment it crosses still has an earlier end as colour, and where
that lies no further back than the segment is long, the two occurrences touch: a square, which is
extended to a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from incidentlens.llm.text_batches import ORDER

#: Words that a run has at least; it also has two periods at least.
MIN_WORDS = 12
_ROWS = 1000


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """(length, link, prefix states): the longest string of each state, its suffix link, and the state of each prefix."""
    length, link, steps, prefixes = [0], [-1], [{}], []
    last = 0
    for n, word in enumerate(words, 1):
        state = len(length)
        length.append(n)
        link.append(0)
        steps.append({})
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = link[at]
        if at >= 0:
            target = steps[at][word]
            if length[target] != length[at] + 1:
                copy = len(length)
                length.append(length[at] + 1)
                link.append(link[target])
                steps.append(dict(steps[target]))
                link[target] = copy
                while at >= 0 and steps[at].get(word) == target:
                    steps[at][word] = copy
                    at = link[at]
                target = copy
            link[state] = target
        prefixes.append(state)
        last = state
    return length, link, prefixes


class LastOccurrences:
    """The last end of every state's strings, as colours of paths in a link-cut tree of suffix links.

    Each preferred path is a splay tree ordered by depth, and its root holds the colour of the path.
    """

    def __init__(self, length: list[int], link: list[int]):
        # States are numbered from 1 here, so that 0 stands for none.
        self.length = [0, *length]
        self.parent = [0, *(x + 1 for x in link)]
        self.left, self.right = [0] * len(self.parent), [0] * len(self.parent)
        self.colour = [-1] * len(self.parent)

    def _splay(self, x: int) -> None:
        parent, left, right = self.parent, self.left, self.right
        while True:
            p = parent[x]
            if not p or (left[p] != x and right[p] != x):
                return
            g = parent[p]
            below = g and (left[g] == p or right[g] == p)
            if not below:
                self._rotate(x, p)
            elif (left[g] == p) == (left[p] == x):
                self._rotate(p, g)
                self._rotate(x, p)
            else:
                self._rotate(x, p)
                self._rotate(x, g)

    def _rotate(self, x: int, p: int) -> None:
        """Lift x over its parent p, and let it hold the path's colour if p did."""
        parent, left, right, colour = self.parent, self.left, self.right, self.colour
        g = parent[p]
        if g:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x
        colour[x] = colour[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            parent[inner] = p
        parent[p], parent[x] = x, g

    def access(self, state: int, end: int) -> list[tuple[int, int]]:
        """Colour the path from a state to the root with ``end``; (earlier end, length) of each segment that it had."""
        x, below, crossed = state + 1, 0, []
        while x:
            self._splay(x)
            colour = self.colour[x]
            if colour >= 0:
                crossed.append((colour, self.length[x]))
            if self.right[x]:
                self.colour[self.right[x]] = colour
            self.right[x] = below
            below, x = x, self.parent[x]
        self._splay(state + 1)
        self.colour[state + 1] = end
        return crossed


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every maximal run of at least two periods."""
    length, link, prefixes = suffix_automaton(words)
    occurrences = LastOccurrences(length, link)
    found, reached = [], {}
    for end, state in enumerate(prefixes):
        for earlier, common in occurrences.access(state, end):
            period = end - earlier
            # Squares of a period that end within its last run are part of that run.
            if period <= common and end > reached.get(period, -1):
                start, last = end - 2 * period + 1, end
                while start and words[start - 1] == words[start - 1 + period]:
                    start -= 1
                while last + 1 < len(words) and words[last + 1] == words[last + 1 - period]:
                    last += 1
                reached[period] = last
                found.append((start, last + 1 - start, period))
    return found


def repetitive_parts(words: np.ndarray, gram: int) -> list[tuple[int, int]]:
    """Parts (start, end) of a text outside which no run of at least ``2 * gram`` words has any word.

    Every word of such a run lies in some ``gram`` words that return, within the same part and no further
    off than half its length. Parts shrink until that holds.
    """
    open_parts, settled = [(0, len(words))], []
    while open_parts:
        start, end = open_parts.pop()
        n = end - start - gram + 1
        if n <= gram:
            continue
        hashes = np.zeros(n, np.uint64)
        for k in range(gram):
            hashes += words[start + k : start + k + n] * ORDER[k]
        order = np.argsort(hashes, kind="stable")
        near = (hashes[order[1:]] == hashes[order[:-1]]) & (np.diff(order) <= (end - start) // 2)
        if not near.any():
            continue
        change = np.zeros(end - start + 1, np.int64)
        returning = np.unique(np.concatenate((order[1:][near], order[:-1][near])))
        change[returning] += 1
        change[returning + gram] -= 1
        covered = np.concatenate(([False], np.cumsum(change[:-1]) > 0, [False]))
        bounds = np.flatnonzero(covered[1:] != covered[:-1]) + start
        parts = list(zip(bounds[::2].tolist(), bounds[1::2].tolist()))
        if parts == [(start, end)]:
            settled.append((start, end))
        else:
            open_parts += parts
    return settled


def text_runs(words: list[bytes], min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of each maximal run, by start and then period."""
    if len(words) < min_words:
        return []
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.uint64)
    found = []
    # Half of a run returns: one period of it, or all of it but one period.
    for start, end in repetitive_parts(ids, max(1, min_words // 2)):
        found += [(start + at, length, period) for at, length, period in runs_of(ids[start:end].tolist()) if length >= min_words]
    return sorted(found, key=lambda run: (run[0], run[2]))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            rows = batch.slice(at, _ROWS)
            counts, runs, collapsed = [], [], []
            for text in rows.column(1).cast(pa.large_binary()).to_pylist():
                words = (text or b"").split()
                found = text_runs(words)
                counts.append(len(words))
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                if found:
                    kept = np.ones(len(words), bool)
                    for start, length, period in found:
                        kept[start + period : start + length] = False
                    words = [words[k] for k in np.flatnonzero(kept)]
                collapsed.append(b" ".join(words))
            texts = pa.array(collapsed, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(counts, pa.int64()), pa.array(runs, kind), texts], ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for each row of ``docs`` (doc_id, text, ...).

    Words are separated by ASCII white space and numbered from 0. A run is a stretch of at least twelve
    words and two periods in which words one period apart are equal, and which no neighbouring word
    continues; ``runs`` has its start, length and smallest period, by start and then period. Runs may
    overlap. ``collapsed`` is the text, with single blanks, without the words that any run repeats:
    those after its first period.

    Null and empty texts have no words. Rows may lack a doc_id or repeat one; each gets its own
    result. Further columns are ignored, and an empty table gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _runs, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_summary(docs: DataFrame) -> DataFrame:
    """The number of runs of each document, its longest run and hashes of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one with the smallest period.
    """
    ranked = F.transform("runs", lambda r: F.struct((-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_min(ranked).alias("longest"), F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")).alias("lines"), "collapsed")
    length, period = -F.col("longest.size"), F.col("longest.period")
    return found.select(
        "doc_id", "n_runs", F.col("longest.start").alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
