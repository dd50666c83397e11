"""Fuzzy search for short license notices.

A notice with at most k errors contains one of k + 1 pieces of it unchanged. The scan looks for
these pieces, and only around them does a regular expression with a bounded number of errors
check for the notice itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F


class Notice(NamedTuple):
    """A phrase in lower-case words, its license, and the inserted, lost or changed characters it may have.

    ``intact`` is a word of the phrase that is too short to have any.
    """

    phrase: str
    label: str
    errors: int
    intact: str = ""


#: Names of licenses. Their unchanged occurrences are what the report counts as places.
NAMES = (
    Notice("gnu general public license", "gpl", 3, "gnu"),
    Notice("apache license", "apache", 1),
    Notice("cc by", "cc-by", 0),
    Notice("mit license", "mit", 1, "mit"),
)
#: Opening words of license texts and long names, which add labels.
PASSAGES = (
    Notice("gnu lesser general public license", "lgpl", 3, "gnu"),
    Notice("gnu affero general public license", "agpl", 3, "gnu"),
    Notice("mozilla public license", "mpl", 2),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 6),
    Notice("redistribution and use in source and binary forms with or without modification", "bsd", 6),
)

_SPACED = bytes(b if chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_SPAN = "array<struct<label string, phrase string, first_word long, last_word long, errors int, likeness double, text string>>"
_SPAN_TYPE = pa.list_(
    pa.struct(
        [("label", pa.string()), ("phrase", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())]
        + [("errors", pa.int32()), ("likeness", pa.float64()), ("text", pa.string())]
    )
)


class _Search:
    """A notice, its pieces with their places in it, and the expression that checks it."""

    def __init__(self, notice: Notice) -> None:
        self.notice, self.phrase = notice, f" {notice.phrase} ".encode()
        cuts = np.linspace(0, len(self.phrase), notice.errors + 2).astype(int).tolist()
        self.seeds = [(a, self.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]
        # Occurrences start and end with whole words.
        self.pattern = regex.compile(rb"(?b) (?:" + regex.escape(self.phrase[1:-1], literal_spaces=True) + b"){e<=%d} " % notice.errors)
        self.intact = notice.intact.encode()

    def spans(self, text: bytes) -> dict[int, tuple[int, int]]:
        """Start, end and errors of all occurrences in blank-separated words."""
        found: dict[int, tuple[int, int]] = {}
        seen, slack = set(), self.notice.errors
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                start = at - offset
                if start not in seen:
                    seen.add(start)
                    match = self.pattern.search(text, max(0, start - slack), start + len(self.phrase) + slack)
                    if match and (not self.intact or self.intact in match[0].split()):
                        errors = sum(match.fuzzy_counts)
                        if errors <= found.get(match.start(), (0, errors))[1]:
                            found[match.start()] = (match.end(), errors)
                at = text.find(seed, at + 1)
        # Of overlapping occurrences the one with fewer errors counts, then the earlier one.
        kept: dict[int, tuple[int, int]] = {}
        last = -1
        for start, (end, errors) in sorted(found.items()):
            if last >= 0 and start < kept[last][0] - 1:
                if errors >= kept[last][1]:
                    continue
                del kept[last]
            kept[start] = (end, errors)
            last = start
        return kept


def _scan(batches: Iterator[pa.RecordBatch], notices: tuple[Notice, ...]) -> Iterator[pa.RecordBatch]:
    searches = [_Search(x) for x in notices]
    for batch in batches:
        sizes, results = [], []
        for value in batch.column(1):
            words = (value.as_py() or "").encode("utf-8", "surrogatepass").translate(_SPACED).split()
            text = b" " + b" ".join(words) + b" "
            spans, blanks = [], None
            for search in searches:
                for start, (end, errors) in search.spans(text).items():
                    if blanks is None:
                        blanks = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
                    first, last = (int(x) for x in np.searchsorted(blanks, (start, end - 2), side="right") - 1)
                    likeness = 1 - errors / len(search.phrase)
                    spans.append((search.notice.label, search.notice.phrase, first, last, errors, likeness, b" ".join(words[first : last + 1]).decode("utf-8", "replace")))
            sizes.append(len(words))
            results.append([dict(zip(("label", "phrase", "first_word", "last_word", "errors", "likeness", "text"), x)) for x in spans])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(results, _SPAN_TYPE)], ["doc_id", "n_words", "spans"])


def license_notices(docs: DataFrame, notices: tuple[Notice, ...] = NAMES + PASSAGES) -> DataFrame:
    """(doc_id, n_words, spans) for each row of ``docs`` (doc_id, text, ...).

    Words are runs of letters and digits, A-Z in lower case; every character outside ASCII counts
    as a letter. A span tells which notice was found, from which word to which, with how many
    errors, and its words. Null and empty texts have no words and no spans.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _scan(batches, notices), f"doc_id long, n_words long, spans {_SPAN}"
    )


def license_report_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names: exact places of their names, and similar notices."""
    found = license_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    named = F.filter("spans", lambda x: (x.errors == 0) & x.phrase.isin([n.phrase for n in NAMES]))
    listed = lambda spans: F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")
    return found.withColumn("named", named).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(F.col("named")["first_word"]).alias("first_word"),
        F.array_max(F.col("named")["first_word"]).alias("last_word"),
        listed(F.col("named")).alias("base_labels"),
        listed(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.col("spans")["likeness"]), F.lit(0.0)).alias("score"),
    )
