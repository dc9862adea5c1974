"""License notices in documents, found despite small misspellings.

Texts are read as lower-case words joined by single spaces. A notice that may
hold k wrong letters is cut into k + 1 seeds, one of which must be intact, so
plain searches for the seeds give all places worth a look; there a regular
expression with bounded errors decides and gives the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from sellstar.llm.exchange import small_batches
from sellstar.llm.text import ALPHANUMERIC, LOWER, slices

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


class Notice(NamedTuple):
    label: str
    text: str
    errors: int


# Wording that names a license, and how many letters may be wrong, missing or added.
NOTICES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("apache", "apache license version 2 0", 2),
    Notice("mit", "released under the mit license", 2),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 5),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by-nc", "licensed under cc by nc", 2),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
)

# Lower-cases A-Z and turns all bytes outside words into spaces.
PLAIN = bytes(np.where(ALPHANUMERIC, LOWER, 0x20).astype(np.uint8))


def seeds(notice: Notice) -> list[tuple[int, str]]:
    """The notice in errors + 1 parts, each with its place."""
    cuts = np.linspace(0, len(notice.text), notice.errors + 2).astype(int)
    return [(int(a), notice.text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def matches(pattern: regex.Pattern, text: bytes, low: int, high: int) -> Iterator[regex.Match]:
    """The best match of a stretch, then the best ones before and after it, and so on."""
    stretches = [(low, high)]
    while stretches:
        low, high = stretches.pop()
        match = pattern.search(text, low, high)
        if match:
            yield match
            stretches += [(low, match.start()), (match.end(), high)]


class Scanner:
    def __init__(self, phrases: dict[str, str], notices: tuple[Notice, ...]):
        self.phrases = [(f" {phrase} ".encode(), label) for phrase, label in phrases.items()]
        self.notices = [
            (n, [(at, seed.encode()) for at, seed in seeds(n)], regex.compile(rf"(?be)(?<= )(?:{regex.escape(n.text, literal_spaces=True)}){{e<={n.errors}}}(?= )".encode()))
            for n in notices
        ]

    def places(self, text: bytes) -> list[tuple[int, str]]:
        """First word and label of each exact phrase."""
        found = []
        for phrase, label in self.phrases:
            at = text.find(phrase)
            while at >= 0:
                found.append((text.count(b" ", 0, at), label))
                at = text.find(phrase, at + 1)
        return found

    def near(self, text: bytes) -> list[dict]:
        """Notices with few enough errors: their label, words from first up to end, and errors."""
        found = {}
        for notice, parts, pattern in self.notices:
            # Stretches in which a notice around an intact seed must lie.
            spans = []
            for offset, seed in parts:
                at = text.find(seed)
                while at >= 0:
                    low = at - offset - notice.errors - 1
                    spans.append((max(0, low), low + len(notice.text) + 2 * notice.errors + 2))
                    at = text.find(seed, at + 1)
            reach = 0
            for low, high in sorted(spans):
                if low < reach:
                    continue
                while (more := max((h for a, h in spans if a <= high), default=high)) > high:
                    high = more
                reach = high
                for match in matches(pattern, text, low, high):
                    first, end = text.count(b" ", 0, match.start()) - 1, text.count(b" ", 0, match.end())
                    found[notice.label, first] = {"label": notice.label, "first": first, "end": end, "errors": sum(match.fuzzy_counts), "likeness": 1 - sum(match.fuzzy_counts) / len(notice.text)}
        return sorted(found.values(), key=lambda n: (n["first"], n["label"]))

    def scan(self, text: bytes) -> tuple:
        words = text.translate(PLAIN).split()
        text = b" " + b" ".join(words) + b" "
        places, near = self.places(text), self.near(text)
        base = {label for _, label in places}
        first = [at for at, _ in places]
        score = 1.0 if places else max((n["likeness"] for n in near), default=0.0)
        return (
            len(words), len(places), min(first, default=None), max(first, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | {n["label"] for n in near})), score, near,
        )


COLUMNS = {
    "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
    "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
    "notices": pa.list_(pa.struct({"label": pa.string(), "first": pa.int64(), "end": pa.int64(), "errors": pa.int64(), "likeness": pa.float64()})),
}


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """One row per row of `docs`: doc_id and what its whole text says of licenses.

    n_words; n_base, first_word, last_word and base_labels for places where the
    words of a phrase stand in a row; `notices` with the spans of near matches;
    labels of both kinds; and score, the likeness of the best match. Null and
    empty texts have no words, no labels and score 0.
    """

    def scanned(batches):
        scanner = Scanner(phrases, notices)
        for batch in (part for whole in batches for part in slices(whole)):
            texts = batch["text"].fill_null("").cast(pa.binary())
            rows = zip(*[scanner.scan(text.as_py()) for text in texts], strict=True)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(x, kind) for x, kind in zip(rows, COLUMNS.values(), strict=True)]], ["doc_id", *COLUMNS])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(
        scanned,
        f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "notices array<struct<label: string, first: long, end: long, errors: long, likeness: double>>",
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices of every document, so that texts with unsuitable terms can be left out."""
    small_batches(spark)
    return scan_licenses(spark.read.parquet(f"{base_dir}/documents.parquet"))
