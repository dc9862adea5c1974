"""Which tokens of two tokenizers stand for the same bytes of a text.

A text is encoded whole by a byte-level tokenizer and by a SentencePiece model.
Where a token that starts with a space begins in both, the text is cut into windows
of token ids. The same windows, mostly single words, come up again and again, so the
alignment within a window is worked out once and remembered by its ids.

Slices of a few hundred documents know how many of them hold a pair of linked
tokens. Each slice sends its pairs once, and gets back how many documents hold them
in the whole corpus, so common pairs cost one entry for each slice.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellstar.llm.exchange import pack, small_batches, unpack
from sellstar.llm.text import ragged, slices

# How byte-level tokenizers split texts before merging.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The faster of two libraries for byte-level tokens can't split texts with longer runs of blanks than about half a million.
LONG_BLANKS = re.compile(r"\s{100000}")
# Tokens in remembered windows; then a task starts to remember anew.
REMEMBERED = 2_000_000
# Marks ids of the second tokenizer.
SECOND = 1 << 31


class Tokenizer(NamedTuple):
    """`encode` takes texts and gives ids; `tokens` holds the bytes of each id, empty where it stands for none."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]


def byte_level(file: str) -> Tokenizer:
    """A byte-level tokenizer from its JSON file; special tokens' strings in a text are ordinary text."""
    import tiktoken
    import tokenizers

    with open(file, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"] for t in spec["added_tokens"]}
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or (0xA1 <= b and b != 0xAD)]
    # Bytes without a visible character are written as those from 256 on.
    hidden = [b for b in range(256) if b not in shown]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    vocabulary = spec["model"]["vocab"]
    ranks = {bytes(letters[c] for c in word): i for word, i in vocabulary.items() if word not in special}
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("ids of this tokenizer don't follow its order of merges")
    encoding = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for word, i in ranks.items():
        tokens[i] = word
    slow = tokenizers.Tokenizer.from_file(file)
    slow.encode_special_tokens = True

    def encode(texts: list[str]) -> list[list[int]]:
        blank = [len(t) >= 100_000 and LONG_BLANKS.search(t) for t in texts]
        return [slow.encode(" " + t, add_special_tokens=False).ids if b else encoding.encode_ordinary(" " + t) for t, b in zip(texts, blank, strict=True)]

    return Tokenizer(encode, tokens)


def sentence_pieces(file: str) -> Tokenizer:
    """A SentencePiece model, which puts a space before every text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=file)
    written = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), [written(i) for i in range(model.get_piece_size())])


class Windows:
    """Alignments of the windows met so far, numbered.

    A window is known by the ids of both tokenizers in one array, those of the second
    marked with `SECOND`. `groups` holds its groups as text, `counts` how many groups,
    links and entries in `pairs` it has; `pairs` and `times` are linked ids and how often.
    """

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self.sizes = [np.array([len(t) for t in x.tokens]) for x in (a, b)]
        self.spaced = [np.array([t.startswith(b" ") for t in x.tokens]) for x in (a, b)]
        self.written = [f"{i}{end}" for end in ",|;" for x in (a, b) for i in range(len(x.tokens))]
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 3), np.int64)
        self.pairs = self.times = np.zeros(0, np.int64)
        self.held = 0

    def cut(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the windows of two runs of ids for the same bytes, and the byte where each starts."""
        starts = [np.cumsum(size[ids]) - size[ids] for size, ids in zip(self.sizes, (a, b), strict=True)]
        cuts = np.intersect1d(*[s[spaced[ids]] for s, spaced, ids in zip(starts, self.spaced, (a, b), strict=True)], assume_unique=True)
        at_a, at_b = (np.append(np.searchsorted(s, cuts), len(s)) for s in starts)
        both = np.empty(len(a) + len(b), np.uint32)
        both[np.arange(len(a)) + np.repeat(at_b[:-1], np.diff(at_a))] = a
        both[np.arange(len(b)) + np.repeat(at_a[1:], np.diff(at_b))] = b | SECOND
        raw, ends = both.tobytes(), ((at_a + at_b) * 4).tolist()
        keys = [raw[i:j] for i, j in zip(ends, ends[1:], strict=False)]
        number = list(map(self.number.get, keys))
        new = list({key for key, known in zip(keys, number, strict=True) if known is None})
        if new:
            self.learn(new)
            number = list(map(self.number.__getitem__, keys))
        return np.array(number, np.int64), cuts

    def learn(self, keys: list[bytes]) -> None:
        """Align all new windows at once; they follow each other like words of one text."""
        self.number |= zip(keys, range(len(self.groups), len(self.groups) + len(keys)), strict=True)
        both = np.frombuffer(b"".join(keys), np.uint32).astype(np.int64)
        window = np.repeat(np.arange(len(keys)), [len(k) // 4 for k in keys])
        second = both >= SECOND
        sides = [both[~second], both[second] - SECOND]
        ends = [np.cumsum(size[ids]) for size, ids in zip(self.sizes, sides, strict=True)]
        shared = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(shared, e) for e in ends]
        window_of = window[~second][np.searchsorted(ends[0], shared)]

        # Ids with what follows each: a comma within a side, else the mark between sides or groups.
        side = np.concatenate([group[0] * 2, group[1] * 2 + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        last = np.append(side[1:] != side[:-1], True)
        first_size, all_sizes = len(self.sizes[0]), sum(map(len, self.sizes))
        code = np.concatenate([sides[0], sides[1] + first_size])[order] + all_sizes * last * (1 + side % 2)
        parts = list(map(self.written.__getitem__, code.tolist()))
        edges = np.append(0, np.cumsum(np.bincount(window, minlength=len(keys)))).tolist()
        self.groups += ["".join(parts[i:j]) for i, j in zip(edges, edges[1:], strict=False)]

        # Different ids of a group's sides, each with each.
        (key_a, times_a), (key_b, times_b) = (np.unique(g << 32 | ids, return_counts=True) for g, ids in zip(group, sides, strict=True))
        first = np.searchsorted(key_b >> 32, np.arange(len(shared) + 1))
        partners = np.diff(first)[key_a >> 32]
        other = ragged(first[key_a >> 32], partners)
        one = np.repeat(np.arange(len(key_a)), partners)
        self.pairs = np.append(self.pairs, (key_a[one] & 0xFFFFFFFF) << 32 | key_b[other] & 0xFFFFFFFF)
        self.times = np.append(self.times, times_a[one] * times_b[other])
        links = np.bincount(group[0], minlength=len(shared)) * np.bincount(group[1], minlength=len(shared))
        counts = [np.bincount(window_of, minlength=len(keys)), np.bincount(window_of, links, len(keys)), np.bincount(window_of[key_a[one] >> 32], minlength=len(keys))]
        self.counts = np.vstack([self.counts, np.stack(counts, axis=1).astype(np.int64)])
        self.held += len(both)


class Aligned(NamedTuple):
    """Documents of a slice, and for each its distinct links as places in `pairs` with their times."""

    documents: dict[str, np.ndarray | list]
    pairs: np.ndarray
    holders: np.ndarray
    links: np.ndarray
    places: np.ndarray
    times: np.ndarray


def align(texts: list[str | None], a: Tokenizer, b: Tokenizer, windows: Windows) -> Aligned:
    given = [t or "" for t in texts]
    ids = []
    for text, x, y in zip(given, a.encode(given), b.encode(given), strict=True):
        own = b" " + text.encode()
        same = text and all(b"".join(map(t.tokens.__getitem__, i)) == own for t, i in ((a, x), (b, y)))
        ids.append((x, y, len(own)) if same else ([], [], 0))
    if windows.held > REMEMBERED:
        windows.forget()
    number, at = windows.cut(*[np.fromiter(chain.from_iterable(row[side] for row in ids), np.int64) for side in (0, 1)])
    ends = np.cumsum([row[2] for row in ids])
    doc = np.searchsorted(ends, at, "right")
    first = np.searchsorted(doc, np.arange(len(ids) + 1))
    groups, links, size = windows.counts.T
    total = lambda of: np.bincount(doc, of[number], len(ids)).astype(np.int64)
    texts_of = [windows.groups[i] for i in number.tolist()]
    digests = [hashlib.sha256("".join(texts_of[i:j])[:-1].encode()).hexdigest() if i < j else "" for i, j in zip(first[:-1], first[1:], strict=True)]
    # All links of all windows, summed for each document and pair.
    entries = ragged((np.cumsum(size) - size)[number], size[number])
    pairs, place = np.unique(windows.pairs[entries], return_inverse=True)
    key, where = np.unique(np.repeat(doc, size[number]) * max(1, len(pairs)) + place, return_inverse=True)
    times = np.bincount(where, windows.times[entries], len(key)).astype(np.int64)
    holder, place = np.divmod(key, max(1, len(pairs)))
    documents = {
        "n_a": np.array([len(x) for x, _, _ in ids], np.int64), "n_b": np.array([len(y) for _, y, _ in ids], np.int64),
        "n_groups": total(groups), "n_links": total(links), "groups_sha256": digests,
    }
    return Aligned(documents, pairs, np.bincount(place, minlength=len(pairs)), np.bincount(holder, minlength=len(ids)), place, times)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Links between the tokens of two tokenizers in each document, and how common they are in the corpus.

    Tokens of the byte-level tokenizer (A) and of the SentencePiece model (B) are cut
    into groups where both end at the same byte; all tokens of a group are linked. A
    pair's count is the number of rows of `docs` that hold it linked. Returns doc_id,
    n_a and n_b (tokens), n_groups, n_links, n_best (links whose count is the highest
    of their A token), count_sum (over all links) and groups_sha256, a digest of
    "a1,a2|b1;a3|b2,b3".

    A space is put before each text. Null and empty texts, and those that the model
    changes, have no tokens: all numbers are 0 and the digest is ''. Repeated rows count
    each, null ids come back, and other columns are ignored. Both files are paths that
    all executors can read.
    """
    kind = dict(docs.dtypes)["doc_id"]
    numbers = ["n_a", "n_b", "n_groups", "n_links"]

    def aligned(batches):
        a, b = byte_level(byte_file), sentence_pieces(piece_file)
        windows, place = Windows(a, b), TaskContext.get().partitionId() << 32
        for number, batch in enumerate(part for whole in batches for part in slices(whole)):
            found = align(batch["text"].to_pylist(), a, b, windows)
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            documents = pa.StructArray.from_arrays([batch["doc_id"], *map(pa.array, found.documents.values())], ["doc_id", *found.documents])
            columns = [pa.array([place + number], pa.int64()), one(documents), one(pa.array(found.pairs, pa.int64())), one(pa.array(found.holders, pa.int64()))]
            columns += [pa.array([pack(x.astype(np.uint32))]) for x in (found.links, found.places)] + [pa.array([pack(found.times)])]
            yield pa.RecordBatch.from_arrays(columns, ["slice", "documents", "pairs", "holders", "links", "places", "times"])

    document = f"struct<doc_id: {kind}, {', '.join(f'{n}: bigint' for n in numbers)}, groups_sha256: string>"
    schema = f"slice long, documents array<{document}>, pairs array<long>, holders array<long>, links binary, places binary, times binary"
    parts = docs.select("doc_id", "text").mapInArrow(aligned, schema).checkpoint()

    counts = parts.select(F.explode(F.arrays_zip("pairs", "holders")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.holders").alias("n"))
    # An A token has at most as many partners as B has tokens.
    highest = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.select("pair", "n", (F.col("n") == highest).alias("best"))
    asked = parts.select(F.col("slice").alias("asker"), F.posexplode("pairs").alias("place", "pair"))
    answers = asked.join(counts, "pair").select("asker", "place", "n", "best")

    def summed(own: pa.Table, answers: pa.Table) -> pa.Table:
        row = {name: own[name][0].as_py() for name in ("links", "places", "times")}
        links, places, times = unpack(row["links"], np.uint32), unpack(row["places"], np.uint32), unpack(row["times"], np.int64)
        order = np.argsort(answers["place"].to_numpy())
        n, best = answers["n"].to_numpy()[order], answers["best"].to_numpy()[order]
        ends = np.cumsum(links, dtype=np.int64)
        total = lambda values: np.diff(np.append(0, np.cumsum(values))[np.append(0, ends)])
        documents = pa.Table.from_struct_array(own["documents"].combine_chunks().flatten())
        sums = {"n_best": total(times * best[places]), "count_sum": total(times * n[places])}
        return pa.table({"doc_id": documents["doc_id"]} | {c: documents[c] for c in numbers} | {c: pa.array(v, pa.int64()) for c, v in sums.items()} | {"groups_sha256": documents["groups_sha256"]})

    result = f"doc_id {kind}, {', '.join(f'{n} long' for n in [*numbers, 'n_best', 'count_sum'])}, groups_sha256 string"
    return parts.select("slice", "documents", "links", "places", "times").groupBy("slice").cogroup(answers.groupBy("asker")).applyInArrow(summed, result)


def document_token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every document."""
    small_batches(spark)
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
