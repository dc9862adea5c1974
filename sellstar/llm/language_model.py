"""An n-gram language model that is learned from a corpus and scores it.

No task holds the model. Words and their histories are dealt out to shards, and
each shard has the trie of its own histories: Elias-Fano coded pointers lead from a
history to its successors, which carry quantised, smoothed probabilities. Buckets of
documents ask the shards for each distinct n-gram once, and add what the history
leaves to the probability after a shorter one. One level of the trie is built and
asked after the other. Frequent histories are split by successor. What follows a
history that only one bucket has is counted there, and no shard is asked for it.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.llm.exchange import bucketed, deal, in_order, pack, table, unpack
from sellstar.llm.text import LOWER, SPACED, flat, mix, runs, word_keys, words

# Ends every text.
END = np.uint64(0x2545F4914F6CDD1D)
# Probabilities are held as -log10(p) in steps of 1/STEPS.
STEPS = 2048
# Stands for a successor that was never seen; its probability is too small to count.
NEVER = 65535
# A history that occurs more often than this is split among shards.
SPLIT = 100_000
# Of keys of histories; a shard has some 100,000, so hardly two get the same.
HISTORY_BITS = 34


def quantise(p: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-np.log10(p) * STEPS), NEVER).astype(np.uint16)


def restore(codes: np.ndarray) -> np.ndarray:
    return 10.0 ** (codes / -STEPS)


class EliasFano:
    """A rising sequence: low bits as they are, high bits as gaps in a bit vector with counts of ones by word."""

    def __init__(self, values: np.ndarray):
        n = max(1, len(values))
        self.shift = max(0, int(int(values[-1] if len(values) else 0) // n).bit_length() - 1)
        low = values & ((1 << self.shift) - 1)
        self.low = low.astype(np.min_scalar_type(1 << self.shift))
        at = (values >> self.shift) + np.arange(len(values))
        bits = np.zeros((int(at[-1]) // 64 + 1) * 64 if len(at) else 64, np.uint8)
        bits[at] = 1
        self.high = np.packbits(bits, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(self.high)
        self.ones = np.cumsum(ones, dtype=np.int64) - ones

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, i, "right") - 1
        rest, left, place = self.high[word], i - self.ones[word], np.zeros(len(i), np.int64)
        for size in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(rest & np.uint64((1 << size) - 1)).astype(np.int64)
            on = left >= ones
            left -= ones * on
            rest = np.where(on, rest >> np.uint64(size), rest)
            place += size * on
        return ((word * 64 + place - i) << self.shift) | self.low[i]


def mapped(values: np.ndarray) -> np.ndarray:
    """The array in a memory-mapped file that goes when it is no longer used."""
    with tempfile.TemporaryFile() as file:
        file.write(values.tobytes() or b"\0")
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=(len(values),))


class Trie:
    """Successors of histories. Histories and, within each, successors are in order and distinct."""

    def __init__(self, histories: np.ndarray, sizes: np.ndarray, successors: np.ndarray, codes: np.ndarray):
        self.histories, self.successors, self.codes = mapped(histories), mapped(successors), mapped(codes)
        self.pointers = EliasFano(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))

    def find(self, histories: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """The place of each successor of its history, or -1."""
        if not len(self.successors):
            return np.full(len(successors), -1)
        at = np.minimum(np.searchsorted(self.histories, histories), len(self.histories) - 1)
        known = self.histories[at] == histories
        low, high = self.pointers[at], self.pointers[at + 1]
        # Only the history's own successors are searched.
        low, high = np.where(known, low, 0), np.where(known, high, 0)
        stop = high.copy()
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            less = self.successors[middle] < successors[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
        found = (low < stop) & (self.successors[np.minimum(low, len(self.successors) - 1)] == successors)
        return np.where(found, low, -1)


def sum_by(keys: tuple[np.ndarray, ...], values: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct keys in order of the last, then the others; the sum of each one's values."""
    order = np.lexsort(keys)
    ranked = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in ranked])
    heads = np.flatnonzero(new)
    return [k[heads] for k in ranked], np.add.reduceat(values[order], heads) if len(heads) else values[:0]


def squeeze(packed: bytes) -> bytes:
    """Entropy coding, which Spark's own compression of exchanges leaves out; starts with the length."""
    return len(packed).to_bytes(8, "little") + pa.compress(packed, codec="zstd", asbytes=True)


def expand(squeezed: bytes) -> bytes:
    return pa.decompress(squeezed[8:], int.from_bytes(squeezed[:8], "little"), codec="zstd", asbytes=True)


def pack_steps(keys: np.ndarray, bits: int = 64) -> bytes:
    """Rising keys as steps of their first bits."""
    return pack(np.diff(keys >> np.uint64(64 - bits), prepend=np.uint64(0)))


def unpack_steps(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


class Tokens:
    """Tokens of a bucket: keys of its words and of the end of each text."""

    def __init__(self, rows: pa.Table):
        data, texts = flat(rows["text"])
        found = words(LOWER[data], texts, SPACED)
        self.first = found.first + np.arange(len(found.first))
        self.keys = np.insert(word_keys(found), found.first[1:], END)
        self.doc = np.repeat(np.arange(len(rows)), np.diff(self.first))
        self.place = np.arange(len(self.keys)) - self.first[self.doc]
        self.learned = rows["learned"].to_numpy()[self.doc].astype(np.int64)

    def grams(self, n: int) -> np.ndarray:
        """Keys of the n tokens that end at each place; near the start of a text, of all there are."""
        out = self.keys.copy()
        for size in range(2, n + 1):
            out = mix(out + np.uint64(size))
            full = np.flatnonzero(self.place >= size - 1)
            out[full] = runs(self.keys, size)[full - size + 1]
        return out


class Level:
    """The distinct n-grams of a bucket, and the order in which shards are asked for them.

    A bucket asks only for n-grams whose first and last n - 1 tokens other buckets
    have too; it alone has the others and knows their counts.
    """

    def __init__(self, tokens: Tokens, n: int, shards: int, count: np.ndarray | None = None, shared: np.ndarray | None = None):
        grams = tokens.grams(n)
        own, one, which = np.unique(grams, return_index=True, return_inverse=True)
        counts = np.bincount(which, tokens.learned * (tokens.place >= n - 1), len(own)).astype(np.uint32)
        history, self.asked = own, np.ones(len(own), bool)
        if n > 1:
            full = tokens.place[one] >= n - 1
            before = np.maximum(one - 1, 0)
            history = np.where(full, tokens.grams(n - 1)[before], own)
            self.seen = np.where(full, count[before], 0).astype(np.uint64)
            self.asked = full & shared[before] & shared[one]
            self.successor = tokens.numbers[one]
        dealt = history if n == 1 else mix(history + self.successor % (self.seen // SPLIT + 1))
        by_history = np.argsort(history)
        by_history = by_history[self.asked[by_history]]
        order, self.cuts = deal(dealt[by_history], shards)
        self.order = by_history[order]
        self.history, self.counts, self.one, self.which = history, counts, one, which
        self.parts = [(i, self.order[a:b]) for i, (a, b) in enumerate(zip(self.cuts, self.cuts[1:], strict=False)) if b > a]

    def back(self, answers: list[dict], column: str, kind: type) -> np.ndarray:
        """Values from the shards for every distinct n-gram; 0 for those not asked for."""
        out = np.zeros(len(self.counts), kind)
        for row in answers:
            out[self.order[self.cuts[row["part"]] : self.cuts[row["part"] + 1]]] = unpack(row[column], kind)
        return out

    def totals(self, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Learned occurrences of every distinct n-gram, and whether it was learned and other buckets have it too."""
        told = self.back(answers, "counts", np.uint64)
        return np.where(told > 0, told, self.counts).astype(np.int64), told > 0


def score(docs: DataFrame, order: int = 3, strength: float = 100.0) -> DataFrame:
    """Log probabilities of whole texts under a model of those rows of `docs` whose column `learned` is true.

    Returns doc_id, learned, n_tokens, n_known (tokens that occur in learned texts),
    train_tokens, base_score (one count more than seen for each word, without
    histories) and score, in log10. Tokens are words without regard to the case of
    A-Z, and one end for each text, so null and empty texts have one token. Repeated
    rows are learned and scored each; a null in `learned` means false. After a
    history seen c times, a word's probability is its share there, and
    `strength` / (c + `strength`) of that after the history's end.
    """
    docs = docs.select("doc_id", "text", F.coalesce("learned", F.lit(False)).alias("learned"))
    buckets = bucketed(docs, "learned", bucket_bytes=4 << 20)
    word_shards, shards = buckets.shards(buckets.size / 40), buckets.shards(buckets.size / 9)
    asked = "shard int, bucket int, keys binary, counts binary"
    told = "bucket int, part int, level int, counts binary, codes binary, tokens long, types long"
    sent = "shard int, bucket int, histories binary, seen binary, sizes binary, successors binary, counts binary"

    def ask(key, rows):
        level = Level(Tokens(in_order(rows)), 1, word_shards)
        return table(asked, [[i for i, _ in level.parts], [key[0].as_py()] * len(level.parts), [pack_steps(level.history[o]) for _, o in level.parts], [pack(level.counts[o]) for _, o in level.parts]])

    def count(key, rows):
        keys = [unpack_steps(k.as_py()) for k in rows["keys"]]
        own, buckets_with = np.unique(np.concatenate(keys), return_counts=True)
        total = np.zeros(len(own), np.int64)
        for k, c in zip(keys, rows["counts"], strict=True):
            total[np.searchsorted(own, k)] += unpack(c.as_py(), np.uint32)
        # A bucket that alone has a word knows its count.
        answer = np.where(buckets_with > 1, total, 0).astype(np.uint64)
        # Frequent words get small numbers, which take little room when they follow histories.
        number = np.empty(len(own), np.uint32)
        number[np.argsort(-total, kind="stable")] = np.arange(len(own)) * word_shards + key[0].as_py()
        number[buckets_with == 1] = 0
        parts, numbers = ([pack(x[np.searchsorted(own, k)]) for k in keys] for x in (answer, number))
        rest = [0] * (len(parts) - 1)
        return table(told, [rows["bucket"].to_pylist(), [key[0].as_py()] * len(parts), [1] * len(parts), parts, numbers, [int(total.sum()), *rest], [int((total > 0).sum()), *rest]])

    def known(tokens, answers, n):
        """For each token, learned occurrences of the n-gram that ends there, whether other buckets have it too, and the token's probability."""
        own = [a for a in answers if a["level"] == n]
        if n == 1:
            level = Level(tokens, 1, word_shards)
            tokens.numbers = level.back(own, "codes", np.uint32)[level.which]
            counts, shared = (x[level.which] for x in level.totals(own))
            return counts, shared, (counts + 1) / (answers[0]["tokens"] + answers[0]["types"] + 1)
        counts, shared, lower = known(tokens, answers, n - 1)
        level = Level(tokens, n, shards, counts, shared)
        counts, shared = level.totals(own) if n < order else (level.counts, level.asked)
        codes = np.where(counts > 0, quantise(np.maximum(counts, 1) / (level.seen + strength)), NEVER)
        if n == order:
            codes = np.where(level.asked, level.back(own, "codes", np.uint16), codes)
        p = restore(codes)[level.which] + lower * (strength / (level.seen + strength))[level.which]
        return counts[level.which], shared[level.which], p

    def climb(n):
        def climbed(key, rows, answers):
            tokens = Tokens(in_order(rows))
            counts, shared, _ = known(tokens, answers.to_pylist(), n - 1)
            level = Level(tokens, n, shards, counts, shared)
            out = []
            for i, o in level.parts:
                heads = np.flatnonzero(np.concatenate([[True], level.history[o[1:]] != level.history[o[:-1]]]))
                sizes = np.diff(np.append(heads, len(o))).astype(np.uint32)
                packed = [pack_steps(level.history[o[heads]], HISTORY_BITS), *map(pack, [level.seen[o[heads]], sizes, level.successor[o], level.counts[o]])]
                out.append([i, key[0].as_py(), *map(squeeze, packed)])
            return table(sent, list(zip(*out, strict=True)) if out else [[]] * 7)

        return climbed

    def look_up(n):
        def looked_up(key, rows):
            parts = {name: [unpack(expand(v.as_py()), kind) for v in rows[name]] for name, kind in (("seen", np.uint64), ("sizes", np.uint32), ("successors", np.uint32), ("counts", np.uint32))}
            parts["histories"] = [unpack_steps(expand(v.as_py())) for v in rows["histories"]]
            ends = np.cumsum([len(p) for p in parts["successors"]])[:-1]
            of = {name: np.concatenate(part) for name, part in parts.items()}
            history = np.repeat(of["histories"], of["sizes"])
            learned = of["counts"] > 0
            (successors, histories), total = sum_by((of["successors"][learned], history[learned]), of["counts"][learned].astype(np.int64))
            own, sizes = np.unique(histories, return_counts=True)
            # All buckets give the same number of occurrences for a history.
            asked_for, one = np.unique(of["histories"], return_index=True)
            seen = np.repeat(of["seen"][one][np.searchsorted(asked_for, own)], sizes)
            trie = Trie(own, sizes, successors, quantise(total / (seen + strength)))
            at = trie.find(history, of["successors"])
            # An unseen successor is at -1, after all others.
            if n == order:
                answers = np.append(trie.codes, np.uint16(NEVER))[at]
            else:
                # Only a longer history needs the counts, and a bucket that alone has an n-gram knows its own.
                buckets_with = np.bincount(at[at >= 0], minlength=len(total))
                answers = np.append(np.where(buckets_with > 1, total, 0), 0)[at].astype(np.uint64)
            parts = [pack(p) for p in np.split(answers, ends)]
            none = [b""] * len(parts)
            counts, codes = (parts, none) if n < order else (none, parts)
            return table(told, [rows["bucket"].to_pylist(), [key[0].as_py()] * len(parts), [n] * len(parts), counts, codes, [0] * len(parts), [0] * len(parts)])

        return looked_up

    def finish(rows, answers):
        rows, answers = in_order(rows), answers.to_pylist()
        tokens = Tokens(rows)
        counts, *_ = known(tokens, answers, 1)
        *_, p = known(tokens, answers, order)
        n = len(rows)
        total, types = answers[0]["tokens"], answers[0]["types"]
        size = np.bincount(tokens.doc, minlength=n)
        base = np.bincount(tokens.doc, np.log10(counts + 1), n) - size * np.log10(total + types + 1)
        return pa.table({
            "doc_id": rows["doc_id"], "learned": rows["learned"], "n_tokens": pa.array(size, pa.int64()),
            "n_known": pa.array(np.bincount(tokens.doc, counts > 0, n).astype(np.int64)), "train_tokens": pa.array([total] * n, pa.int64()),
            "base_score": base, "score": np.bincount(tokens.doc, np.log10(p), n),
        })

    grouped = buckets.docs.groupBy("bucket")
    counted = grouped.applyInArrow(ask, asked).groupBy("shard").applyInArrow(count, told)
    # Each level's answers are sent to the buckets once and stay there for the levels after it.
    targets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = counted.repartition(targets, "bucket")
    sums = counted.agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types"))
    answers = counted.withColumns({"tokens": sums.select("tokens").scalar(), "types": sums.select("types").scalar()})
    for n in range(2, order + 1):
        climbed = grouped.cogroup(answers.groupBy("bucket")).applyInArrow(climb(n), sent)
        totals = {"tokens": sums.select("tokens").scalar(), "types": sums.select("types").scalar()}
        answers = answers.union(climbed.groupBy("shard").applyInArrow(look_up(n), told).repartition(targets, "bucket").withColumns(totals))
    return grouped.cogroup(answers.groupBy("bucket")).applyInArrow(finish, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them; the rest, chosen by id, are held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").withColumn("learned", ~held_out)
    return score(docs).select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
