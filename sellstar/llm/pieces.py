"""SentencePiece encoding and decoding of whole documents in batches.

A batch is cut at spaces, which no piece goes past, and its distinct stretches
are put one after another. A suffix array over them gives, by binary search, all
places of every piece. If the model's scores are ranks of merges, neighbours are
joined in that order, from single characters on. Otherwise each place is an edge
from its first to its last byte, and edges are taken in order of position to find
the path with the largest sum of piece scores. Characters that no piece covers are spelled as bytes, so decoding
gives the text back exactly.
"""

from __future__ import annotations

import os
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from sellstar.llm.exchange import small_batches
from sellstar.llm.text import flat, keys_of, ragged, slices

# Never part of UTF-8; ends each stretch.
STOP = 0xFF
# How much worse than the worst piece a byte is.
BYTE_PENALTY = 10.0
# Stretches of more characters are joined one by one.
LONG = 64
# Least first byte of characters of 1, 2, 3 and 4 bytes.
LEADS = np.array([0x00, 0xC0, 0xE0, 0xF0], np.uint8)


def heads(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as one big-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    out = np.zeros(len(at), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[at + i]
    return out


class Codec:
    """Pieces of a model, as bytes with plain spaces, and their scores."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.bytes = np.zeros(256, np.int32)
        pieces = [b""] * size
        for i in range(size):
            if model.is_byte(i):
                byte = int(model.id_to_piece(i)[1:-1], 16)
                self.bytes[byte], pieces[i] = i, bytes([byte])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[i] = model.id_to_piece(i).replace("▁", " ").encode()
        whole = [i for i in range(size) if pieces[i] and not model.is_byte(i)]
        if any(b" " in pieces[i].lstrip(b" ") for i in whole):
            raise ValueError("the model has pieces that go on over a space")
        self.length = np.array([len(p) for p in pieces])
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        self.single = np.array([len(p.decode(errors="replace")) == 1 for p in pieces]) & np.isin(np.arange(size), whole)
        # Scores are log probabilities, or whole-numbered ranks of merges.
        self.gain = np.array([model.get_score(i) for i in range(size)])
        worst = self.gain[whole].min()
        self.merges = bool((self.gain[whole] % 1 == 0).all())
        self.gains = {pieces[i]: float(self.gain[i]) for i in whole}
        self.gain[self.bytes] = worst - BYTE_PENALTY
        short = [i for i in whole if len(pieces[i]) <= 8]
        self.short = np.array(short)
        self.long = [(i, pieces[i]) for i in whole if len(pieces[i]) > 8]
        self.low, self.high = (np.array([int.from_bytes(pieces[i].ljust(8, end), "big") for i in short], np.uint64) for end in (b"\0", b"\xff"))
        self.long_heads = np.array([int.from_bytes(p[:8], "big") for _, p in self.long], np.uint64)

    def edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every place where a piece stands."""
        # A suffix array to a depth of 8 bytes; the few longer pieces are compared in full within their range.
        suffixes = np.flatnonzero((data & 0xC0) != 0x80)
        head = heads(data, suffixes)
        order = np.argsort(head)
        head, suffixes = head[order], suffixes[order]
        low, high = np.searchsorted(head, self.low), np.searchsorted(head, self.high, "right")
        at = [suffixes[ragged(low, high - low)]]
        piece = [np.repeat(self.short, high - low)]
        low, high = np.searchsorted(head, self.long_heads), np.searchsorted(head, self.long_heads, "right")
        text = data.tobytes()
        for k in np.flatnonzero(high > low):
            i, wanted = self.long[k]
            places = np.array([p for p in suffixes[low[k] : high[k]].tolist() if text.startswith(wanted, p)], np.int64)
            at.append(places)
            piece.append(np.full(len(places), i))
        return np.concatenate(at), np.concatenate(piece)

    def split(self, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of stretches that start at `first` and end with a stop byte, and each one's first piece."""
        at, piece = self.edges(data)
        # Characters without a piece of their own can only be spelled.
        opens = (data & 0xC0) != 0x80
        opens[at[self.single[piece]]] = False
        opens[data == STOP] = False
        bare = np.flatnonzero(opens)
        size = np.searchsorted(LEADS, data[bare], "right")
        bare = ragged(bare, size)
        at, piece = np.concatenate([at, bare]), np.concatenate([piece, self.bytes[data[bare]]])
        # All stretches go forward together, a byte at a time. Edges from one place end at different places.
        step = at - np.repeat(first, np.diff(np.append(first, len(data))))[at]
        order = np.argsort(step.astype(np.uint16) if len(data) < 1 << 16 or step.max() < 1 << 16 else step, kind="stable")
        at, piece, step = at[order], piece[order], step[order]
        end, gain = at + self.length[piece], self.gain[piece]
        best = np.full(len(data) + 1, -np.inf)
        best[first] = 0
        came, by = np.zeros(len(data) + 1, np.int64), np.zeros(len(data) + 1, np.int32)
        cuts = np.searchsorted(step, np.arange(int(step[-1]) + 2 if len(step) else 1))
        for a, b in zip(cuts, cuts[1:], strict=False):
            total = best[at[a:b]] + gain[a:b]
            to = end[a:b]
            better = total > best[to]
            best[to[better]] = total[better]
            came[to[better]] = at[a:b][better]
            by[to[better]] = piece[a:b][better]
        used, opened = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
        opened[first] = True
        place = np.flatnonzero(data == STOP)
        place = place[place > first]
        while len(place):
            used[place] = True
            place = came[place]
            place = place[~opened[place]]
        ends = np.flatnonzero(used)
        return by[ends], np.searchsorted(ends, first, "right")

    def join_long(self, text: bytes) -> list[int]:
        """Where the pieces of one stretch start, with its end at last, if the best two neighbours are always joined first."""
        start = [i for i, byte in enumerate(text) if byte & 0xC0 != 0x80]
        n, end = len(start), [*start[1:], len(text)]
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = []

        def offer(i, j):
            gain = self.gains.get(text[start[i] : end[j]])
            if gain is not None:
                heappush(queue, (-gain, i, j, end[j]))

        for j in range(1, n):
            offer(j - 1, j)
        while queue:
            _, i, j, stop = heappop(queue)
            # Either may have been joined with another since.
            if end[i] != start[j] or end[j] != stop:
                continue
            end[i], end[j], after[i] = stop, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
                offer(i, after[i])
            if before[i] >= 0:
                offer(before[i], i)
        return [a for a, b in zip(start, end, strict=True) if b >= 0] + [len(text)]

    def join(self, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As `split`, for a model of merges: the two neighbours with the best piece are joined first, at a tie the leftmost."""
        at, piece = self.edges(data)
        width = int(self.length.max()) + 1
        places = at * width + self.length[piece]
        order = np.argsort(places)
        places, piece = np.append(places[order], np.iinfo(np.int64).max), np.append(piece[order], -1)
        gains = np.append(self.gain, -np.inf)

        def found(start, end):
            """The piece that goes from start to end, or -1."""
            wanted = start * width + end - start
            i = np.searchsorted(places, wanted)
            return np.where((end - start < width) & (places[i] == wanted), piece[i], -1)

        def offers(start, i):
            """What joining each of these with its neighbour gains. No piece goes over a stop byte."""
            return gains[found(start[i], np.append(start, [len(data)] * 2)[i + 2])]

        start = np.flatnonzero((data & 0xC0) != 0x80)
        size = np.diff(np.append(np.searchsorted(start, first), len(start)))
        stops = np.append(first[1:], len(data)) - 1
        done = [np.zeros(0, np.int64)]
        done += [first[k] + np.array(self.join_long(data[first[k] : stops[k]].tobytes())) for k in np.flatnonzero(size > LONG)]
        start, size = start[np.repeat(size <= LONG, size)], size[size <= LONG]
        head = np.cumsum(size) - size
        gain = offers(start, np.arange(len(start)))
        # All stretches go forward together, a pair each at a time.
        while len(start):
            best = np.maximum.reduceat(gain, head)
            open_ = best > -np.inf
            going = np.repeat(open_, size)
            done.append(start[~going])
            start, gain, best, size = start[going], gain[going], best[open_], size[open_]
            head = np.cumsum(size) - size
            hits = np.flatnonzero(gain == np.repeat(best, size))
            one = hits[np.searchsorted(hits, head)]
            start, gain = np.delete(start, one + 1), np.delete(gain, one + 1)
            size = size - 1
            one, head = one - np.arange(len(one)), np.cumsum(size) - size
            changed = np.concatenate([one, one[one > head] - 1])
            gain[changed] = offers(start, changed)
        place = np.sort(np.concatenate(done))
        end = np.append(place[1:], len(data))
        place, end = place[data[place] != STOP], end[data[place] != STOP]
        ids = found(place, end)
        # Characters without a piece of their own are spelled.
        size = np.where(ids < 0, end - place, 1)
        place, ids = ragged(place, size), np.repeat(ids, size)
        return np.where(ids < 0, self.bytes[data[place]], ids), np.searchsorted(place, first)

    def encode(self, data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, and where each text's ids start. A text that isn't empty gets a space before it."""
        full = np.flatnonzero(np.diff(texts) > 0)
        spaced = np.insert(data, texts[full], 0x20)
        start = texts[full] + np.arange(len(full))
        space = spaced == 0x20
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[start] = True
        begin = np.flatnonzero(opens)
        end = np.append(begin[1:], len(spaced))
        _, one, which = np.unique(keys_of(spaced, begin, end), return_index=True, return_inverse=True)
        size = end[one] - begin[one]
        batch = np.full(int(size.sum()) + len(one), STOP, np.uint8)
        first = np.cumsum(size + 1) - size - 1
        batch[ragged(first, size)] = spaced[ragged(begin[one], size)]
        ids, at = (self.join if self.merges else self.split)(batch, first)
        n = np.diff(np.append(at, len(ids)))
        out = ids[ragged(at[which], n[which])]
        before = np.concatenate([[0], np.cumsum(n[which])])
        row_start = np.insert(np.searchsorted(begin, start), len(start), len(begin))
        bounds = np.zeros(len(texts), np.int64)
        bounds[full + 1] = np.diff(before[row_start])
        return out, np.cumsum(bounds)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts, without the space put before each, and where each text starts."""
        length = self.length[ids]
        data = self.data[ragged(self.start[ids], length)]
        texts = np.concatenate([[0], np.cumsum(length)])[bounds]
        full = np.diff(texts) > 0
        return np.delete(data, texts[:-1][full]), texts - np.concatenate([[0], np.cumsum(full)])


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """All columns of `docs` and `ids`, the piece ids of the whole text; null and empty texts have none."""

    def coded(batches):
        codec = Codec(model_file)
        for batch in (part for whole in batches for part in slices(whole, size=1 << 20)):
            ids, bounds = codec.encode(*flat(batch["text"]))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "ids"])

    docs = docs.drop("ids")
    return docs.mapInArrow(coded, StructType([*docs.schema, StructField("ids", ArrayType(IntegerType()))]))


def decode(coded: DataFrame, model_file: str) -> DataFrame:
    """All columns of `coded`, with `text` spelled from `ids` (null: empty)."""

    def texts(batches):
        codec = Codec(model_file)
        for batch in batches:
            lists = batch["ids"].fill_null([])
            data, at = codec.decode(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]))
            text = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data.tobytes())).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, "text"])

    coded = coded.drop("text")
    return coded.mapInArrow(texts, StructType([*coded.schema, *StructType().add("text", "string")]))


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document, their number, and the text decoded from them."""
    small_batches(spark)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, model_path()), model_path()).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "text")
