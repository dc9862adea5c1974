"""Strings of 200 bytes or more that stand at several places in a corpus, found by a run-length index.

Every window of 200 bytes is assigned to its smallest 16-byte gram, so equal
windows have equal anchors, wherever they stand. Neighbouring windows with one
anchor make a segment. One exchange counts equal segments: a repeated segment is
settled. A unique one can hold a window of another only where the longer half of
what surrounds the anchor in that window is the same in both. One copy of each
segment with such a half in common goes into an index, so that a common phrase
alone sends nothing: the Burrows-Wheeler transform of the segments, held as
runs, with match lengths sampled at the ends of runs. Going through the text from
sample to sample gives each place's longest match with any other place. Where very
many segments share an anchor, as at the edge of a common header, keys of their
windows are compared instead, which are dealt out evenly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sellstar.llm.exchange import bucketed, deal, firsts, in_order, pack, pack_rising, small_batches, table, unpack, unpack_rising
from sellstar.llm.text import BASE, CODES, covered, flat, keys_of, mix, ragged, words

WINDOW = 200
GRAM = 16
# Segments of one anchor that go into an index together, at most.
LARGE = 512
# Bytes of the corpus whose unsettled segments one task gets, and the separate indexes it makes of them by their anchors.
CELL_BYTES = 16 << 20
INDEXES = 32
# Never part of UTF-8; ends each segment.
STOP = 0xFF


def grams(data: np.ndarray) -> np.ndarray:
    """A key for the 16 bytes from each place on."""
    keys, size = CODES[data], 1
    while size < GRAM:
        keys = keys[:-size] * np.uint64(pow(BASE, size, 2**64)) + keys[size:]
        size *= 2
    return mix(keys)


def least(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of the n values from each place on."""
    size = 1
    while size * 2 <= n:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (n - size)], values[n - size :]) if n > size else values


def segments(data: np.ndarray, texts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end, anchor key and place of the anchor of runs of windows with one anchor."""
    parts = []
    long = np.flatnonzero(np.diff(texts) >= window)
    for low, high in zip(texts[long].tolist(), texts[long + 1].tolist(), strict=True):
        keys = grams(data[low:high])
        ranked = (keys & ~np.uint64(0xFFFFFFFF)) | np.arange(len(keys), dtype=np.uint64)
        anchor = (least(ranked, window - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        parts.append((first + low, np.append(first[1:], len(anchor)) - 1 + window + low, keys[anchor[first]], anchor[first] + low))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def halves(data: np.ndarray, start: np.ndarray, end: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each segment's anchor with half a window's other bytes before it, and after it; 0 where the segment has fewer.

    Every window holds one of the two, so segments with a window in common have the same key on one side.
    """
    half = (window - GRAM + 1) // 2
    before, after = np.zeros(len(at), np.uint32), np.zeros(len(at), np.uint32)
    for keys, low, high in ((before, at - half, at + GRAM), (after, at, at + GRAM + half)):
        full = (low >= start) & (high <= end)
        keys[full] = np.maximum(keys_of(data, low[full], high[full]).astype(np.uint32), 1)
    return before, after


def in_common(group: np.ndarray, half: np.ndarray, unsettled: np.ndarray) -> np.ndarray:
    """Marks segments whose half another one of their group has too, where one of these is unsettled."""
    _, which, n = np.unique(group.astype(np.uint64) << np.uint64(32) | half, return_inverse=True, return_counts=True)
    return (half > 0) & (n > 1)[which] & (np.bincount(which, unsettled, len(n)) > 0)[which]


def heads(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as one big-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = padded.copy()
    for size in (1, 2, 4):
        out[:-size] = (out[:-size] << np.uint64(8 * size)) | out[size:]
    return out[: len(data)]


def longest_matches(data: np.ndarray, depth: int) -> np.ndarray:
    """For each place, how many bytes from it on also stand at another place; segments end with a stop byte.

    `depth` is at least the length of any segment.
    """
    n = len(data)
    order, levels, width, key = None, [], 8, heads(data)
    while True:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ranked[1:] != ranked[:-1]]))
        levels.append((width, rank))
        if width >= depth or rank[order[-1]] == n:
            break
        after = np.zeros(n, np.int64)
        after[: max(0, n - width)] = rank[width:]
        key = rank * (n + 1) + after
        width *= 2
    before = data[order - 1]
    # Ends of runs in the transform. A segment's first byte has no byte before it and so ends a run.
    ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == STOP)) + 1
    left, right = order[ends - 1], order[ends]
    a, b = left.copy(), right.copy()
    for width, rank in reversed(levels):
        inside = (a < n) & (b < n)
        same = np.zeros(len(a), bool)
        same[inside] = rank[a[inside]] == rank[b[inside]]
        a[same] += width
        b[same] += width
    going = np.ones(len(a), bool)
    for _ in range(7):
        going &= (a < n) & (b < n)
        going[going] = data[a[going]] == data[b[going]]
        a[going] += 1
        b[going] += 1
    # From a sampled place on, the match gets a byte shorter with each byte.
    reach = np.zeros(n, np.int64)
    np.maximum.at(reach, left, a)
    np.maximum.at(reach, right, b)
    reach = np.maximum.accumulate(reach)
    stops = np.flatnonzero(data == STOP)
    return np.minimum(reach, stops[np.searchsorted(stops, np.arange(n))]) - np.arange(n)


def repeated(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, text and `cut`, one row per row of `docs`.

    `cut` lists the stretches of UTF-8 bytes (start, end) that lie in a string of
    `window` bytes which also starts anywhere else, in any document; all its places
    are cut, the first as well. Null and empty texts have none. Repeated rows are
    copies of each other. Other columns are not returned.
    """
    buckets = bucketed(docs)
    shards = buckets.shards(buckets.size / 90)
    cells = max(12, buckets.size // CELL_BYTES)
    asked = "shard int, bucket int, anchors binary, before binary, after binary, keys binary, twice binary"
    told = "bucket int, part int, codes binary"
    sent = "cell int, bucket int, start binary, size binary, text binary, index binary, kind string"
    found = "bucket int, start binary, size binary"

    def distinct(rows):
        data, texts = flat(rows["text"])
        start, end, anchor, at = segments(data, texts, window)
        keys = keys_of(data, start, end)
        one, again = firsts(keys)
        order, cuts = deal(anchor[one], shards)
        return data, at, start, end, anchor, keys, np.isin(keys, keys[again]), one[order], cuts

    def ask(key, rows):
        data, at, start, end, anchor, keys, twice, one, cuts = distinct(in_order(rows))
        before, after = halves(data, start, end, at, window)
        spans = [(i, one[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
        return table(asked, [
            [i for i, _ in spans], [key[0].as_py()] * len(spans), [pack(anchor[o].astype(np.uint32)) for _, o in spans],
            [pack(before[o]) for _, o in spans], [pack(after[o]) for _, o in spans], [pack(keys[o]) for _, o in spans], [twice[o].tobytes() for _, o in spans],
        ])

    def count(key, rows):
        """Code 1: the segment repeats. Code 2: send its text, to be held against others with half a window in common. Code 4: send keys of its windows for that."""
        keys = [unpack(k.as_py(), np.uint64) for k in rows["keys"]]
        size = np.cumsum([len(k) for k in keys])
        joined = np.concatenate(keys)
        anchor, before, after = (np.concatenate([unpack(a.as_py(), np.uint32) for a in rows[c]]) for c in ("anchors", "before", "after"))
        twice = np.concatenate([np.frombuffer(t.as_py(), bool) for t in rows["twice"]])
        order = np.lexsort((joined, anchor))
        ranked, group = joined[order], anchor[order]
        new = np.ones(len(order), bool)
        new[1:] = (ranked[1:] != ranked[:-1]) | (group[1:] != group[:-1])
        heads = np.flatnonzero(new)
        n = np.diff(np.append(heads, len(order)))
        repeats = (n > 1) | np.logical_or.reduceat(twice[order], heads)
        each = order[heads]
        wanted = in_common(anchor[each], before[each], ~repeats) | in_common(anchor[each], after[each], ~repeats)
        _, which = np.unique(anchor[each], return_inverse=True)
        many = np.bincount(which, wanted)[which] > LARGE
        codes = np.zeros(len(order), np.uint8)
        codes[order] = np.repeat(repeats, n)
        codes[each] += np.where(wanted, np.where(many, 4, 2), 0).astype(np.uint8)
        return table(told, [rows["bucket"].to_pylist(), [key[0].as_py()] * len(keys), [c.tobytes() for c in np.split(codes, size[:-1])]])

    def send(key, rows, answers):
        data, _, start, end, anchor, keys, _, one, cuts = distinct(in_order(rows))
        codes = np.zeros(len(one), np.uint8)
        for part, own in zip(answers["part"].to_pylist(), answers["codes"], strict=True):
            codes[cuts[part] : cuts[part + 1]] = np.frombuffer(own.as_py(), np.uint8)
        done = np.isin(keys, keys[one[(codes & 1) > 0]])
        many = np.sort(one[(codes & 4) > 0])
        begin = ragged(start[many], end[many] - start[many] - window + 1)
        window_keys = keys_of(data, begin, begin + window)
        single, again = firsts(window_keys)
        # Windows that repeat within the bucket are settled; one of each is sent for the other buckets.
        here = begin[np.isin(window_keys, window_keys[again])]
        runs = words(covered(np.concatenate([start[done], here]), np.concatenate([end[done], here + window]), len(data)).view(np.uint8), np.array([0, len(data)]), np.arange(256) == 1)
        out = [[key[0].as_py() % cells, pack_rising(runs.start), pack((runs.end - runs.start).astype(np.uint32)), b"", b"", "done"]]
        order, cuts = deal(window_keys[single], cells)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if b > a:
                own = single[order[a:b]]
                out.append([i, pack_rising(begin[own]), b"", pack(window_keys[own]), b"", "keys"])
        wanted = one[(codes & 2) > 0]
        dealt = mix(anchor)
        order, cuts = deal(dealt[wanted], cells)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if b > a:
                own = np.sort(wanted[order[a:b]])
                size = end[own] - start[own]
                out.append([i, pack_rising(start[own]), pack(size.astype(np.uint32)), data[ragged(start[own], size)].tobytes(), (dealt[own] % np.uint64(INDEXES)).astype(np.uint8).tobytes(), "text"])
        cell, *rest = zip(*out, strict=True)
        return table(sent, [cell, [key[0].as_py()] * len(out), *rest])

    def match(rows):
        out = [[r["bucket"], r["start"], r["size"]] for r in rows.filter(pa.compute.equal(rows["kind"], "done")).to_pylist()]
        keyed = rows.filter(pa.compute.equal(rows["kind"], "keys")).to_pylist()
        if keyed:
            keys = [unpack(r["text"], np.uint64) for r in keyed]
            _, which, n = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
            for r, twice in zip(keyed, np.split((n > 1)[which], np.cumsum([len(k) for k in keys])[:-1]), strict=True):
                if twice.any():
                    out.append([r["bucket"], pack(unpack_rising(r["start"])[twice].astype(np.uint32)), None])
        rows = rows.filter(pa.compute.equal(rows["kind"], "text")).to_pylist()
        if rows:
            start = [unpack_rising(r["start"]) for r in rows]
            row, start = np.repeat(np.arange(len(rows)), [len(x) for x in start]), np.concatenate(start)
            size = np.concatenate([unpack(r["size"], np.uint32) for r in rows]).astype(np.int64)
            text, begin = np.frombuffer(b"".join(r["text"] for r in rows), np.uint8), np.cumsum(size) - size
            index = np.frombuffer(b"".join(r["index"] for r in rows), np.uint8)
            hits = []
            for own in (np.flatnonzero(index == i) for i in np.unique(index)):
                first = np.cumsum(size[own] + 1) - size[own] - 1
                data = np.full(first[-1] + size[own[-1]] + 1, STOP, np.uint8)
                data[ragged(first, size[own])] = text[ragged(begin[own], size[own])]
                long = np.flatnonzero(longest_matches(data, 2 * window) >= window)
                segment = np.searchsorted(first, long, "right") - 1
                hits.append((row[own[segment]], start[own[segment]] + long - first[segment]))
            asker, at = (np.concatenate(column) for column in zip(*hits, strict=True))
            order = np.lexsort((at, asker))
            cuts = np.searchsorted(asker[order], np.arange(len(rows) + 1))
            out += [[r["bucket"], pack(at[order[a:b]].astype(np.uint32)), None] for r, a, b in zip(rows, cuts, cuts[1:], strict=False) if b > a]
        return table(found, list(zip(*out, strict=True)) if out else [[], [], []])

    def finish(key, rows, answers):
        rows = in_order(rows)
        data, texts = flat(rows["text"])
        start, end = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at, size in zip(answers["start"].to_pylist(), answers["size"].to_pylist(), strict=True):
            start.append(unpack(at, np.uint32).astype(np.int64) if size is None else unpack_rising(at))
            end.append(start[-1] + (window if size is None else unpack(size, np.uint32)))
        cut = words(covered(np.concatenate(start), np.concatenate(end), len(data)).view(np.uint8), texts, np.arange(256) == 1)
        shift = np.repeat(texts[:-1], np.diff(cut.first))
        spans = pa.StructArray.from_arrays([pa.array((x - shift).astype(np.int32)) for x in (cut.start, cut.end)], ["start", "end"])
        return pa.table({"doc_id": rows["doc_id"], "text": rows["text"], "cut": pa.ListArray.from_arrays(pa.array(cut.first.astype(np.int32)), spans)})

    grouped = buckets.docs.groupBy("bucket")
    answers = grouped.applyInArrow(ask, asked).groupBy("shard").applyInArrow(count, told)
    texts = grouped.cogroup(answers.groupBy("bucket")).applyInArrow(send, sent)
    matches = texts.groupBy("cell").applyInArrow(match, found)
    return grouped.cogroup(matches.groupBy("bucket")).applyInArrow(finish, "doc_id long, text string, cut array<struct<start: int, end: int>>")


def digests(strings: DataFrame) -> DataFrame:
    """doc_id, bytes of the text, bytes and stretches removed, and the SHA-256 of the bytes left."""

    def hashed(batches):
        for batch in batches:
            rows = []
            for text, cut in zip(batch["text"], batch["cut"], strict=True):
                data, cut, at, left = (text.as_py() or "").encode(), cut.as_py(), 0, hashlib.sha256()
                for span in cut:
                    left.update(data[at : span["start"]])
                    at = span["end"]
                left.update(data[at:])
                rows.append((len(data), sum(s["end"] - s["start"] for s in cut), len(cut), left.hexdigest()))
            columns = zip(*rows, strict=True) if rows else [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True)]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return strings.mapInArrow(hashed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of every document that stand in a repeated string of 200 bytes or more, and a digest of the rest."""
    small_batches(spark)
    return digests(repeated(spark.read.parquet(f"{base_dir}/documents.parquet")))
