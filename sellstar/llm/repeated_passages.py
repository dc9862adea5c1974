"""Passages that repeat between or within documents, found by fixed-block anchors.

Every document is cut into reference blocks of ten words that don't overlap, and
every run of ten words, at any place, probes them. A repeat of 20 words holds at
least one whole block wherever it starts, so places without a hit are done. Around
the hits, runs are extended to 20 words and matched exactly; runs that overlap or
touch make up the maximal repeats. The first occurrence in order of doc_id and
place stays.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellstar.llm.exchange import bucketed, deal, firsts, in_order, pack, pack_rising, table, unpack, unpack_rising
from sellstar.llm.text import SPACED, Words, covered, flat, room, runs, slices, word_keys, words

WINDOW = 20
LAST = np.iinfo(np.int64).max
WORD = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+$")


def keyed(rows: pa.Table) -> tuple[Words, np.ndarray]:
    found = words(*flat(rows["text"]), SPACED)
    return found, word_keys(found)


def probes(found: Words, keys: np.ndarray, block: int, shards: int):
    """By shard, the distinct keys of all runs of `block` words in a bucket, and which of them are reference blocks."""
    rolled = runs(keys, block)
    inside = room(found.first, block)
    place = np.arange(len(rolled)) - np.repeat(found.first[:-1], np.diff(found.first))[: len(rolled)]
    own, code = np.unique(rolled[inside], return_inverse=True)
    is_block = np.zeros(len(own), bool)
    is_block[code[place[inside] % block == 0]] = True
    twice = np.bincount(code, minlength=len(own)) > 1
    order, cuts = deal(own, shards)
    return rolled, inside, own[order], is_block[order], twice[order], cuts


def repeated(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """All columns of `docs`, n_words and `cut`, one row per row.

    `cut` lists the stretches of words (start, end) that lie in a run of `window`
    words which also starts earlier: in a document with a smaller doc_id, or before
    it in the same one. Null ids come last; rows with one id follow each other in a
    fixed order, so of repeated rows one stays whole. Null and empty texts have no
    words. Columns of `docs` named bucket, n_words or cut are replaced.
    """
    block = (window + 1) // 2
    docs = docs.drop("bucket", "n_words", "cut")
    more = [c for c in docs.columns if c not in ("doc_id", "text")]
    buckets = bucketed(docs, *more)
    shards = buckets.shards(buckets.size / 8)
    asked = "shard int, bucket int, keys binary, flags binary"
    hit = "bucket int, part int, live binary"
    claim = "shard int, bucket int, keys binary, docs binary, places binary, at binary"
    answer = "bucket int, at binary"

    def ask(key, rows):
        _, _, own, is_block, twice, cuts = probes(*keyed(in_order(rows)), block, shards)
        flags = is_block.astype(np.uint8) + 2 * twice.astype(np.uint8)
        # 32 bits within a shard; a rare false hit is sorted out by the exact match.
        low = own.astype(np.uint32)
        spans = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
        return table(asked, [[i for i, _, _ in spans], [key[0].as_py()] * len(spans), [pack(low[a:b]) for _, a, b in spans], [flags[a:b].tobytes() for _, a, b in spans]])

    def meet(key, rows):
        keys = [unpack(k.as_py(), np.uint32) for k in rows["keys"]]
        flags = np.concatenate([np.frombuffer(f.as_py(), np.uint8) for f in rows["flags"]])
        size = [len(k) for k in keys]
        joined = np.concatenate(keys)
        order = np.argsort(joined)
        heads = np.flatnonzero(np.diff(joined[order], prepend=joined[order[0]] ^ 1))
        blocks = np.bitwise_or.reduceat(flags[order], heads)
        n = np.diff(np.append(heads, len(joined)))
        live = np.empty(len(joined), bool)
        live[order] = np.repeat(((blocks & 1) > 0) & ((n > 1) | ((blocks & 2) > 0)), n)
        parts = np.split(live, np.cumsum(size)[:-1])
        return table(hit, [rows["bucket"].to_pylist(), [key[0].as_py()] * len(parts), [np.packbits(p).tobytes() for p in parts]])

    def extend(key, rows, hits):
        rows = in_order(rows)
        found, keys = keyed(rows)
        rolled, inside, own, _, _, cuts = probes(found, keys, block, shards)
        live = np.zeros(len(own), bool)
        for part, bits in zip(hits["part"].to_pylist(), hits["live"], strict=True):
            a, b = cuts[part], cuts[part + 1]
            live[a:b] = np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=b - a)
        near = np.flatnonzero(inside & np.isin(rolled, own[live]))
        # Runs of the full length that hold a hit, by their first occurrence here.
        full = runs(keys, window)
        wanted = covered(np.maximum(near - (window - block), 0), near + 1, len(keys))[: len(full)] & room(found.first, window)
        at = np.flatnonzero(wanted)
        at = at[firsts(full[at])[0]]
        doc = np.searchsorted(found.first, at, "right") - 1
        ids = rows["doc_id"].fill_null(LAST).to_numpy()[doc]
        order, cuts = deal(full[at], shards)
        spans = [(i, order[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
        return table(claim, [
            [i for i, _ in spans], [key[0].as_py()] * len(spans), [pack(full[at[o]]) for _, o in spans], [pack(ids[o]) for _, o in spans],
            [pack((at - found.first[doc])[o].astype(np.uint32)) for _, o in spans], [pack_rising(at[o]) for _, o in spans],
        ])

    def settle(key, rows):
        parts = {name: [unpack(v.as_py(), kind) for v in rows[name]] for name, kind in (("keys", np.uint64), ("docs", np.int64), ("places", np.uint32))}
        joined = {name: np.concatenate(own) for name, own in parts.items()}
        size = [len(k) for k in parts["keys"]]
        bucket = np.repeat(rows["bucket"].to_numpy(), size)
        # Rows that share an id are told apart by bucket.
        order = np.lexsort((joined["places"], bucket, joined["docs"], joined["keys"]))
        ranked = joined["keys"][order]
        later = np.zeros(len(order), bool)
        later[order[1:][ranked[1:] == ranked[:-1]]] = True
        out = [pack_rising(unpack_rising(at.as_py())[own]) for at, own in zip(rows["at"], np.split(later, np.cumsum(size)[:-1]), strict=True)]
        return table(answer, [rows["bucket"].to_pylist(), out])

    def finish(key, rows, answers):
        rows = in_order(rows)
        found, keys = keyed(rows)
        full = runs(keys, window)
        valid = np.flatnonzero(room(found.first, window))
        later = valid[firsts(full[valid])[1]]
        elsewhere = [unpack_rising(at.as_py()) for at in answers["at"]]
        start = np.concatenate([later, *elsewhere])
        cut = words(covered(start, start + window, len(keys)).view(np.uint8), found.first, np.arange(256) == 1)
        shift = np.repeat(found.first[:-1], np.diff(cut.first))
        spans = pa.StructArray.from_arrays([pa.array((x - shift).astype(np.int32)) for x in (cut.start, cut.end)], ["start", "end"])
        rows = rows.drop_columns("bucket").append_column("n_words", pa.array(np.diff(found.first), pa.int64()))
        return rows.append_column("cut", pa.ListArray.from_arrays(pa.array(cut.first.astype(np.int32)), spans))

    schema = StructType([*buckets.docs.drop("bucket").schema, *StructType.fromDDL("n_words long, cut array<struct<start: int, end: int>>")])
    grouped = buckets.docs.groupBy("bucket")
    hits = grouped.applyInArrow(ask, asked).groupBy("shard").applyInArrow(meet, hit)
    claims = grouped.cogroup(hits.groupBy("bucket")).applyInArrow(extend, claim)
    answers = claims.groupBy("shard").applyInArrow(settle, answer)
    return grouped.cogroup(answers.groupBy("bucket")).applyInArrow(finish, schema)


def kept_words(text: str | None, cut: list[dict]) -> list[bytes]:
    found = (text or "").encode().split()
    for span in reversed(cut):
        del found[span["start"] : span["end"]]
    return found


def without_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with repeated passages taken out of the texts; white space before words that stay is kept.

    All columns stay, and n_chars, if there is one, follows the text. Documents of which
    no word is left are dropped; those that had none before are not.
    """

    def cleared(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            texts = batch["text"].to_pylist()
            for i, cut in enumerate(batch["cut"].to_pylist()):
                if cut:
                    # Each word with the white space before it; the last part has what follows all words.
                    parts = WORD.findall(texts[i])
                    for span in reversed(cut):
                        del parts[span["start"] : span["end"]]
                    texts[i] = "".join(parts).lstrip(" \t\n\r\v\f")
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    found = repeated(docs).where("n_words = 0 OR n_words > aggregate(cut, 0, (n, c) -> n + c.end - c.start)")
    out = found.mapInArrow(cleared, found.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select([c for c in docs.columns if c in out.columns])


def digests(passages: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the SHA-256 of the words left, joined by single spaces."""

    def hashed(batches):
        for batch in batches:
            out = [hashlib.sha256(b" ".join(kept_words(text.as_py(), cut.as_py()))).hexdigest() for text, cut in zip(batch["text"], batch["cut"], strict=True)]
            removed = [sum(s["end"] - s["start"] for s in cut.as_py()) for cut in batch["cut"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_words"], pa.array(removed, pa.int64()), pa.array(out)], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return passages.mapInArrow(hashed, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def document_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of 20 words or more, and a digest of the rest."""
    return digests(repeated(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")))
