"""Aligned tokens against a plain comparison of both libraries' tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from sellstar.llm import token_alignment
from sellstar.llm.exchange import small_batches

FILES = [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_of(text, a, b):
    """Pairs of lists of ids, for a text with tokens."""
    own = b" " + text.encode()
    visible = {c: i for i, c in zip([*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)],
                                    map(chr, [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]), strict=True)}
    hidden = [i for i in range(256) if i not in visible.values()]
    visible |= {chr(256 + n): i for n, i in enumerate(hidden)}
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    bytes_a = [bytes(visible[c] for c in a.id_to_token(i)) for i in ids_a]
    ids_b = b.encode(text)
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if b"".join(bytes_a) != own or b"".join(bytes_b) != own:
        return []
    ends = [[sum(map(len, x[: i + 1])) for i in range(len(x))] for x in (bytes_a, bytes_b)]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    return [tuple([i for i, e in zip(ids, end, strict=True) if low < e <= high] for ids, end in zip((ids_a, ids_b), ends, strict=True))
            for low, high in zip([0, *cuts], cuts)]


def brute(rows):
    a = tokenizers.Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    found = [(i, groups_of(text, a, b) if text else []) for i, text in rows]
    links = [[(x, y) for g in groups for x in g[0] for y in g[1]] for _, groups in found]
    count = Counter(pair for own in links for pair in set(own))
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    out = Counter()
    for (i, groups), own in zip(found, links, strict=True):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out[i, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(own), sum(count[p] == highest[p[0]] for p in own),
            sum(count[p] for p in own), hashlib.sha256(text.encode()).hexdigest() if groups else ""] += 1
    return out


# Texts invented for the test: spelled-out special tokens, unusual spaces, scripts, and long runs.
ODD = [
    "<|endoftext|> </s> <s> <unk> <0x41>", "  two  spaces  ", " ", "\n", "a\tb\r\nc", "漢字かな交じり文", "naïve ﬁ ½ ①", "👩‍👩‍👧 🇧🇷", "▁ literal mark", "á é", "\x00\x01",
    "a" * 1500, " " * 700 + "x", "=-" * 400, "don't DON'T", "　wide space",
]


def test_alignment(spark, docs, monkeypatch):
    small_batches(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect() if len(r.text or "") < 8000]
    rows += [(1000 + i, t) for i, t in enumerate(ODD)]
    table = spark.createDataFrame([(*r, 1, "own") for r in rows], "doc_id long, text string, n_a int, slice string").repartition(3)
    found = Counter(tuple(r) for r in token_alignment.align_tokens(table, *FILES).collect())
    assert found == brute(rows)


def test_forgotten_windows_change_nothing(monkeypatch):
    a, b = token_alignment.byte_level(FILES[0]), token_alignment.sentence_pieces(FILES[1])
    windows = token_alignment.Windows(a, b)
    first = token_alignment.align(ODD, a, b, windows)
    monkeypatch.setattr(token_alignment, "REMEMBERED", 0)
    again = token_alignment.align(ODD, a, b, windows)
    assert first.documents["groups_sha256"] == again.documents["groups_sha256"]
    assert (first.pairs == again.pairs).all() and (first.times == again.times).all()


def test_a_million_blanks():
    a, b = token_alignment.byte_level(FILES[0]), token_alignment.sentence_pieces(FILES[1])
    found = token_alignment.align([" " * 1_000_000 + "x"], a, b, token_alignment.Windows(a, b))
    assert found.documents["n_a"][0] > 1 and found.documents["n_links"][0] == found.times.sum()


@pytest.mark.parametrize("texts", [[], [None], ["", None]])
def test_nothing_to_align(spark, texts):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(tuple(r) for r in token_alignment.align_tokens(table, *FILES).collect()) == [(i, 0, 0, 0, 0, 0, 0, "") for i in range(len(texts))]
