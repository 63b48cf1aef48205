"""Token alignment against a version that encodes whole texts and compares every pair of tokens."""

from __future__ import annotations

import os
import tracemalloc
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import token_alignment
from tidemark.llm.queries import byte_tokenizer, piece_tokenizer


def made_up_texts() -> list[str | None]:
    return [
        None, "", " ", "a", " two  spaces\n\n and\tmore ", "It's 1,234.5 naïve façade; don't (you) think?", "日本語 текст 😀 é", "<|endoftext|> <s> </s> <unk>",
        "a ▁ sign that one side takes for a space", "x" * 3000, "same words same words", "same words same words", "Zürich\r\nNL\x00 zero \x85 　wide", "word " * 4000,
    ]


def spans(own: list[bytes], ids: list[int]) -> list[tuple[int, int, int]]:
    ends = np.cumsum([0, *(len(own[i]) for i in ids)]).tolist()
    return list(zip(ids, ends, ends[1:]))


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 40])
def test_alignment_equals_comparing_all_tokens(spark, monkeypatch, frequent):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    monkeypatch.setattr(token_alignment, "COUNTED", 50)
    a_side, b_side = Tokenizer.from_file(byte_tokenizer()), SentencePieceProcessor(model_file=piece_tokenizer())
    a_side.encode_special_tokens = True
    own_a, own_b = token_alignment.tables_of(byte_tokenizer())[1], token_alignment.tables_of(piece_tokenizer())[1]
    texts = made_up_texts()
    links, wanted = Counter(), []
    for text in texts:
        a = spans(own_a, a_side.encode(f" {text}", add_special_tokens=False).ids) if text else []
        b = spans(own_b, b_side.encode(text)) if text else []
        if text and not b"".join(own_a[i] for i, *_ in a) == f" {text}".encode() == b"".join(own_b[i] for i, *_ in b):
            a = b = []
        cuts = sorted({0} | {e for *_, e in a} & {e for *_, e in b})
        inside = lambda side, i, j: ",".join(str(t) for t, s, e in side if i <= s and e <= j)
        groups = ";".join(f"{inside(a, i, j)}|{inside(b, i, j)}" for i, j in zip(cuts, cuts[1:]))
        own = Counter((x, y) for x, s, e in a for y, t, f in (b if len(a) < 2000 else [z for z in b if z[1] < e and z[2] > s]) if s < f and t < e)
        links += own
        wanted.append((len(a), len(b), len(cuts) - 1, own.total(), own, sha256(groups.encode()).hexdigest() if a else ""))
    best = Counter()
    for (_, y), n in links.items():
        best[y] = max(best[y], n)

    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, n_a int").repartition(3)
    rows = {r.doc_id: r for r in token_alignment.align_tokens(df, byte_tokenizer(), piece_tokenizer()).collect()}
    assert len(rows) == len(texts)
    for i, (n_a, n_b, n_groups, n_links, own, digest) in enumerate(wanted):
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == (n_a, n_b, n_groups, n_links, digest), texts[i]
        assert r.count_sum == sum(n * links[p] for p, n in own.items())
        assert r.n_best == sum(n for p, n in own.items() if links[p] == best[p[1]])
        pairs = np.frombuffer(r.links, "<i8")
        assert Counter(zip((pairs // len(own_b)).tolist(), (pairs % len(own_b)).tolist())) == own
    assert wanted[8][0] == 0 < wanted[7][0]


def test_words_that_come_again_are_aligned_once(monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 100)
    aligner, aligned = token_alignment.Aligner(byte_tokenizer(), piece_tokenizer()), Counter()
    align = aligner.align
    monkeypatch.setattr(aligner, "align", lambda new: aligned.update(new) or align(new))
    usual = [f"usual{i}" for i in range(40)]
    for i in range(24):
        rare = [f"rare{i}x{j}" for j in range(30)]
        aligner.of_texts([" ".join(usual[i % 2 :: 2] + rare)])  # half of the usual words are missing each time
    assert {aligned[w] for w in usual} == {1}


def test_counting_links_takes_little_memory_whatever_a_batch_holds():
    """Made-up links: 500 documents with 16,000 each, 64 MB in one batch."""
    links = [(np.arange(16_000) * 7 + i).astype("<i8") % 50_000 for i in range(500)]
    batch = pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in links], pa.binary())], ["links"])
    pairs, n = np.unique(np.concatenate(links), return_counts=True)
    tracemalloc.start()
    found = list(token_alignment.counted_links([batch]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    counts = Counter()
    for part in found:
        for pair, times in zip(*(c.to_pylist() for c in part.columns)):
            counts[pair] += times
    assert counts == dict(zip(pairs.tolist(), n.tolist()))
    assert most < 64e6


def test_empty_table_and_other_tokenizers(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_alignment.align_tokens(empty, byte_tokenizer(), piece_tokenizer()).count() == 0
    with pytest.raises(ValueError):
        token_alignment.tables_of(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
