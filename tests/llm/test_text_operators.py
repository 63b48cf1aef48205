"""Operators on documents against brute-force versions, over small made-up rows with odd cases."""

from __future__ import annotations

import os
import random
import re
import sys
import tracemalloc
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from tests.conftest import data_root
from tidemark.llm import language_id, mixing, packing, pseudonyms, shingle_join, token_counts, toxicity, words
from tidemark.llm.queries import word_tokenizer

SCHEMA = "doc_id bigint, text string, lang string, source string, size string"


def made_up_documents() -> list[tuple]:
    """Random words, copies, near copies, long, short, empty and null texts; `size` clashes with a result's name."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeghiklmnorstu") for _ in range(rng.randint(1, 9)))
    rows = []
    for i in range(60):
        words = [word() for _ in range(rng.choice([1, 3, 5, 8, 12, 40, 200]))]
        rows.append((i, " ".join(words), "en", f"s{i % 4}", "x"))
        if i % 3 == 0:
            words[rng.randrange(len(words))] = word()
            rows.append((100 + i, "\n".join(words).upper(), "en", None, "x"))
    rows += [(200, rows[0][1], "en", "s0", None), (201, None, None, None, None), (202, "", "en", "s1", ""), (203, " \t\n", "en", "s1", "")]
    rows += [(204, "It's Été, ÉTÉ… 日本 <|endoftext|> x" + "y" * 300, "fr", "s9", ""), (205, " ".join(word() for _ in range(6000)), "en", "s0", "")]
    return [*rows, rows[1]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(word_tokenizer())


def test_packing_keeps_every_token_once(docs, tokenizer):
    pieces = packing.pack_documents(docs, word_tokenizer(), window=256).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        found[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    texts = Counter((r[0], r[1]) for r in made_up_documents())
    for (doc_id, text), copies in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert sorted(x for _, part in found[doc_id] for x in part) == sorted(ids * copies)
        if copies == 1:
            assert [x for _, part in sorted(found[doc_id]) for x in part] == ids
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


@pytest.mark.skipif(sys.platform != "linux", reason="memory is read from /proc")
def test_encoded_words_leave_no_memory_behind():
    """The next stage in the same process needs the memory for itself."""
    held_mb = lambda: int(re.search(r"Pss_Anon:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) / 1024
    made_up = random.Random(3)
    texts = [" ".join(f"{made_up.getrandbits(40):x}" for _ in range(1000)) for _ in range(300)]
    words.load_tokenizer(word_tokenizer())
    words.forget_words()
    before = held_mb()
    ids = words.word_encoder(word_tokenizer()).encode(texts)
    most = held_mb()
    words.forget_words()
    assert len(ids) == 300 and most - before > 50
    assert held_mb() - before < 0.35 * (most - before)


def test_encoding_holds_each_distinct_word_once(tokenizer):
    encoder = words.WordEncoder(word_tokenizer())
    text = "some words come again, " * 250_000
    encoder.encode(["warm up"])
    tracemalloc.start()
    ids = encoder.encode([text, None, "Again"])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    wanted = [tokenizer.encode(t, add_special_tokens=False).ids for t in ("some words come again,", "", "Again")]
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [wanted[0] * 250_000, *wanted[1:]]
    assert most < 6 * len(text)


def test_neighbours_are_the_best_by_all_tokens():
    rng = np.random.default_rng(2)
    ids = [np.minimum(rng.zipf(1.3, rng.integers(20, 300)), 999).astype("<u4") for _ in range(300)]
    n = np.bincount(np.concatenate([np.unique(x) for x in ids]), minlength=1000)
    idf = np.log1p((300 - n + 0.5) / (n + 0.5)).astype(np.float32)
    shard = packing.Shard(ids, idf)
    tf = np.array([np.bincount(x, minlength=1000) for x in ids])
    length = tf.sum(1, keepdims=True)
    weight = idf * tf * (packing.K1 + 1) / (tf + packing.K1 * (1 - packing.B + packing.B * length / length.mean()))
    free = np.ones(300, bool)
    for seed in range(0, 60, 3):
        free[seed] = shard.free[seed] = False
        score = np.where(free, weight[:, np.unique(ids[seed])].sum(1), 0)
        best = np.sort(score)[::-1][: packing.AT_ONCE]
        found = shard.neighbours(seed)
        assert score[found] == pytest.approx(best[best > 0], rel=1e-4)
        free[found[:10]] = shard.free[found[:10]] = False


def test_prefix_counts_equal_encoding_each_prefix(spark, docs, tokenizer):
    counted = token_counts.count_prefix_tokens(docs.where("doc_id <> 205"), word_tokenizer())
    texts = {r[0]: r[1] or "" for r in made_up_documents()}
    cut = counted.select(
        "*", token_counts.longest_prefix("prefix_tokens", 7).alias("cut"), token_counts.tokens_before("prefix_tokens", 9).alias("at_9")
    )
    n = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    for r in cut.collect():
        text = texts[r.doc_id]
        counts = np.frombuffer(r.prefix_tokens, "<u4").tolist()
        assert counts == [n(text[:i]) for i in range(1, len(text) + 1)]
        assert (r.n_bytes, r.n_tokens, r.at_9) == (len(text.encode()), n(text), n(text[:9]))
        assert r.cut == max([i for i in range(len(text) + 1) if n(text[:i]) <= 7], default=0)


def test_words_that_come_again_are_counted_once(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_PIECES", 100)
    counter, learned = token_counts.PrefixTokens(word_tokenizer()), Counter()
    learn = counter.learn
    monkeypatch.setattr(counter, "learn", lambda new: learned.update(new := list(new)) or learn(new))
    usual = [f"usual{a}{b}" for a in "abcdef" for b in "abcdef"]
    for i in range(12):
        rare = [f"rare{chr(97 + i)}{a}{b}" for a in "abcdef" for b in "abcdef"]
        found = counter.of_texts([" ".join(usual + rare), "", " "])
        assert [len(x) for x in found] == [len(" ".join(usual + rare)), 0, 1]
    assert {learned[w] for w in usual} == {1}


def test_mixing_reaches_the_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    words = lambda t: len((t or "").encode().split())
    sizes = Counter()
    for r in made_up_documents():
        sizes[r[3]] += words(r[1])
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    target, capped = {}, set()
    while True:  # share, cap, share the excess again
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        target = {s: 3 * sizes[s] if s in capped else left * weight[s] / sum(weight[x] for x in names if x not in capped) for s in names}
        over = {s for s in names if target[s] > 3 * sizes[s] + 1e-9}
        if not over:
            break
        capped |= over
    taken = Counter()
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= r.taken <= 3 * r.size and r.size == words(r.text)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)
    repeated = mixing.repeated_documents(mixing.mix_sources(docs)).collect()
    assert sum(words(r.text) for r in repeated) == sum(taken.values())


def test_targets_equal_their_sql(spark):
    import duckdb

    root = data_root("sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{root}/documents.parquet')")
    wanted = {s: (n, pytest.approx(t)) for s, n, t in con.execute(mixing.TARGETS_SQL).fetchall()}
    mixed = mixing.mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
    assert {r[0]: (r[1], r[2]) for r in mixed.select("source", "source_size", "target").distinct().collect()} == wanted


@pytest.mark.parametrize("words,similarity,small", [(1, Fraction(3, 5), 30), (4, Fraction(85, 100), 1), (2, Fraction(4, 5), None)])
def test_shingle_join_equals_comparing_all_pairs(docs, words, similarity, small):
    linked = shingle_join.link_documents(docs, words, similarity, small).collect()
    sets = {}
    for doc_id, text, *_ in made_up_documents():
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) and sets[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in linked} == {(i, len(sets[i]), group[i]) for i in sets}
    assert len(linked) == len(made_up_documents())


def test_shingle_join_by_hubs_equals_comparing_all_pairs(docs, monkeypatch):
    monkeypatch.setattr(shingle_join, "FEW", 1)
    test_shingle_join_equals_comparing_all_pairs(docs, 1, Fraction(3, 5), 30)


def test_unrelated_sets_with_different_numbers_of_bits_are_no_candidates(spark):
    sizes = [shingle_join.SHORT - 20, shingle_join.SHORT + 20, 2 * shingle_join.SHORT - 20, 2 * shingle_join.SHORT + 20]
    rows = [(i, " ".join(f"{word}{j}" for j in range(n))) for i, (n, word) in enumerate((n, word) for n in sizes for word in "ab")]
    keys = shingle_join.Keys(Fraction(4, 5), np.zeros(shingle_join.COUNTERS, np.uint8), 30)
    sets = shingle_join.described(spark.createDataFrame(rows, "doc_id bigint, text string"), 1, keys)
    sets = shingle_join.stored(sets, "sets")
    pairs = sets.alias("a").join(sets.alias("b"), shingle_join.may_link("a", "b", Fraction(4, 5)))
    found = {(r[0], r[1]) for r in pairs.select("a.doc_id", "b.doc_id").collect()}
    near = lambda i, j: i % 2 == j % 2 and i // 4 == j // 4  # the same words, but for 40
    assert found == {(i, j) for i in range(8) for j in range(8) if near(i, j)}


def test_copies_link_across_the_size_at_which_sets_carry_more_bits(spark):
    words = [f"w{i}" for i in range(shingle_join.SHORT + 20)]
    other = [f"v{i}" for i in range(shingle_join.SHORT + 20)]
    texts = [words, words[:-30], words[:-10], words[5:], other, other[:-40], words[:400] + other[:400]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.link_documents(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 4, 6: 6}


def test_whole_sets_are_compared_once_for_each_near_copy_not_for_each_pair(spark, monkeypatch):
    compared, verified = [], shingle_join.verified
    monkeypatch.setattr(shingle_join, "verified", lambda pairs, *rest: compared.append(pairs.distinct().count()) or verified(pairs, *rest))
    text = lambda i: " ".join(f"w{j}" if j != 9 * i else "other" for j in range(400))
    docs = spark.createDataFrame([(i, text(i)) for i in range(20)], "doc_id bigint, text string")
    assert {r.component_id for r in shingle_join.link_documents(docs).collect()} == {0}
    assert sum(compared) <= 20  # there are 190 pairs


def test_near_copies_are_told_apart_by_text(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(30))
    rows = [(1, text("a")), (1, text("b")), (2, text("a")), (None, text("c")), (None, text("c")), (3, None), (4, "")]
    df = spark.createDataFrame([(*r, "en", "s", 0) for r in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.drop_near_copies(spark, df, "").collect()
    assert sorted(r.text or "" for r in kept) == ["", "", text("a"), text("b"), text("c")]


def test_pseudonyms_keep_formats_and_links(spark):
    # All personal data here is made up for the test.
    card, other = "4539 1488 0343 6467", "4539148803436467"
    text = f"Card {card}, born 1984-02-29, mail jo.doe@example.org, from 10.1.2.3, call +1 (212) 555-0199; not 1234567890123456 or 999.1.1.1."
    rows = [(1, text, 7), (2, f"again {other}", 7), (3, None, 7), (4, "", 7), (5, "nothing here", 7)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, replaced int")
    out = {r.doc_id: r for r in pseudonyms.pseudonymize(df, "key").collect()}
    assert [out[i].replaced for i in range(1, 6)] == [5, 1, 0, 0, 0]
    assert (out[3].text, out[4].text, out[5].text) == (None, "", "nothing here")
    for value in (card, "1984-02-29", "jo.doe@", "10.1.2.3", "555-0199"):
        assert value not in out[1].text
    assert "1234567890123456" in out[1].text and "999.1.1.1" in out[1].text
    new = out[1].text[5:24]
    assert new.replace(" ", "") == out[2].text.split()[1]
    assert pseudonyms.check_digit(new.replace(" ", "")[:-1]) == int(new[-1])
    exchange = pseudonyms.Pseudonymizer(b"key")
    assert sorted(exchange.permuted(i, 1000, "x") for i in range(1000)) == list(range(1000))


def test_values_beside_other_numbers_are_exchanged():
    # All personal data here is made up for the test.
    names = pseudonyms.Pseudonymizer(b"key")
    phones = ["+1 (212) 555-0199", "+44 20 7946 0958", "+358 40 1234 567"]
    cards = ["4539148803436467", "4539 1488 0343 6467", "3782 822463 10005"]
    values = [*phones, *cards, "190.137.223.204", "10.1.2.3", "1984-02-29", "jo.doe@example.org"]
    alone = {v: names.replace(v)[0] for v in values}
    assert all(new != v for v, new in alone.items())
    for a in values:
        for b in values:
            assert names.replace(f"x {a} {b} y") == (f"x {alone[a]} {alone[b]} y", 2)
    for card in cards:
        for number in ("12", "123", "7"):
            assert names.replace(f"{card} {number}") == (f"{alone[card]} {number}", 1)
            assert names.replace(f"{number} {card}") == (f"{number} {alone[card]}", 1)
    assert names.replace(f"{phones[0]} 2024") == (f"{alone[phones[0]]} 2024", 1)
    assert names.replace(f"{phones[1]} 2024") == (f"{alone[phones[1]]} 2024", 1)


def test_spellings_of_one_value_share_a_pseudonym():
    # All personal data here is made up for the test.
    names = pseudonyms.Pseudonymizer(b"key")
    digits = lambda text: "".join(c for c in names.replace(text)[0] if c.isdigit())
    assert digits("+12125550199") == digits("+1 (212) 555-0199") == "1" + digits("(212) 555-0199") != "12125550199"
    assert digits("+358401234567") == digits("+358 40 1234 567") and digits("+358401234567").startswith("358")
    day, month, year = names.replace("29.02.1984")[0].split(".")
    assert names.replace("02/29/1984")[0] == f"{month}/{day}/{year}"
    assert names.replace("29.2.1984")[0] == f"{int(day)}.{int(month)}.{year}"
    assert names.replace("1984-02-29")[0] == f"{year}-{month}-{day}"
    assert names.replace("31.2.1984") == ("31.2.1984", 0)
    short = {names.replace(f"{c}@example.org")[0] for c in "abcdefghijklmnopqrstuvwxyz"}
    assert len(short) == 26 and all(len(x) == 18 for x in short)


def test_pseudonyms_need_a_key(spark):
    with pytest.raises(ValueError):
        pseudonyms.pseudonymize(spark.createDataFrame([], "text string"), "")
    assert pseudonyms.session_key(spark) == pseudonyms.session_key(spark) != ""


def test_long_runs_of_apostrophes_are_counted_at_once(tokenizer):
    mark = "'"
    for text in (mark * 3000, f"it's {mark * 2}re {mark * 4} {mark}tis", f"{mark}re", mark * 2, mark):
        counts = token_counts.PrefixTokens(word_tokenizer()).of_texts([text])[0].tolist()
        places = [i for i in range(1, len(text) + 1) if i < 30 or i % 500 == 0]
        assert [counts[i - 1] for i in places] == [len(tokenizer.encode(text[:i], add_special_tokens=False).ids) for i in places]


def test_toxic_words_are_learned_from_confirmed_documents(spark):
    rng = random.Random(1)
    text = lambda bad: " ".join([rng.choice(["sun", "moon", "tree", "river", "stone"]) for _ in range(30)] + ["vilewords"] * bad)
    rows = [(i, text(i % 5 == 0)) for i in range(400)] + [(900, None), (901, ""), (None, "sun")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    confirmed = spark.createDataFrame([(i,) for i in range(0, 200, 5)], "doc_id bigint")
    model = toxicity.learn(docs, confirmed, 0.2, docs.doc_id < 300)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] > 0.5) == (i % 5 == 0) for i in range(400))
    assert scores[900] == scores[901] < 0.5 and len(scores) == len(rows)


def test_languages_are_told_apart(spark):
    root = data_root("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    models = language_id.learn_languages(docs.where("doc_id % 2 = 0"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "", None), (-3, "12 34!", None)], docs.schema)
    found = language_id.identify_languages(docs.where("doc_id % 2 = 1").union(odd), models)
    rows = found.join(docs.select("doc_id", "lang"), "doc_id", "left").collect()
    assert all(r.lang_pred == "und" and r.rejected and r.score == 0 for r in rows if r.doc_id < 0)
    known = [r for r in rows if r.lang]
    assert sum(r.lang == r.lang_pred for r in known) >= 0.97 * len(known)
    total = np.exp(next(iter(models.values()))[0].log_probability(next(iter(models.values()))[0].seen[1][0], 1)).sum()
    assert total == pytest.approx(0.999)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(empty, word_tokenizer()).count() == 0
    assert token_counts.count_prefix_tokens(empty, word_tokenizer()).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert shingle_join.link_documents(empty).count() == 0
    assert pseudonyms.pseudonymize(empty, "key").count() == 0
    assert language_id.identify_languages(empty, language_id.learn_languages(empty)).count() == 0
    model = toxicity.learn(empty, empty.select("doc_id"), 0.1, empty.doc_id > 0)
    assert toxicity.score_toxicity(empty, model).count() == 0


def test_tokenizer_folder_is_set():
    assert os.path.isfile(word_tokenizer())
