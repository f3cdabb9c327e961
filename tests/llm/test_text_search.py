"""Ranked search, near-duplicate groups and spelling variants against plain loops over texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from crumbwise.llm import circulant, links, search, spelling


def ranking(docs, items, top):
    """The ranking by its definition, over all documents and items."""
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    held = [(key, Counter(words(text))) for key, text in docs]
    held = [(key, tf, sum(tf.values())) for key, tf in held if tf]
    total, df = sum(n for *_, n in held), Counter(w for _, tf, _ in held for w in tf)
    weight = {w: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[w] + 1))) for w in df}
    out = set()
    for item in {i for i, _ in items}:
        terms = {w for i, text in items if i == item for w in words(text)}
        scores = []
        for key, tf, n in held:
            m = 50 + 50 * n * len(held) // total
            score = sum(weight[w] * (10 ** 9 * tf[w] // (1000 * tf[w] + 20 * m)) for w in terms if w in tf)
            if score > 0:
                scores.append((-score, key is None, key))
        out |= {(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores, key=lambda s: (*s[:2], s[2] or 0))[:top], 1)}
    return out


@pytest.mark.parametrize("pairs", [search.BLOCK_PAIRS, 9])
def test_ranked_search_equals_the_definition(spark, monkeypatch, pairs):
    monkeypatch.setattr(search, "BLOCK_PAIRS", pairs)
    rng = random.Random(11)
    words = ["the", "The", "stone", "river", "né", "ÉTÉ", "x1", "of", "日本"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words + ["other", "more"], k=n))
    docs = [(k, text(rng.choice([1, 3, 8, 40]))) for k in range(400)]
    docs += [(k, "the stone") for k in range(900, 1000)] + [(1001, None), (1002, ""), (1003, "?!"), (None, "river né"),
                                                            (7, "river river"), (7, "river river")]
    items = [(1, "The stone, the river"), (2, "né"), (3, None), (4, "nothing-here"), (5, ""), (1, "of"), (6, "ÉTÉ 日本 x1"), (None, "river")]
    got = search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame(items, "item_id long, text string"), top=20).collect()
    assert len(got) == len({(r.item_id, r["rank"]) for r in got})
    assert {tuple(r) for r in got} == ranking(docs, items, 20)


def test_search_of_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, item_id long")
    some = spark.createDataFrame([(1, "a", 1)], empty.schema)
    for docs, items in ((empty, some), (some, empty), (some.withColumn("text", empty_text()), some)):
        assert search.rank_documents(docs, items).collect() == []


def empty_text():
    from pyspark.sql import functions as F

    return F.lit(None).cast("string")


def groups(docs, percent=80):
    """Size of the set and smallest reachable key of every text, by comparing all pairs."""
    def runs(text):
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        return set(zip(words, words[1:])) or set(words)

    sets, root = [runs(t) for _, t in docs], list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(docs)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            root[find(j)] = find(i)
    least = {}
    for i, (key, _) in enumerate(docs):
        if key is not None:
            least[find(i)] = min(least.get(find(i), key), key)
    return sorted(((key, len(sets[i]), least.get(find(i))) for i, (key, _) in enumerate(docs)), key=str)


@pytest.mark.parametrize("block", [links.BLOCK_RUNS, 3000])
def test_near_duplicate_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(links, "BLOCK_RUNS", block)
    monkeypatch.setattr(links, "FOLLOWERS", 5)
    rng = random.Random(12)
    words = ["w%d" % k for k in range(400)]
    texts = ["", None, " \n", "One", "one", "two words", "Two  words", "a b a b a", "b a b"]
    for _ in range(12):
        # Chains of edits: neighbours are alike, the ends may not be.
        text = rng.choices(words, k=rng.choice([12, 60, 300]))
        for _ in range(rng.choice([1, 2, 14])):
            texts.append(" ".join(text))
            for _ in range(max(1, len(text) // 25)):
                text[rng.randrange(len(text))] = rng.choice(words)
    docs = [(k, t) for k, t in enumerate(texts)] + [(None, texts[-1]), (None, "of no key"), (3, "again three")]
    rng.shuffle(docs)
    got = circulant.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == groups(docs)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_groups_of_an_empty_table(spark):
    assert circulant.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_texts_that_share_a_bucket_by_chance_stay_apart(spark):
    # All texts share bucket 7; only neighbours in a pair are alike.
    sets = {k: range(1000 * (k // 2), 1000 * (k // 2) + 100 + k % 2) for k in range(40)}
    packed = spark.createDataFrame([(k, bytearray(np.array(v, np.uint64).tobytes())) for k, v in sets.items()], "node long, runs binary")
    texts = spark.createDataFrame([(k, 100, [7]) for k in sets], "node long, size long, bands array<long>")
    linked, _ = links.linked_texts(texts, lambda wanted: packed.join(wanted, "node"), 80)
    assert {tuple(r) for r in linked.collect()} == {(k, k - k % 2) for k in sets}


def test_what_bands_of_a_bucket_leave_apart_is_compared(spark):
    sets = {1: range(0, 100), 2: range(50, 150), 3: range(52, 152), 4: range(300, 400), 5: range(53, 153)}
    packed = spark.createDataFrame([(k, bytearray(np.array(v, np.uint64).tobytes())) for k, v in sets.items()], "node long, runs binary")
    members = spark.createDataFrame([(k, 100, h, k if k != 5 else 3) for h in (7, 8) for k in sets], "node long, size long, hash long, root long")
    assert {tuple(r) for r in links.verified_rest(members, packed, 80).collect()} == {(3, 2), (5, 2)}


def test_spelling_variants_equal_all_pairs(spark):
    rng = random.Random(13)

    def edited(word):
        k, letter = rng.randrange(len(word)), rng.choice("abé")
        return rng.choice([word[:k] + word[k + 1:], word[:k] + letter + word[k + 1:], word[:k] + letter + word[k:]])

    words = {"".join(rng.choices("abcé", k=rng.randint(6, 12))) for _ in range(60)}
    for _ in range(4):
        words |= {w for w in map(edited, sorted(words)) if len(w) >= 6}
    counts = {w: rng.choice([5, 6, 30, 150, 800, 4000]) for w in words}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    close = {w: [o for o in words if near(w, o)] for w in words}
    form = {}
    for w in words:
        best = min(close[w], key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    root = lambda w: w if form[w] is None else root(form[w])
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {tuple(r) for r in got} == {(w, form[w], root(w), counts[w], len(close[w]), counts.get(form[w])) for w in words}
    assert max(map(len, close.values())) > 3 and any(form[w] and form[form[w]] for w in words)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straße ÉTÉété's Été-ABCDEF abcdef", "x"), (None, None, "x"), (2, "", "x")],
                                 "doc_id long, text string, word string")
    runs = spelling.letter_runs(docs)
    assert [r.run for r in runs.collect()] == ["straße", "ÉtÉété", "s", "Été", "abcdef", "abcdef"]
    assert {tuple(r) for r in spelling.count_words(runs, min_count=1).collect()} == {("straße", 1), ("ÉtÉété", 1), ("abcdef", 2)}
    assert spelling.spelling_variants(spelling.count_words(runs)).collect() == []
