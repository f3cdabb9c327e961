"""Toxicity, URL, quality and shard operators on small rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from crumbwise.llm import quality, shards, toxicity, urls

DOCS = "doc_id long, text string, source string, score string"


def _sentences(rng, n, extra=()):
    words = ["river", "stone", "market", "paper", "window", "garden", "letter", "winter", "music", "bridge"]
    return " ".join(rng.choice(words + list(extra)) for _ in range(n))


def test_toxicity_learns_words_and_their_forms():
    rng = random.Random(1)
    # Made-up insults, one of them inflected, stand in for toxic language.
    rude = ["blarghead", "snurfling", "snurflet", "snurflous"]
    texts = [_sentences(rng, rng.randint(20, 300), rude if k % 2 else ()) for k in range(240)]
    model = toxicity.train(texts, [k % 2 for k in range(240)], steps=120)
    fresh = [_sentences(rng, 100, ["blarghead"]), _sentences(rng, 100), _sentences(rng, 300) + " snurflable snurflity"]
    scores = model.score(pa.array([*fresh, "", " . "], pa.string()))
    assert scores[0] > 0.5 > scores[1] and scores[2] > 0.5
    assert scores[3] == scores[4] == 0


def test_windows_cover_every_word():
    bounds = toxicity.np.array([0, 0, 5, 5 + toxicity.WINDOW, 400])
    start, length, text = toxicity.windows(bounds)
    seen = {int(i) for s, n in zip(start, length) for i in range(s, s + n)}
    assert seen == set(range(400)) and 0 not in text
    assert all(bounds[t] <= s and s + n <= bounds[t + 1] for s, n, t in zip(start, length, text))


def test_toxicity_keeps_rows_and_clashing_columns(spark):
    model = toxicity.train(["good day"] * 3, [0, 0, 0])
    rows = [(1, "fine words", "a", "x"), (1, "fine words", "a", "x"), (2, None, None, None), (None, "", "a", "y")]
    got = toxicity.score_toxicity(spark.createDataFrame(rows, DOCS), model, into="score").collect()
    assert len(got) == 4 and all(0 <= r.score < 0.5 for r in got)
    assert toxicity.score_toxicity(spark.createDataFrame([], DOCS), model).count() == 0


def test_toxicity_sample_leaves_out_long_texts_one_by_one(spark):
    rng = random.Random(9)
    # A made-up insult stands in for toxic language.
    rows = [(k, _sentences(rng, 30, ["blarghead"] * 9 * (k % 2))) for k in range(80)] + [(90, None), (91, "no label"), (91, "no label")]
    labels = spark.createDataFrame([(k, k % 2, "x") for k in range(80)] + [(90, 1, "x"), (92, 0, "x"), (5, None, "x"), (3, 1, "x")],
                                   "doc_id long, toxic int, text string")
    more_labels = labels.unionByName(spark.createDataFrame([(200, 0, "x"), (201, 1, "x")], labels.schema))
    fit = lambda more: toxicity.fit_toxicity(spark.createDataFrame(rows + more, "doc_id long, text string"), more_labels,
                                             max_chars=256 * 1000)
    new = pa.array([_sentences(rng, 30), _sentences(rng, 30) + " blarghead"])
    plain, long = fit([]).score(new), fit([(200, "river " * 300), (201, "blarghead " * 300)]).score(new)
    assert plain.tolist() == long.tolist() and plain[0] < 0.5 < plain[1]
    with pytest.raises(ValueError, match="labelled 1"):
        toxicity.fit_toxicity(spark.createDataFrame([(0, "fine"), (1, "x" * 2000)], "doc_id long, text string"), labels, max_chars=256 * 1000)
    assert toxicity.fit_toxicity(labels.where("false"), labels).score(new).max() < 0.5


@pytest.mark.parametrize("url, host, path, rule", [
    ("HTTP://WWW.Example.NET/en/1?x=/fr/", "www.example.net", "/en/1", "example.net/en/"),
    ("x://example.net/de/", "example.net", "/de/", "net/"),
    ("https://a.example.com/de/#/en/", "a.example.com", "/de/", "example.com/de/"),
    ("https://notexample.com/de/", "notexample.com", "/de/", None),
    ("https://site.org?x", "site.org", "", None),
    ("no scheme", "", "", None), (None, "", "", None), ("a://b://c", "b:", "//c", None),
])
def test_url_rules(spark, url_model, url, host, path, rule):
    row = urls.judge_urls(spark.createDataFrame([(url,)], "url string"), url_model).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict in ("allow", "block")


@pytest.fixture(scope="module")
def url_model(spark):
    return urls.train_url_model(urls.labelled_urls(spark))


def test_url_model_on_unseen_sites(spark, url_model):
    # Made-up sites that are not in the training table.
    bad = ["casino-palace", "cheap-pills-24", "free-bets-today", "spam-house", "ads-tracker"]
    good = ["river-museum", "old-library", "physics-notes", "weather-station", "the-garden"]
    rows = [(f"https://www.{s}.com/en/{k}", s in bad) for k, s in enumerate(bad + good)]
    got = urls.judge_urls(spark.createDataFrame(rows, "url string, bad boolean"), url_model).collect()
    assert sum((r.verdict == "block") == r.bad for r in got) >= 9


def test_url_paths_count_on_hosts_that_tell_nothing(spark, url_model):
    # Made-up pages that are not in the training table.
    bad = ["casino-night/bonus", "order/cheap-pills", "track/click.gif", "free-slots/win", "adult/chat"]
    good = ["articles/history", "library/letters", "news/weather-today", "science/physics", "travel/railways"]
    rows = [(f"https://www.place.com/{p}", p in bad) for p in bad + good]
    got = urls.judge_urls(spark.createDataFrame(rows, "url string, bad boolean"), url_model).collect()
    assert sum((r.verdict == "block") == r.bad for r in got) >= 9


def test_url_columns_of_any_name_and_long_urls(spark, url_model):
    names = ["url", "features", "grams", "prediction", "chance", "own", "rawPrediction", "score", "a.b"]
    rows = [("https://x.org/" + "ab" * 200_000, *"12345678"), (None, *"abcdefgh"), ("", *[None] * 8)]
    table = spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names))
    got = urls.judge_urls(table, url_model)
    assert got.columns == [n for n in names if n != "score"] + ["host", "path", "rule", "score", "verdict"]
    assert sorted(map(str, (r[1] for r in got.collect()))) == ["1", "None", "a"]
    assert urls.judge_urls(table.where("false"), url_model).count() == 0


def test_url_grams_match_slices(spark):
    texts = ["", "a", "abc", "abcd", "abcdefg\n", "\u00e9t\u00e9s/x"]
    frame = spark.createDataFrame([(f"x://{t}/{t}",) for t in texts], "url string")
    for r in urls.with_grams(frame).collect():
        expected = [mark + text[i:i + n] for mark, text in (("h", r.host), ("p", r.path)) for n in urls.SIZES
                    for i in range(max(len(text) - n + 1, 1))]
        assert r.grams == expected


def test_quality_counts_match_plain_loops(spark):
    rng = random.Random(4)
    parts = ["a", "b", "c#", " ", "\n", "\t", "é|", "  ", "a b c", "\n\n", "\x0b"]
    texts = [None, "", " \n ", *("".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(150))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.text_counts(rows).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_boilerplate_goes_and_copies_stay(spark):
    rng = random.Random(6)
    own = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    notice = " ".join(f"notice{k}" for k in range(60))
    copy = own(80)
    rows = [(k, f"{own(100)}\n{notice}", "site") for k in range(30)]          # lose the notice, stay
    rows += [(100 + k, f"{own(10)}\n{notice} ", "site") for k in range(5)]     # hardly anything else
    rows += [(200 + k, copy, "site") for k in range(40)]                       # copies are no boilerplate
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in quality.clean(docs).collect()}
    assert set(kept) == {*range(30), *range(200, 240)}
    assert not any("notice" in t for t in kept.values()) and kept[200] == copy


def test_pages_that_share_a_long_notice_count_one_by_one(spark):
    own = lambda rng, n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    rows = []
    for site in range(5):
        rng = random.Random(site)
        notice = own(rng, 80)
        rows += [(len(rows) + k, f"{own(rng, 12)}\n{notice}", f"site{site}") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert quality.judge(docs).where("kept").count() == 0


def test_copies_with_small_edits_are_no_boilerplate(spark):
    rng = random.Random(7)
    lines = [[f"w{rng.randrange(10 ** 6)}" for _ in range(20)] for _ in range(15)]
    rows = []
    for k in range(200):
        edited = [list(line) for line in lines]
        edited[rng.randrange(15)][rng.randrange(20)] = f"x{k}"
        rows.append((k, "\n".join(map(" ".join, edited)), "site"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert quality.judge(docs).where("kept").count() == 200


def test_long_lines_go_however_large_the_host(spark):
    rng = random.Random(9)
    own = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    notice = own(80)
    rows = [(k, f"{own(60)}\n{notice}" if k < 120 else f"{own(60)}\nRead more" if k < 240 else own(60), "site")
            for k in range(7000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.removed_lines for r in quality.judge(docs).collect()}
    assert all(got[k] for k in range(120))
    assert not any(got[k] for k in range(120, 7000))  # "Read more" is short and in under 2% of the documents


def test_shards_are_even_and_stable(spark):
    names = [f"s{k}" for k in range(7)]
    table = shards.lookup_table(names, 1009)
    sizes = [table.count(k) for k in range(7)]
    assert max(sizes) - min(sizes) <= 1
    fewer = shards.lookup_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 6)
    assert moved < 0.25 * 1009
    rows = spark.createDataFrame([(1, 9), (1, 9), (None, 9)], "doc_id long, slot int")
    got = shards.place(rows, names).collect()
    assert len(got) == 3 and all(r.shard in names for r in got)
    with pytest.raises(ValueError):
        shards.lookup_table(names, 1000)


def test_quality_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a few words", "site", 5, "x", 0.5)],
                                 "doc_id long, text string, source string, lines int, samples string, identity double")
    [row] = quality.judge(docs).collect()
    assert (row["lines"], row["samples"], row["identity"], row.n_words, row.kept) == (5, "x", 0.5, 3, False)


def test_window_scoring_prepares_only_words_in_use(monkeypatch):
    net, words = toxicity.Network(), 4000
    x = np.random.default_rng(1).normal(size=(words, 3)).astype(np.float32)
    e = toxicity.Evidence(np.zeros(words, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.arange(words), np.array([0, words]))
    start, length, _ = toxicity.windows(e.bounds)
    whole, sizes = toxicity.window_logits(net, e, x, start, length), []
    entering = net.entering
    monkeypatch.setattr(net, "entering", lambda x: sizes.append(len(x)) or entering(x))
    assert np.allclose(toxicity.window_logits(net, e, x, start, length, size=4), whole, atol=1e-5)
    assert max(sizes) <= 4 * toxicity.WINDOW
