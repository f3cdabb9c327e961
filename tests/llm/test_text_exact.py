"""Round trips and brute-force comparisons on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crumbwise.llm import bpe, chat, fingerprints, harmonic, neardup, private

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_files = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")


def test_chat_round_trip(spark):
    # Made-up turns that hold control strings and already escaped ones.
    rows = [(1, 0, "user", "<|end|> [INST] <\\|end|>"), (1, 1, "assistant", "</s>"), (1, 1, "assistant", "</s>"),
            (2, None, None, None), (3, 5, "assistant", ""), (None, 0, "system", "\n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    got = {r.conv_id: r for r in formatted.collect()}
    assert [tuple(map(chat.unescape, m)) for m in chat.TURN.findall(got[1].text)] == [
        ("user", "<|end|> [INST] <\\|end|>"), ("assistant", "</s>"), ("assistant", "</s>")]
    assert "".join(chat.unescape(got[1].text[s.start:s.end]) for s in got[1].spans) == "</s></s>"
    digests = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in digests.items()} == {1: (3, 8), 2: (1, 0), 3: (1, 0), None: (1, 0)}


def test_templates_fold_and_stay_in_the_sandbox():
    out = []
    render = chat.compile_template("{% if 'a' == 'b' %}x{% elif 1 == 1 %}{{ 'p' + 'q' | upper }}{% else %}z{% endif %}")
    render({}, lambda text, generated: out.append(text))
    assert out == ["PQ"]
    for bad in ("{{ open('x') }}", "{{ ().__class__ }}", "{% for m in x %}", "{% import os %}", "{{ [x for x in y] }}"):
        with pytest.raises((chat.TemplateError, AttributeError)):
            chat.compile_template(bad)({"x": []}, lambda *_: None)


def test_winnowing_guarantee_and_ties():
    rng = random.Random(2)
    text = lambda n: "".join(rng.choices("abcdé ", k=n))
    for n in (0, 1, fingerprints.GRAM, 200):
        a = text(n)
        assert fingerprints.likeness(*[fingerprints.b64encode(fingerprints.winnow(a).tobytes()).decode()] * 2) == 1
    for _ in range(50):
        shared = text(fingerprints.GRAM + fingerprints.SPAN - 1)
        a, b = (fingerprints.winnow(text(rng.randint(0, 300)) + shared + text(99))["hash"] for _ in range(2))
        assert np.intersect1d(a, b).size
    assert fingerprints.winnow("a" * 200)["position"][0] == fingerprints.SPAN - 1


@needs_files
def test_bpe_equals_the_library():
    path = os.path.join(TOKENIZERS, bpe.VOCABULARY)
    own, library, rng = bpe.Codec(path), Tokenizer.from_file(path), random.Random(3)
    parts = [" ", "  ", "\n", "the", "ing", "é", "\x1c", "\xa0", "'s", "12", "<|endoftext|>", ".", "日本", "😀", "aaaa", "\x00"]
    texts = ["", " ", " a", "a ", *("".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(3000))]
    texts += [" ".join(rng.choices(["stone", "Rivers,", "né", "a\nb"], k=rng.randint(1, 9))) for _ in range(300)]
    for text, ids in zip(texts, own.encode_texts(pa.array(texts))):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids, np.array([len(ids)])) == [text]


@needs_files
def test_word_ids_equal_the_library():
    path, rng = os.path.join(TOKENIZERS, harmonic.VOCABULARY), random.Random(4)
    library = Tokenizer.from_file(path)
    parts = [" ", "\n", "\x1c", "\x85", "\xa0", "\u3000", "\u200b", "Stone", "the", ",", ".", "É", "ß", "İ", "e\u0301", "日本", "😀", "'s", "12", "<|endoftext|>",
             "\x00", "ǅ", "ª", "Ω"]
    texts = ["", *("".join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(4000))]
    for text, ids in zip(texts, harmonic.WordEncoder(path).texts(pa.array(texts))):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


@needs_files
def test_packing_loses_no_token(spark):
    rng = random.Random(5)
    texts = [None, "", "\x1c odd", *(" ".join(rng.choices(["stone", "Rivers,", "né"], k=rng.choice([1, 50, 3000, 9000])))
                                     for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = os.path.join(TOKENIZERS, harmonic.VOCABULARY)
    got = harmonic.pack(harmonic.cut_documents(docs, path)).toPandas().sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id").length.cumsum()
    assert (ends - got.length == got.offset).all() and ends.max() <= harmonic.CAPACITY
    library = Tokenizer.from_file(path)
    coded = {k: np.array(library.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}
    for doc, pieces in got.sort_values("start").groupby("doc_id"):
        ids = np.append(coded[doc], harmonic.END_ID).astype("<u4")
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() == len(ids)
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()


@needs_files
def test_packed_sequences_decode_to_the_texts(spark):
    path, rng = os.path.join(TOKENIZERS, harmonic.VOCABULARY), random.Random(6)
    words = ["river", "bridge", "Über", "x1", "\u6771\u4eac", "--", "lantern"]
    texts = [" ".join(rng.choices(words, k=n)) for n in (0, 1, 7, 40, 400, 9000)] + [None]
    rows = [(k, t) for k, t in enumerate(texts)] + [(3, texts[3])]  # one row twice
    packed = harmonic.packed_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path)
    library = Tokenizer.from_file(path)
    rows_of = {r.sequence_id: r.token_ids for r in harmonic.sequences(packed).collect()}
    assert max(map(len, rows_of.values())) <= harmonic.CAPACITY
    found = {}
    for r in packed.orderBy("doc_id", "start").collect():
        assert rows_of[r.sequence_id][r.offset:r.offset + r.length] == r.token_ids
        found.setdefault(r.doc_id, []).append(r.token_ids)
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [harmonic.END_ID]
        assert sum(found[k], []) == ids * (2 if k == 3 else 1)


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 20)  # several blocks even for a small group
    rng = random.Random(8)
    base, texts = [f"w{k}" for k in range(60)], {}
    for k in range(120):
        words = list(base) if k < 90 else [f"v{rng.randrange(999)}" for _ in range(60)]
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(60)] = f"x{rng.randrange(9999)}"
        texts[k] = " ".join(words)
    texts |= {200: "", 201: None, 202: "two words", 203: "two  words", 204: texts[100]}
    sets = {k: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set()
            for k, t in texts.items()}
    same = lambda a, b: (texts[a] or "") == (texts[b] or "") or bool(sets[a] | sets[b]) and (
        len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    links = {a: [b for b in texts if b != a and same(a, b)] for a in texts}
    got = {r.doc_id: r for r in neardup.near_duplicates(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {k: r.n_links for k, r in got.items()} == {k: len(v) for k, v in links.items()}
    for k in texts:
        seen, todo = {k}, [k]
        while todo:
            todo += [b for b in links[todo.pop()] if b not in seen and not seen.add(b)]
        assert got[k].class_id == min(seen)


def test_one_of_each_class_whatever_the_keys(spark):
    rng = random.Random(10)
    own = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    alone = [" ".join(own(60)) for _ in range(20)]
    base = own(60)
    near = [" ".join([*base, f"x{k}"]) for k in range(3)]
    rows = [(None, t) for t in alone[:10]] + [(7, t) for t in alone[10:]]     # different texts, no key or the same
    rows += [(None, alone[0]), (7, alone[10]), *((None, t) for t in near)]    # copies and near copies of them
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.text for r in neardup.one_of_each(docs).collect()]
    assert len(kept) == 21 and set(alone) < set(kept) and len(set(near) & set(kept)) == 1
    links = {r.tag: r.n_links for r in neardup.near_duplicates(docs).collect()}
    assert sorted(links.values()) == [0] * 18 + [1] * 2 + [2] * 3


def test_patterns_find_identifiers_without_a_plain_format(spark):
    # Made-up numbers and addresses.
    rows = [(k, f"please write to account k{k}@mail.example.com today") for k in range(20)]
    rows += [(90, "please write to account k77-12345 today"), (91, "room 12345678 is free"), (92, None), (92, None)]
    got = private.find_private(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in got}
    assert len(got) == 24 and spans[90] == [(0, 24, 33)] and spans[91] == spans[92] == []
    assert not next(r for r in got if r.doc_id == 90).seeds
    clean = private.redacted(spark.createDataFrame(rows[:2], "doc_id long, text string")).first().text
    assert clean == "please write to account [EMAIL] today"


def test_plain_formats_match_their_patterns():
    rng = random.Random(12)
    # Made-up runs of the characters that addresses and numbers consist of.
    parts = ["a", "b-c", "@", ".", "+", "1", "25", "0", "256", "4111 1111 1111 1111", "+49 170 1234", "(", ")", " ", "-", "\n", "\u00e9", "10.0.0.7", "x@y.z"]
    fits = [lambda m: True, lambda m: all(int(p) < 256 for p in m.split(".")),
            lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and private.passes_luhn(re.sub("[^0-9]", "", m)),
            lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15]
    formats = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        expected = [(k, *m.span()) for k, form in enumerate(formats) for m in re.finditer(form, text) if fits[k](m[0])]
        assert sorted(private.seeds(text)) == expected, text


def test_documents_count_each_kind_wherever_it_stands(spark, tmp_path):
    # Made-up addresses and numbers; kinds are missing, repeated and in any order.
    rows = [(1, "call +49 170 5550123 or 4111 1111 1111 1111"), (2, "a@x.example b@x.example c@x.example"), (3, "10.0.0.7 10.0.0.8"), (4, None),
            (5, "10.0.0.7 a@x.example +49 170 5550123")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = private.document_private_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in got] == [(0, 0, 1, 1), (3, 0, 0, 0), (0, 2, 0, 0), (0, 0, 0, 0), (1, 1, 0, 1)]
    spans = ["card:24:43,phone:5:20", "email:0:11,email:12:23,email:24:35", "ip:0:8,ip:9:17", "", "email:9:20,ip:0:8,phone:21:36"]
    assert [r.base_sha256 for r in got] == [hashlib.sha256(s.encode()).hexdigest() for s in spans]


def test_identifiers_in_groups_and_in_long_tokens():
    # Made-up numbers and addresses.
    long = "https://site.example/" + "path/" * 20 + "?member=AB-123456&page=2;" + "x" * 80 + "/98765432"
    texts = {"ring 017 555 7713, now": ["017 555 7713"], "pay to DE89 3704 0044 0532 0130 00.": ["DE89 3704 0044 0532 0130 00"],
             "(017) 555-7713": ["(017) 555-7713"], "on 2021-03-04 10:30": ["2021-03-04"], "rows 1 2 3 or 12 apples": [],
             "id AB-123456 stays": ["AB-123456"], long: ["AB-123456", "98765432"], "1 " * 50000 + "2x": ["1 " * 49999 + "1"], "": []}
    for text, found in texts.items():
        assert [text[s:e] for _, s, e in private.others(text, [])] == found
    assert private.others("call 017 555 7713", [(3, 5, 8)]) == []


def test_grouped_identifiers_are_found_by_context(spark):
    # Made-up people and numbers; the last two have no plain format.
    rows = [(k, f"please ring member line +49 170 55501{k:02d} today") for k in range(20)]
    rows += [(20, "please ring member line 017 555 7713 today"), (21, "please ring member line " + "7" * 90 + " today"), (22, None)]
    got = {r.doc_id: r.spans for r in private.find_private(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, s.start, s.end) for k in (20, 21) for s in got[k]] == [(3, 24, 36), (3, 24, 114)]
    assert got[22] == [] and private.find_private(spark.createDataFrame([], "doc_id long, text string")).count() == 0
