"""Operators on single texts, on small made-up rows."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
import sentencepiece
import tokenizers

from txmetrics.llm import licenses, pieces, pii, quality, simhash, tokens, toxicity, urls

# Made-up texts: empty, missing, repeated, very long and unspaced ones, and invented personal data.
ODD_TEXTS = [None, "", " \n\t", "word", "a b c a b c a b c", "x" * 5_000, "Ünïcode 日本 🎉 \x00 text\u2003wide", "line one\nline one\n\nline two"]
PERSONAL = "Write to jo.doe@mail.example.org or call +49 (30) 123-4567, card 4111 1111 1111 1111, host 10.0.0.255 not 10.0.0.256."


def test_plain_identifiers_equal_the_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    digits = lambda m: re.sub(r"[^0-9]", "", m)
    passes = {
        "email": lambda m: True,
        "ip": lambda m: all(int(x) <= 255 for x in m.split(".")),
        "card": lambda m: 12 <= len(digits(m)) <= 19 and pii.luhn_valid(digits(m)),
        "phone": lambda m: 9 <= len(digits(m)) <= 15,
    }
    for text in [PERSONAL, "a@b@c.de", "1.2.3.4.5.6.7.8", "@x.y", "a@b", "x@y.z.", *filter(None, ODD_TEXTS)]:
        wanted = {(*m.span(), kind) for kind, p in patterns.items() for m in re.finditer(p, text) if passes[kind](m[0])}
        assert set(pii.plain_spans(text)) == wanted, text


@pytest.mark.parametrize("text, source", [
    ("mail jo [at] example (dot) org today", "jo [at] example (dot) org"),
    ("mail jo at ex dot org today", "jo at ex dot org"),
    ("mail jane at example.com today", "jane at example.com"),
    ("mail jo at example dot ca today", "jo at example dot ca"),
    ("mail jane@example[.]com today", "jane@example[.]com"),
    ("host 10[.]0[.]0[.]1 is down", "10[.]0[.]0[.]1"),
    ("host 192 dot 168 dot 0 dot 1 is down", "192 dot 168 dot 0 dot 1"),
    ("host one nine two dot 168 dot zero dot one is down", "one nine two dot 168 dot zero dot one"),
    ("call +49 three zero 1234567 now", "+49 three zero 1234567"),
    ("call plus 49 30 123456 seven now", "plus 49 30 123456 seven"),
    ("mail \u0430nna@ex\u0430mple.com today", "\u0430nna@ex\u0430mple.com"),
    ("call plus four nine three zero one two three four five now", "plus four nine three zero one two three four five"),
])
def test_disguised_identifiers_map_back_to_the_source(text, source):
    assert [text[a:b] for a, b, _ in pii.disguised_spans(text, [])] == [source]
    assert source not in pii.mask(text)


def test_addresses_with_very_many_leading_zeros():
    text = "0" * 5000 + "7.1.1.255 and 1.1.1.256"
    assert pii.plain_spans(text) == [(0, 5009, "ip")]


def test_masking_leaves_clean_texts_alone():
    for text in ["Meet me at the dot on the map.", "one two three go", "Look at the dot in the middle.", "It was hosted at example[.]com then.", "It is available at example.com now.", "They were at home.It rained.", *ODD_TEXTS]:
        assert pii.mask(text) == text


def test_text_statistics_equal_a_plain_count(spark):
    rows = [(i, t) for i, t in enumerate([*ODD_TEXTS, PERSONAL, "a a a a a", "to be or not to be or not to be #1 $2"])]
    got = spark.createDataFrame(rows, "id int, text string").select("id", quality.text_statistics(quality.F.col("text")).alias("s")).collect()
    for (_, text), row in zip(rows, sorted(got)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        wanted = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(covered)
        assert tuple(row.s) == wanted, text


def test_pieces_equal_the_library_and_decode_exactly():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    texts = [t for t in ODD_TEXTS if t is not None] + [PERSONAL, "two  spaces and     more ", " lead"]
    model, library = pieces.PieceModel(path), sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i.tolist() for i in model.encode(texts)]
    assert ids == library.encode(texts)
    assert [model.decode(i) for i in ids] == texts


def test_greatest_sum_of_scores_equals_the_library_for_a_unigram_model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    with open(path, "rb") as file:  # the field that is appended turns the model into a unigram one
        library = sentencepiece.SentencePieceProcessor(model_proto=file.read() + b"\x12\x02\x18\x01")
    model = pieces.PieceModel(path, merges=False)
    score = lambda ids: sum(library.get_score(int(i)) for i in ids)
    for word in ["the", "tokenisation", "Donaudampfschifffahrt", "aaaaaaa"]:
        assert score(model.encode([word])[0]) == score(library.nbest_encode_as_ids(word, 2)[0])


def test_license_notices_survive_changes_and_keep_their_place():
    scanner = licenses.Scanner()
    text = "Intro. RELEASED under the MIT\n  license. Middle. Licensed under CC BY-NC 4.0. This work is now licensed under the GNU General Public License, version 3. End."
    found = scanner.notices(text)
    assert [n.license for n in found] == ["MIT", "CC-BY-NC-4.0", "GPL-3.0"]
    assert text[found[0].start : found[0].end] == "RELEASED under the MIT\n  license"
    for text in [*ODD_TEXTS, "The driver showed his license under the bridge.", "A general public version of the work."]:
        assert scanner.notices(text) == []


@pytest.mark.parametrize("license, notice", [
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("ISC", "Released under the ISC License"),
])
def test_usual_license_notices(license, notice):
    text = f"Some words. {notice}. Other words."
    assert [(n.license, text[n.start : n.end]) for n in licenses.Scanner().notices(text)] == [(license, notice)]


def test_a_full_text_is_found_after_many_of_its_words():
    # Made-up words; seven long ones from its middle also stand shortly before the text.
    template = [f"{'longer' if 125 <= j < 132 else 'w'}{j}x" for j in range(600)]
    text = [f"other{i}" for i in range(135)] + template[125:132] + [f"more{i}" for i in range(7)] + template
    found = licenses.Scanner({"X": (" ".join(template),)}).notices(" ".join(text))
    assert [(n.license, n.coverage) for n in found] == [("X", 1.0)]


def test_common_words_is_the_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(50):
        text, template = ([rng.choice("abcd") for _ in range(rng.randrange(1, 12))] for _ in range(2))
        table = [[0] * (len(template) + 1) for _ in range(len(text) + 1)]
        for i, a in enumerate(text):
            for j, b in enumerate(template):
                table[i + 1][j + 1] = table[i][j] + 1 if a == b else max(table[i][j + 1], table[i + 1][j])
        held = licenses.common_words(text, template)
        assert table == [[(bits & (1 << k) - 1).bit_count() for k in range(len(template) + 1)] for bits in held]


def test_full_license_texts_are_found_whole():
    scanner = licenses.Scanner()
    for name, texts in licenses.TEMPLATES.items():
        body = texts[-1].strip()
        if len(body.split()) > 100:
            found = scanner.notices(f"Copyright 2020 Jo Doe\n\n{body}\n\nSome other words follow the text.")
            assert [(n.license, n.coverage) for n in found] == [(name, 1.0)] and found[0].end - found[0].start > 0.98 * len(body)
    assert scanner.notices("Released under the Foo License.") == []


def test_alignment_anchors_on_unique_words():
    assert licenses.aligned("x a b c a y".split(), "a b c a".split()) == [(1, 0), (2, 1), (3, 2), (4, 3)]
    assert licenses.aligned([], ["a"]) == [] == licenses.aligned(["b"], ["a"])


def test_toxic_words_are_found_in_disguise_but_not_in_exceptions():
    lexicon = toxicity.Lexicon({"trash": 4.0, "idiot": 5.0}, ("trash can",), 6.0, -2.0)
    automaton = lexicon.automaton()
    score = lambda t: lexicon.score(lexicon.density(toxicity.folded(t), automaton))
    assert score("you 1d10t") == score("you idiot") == score("you \u0456diot") > 0.5
    assert score("put it in the trash can") == score("put it in the garden now") == score(None) < 0.5


def test_fingerprints_of_odd_texts():
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0
    assert simhash.simhash("A b C d") == simhash.simhash("a B\nc\td")
    masks = simhash.covering_masks(2)
    for i in range(64):
        for j in range(64):
            assert any(not m & (1 << i | 1 << j) for m in masks)


def test_url_rules(spark):
    cases = {  # url: host, path, rule, verdict
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "no-scheme/path": ("", "", None, "allow"),
        "http://a.NET/x?q#f": ("a.net", "/x", "net/", "block"), "http://example.net/en/1": ("example.net", "/en/1", "example.net/en/", "allow"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"), "https://www.example.com/de/a://b": ("www.example.com", "/de/a://b", "example.com/de/", "block"),
        "x://x.org/fr/#": ("x.org", "/fr/", "org/fr/", "allow"), "x://x.org/FR/": ("x.org", "/FR/", None, "allow"), "x://net": ("net", "", None, "allow"),
        "http://casino.example.com/": ("casino.example.com", "/", None, "block"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judged_urls(pages).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_thousands_of_url_rules_equal_trying_each_one(spark):
    dice = random.Random(4)
    word = lambda: dice.choice("abcdefgh") + dice.choice("xyz") + str(dice.randrange(9))
    sites = {f"{word()}.{dice.choice(['com', 'org'])}/{dice.choice(['', word() + '/', word()])}" for _ in range(3_000)}
    rules = tuple(urls.site_rule(dice.choice(["allow", "block"]), site) for site in sorted(sites)) + tuple(urls.word_rule("block", word()) for _ in range(20))
    pages = [f"http://{dice.choice(['', 'www.'])}{word()}.{dice.choice(['com', 'org', 'net'])}/{word()}/{word().upper()}" for _ in range(300)]
    got = urls.judged_urls(spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"), rules)
    assert got.count() == len(pages)
    for row in got.collect():
        address = f"//{row.host}{row.path}"
        fitting = [r for r in rules if re.search(r.pattern, address)]
        best = max(fitting, key=lambda r: (r.listed, len(r.name), r.action == "allow", r.name), default=None)
        assert (row.rule or row.word, row.verdict) == ((best.name, best.action) if best else (None, "allow")), address
    assert urls.judged_urls(spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string"), ()).first().verdict == "allow"


def test_ids_equal_the_library_also_around_long_blank_runs():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, library = tokens.encoder(path), tokenizers.Tokenizer.from_file(path)
    blanks = " " * 1_000_000
    texts = ["", " a  b\n\n c ", "it's 12 \u3000x", blanks, f"a{blanks}b", f"{blanks}\n", f"a \n{blanks}\tb{blanks}1", "\x1c" * 5 + " a"]
    for text in texts:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text[:20]


def _seconds(work, text):
    start = time.perf_counter()
    work(text)
    return time.perf_counter() - start


def test_time_grows_with_the_length_of_texts_full_of_findings():
    # Made-up texts: many addresses beside one disguised one, and many harmless phrases.
    addresses = lambda n: " ".join(f"user{i}@site.org" for i in range(n)) + " jo at example dot com"
    lexicon = toxicity.Lexicon({"trash": 4.0}, ("trash can",), 6.0, -2.0)
    automaton = lexicon.automaton()
    for work, text in ((pii.mask, addresses), (lambda t: lexicon.density(t, automaton), lambda n: " trash can" * n)):
        work(text(100))
        assert _seconds(work, text(32_000)) < 24 * _seconds(work, text(4_000)) + 0.1
