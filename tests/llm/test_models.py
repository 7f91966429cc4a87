"""URL, language and quality models on small made-up inputs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from corpus_pipeline import keep_known_languages
from meterflow.llm.language import STRETCH, PhraseReader, labelled_samples, recognise_language
from meterflow.llm.quality_vote import fit_voters, vote_quality
from meterflow.llm.url_filter import BINS, ORDER, CharacterModels, judge_urls


def test_longest_rule_wins_and_models_judge_the_rest(spark):
    fixed = [
        (1, "http://A.example.ORG/es/x?q", "a.example.org", "/es/x", "example.org/es/", "block"),
        (2, "https://example.org/en/12#a", "example.org", "/en/12", "example.org/en/1", "block"),
        (3, "https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        (4, "http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ]
    other = [(5, "http://a.org", "a.org", ""), (6, None, "", ""), (7, "a.org/x", "", ""), (8, "x://?/y", "", ""), (9, "", "", "")]
    rows = [(i, u, "h") for i, u, *_ in fixed + other]
    rows += [(100 + i, f"http://a{i}.org/good/{i}", "") for i in range(80)]
    rows += [(200 + i, f"http://b.example.org/es/casino/{i}", "") for i in range(80)]
    rows += [(300, "http://c.net/good/5", ""), (301, "http://c.net/es/casino/5", "")]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string, host string")
    got = judge_urls(pages).collect()
    assert len(got) == len(rows) + 1
    by_id = {r.page_id: r for r in got}
    for i, _, *expected in fixed:
        assert [by_id[i].host, by_id[i].path, by_id[i].rule, by_id[i].verdict] == expected
    for i, _, *expected in other:
        assert [by_id[i].host, by_id[i].path] == expected and by_id[i].rule is None
    assert (by_id[300].verdict, by_id[301].verdict) == ("allow", "block")
    assert judge_urls(pages.limit(0)).collect() == []


def test_piece_counts_match_a_plain_search():
    r = random.Random(3)
    samples = {k: "".join(r.choice(a) for _ in range(300)).encode() for k, a in (("x", "abc "), ("y", "abd"))}
    reader = PhraseReader(samples)
    texts = ["".join(r.choice("abcdé ") for _ in range(n)).encode() for n in (1, 9, STRETCH - 3, STRETCH)]
    offsets = np.cumsum([0, *map(len, texts)])
    texts = [b"".join(texts)[a:b] for a, b in zip(offsets, offsets[1:])]
    bits = reader.entropies(np.frombuffer(b"".join(texts), np.uint8), offsets)
    for text, row in zip(texts, bits, strict=True):
        for sample, weight, found in zip(samples.values(), reader.bits, row, strict=True):
            pieces, piece = 1, b""
            for k in range(len(text)):
                piece += text[k : k + 1]
                if piece not in sample:
                    pieces, piece = pieces + 1, text[k : k + 1] if text[k : k + 1] in sample else b""
            assert found == pieces * weight / len(text) or len(text) > STRETCH


def test_languages_and_odd_texts(spark):
    r = random.Random(6)
    say = lambda words, n: " ".join(r.choice(words) for _ in range(n))
    words = {"en": "the and of with house water".split(), "de": "der und mit haus wasser für".split()}
    rows = [(i, say(words[k], 40), k) for i, k in enumerate(["en", "de"] * 30)]
    labelled = spark.createDataFrame([*rows, (99, None, "fr"), (98, "x", None)], "doc_id long, text string, lang string")
    samples = labelled_samples(labelled)
    assert set(samples) == {"en", "de"}
    odd = [(1, "water AND house"), (2, "Wasser für der"), (3, None), (4, ""), (5, "12 %"), (6, "the house of " * 9000)]
    docs = spark.createDataFrame(odd * 2, "doc_id long, text string")
    got = recognise_language(docs, samples).collect()
    assert {(x.doc.doc_id, x.lang_pred) for x in got} == {(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en")}
    assert len(got) == 12 and all(0 <= x.score <= 1 for x in got)
    assert {x.lang_pred for x in recognise_language(docs, {}).collect()} == {"und"}


def test_unlabelled_documents_stay(spark):
    rows = [(1, "water and house", None), (2, "12 %", None), (3, None, None), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {x.doc_id for x in kept.collect()} == {1, 4}


def test_neighbours_vote_on_quality(spark):
    r = random.Random(8)
    say = lambda junk: " ".join("".join(r.choice("abcdef") for _ in range(6)) + "%$" * junk for _ in range(50))
    rows = [(i, say(i % 2)) for i in range(120)]
    docs = spark.createDataFrame([*rows, (500, None), (501, ""), (502, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)] + [(None, 1), (3, None)], "doc_id long, label int")
    got = {x.doc.doc_id: x.score for x in vote_quality(docs, fit_voters(docs, labels)).collect()}
    assert all((got[i] > 0.7) == (i % 2 == 0) for i in range(80, 120))
    assert got[500] == got[501] == 0 and 0 <= got[502] <= 1
    assert fit_voters(docs, labels.limit(0)) is None
    assert {x.score for x in vote_quality(docs, None).collect()} == {0.0}


def test_a_url_scores_alike_in_any_batch():
    r = np.random.default_rng(4)
    models = CharacterModels(r.integers(0, 50, 2 * (ORDER + 1) * BINS).astype(float))
    urls = ["http://a.org/x", "", "https://b.net/casino/1", "q" * 300]
    together = models.difference(pa.array([*urls, *urls[::-1]]))
    alone = [models.difference(pa.array([u]))[0] for u in urls]
    assert np.allclose(together, [*alone, *alone[::-1]])
