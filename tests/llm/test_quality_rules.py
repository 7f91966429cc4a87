"""Text figures against direct counting, and votes that tell junk from text."""

from __future__ import annotations

import random
import re
from collections import Counter

from meterflow.llm.quality_rules import judge_texts, learn_votes, text_figures


def figures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_figures_match_direct_counts(spark):
    r = random.Random(9)
    texts: list[str | None] = [None, "", " \n\t", "a", "\x85é\u00a0b c", "a\x0bb\x0cc\rd", "x y z u v x y z u v", "a " * 50]
    for _ in range(150):
        words = ["".join(r.choice("abé#|") for _ in range(r.randint(1, 2))) for _ in range(r.randint(0, 60))]
        texts.append("".join(w + r.choice([" ", "  ", "\n", "\t", "\n\n"]) for w in words) * r.randint(1, 2))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {x.doc_id: x for x in text_figures(docs).collect()}
    for i, text in enumerate(texts):
        x = got[i]
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == figures(text), text


def test_votes_tell_junk_from_text(spark):
    r = random.Random(10)
    say = lambda: " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 9))) for _ in range(r.randint(60, 200)))
    clean = [say() for _ in range(200)]
    junk = [say().replace(" ", "%% ") for _ in range(15)] + [say().upper().replace(" ", "!! ") for _ in range(15)]
    rows = list(enumerate(clean + junk + ["buy now\n" * 90] * 10 + [None]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {x.doc_id: x.clean for x in judge_texts(docs).collect()}
    assert all(got[i] > 0.5 for i in range(200))
    assert all(got[i] < 0.5 for i in range(200, len(rows)))
    assert judge_texts(docs.limit(0)).collect() == []


def test_texts_without_a_vote_are_left_to_the_prior():
    """Whatever the votes on other texts, and however many texts have none."""
    learned = [learn_votes([((0, 0), n), ((0, 1), 20), ((-1, 0), 60), ((-1, 1), 5)]) for n in (0, 900, 10**9)]
    assert learned[0] == learned[1] == learned[2]
    odds, (symbols, prose) = learned[0]
    assert odds > 0 and odds + symbols[-1] < 0 and prose[1] >= 0
    assert learn_votes([])[0] > 0


def test_agreeing_rules_gain_weight():
    odds, rules = learn_votes([((-1, -1, 0), 300), ((0, 0, -1), 100), ((0, 0, 1), 900), ((-1, 0, 1), 40)])
    assert rules[1][-1] < rules[0][-1] < 0
