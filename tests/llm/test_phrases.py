"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from tillstream.llm import collocations as C


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def best_phrases(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        hidden = {p[i:i + 2] for p, longer in often.items() if len(p) == 3 for i in (0, 1) if 100 * longer >= 50 * f[p[i:i + 2]]}
        scored = []
        for p, a in often.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in hidden:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows(texts):
    # Made-up prose with set phrases, in two languages and without one; odd separators and capitals.
    prose = ["new York City, new york city! in New York\tnow", "salt and pepper; salt and vinegar\x0band salt. and", "ÉTÉ été a a a a a:b"]
    found = [(("en", "fr", None)[i % 3], prose[(i * i) % 3] + " " + prose[i % 3]) for i in range(90)]
    return found + [("en", text) for text in texts.values()]


@pytest.mark.parametrize("chunk", [C.CHUNK_BYTES, 500])
def test_phrases_match_brute_force(spark, rows, monkeypatch, chunk):
    monkeypatch.setattr(C, "PART_BYTES", 100_000)
    frame = spark.createDataFrame([(*row, "x") for row in rows], "lang string, text string, gram string").repartition(3)
    for min_count, top in ((10, 2000), (2, 7)):
        got = sorted(tuple(r) for r in C.collocations(frame, min_count=min_count, top=top, chunk_bytes=chunk).collect())
        assert got == best_phrases(rows, min_count, top)


def test_no_texts_and_no_words(spark):
    for rows in ([], [(None, None), ("en", " .,\n")]):
        assert C.collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 999_999_999_999, 1_000_000_000_039, 1_000_000_000_061
    frame = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert frame.select(C.cut_score(frame.a, frame.l, frame.r)).first()[0] == 1_000_000 * a * a // (left * right)
