"""Common lines, terms of sources and periodic stretches against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sheetlens.llm import line_dedup, periodic, source_divergence

WHITE = " \t\n\x0b\f\r"


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_common_lines_go_from_every_document(spark):
    lines = ["Read more", " read MORE\t", "É", "é", "", " ", "x\x0b", "only", "\x0bX", "Ünlü A", "ünlü a", "r\r"]
    rng = random.Random(2)
    texts = ["\n".join(rng.choice([*lines, f"line {rng.randint(0, 99)}"]) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate([*texts, None, "", "\n", "Read more\n" * 500])] + [(None, "Read more\nown"), (3, "x"), (3, "x")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_lines int")
    key = lambda line: fold(line.strip(WHITE))
    held = Counter(k for _, t in rows for k in {key(line) for line in (t or "").split("\n")})
    expected = []
    for i, text in rows:
        own = (text or "").split("\n")
        kept = [line for line in own if not key(line) or held[key(line)] < 10]
        expected.append((i, len(own), len(own) - len(kept), "\n".join(kept)))
    assert sorted(map(tuple, line_dedup.drop_common_lines(docs).collect()), key=str) == sorted(expected, key=str)
    assert line_dedup.drop_common_lines(docs.limit(0)).count() == 0


def test_common_lines_need_no_python_in_tasks(spark):
    docs = spark.createDataFrame([(1, "a\nb")], "doc_id long, text string")
    plan = line_dedup.drop_common_lines(docs, min_docs=1)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def source_parts(rows, min_docs, top):
    """All excesses over other sources and languages in plain Python integers."""
    count, texts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [fold(t) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        count[lang or "", source or ""].update(terms)
        texts[lang or ""].update(set(terms))
    out = []
    for lang in texts:
        kept = [t for t, n in texts[lang].items() if n >= min_docs]
        of = {s: c for (other, s), c in count.items() if other == lang}
        share = lambda c: {t: 1 + 10 ** 9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        excess = lambda p, q: (p - q) ** 2 // q
        p, q = {s: share(c) for s, c in of.items()}, share(sum(of.values(), Counter()))
        for s in of:
            pairs = [(o, sum(excess(p[s][t], p[o][t]) for t in kept)) for o in of if o != s]
            terms = [(t, excess(p[s][t], q[t])) for t in kept if of[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda f: (-f[1], f[0].encode()))
                out += [(lang, s, part, *f, i + 1) for i, f in enumerate(found[:top if part == "term" else None])]
    return sorted(out)


def test_source_divergence_matches_plain_counts(spark):
    rng = random.Random(4)
    words = ["a", "B", "abcdefgh", "abcdefghi", "ABCDEFGH", "sixteenletterss", "sixteenletterssx", "seventeenletterss", "seventeenlettersz",
             "é", "É", "日本語日本語日本語", "日本語日本語日本詞", "x" * 300, "it's", "a1b", " ", "\U0001F600", "_", "zz"]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "S3", "", None]),
             rng.choice([" ", ",", "-"]).join(rng.choices(words[:rng.randint(1, 20)], k=rng.randint(0, 30)))) for _ in range(150)]
    rows += [("xx", "s1", None), ("xx", "s2", "once only"), ("en", "none", ""), ("yy", "alone", "b b"), ("yy", "alone", "b"), ("yy", "alone", "b")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "lang string, source string, text string, value int")
    found = sorted(map(tuple, source_divergence.divergences(docs, top=6).collect()))
    assert found == source_parts(rows, 3, 6)
    assert source_divergence.divergences(docs.limit(0)).count() == 0


def plain_runs(words):
    """All runs by trying every period at every place."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q) and not any(a <= i and b >= j + q and q % p == 0 for a, b, p in found):
                found.append((i, j + q, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_words(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        unit = [rng.randint(0, rng.choice([1, 2, 5, 50])) for _ in range(rng.randint(1, 9))]
        words += (unit * rng.randint(1, 9))[:rng.randint(1, 60)]
    return words


def test_runs_match_a_search_of_all_periods():
    rng = random.Random(1)
    for _ in range(150):
        texts = [periodic_words(rng) for _ in range(rng.randint(0, 5))]
        before = np.cumsum([0, *map(len, texts)])
        found = periodic.runs(np.array([w for t in texts for w in t], np.int64), before)
        assert list(zip(*(f.tolist() for f in found), strict=True)) == [
            (a + before[i], b + before[i], q) for i, t in enumerate(texts) for a, b, q in plain_runs(t)]


@pytest.mark.parametrize(("words", "period"), [([7] * 200_000, 1), ([*range(40_000)] * 5, 40_000), ([1, 1, 2] * 60_000, 3)])
def test_runs_of_very_long_texts(words, period):
    start, end, found = periodic.runs(np.array(words), np.array([0, len(words)]))
    assert (start.tolist(), end.tolist(), found.tolist()) == ([0], [len(words)], [period])


def test_runs_are_collapsed_in_the_text(spark):
    texts = ["so very very very very very very good", None, "", " \n", "a b\tc  d", "x y x y x y x y z z z z z z\n", "A a A a A a A a"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(1, "again", "")], "doc_id long, text string, runs string")
    rows = [tuple(r) for r in periodic.collapse_runs(docs).orderBy("doc_id", "text").collect()]
    assert rows == [(0, [(1, 6, 1)], (1, 6, 1), "so very good"), (1, [], None, ""), (1, [], None, "again"), (2, [], None, ""), (3, [], None, ""),
                    (4, [], None, "a b c d"), (5, [(0, 8, 2), (8, 6, 1)], (8, 6, 1), "x y z"), (6, [(0, 8, 2)], (0, 8, 2), "A a")]
    assert periodic.run_digests(docs.limit(0)).count() == 0
