"""The published calendar and the repeated phrases, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from sheetlens.operators.phrases import cut_texts, repeated_phrases


def _longest_repeats(texts: list[list[str]]) -> set[tuple]:
    """By definition: every run of two or more words, kept if no longer one that holds it occurs as often."""
    runs = [(i, tuple(t[a:b])) for i, t in enumerate(texts) for a in range(len(t)) for b in range(a + 2, len(t) + 1)]
    count, verses = Counter(r for _, r in runs), Counter(r for _, r in set(runs))
    repeated = {r: n for r, n in count.items() if n > 1}
    inside = lambda short, long: any(long[k:k + len(short)] == short for k in range(len(long) - len(short) + 1))
    return {(" ".join(r), len(r), n, verses[r]) for r, n in repeated.items()
            if not any(len(o) > len(r) and m == n and inside(r, o) for o, m in repeated.items())}


def test_repeated_phrases_match_their_definition(spark):
    rng = random.Random(4)
    texts = [[rng.choice("abcdefgh") for _ in range(rng.randint(0, 9))] for _ in range(60)]
    texts += [list("xyxyxyx"), list("pqrstuvw"), list("pqrstuvw"), list("kpqrstuvm"), ["z"], ["z"], list("nn"), list("nnn")]
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "words array<string>")
    found = [tuple(r) for r in repeated_phrases(df).collect()]
    assert len(found) == len(set(found)) and set(found) == _longest_repeats(texts)
    assert repeated_phrases(df.limit(0)).collect() == []


def test_only_pairs_that_recur_leave_a_text_uncut(spark):
    """Runs across a pair of words that occurs once are never counted, which would shuffle every pair and triple."""
    texts = [list("abcdef"), list("ghabijkl"), list("mnop"), list("mnop"), [], ["a"], None]
    rows = cut_texts(spark.createDataFrame([(t,) for t in texts], "words array<string>")).collect()
    assert sorted(("".join(r.words), [c.start for c in r.cuts]) for r in rows) == [
        ("abcdef", [2, 3, 4, 5]), ("ghabijkl", [1, 2, 4, 5, 6, 7]), ("mnop", []), ("mnop", [])]


def test_empty_words_and_copies_of_texts_count_like_others(spark):
    texts = [["", ""], ["", ""], ["a", "", "b"], ["a", "", "b"], ["a", "", "b", "c"], [""], None, None]
    found = repeated_phrases(spark.createDataFrame([(t,) for t in texts], "words array<string>")).collect()
    assert sorted(map(tuple, found)) == [(" ", 2, 2, 2), ("a  b", 3, 3, 3)]
