"""Texts of a megabyte that repeat what the operators look for take seconds, not hours."""

from __future__ import annotations

import os
import random
import re
import time

import pyarrow as pa
import pytest

from sheetlens.llm import html_text, pii, token_counts, toxicity

MB, SECONDS = 1 << 20, 20


@pytest.fixture(autouse=True)
def in_time():
    start = time.perf_counter()
    yield
    assert time.perf_counter() - start < SECONDS


@pytest.mark.parametrize(("part", "seen"), [
    ("<b>", ""), ("<a ", "<a " * (MB // 3) + "end"), ("<ul><li>", "end"), ("<div>", "end"), ("<td>", "end"), ("</i>", "end"), ("<a \">", "end")])
def test_pages_of_one_repeated_tag(part, seen):
    text = html_text.visible_text(part * (MB // len(part)) + "end")
    assert text.endswith("end") and len(text) <= MB + 10_000
    if seen not in ("", "end"):
        assert text == seen


def test_nested_lists_around_many_lines():
    text = html_text.visible_text("<ul><li>" * 2000 + "line<br>" * 100_000)
    assert text.count("line") == 100_000 and len(text) < 10 * MB


def test_tags_after_one_that_never_ends():
    assert html_text.visible_text("<p>a</p><p title=\"x>b</p><p>c</p>") == "a\n\nb\n\nc"
    assert html_text.visible_text("a <b>b</b> <i") == "a b <i"


def test_hidden_rows_and_cells_leave_no_gap():
    page = "<table><tr><td>a<td hidden>x<td>b<tr hidden><td>y<td>z<tr><td>c<td>d</table>"
    assert html_text.visible_text(page) == "a  b\nc  d"


@pytest.mark.parametrize("text", ["a" * MB + "@", "a@" * (MB // 2), "1" * MB + ".1.1", "1.1.1" + "1" * MB, "+1" + " " * MB, "1-" * (MB // 2)])
def test_near_misses_of_personal_data(text):
    assert pii._found(pa.array([text])) == [[]]


def test_addresses_equal_the_plain_pattern():
    rng = random.Random(2)
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    texts = ["".join(rng.choices("ab@@..-_ é", k=rng.randint(0, 25))) for _ in range(20_000)]
    found = [[(s["start"], s["end"]) for s in spans if s["kind"] == "email"] for spans in pii._found(pa.array(texts))]
    assert found == [[m.span() for m in pattern.finditer(t)] for t in texts]


def test_network_addresses_equal_the_plain_pattern():
    rng = random.Random(3)
    texts = ["".join(rng.choices(["1", "25", "256", ".", ".", ".", " "], k=rng.randint(0, 20))) for _ in range(20_000)]
    found = [[(s["start"], s["end"]) for s in spans if s["kind"] == "ip"] for spans in pii._found(pa.array(texts))]
    assert found == [[m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", t) if all(int(p) <= 255 for p in m[0].split("."))] for t in texts]


def test_security_numbers_beside_other_numbers():
    # The numbers are made up for this test.
    texts = ["ssn 123-45-6789 2024", "ssn 12 123-45-6789", "ssn 123-45-67890", "ssn 1-123-45-6789", "123-45-6789"]
    assert [len(spans) for spans in pii._found(pa.array(texts))] == [1, 1, 0, 0, 0]


def test_terms_and_exceptions_side_by_side():
    # The insult is a made-up word.
    lexicon = toxicity.Lexicon((("zorgl", 5.0),), ("zorgle club",))
    text = "zorgle club zorgle " * (MB // 19)
    assert toxicity.density(text, lexicon) > 0


@pytest.mark.skipif(not os.path.isdir(os.environ.get("TOKENIZER_DIR", "")), reason="TOKENIZER_DIR names no folder")
@pytest.mark.parametrize("text", ["a" * 200_000, " " * 200_000, "日本語の文章" * 30_000])
def test_tokens_of_texts_without_word_breaks(text):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert token_counts.counter(path).count(text) == len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
