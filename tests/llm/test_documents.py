"""Operators on documents against brute force, library results and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sheetlens.llm import html_text, minhash, packing, pieces, pii, shingles, token_counts, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not os.path.isdir(TOKENIZERS), reason="TOKENIZER_DIR names no folder")
LETTERS = ["a", "Bc", "é", "É.", "ß", "'s", "'re", "'", " ", "  ", "\n", " ", "　", "日", "1", ".", "!", "the", " the",
           "<|endoftext|>", "<|endof", "\x1c", "😀"]


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def documents(spark, texts, first_id=0):
    rows = [(i + first_id, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string")


def jaccard_groups(texts, percent):
    """Least linked id per text, by comparing all pairs of word shingles."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return group, [len(s) for s in sets]


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    base = [f"w{rng.randint(0, 9999)}" for _ in range(80)]
    texts = [" ".join(base), " ".join(base).upper(), None, "", " \n ", "one two", "One  two", "two one"]
    for edits in (1, 1, 2, 3, 4, 6, 9):
        words = list(base)
        for _ in range(edits):
            words[rng.randrange(80)] = "new"
        texts.append(" ".join(words))
    group, sizes = jaccard_groups(texts, 85)
    rows = minhash.near_duplicates(documents(spark, texts), percent=85).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == group
    assert [r.n_shingles for r in rows] == sizes
    assert [r.kept for r in rows] == [g == i for i, g in enumerate(group)]


def test_near_duplicates_in_a_group_of_many_blocks(spark):
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(base[:i % 110] + [f"x{i}"] + base[i % 110 + 1:]) for i in range(600)]
    texts.append(" ".join(f"other{i}" for i in range(50)))
    rows = minhash.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id for r in rows if r.kept} == {0, 600}


def test_near_duplicates_of_mixed_similarity_match_all_pairs(spark):
    """Copies of copies, whose buckets overlap without all being similar."""
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randint(0, 9999)}" for _ in range(70)) for _ in range(4)]
    while len(texts) < 44:
        words = rng.choice(texts).split()
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            words[rng.randrange(70)] = f"x{rng.randint(0, 9999)}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    rows = minhash.near_duplicates(documents(spark, texts), percent=85).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == jaccard_groups(texts, 85)[0]


def test_keep_first_keeps_rows_without_id_and_one_of_repeated_rows(spark):
    text = "a b c d e f g h"
    df = spark.createDataFrame([(1, text), (1, text), (2, text), (None, "only here"), (3, None)], "doc_id long, text string")
    assert sorted(minhash.keep_first(df).collect(), key=str) == sorted([(1, text), (None, "only here"), (3, None)], key=str)
    assert minhash.keep_first(df.limit(0)).count() == 0


def test_rows_that_repeat_an_id_are_judged_by_their_own_text(spark):
    words = [f"w{i}" for i in range(60)]
    near, other = " ".join([*words[:-1], "new"]), " ".join(f"other{i}" for i in range(60))
    for first in (near, " ".join(words)):
        rows = [(0, " ".join(words)), (1, first), (1, other), (2, None), (2, other + " x"), (3, other)]
        df = spark.createDataFrame(rows, "doc_id long, text string")
        found = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(df).collect()}
        assert found == {(0, 56, 0, True), (1, 56, 0, False), (1, 56, 1, True), (2, 0, 2, True), (2, 57, 1, False), (3, 56, 1, False)}
        assert sorted(map(tuple, minhash.keep_first(df).collect()), key=str) == sorted([rows[0], rows[2], rows[3]], key=str)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(0)
    random_set = lambda n: rng.integers(0, 2 ** 62, n).astype(np.uint64)
    sets = [np.concatenate([shared, random_set(50)]) for shared in (random_set(200) for _ in range(100)) for _ in range(2)]
    signature = minhash.signatures(np.concatenate(sets), np.arange(201) * 250, 151)
    same = (signature[::2] == signature[1::2]).mean(axis=1)
    assert abs(np.mean(same) - 200 / 300) < 0.02


def test_shingle_sets_hash_equal_words_alike():
    flat, offsets = shingles.shingle_sets(pa.array(["A b c d e f", "x a B c d e", "a b", None]), 5)
    sets = [set(flat[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    assert [len(s) for s in sets] == [2, 2, 1, 0] and len(sets[0] & sets[1]) == 1


def test_personal_data_matches_plain_patterns(spark):
    # All addresses and numbers are made up for this test.
    texts = ["mail é a.b@c.example, x@y.example.org; ip 10.0.0.255 not 10.0.0.256", "card 4111 1111 1111 1111 or 4111-1111-1111-1112",
             "call +1 (555) 010-9999 now", "iban DE89 3704 0044 0532 0130 00", "ssn 123-45-6789 but not 123-45-6780 far away" + " x" * 60,
             None, "", "@ + . 1.2.3.4.5.6.7.8"]
    rows = pii.personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [
        (2, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0), (0, 2, 0, 0)]
    assert rows[0].spans.startswith("email:7:20,email:22:37,ip:")
    assert rows[3].spans == "iban:5:32" and rows[4].spans.startswith("ssn:4:15")
    assert rows[5].base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = [r[0] for r in documents(spark, texts).orderBy("doc_id").select(pii.mask_spans("text")).collect()]
    assert masked[2] == "call <PHONE> now" and masked[5] is None and masked[6] == ""


def test_account_numbers_end_where_their_country_says(spark):
    # The account numbers are published examples, the texts are made up for this test.
    texts = ["DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "GB29NWBK60161331926819 2024 NOTE", "pay NO93 8601 1117 947 OR FR14 2004 1010 0505 0001 3M02 606 NOW",
             "DE89 3704 0044 0532 0130 01 BIC", "DE89370400440532013000BIC"]
    masked = [r[0] for r in documents(spark, texts).coalesce(1).orderBy("doc_id").select(pii.mask_spans("text")).collect()]
    assert masked == ["<IBAN> BIC COBADEFFXXX", "<IBAN> 2024 NOTE", "pay <IBAN> OR <IBAN> NOW", *texts[3:]]


def test_toxicity_learns_terms_and_counts_length(spark):
    rng = random.Random(3)
    # The insults are made-up words.
    words = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    texts = [[rng.choice(words) for _ in range(60)] for _ in range(400)]
    for i in range(0, 400, 4):
        for _ in range(4):
            texts[i][rng.randrange(60)] = rng.choice(["Zorgle", "zorgling", "blarfed", "bl4rf"])
    docs = documents(spark, [" ".join(t) for t in texts])
    labels = docs.selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) as toxic")
    rows = toxicity.toxicity_scores(docs, labels).collect()
    held = [r for r in rows if r.held_out]
    assert held and all(r.predicted == (r.doc_id % 4 == 0) for r in held)
    lexicon = toxicity.Lexicon((("zorgl", 5.0),), ("zorgle club",))
    assert toxicity.density("ZОRGLE", lexicon) > toxicity.density("zorgle " + "word " * 90, lexicon) > 0
    assert toxicity.density("the zorgle club", lexicon) == toxicity.density(None, lexicon) == toxicity.density("azorgle", lexicon) == 0
    assert toxicity.learn(docs, labels.limit(0)).terms == ()


def test_toxicity_learns_from_few_labels(spark):
    # The insult is a made-up word.
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=3)) for _ in range(30)) + " zorgle" * (i in (0, 10, 20, 30)) for i in range(100)]
    docs = documents(spark, texts)
    lexicon = toxicity.learn(docs, docs.selectExpr("doc_id", "cast(doc_id % 10 = 0 as int) as toxic"))
    assert [term for term, _ in lexicon.terms] == ["zorgle"]


def test_toxicity_counts_unlike_texts_with_a_common_phrase_and_near_copies_once(spark):
    # The insults are made-up words; "zorgle" is in unlike texts, "blarf" in near copies of one text.
    texts = [f"aa bb cc zorgle u{i} ee ff gg hh" for i in range(4)]
    texts += [" ".join(f"c{j}" for j in range(60)) + f" blarf n{i}" for i in range(30)]
    texts += [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(60)]
    docs = documents(spark, texts)
    lexicon = toxicity.learn(docs, docs.selectExpr("doc_id", "cast(doc_id < 34 as int) as toxic"))
    assert [term for term, _ in lexicon.terms] == ["zorgle"]


@needs_tokenizers
def test_token_counts_of_all_prefixes_match_the_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(path), token_counts.PrefixCounter(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    texts = made_up_texts(300)
    for text in texts:
        assert counter.prefixes(text) == [count(text[:i]) for i in range(len(text) + 1)]
    rows = token_counts.token_counts(documents(spark, [*texts, None]), path, budget=6).orderBy("doc_id").collect()
    for text, row in zip([*texts, ""], rows, strict=True):
        assert (row.n_tokens, row.n_bytes) == (count(text), len(text.encode()))
        assert row.fitting_chars == max(i for i in range(len(text) + 1) if count(text[:i]) <= 6)


@needs_tokenizers
def test_packing_holds_every_id_once(spark):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), [*made_up_texts(200), None, "word " * 5000]
    rows = packing.pack(documents(spark, texts), path).collect()
    assert len({r.sequence_id for r in rows}) == len(rows) and {r.offset for r in rows} == {0}
    assert all(r.length == len(r.ids) == 1 << r.bucket <= 2048 for r in rows)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [t for r in own for t in r.ids] == [*library.encode(text or "", add_special_tokens=False).ids, 1]


@needs_tokenizers
def test_pieces_match_the_library_on_the_same_scores(spark):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as format
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    own, model = pieces.PieceModel(path), format.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = format.TrainerSpec.UNIGRAM
    for i, piece in enumerate(model.pieces):
        if piece.type == 1:
            piece.score = own.score[i]
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = [t for t in made_up_texts(300)] + ["The quick brown fox jumps over the lazy dog."]
    ids, at = own.encode(pa.array(texts))
    score = lambda found: sum(own.score[i] if i not in own.value else 0.0 for i in found)
    for text, a, b in zip(texts, at[:-1], at[1:], strict=True):
        assert score(ids[a:b].tolist()) == pytest.approx(score(library.encode(text)), abs=1e-3)  # equal scores may split differently
        assert own.decode(ids[a:b].tolist()) == text
    rows = pieces.encode_documents(documents(spark, [*texts, None]), path).collect()
    assert all(r.restored for r in rows)


def test_page_text_keeps_layout_and_drops_what_is_hidden(spark):
    page = ("<title>t</title><p>a<p>b <b>c</b>d<ul><li>x<li>y<ol><li>1<li>2</ol></ul><table><tr><th>name<th>n<tr><td>long cell<td>2</table>"
            "tail<br>new &amp; old<div hidden>no</div><script>var a='<p>'</script><pre>k\n  l</pre>")
    assert html_text.visible_text(page) == (
        "a\n\nb cd\n\n- x\n- y\n  1. 1\n  2. 2\n\nname       n\nlong cell  2\n\ntail\nnew & old\n\nk\n  l")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "<"), (4, "u", "</p><td>x")], "page_id long, url string, html string")
    assert [r.text for r in html_text.page_texts(pages).orderBy("page_id").collect()][1:] == ["", "<", "x"]


@pytest.mark.parametrize("page", [
    "<html><head><title>t</title><body><p>Hello", "<head><meta charset=utf-8><style>p {}</style>\n<p>Hello", "<head><title>t</title>\nHello",
    "<head><template><p>no</p></template><link rel=icon></head><body>Hello"])
def test_page_text_follows_a_head_without_end_tag(page):
    assert html_text.visible_text(page) == "Hello"


def test_page_text_is_hidden_by_attribute_names_and_style_only():
    shown = ['class="nav hidden md:flex"', "title='The hidden valley'", 'data-x="style=display:none"', "aria-hidden=false", "title=hidden",
             'style="backface-visibility: hidden"', ""]
    unseen = ["hidden", 'class="a" HIDDEN=""', "id=a hidden", 'style="color: red; display : none"', "style=visibility:hidden"]
    assert [html_text.visible_text(f"<div {a}>x</div>") for a in shown] == ["x"] * len(shown)
    assert [html_text.visible_text(f"<div {a}>x</div>") for a in unseen] == [""] * len(unseen)


@pytest.mark.parametrize(("page", "text"), [
    ('<p><svg class="i"/> Call us</p>', "Call us"), ("<body><math/>a<p>b", "a\n\nb"), ("<p><svg><path d='M0'><p>after", "after"),
    ("<p>See <svg>no SVG<title>no</title><style/><defs><text>no</text></defs><g><text>Jan</text><text>Feb</text></g></svg>.", "See Jan Feb ."),
    ("<svg><text><![CDATA[a > b]]></text><foreignObject><div>c</div></foreignObject></svg>", "a > b\nc"),
    ("<p>so <math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>no</annotation></semantics></math>", "so x= 1 2"),
    ("<p>a<svg><title>no</svg>b<p><desc>c</desc><svg width=1/>no</svg>d", "ab\n\ncd")])
def test_page_text_shows_formulas_and_labels_of_drawings(page, text):
    assert html_text.visible_text(page) == text
