"""Near duplicates, benchmark leaks, page text, URL lists and edit-aware counts against plain versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from aqicast.llm import decontamination, main_text, near_duplicates, token_counts, url_filter
from aqicast.llm.components import connected_components
from aqicast.llm.group_join import join_groups
from aqicast.llm.queries import RANKS, tokenizer_file
from tests.llm.corpus import corpus, documents, sentence_words


def _edited(words: list[str], edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[], sentence_words(rng, 1), [words[at], *sentence_words(rng, 1)]])
    return words


def _longest_common(a, b) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
        row = new
    return row[-1]


def test_alignment_equals_the_longest_common_subsequence():
    rng = random.Random(7)
    for _ in range(200):
        a = [rng.randrange(rng.choice([2, 9, 500])) for _ in range(rng.randint(1, 40))]
        b = [x if rng.random() > 0.08 else rng.randrange(500) for x in a if rng.random() > 0.05] or [1]
        share = 2 * _longest_common(a, b) / (len(a) + len(b))
        found = near_duplicates.aligned_similarity(np.array(a, np.uint64), np.array(b, np.uint64))
        assert found == pytest.approx(share if share >= 0.8 - 1e-9 else 0)


def test_copies_and_near_copies_share_a_group(spark):
    rng = random.Random(8)
    texts = corpus(9, size=30, words=200)
    base = texts[4].split()
    near = [" ".join(_edited(base, 4, rng)) for _ in range(40)]
    texts = texts + [texts[4], texts[5]] + near + [None, "", "one"]
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()}
    first = {}
    for i, text in enumerate(texts):
        expected = 4 if text in near else first.setdefault(text, i) if (text or "").strip(" \t\n") else i
        assert (got[i].group_id, got[i].kept) == (expected, expected == i), i
    docs = documents(spark, texts)
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_a_text_joins_a_group_through_a_member_inside_its_buckets(spark):
    rng = random.Random(13)
    base = sentence_words(rng, 240)
    # The excerpt of 192 words resembles the long texts and the excerpt of 154 words, which resemble each other too little.
    longer = [" ".join(base[:192] + sentence_words(rng, 48)) for _ in range(240)]
    texts = longer[:120] + [" ".join(base[:192]), " ".join(base[:154])] + longer[120:]
    got = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.group_id for r in got} == {0}


def test_rows_meet_their_group_whatever_its_size(spark):
    rows = [(key, i) for key, n in {"a": 50, "b": 9, "c": 1, "alone": 3}.items() for i in range(n)] + [(None, 0)]
    table = spark.createDataFrame(rows, "key string, i int")
    groups = spark.createDataFrame([("a", 50, 1), ("b", 9, 2), ("c", 1, 3), ("empty", 0, 4)], "key string, n long, fact int")
    expected = sorted((key, i, {"a": 1, "b": 2, "c": 3}[key]) for key, i in rows if key in ("a", "b", "c"))
    for shares in (1, 4, 10, 1000):
        assert sorted(tuple(r) for r in join_groups(table, groups, ["key"], len(rows), shares).collect()) == expected


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 150), (150, 180), (180, 200)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 140)}, 150: 150, 180: 150, 200: 150}


def test_edited_benchmark_items_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(10)
    items = [sentence_words(rng, rng.randint(15, 60)) for _ in range(60)]
    texts = [" ".join(sentence_words(rng, 40) + _edited(item, len(item) // 10, rng) + sentence_words(rng, 40)) for item in items]
    texts += corpus(11)
    rows = [(i, " ".join(item).upper() + ".") for i, item in enumerate(items)] + [(None, "x"), (900, None), (901, "too short")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert found <= {(i, i) for i in range(60)} and len(found) >= 58
    docs = documents(spark, texts)
    assert decontamination.drop_leaked(docs, benchmark).count() == len(texts) - len(found)
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("sentence", ["这是一篇关于城市空气质量的长篇报道。", "Сегодня в городе прошёл сильный дождь.", "Wczoraj wieczorem nad miastem przeszła gwałtowna burza.", "It is in the air of the city that we live."])
def test_main_text_without_an_article_element(sentence):
    body = " ".join([sentence] * 12)
    html = (
        f'<div class="menu"><a href="/">Home</a></div><div class="post"><h2>Air</h2><p>{body}</p><p>Short.</p></div>'
        f'<div class="comments"><p>{body}</p></div><div><a href="/x">Imprint</a></div>'
    )
    assert main_text.main_text(html) == f"Air\n{body}\nShort."


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content-sidebar-wrap"><article><p>{0}</p></article><div class="sidebar"><p>{1}</p></div></div>',
        '<div class="container no-sidebar"><div><p>{0}</p><p>{0}</p></div><div id="comments"><p>{1}</p></div></div>',
        '<div class="text widget"><p>{0}</p></div><div class="widget"><p>{0}</p></div><div class="menu"><p>{1}</p></div>',
        '<main><div class="no-sidebar"><article>{0}</article></div><div class="comments"><article>{1}</article></div></main>',
    ],
)
def test_names_of_containers_around_the_main_text_say_nothing(page):
    text, other = "It is in the air of the city that we live. " * 8, "This is what others say of it. " * 8
    got = main_text.main_text(page.format(text, other))
    assert got.split("\n") == [text.strip()] * page.count("{0}")


def test_main_text_of_a_page(spark):
    long_text = "the cat sat on the mat and it was happy to be in the sun for a day " * 3
    # An invented page with unclosed tags, a notice and comments inside the article.
    html = (
        "<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav>"
        f"<article><header><h1>Head &amp; more</h1></header><p>{long_text}<p>Yes.<div class='cookie-notice'>Accept?</div><p>Caf&eacute;\n  au<br>lait"
        "<section id=comments><p>First!</p></section></article><aside>Links</aside><form>Name</form><footer>&copy; me</footer>"
        "<script>var a='<p>no</p>';"
    )
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r.page_id: r for r in main_text.extract_main_text(pages).collect()}
    assert got[1].text == f"Head & more\n{long_text.strip()}\nYes.\nCafé au lait"
    assert got[1].n_chars == len(got[1].text) and got[2].text == got[3].text == "" and got[2].n_chars == 0


def test_captures_are_judged_by_the_list_of_their_time(spark):
    changes = spark.createDataFrame(
        [
            ("Bad.example", "spam", True, "2024-01-10"),
            ("bad.example", "spam", False, "2024-02-01"),
            ("bad.example", "adult", True, "2024-03-01"),
            ("ok.example/ads", "adverts", True, "2024-01-01"),
            (None, "x", True, "2024-01-01"),
            ("ok.example", "x", True, None),
        ],
        "pattern string, category string, listed boolean, changed_at string",
    )
    captures = [
        ("http://www.bad.example/a", "2024-01-09", None),
        ("https://www.bad.example:80/a?b", "2024-01-10", "spam"),
        ("bad.example", "2024-02-01", None),
        ("http://u@bad.example#x", "2024-05-01", "adult"),
        ("http://ok.example/ads/1", "2024-05-01", "adverts"),
        ("http://ok.example/adsx", "2024-05-01", None),
        ("http://notbad.example/", "2024-05-01", None),
        (None, "2024-05-01", None),
        ("http://bad.example", None, None),
    ]
    table = spark.createDataFrame(
        [(i, url, at, "x") for i, (url, at, _) in enumerate(captures)], "page_id long, url string, fetched_at string, pattern string"
    )
    got = {r.page_id: r for r in url_filter.judge_captures(table, changes).collect()}
    assert [(got[i].blocked, got[i].category) for i in range(len(captures))] == [(c is not None, c) for *_, c in captures]


def test_counts_after_edits_equal_a_new_encoding(spark):
    encoder = token_counts.encoding(tokenizer_file(name=RANKS))
    rng = random.Random(12)
    parts = ["a", "b ", " ", "  ", "\n", "é", "1", "'s", ".", " the", "ing", "漢"]
    for _ in range(60):
        text = "".join(rng.choices(parts, k=900))
        tree = token_counts.SegmentTree(text, encoder)
        for _ in range(5):
            start = rng.randint(0, len(text))
            end, new = min(len(text), start + rng.choice([0, 1, 400])), "".join(rng.choices(parts, k=rng.randint(0, 3)))
            text = text[:start] + new + text[end:]
            tree.replace(start, end, new)
            assert tree.total == len(encoder.encode_ordinary(text))
    rows = [(1, "some words here", [(0, 4, "no"), (11, 99, None)]), (2, None, None), (3, "", [(0, 5, "x")])]
    table = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>")
    got = {r.doc_id: r.n_tokens_after for r in token_counts.count_after_edits(table, tokenizer_file(name=RANKS)).collect()}
    assert got == {1: len(encoder.encode_ordinary("no words ")), 2: 0, 3: 1}
    assert os.path.exists(tokenizer_file())


def test_texts_meet_their_bucket_in_one_join_that_can_be_split(spark):
    from aqicast.llm.near_duplicates import _star_pairs

    texts = spark.createDataFrame([(1, [5, 6]), (2, [5, 7]), (3, [5, 7]), (4, [8, 9])], "doc_id long, keys array<long>")
    pairs = _star_pairs(texts)
    assert sorted(map(tuple, pairs.collect())) == [(2, 1), (3, 1), (3, 2)]
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
