"""Map-style text operators against plain Python versions, on odd rows and empty tables."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aqicast.llm import language_id, packing, quality_rules, secrets, substring_dedup
from aqicast.llm.queries import tokenizer_file
from tests.llm.corpus import corpus, documents, sentence_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_repeated_windows_are_removed_everywhere_but_first(spark):
    rng = random.Random(4)
    passage = " ".join(sentence_words(rng, 60))
    texts = corpus(2)
    texts += [f"{texts[0]} {passage}", f"{passage} {passage}", texts[3], passage, "la " * 50, "la " * 19, "la " * 21]
    got = {r.doc_id: tuple(r)[1:] for r in substring_dedup.removal_digest(documents(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert got[i] == (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_text_counts_match_a_plain_version(spark):
    texts = corpus(3) + ["x y\nx y\n\n\nx y", "a b c a b c", "# $ |\r\n# $ |", "é é\né é"]
    for row in quality_rules.judge(documents(spark, texts), []).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        triples = collections.Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert row.kept == (not row.base_failed)


def test_decision_list_separates_held_out_rows_and_keeps_all_columns(spark):
    rng = random.Random(5)
    texts = [" ".join(w + ("***" if i % 3 == 0 else "") for w in sentence_words(rng, 90)) for i in range(120)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(60)] + [(61, None), (999, 0)], "doc_id long, quality int")
    rules = quality_rules.fit(docs, labels)
    assert rules and "symbols_per_word" in str(rules[0])
    kept = quality_rules.keep_good(docs, rules)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(120) if i % 3}
    assert quality_rules.fit(docs, labels.limit(0)) == []


def test_packed_pieces_hold_every_id_once_in_power_of_two_sequences(spark):
    texts = corpus(6) + ["It's A.B, c<|endoftext|> «ÉTÉ» 12,5 " * 30, "wörter. " * 2100]
    rows = packing.pack(documents(spark, texts), tokenizer_file()).collect()
    plain = Tokenizer.from_file(tokenizer_file())
    pieces = collections.defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        assert row.length == 1 << row.bucket <= 2048 and row.offset == 0
    assert len({row.sequence_id for row in rows}) == len(rows)
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(pieces[i], key=lambda r: r.start)
        assert [value for row in own for value in row.ids] == ids
        assert [row.start for row in own] == np.cumsum([0] + [row.length for row in own])[:-1].tolist()
        assert all(row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes()) and row.doc_tokens == len(ids) for row in own)
    with pytest.raises(ValueError):
        packing.pack(documents(spark, texts), tokenizer_file(), longest=1000)


def test_frequent_words_are_merged_once_while_rare_ones_come_and_go(monkeypatch):
    monkeypatch.setattr(packing, "_CACHED_WORDS", 50)
    encoder, plain, merged = packing.WordEncoder(tokenizer_file()), Tokenizer.from_file(tokenizer_file()), []
    merge = encoder._merged
    encoder._merged = lambda unit: merged.append(unit) or merge(unit)
    words = sorted(set(sentence_words(random.Random(3), 900)))[:600]
    for i in range(0, 600, 40):
        texts = [" ".join(words[i : i + 40]), "", "A frequent, FREQUENT h\u0331 H\u0331 word1 <|ENDOFTEXT|>" if i % 80 else "  "]
        found = encoder.encode([text.encode() for text in texts])
        assert [ids.tolist() for ids in found] == [plain.encode(text, add_special_tokens=False).ids for text in texts]
    assert merged.count("frequent") == 1
    assert [ids.tolist() for ids in encoder.encode([b""])] == [[]]


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = language_id.held_out(F.col("doc_id"))
    model = language_id.fit(docs.where(~held_out))
    found = language_id.identify(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.95 * len(found)
    odd = {r.doc_id: r for r in language_id.identify(documents(spark, [None, "", "12 +-", "der die und"]), model).collect()}
    assert [odd[i].lang_pred for i in range(4)] == ["und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in [*found, *odd.values()])
    nothing = language_id.fit(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(documents(spark, ["abc", None]), nothing).collect()} == {"und"}


def test_secret_spans_and_masks(spark):
    # All credentials here are made up for the test.
    hexes, random_key = "0123456789abcdef01234567", "qX7wLp2ZkT9vBn4RsY8d"
    texts = [
        None,
        "",
        f"é Token = '{hexes}' end",
        "secret=abc password: abcdef",
        f"x AKIA{'Q7' * 8} {hexes}",
        f"key {random_key} here",
        "key exampleX7wLp2ZkT9vBn4RsY8d here",
        "a" * 40 + " 1234567890123456789012345 plain",
    ]
    got = {r.doc_id: r for r in secrets.secret_report(documents(spark, texts)).collect()}
    assert [got[i].spans for i in range(8)] == [
        "",
        "",
        "assign:2:35,hex:11:35",
        "assign:11:27",
        "access:2:22,hex:23:47",
        "entropy:4:24",
        "",
        "hex:0:40,hex:41:66",
    ]
    assert got[3].n_assign == 1 and got[3].base_sha256 == hashlib.sha256(b"assign:11:27").hexdigest()
    docs = documents(spark, texts, base_spans=["z"] * 8)
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns
    by_id = {r.doc_id: r.text for r in masked.collect()}
    assert by_id[0] is None and by_id[2] == "é [SECRET]' end" and by_id[5] == "key [SECRET] here" and by_id[6] == texts[6]


def test_random_keys_of_two_kinds_of_characters_are_found(spark):
    # All keys here are made up for the test.
    keys = ["k3v9x0q2mz7t1w8rb5hy4c6n", "Q4ZT7KXM2VWB5RHN3YCJ6PLD", "qXwLpZkTvBnRsYdHgMcJfWuE"]
    words = ["take_2d_axis0_from_columns", "MAX_BUFFER_SIZE_OF_PART_1024", "getUserAccountByIdentifierName", "how-to-install-python-3-on-linux"]
    got = {r.doc_id: r.spans for r in secrets.secret_report(documents(spark, [f"see {x} here" for x in keys + words])).collect()}
    assert [got[i] for i in range(7)] == ["entropy:4:28"] * 3 + [""] * 4


def test_the_rest_of_a_string_around_a_known_secret_is_scored(spark):
    # All credentials here are made up for the test.
    access, key, hexes = "AKIA" + "Q7" * 8, "qX7wLp2ZkT9vBn4RsY8dHc3M", "0123456789abcdef01234567"
    texts = [f"x {access}/{key} y", f"{key}/{hexes}/{key}", f"a/b/{hexes}/c"]
    got = {r.doc_id: r.text for r in secrets.mask_secrets(documents(spark, texts)).collect()}
    assert all(key[:20] not in got[i] and key[-20:] not in got[i] and hexes not in got[i] for i in range(3))
    assert got[0].startswith("x [SECRET]") and got[0].endswith(" y") and got[2] == "a/b/[SECRET]/c"


@pytest.mark.parametrize(
    "operator",
    [
        substring_dedup.removal_digest,
        secrets.secret_report,
        lambda d: quality_rules.judge(d, []),
        lambda d: packing.pack(d, tokenizer_file()),
    ],
)
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, ["x"]).limit(0)).count() == 0
