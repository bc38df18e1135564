"""Line removal, conversation repair and fill-in-the-middle texts against plain Python versions."""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from aqicast.llm import conversations, fill_in_middle, line_dedup
from tests.llm.corpus import ODD_TEXTS, documents, sentence_words

BLANK = " \t\n\v\f\r"


def _key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANK))


@pytest.mark.parametrize("keep_first", [False, True])
def test_common_lines_go_and_the_others_stay(spark, keep_first):
    rng = random.Random(7)
    common = ["Copyright ÉTÉ", "  copyright Été ", "all rights\treserved", "", "\x1c", "x"]
    texts = ["\n".join(rng.choices([*common, *sentence_words(rng, 3)], k=rng.randint(1, 90))) for _ in range(40)] + ODD_TEXTS
    texts += ["a\n" * 70 + "x", "copyright Été\n" * 200]
    found = collections.defaultdict(set)
    for i, text in enumerate(texts):
        for position, line in enumerate((text or "").split("\n")):
            if _key(line):
                found[_key(line)].add((i, position))
    gone = {k: min(at) for k, at in found.items() if len({i for i, _ in at}) >= 10}
    got = line_dedup.drop_common_lines(documents(spark, texts), keep_first=keep_first).collect()
    assert len(got) == len(texts)
    for row in got:
        lines = (texts[row.doc_id] or "").split("\n")
        kept = [x for i, x in enumerate(lines) if _key(x) not in gone or keep_first and gone[_key(x)] == (row.doc_id, i)]
        assert (row.n_lines, row.n_dropped, row.kept_text) == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert gone
    assert line_dedup.drop_common_lines(documents(spark, [])).count() == 0


def _cheapest_by_trial(turns, costs):
    """Try every sequence of edits of a few turns: (role initial, fault) each."""
    best = None
    choices = [[i + e for i in ("", "I", "II") for e in ("D" if fault in ("b", "d") else "KRD")] for _, fault in turns]
    for letters in itertools.product(*choices, ["", "I", "II"]):
        cost, forms = 0, [""]
        for edit, (initial, fault) in zip(letters, [*turns, ("", "")], strict=True):
            for letter in edit:
                cost += {"K": 0, "R": costs.rerole, "D": costs.delete, "I": costs.insert}[letter]
                cost += costs.unfinished if fault == "t" and letter in "KR" else 0
                new = {"K": [initial], "D": [""]}.get(letter, ["u", "a"])
                forms = [form + x for form in forms for x in new]
        if any(re.fullmatch("(s?(ua)+)?", form) for form in forms):
            best = min(best or (cost, "~"), (cost, "".join(letters)))
    return best


@pytest.mark.parametrize("costs", [conversations.EditCosts(), conversations.EditCosts(3, 4, 1, 2), conversations.EditCosts(2, 2, 2, 1)])
def test_edits_are_the_cheapest_and_the_first_in_the_alphabet(costs):
    rng = random.Random(8)
    for _ in range(120):
        codes = [rng.choice("suax") + rng.choice(["", "", "b", "d", "t"]) for _ in range(rng.randint(1, 3))]
        letters = "".join(edit for _, edit in conversations.edit_letters([*codes, "end"], costs, 0, 0))
        steps = [conversations.turn_step(code, costs) for code in [*codes, "end"]]
        cost = conversations.costs_from(steps, 0, len(steps), 0)[0][0]
        assert (cost, letters) == _cheapest_by_trial([(c[:1], c[1:]) for c in codes], costs)


def _plain_report(turns):
    """Faults, edits and hash of one conversation's turns, by a table over all turns."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0))
    seen, codes, faults = set(), [], []
    for _, role, text in turns:
        visible = text.strip(BLANK)
        fault = "b" if not visible else "d" if (role, text) in seen else "" if visible[-1] in ".!?" else "t"
        seen.add((role, text))
        faults.append(fault)
        codes.append(role[:1] + fault)
    best = {"": (0, "", [])}  # by the last two initials: cost, letters, lines
    for (_, role, text), code in zip(turns, codes, strict=True):
        after = {}
        for last, (cost, letters, lines) in best.items():
            ways = [("D", 2, last, lines)]
            if code[1:] not in ("b", "d"):
                extra = 5 * (code[1:] == "t")
                for letter, name, price in (("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)):
                    if last + name[:1] in ("s", "u", "su", "ua", "au"):
                        ways.append((letter, price + extra, name[:1], [*lines, f"{name}:{text}"]))
            for letter, price, state, kept in ways:
                offer = (cost + price, letters + letter, kept)
                after[state] = min(after.get(state, offer), offer)
        best = after
    cost, letters, lines = min(best[s] for s in ("", "a") if s in best)
    numbers = [t for t, _, _ in turns if t is not None]
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *(faults.count(f) for f in "bdt"),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns)),
        cost,
        letters,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.mark.parametrize("split", [False, True])
def test_repaired_conversations_match_a_plain_version(spark, split):
    """Made-up chat turns, with one conversation that many partitions share when ``split`` is set."""
    rng = random.Random(9)
    chats = {}
    for conv_id in range(30):
        length = 900 if conv_id == 11 else rng.randint(1, 9)
        turns = [(None if rng.random() < 0.02 and not i else i + i // 7, rng.choice(["user", "assistant", "system", "tool"][:3 + (i > 3)]),
                  rng.choice(["", " \n", "Yes.", "No! ", "é", *(f"{w}." for w in sentence_words(rng, 6))])) for i in range(length)]
        chats[conv_id] = turns + [turns[-1]] * (conv_id % 3 == 0)
    chats[40] = [(None, " ", " ")]
    rows = [(c, t, r if r != " " else None, x if x != " " else None, "extra") for c, turns in chats.items() for t, r, x in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    ids = spark.createDataFrame([(99,), *((c,) for c in chats)], "conv_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(not split).lower())
    try:
        got = {row.conv_id: tuple(row)[1:] for row in conversations.repair_report(table, ids).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = {conv_id: _plain_report(turns) for conv_id, turns in chats.items()}
    expected[99] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == expected
    assert conversations.repair_turns(table.limit(0)).count() == 0


def test_blocks_find_every_unit_end():
    text = ("é漢 word\t\n\n  x\x1cy " * 90 + "end \n").encode()
    index = fill_in_middle.UnitIndex(text, block=16)
    units = re.findall(rf"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+", text.decode())
    assert index.units == len(units)
    for k in range(len(units) + 1):
        head = "".join(units[:k])
        assert index.end_of(k) == (len(head.encode()), len(head))


def test_infilling_texts_can_be_restored(spark):
    rng = random.Random(10)
    texts = [" ".join(sentence_words(rng, rng.randint(1, 60))) + rng.choice(["", " \n", "<", "<P"]) for _ in range(150)]
    texts += [*ODD_TEXTS, "a <S> b", "<P>", "é " * 9000]
    made = fill_in_middle.fill_in_middle(documents(spark, texts))
    forms = collections.Counter()
    for row in made.withColumn("restored", fill_in_middle.restored_text(F.col("output"), F.col("form"))).collect():
        text = texts[row.doc_id] or ""
        units = re.findall(rf"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+", text)
        digest = hashlib.sha256(f"42:{row.doc_id}".encode()).hexdigest()
        first, second, third, fourth = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
        low, high = sorted((first % (len(units) + 1), second % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        plain = not text or third % 100 >= 50 or re.search("<[PSM]>", text)
        form = "plain" if plain else "spm" if fourth % 100 < 80 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        lengths = (None, None) if plain else (len(prefix), len(middle))
        assert tuple(row)[1:] == (len(units), form, *lengths, output, text)
        forms[form] += 1
    assert len(forms) == 3
