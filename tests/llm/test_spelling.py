"""Spelling variants against brute force over made-up words."""

import random
from collections import Counter

import pytest
from cases import documents, odd_texts

from clickfold.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def made_up_words():
    rng = random.Random(5)
    stock = ["stone", "stones", "colour", "color", "über" * 2, "aaaaa", "aaaaaa", "letter" * 4, "z" * 300]
    words = []
    for _ in range(260):
        word = rng.choice(stock)
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            at = rng.randint(0, len(word))
            word = rng.choice([word[:at] + rng.choice("aeß") + word[at:], word[:at] + word[at + 1:], word[:at] + "ÿ" + word[at + 1:]])
        words += [word] * rng.choice([1, 3, 3, 4, 7, 15, 40])
    return words


@pytest.mark.parametrize("letters", [spelling.LIST_LETTERS, 200])
def test_variants(spark, monkeypatch, letters):
    monkeypatch.setattr(spelling, "LIST_LETTERS", letters)  # short lists are dealt by ever smaller pieces
    words = made_up_words()
    expected = brute_force(words)
    frame = spark.createDataFrame([(w, "extra") for w in words + [None]], "word string, near string")
    rows = spelling.group_variants(frame).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
    assert sum(1 for r in rows if r["form"]) > 50 and any(r["root"] != r["form"] for r in rows if r["form"])


def test_words_of_texts(spark):
    docs = documents(spark, odd_texts() + ["Stone-cold STONE, ÀÉ stone's étéĀend", "Ünder under"])
    words = Counter(r["word"] for r in spelling.text_words(docs).where("doc_id >= 14").collect())
    assert words == Counter(["stone", "cold", "stone", "ÀÉ", "stone", "s", "été", "end", "Ünder", "under"])
    rows = {r["word"]: r["n"] for r in spelling.spelling_variants(docs.union(docs).union(docs)).collect()}
    assert rows["stone"] == 9 and "cold" not in rows and rows["Ünder"] == 3


def test_no_words(spark):
    assert spelling.spelling_variants(documents(spark, [None, "", "a b c"])).count() == 0
    assert spelling.spelling_variants(documents(spark, [])).count() == 0
