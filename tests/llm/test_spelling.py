"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from opsledger.llm import spelling
from opsledger.llm.spelling import group_spellings

SCHEMA = "text string, word string, n int"


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts, min_length=7, ratio=10):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or "") for w in [w.translate(lower)])
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= 2}
    forms, rows = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[other], other) for other in counts if near(word, other))
        if others and -others[0][0] >= ratio * n:
            forms[word] = others[0][1]
        rows[word] = (n, len(others))
    found = []
    for word, (n, n_near) in rows.items():
        root = word
        while root in forms:
            root = forms[root]
        found.append((word, forms.get(word), root, n, n_near, counts.get(forms.get(word))))
    return sorted(found)


def made_up_texts():
    """Invented words with misspellings of every kind, and misspellings of those."""
    random = np.random.default_rng(3)
    letters = list("abcdeéÿu")
    texts = []
    for _ in range(60):
        word = "".join(random.choice(letters[:6], random.integers(6, 19)))
        texts.append(f" {word.upper()}" * 300)
        for count in (30, 30, 2, 3, 2, 1):
            at = random.integers(0, len(word) + 1)
            kind = random.integers(3)
            edited = word[:at] + (str(random.choice(letters)) if kind else "") + word[at + (kind < 2) :]
            texts.append(f"{edited}, " * count)
            word = edited if count == 30 else word
    crowded = [f"abc{a}{b}def" for a in "abcdefghijklmnopq" for b in "rstuvwxyzàè"]
    long = "lang" * 50_000
    return [*texts, " ".join(crowded * 2), "aaaaaaa aaaaaaaa-aaaaaaaaa " * 40, "aaaaaaaaaa " * 3, None, "", "1 2 İstanbul İstanbul",
            f"{long} " * 20, f"{long}s {long[1:]} " * 2]


@pytest.mark.parametrize("block_rows", [3, 64])
def test_same_groups_as_a_plain_comparison(spark, monkeypatch, block_rows):
    monkeypatch.setattr(spelling, "BLOCK_ROWS", block_rows)
    texts = made_up_texts()
    frame = spark.createDataFrame([(text, "x", 1) for text in texts], SCHEMA).repartition(4)
    found = sorted(tuple(row) for row in group_spellings(frame).collect())
    wanted = plain(texts)
    assert sum(form is not None for _, form, *_ in wanted) > 50
    assert any(root not in (word, form) for word, form, root, *_ in wanted)
    assert found == wanted


def test_short_words_and_empty_tables(spark):
    texts = ["cat " * 50 + "cart cart cut cut at at a a"]
    assert sorted(map(tuple, group_spellings(spark.createDataFrame([(t,) for t in texts], "text string"), min_length=2).collect())) == plain(texts, 2)
    assert group_spellings(spark.createDataFrame([], "text string")).count() == 0
