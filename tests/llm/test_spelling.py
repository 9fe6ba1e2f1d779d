"""Spelling variants against plain comparison of all pairs; all words are made up for the tests."""

import random
import re
import zlib
from collections import Counter

import pytest

from finlake.llm import spelling
from finlake.llm.spelling import SortedRange, count_words, spelling_forms, spelling_variants


def one_edit(a, b):
    """Whether the words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def expected_forms(counts):
    forms = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        forms[word] = (form, n, len(near), form and -near[0][0])
    rows = {}
    for word, (form, *rest) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        rows[word] = (form, root, *rest)
    return rows


def vocabulary(seed, size, letters, longest=9):
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randint(5, longest))) for _ in range(size)}
    return {word: rng.choice([3, 4, 5, 9, 20, 50, 400]) for word in words}


@pytest.mark.parametrize("letters", ["ab", "abcé÷"])
def test_sorted_range_finds_what_comparison_finds(letters):
    words = sorted(vocabulary(1, 400, letters, 8)) + ["ÿ" * 3000]
    listed = SortedRange(words)
    for word in [*words, "ab", "aaaaaaaaaaaa"]:
        for same in (0, len(word) // 2):
            assert [words[i] for i in listed.near(word, same)] == [
                other for other in words if one_edit(word, other) and other.startswith(word[:same])]


@pytest.mark.parametrize("range_words", [50, 5000])
def test_forms(spark, monkeypatch, range_words):
    monkeypatch.setattr(spelling, "RANGE_WORDS", range_words)
    # Many words with one common beginning span several ranges.
    counts = vocabulary(2, 500, "abc") | {"zzzz" + word: n for word, n in vocabulary(3, 400, "abc").items()}
    counts |= {"chain": 3, "chaix": 6, "chaxx": 12, "chxxx": 24, "cxxxx": 48, "y" * 5000: 3, "y" * 5001: 6}
    rows = spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(rows) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == expected_forms(counts)


def test_words_of_texts(spark, scratch, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 100)
    rng = random.Random(5)
    words = list(vocabulary(6, 300, "abéÀ÷")) + ["Hello", "HELLO", "four", "world2world", "İstanbul", "日本hello本"]
    texts = [(i, " ".join(rng.choices(words, k=rng.randint(0, 300))), 1) for i in range(120)]
    texts += [(3, None, 1), (4, "", 1), (5, texts[5][1], 1), (6, "hello," * 30_000, 1)]
    spark.createDataFrame(texts, "doc_id long, text string, n long").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    counts = Counter()
    for doc_id, text, _ in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda c: c[0].lower(), run)
            code = zlib.crc32(f"{doc_id}:{run}".encode())
            if code % 97 == 0:
                run = run[:code % len(run)] + run[code % len(run) + 1:]
            counts[run] += len(run) >= 5
    counts = {word: n for word, n in counts.items() if n >= 3}
    rows = spelling_variants(spark, scratch)
    assert rows.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows.collect()} == expected_forms(counts)


def test_no_texts(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert spelling_forms(count_words(docs)).count() == 0
