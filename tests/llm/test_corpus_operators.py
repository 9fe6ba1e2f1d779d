"""Corpus operators against brute force on small rows; all texts are made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from finlake.llm import decontamination, exact_dedup, mixing, near_dedup, pii, quality, repeated_passages
from finlake.llm import secrets, simple8b, token_files, toxicity
from finlake.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, slot int, drop_row boolean"
RNG = random.Random(7)
WORDS = ["".join(RNG.choice("abcdefgilmnorstu") for _ in range(RNG.randint(2, 8))) for _ in range(900)]


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


BASE = prose(120, 1)
EDITED = " ".join(w if i not in (30, 90) else "changed" for i, w in enumerate(BASE.split()))
TEXTS = [
    (1, BASE), (2, BASE.upper()), (3, EDITED), (4, prose(90, 2)), (4, prose(90, 2)), (5, None), (6, ""), (7, "Ünï one"),
    (8, prose(90, 2) + " tail"), (None, prose(80, 3)), (9, prose(30_000, 4)), (10, "x"), (11, "  \t\n "), (4, prose(60, 5)),
    (12, prose(40, 6) + " " + BASE[:400] + " " + prose(40, 7)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if n % 5 == 0 else f"s{n % 3}", n, True) for n, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture()
def root(docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    return scratch


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_duplicates(spark, root):
    groups = {}
    for doc_id, text in TEXTS:
        groups.setdefault(lowered(text), []).append(doc_id)
    expected = sorted(str((i, max(x for x in [*ids, -1] if x is not None) if any(x is not None for x in ids) else None, len(ids),
                           hashlib.sha256(text.encode()).hexdigest())) for text, ids in groups.items() for i in ids)
    rows = exact_dedup.exact_duplicates(spark, root).collect()
    assert sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)


def test_near_duplicates(docs):
    found = {(r.doc_id, r.component_id) for r in near_dedup.near_duplicates(docs, words=4).collect()}
    assert {(1, 1), (2, 1), (3, 1), (8, 4), (9, 9), (5, 5), (6, 6), (None, None)} <= found
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 4, 4, 5, 6, 7, 9, 10, 11, 12]


def test_near_copies_made_of_common_lines(spark):
    lines = [prose(60, 700 + i) for i in range(10)]
    # The same lines in another order, so the two share no text that is theirs alone.
    rows = [(5000, "\n".join(lines)), (5001, "\n".join(lines[::-1]))]
    rows += [(i, f"{prose(30, 1000 + i)}\n{lines[i % 10]}\n{prose(30, 3000 + i)}") for i in range(1000)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: min(i, 5000) for i, _ in rows}


def test_links_within_a_group_equal_brute_force():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 60, 60).astype(np.uint64)
    sets = [np.unique(np.r_[base[rng.random(60) > 0.1], rng.integers(0, 1 << 60, rng.integers(0, 9)).astype(np.uint64)]) for _ in range(60)]
    root = list(range(60))
    for a in range(60):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                root = [root[b] if r == root[a] else r for r in root]
    found = list(range(60))
    for a, b in near_dedup.similar_links(sets, 80):
        found = [found[a] if r == found[b] else r for r in found]
    partition = lambda r: {frozenset(i for i in range(60) if r[i] == x) for x in r}
    assert partition(found) == partition(root)


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b").unionByName(spark.sql("select 900L a, 901L b"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{n: 0 for n in range(1, 301)}, 901: 900}


def without_repeats(texts):
    """What is left of (id, text) rows in document order, by brute force."""
    length, seen, left = repeated_passages.LENGTH, set(), []
    for doc_id, text in texts:
        raw = text.encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - length + 1):
            window = raw[at:at + length]
            gone[at:at + length] |= window in seen
            seen.add(window)
        left.append((doc_id, len(raw), int(gone.sum()), np.frombuffer(raw, np.uint8)[~gone].tobytes()))
    return left


def found_repeats(docs):
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept_bytes)) for r in repeated_passages.remove_repeats(docs).collect()),
                  key=lambda r: (r[0] is not None, r))


def test_repeated_passages(docs):
    ids = [1, 3, 7, 8, 9, 12]
    expected = without_repeats([(i, next(t for d, t in TEXTS if d == i)) for i in ids])
    assert found_repeats(docs.filter(docs.doc_id.isin(ids))) == expected
    assert repeated_passages.remove_repeats(docs).count() == len(TEXTS)


@pytest.mark.parametrize("partitions", [1, 4])
def test_rows_that_repeat_id_and_text_are_one_document(spark, partitions):
    once = [(None, prose(80, 3)), (4, prose(90, 2)), (8, prose(90, 2) + " tail")]
    rows = [once[0], once[1], once[2], once[0], once[1]]
    left = without_repeats(once)
    expected = [left[0], left[0], left[1], left[1], left[2]]
    assert found_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)) == expected


def test_passages_around_a_crowded_anchor(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWDED_KEYS", 5)
    line, near = prose(12, 40), prose(30, 41)
    rows = [(i, f"{prose(30, 100 + i)} {near[-7 * (i % 9):]}{line}{near[:9 * (i % 7)]} {prose(30, 200 + i)}") for i in range(60)]
    rows += [(70, BASE), (71, BASE)]
    data = spark.createDataFrame(rows + rows[:20], "doc_id long, text string").repartition(4)
    expected = without_repeats(rows)
    assert found_repeats(data) == sorted(expected + expected[:20])


def test_merge_of_runs_is_a_sort():
    rng = np.random.default_rng(1)
    keys = rng.integers(97, 99, (400, repeated_passages.WIDTH)).astype(np.uint8)
    keys[:, :100] = 97 + (np.arange(100) < rng.integers(0, 100, 400)[:, None])
    runs, parts = [], []
    for part in np.array_split(keys, 7):
        part = part[np.argsort(part.view(f"S{repeated_passages.WIDTH}").ravel())]
        shared = repeated_passages._shared_prefixes(part)
        runs.append(repeated_passages.Run(shared.tobytes(), part[np.arange(part.shape[1]) >= shared[:, None]].tobytes(), sum(map(len, parts))))
        parts.append(part)
    rows = [bytes(r) for part in parts for r in part]
    merged = [(rows[n], shared) for n, shared in repeated_passages.merge_runs(runs)]
    assert [key for key, _ in merged] == sorted(rows)
    for (before, _), (key, shared) in zip(merged, merged[1:]):
        assert shared == len(os.path.commonprefix([before, key]))


def test_simple8b_round_trip():
    rng = np.random.default_rng(3)
    for size in (0, 1, 1023, 1024, 5000):
        ids = rng.integers(0, 1 << rng.integers(1, 21, max(size, 1))[:size], size).astype(np.uint64)
        ids[::97] = rng.integers(1 << 20, 1 << 40, len(ids[::97]))
        assert (simple8b.unpack(simple8b.pack(ids)) == ids).all()


def test_token_files(spark, root):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    start, expected = 0, []
    for doc_id, text in sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array(encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.document_tokens(spark, root).collect()), key=lambda r: r[1]) == expected


def test_ids_of_odd_pieces():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode, words = Tokenizer.from_file(path).encode, token_files.WordIds(path)
    rng = random.Random(9)
    texts = ["BELEDİYESİ.", "İ,", "ΣΑΣ. ΟΔΟΣ,", *("".join(rng.choices("İıAaßΣσǅé\u0307\u0301.,!1 '", k=12)) for _ in range(3000))]
    for text in texts:
        assert np.frombuffer(words.text(text), "<u4").tolist() == encode(text, add_special_tokens=False).ids, text


def test_source_mix(spark):
    rows = [(i, f"s{i % 7}" if i % 7 else None, 10 + i * 37 % 90) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = mixing.sample_mix(sizes, mixing.plan_mix(sizes)).toPandas()
    total = {s: sum(r[2] for r in rows if r[1] == s) for s in {r[1] for r in rows}}
    weight = dict(zip([f"s{i}" for i in range(1, 7)] + [None], [5, 2, 1, 5, 2, 1, 5]))
    target, left, capped = {}, 1.5 * sum(total.values()), set()
    while True:  # share by weight, stop sources at twice their size, share again
        free = [s for s in total if s not in capped]
        target |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if target[s] > 2 * total[s]]
        if not above:
            break
        for s in above:
            target[s] = 2 * total[s]
            left -= target[s]
            capped.add(s)
    for source, part in mix.groupby(mix["source"].fillna("none")):
        key = None if source == "none" else source
        assert part["target"].iloc[0] == pytest.approx(target[key])
        assert abs((part["size"] * part["copies"]).sum() - target[key]) <= 100
    assert mix["copies"].max() <= 2 and len(mix) == 3000


def test_documents_enter_the_mix_as_often_as_their_odds_say(spark):
    """One source seen under 400 sets of ids, each its own random order."""
    lengths = [20, 60, 200, 500, 900, 2500] * 10
    rows = [(run * 1000 + i, f"s{run:03}", size) for run in range(400) for i, size in enumerate(lengths)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = mixing.source_targets(sizes, weights=(1.0,), budget=1.4)
    mix = mixing.sample_mix(sizes, mixing.sampling_cuts(sizes, targets)).toPandas()
    assert set(mix["copies"]) == {1, 2}
    appeal = {n: 1000 * n // (n + mixing.HALF_APPEAL) for n in lengths}
    mean = sum(n * appeal[n] for n in lengths) / sum(lengths)
    room = min(0.4 / mean, 0.6 / (1000 - mean))
    expected = {n: 0.4 + mixing.SPREAD * room * (appeal[n] - mean) for n in lengths}
    assert sum(n * expected[n] for n in lengths) == pytest.approx(0.4 * sum(lengths))
    assert expected[2500] > 2 * expected[20]
    often = (mix["copies"] - 1).groupby(mix["size"]).mean()
    for size, share in expected.items():
        assert often[size] == pytest.approx(share, abs=0.04)


def test_benchmark_items_with_edits(spark):
    item = prose(30, 8)
    edited = item[:40] + "#" + item[41:90] + item[92:]
    docs = spark.createDataFrame([(1, f"{prose(9, 9)} {item.upper()} end"), (2, prose(200, 10)), (3, f"a {edited} b"), (4, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    assert {r.doc_id: r.leaked_items for r in decontamination.find_items(docs, items).collect()} == {1: [7], 2: [], 3: [7], 4: []}
    assert decontamination.find_items(docs, items.limit(0)).filter("size(leaked_items) > 0").count() == 0


def test_short_benchmark_items():
    matcher = decontamination.ItemMatcher([(1, "Who wrote Emma?"), (2, "art"), (3, "日本の首都はどこですか"), (4, " ")])
    assert matcher.found("Quiz: who  wrote emma? Jane Austen") == [1]
    assert matcher.found("who wrote Emmy? A party, smart") == []
    assert matcher.found("party art") == [2]
    assert matcher.found("問題日本の首都はどこですか答え") == [3]


def test_later_passages_keep_their_evidence():
    rude = ["zorgle", "blarfing", "snotwit", "grubnik"]
    model = toxicity.ToxicityModel(dict.fromkeys(rude, 3.0), 0.3, 1.0, 0.1, 1.0, 0.0)
    apart = " ".join(f"{word} {prose(60, i)}" for i, word in enumerate(rude))
    passage = " ".join(rude)
    start = len(apart.split())
    evidence, found = model.passages(f"{apart} {passage} {prose(60, 9)}")
    assert [s[:2] for s in found] == [(start, start + 3)] and evidence > 0
    assert [s[:2] for s in model.passages(f"{passage} {prose(60, 9)} {passage}")[1]] == [(0, 3), (64, 67)]
    # One word again and again is no passage, and a repeated line is no more evidence than one.
    assert model.passages("zorgle " * 300)[1] == []
    line = f"{passage} {prose(60, 9)} "
    assert model.passages(line * 5)[0] <= model.passages(line)[0]


def test_segments_and_toxicity(spark):
    assert [tuple(s[:2]) for s in toxicity.maximal_segments([(0, 2.0), (2, 3.0), (40, 1.0), (41, -5.0), (42, 2.0)], 0.3)] == [(0, 2), (40, 40), (42, 42)]
    rude = ["zorgle", "blarfing", "snotwit"]
    rows = [(i, prose(80, i) + (" " + " ".join(rude) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(data.filter("doc_id < 300").drop("toxic"), data.select("doc_id", "toxic"))
    scored = [(r.toxic, r.s.score) for r in data.withColumn("s", toxicity.toxicity_column(model, data.text)).filter("doc_id >= 300").collect()]
    assert all((score >= 0.5) == toxic for toxic, score in scored)
    assert toxicity.fit_toxicity(data.limit(0), data).probability(0.0) < 0.5


def test_personal_data(spark):
    # Invented addresses and numbers; the card number is a well-known test value.
    text = "é mail a.b@c.example, 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111 and +1 (555) 010-9999. x@y_z@q.org"
    rows = [(1, text), (2, None), (3, "")] + [(i, f"reach me user{i}@mail.example now") for i in range(10, 60)] + [(70, "reach me user77x now")]
    found = {r.doc_id: r.s for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
             .selectExpr("doc_id", "transform(spans, s -> struct(s.kind, s.start, s.end)) s").collect()}
    words = [(pii.KINDS[s.kind], text[s.start:s.end]) for s in found[1] if s.kind < 4]
    assert words == [("email", "a.b@c.example"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999"), ("email", "y_z@q.org")]
    assert found[2] == found[3] == []
    assert [(s.kind, s.start) for s in found[70]] == [(4, 9)]


def test_parts_of_known_numbers_are_not_personal(spark):
    # Made-up numbers and texts.
    rows = [(1, "Call +1 (555) 010-9999, pay with card 4111 1111 1111 1111."), (2, "Chapter 1 begins on page 1"), (3, "In 4111 days, card 4111")]
    rows += [(10 + i, f"Call +1 (555) 010-{1000 + i}, pay with card 4111 1111 1111 1111.") for i in range(30)]
    found = {r.doc_id: r.spans for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[2] == [] and all(s.end != 7 for s in found[3])
    assert [s.value for s in found[1]] == ["+1 (555) 010-9999", "4111 1111 1111 1111"]


def test_secrets():
    # Invented values.
    text = 'KEY_PART = "q9w8e7r6t5"\nDB_PASSPHRASE = KEY_PART\ntoken: abcd1234\npassword=short\ncolour = "blue1234567"'
    assert [(s.kind, text[s.start:s.end]) for s in secrets.find_secrets(text)] == [
        ("literal", "q9w8e7r6t5"), ("assign", "token: abcd1234")]
    assert secrets.find_secrets(None) == secrets.find_secrets("") == []


@pytest.mark.parametrize("value", ["Tr0ub$4dor3x", "correct-horse-battery-staple", "pa%ss{wo*rd<7", "my*example*9value"])
def test_secrets_with_marks_or_without_digits(value):
    # Invented values.
    text = f'DB_PASSPHRASE = "{value}"'
    assert [(s.kind, text[s.start:s.end]) for s in secrets.find_secrets(text)] == [("literal", value)]


@pytest.mark.parametrize("value", ["${DB_PASS_1}", "<password1>", "{{ vault.key1 }}", "%(secret1)s", "********", "xxxxxxxx", "$SECRET_1"])
def test_placeholders_are_no_secrets(value):
    assert secrets.find_secrets(f'DB_PASSPHRASE = "{value}"\nauth_key: {value}') == []


def test_quality_on_held_out_documents(spark):
    rows = [(i, " ".join([WORDS[i % 50]] * 60) if i % 3 == 0 else prose(60, i), "en", f"s{i % 4}", int(i % 3 > 0)) for i in range(300)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int")
    model = quality.fit_quality(data, data.filter("doc_id < 200").select("doc_id", "quality"))
    scored = data.withColumn("s", quality.quality_column(model, data.text, data.lang, data.source)).filter("doc_id >= 200").collect()
    assert np.mean([(r.s >= 0.5) == r.quality for r in scored]) > 0.95
    assert quality.fit_quality(data, data.limit(0)) is None


def test_unlabelled_documents_teach_about_a_rare_source(spark):
    # All texts of source "rare" are good but look middling; no label covers it, its other texts show it.
    def text(i, repeats):
        return " ".join([WORDS[i % 50]] * repeats) + " " + prose(60 - repeats, i)

    rows = [(i, text(i, 45 if i % 3 else 0), "en", "bad" if i % 3 else "good", int(i % 3 == 0)) for i in range(400)]
    rows += [(1000 + i, text(i, 0), "en", "rare", 1) for i in range(200)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int")
    labels = data.filter("doc_id < 100").select("doc_id", "quality")
    features = quality.quality_features(data)
    before, after = (quality.co_train(features, labels, rounds=n) for n in (0, 4))
    rare = quality.views_of(np.array([quality.content_features("") + quality.page_features("en", "rare", 300)]))[1]
    assert after.page.logits(rare)[0] > before.page.logits(rare)[0] + 0.5


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_dedup.near_duplicates(none).count() == repeated_passages.remove_repeats(none).count() == 0
    assert mixing.mixed_documents(none).count() == exact_dedup.duplicate_groups(none).count() == 0
    assert pii.find_personal_data(none).count() == 0


def test_mixed_documents_keep_their_columns(spark):
    names = ["copy", "copies", "target", "step", "whole", "ratio", "document", "size"]
    docs = spark.range(200).selectExpr("id doc_id", "'a b c' text", "'s' source", *(f"'own' {n}" for n in names))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == 300
    assert {tuple(r) for r in mixed.select(names).collect()} == {("own",) * len(names)}
