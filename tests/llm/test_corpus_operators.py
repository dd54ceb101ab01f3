"""Corpus operators against brute-force versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from repolith.llm import decontaminate, licenses, likelihood, mixing, neardup, pii, quality, substring, tokens, topk

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns whose names the operators use inside.
SCHEMA = "doc_id long, text string, source string, size int, run long, token string, bucket string, row int"


def _prose(rng, n):
    return [rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()) + str(rng.randint(0, 40)) for _ in range(n)]


def _rows():
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "two words", "One", "same " * 90, "x" * 50_000]
    for _ in range(12):
        words = _prose(rng, rng.choice([8, 60, 200]))
        for edits in (0, 0, 1, 2, 6, 15):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice("red green blue".split())
            texts.append((" " if edits % 2 else "\n").join(copy))
    passage = _prose(rng, 40)
    texts += [" ".join(_prose(rng, 30) + passage + _prose(rng, 30)) for _ in range(6)]
    return [(i, text, rng.choice(["a", "b", None]), 1, 2, "t", "b", 3) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize(("n", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, rows, n, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed and links:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs, n, percent).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_large_group_of_near_copies_keeps_every_link(spark):
    rng = random.Random(9)
    base = _prose(rng, 150)
    rows = []
    for i in range(150):
        copy = list(base)
        for _ in range(rng.randint(0, 14)):
            copy[rng.randrange(150)] = f"new{rng.random()}"
        rows.append((i, " ".join(copy), None, 1, 2, "t", "b", 3))
    test_near_duplicates_equal_all_pairs(spark.createDataFrame(rows, SCHEMA), rows, 3, 85)


def test_texts_of_one_template_are_not_all_paired(spark, monkeypatch):
    rng = random.Random(3)
    base, texts = _prose(rng, 100), []
    for _ in range(240):
        copy = list(base)
        for at in rng.sample(range(100), 2):
            copy[at] = f"new{rng.random()}"
        texts.append(copy)
    # Partners that are like each other, but not like the rest.
    texts += [[*copy[:-1], "last"] for copy in texts[:60]]
    rows = [(i, " ".join(copy), None, 1, 2, "t", "b", 3) for i, copy in enumerate(texts)]
    confirm, compared = neardup._confirm, []

    def counted(pairs, *more):
        compared.append(pairs.count())
        return confirm(pairs, *more)

    monkeypatch.setattr(neardup, "_confirm", counted)
    test_near_duplicates_equal_all_pairs(spark.createDataFrame(rows, SCHEMA), rows, 5, 80)
    assert 0 < sum(compared) < len(rows) * (len(rows) - 1) // 2 // 10


def test_repeated_rows_lose_no_link(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    once = {(r.doc_id, r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs, 3, 85).collect()}
    copies = docs.union(docs).union(docs).union(docs)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in neardup.near_duplicates(copies, 3, 85).collect()) == {r: 4 for r in once}


def test_stored_documents_are_filtered_without_copying_them(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.repartition(5).write.parquet(f"{tmp_path}/docs")
    stored = spark.read.parquet(f"{tmp_path}/docs")
    made = lambda: {name for name in os.listdir(spark.conf.get("spark.checkpoint.dir") + "/runs") if name.startswith("keyed-documents")}
    before = made()
    kept = neardup.drop_near_duplicates(stored, 3, 85)
    assert kept.columns == stored.columns and made() == before
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in neardup.near_duplicates(docs, 3, 85).where("kept").collect()}


def test_repeated_passages_equal_brute_force(docs, rows):
    window, counts, words = 35, Counter(), {}
    for doc_id, text, *_ in rows:
        words[doc_id] = WORD.findall(text or "")
        counts.update(tuple(words[doc_id][i : i + window]) for i in range(len(words[doc_id]) - window + 1))
    expected = {}
    for doc_id, own in words.items():
        gone = {j for i in range(len(own) - window + 1) if counts[tuple(own[i : i + window])] > 1 for j in range(i, i + window)}
        expected[doc_id] = (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring.remove_repeats(docs, window).collect()}
    assert got == expected


def test_passages_of_many_times_repeated_rows(spark, rows):
    some = [(i, text) for i, text, *_ in rows[8:40]]
    hot = (None, " ".join(_prose(random.Random(1), 200)))
    part = (900, " ".join(hot[1].split()[20:60] + ["alone"]))
    short = (901, "only three words")
    table = some * 4 + [hot] * 1_000 + [part] + [short] * 2 + [(902, None)] * 2
    got = Counter(tuple(r) for r in substring.remove_repeats(spark.createDataFrame(table, "doc_id long, text string"), 35).collect())
    expected = Counter({(None, 200, 200, ""): 1_000, (900, 41, 40, "alone"): 1, (901, 3, 0, short[1]): 2, (902, 0, 0, ""): 2})
    for doc_id, text in some:
        words = text.split()
        gone = len(words) if len(words) >= 35 else 0
        expected[doc_id, len(words), gone, "" if gone else " ".join(words)] += 4
    assert got == expected


def test_personal_data_equals_the_plain_patterns():
    patterns = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    )

    def good(kind, found):
        digits = re.sub("[^0-9]", "", found)
        luhn = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
        return (True, kind != 1 or all(int(p) <= 255 for p in found.split(".")), 12 <= len(digits) <= 19 and luhn % 10 == 0, 9 <= len(digits) <= 15)[kind]

    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice("a1.@ +-2.9(@.") for _ in range(rng.randint(0, 40)))
        expected = [(*m.span(), k) for k, p in enumerate(patterns) for m in re.finditer(p, text) if good(k, m[0])]
        assert pii.find_plain(text) == sorted(expected, key=lambda x: (x[0], x[2]))


@pytest.mark.parametrize(
    ("text", "kind"),
    # Made-up addresses and numbers.
    [
        ("john (at) example (dot) com", "email"),
        ("jane at mail dot example dot org", "email"),
        ("+one two three four five six seven eight nine zero", "phone"),
        ("１９２.168.0.1", "ip"),
        ("one nine two dot one six eight dot zero dot one", "ip"),
        ("192.168.zero.one", "ip"),
        ("+1 five five five 867 5309", "phone"),
        ("+1 555 867 five three zero nine", "phone"),
    ],
)
def test_disguised_identifiers_map_back_to_the_source(text, kind):
    found = pii.find_all(f"write: {text}; soon")
    assert [(f"write: {text}; soon"[a:b], pii.KINDS[k]) for a, b, k in found] == [(text, kind)]
    assert pii.mask(f"write: {text}; soon") == f"write: [{kind.upper()}]; soon"
    assert pii.find_all("meet at example.com, the dot is red") == []
    assert pii.find_all("one of 20 or two, 3 dot four. Five six") == []


@pytest.mark.parametrize(
    ("text", "part"),
    # Made-up addresses; the first begins with a Cyrillic letter.
    [
        ("\u0430lice@example.com", "lice@example.com"),
        ("john dot smith@example.com", "smith@example.com"),
        ("jane@example.co dot uk", "jane@example.co"),
    ],
)
def test_disguised_identifier_is_found_around_its_plain_part(text, part):
    whole = f"write: {text}; soon"
    assert {whole[a:b] for a, b, _ in pii.find_all(whole)} == {text, part}
    assert pii.mask(whole) == "write: [EMAIL]; soon"


def test_leaks_are_found_up_to_the_budget(spark):
    rng = random.Random(1)
    item, around = _prose(rng, 40), _prose(rng, 300)
    edited, spoiled = list(item), list(item)
    for i in (3, 11, 18, 25, 32, 39):
        edited[i] = "changed"
    for i in range(0, 40, 4):
        spoiled[i] = "changed"
    texts = [item, edited, spoiled, item[:20], []]
    docs = spark.createDataFrame([(i, " ".join(around + t + around)) for i, t in enumerate(texts)] + [(9, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item).upper()), (8, None), (9, " ?! ")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.distance) for r in decontaminate.find_leaks(docs, items).collect()) == [(0, 7, 0), (1, 7, 6)]
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, items).collect()} == {2, 3, 4, 9}


def test_filters_decide_by_row_when_ids_are_missing_or_shared(spark):
    rng = random.Random(12)
    leak, copied, other, alone = (" ".join(_prose(rng, 60)) for _ in range(4))
    rows = [(None, leak), (1, leak), (1, other), (None, copied), (None, copied), (5, copied), (3, copied), (3, alone), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, leak)], "item_id long, text string")

    def left(found):
        return Counter((r.doc_id, r.text) for r in found.collect())

    assert left(decontaminate.drop_leaks(docs, items)) == Counter(rows[2:])
    assert left(neardup.drop_near_duplicates(docs)) == Counter([rows[1], rows[2], *rows[6:]])


def test_edit_distance_equals_dynamic_programming():
    rng = np.random.default_rng(2)
    for _ in range(300):
        item, words = rng.integers(0, 4, rng.integers(1, 80)).astype(np.uint64), rng.integers(0, 4, rng.integers(0, 60)).astype(np.uint64)
        row = np.arange(len(item) + 1)
        best = row[-1]
        for word in words:
            new = [0]
            for i, own in enumerate(item):
                new.append(min(row[i] + (own != word), row[i + 1] + 1, new[i] + 1))
            row = new
            best = min(best, row[-1])
        assert decontaminate.best_match(item, words)[0] == best


def test_mix_meets_targets_and_repeats_nothing_too_often(docs, rows):
    mix = mixing.plan_mix(docs, weights=(5, 2, 1), share=1.5, passes=2, block_words=64)
    sizes = {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    pieces = mix.pieces.collect()
    taken, by_source = Counter(), Counter()
    for p in pieces:
        taken[p.doc_id] += p.n_words
    about = {r.doc_id: r for r in mix.documents.collect()}
    assert {i: r["size"] for i, r in about.items()} == sizes
    for i, n in taken.items():
        assert n <= 2 * sizes[i]
        by_source[about[i].source] += n
    assert all(abs(by_source[r.source] - r.target) <= 1 for r in about.values())
    slots = Counter()
    for p in pieces:
        slots[p.slot] += p.n_words
    assert set(slots) == set(range(len(slots))) and max(slots.values()) == 64
    whole = mixing.mix_sources(docs, (1,), share=1.0, passes=1)
    assert whole.columns == [*docs.columns, "mix_slot"]
    assert sum(len(WORD.findall(r.text)) for r in whole.collect()) == sum(sizes.values())


def _targets_by_hand(sizes, weights, share, passes):
    """Share out in turns; who would be over its limit gets that, and the others share again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, free, target = share * sum(sizes.values()), set(names), {}
    while free:
        unit = left / sum(weight[name] for name in free)
        over = {name for name in free if unit * weight[name] > passes * sizes[name]}
        target |= {name: passes * sizes[name] if over else unit * weight[name] for name in over or free}
        left -= sum(target[name] for name in over)
        free = free - over if over else set()
    return target


@pytest.mark.parametrize(("n", "share"), [(20_000, 1.5), (7, 1.5), (7, 2.0), (1, 0.0)])
def test_targets_of_many_sources_equal_sharing_by_hand(spark, n, share):
    rng = random.Random(n)
    sizes = {f"site{i}": int(1.5 ** rng.uniform(0, 25)) for i in range(n)} | {None: 40, "é": 0}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.plan_targets(table, (5, 2, 1), share, 2).collect()}
    expected = _targets_by_hand(sizes, (5, 2, 1), share, 2)
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k]) for k in got)


def test_quality_model_tells_shouting_from_prose(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(_prose(rng, 60)) if i % 2 else "!! ".join(_prose(rng, 60)).upper()) for i in range(300)]
    docs = spark.createDataFrame([*rows, (999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(250, None), (None, 1)], "doc_id long, quality int")
    scored = {r.doc_id: r.quality_score for r in quality.with_quality(docs, quality.train(docs, labels)).collect()}
    assert all((scored[i] >= 0.5) == bool(i % 2) for i in range(200, 300)) and 0 <= scored[999] <= 1
    assert quality.train(docs, labels.limit(0)).score("x") == pytest.approx(0.5, abs=0.01)


def test_factor_pairs_equal_the_double_sum():
    model = quality.fit([(*quality.features("a b c d"), 1), (*quality.features("E!"), 0)], epochs=3)
    slots, values = quality.features("a few words, twice: a few")
    pairs = sum(model.factors[slots[i]] @ model.factors[slots[j]] * values[i] * values[j] for i in range(len(slots)) for j in range(i))
    assert model.margin(slots, values) == pytest.approx(model.bias + model.weights[slots] @ values + pairs, abs=1e-4)


def test_token_counts_equal_the_library(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), tokens.TokenCounter(tokens.MergeTable.load(path))
    parts = ["a", "aaa", "'re", " ", "  ", "\n", "\x1c", "\x85", "12", "é", "日本", "\U0001f600", "<|endoftext|>", "the", "!!", "​"]
    rng = random.Random(6)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5_000)]
    assert own.count(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    got = {r.doc_id: r.n_tokens for r in tokens.with_token_counts(docs, path).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in rows}


def test_top_vectors_equal_a_full_scan(spark, monkeypatch):
    rng = np.random.default_rng(8)
    vectors = np.round(rng.normal(size=(400, 12)), 1)
    vectors[300:320] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, []), (1020, [float("nan")] * 12), (1030, [None] * 12), (1040, [1.0]), (None, rows[0][1]), rows[5]]
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 64)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 8)
    got = topk.top_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0).collect()
    whole = np.floor(vectors * 256).astype(int)
    expected = []
    for q in range(0, 400, 10):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(tuple(r) for r in got) == expected


def test_lists_are_not_read_to_their_end():
    vectors = np.random.default_rng(4).integers(-256, 256, (2_000, 64)).astype(float)
    queries = vectors[:40]
    same = np.arange(40)[:, None] == np.arange(2_000)[None, :]
    open_, depth = topk._reach(queries, vectors, same, 5)
    scores = np.where(same, -np.inf, queries @ vectors.T)
    assert depth < 2_000 and open_.mean() < 0.02
    assert (np.where(open_, scores, -np.inf).max(axis=1) == scores.max(axis=1)).all()


def test_likelihood_sums_over_all_segmentations(docs, rows):
    pieces = {"▁": -1.0, "▁a": -1.2, "a": -0.7, "ab": -1.1, "b": -0.9, "▁ab": -2.0}
    lattice = likelihood.Lattice(pieces, [-3.0] * 256)

    def spell(text):
        return 1.0 if not text else sum(10 ** pieces[p] * spell(text[len(p) :]) for p in pieces if text.startswith(p))

    assert 10 ** lattice.spelled("abab") == pytest.approx(spell("▁abab"))
    assert lattice.spelled("é") == -7.0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {r.doc_id: r for r in likelihood.score_texts(docs, F.col("doc_id") % 3 > 0, path).collect()}
    texts = {i: [*WORD.findall((t or "").lower()), None] for i, t, *_ in rows}
    counts = Counter(w for i, words in texts.items() if i % 3 for w in words)
    total = counts.total() + len(counts) + 1
    for i, words in texts.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), counts.total())
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in words))
    _check_lattice_scores(texts, got, path)


def _check_lattice_scores(texts, got, path):
    """Scores against piece counts taken word by word, and a plain sum over the segmentations of each word."""
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    seen, ends = Counter(), 1
    for i, words in texts.items():
        if i % 3:
            ends += 1
            for word in words[:-1]:
                seen.update(processor.encode(word))
    total = seen.total() + processor.vocab_size() + ends
    special = lambda i: processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) or processor.is_byte(i)
    chance = {processor.id_to_piece(i): (seen[i] + 1) / total for i in range(processor.vocab_size()) if not special(i)}

    @lru_cache(maxsize=None)
    def spell(text):
        return sum(chance.get(text[:n], 0) * spell(text[n:]) for n in range(1, len(text) + 1)) if text else 1.0

    for i, words in texts.items():
        if all(len(word) < 100 for word in words[:-1]):
            expected = sum(math.log10(spell("▁" + word)) for word in words[:-1]) + math.log10(ends / total)
            assert got[i].score == pytest.approx(expected)


def test_words_scored_together_equal_words_scored_alone():
    rng = random.Random(2)
    pieces = {"".join(rng.choice("▁abé") for _ in range(rng.randint(1, 5))): -rng.random() * 6 for _ in range(60)}
    lattice = likelihood.Lattice(pieces, [-7.0 - i / 256 for i in range(256)])
    words = ["", "a", "▁", "\0", "a\0", "\ud800b", "😀", "ab" * 31 + "a", "ab" * 32, "ba" * 400]
    words += ["".join(rng.choice("abéz") for _ in range(rng.randint(0, 12))) for _ in range(500)]
    assert lattice.spelled_all(words) == pytest.approx([lattice.spelled(word) for word in words])
    assert len(lattice.spelled_all([])) == 0
    assert likelihood.Lattice({}, [-1.0] * 256).spelled_all(["ab"]) == pytest.approx([-5.0])


def test_license_notices(spark):
    mit = licenses.TEMPLATES["MIT"][-1]
    texts = ["Some prose that goes before it.\nreleased under the MIT license\nand more prose after it", mit.replace(" without restriction", "\nwithout restriction"), "the license of a car", None, "", "MIT"]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = licenses.scan_licenses(spark.createDataFrame(rows + rows[:1], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.notice_no, r.license_id) for r in got) == [(0, 1, "MIT"), (1, 1, "MIT")]


def _gnu_header(mark):
    """The usual header of a source file, wrapped in a comment."""
    lines = [
        "This program is free software: you can redistribute it and/or modify",
        "it under the terms of the GNU General Public License as published by",
        "the Free Software Foundation, either version 3 of the License, or",
        "(at your option) any later version.",
        "",
        "This program is distributed in the hope that it will be useful,",
        "but WITHOUT ANY WARRANTY; without even the implied warranty of",
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    ]
    return "\n".join(f"{mark} {line}" for line in lines)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"]),
        ("# SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0"]),
        ("name: tool\nLicense: Apache 2.0\nversion: 3", ["Apache-2.0"]),
        ("The tool is small, and it is released under the MIT License by its three authors, who like it.", ["MIT"]),
        ("import os\n" + _gnu_header("#") + "\nprint(1)", ["GPL-3.0"]),
        ("/*\n" + _gnu_header(" *") + "\n */", ["GPL-3.0"]),
        ("Code is under the MIT License, and texts are under the CC BY-SA 4.0 License.", ["MIT", "CC-BY-SA-4.0"]),
        ("We drove under the bridge with a driving license. The Apache 2.0 server answered. License-Identifier: none", []),
    ],
)
def test_license_notices_are_found_where_they_stand(spark, text, found):
    docs = spark.createDataFrame([(7, text)], "doc_id long, text string")
    assert [r.license_id for r in licenses.scan_licenses(docs).orderBy("notice_no").collect()] == found


def test_license_runs_equal_comparing_every_run(spark):
    """Each text with a run similar to a template has a notice, and no other has; runs are compared one by one."""
    rng = random.Random(3)
    templates = {"A": ("one two three four five six seven eight nine ten",), "B": ("red green blue red green black white",)}

    def pairs(words):
        return set(zip(words, words[1:]))

    texts = []
    for _ in range(300):
        words = rng.choice(list(templates.values()))[0].split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(["x", "y", "the"])
        texts.append(["pre"] * rng.randint(0, 12) + words + ["post"] * rng.randint(0, 12))
    expected = set()
    for i, words in enumerate(texts):
        for (template,) in templates.values():
            whole = template.split()
            for at in range(max(1, len(words) - len(whole) + 1)):
                run = pairs(words[at : at + len(whole)])
                if 2 * len(run & pairs(whole)) >= 0.8 * (len(run) + len(pairs(whole))):
                    expected.add(i)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    got = licenses.scan_licenses(docs, templates).collect()
    assert 50 < len(expected) < 300
    assert {r.doc_id for r in got} == expected and len(got) == len(expected)


def test_license_notices_name_the_right_one_of_similar_licenses(spark):
    header = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} General Public License"
        " as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    work = "This work is licensed under the Creative Commons Attribution{} 4.0 International License."
    conditions = licenses.TEMPLATES["BSD-2-Clause"][-1]
    notices = {
        "GPL-2.0": header.format("program", "", "2"),
        "GPL-3.0": header.format("program", "", "3"),
        "AGPL-3.0": header.format("program", "Affero", "3"),
        "LGPL-2.0": header.format("library", "Library", "2"),
        "LGPL-2.1": header.format("library", "Lesser", "2.1"),
        "LGPL-3.0": header.format("program", "Lesser", "3"),
        "CC-BY-4.0": work.format(""),
        "CC-BY-SA-4.0": work.format("-ShareAlike"),
        "CC-BY-ND-4.0": work.format("-NoDerivatives"),
        "CC-BY-NC-4.0": work.format("-NonCommercial"),
        "CC-BY-NC-SA-4.0": work.format("-NonCommercial-ShareAlike"),
        "CC-BY-NC-ND-4.0": work.format("-NonCommercial-NoDerivatives"),
        "BSD-2-Clause": conditions,
        "BSD-3-Clause": f"{conditions} 3. Neither the name of the author nor the names of its contributors may be used to endorse"
        " or promote products derived from this software without specific prior written permission.",
        "BSD": conditions.split(" 1. ")[0],
    }
    names = list(notices)
    docs = spark.createDataFrame(list(enumerate(notices.values())), "doc_id long, text string")
    assert {names[r.doc_id]: r.license_id for r in licenses.scan_licenses(docs).collect()} == {name: name for name in names}


def test_empty_tables_give_empty_results(spark, nothing):
    path = os.environ["TOKENIZER_DIR"]
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        neardup.near_duplicates(nothing),
        neardup.drop_near_duplicates(nothing),
        substring.remove_repeats(nothing),
        decontaminate.drop_leaks(nothing, items),
        pii.find_identifiers(nothing),
        pii.mask_identifiers(nothing),
        mixing.mix_sources(nothing, (1,)),
        tokens.with_token_counts(nothing, f"{path}/byte_bpe_50k.json"),
        likelihood.score_texts(nothing, F.lit(True), f"{path}/piece_bpe_32k.model"),
        licenses.scan_licenses(nothing),
        topk.top_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ):
        assert result.count() == 0
