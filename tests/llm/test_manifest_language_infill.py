"""Dataset manifest, language labels and infill texts against brute-force versions, on made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from repolith.llm import infill, language, manifest

SCHEMA = "doc_id long, text string, lang string, row int, block long, size int, proof string, node string, infill int, language int"
EXTRA = (1, 2, 3, "p", "n", 4, 5)


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, fanout):
    """Root of a list of digests and each one's siblings by level, as (left, right)."""
    paths = [[] for _ in nodes]
    owners = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, merged = [], []
        for at in range(0, len(nodes), fanout):
            run = nodes[at : at + fanout]
            for j in range(len(run)):
                for i in owners[at + j]:
                    paths[i].append(("".join(run[:j]), "".join(run[j + 1 :])))
            parents.append(_hash(*run))
            merged.append(sum(owners[at : at + fanout], []))
        nodes, owners = parents, merged
    return nodes[0], paths


@pytest.mark.parametrize(("fanout", "block"), [(2, 1_024), (2, 4), (3, 9)])
def test_manifest_equals_a_tree_built_by_hand(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", block)
    sizes = {None: 5, "": 1, "en": 77, "de": 2, "é": 4, "z": 3}
    rows = [(i, f"text {i}" if i % 9 else None, lang) for i, lang in enumerate(x for x, n in sizes.items() for _ in range(n))]
    rows += [(None, "no id", "en"), (40, "text 40", "en"), (40, "text 40", "en")]
    random.Random(3).shuffle(rows)

    def value(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    branches = {}
    for doc_id, text, lang in rows:
        branches.setdefault(lang, []).append((doc_id is not None, doc_id or 0, _hash(value(doc_id), value(text))))
    order = sorted(branches, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(branches[lang])], fanout) for lang in order]
    root, crown = _tree([subroot for subroot, _ in trees], fanout)
    expected = []
    for lang, (subroot, paths), above in zip(order, trees, crown, strict=True):
        for (_, _, leaf), path in zip(sorted(branches[lang]), paths, strict=True):
            expected.append((lang or "-", leaf, subroot, root, [*path, *above]))

    docs = spark.createDataFrame([(*row, *EXTRA) for row in rows], SCHEMA).repartition(5)
    proven = manifest.with_proofs(docs.withColumn("leaf", manifest.digest("doc_id", "text")), fanout=fanout)
    assert proven.columns == [c for c in docs.columns if c != "proof"] + ["leaf", "subroot", "root", "proof"]
    got = proven.withColumns({"folded": manifest.fold("leaf"), "siblings": manifest.siblings()}).collect()
    assert sorted((r.lang or "-", r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got) == sorted(expected)
    assert all(r.folded == root and r.siblings == "".join(a + b for a, b in r.proof) for r in got)
    changed = proven.withColumn("other", manifest.fold(F.sha2("leaf", 256))).where(F.col("other") == F.col("root"))
    assert changed.count() == 0


def test_manifest_of_an_empty_table_is_empty(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit("x"))
    assert manifest.with_proofs(docs).count() == 0


def _say(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


LATIN_A, LATIN_B = "the and thing washer other".split(), "élan réseau eaux oiseau fête".split()
CYRILLIC = "слово привет земля облако".split()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(_say(rng, LATIN_A, 40), "aa") for _ in range(30)] + [(_say(rng, LATIN_B, 40), "bb") for _ in range(10)]
    rows += [(_say(rng, CYRILLIC, 40), "cc") for _ in range(10)] + [(None, "aa"), ("no label here", None), ("", "dd")]
    return language.train(spark.createDataFrame(rows, "text string, lang string"))


def test_language_counts_do_not_depend_on_partitions(spark, model):
    rng = random.Random(1)
    rows = [(_say(rng, LATIN_A, 20), f"l{i % 90}") for i in range(200)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    one, many = language.train(docs.coalesce(1)), language.train(docs.repartition(7))
    assert one.languages == many.languages and np.array_equal(one.triples, many.triples)
    assert model.languages == ["aa", "bb", "cc", "dd"] and model.scripts[2].sum() == 1
    assert len(language.train(docs, max_languages=3).languages) == 3


def test_mixed_texts_are_labelled_stretch_by_stretch(spark, model):
    rng = random.Random(2)
    first, second, third = _say(rng, LATIN_A, 12), _say(rng, LATIN_B, 9), _say(rng, CYRILLIC, 5)
    borrowed = first + " eaux " + first
    texts = [f"{first}. {second}! {third}", borrowed, None, "", "123 -- 45!", "слово", "漢字", first.upper(), first * 4_000]
    docs = spark.createDataFrame([(i, t, "x", *EXTRA) for i, t in enumerate(texts)], SCHEMA).drop("language")
    got = {r.doc_id: r.language for r in language.with_language(docs, model).collect()}
    a, b = len(first) + 2, len(first) + 2 + len(second) + 2
    spans = [(0, len(first), "aa"), (a, a + len(second), "bb"), (b, b + len(third), "cc")]
    assert [tuple(s) for s in got[0].spans] == spans
    assert [tuple(s) for s in got[1].spans] == [(0, len(borrowed), "aa")]
    assert all(tuple(got[i]) == ("und", 0.0, []) for i in (2, 3, 4))
    assert [got[i].language for i in (5, 7, 8)] == ["cc", "aa", "aa"] and got[6].language in model.languages
    assert all(0 <= row.score <= 1 for row in got.values()) and got[7].score > 0.99 > got[0].score


def test_search_finds_the_best_path(model):
    """Against all paths of short texts, searched together with a longer one."""
    rng = np.random.default_rng(4)
    sizes = [3, 1, 5, 9]
    text = np.repeat(np.arange(4), sizes)
    scores = -rng.uniform(0, 25, (len(text), 4)).astype(np.float32)
    words = language.Words(text, text, text, text, text, text)
    labels = model.label(words, scores)

    def value(path, rows):
        return model.prior[path[0]] + sum(r[p] for r, p in zip(rows, path, strict=True)) - language.SWITCH * sum(a != b for a, b in zip(path, path[1:]))

    for i, size in enumerate(sizes[:3]):
        rows = scores[text == i]
        best = max(value(np.unravel_index(j, (4,) * size), rows) for j in range(4**size))
        assert value(labels[text == i], rows) == pytest.approx(best, abs=1e-3)


def test_language_without_labels_is_undetermined(spark):
    docs = spark.createDataFrame([("some text", None)], "text string, lang string")
    none = language.train(docs)
    assert none.languages == [] and tuple(language.with_language(docs, none).first().language) == ("und", 0.0, [])
    assert language.with_language(docs.where("false"), none).count() == 0


UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "one", "añb 漢字  x😀y\n end ", "tail \t\n", "has <S> inside", "a<", "<P", "  wide space", "é" * 3_000 + " x " * 3_000]


def _infill_by_hand(doc_id, text, unit):
    text = text or ""
    units = UNIT.findall(text) if unit == infill.WORDS else list(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", [infill.WORDS, infill.CHARACTERS])
def test_infill_equals_cuts_by_hand_and_restores_every_text(spark, unit):
    rows = [(i, TEXTS[i % len(TEXTS)], None, *EXTRA) for i in range(220)] + [(None, "a b c", None, *EXTRA), (7, TEXTS[7], None, *EXTRA)]
    docs = infill.with_infill(spark.createDataFrame(rows, SCHEMA).drop("infill"), unit=unit)
    got = docs.withColumn("back", infill.restore()).collect()
    assert len(got) == len(rows)
    for row in got:
        assert tuple(row.infill) == _infill_by_hand(row.doc_id, row.text, unit)
        assert row.back == (row.text or "")
    assert {row.infill.form for row in got} == {"plain", "psm", "spm"}
    assert infill.with_infill(docs.drop("infill").where("false")).count() == 0


def test_places_convert_between_bytes_and_characters():
    text = "aé漢😀b" * 3 + "end"
    index = infill.ExceptionIndex(np.frombuffer(text.encode(), np.uint8))
    for chars in range(len(text) + 1):
        place = len(text[:chars].encode())
        assert index.to_bytes(chars) == place and index.to_chars(place) == chars
    assert index.n_chars == len(text)


def test_marks_that_run_into_each_other_are_refused(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    for marks in (("aba", "x", "y"), ("<a", "a>", "y"), ("<P>", "<P>", "<M>"), ("", "x", "y")):
        with pytest.raises(ValueError):
            infill.with_infill(docs, marks=marks)
