"""Spelling variants and source divergence against plain Python versions."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from amity.llm import source_divergence as sd
from amity.llm import spelling
from amity.llm.textblocks import blocks


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def plain_variants(texts: list[str | None]) -> set[tuple]:
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2
                and spelling.one_edit_apart(w.encode("latin-1"), v.encode("latin-1"))] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[w]:
            form[w] = best

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.fixture(scope="module")
def misspelt() -> list[str | None]:
    """Made-up texts whose words often lose, gain or change a letter; some words are very long, some all capitals."""
    rng = random.Random(5)
    base = ["harbour", "Straßen", "élève", "abcde", "zzzzz", "x" * 70, "q" * 3000, "PLAINLY", "Ångström"]
    texts: list[str | None] = [None, "", " .,;\n", "no5digits5inside5"]
    for _ in range(300):
        words = []
        for _ in range(12):
            word = rng.choice(base)
            for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", "e", "é", word[at] * 2]) + word[at + 1:]
            words.append(word)
        texts.append(rng.choice([" ", "-", "\n", "7", "。"]).join(words))
    return texts


def test_one_edit_apart():
    assert spelling.one_edit_apart(b"colour", b"color") and spelling.one_edit_apart(b"color", b"colour")
    assert spelling.one_edit_apart(b"aab", b"ab") and spelling.one_edit_apart(b"cat", b"cut")
    for a, b in ((b"cat", b"cat"), (b"cat", b"act"), (b"cat", b"cuts"), (b"cat", b"c"), (b"abcd", b"bcde")):
        assert not spelling.one_edit_apart(a, b)


def test_variants_match_all_pairs(spark, misspelt, monkeypatch):
    rows = [(t, "clash", 1) for t in misspelt]
    documents = spark.createDataFrame(rows, "text string, word string, n int").repartition(3)
    expected = plain_variants(misspelt)
    assert len({r for r in expected if r[1]}) > 20
    assert {tuple(r) for r in spelling.spelling_variants(documents).collect()} == expected
    monkeypatch.setattr(spelling, "CELL_WORDS", 20)  # many small cells lose no pair
    monkeypatch.setattr(spelling, "PAIRS_AT_ONCE", 50)
    assert {tuple(r) for r in spelling.spelling_variants(documents).collect()} == expected


def test_tree_leaves_touched_hold_every_near_word():
    rng = np.random.default_rng(1)
    column = pa.array(sorted({bytes(rng.integers(97, 102, rng.integers(5, 9), np.uint8)) for _ in range(1500)}), pa.binary())
    words, texts = spelling.Words.of(column), column.to_pylist()
    found = {(int(a), int(b)) for change in (-1, 0, 1)
             for q, p in spelling.search(words, words, np.full(len(texts), change)) for a, b in zip(q, p)}
    assert found == {(i, j) for i, a in enumerate(texts) for j, b in enumerate(texts) if spelling.one_edit_apart(a, b)}


def test_no_words_no_variants(spark):
    for rows in ([], [(None,), ("",), ("only once here",)]):
        assert spelling.spelling_variants(spark.createDataFrame(rows, "text string")).collect() == []


def plain_divergence(rows: list[tuple], min_documents: int, top: int) -> set[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [lower(t) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= min_documents]

        def shares(c: Counter) -> dict[str, int]:
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        own = {s: shares(c) for (of, s), c in counts.items() if of == lang}
        whole = shares(sum((c for (of, _), c in counts.items() if of == lang), Counter()))
        for source, share in own.items():
            pairs = [(other, sum(abs(share[t] - q[t]) for t in kept)) for other, q in own.items() if other != source]
            terms = [(t, share[t] - whole[t]) for t in kept if counts[lang, source][t] and share[t] > whole[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:limit]
                out |= {(lang, source, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)}
    return out


@pytest.fixture(scope="module")
def sourced() -> list[tuple]:
    """Made-up texts of sources with words of their own, some without any, and one language that keeps no term."""
    rng = random.Random(3)
    words = ["und", "Oder", "été", "数据", "naïve", "a", "b1b", "long" * 2000, *(f"w{chr(97 + k)}" for k in range(20))]
    rows = [(None, None, None), ("", "en", "empty"), ("1 2 3", "xx", "s1"), ("rare words", "xx", "s2"), ("5", "en", "digits")]
    for k in range(400):
        source = min(int(rng.expovariate(0.5)), 6)
        text = " ".join(rng.choice(words[source:source + 12]) for _ in range(rng.randrange(30)))
        rows.append((text, rng.choice(["en", "en", "de", None]), f"s{source}"))
    return rows


@pytest.mark.parametrize(("memory", "shard"), [(1_500_000, 200_000), (40, 30)])
def test_divergence_matches_plain_counts(spark, sourced, monkeypatch, memory, shard):
    monkeypatch.setattr(sd, "POSTINGS_IN_MEMORY", memory)  # a small one makes many runs
    monkeypatch.setattr(sd, "SHARD_ROWS", shard)
    monkeypatch.setattr(sd, "PAIRS_AT_ONCE", shard)
    documents = spark.createDataFrame([(*r, "clash", 7) for r in sourced],
                                      "text string, lang string, source string, term string, n int").repartition(3)
    got = sd.source_divergence(documents, min_documents=12, top_terms=5).collect()
    expected = plain_divergence(sourced, 12, 5)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_divergence_of_nothing(spark):
    assert sd.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_shares_are_exact_for_huge_counts(spark):
    n, total, terms = 3 * 10**14 + 7, 9 * 10**14 + 1, 10**9
    row = spark.range(1).selectExpr(f"{n}L n", f"{total}L total", f"{terms}L terms")
    share = row.select(sd._share(row.n, row.total, row.terms)).first()[0]
    assert share == 1 + 10**9 * (n + 5) // (total + 5 * terms)


def test_letter_counts_need_little_memory():
    words = spelling.Words.of(pa.array([b"abcdefgh", b"aabbc"] * 100_000))
    tracemalloc.start()
    positions = words.positions()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (positions == positions[[0, 1] * 100_000]).all() and positions[:2, -1].tolist() == [8, 5]
    assert peak < 3 * positions.nbytes


def test_hashing_texts_needs_little_memory():
    texts = pa.array(["some words of a text " * 500] * 200)
    tracemalloc.start()
    hashed = sum(len(block.spans(*block.words()[:2])) for block in blocks(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert hashed == 500_000 and peak < 30_000_000
