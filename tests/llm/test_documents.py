"""Near duplicates, quality, boilerplate, decontamination and licenses against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from amity.llm import near_duplicates as nd
from amity.llm.boilerplate import drop_boilerplate
from amity.llm.decontamination import contamination
from amity.llm.licenses import declarations, license_notices
from amity.llm.quality_classifier import fit_quality, score_quality
from amity.llm.quality_rules import quality_rules

def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, size: int) -> frozenset:
    w = words(lower(text))
    return frozenset(tuple(w[i:i + size]) for i in range(len(w) - size + 1)) or frozenset([tuple(w)] if w else [])


def components(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            shared = len(sets[i] & sets[j])
            if i < j and sets[i] and 100 * shared >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def test_near_duplicates_match_all_pairs(odd_documents, odd_texts):
    got = nd.near_duplicates(odd_documents, size=3, similarity_percent=85).collect()
    sets = {i: shingles(t, 3) for i, t in odd_texts if i is not None}
    label = components(sets, 85)
    assert len(got) == len(odd_texts)
    for row in got:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), label[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)
    assert {(r.component_id, r.kept) for r in got if r.doc_id is None} == {(None, True), (10, False)}


def test_split_groups_lose_no_link(odd_documents, monkeypatch):
    whole = {(r.doc_id, r.component_id) for r in nd.near_duplicates(odd_documents, 3, 85).collect()}
    monkeypatch.setattr(nd, "GROUP_SHINGLES", 1500)
    assert {(r.doc_id, r.component_id) for r in nd.near_duplicates(odd_documents, 3, 85).collect()} == whole


def test_empty_table_gives_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert nd.near_duplicates(none).count() == 0
    assert quality_rules(none, none).count() == 0
    assert drop_boilerplate(none).count() == 0
    assert contamination(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert license_notices(none).count() == 0


def test_posterior_bound_keeps_similar_pairs():
    rng = np.random.default_rng(0)
    needed = nd.least_matches(0.85)
    equal = rng.random((20_000, nd.SIGNATURE)) < 0.85
    matches = equal.cumsum(axis=1)[:, nd.BATCH - 1::nd.BATCH]
    assert (matches >= needed).all(axis=1).mean() > 0.995
    unlike = (rng.random((2_000, nd.SIGNATURE)) < 0.5).cumsum(axis=1)[:, nd.BATCH - 1::nd.BATCH]
    assert not (unlike >= needed).all(axis=1).any()


def test_quality_counts_and_verdicts(spark, odd_documents, odd_texts):
    # Junk made up for the test: a sign behind every word.
    junk = [(1000 + k, " ".join(w + "%%%" for w in words(t)[:60])) for k, (_, t) in enumerate(odd_texts[10:30])]
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame(junk, "doc_id long, text string"))
    trusted = spark.createDataFrame([(i,) for i in [*range(8, 40), 8, None]], "doc_id long")
    for row in quality_rules(documents, trusted).collect():
        text = dict(junk).get(row.doc_id) or dict(odd_texts).get(row.doc_id) or ""
        if row.doc_id is None:
            continue
        w = words(text)
        windows = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        hit = {k for i in range(len(w) - 7) if windows[tuple(w[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))
        assert row.base_failed == (len(w) < 20 or 100 * len(hit) > 30 * len(w))
        assert row.kept == (not row.base_failed and row.doc_id < 1000)


def test_classifier_tells_held_out_texts_apart(spark, odd_texts):
    rows = []
    for k, (_, text) in enumerate(odd_texts[7:87]):
        rows += [(2 * k, text, 1), (2 * k + 1, text.upper() if k % 2 else text.replace(" ", " | "), 0)]
    table = spark.createDataFrame([*rows, (9999, None, None)], "doc_id long, text string, label int")
    model = fit_quality(table, table.where("doc_id % 5 <> 0").select("doc_id", "label"))
    scores = {r.doc_id: r.score for r in score_quality(table, model).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in rows if i % 5 == 0)
    assert 0 <= scores[9999] <= 1


def test_boilerplate_lines_go_and_copied_pages_stay(spark):
    page = lambda k: f"  Menu home \nown text {k} of some length\n\nmore {k}\nfooter"
    rows = [(k, "a", page(k)) for k in range(40)] + [(100 + k, "b", f"only {k}") for k in range(10)]
    rows += [(200 + k, "a", "the same page\nin every line") for k in range(20)] + [(300, None, page(300)), (301, "a", None)]
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_boilerplate(
        spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert got[7] == ("own text 7 of some length\n\nmore 7", 2)
    assert got[203] == ("the same page\nin every line", 0)
    assert got[300] == (page(300), 0) and got[301] == ("", 0) and got[105] == ("only 5", 0)


def test_boilerplate_goes_from_short_pages_and_small_sites(spark):
    menu = "home and news and contact and imprint"
    rows = [(k, "a", f"{menu}\nown {k}") for k in range(40)] + [(100 + k, "b", f"{menu}\nonly {k}") for k in range(3)]
    rows += [(200 + k, "c", "one page\nand its copy") for k in range(3)]
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_boilerplate(
        spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert got[7] == ("own 7", 1) and got[101] == ("only 1", 1)
    assert got[201] == ("one page\nand its copy", 0)


def test_contamination_matches_window_search(spark, odd_documents, odd_texts):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    texts = dict(odd_texts)
    items = [(1, " ".join(words(texts[20])[5:30])), (2, "ban, BAN"), (3, None), (4, "..."), (5, texts[30][40:300]),
             (5, texts[30][40:300]), (12, "nowhere at all is this to be found in a text here")]
    windows = defaultdict(set)
    for i, t in items:
        w = split(t)
        for at in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[at:at + 10])].add(i)
    got = contamination(odd_documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(odd_texts) and any(r.n_hit > 10 for r in got)
    for row in got:
        if row.doc_id is None:
            continue
        w, hit, found = split(texts[row.doc_id]), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if tuple(w[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    found |= windows[tuple(w[at:at + size])]
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(found))


def test_license_notices_are_found_where_they_stand(spark, odd_texts):
    filler = odd_texts[20][1]
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction")
    rows = [(1, f"{filler}\nLICENSED under the Apache License, version 2.0!\n{filler}"), (2, filler), (3, None),
            (4, f"é {mit} {filler}"), (5, "all rights reserved")]
    got = {r.doc_id: r for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.license for i, r in got.items()} == {1: "Apache-2.0", 4: "MIT", 5: "proprietary"}
    assert rows[0][1][got[1].start:got[1].end] == "LICENSED under the Apache License, version 2.0"
    assert rows[3][1][got[4].start:got[4].end] == mit


def test_license_versions_are_told_apart(spark):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
              "License as published by the Free Software Foundation; either version {} of the License")
    texts = {"GPL-2.0": ["licensed under the GNU General Public License, version 2", header.format("General Public", 2)],
             "GPL-3.0": ["licensed under the GNU General Public License, version 3", header.format("General Public", 3)],
             "AGPL-3.0": [header.format("Affero General Public", 3)],
             "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"]}
    rows = [(license, text) for license, own in texts.items() for text in own]
    got = license_notices(spark.createDataFrame([(k, t) for k, (_, t) in enumerate(rows)], "doc_id long, text string"))
    assert sorted((r.doc_id, r.license) for r in got.collect()) == [(k, license) for k, (license, _) in enumerate(rows)]


def test_licenses_are_known_by_their_usual_names(spark, odd_texts):
    filler = odd_texts[6][1]  # a very long text
    texts = {
        "It is licensed under the MIT License.": ["MIT"], "// SPDX-License-Identifier: MIT\nint main()": ["MIT"],
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"], "BSD 3-Clause License": ["BSD-3-Clause"],
        "subject to the Mozilla Public License 2.0": ["MPL-2.0"], "This is GPLv3 code": ["GPL-3.0"],
        "GNU General Public License v3.0": ["GPL-3.0"], "under CC BY-SA 4.0 or MIT licensed": ["CC-BY-SA-4.0", "MIT"],
        f"{filler} Apache-2.0 {filler}": ["Apache-2.0"], "(c) 2020 A. B. All rights reserved.": ["proprietary"],
        "Not all rights reserved seats were taken": [], "She got her driving license at MIT in version 3.0": [], "": [], " ": []}
    rows = [(k, t, "clash", 1) for k, t in enumerate(texts)]
    got = license_notices(spark.createDataFrame(rows, "doc_id long, text string, license string, start int")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [
        (k, license) for k, own in enumerate(texts.values()) for license in own]


def test_short_declarations_match_a_plain_search(spark):
    rng = np.random.default_rng(4)
    phrases = {p: i for p, i in declarations().items() if i != "proprietary"}
    texts = [" ".join(rng.choice([*phrases, "and", "code", "version", "License"], 6)) for _ in range(200)]
    words = lambda t: " " + " ".join(re.findall("[a-z0-9]+", t.lower())) + " "
    expected = {(k, i) for k, t in enumerate(texts) for p, i in phrases.items() if words(p) in words(t)}
    got = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == expected


def test_boilerplate_ratio_alone_decides(spark, odd_texts):
    lines = ["menu", "on four pages", "on two pages"]
    rows = [(k, "a", "\n".join([f"own {k}", lines[0], *lines[1:2] * (k < 4), *lines[2:] * (k < 2)])) for k in range(39)]
    rows.append((39, "a", f"{odd_texts[6][1]}\nmenu"))  # a very long page
    table = spark.createDataFrame([(*r, "clash", 0) for r in rows], "doc_id long, source string, text string, host string, n_dropped int")
    got = {r.doc_id: r.text for r in drop_boilerplate(table).collect()}
    seen = Counter(line for _, _, text in rows for line in set(text.split("\n")))
    dropped = {line for line, n in seen.items() if (n - 1) / (40 + 10) > 0.05}
    assert dropped == {"menu", "on four pages"}
    assert got == {i: "\n".join(line for line in text.split("\n") if line not in dropped) for i, _, text in rows}


def test_classifier_without_labels_knows_nothing(spark):
    for rows in ([], [(1, "a text", 1)]):
        table = spark.createDataFrame(rows, "doc_id long, text string, label int")
        assert [r.score for r in score_quality(table, fit_quality(table, table)).collect()] == [0.5] * len(rows)


def test_blocks_cover_long_and_null_texts():
    from amity.llm.textblocks import blocks
    column = pa.array(["a b", None, "", "é" * 100, "x"])
    seen = [bytes(b.data[s:e - 1]).decode() for b in blocks(column, 50) for s, e in zip(b.offsets[:-1], b.offsets[1:])]
    assert seen == ["a b", "", "", "é" * 100, "x"]
