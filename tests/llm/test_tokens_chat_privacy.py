"""Round trips of token ids, token files and chat texts, and personal data against plain Python patterns."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from amity.llm import encoding as enc
from amity.llm.chat import format_conversations, read_conversations
from amity.llm.private_terms import find_private_terms, revealing_terms
from amity.llm.textblocks import blocks
from amity.llm.token_files import EliasFano, read_documents, read_token_files, write_token_files

# Text parts made up to meet the tokenizers' special cases.
PARTS = [" ", "  ", "\n", "\t", " ", " ", "　", "\u0085", "\x1c", "a", "B", "é", "́", "Σ",
         "ß", "1", "12", "'s", "don't", "<|endoftext|>", "!", "中", "😀", "the", "ing", "\x00", "\r\n"]


def mixed(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(PARTS) for _ in range(n))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("kind", [enc.PieceEncoder, enc.ChunkEncoder])
def test_pieces_and_chunks_encode_like_whole_texts(name, kind):
    own = enc.encoder(kind, enc.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name)))
    texts = [mixed(k, [0, 1, 5, 40, 400][k % 5]) for k in range(600)] * 2
    for block in blocks(pa.array(texts), 30_000):
        ids, offsets = own.encode(block)
        for k in range(len(block)):
            whole = own.tokenizer.encode(texts[block.first + k], add_special_tokens=False).ids
            assert ids[offsets[k]:offsets[k + 1]].tolist() == whole


@pytest.mark.parametrize("seed", range(6))
def test_joins_are_repaired_where_tokens_cross_spaces(seed, monkeypatch):
    """Vocabularies made up at random, with merges like ``a b`` + `` a``, and chunks of a few letters."""
    monkeypatch.setattr(enc, "CHUNK_BYTES", 8)
    rng = random.Random(seed)
    tokens, merges = list("abc "), []
    while len(merges) < 40:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 9:
            merges.append(pair)
            tokens.append("".join(pair))
    own = enc.ChunkEncoder(Tokenizer(BPE({t: k for k, t in enumerate(tokens)}, merges)))
    assert own.crossing
    texts = ["".join(rng.choice("aabbc  ") for _ in range(rng.choice([0, 3, 50, 900]))) for _ in range(300)]
    for block in blocks(pa.array(texts + texts), 20_000):
        ids, offsets = own.encode(block)
        for k in range(len(block)):
            text = (texts + texts)[block.first + k]
            assert ids[offsets[k]:offsets[k + 1]].tolist() == own.tokenizer.encode(text).ids


def test_token_files_read_back_in_order(spark, odd_documents, odd_texts, workdir):
    vocabulary = enc.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    write_token_files(odd_documents, vocabulary, str(workdir / "ids"))
    tokenizer, start = enc.encoder(enc.PieceEncoder, vocabulary).tokenizer, None
    got = sorted(read_token_files(spark, str(workdir / "ids")).collect(), key=lambda r: r.start)
    assert len(got) == len(odd_texts)
    texts = dict(odd_texts)
    for row in got:
        assert start is None or row.start == start
        start = row.start + row.n_ids
        if row.doc_id is not None:
            whole = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
            assert np.frombuffer(row["ids"], "<u4").tolist() == [*whole, 0]
    ids = [r.doc_id for r in got if r.doc_id is not None]
    assert ids == sorted(ids)


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], list(range(1000)), [0] * 700 + [10**6] * 700])
def test_elias_fano_round_trip(values):
    coded = EliasFano.of(np.array(values, np.int64))
    assert coded.values().tolist() == values if values else coded.size == 0
    assert [coded.select(i) for i in range(len(values))] == values


def test_conversations_read_back_and_count_each_answer_once(spark):
    # Texts made up to imitate the template's markers.
    parts = ["<|im_end|>", "<|im_start|>", "assistant\n", "<\\|", "<\\\\|", "|", "<", "\\", "hello ", "é😀", "\n"]
    rng = random.Random(3)
    rows = [(c, t, "system" if t == 0 and c % 2 else rng.choice(["user", "assistant", "a\n<|b", None]),
             None if rng.random() < 0.05 else "".join(rng.choices(parts, k=rng.choice([0, 3, 30, 90]))))
            for c in range(60) for t in range(rng.choice([1, 2, 40]))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(turns, budget=300, history=40)
    assert formatted.where("window > 3 AND n_repeated > 0").count() > 0
    for row in read_conversations(formatted).collect():
        own = [r for r in rows if r[0] == row.conv_id]
        assert row.n_turns == len(own)
        assert row.turns == "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        assert row.loss_text == "".join(t or "" for _, _, r, t in own if r == "assistant")


KINDS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_windows_are_full_but_never_over_the_budget(spark):
    # Made-up chats: short and middling turns, one turn above the budget, and one chat without spaces.
    rng = random.Random(1)
    rows = [(1, k, ("user", "assistant")[k % 2], "word " * rng.randrange(5, 120)) for k in range(400)]
    rows += [(2, 0, "system", "be kind"), (2, 1, "user", "word " * 5000), (2, 2, "assistant", "yes")]
    rows += [(3, k, ("user", "assistant")[k % 2], "天気がいいから散歩しましょう" * 10) for k in range(120)]
    schema = "conv_id long, turn int, role string, text string"
    table = spark.createDataFrame(rows, schema).withColumn("window", F.lit("clash")).withColumn("end", F.lit(0))
    windows = defaultdict(list)
    for row in format_conversations(table).collect():
        turns = row.text.split("<|im_start|>")[1:]
        sizes = [4 + len(re.findall(r"[a-z]+|[^\x00-\x7f]", t.split("\n", 1)[1].removesuffix("<|im_end|>\n"))) for t in turns]
        assert sum(sizes) <= 2048 or max(sizes) > 2048
        windows[row.conv_id].append(sum(sizes))
    assert len(windows[3]) > 5 and all(np.mean(sorted(windows[k])[1:]) > 0.75 * 2048 for k in (1, 3))


def test_single_documents_are_read_by_their_boundaries(spark, workdir):
    vocabulary = enc.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(k, mixed(k, k % 50)) for k in range(700)] + [(5, "again"), (None, "no id")]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary, str(workdir / "ids"))
    whole = sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist())
                   for r in read_token_files(spark, str(workdir / "ids")).collect() if r.doc_id in (0, 5, 6, 699))
    wanted = spark.createDataFrame([(5,), (699,), (0,), (6,), (6,), (12345,)], "doc_id long")
    got = read_documents(spark, str(workdir / "ids"), wanted).collect()
    assert sorted((r.doc_id, r.ids) for r in got) == whole and len(whole) == 5


def valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and doubled % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_patterns_match_like_plain_ones_and_long_runs_end(spark):
    # Fragments of made-up addresses and of numbers reserved for tests.
    parts = ["a", "b@", "c.co", "@x.y", "1", "23", "256", "4111 1111 1111 1111", "+49 (0)30 12345678", "+1", ".", " ",
             "-", "é", "😀", "_%+", "1.2.3.4", "0001.2.3.255", "@", "0" * 12, "٣"]
    rng = random.Random(5)
    rows = [(k, "".join(rng.choices(parts, k=rng.choice([0, 2, 20, 150])))) for k in range(500)]
    rows += [(900, None), (901, "1" * 100_000), (902, "a" * 100_000), (903, "1 " * 30_000), (903, "x")]
    got = find_private_terms(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id < 900:
            want = sorted((m.start(), rank, m.end()) for rank, (kind, pattern) in enumerate(KINDS.items())
                          for m in re.finditer(pattern, rows[row.doc_id][1]) if valid(kind, m[0]))
            assert [(s.start, s.rank, s.end) for s in row.spans if s.rank < 4] == want


COMMON = "some text of now said here the town water after under green music often paper river early seven field house".split()


def talk(seed: int, n: int = 60) -> str:
    """Words that every made-up text shares, in an order of its own."""
    return " ".join(random.Random(seed).choices(COMMON, k=n))


BACKGROUND = [(1000 + k, talk(1000 + k)) for k in range(300)]


def hidden(spark, rows: list[tuple]) -> dict[int, str]:
    table = spark.createDataFrame([*rows, *BACKGROUND], "doc_id long, text string").withColumns(
        {name: F.lit("clash") for name in ("copy", "term", "row", "spans")})
    got = {r.doc_id: r.text for r in find_private_terms(table).collect()}
    assert all(got[i] == text for i, text in BACKGROUND)
    return got


def test_terms_that_reveal_an_entity_are_hidden(spark):
    # Made-up people: each nickname stands only next to one address.
    rows = [(k, f"{talk(k)} who{k // 20}@mail.example now, wildfox{k // 20} said {talk(k + 500)}") for k in range(100)]
    assert hidden(spark, rows)[3] == f"{talk(3)} [EMAIL] now,  said {talk(503)}"


def test_revealing_terms_are_hidden_where_the_entity_is_missing(spark):
    # A made-up nickname: next to one address in 20 texts, and alone in another.
    rows = [(k, f"{talk(k)} who@mail.example now, wildfox said") for k in range(20)]
    assert hidden(spark, [*rows, (100, "here wildfox said some text")])[100] == "here [TERM] said some text"


def test_names_of_rare_addresses_are_hidden_at_any_distance(spark):
    # Made-up people: one whose address stands in a single text, one with a nickname in two, one with a very short name.
    rows = [(1, f"the Quorvin, {talk(1)} janequorvin@mail.example"),
            (2, f"the wildfox, {talk(2)} box77@mail.example"), (3, f"{talk(3)} box77@mail.example here wildfox, said"),
            (4, f"the Xu said {talk(4)} xu.wei@mail.example")]
    got = hidden(spark, rows)
    assert got[1] == f"the , {talk(1)} [EMAIL]"
    assert got[2] == f"the , {talk(2)} [EMAIL]" and got[3] == f"{talk(3)} [EMAIL] here , said"
    assert got[4] == f"the  said {talk(4)} [EMAIL]"


def test_near_copies_keep_their_ordinary_words(spark):
    # A made-up notice and edited copies of it; no other text has its words.
    notice = ("The old turbine hall opens on Thursday with a tour of both pumps, the boiler room and the control desk; "
              "contact {} for tickets, which visitors collect beforehand at the northern gate").format("box77@mail.example")
    edits = [("Thursday", "Friday"), ("old", "big"), ("tickets", "seats"), ("tour", "visit"), ("northern", "main"), ("both", "two")]
    rows = [(k, notice.replace(*edits[k])) for k in range(6)]
    got = hidden(spark, rows)
    assert all(got[i] == text.replace("box77@mail.example", "[EMAIL]") for i, text in rows)


def test_revealing_terms_match_plain_counts(spark):
    # Made-up addresses without a word in common with any name.
    rng = random.Random(7)
    texts = [t for _, t in BACKGROUND]
    for k in range(60):
        person = rng.randrange(12)
        names = [f"name{person}", *(["mayor"] if person < 6 else []), f"name{rng.randrange(12)}" if k % 9 == 0 else ""]
        texts.append(f"{talk(3000 + k)} {' '.join(names)} 10.0.0.{person} {talk(4000 + k, 9)}")
    documents = [(set(re.findall(r"\w+", t)), set(re.findall(r"10\.0\.0\.\d+", t))) for t in texts]
    n_term = Counter(w for ws, _ in documents for w in ws)
    n_entity = Counter(e for _, es in documents for e in es)
    n_both = Counter((w, frozenset(es)) for ws, es in documents for w in ws if es)
    expected = {}
    for (term, (entity,)), n in ((k, n) for k, n in n_both.items() if n > 1):
        told = 1 + math.log((n - 1) / (n_term[term] - 1)) / math.log(len(texts) / n_entity[entity])
        if told > 0.9:
            expected[term] = max(told, expected.get(term, 0))
    got = revealing_terms(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r.term: r.disclosure for r in got.collect()} == pytest.approx(expected) and len(expected) > 5
