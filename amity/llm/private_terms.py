"""Personal data: pattern matches, and the terms that reveal them.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Hiding these is not enough if a nickname
or account name next to an address always stands there. Information theory says how much a term t tells about a
protected entity e: of the information -log p(e) that e holds, PMI(e; t) = log p(e, t) / (p(e) p(t)) is disclosed by t. Both
probabilities are shares of documents, counted over the whole corpus. A term that discloses more than a
threshold is generalised wherever it stands, and one that tells the entity for certain is removed.

Any rare word of a text seems to reveal the address in it. So the first document in which the two meet is left out of
p(e | t): it only suggests the pair, and others must confirm it. Copies of a text can't: documents that
agree on two MinHash values of their three-word shingles tell one story and count as one. Words that are part of the
address itself need no such confirmation, which finds the names of people whose address stands in a single document.

Everything here is DataFrame expressions. The patterns never step back (possessive quantifiers) and start at the
first character of a run, so long runs of digits or letters cost linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.tables import is_small
from amity.session import checkpointed

DISCLOSURE = 0.9
"""Share of an entity's information that a term may give away before it is generalised."""
REMOVAL = 0.999
"""From this share on the term is removed."""
LOCAL_PART = 64
"""Characters that an address has before its @ at most, by the mail standard; parts of longer words aren't compared."""
BANDS = 8
"""Pairs of MinHash values. Texts that share 80 percent of their shingles agree on a pair with a chance of over 99.9 percent,
texts that share 5 percent with one of 2 percent."""

KINDS = ["email", "ip", "card", "phone"]
# A match starts at a run's first character, or right after the match before it (\G).
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
TERM = r"[\p{L}\p{N}]++"


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(text: Column, pattern: Column, kind: str) -> Column:
    """``struct<start, rank, end, kind, value>`` of all matches, in order; offsets are code points, end exclusive."""
    rank = KINDS.index(kind) if kind in KINDS else len(KINDS)
    span = lambda start, match: F.struct(
        start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(match)).alias("end"),
        F.lit(kind).alias("kind"), match.alias("value"))
    empty = F.filter(F.array(span(F.lit(0), F.lit(""))), lambda _: F.lit(False))
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    # The text between the matches gives their places.
    pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(matches)).alias("gap"), matches.alias("match"))
    walked = F.aggregate(
        pairs, F.struct(F.lit(0).alias("at"), empty.alias("found")),
        lambda a, p: F.struct(
            (a["at"] + F.length(p["gap"]) + F.length(p["match"])).alias("at"),
            F.array_append(a["found"], span(a["at"] + F.length(p["gap"]), p["match"])).alias("found")),
        lambda a: a["found"])
    return F.when(F.size(matches) > 0, walked).otherwise(empty)


def pattern_spans(text: Column) -> Column:
    """All valid matches of ``KINDS`` in a text, by start and then kind."""
    def of_kind(kind: str) -> Column:
        return F.filter(_spans(text, F.lit(PATTERNS[kind]), kind), lambda s: _valid(kind, s["value"]))

    return F.array_sort(F.concat(*map(of_kind, KINDS)))


def _names(address: Column) -> Column:
    """What an address says of its owner's name: the words before the @, and their beginnings and ends of three letters or more."""
    words = F.filter(F.regexp_extract_all(F.lower(F.substring_index(address, "@", 1)), F.lit(TERM), F.lit(0)),
                     lambda word: F.length(word) > 1)
    parts = F.transform(F.filter(words, lambda word: F.length(word) > 3), lambda word: F.flatten(F.transform(
        F.sequence(F.lit(3), F.least(F.length(word), F.lit(LOCAL_PART))),
        lambda n: F.array(F.substr(word, F.lit(1), n), F.substr(word, -n, n)))))
    return F.array_distinct(F.concat(words, F.flatten(parts)))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _marks(text: Column) -> Column:
    """A hash of each of the text's ``BANDS`` pairs of MinHash values; null below three words."""
    words = F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))
    shingles = F.filter(F.transform(
        F.arrays_zip(words.alias("a"), F.slice(words, 2, 1 << 30).alias("b"), F.slice(words, 3, 1 << 30).alias("c")),
        lambda w: F.when(w["c"].isNotNull(), F.xxhash64(w["a"], w["b"], w["c"]))), lambda h: h.isNotNull())
    least = lambda seed: F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, seed)))
    return F.when(F.size(shingles) > 0, F.transform(
        F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.xxhash64(least(band), least(-band))))


def _stories(near: DataFrame) -> DataFrame:
    """``copy, story`` for texts that share a mark with others: the first text they share one with."""
    marks = near.select("copy", F.posexplode("marks").alias("seed", "mark")).where("mark is not null")
    shared = checkpointed(marks.groupBy("seed", "mark").agg(F.count(F.lit(1)).alias("n"), F.min("copy").alias("story"))
                          .where("n > 1").drop("n"))
    return (marks.join(F.broadcast(shared) if is_small(shared) else shared, ["seed", "mark"])
            .groupBy("copy").agg(F.min("story").alias("story")))


def revealing_terms(documents: DataFrame, threshold: float = DISCLOSURE) -> DataFrame:
    """``term, disclosure``: terms that give away over ``threshold`` of a protected entity, with the most they give away.

    ``documents`` has ``text``. Words count without case, and copies and near copies of a text count as one document.
    """
    texts = documents.select("text", F.xxhash64("text").alias("copy"))
    total = texts.agg(F.count_distinct("copy")).first()[0]
    near = checkpointed(
        texts.withColumn("spans", pattern_spans(F.col("text"))).where(F.size("spans") > 0)
        .select("copy", F.array_distinct(F.transform("spans", lambda s: F.struct(s["kind"], s["value"]))).alias("entities"),
                _terms(F.col("text")).alias("terms"), _marks(F.col("text")).alias("marks")).dropDuplicates(["copy"]))
    stories = checkpointed(_stories(near))
    small = is_small(stories)

    def by_story(rows: DataFrame) -> DataFrame:
        """``rows`` with the story of each ``copy`` in its place, each row once."""
        told = rows.join(F.broadcast(stories) if small else stories, "copy", "left")
        return told.withColumn("copy", F.coalesce("story", "copy")).drop("story").distinct()

    stands = by_story(near.select("copy", F.explode("terms").alias("term")))
    held = by_story(near.select("copy", F.explode("entities").alias("entity")))
    entities = (held.groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity"),
                                           F.bit_xor(F.xxhash64("copy")).alias("place"))
                .where(F.col("with_entity") < total))

    def disclosure(with_term: str) -> Column:
        share = (F.col("together") - F.col("chance")) / (F.col(with_term) - F.col("chance"))
        return 1 + F.log(share) / F.log(F.lit(float(total)) / F.col("with_entity"))

    # Entities that stand in the same documents have the same counts, so they are counted once.
    shared = entities.where("with_entity > 1")
    places = (held.join(F.broadcast(shared) if is_small(shared) else shared, "entity")
              .groupBy("copy").agg(F.collect_set(F.struct("with_entity", "place")).alias("places")))
    met = (stands.join(places, "copy").select("term", F.explode("places").alias("place"))
           .groupBy("place", "term").agg(F.count(F.lit(1)).alias("together")).where("together > 1")
           .select("term", "place.with_entity", "together", F.lit(1).alias("chance")))
    named = (held.where("entity.kind = 'email'")
             .select("copy", "entity", F.explode(_names(F.col("entity.value"))).alias("term"))
             .join(stands, ["copy", "term"], "left_semi")
             .groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together")).join(entities, "entity")
             .select("term", "with_entity", "together", F.lit(0).alias("chance")))
    # A term is in at least as many documents as have it beside any entity. That bounds its
    # disclosure from above and rules out common words before all texts are counted.
    near_any = stands.groupBy("term").agg(F.count(F.lit(1)).alias("near_any"))
    joint = checkpointed(met.union(named).distinct().join(near_any, "term")
                         .where(disclosure("near_any") > threshold).drop("near_any"))
    terms = joint.select("term").distinct()
    with_term = (by_story(texts.select("copy", F.explode(_terms(F.col("text"))).alias("term"))
                          .join(F.broadcast(terms) if is_small(joint) else terms, "term", "left_semi"))
                 .groupBy("term").agg(F.count(F.lit(1)).alias("with_term")))
    return (joint.join(with_term, "term").groupBy("term").agg(F.max(disclosure("with_term")).alias("disclosure"))
            .where(F.col("disclosure") > threshold))


def _sanitised(text: Column, spans: Column) -> Column:
    """The text with each span's placeholder instead; of overlapping spans the first counts."""
    walked = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda a, s: F.when(s["start"] < a["at"], a).otherwise(F.struct(
            s["end"].alias("at"),
            F.concat(a["parts"], F.array(F.substr(text, a["at"] + 1, s["start"] - a["at"]),
                                         F.when(s["kind"] == "secret", "").otherwise(
                                             F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))).alias("parts"))),
        lambda a: F.concat(F.array_join(a["parts"], ""), F.substr(text, a["at"] + 1)))
    return F.when(F.size(spans) > 0, walked).otherwise(text)


def find_private_terms(documents: DataFrame, threshold: float = DISCLOSURE) -> DataFrame:
    """``doc_id, spans, text`` for every row of ``documents``: what is private in it, and the text without it.

    ``spans`` holds ``struct<start, rank, end, kind, value>`` by start and kind: the pattern matches, and the terms that
    reveal a protected entity of any document, of kind ``term`` (generalised) or ``secret`` (removed).

    A null text is empty. Copies and near copies of a text count as one document for the statistics. Other columns are ignored; an
    empty table gives an empty result.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "row", F.xxhash64("doc_id", "text"))
    revealing = checkpointed(revealing_terms(texts, threshold))
    per_document = checkpointed(
        texts.select("row", F.explode(_terms(F.col("text"))).alias("term"))
        .join(F.broadcast(revealing) if is_small(revealing) else revealing, "term").groupBy("row")
        .agg(F.collect_set(F.when(F.col("disclosure") < REMOVAL, F.col("term"))).alias("general"),
             F.collect_set(F.when(F.col("disclosure") >= REMOVAL, F.col("term"))).alias("removed")))
    per_document = F.broadcast(per_document) if is_small(per_document) else per_document

    def of_terms(terms: str, kind: str) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(terms, "|"), F.lit(r")(?![\p{L}\p{N}])"))
        return F.when(F.size(terms) > 0, _spans(F.col("text"), pattern, kind))

    found = texts.join(per_document, "row", "left").withColumn("base", pattern_spans(F.col("text")))
    base = F.col("base")
    extra = F.concat(F.coalesce(of_terms("general", "term"), F.slice(base, 1, 0)),
                     F.coalesce(of_terms("removed", "secret"), F.slice(base, 1, 0)))
    extra = F.filter(extra, lambda t: ~F.exists(base, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    spans = F.when(F.col("general").isNull(), base).otherwise(F.array_sort(F.concat(base, extra)))
    return (found.withColumn("spans", spans)
            .select("doc_id", "spans", _sanitised(F.col("text"), F.col("spans")).alias("text")))
