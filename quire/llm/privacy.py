"""Personal data found and taken out, with the terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. But a
text can still reveal whom it is about after those are gone, if a rare name or
word always goes with one address. The corpus shows which terms do: for each
protected entity, the information that a term carries about it is

    PMI(entity, term) / information(entity)
        = log(N n(both) / (n(entity) n(term))) / log(N / n(entity))

with n counted in documents, wherever in the text the two stand. A term that reaches ``DISCLOSURE`` in documents
that are no copies of each other says about as much as the entity itself, and is
removed from the documents that hold the entity. Everything here is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import read_table, stored, with_likely

# Written so that no long run of characters is tried more than once.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # A number with fewer digits is no card, wherever in it one begins to read.
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Share of an entity's information from which a term is taken out.
DISCLOSURE = 0.9
# Share of word pairs in common from which two texts count as copies, and the
# hashes by which that is judged.
COPY = 0.4
SKETCH = 32


def _is_valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": found.rlike(rf"^({_BYTE}\.){{3}}{_BYTE}$"),
        "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
        "term": F.lit(True),
    }[kind]


def _may_have(kind: str, text: Column) -> Column:
    """A cheap test that rules out most texts."""
    sign = {"email": "@", "ip": ".", "card": "", "phone": "+"}[kind]
    return text.contains(sign) if kind == "email" else text.contains(sign) & text.rlike("[0-9]")


def _cut(text: Column, pattern: Column) -> Column:
    """The text between matches, and the matches, as two arrays."""
    return F.struct(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


SPAN = "struct<kind:string,start:int,end:int,value:string>"
# Items gathered into one array before it joins the others.
GROUP = 200


def _none(element: str) -> Column:
    return F.expr(f"cast(array() as array<{element}>)")


def _gathered(items: Column, step, element: str, text: Column) -> Column:
    """``at`` and ``all`` after ``step(at, item, cut)`` for each item in turn.

    A step gives where to go on from (``at``) and an array ``new`` of results.
    Adding to an array copies it, so results are gathered in short arrays.
    ``cut(start, length)`` takes characters out of ``text``, from ``at`` or
    later; it counts them from where the short array begins.
    """

    def add_group(done: Column, group: Column) -> Column:
        def fill(rest: Column) -> Column:
            def cut(start: Column, length: Column) -> Column:
                return F.substring(rest, start - done["at"] + 1, length)

            def add(inner: Column, item: Column) -> Column:
                new = step(inner["at"], item, cut)
                return _with(new, lambda x: F.struct(x["at"].alias("at"), F.concat(inner["all"], x["new"]).alias("all")))

            first = F.struct(done["at"].alias("at"), _none(element).alias("all"))
            return F.aggregate(F.slice(items, group * GROUP + 1, F.lit(GROUP)), first, add)

        found = _with(F.substring(text, done["at"] + 1, F.lit(1 << 30)), fill)
        return _with(found, lambda x: F.struct(x["at"].alias("at"), F.concat(done["all"], F.array(x["all"])).alias("all")))

    groups = F.when(F.size(items) > 0, F.sequence(F.lit(0), F.floor((F.size(items) - 1) / GROUP).cast("int")))
    first = F.struct(F.lit(0).alias("at"), _none(f"array<{element}>").alias("all"))
    return F.aggregate(groups, first, add_group, lambda done: F.struct(done["at"].alias("at"), F.flatten(done["all"]).alias("all")))


def _spans(kind: str, text: Column, pattern: Column) -> Column:
    """Valid matches as (kind, start, end, value), in characters from 0."""

    def place(cut: Column) -> Column:
        def step(at: Column, i: Column, _) -> Column:
            start = at + F.length(cut["between"][i])
            end = start + F.length(cut["found"][i])
            span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), cut["found"][i].alias("value"))
            return F.struct(end.alias("at"), F.when(_is_valid(kind, cut["found"][i]), F.array(span)).otherwise(_none(SPAN)).alias("new"))

        places = F.when(F.size(cut["found"]) > 0, F.sequence(F.lit(0), F.size(cut["found"]) - 1))
        return F.coalesce(_gathered(places, step, SPAN, F.lit(""))["all"], _none(SPAN))

    return _with(_cut(text, pattern), place)


def _bracketed(kind: Column) -> Column:
    return F.concat(F.lit("<"), kind, F.lit(">"))


def _replaced(text: Column, spans: Column, mark=_bracketed) -> Column:
    """``text`` with ``mark(kind)`` in place of each span, and of spans that
    overlap as one, by the kind of the first and longest."""
    order = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind")))

    def step(at: Column, s: Column, cut) -> Column:
        piece = F.concat(cut(at, s["start"] - at), mark(s["kind"]))
        new = F.when(s["start"] >= at, F.array(piece)).otherwise(_none("string"))
        return F.struct(F.greatest(at, -s["end"]).alias("at"), new.alias("new"))

    def replace(order: Column) -> Column:
        join = lambda done: F.concat(F.array_join(done["all"], ""), F.substring(text, done["at"] + 1, F.length(text)))
        return _with(_gathered(order, step, "string", text), join)

    return F.when(F.size(spans) > 0, _with(F.array_sort(order), replace)).otherwise(text)


def base_spans(text: Column) -> Column:
    """All spans that the patterns find, by kind and then start."""
    nothing = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)")
    return F.concat(
        *[F.when(_may_have(k, text), _spans(k, text, F.lit(p))).otherwise(nothing) for k, p in PATTERNS.items()]
    )


def _words(text: Column) -> Column:
    """Runs of letters in lower case, without those in addresses."""
    plain = _with(base_spans(text), lambda spans: _replaced(text, spans, lambda kind: F.lit(" | ")))
    return F.regexp_extract_all(F.lower(plain), F.lit(r"\p{L}+"), F.lit(0))


def _terms(words: Column) -> Column:
    return F.array_distinct(F.filter(words, lambda w: F.length(w) >= 3))


def _sketch(words: Column) -> Column:
    """The lowest hashes of the pairs of neighbouring words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    return F.slice(F.array_sort(F.array_distinct(pairs)), 1, SKETCH)


def _alike(a: Column, b: Column) -> Column:
    """The share of word pairs that two texts have in common, by sketches."""
    lowest = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    shared = F.size(F.array_intersect(lowest, F.array_intersect(a, b)))
    return F.when(F.size(lowest) > 0, shared / F.size(lowest)).otherwise(1.0)


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """``(entity, term)`` for terms that give a protected entity away.

    An entity is an address or number as found, in lower case. The two must
    share documents that differ, so copies of a text prove nothing.
    """
    text = F.coalesce("text", F.lit(""))
    held = docs.where("doc_id is not null").select("doc_id", F.explode(base_spans(text)).alias("span"))
    held = stored(held.select("doc_id", F.lower("span.value").alias("entity")).distinct(), "entities")
    repeated = held.groupBy("entity").agg(F.count("*").alias("of_entity")).where("of_entity > 1")
    held = stored(held.join(repeated, "entity"), "repeated-entities")
    texts = with_likely(docs.select("doc_id", text.alias("text")), "doc_id", held).where("likely")
    texts = texts.select("doc_id", _words(F.col("text")).alias("words"))
    texts = stored(texts.select("doc_id", _terms(F.col("words")).alias("terms"), _sketch(F.col("words")).alias("sketch")), "entity-texts")

    seen = held.join(texts.select("doc_id", "terms"), "doc_id").select("doc_id", "entity", "of_entity", F.explode("terms").alias("term"))
    both = stored(seen.groupBy("entity", "term").agg(F.count("*").alias("both"), F.first("of_entity").alias("of_entity")).where("both > 1"), "pairs")
    every = docs.select(F.explode(_terms(_words(text))).alias("term")).groupBy("term").agg(F.count("*").alias("of_term"))
    total = docs.count()
    told = F.log(total * F.col("both") / (F.col("of_entity") * F.col("of_term")))
    found = both.join(every.where("of_term > 1"), "term").where(F.col("of_entity") < total)
    found = stored(found.where(told >= DISCLOSURE * F.log(total / F.col("of_entity"))).select("entity", "term"), "telling-terms")

    shared = seen.join(found, ["entity", "term"]).select("entity", "term", "doc_id")
    shared = stored(shared.join(texts.select("doc_id", "sketch"), "doc_id"), "shared-texts")
    one = shared.groupBy("entity", "term").agg(F.min_by("sketch", "doc_id").alias("one"))
    return shared.join(one, ["entity", "term"]).where(_alike(F.col("sketch"), F.col("one")) < COPY).select("entity", "term").distinct()


def _with_terms(docs: DataFrame) -> DataFrame:
    """``docs`` with ``terms``, a pattern of the terms to take out, or null."""
    told = stored(disclosing_terms(docs), "disclosing-terms")
    held = docs.select("doc_id", F.explode(base_spans(F.coalesce("text", F.lit("")))).alias("span"))
    held = held.select("doc_id", F.lower("span.value").alias("entity")).distinct()
    terms = held.join(told, "entity").groupBy("doc_id").agg(F.array_join(F.sort_array(F.collect_set("term")), "|").alias("words"))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), "words", F.lit(r")(?!\p{L})"))
    return docs.join(stored(terms.select("doc_id", pattern.alias("terms")), "document-terms"), "doc_id", "left")


def _all_spans(text: Column) -> Column:
    """Spans of the patterns and of the document's ``terms``."""
    nothing = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)")
    terms = F.when(F.col("terms").isNotNull(), _spans("term", text, F.col("terms"))).otherwise(nothing)
    return F.concat(base_spans(text), terms)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)``: personal data and disclosing terms in each row.

    Spans have ``kind``, ``start``, ``end`` and ``value``, by kind and then
    start. A null text is empty. Terms go only with documents that have an id.
    """
    spans = _all_spans(F.coalesce("text", F.lit("")))
    return _with_terms(docs.select("doc_id", "text")).select("doc_id", spans.alias("spans"))


def sanitize(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of ``text`` replaced by its kind in brackets.

    All spans are found on the original text, so a term inside an address
    doesn't hide the address. Null texts stay null.
    """
    found = _with_terms(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"))
    text = _with(_all_spans(F.col("text")), lambda spans: _replaced(F.col("text"), spans))
    clean = F.when(F.col("text").isNotNull(), text).alias("text")
    return found.select(*[clean if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' personal data: counts, a digest and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def is_kind(kind: str):
        return lambda k: k == kind

    base = F.filter("spans", lambda s: s["kind"] != "term")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, is_kind(k))).cast("long").alias(f"n_{k}") for k in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
