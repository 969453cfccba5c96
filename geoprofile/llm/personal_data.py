"""Personal data in whole texts: fixed patterns, and more found by bootstrapping from them.

E-mail addresses, IP addresses, payment cards and phone numbers that match a
pattern are the seeds. The words before a seed form lexical patterns. Other
strings that look like identifiers and stand behind the same words are the
candidates. In the graph of patterns and the values they stand before, a pattern
is as trustworthy as the values it meets, and a value as the best pattern before
it; a few rounds spread the scores from the seeds. Values behind patterns with
enough seeds and a high score are added to the findings.

Everything is built from SQL functions. A match is located by putting a mark on
both sides and adding up the lengths of the pieces between the marks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoprofile.llm.staging import stored, table

#: The kinds, in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
#: What each kind looks like. The conditions around it only keep long runs from being tried at every character.
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Groups of digits joined by a bracket, dot or hyphen, or by a space if at least two digits follow; or one
#: word with at least five digits or with an @.
GROUPS = r"\(?[0-9]{2,}+(?:[().-][0-9]++|[\x20().-]{1,2}+[0-9]{2,}+)++(?![A-Za-z0-9@_%+#])"
WORD = (r"(?=(?:[A-Za-z@._%+#-]*+[0-9]){5}|[A-Za-z0-9._%+#-]++@)[A-Za-z0-9@._%+#-]{6,}+")
CANDIDATE = rf"(?<![A-Za-z0-9@._%+#(-])(?<![0-9][\x20)])(?:{GROUPS}|{WORD})"
#: Rounds of scoring, and what a pattern needs to be trusted.
ROUNDS, MIN_SEEDS, MIN_SCORE = 3, 5, 0.8
CONTEXT_LENGTH = 40
_MARK = "\x01"
_BLOCK = 256


def _pieces(text: Column, pattern: str) -> Column:
    """The text cut around every match; pieces 1, 3, 5... are the matches."""
    return F.split(F.regexp_replace(text, f"({pattern})", f"{_MARK}$1{_MARK}"), _MARK, -1)


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, x: a + x)


def _lengths(pieces: Column) -> Column:
    return F.transform(pieces, lambda p: F.char_length(p))


def _block_lengths(lengths: Column) -> Column:
    """Sums of every 256 lengths, so that a position is found without adding up all before it."""
    last = F.floor((F.size(lengths) - 1) / _BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda b: _sum(F.slice(lengths, b * _BLOCK + 1, _BLOCK)))


def _matches(name: str) -> Column:
    """(start, end, value, before) of each match, from the columns made for `name`."""
    pieces, lengths, blocks = (F.col(f"{name}_{c}") for c in ("pieces", "lengths", "blocks"))

    def match(i: Column) -> Column:
        block = F.floor(i / _BLOCK).cast("int")
        start = (_sum(F.slice(blocks, F.lit(1), block))
                 + _sum(F.slice(lengths, block * _BLOCK + 1, i % _BLOCK)))
        return F.struct(start.alias("start"), (start + F.get(lengths, i)).alias("end"),
                        F.get(pieces, i).alias("value"),
                        F.right(F.get(pieces, i - 1), F.lit(CONTEXT_LENGTH)).alias("before"))

    some = F.when(F.size(pieces) > 1, F.transform(F.sequence(F.lit(1), F.size(pieces) - 1, F.lit(2)), match))
    return F.coalesce(some, F.array().cast("array<struct<start:int,end:int,value:string,before:string>>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the check sum of a card number is right."""
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _scanned(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row the seeds and the candidates, as (start, place, end, kind, value, before)."""
    text = F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), _MARK, "\x02")
    needs = {"email": "@", "phone": "+"}
    patterns = PATTERNS | {"candidate": CANDIDATE}
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.select("id", F.xxhash64("text").alias("text_key"), *(
        (F.when(F.contains("text", F.lit(needs[k])), _pieces(F.col("text"), p)).otherwise(F.array(F.lit("")))
         if k in needs else _pieces(F.col("text"), p)).alias(f"{k}_pieces") for k, p in patterns.items()))
    rows = rows.select("*", *(_lengths(F.col(f"{k}_pieces")).alias(f"{k}_lengths") for k in patterns))
    rows = rows.select("*", *(_block_lengths(F.col(f"{k}_lengths")).alias(f"{k}_blocks") for k in patterns))

    def spans(kind: str) -> Column:
        place = KINDS.index(kind) if kind in KINDS else len(KINDS)
        found = F.filter(_matches(kind), lambda m: _valid(kind, m.value))
        return F.transform(found, lambda m: F.struct(
            m.start.alias("start"), F.lit(place).alias("place"), m.end.alias("end"),
            F.lit(kind).alias("kind"), m.value.alias("value"), m.before.alias("before")))

    return rows.select("id", "text_key", F.array_sort(F.concat(*map(spans, KINDS))).alias("seeds"),
                       spans("candidate").alias("candidates"))


def _contexts(before: Column) -> Column:
    """The last word, and the last two, before a value; none behind digits."""
    words = F.regexp_extract_all(F.lower(F.regexp_extract(before, r"([^0-9]*)$", 1)), F.lit(r"(\p{L}+)"))
    last = F.when(F.size(words) > 0, F.element_at(words, -1))
    two = F.when(F.size(words) > 1, F.array_join(F.slice(words, -2, 2), " "))
    return F.array_compact(F.array(last, two))


def trusted_contexts(mentions: DataFrame) -> DataFrame:
    """Contexts that announce a kind: (context, kind), from mentions (context, value, kind or null)."""
    edges = stored(mentions.groupBy("context", F.xxhash64("value").alias("value"))
                   .agg(F.max("kind").alias("kind")), "personal_data")
    seeded = edges.groupBy("context").agg(F.count(F.lit(1)).alias("values"), F.count("kind").alias("seeds"))
    edges = stored(edges.join(seeded.where(F.col("seeds") >= MIN_SEEDS), "context"), "personal_data")
    seeds = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    scores = seeds
    for _ in range(ROUNDS):
        patterns = stored(
            edges.select("context", "value", "values").join(scores, "value").groupBy("context", "kind")
            .agg((F.sum("score") / (F.max("values") + 1)).alias("score"),
                 F.sum((F.col("score") == 1).cast("int")).alias("seeds")), "personal_data")
        reached = edges.where("kind is null").select("context", "value").join(patterns, "context")
        scores = seeds.union(reached.groupBy("value", "kind").agg(F.max("score").alias("score"))
                             .select("value", "kind", "score"))
    return patterns.where((F.col("score") >= MIN_SCORE) & (F.col("seeds") >= MIN_SEEDS)).select("context", "kind")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data, one row per row of docs.

    Returns id_col, seeds and spans, arrays of (start, place, end, kind, value)
    by start and kind; positions count characters, the end is exclusive. seeds
    match the fixed patterns; spans also hold what the contexts led to. Null and
    empty texts have none. Repeated rows get the same result each.
    """
    rows = stored(_scanned(docs, id_col, text_col), "personal_data")
    seen = rows.select(F.explode(F.concat(
        F.transform("seeds", lambda s: F.struct(s.before.alias("before"), s.value.alias("value"), s.kind.alias("kind"))),
        F.transform("candidates", lambda s: F.struct(
            s.before.alias("before"), s.value.alias("value"), F.lit(None).cast("string").alias("kind"))))).alias("m"))
    mentions = seen.select(F.explode(_contexts(F.col("m.before"))).alias("context"), "m.value", "m.kind")
    trusted = stored(trusted_contexts(mentions), "personal_data")
    plausible = F.when(F.col("t.kind") == "email", F.contains("c.value", F.lit("@"))).otherwise(
        F.length(_digits(F.col("c.value"))) >= 7)
    place = reduce(lambda c, k: c.when(F.col("t.kind") == k, KINDS.index(k)), KINDS[1:],
                   F.when(F.col("t.kind") == KINDS[0], 0))
    apart = ~F.exists("seeds", lambda s: (s.start < F.col("c.end")) & (s.end > F.col("c.start")))
    found = (rows.select("id", "text_key", "seeds", F.explode("candidates").alias("c"))
             .select("*", F.explode(_contexts(F.col("c.before"))).alias("context"))
             .join(trusted.alias("t"), "context").where(plausible & apart)
             .groupBy("id", "text_key").agg(F.collect_set(F.struct(
                 F.col("c.start"), place.alias("place"), F.col("c.end"), F.col("t.kind"), F.col("c.value")))
                 .alias("found")))
    plain = F.transform("r.seeds", lambda s: F.struct(
        s.start.alias("start"), s.place.alias("place"), s.end.alias("end"), s.kind.alias("kind"), s.value.alias("value")))
    both = F.col("r.id").eqNullSafe(F.col("f.id")) & (F.col("r.text_key") == F.col("f.text_key"))
    return (rows.alias("r").join(found.alias("f"), both, "left")
            .select(F.col("r.id").alias(id_col), plain.alias("seeds"),
                    F.when(F.col("found").isNull(), plain)
                    .otherwise(F.array_sort(F.concat(plain, "found"))).alias("spans")))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in the documents table."""
    found = personal_data(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("seeds", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("seeds")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
