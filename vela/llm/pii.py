"""Personal data in texts, by patterns and by contexts learned from them.

Four kinds have patterns of their own: e-mail and IP addresses, card and phone numbers.
What they match seeds the search for others: the word before a match is a context, and
contexts and the values found in them form a graph. Scores travel along it in rounds: a
context is as good as the values it introduces, a value as good as its contexts. Numbers
and codes that no pattern matches, but a good context introduces, count as personal too,
and seed the search for further contexts.

Everything is SQL functions. Patterns are written so that matching takes time in
proportion to the text, also for texts of a single endless word.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character or pattern that every text with a match has; most texts are done with after this.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
#: A number or code: six characters at least, one of them a digit.
CODE = r"(?<![0-9A-Za-z@._+-])(?=[A-Za-z@._+-]*+[0-9])[0-9A-Za-z@._+-]{6,}+"
CONTEXT_CHARACTERS = 40
ROUNDS = 3

SPAN = "struct<kind: string, start: int, end: int, value: string, context: string, learned: boolean>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the last digit fits the others: every second one from the right counts double."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: F.try_to_number(d, F.lit("9")).cast("int"))
    parts = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(parts, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _validity(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["value"])


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(value, r"\."), lambda part: F.coalesce(F.right(F.concat(F.lit("00"), part), F.lit(3)).cast("int"), F.lit(999)) <= 255
        )
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def located(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern with their places in characters, and the word before each."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        first = done["at"] + F.char_length(pair["gap"])
        end = first + F.char_length(pair["value"])
        context = F.lower(F.regexp_extract(F.right(pair["gap"], F.lit(CONTEXT_CHARACTERS)), r"(\p{L}+)[^\p{L}\p{N}]*$", 1))
        span = F.struct(F.lit(kind).alias("kind"), first.alias("start"), end.alias("end"), pair["value"].alias("value"), context.alias("context"), F.lit(kind == "other").alias("learned"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    # The last gap has no match after it.
    found = F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()), start, add)
    return found["spans"]


def pattern_spans(text: Column) -> Column:
    """Valid matches of the four patterns as an array of spans, by kind. Null and empty texts have none."""
    none = F.array().cast(f"array<{SPAN}>")
    found = []
    for kind in KINDS:
        spans = F.filter(located(text, PATTERNS[kind], kind), _validity(kind))
        found.append(F.when(text.contains(SIGNS[kind]) if kind == "email" else text.rlike(SIGNS[kind]), spans).otherwise(none))
    return F.concat(*[F.coalesce(f, none) for f in found])


def code_spans(text: Column, known: Column) -> Column:
    """Numbers and codes that no known span touches, with the word before each."""
    none = F.array().cast(f"array<{SPAN}>")
    codes = F.when(text.rlike("[0-9]"), located(text, CODE, "other")).otherwise(none)
    free = F.filter(codes, lambda c: ~F.exists(known, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
    return F.coalesce(free, none)


def learn_contexts(docs: DataFrame, text: str = "text", least_score: float = 0.9, least_seeds: int = 20) -> dict[str, str]:
    """Words that introduce personal data, and the kind that each introduces most.

    A word needs a score of ``least_score`` after the rounds, and ``least_seeds`` different
    seed values, however many others there are. Seed values keep the score 1, others begin
    at 0. What the words found introduce are seeds for the next search, until one finds no
    further word.
    """
    rows = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
    rows = rows.withColumn("known", pattern_spans(F.col("text")))
    spans = rows.select(F.explode(F.concat("known", code_spans(F.col("text"), F.col("known")))).alias("s")).select("s.*")
    edges = spans.where("context != ''").select("context", F.xxhash64("value").alias("value"), "kind").distinct().checkpoint()
    found: dict[str, str] = {}
    while True:
        good = _good_contexts(edges, least_score, least_seeds).checkpoint()
        before, found = found, {r.context: r.kind for r in good.collect()}
        if found.keys() <= before.keys():
            return before | found
        new = edges.where("kind = 'other'").join(good.withColumnRenamed("kind", "new"), "context").groupBy("value").agg(F.min("new").alias("new"))
        kind = F.when(F.col("kind") == "other", F.coalesce("new", "kind")).otherwise(F.col("kind"))
        edges = edges.join(new, "value", "left").select("context", "value", kind.alias("kind")).checkpoint()


def _good_contexts(edges: DataFrame, least_score: float, least_seeds: int) -> DataFrame:
    """``context, kind`` of the words that pass, from ``context, value, kind``; values of the kind ``other`` are no seeds."""
    edges = edges.withColumn("seed", (F.col("kind") != "other").cast("double"))
    values = edges.groupBy("value").agg(F.max("seed").alias("score"))
    for _ in range(ROUNDS):
        contexts = edges.join(values, "value").groupBy("context").agg((F.sum("score") / (F.count("*") + 1)).alias("quality"))
        values = edges.join(contexts, "context").groupBy("value").agg(F.greatest(F.max("seed"), F.avg("quality")).alias("score"))
    kinds = edges.where("seed = 1").groupBy("context", "kind").agg(F.count("*").alias("n"))
    best = kinds.groupBy("context").agg(F.max_by("kind", F.struct("n", "kind")).alias("kind"), F.sum("n").alias("n"))
    return best.where(F.col("n") >= least_seeds).join(contexts.where(F.col("quality") >= least_score), "context").select("context", "kind")


def _kind_of(contexts: dict[str, str]) -> Callable[[Column], Column]:
    """Looks up a word's kind. Spark searches a map from its start, so the words are dealt out to many small ones."""
    parts: list[list[Column]] = [[] for _ in range(len(contexts) // 8 + 1)]
    for word, kind in sorted(contexts.items()):
        parts[zlib.crc32(word.encode()) % len(parts)] += [F.lit(word), F.lit(kind)]
    maps = F.array(*[F.create_map(*p).cast("map<string,string>") for p in parts])
    return lambda word: F.get(maps, (F.crc32(word) % len(parts)).cast("int"))[word]


def spans(text: Column, contexts: dict[str, str] | None = None) -> Column:
    """Personal data in a text: ``array<struct<kind, start, end, value, context, learned>>``.

    Places count characters, ends are exclusive. The order is by start, then kind as in
    ``KINDS``. With ``contexts``, numbers and codes after those words are added; kinds can
    overlap. Null and empty texts have no spans.
    """
    known = pattern_spans(text)
    if contexts:
        kind_of = _kind_of(contexts)
        codes = F.transform(code_spans(text, known), lambda c: c.withField("kind", kind_of(c["context"])))
        known = F.concat(known, F.filter(codes, lambda c: c["kind"].isNotNull()))
    order = F.array(*[F.lit(k) for k in KINDS])
    keyed = F.transform(known, lambda s: F.struct(s["start"].alias("a"), F.array_position(order, s["kind"]).alias("b"), s.alias("s")))
    return F.transform(F.array_sort(keyed), lambda x: x["s"])


def redact(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first one counts."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def put(done: Column, s: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        out = F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], kept, F.lit("["), s["kind"], F.lit("]")))
        return F.struct(out.alias("out"), F.greatest(done["at"], s["end"]).alias("at"))

    rest = F.aggregate(found, start, put, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
    return F.when(F.size(found) > 0, rest).otherwise(text)
