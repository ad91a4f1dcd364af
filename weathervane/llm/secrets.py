"""Credentials in document texts, found with Spark's own functions.

Three patterns find credentials that announce themselves: assignments to names
such as ``password``, access key ids, and long lower-case hex strings. Keys
without such marks are found by their randomness: over every long run of key
characters a fixed window slides one character at a time, updating its
character counts and its Shannon entropy, and stretches that are too random for
their character class are reported, unless an allow-list knows their form.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weathervane.llm.tables import read_table

MASK = "[SECRET]"

#: kind: (pattern, group that holds the value, its least length)
PATTERNS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

WINDOW = 24
KEY_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-"
#: A whole run of at least WINDOW key characters with a letter and a digit.
KEY_RUN = (
    r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/=_-]*[0-9])(?=[0-9+/=_-]*[A-Za-z])[A-Za-z0-9+/=_-]{%d,}" % WINDOW
)
#: Bits a character from which a window counts as random, by the first class that fits the run.
CLASS_LIMITS = (
    (r"^([0-9a-f]+|[0-9A-F]+)$", 3.1),
    (r"^([0-9a-z]+|[0-9A-Z]+)$", 3.8),
    (r"", 4.05),
)
#: Whole runs of this form are integrity digests of public files.
DIGEST = r"^sha(256-.{43}=?|384-.{64}|512-.{86}(==)?)$"
#: A random stretch is no secret if the path part that holds it, or the longest of
#: several, has one of these forms. In a path the part begins with a slash.
ALLOWED = (
    r"^/?[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"^/?sha(256|384|512)-",  # integrity digests
    r"(?i)example|placeholder|0123456789|abcdefghij",  # documentation samples
    r"^/[a-z0-9]{0,20}([_-]+[a-z0-9]{0,20})*$",  # paths of short words
)

KINDS = (*PATTERNS, "random")
#: Masking cuts a text into blocks, so that no cut reads it from its start.
BLOCK_CHARS = 1024
SPAN = "struct<start:int,kind:int,end:int>"


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Each value merged with all before it, as running sums or maxima are.

    Every pass doubles how many values an entry covers, so an array of n takes
    log2(n) passes and is never copied for each of its entries.
    """
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(values))

    def widen(covered: Column, step: Column) -> Column:
        def one(value: Column, at: Column) -> Column:
            return F.when(at >= step, merge(F.get(covered, at - step), value)).otherwise(value)

        return F.transform(covered, one)

    return F.aggregate(steps, values, widen)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, an array, with the value computed once however often it is used."""
    return F.flatten(F.transform(F.array(value), use))


def matches(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """The leftmost non-overlapping matches as an array of (start, end, value),
    without those whose group is shorter than ``least``.

    Positions are code points, summed up over the texts between the matches.
    """
    regex = F.lit(pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length).alias("found"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def placed(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: p["gap"] + F.coalesce(p["found"], F.lit(0)))
        ends = running(lengths, lambda a, b: a + b)
        spans = F.zip_with(
            parts, ends, lambda p, end: F.struct((end - p["found"]).alias("start"), end.alias("end"), p["value"].alias("value"))
        )
        return F.filter(spans, lambda s: F.length(s["value"]) >= least)  # the text after the last match has no value

    return F.when(text.rlike(pattern), bound(parts, placed)).otherwise(none)


def random_stretches(run: Column, limit: Column) -> Column:
    """The stretches of a key-character run, as (start, end), whose windows hold
    at least ``limit`` bits a character.

    With counts c of its characters, a window of n holds log2(n) - sum(c log2 c) / n
    bits a character. The window slides by events: a character leaves or enters,
    which changes one count and one term of the sum.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 1)])
    codes = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(KEY_CHARS), c) - 1)
    none = F.array().cast("array<struct<start:int,end:int>>")

    def event(code: Column, change: int, at: Column) -> Column:
        return F.struct(code.alias("code"), F.lit(change).alias("change"), at.alias("at"))

    def events(all_codes: Column) -> Column:
        def both(code: Column, at: Column) -> Column:
            enter = event(code, 1, at)
            return F.when(at >= WINDOW, F.array(event(F.get(all_codes, at - WINDOW), -1, at), enter)).otherwise(F.array(enter))

        return F.flatten(F.transform(all_codes, both))

    def step(state: Column, e: Column) -> Column:
        count = F.get(state["counts"], e["code"])
        total = state["total"] + F.get(terms, count + e["change"]) - F.get(terms, count)
        counts = F.transform(state["counts"], lambda n, k: n + F.when(k == e["code"], e["change"]).otherwise(0))
        full = (e["change"] == 1) & (e["at"] >= WINDOW - 1)
        random = full & (math.log2(WINDOW) - total / WINDOW >= limit)
        start = e["at"] - (WINDOW - 1)
        apart = random & (start > state["end"])
        last = F.array(F.struct(state["start"].alias("start"), state["end"].alias("end")))
        return F.struct(
            counts.alias("counts"),
            total.alias("total"),
            F.when(apart, start).otherwise(state["start"]).alias("start"),
            F.when(random, e["at"] + 1).otherwise(state["end"]).alias("end"),
            F.when(apart & (state["end"] > 0), F.concat(state["out"], last)).otherwise(state["out"]).alias("out"),
        )

    def finish(state: Column) -> Column:
        last = F.array(F.struct(state["start"].alias("start"), state["end"].alias("end")))
        return F.when(state["end"] > 0, F.concat(state["out"], last)).otherwise(state["out"])

    begin = F.struct(
        F.array_repeat(F.lit(0), len(KEY_CHARS)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(-1).alias("start"),
        F.lit(-1).alias("end"),
        none.alias("out"),
    )
    return F.flatten(F.transform(F.array(codes), lambda c: F.aggregate(events(c), begin, step, finish)))


def with_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Columns ``row`` (the input row as a struct) and ``secrets``: its spans in
    order as (start, kind, end), kind being the place in ``KINDS``.

    Too short matches of a pattern are dropped after matching. Random stretches
    that touch such a match, or whose path part fits the allow-list, are left out. A
    null or empty text has no spans; repeated rows are scanned one by one.
    """
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    found = {kind: matches(text, *rule) for kind, rule in PATTERNS.items()}
    scanned = docs.select(F.struct(*docs.columns).alias("row")).select(
        "row", F.array(*found.values()).alias("found"), matches(text, KEY_RUN).alias("runs")
    )

    def spans(kind: int, matched: Column) -> Column:
        return F.transform(matched, lambda m: F.struct(m["start"], F.lit(kind).alias("kind"), m["end"]).cast(SPAN))

    def not_allowed(run: Column, s: Column) -> Column:
        before = F.regexp_extract(F.substring(run["value"], F.lit(1), s["start"]), "/?[^/]*$", 0)
        inside = F.substring(run["value"], s["start"] + 1, s["end"] - s["start"])
        after = F.regexp_extract(F.substring(run["value"], s["end"] + 1, F.length(run["value"])), "^[^/]*", 0)
        parts = F.split(F.concat(before, inside, after), "/")
        longest = F.array_max(F.transform(parts, lambda p: F.struct(F.length(p).alias("n"), p.alias("part"))))["part"]
        part = F.when(F.size(parts) > 1, F.concat(F.lit("/"), longest)).otherwise(longest)
        return ~reduce(lambda a, b: a | b, [part.rlike(p) for p in allowed], F.lit(False))

    def limit(run: Column) -> Column:
        *classes, (_, rest) = CLASS_LIMITS
        return F.coalesce(*[F.when(run["value"].rlike(p), F.lit(bits)) for p, bits in classes], F.lit(rest))

    def in_run(run: Column) -> Column:
        place = lambda s: F.struct(run["start"] + s["start"], F.lit(len(PATTERNS)), run["start"] + s["end"]).cast(SPAN)
        found = F.filter(random_stretches(run["value"], limit(run)), lambda s: not_allowed(run, s))
        return F.transform(found, place)

    marked = F.concat(*[spans(k, F.col("found")[k]) for k in range(len(PATTERNS))])
    random = F.flatten(F.transform(F.filter("runs", lambda run: ~run["value"].rlike(DIGEST)), in_run))
    split = scanned.select("row", marked.alias("marked"), random.alias("random"))
    return split.select("row", bound(F.array_sort(F.concat("marked", "random")), without_touching).alias("secrets"))


def without_touching(spans: Column) -> Column:
    """Sorted spans without the random stretches that overlap a pattern's match.

    Of the matches that begin before a stretch the one that reaches furthest
    decides, of those that begin after it the next one.
    """
    of_pattern = lambda s: s["kind"] < len(PATTERNS)
    reach = running(F.transform(spans, lambda s: F.when(of_pattern(s), s["end"]).otherwise(0)), F.greatest)
    starts = F.transform(F.reverse(spans), lambda s: F.when(of_pattern(s), s["start"]).otherwise(2**31 - 1))
    following = F.reverse(running(starts, F.least))
    near = F.arrays_zip(spans.alias("span"), reach.alias("reach"), following.alias("next"))
    free = lambda n: (n["reach"] <= n["span"]["start"]) & (n["next"] >= n["span"]["end"])
    return F.transform(F.filter(near, lambda n: of_pattern(n["span"]) | free(n)), lambda n: n["span"])


def listed(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each pattern, a digest of those spans,
    and all spans with their number of random stretches."""
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    names = [f"n_{kind}" for kind in KINDS]
    marked = F.filter("secrets", lambda s: s["kind"] < len(PATTERNS))
    counts = [count(k).alias(name) for k, name in enumerate(names)]
    return with_secrets(docs).select(
        F.col("row.doc_id").alias("doc_id"),
        *counts[:-1],
        F.sha2(listed(marked), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        counts[-1],
    )


def masked_documents(docs: DataFrame) -> DataFrame:
    """The documents with ``MASK`` in place of every secret and all else as it
    was; a column ``n_chars`` follows the new text. Overlapping spans share a mask."""

    text = F.col("row.text").cast("string")
    blocks = F.regexp_extract_all(text, F.lit("(?s).{1,%d}" % BLOCK_CHARS), F.lit(0))

    def between(blocks: Column, start: Column, end: Column) -> Column:
        """Text from start to end, from the blocks that hold it."""
        first = F.floor(start / BLOCK_CHARS).cast("int")
        count = F.greatest(F.ceil(end / BLOCK_CHARS).cast("int") - first, F.lit(0))

        def cut(block: Column, at: Column) -> Column:
            begin = (first + at) * BLOCK_CHARS
            skipped = F.greatest(start - begin, F.lit(0))
            return F.substring(block, skipped + 1, end - begin - skipped)

        return F.array_join(F.transform(F.slice(blocks, first + 1, count), cut), "")

    def parts(state: Column) -> Column:
        spans, blocks = state["spans"], state["blocks"]
        reach = running(F.transform(spans, lambda s: s["end"]), F.greatest)
        gaps = F.zip_with(
            F.concat(F.array(F.lit(0)), reach),
            F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text))),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )
        apart = F.filter(gaps, lambda gap: gap["start"] <= gap["end"])
        return F.transform(apart, lambda gap: between(blocks, gap["start"], gap["end"]))

    pieces = bound(F.struct(F.col("secrets").alias("spans"), blocks.alias("blocks")), parts)
    masked = F.when(F.size("secrets") > 0, F.array_join(pieces, MASK)).otherwise(F.col("row.text"))
    out = with_secrets(docs).select("row", masked.alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return out.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets of every row of ``documents``."""
    return secret_report(read_table(spark, source_dir, "documents"))
