"""Secrets found by their form and by their entropy.

Keys and passwords in known forms are matched by pattern. Others stand out by
their randomness: long strings of one character class are candidates, a window
slides over each, and the Shannon entropy within it is kept up to date from the
counts of the characters that enter and leave. A candidate whose best window is
random enough for its class is reported, unless an allow-list knows it. All of
this runs as built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind: pattern, and the group (0 is the whole match) that needs at least so many characters.
FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24),
}
# Kind: pattern of candidates, and the least entropy in bits per character of a window of WINDOW characters.
# Lower-case letters and digits reach less entropy than all base64 characters, so they have a bar of their own.
CLASSES = {
    "lower": (r"(?<![A-Za-z0-9+])[a-z0-9]{20,}+(?![A-Za-z0-9+])", 3.3),
    "base64": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+", 3.8),
    "upper_hex": (r"(?<![0-9A-F])[0-9A-F]{24,}+", 2.8),
}
WINDOW = 20
# A part of a file path: words, each with at most one number after it, or numbers. Random strings hold slashes
# too, but mix cases and digits between them.
NAME = r"(?:(?:[A-Z]?[a-z]+(?:[A-Z][a-z]+)*+|[A-Z]+)[0-9]{0,4}|[0-9]+)"
PART = rf"[_-]*+{NAME}(?:[_-]++{NAME})*+[_-]*+"
# Strings that look random but are no secrets: words and identifiers without digits, dates and numbers, file
# paths, the plain alphabet, and whatever says that it is an example.
ALLOWED = (r"^[^0-9]*$|^[0-9_/+-]*$|(?i:abcdefghij|0123456789|example|sample|placeholder|xxxxxx)"
           rf"|^(?=/|.*/.*/)/*+{PART}(?:/++{PART})*+/*+$")
PLACE = "struct<start:long,rank:int,kind:string,end:long,found:string>"
RUN = 256


def bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(items: Column, first: Column, step, kind: str) -> Column:
    """What ``step`` gives for each item in turn, starting from the long ``first``.

    ``step`` maps the state and an item to the next state and a value of type
    ``kind``. Appending copies an array, so values gather in short runs first,
    and the time stays in line with the number of items.
    """
    none, state = F.array().cast(f"array<{kind}>"), lambda at, out: F.struct(at.cast("long").alias("at"), out.alias("out"))

    def add(s: Column, item: Column) -> Column:
        after, value = step(s["at"], item)
        return state(after, F.array_append(s["out"], value))

    def scan(all_items: Column) -> Column:
        add_run = lambda s, i: F.aggregate(F.slice(all_items, i * RUN + 1, F.lit(RUN)), state(s["at"], none), add,
                                           lambda r: state(r["at"], F.array_append(s["out"], r["out"])))
        last = F.floor((F.size(all_items) - 1) / RUN).cast("int")
        return F.when(F.size(all_items) == 0, none).otherwise(F.flatten(F.aggregate(
            F.sequence(F.lit(0), last), state(first, F.array().cast(f"array<array<{kind}>>")), add_run, lambda s: s["out"])))

    return bound(items, scan)


def places(text: Column, kind: str, rank: int, pattern: str) -> Column:
    """All matches of ``pattern`` with their place in code points.

    The parts between the matches and the matches themselves add up to the
    text, so a running sum of their lengths gives each place.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def add(at: Column, part: Column) -> tuple[Column, Column]:
        begin = at + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["found"]), F.lit(0))
        return end, F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
                             part["found"].alias("found"))

    # The part after the last match has no match of its own.
    all_places = F.filter(running(parts, F.lit(0), add, PLACE), lambda p: p["found"].isNotNull())
    return F.when(F.regexp_like(text, F.lit(pattern)), all_places).otherwise(F.array().cast(f"array<{PLACE}>"))


def apart(candidates: Column, known: Column) -> Column:
    """The ``candidates`` that overlap no ``known`` place.

    All are sorted by their start. On the way up each candidate is compared
    with the furthest end of a known place so far, and what is left is
    compared on the way down with the start of the next known place.
    """
    item = lambda p, new: F.struct(p["start"].alias("start"), F.lit(new).alias("new"), p.alias("place"))
    mixed = F.array_sort(F.concat(F.transform(known, lambda p: item(p, 0)), F.transform(candidates, lambda p: item(p, 1))))

    def up(end: Column, x: Column) -> tuple[Column, Column]:
        return (F.when(x["new"] == 0, F.greatest(end, x["place"]["end"])).otherwise(end),
                F.when((x["new"] == 0) | (end <= x["start"]), x))

    def down(start: Column, x: Column) -> tuple[Column, Column]:
        return (F.when(x["new"] == 0, x["start"]).otherwise(start),
                F.when((x["new"] == 1) & (x["place"]["end"] <= start), x["place"]))

    there = lambda found: F.filter(found, lambda x: x.isNotNull())
    left = there(running(mixed, F.lit(0), up, f"struct<start:long,new:int,place:{PLACE}>"))
    free = F.reverse(there(running(F.reverse(left), F.lit(2 ** 62), down, PLACE)))
    return F.when((F.size(known) == 0) | (F.size(candidates) == 0), candidates).otherwise(free)


def form_places(text: Column, kind: str, rank: int) -> Column:
    pattern, group, least = FORMS[kind]
    size = lambda p: F.length(F.regexp_extract(p["found"], pattern, group) if group else p["found"])
    return F.filter(places(text, kind, rank, pattern), lambda p: size(p) >= least)


def best_entropy(found: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy of ``window`` neighbouring characters of an ASCII string, in bits per character."""
    codes = F.transform(F.split(found, ""), lambda c: F.ascii(c))
    # A character that enters is its code, one that leaves is its code below zero.
    moves = F.flatten(F.transform(codes, lambda c, i: F.when(i < window, F.array(c)).otherwise(
        F.array(-F.get(codes, i - window), c))))
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0).alias("n"), F.lit(0.0).alias("sum"),
                     F.lit(0.0).alias("best"))

    def move(state: Column, code: Column) -> Column:
        was = F.get(state["counts"], F.abs(code))
        now = was + F.signum(code).cast("int")
        n = state["n"] + F.signum(code).cast("int")
        total = state["sum"] + F.get(weight, now) - F.get(weight, was)
        counts = F.transform(state["counts"], lambda v, i: F.when(i == F.abs(code), now).otherwise(v))
        best = F.when(n == window, F.greatest(state["best"], math.log2(window) - total / window)).otherwise(state["best"])
        return F.struct(counts.alias("counts"), n.alias("n"), total.alias("sum"), best.alias("best"))

    return F.aggregate(moves, start, move, lambda s: s["best"])


def random_places(text: Column, known: Column, kind: str, rank: int) -> Column:
    """Candidates of one character class that are random enough, not allowed and not within ``known`` places."""
    pattern, least = CLASSES[kind]
    candidates = F.filter(places(text, kind, rank, pattern), lambda p: ~F.regexp_like(p["found"], F.lit(ALLOWED)))
    free = bound(candidates, lambda c: bound(known, lambda k: apart(c, k)))
    return F.filter(free, lambda p: best_entropy(p["found"]) >= least)


def listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])), ",")


def scan(docs: DataFrame, id: str, text: str) -> DataFrame:
    """One row per document: ``id``, ``forms`` and ``spans``.

    Both are arrays of places (start, rank, kind, end, found) by start and
    kind, in code points with an exclusive end. ``forms`` holds the secrets
    in known forms, ``spans`` those and the random strings. A null text counts
    as empty. Repeated rows stay repeated, and other columns are not read.
    """
    kinds = list(FORMS)
    found = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = found.withColumn("forms", F.array_sort(F.concat(*[form_places(F.col("text"), k, i) for i, k in enumerate(kinds)])))
    # Every lower-case string is a candidate for base64 too, and is reported once.
    known = {"lower": F.col("forms"), "base64": F.concat("forms", "lower"), "upper_hex": F.col("forms")}
    for i, k in enumerate(CLASSES):
        found = found.withColumn(k, random_places(F.col("text"), known[k], k, len(kinds) + i))
    return found.select("id", "forms", F.array_sort(F.concat("forms", *CLASSES)).alias("spans"))
