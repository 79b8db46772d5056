"""Spans of pattern matches in texts, with DataFrame functions only.

A span is a struct of kind, start, end (code points, end exclusive), text, near (what stands
around the match) and score. Work grows in proportion to a text and its matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<kind: string, start: int, end: int, text: string, near: string, score: double>>"
#: Values that are added up in a row, and code points of a text that are cut off at once.
STRETCH, CUT = 128, 1024


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """What ``merge`` makes of the numbers before each place of an array, starting from 0.

    Adding to an array copies it, so that is done in short stretches, which are then shifted by what comes before them.
    """

    def states(numbers: Column) -> Column:
        return F.aggregate(numbers, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(merge(F.element_at(done, -1), x))))

    def joined(own: Column) -> Column:
        before = states(F.transform(own, lambda s: F.element_at(s, -1)))
        return let(before, lambda b: F.flatten(F.transform(own, lambda s, i: F.transform(F.slice(s, F.lit(1), F.size(s) - 1), lambda x: merge(b[i], x)))))

    stretches = let(values, lambda v: F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / STRETCH).cast("int")), lambda k: states(F.slice(v, k * STRETCH + 1, F.lit(STRETCH)))))
    return let(stretches, joined)


def find_spans(text: Column, pattern: str, kind: str, needs: Column, score: float = 1.0, context: int = 0) -> Column:
    """Leftmost matches of a Java pattern that don't overlap.

    The parts between matches and the matches themselves, put end to end, give the positions.
    Texts without a match are only searched once, and those for which ``needs`` is false, a
    cheap condition that each match fulfils, not at all. ``near`` holds up to ``context`` code
    points on either side of a match, at most two other matches included before it.
    """
    parts = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda before, match: F.struct(before.alias("before"), match.alias("match")),
    )

    def near(parts: Column, part: Column, i: Column) -> Column:
        last = F.slice(parts, F.greatest(i - 1, F.lit(1)), F.least(i, F.lit(2)))
        before = F.concat(F.array_join(F.transform(last, lambda p: F.concat(p["before"], p["match"])), ""), part["before"])
        return F.concat_ws(" ", F.substring(before, -context, context), F.substring(F.get(parts, i + 1)["before"], 1, context))

    def spans(parts: Column, at: Column) -> Column:
        def span(part: Column, i: Column) -> Column:
            start = at[i] + F.length(part["before"])
            around = near(parts, part, i) if context else F.lit("")
            return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(part["match"])).alias("end"), part["match"].alias("text"), around.alias("near"), F.lit(score).alias("score"))

        return F.transform(parts, span)

    def placed(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: F.length(p["before"]) + F.coalesce(F.length(p["match"]), F.lit(0)))
        return let(running(lengths, lambda a, b: a + b), lambda at: spans(parts, at))

    found = F.filter(let(parts, placed), lambda s: s["text"].isNotNull()).cast(SPAN)
    return F.when(needs & text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def apart(spans: Column, others: Column) -> Column:
    """Those of ``spans``, none of which overlap each other, that overlap none of ``others``."""

    def keyed(own: bool) -> Callable[[Column], Column]:
        return lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s["end"].alias("end"), s.alias("span"))

    def alone(rows: Column, covered: Column) -> Column:
        def free(row: Column, i: Column) -> Column:
            after = F.get(rows, i + 1)
            return row["own"] & (covered[i] <= row["start"]) & F.coalesce(after["own"] | (after["start"] >= row["end"]), F.lit(True))

        return F.transform(F.filter(rows, free), lambda row: row["span"])

    def covers(rows: Column) -> Column:
        return let(running(F.transform(rows, lambda r: F.when(r["own"], 0).otherwise(r["end"])), F.greatest), lambda covered: alone(rows, covered))

    return F.when(F.size(spans) > 0, let(F.array_sort(F.concat(F.transform(others, keyed(False)), F.transform(spans, keyed(True)))), covers)).otherwise(spans)


def in_order(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans by start, then by their kind's place in ``kinds``."""
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(F.lit(list(kinds)), s["kind"]).alias("place"), s["end"].alias("end"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redact(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with each stretch that ordered ``spans`` cover replaced by ``mark``."""

    def cleaned(cuts: Column, done: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / CUT).cast("int")
            own = F.array_join(F.slice(cuts, first + 1, F.floor(end / CUT).cast("int") - first + 1), "")
            return F.substring(own, start % CUT + 1, end - start)

        kept = F.transform(spans, lambda s, i: F.when(s["start"] < done[i], "").otherwise(F.concat(between(done[i], s["start"]), F.lit(mark))))
        last = F.greatest(F.element_at(done, -1), F.element_at(spans, -1)["end"])
        return F.concat(F.array_join(kept, ""), between(last, F.length(text)))

    cuts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CUT}}}"), F.lit(0))
    done = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) > 0, let(cuts, lambda c: let(done, lambda d: cleaned(c, d)))).otherwise(text)
