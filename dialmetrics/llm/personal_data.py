"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

All of it is built-in Spark expressions, evaluated row by row in the scan's
own stage. Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmetrics.llm.common import free_name, let

SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"
#: Alphabet whose positions are the values of an account number's characters.
ACCOUNT_VALUES = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Countries by the number of characters in their account numbers.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
#: Characters before a match in which context words count.
CONTEXT_CHARS = 40
#: Numbers merged at a time, and characters of a text held together, where places are counted.
RUN, SHEET = 64, 4096
#: Proposals scoring less are not reported.
LEAST_SCORE = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Whether the 13 to 19 digits in ``match`` pass the Luhn checksum."""

    def total(digits: Column) -> Column:
        def value(i: Column) -> Column:
            d = F.substring(digits, -i, F.lit(1)).cast("int")
            twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
            return F.when(i % 2 == 0, twice).otherwise(d)

        n = F.length(digits)
        summed = F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda acc, i: acc + value(i))
        return F.when(n.between(13, 19), summed % 10 == 0).otherwise(False)

    return let(_digits(match), total)


def mod97(match: Column) -> Column:
    """Whether an international account number leaves 1 when divided by 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))

    def remainder(s: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            v = F.position(F.substring(s, i, F.lit(1)), F.lit(ACCOUNT_VALUES)) - 1
            return (acc * F.when(v > 9, 100).otherwise(10) + v) % 97

        return F.aggregate(F.sequence(F.lit(1), F.length(s)), F.lit(0), step) == 1

    return let(F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4)), remainder)


def _octets(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))


def _phone_digits(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _always(match: Column) -> Column:
    return F.lit(True)


def _account_number(length: int, countries: str) -> str:
    """The pattern of account numbers of one length, in groups of four characters."""
    groups, rest = divmod(length - 4, 4)
    last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}"


@dataclass(frozen=True)
class Proposal:
    """A pattern for one kind of data, its validator and its score.

    Patterns never try a run of characters again from its middle, and repeat
    possessively, so that long runs cost linear time. ``context`` words shortly
    before a match add ``context_score``.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""
    context_score: float = 0.4


#: Leftmost matches per kind; a match that fails its validator is dropped without another try.
BASE = (
    Proposal(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always,
    ),
    Proposal("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _octets),
    Proposal("card", r"[0-9](?:[\x20-]?[0-9])++", luhn),
    Proposal("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone_digits),
)
PHONE_WORDS = r"(?i)\b(?:call|phone|tel|mobile|fax|appelez|téléphone|telefon|handy|anruf|teléfono|llame|móvil)"
#: Tighter shapes: they find numbers that the base patterns joined with a neighbour, and further kinds.
ADDED = (
    Proposal("card", r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])", luhn, 0.9),
    Proposal(
        "phone", r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{4}(?![0-9])",
        _phone_digits, 0.8,
    ),
    Proposal(
        "phone", r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
        _always, 0.3, PHONE_WORDS,
    ),
    # by each country's length, so that a word or number right after is left out; then of any length
    Proposal(
        "iban",
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(_account_number(*x) for x in ACCOUNT_LENGTHS.items())})(?![A-Za-z0-9])",
        mod97, 0.9,
    ),
    Proposal(
        "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        mod97, 0.9,
    ),
)
KINDS = tuple(dict.fromkeys(p.kind for p in BASE + ADDED))


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each place of a filled array, its numbers up to there merged; 0 changes nothing.

    Blocks are merged first, so the time stays close to linear.
    """
    def merged(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), merge)

    def block(n: Column) -> Column:
        return F.slice(values, n * RUN + 1, F.lit(RUN))

    def spread(blocks: Column) -> Column:
        def places(before: Column, n: Column) -> Column:
            return let(block(n), lambda part: F.transform(part, lambda _, i: merge(before, merged(F.slice(part, F.lit(1), i + 1)))))

        before = F.transform(blocks, lambda _, n: merged(F.slice(blocks, F.lit(1), n)))
        return F.flatten(F.transform(before, places))

    return let(F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / RUN).cast("int")), lambda n: merged(block(n))), spread)


def _sheets(text: Column) -> Column:
    """A text in parts of :data:`SHEET` characters, in which a place is found fast."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{SHEET}}}"), F.lit(0))


def _excerpt(sheets: Column, start: Column, length: Column) -> Column:
    offset = start % SHEET
    first, more = F.floor(start / SHEET).cast("int"), F.floor((offset + length) / SHEET).cast("int")
    return F.substring(F.array_join(F.slice(sheets, first + 1, more + 1), ""), offset + 1, length)


def _spans(text: Column, p: Proposal) -> Column:
    """The valid matches of one proposal, in order."""

    def placed(matches: Column) -> Column:
        def found(ends: Column, sheets: Column | None = None) -> Column:
            def span(match: Column, i: Column) -> Column:
                end = F.get(ends, i)
                start = end - F.length(match)
                score = F.lit(float(p.score))
                if sheets is not None:
                    before = F.least(start, F.lit(CONTEXT_CHARS))
                    near = _excerpt(sheets, start - before, before).rlike(p.context)
                    score = score + F.when(near, p.context_score).otherwise(0.0)
                made = F.struct(F.lit(p.kind).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
                return F.when(p.valid(match) & (score >= LEAST_SCORE), made)

            return F.filter(F.transform(matches, span), lambda s: s.isNotNull())

        def at(gaps: Column) -> Column:
            steps = F.transform(matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match))
            ends = let(steps, lambda x: _running(x, lambda a, b: a + b))
            if not p.context:
                return let(ends, lambda e: found(e))
            return let(ends, lambda e: let(_sheets(text), lambda sheets: found(e, sheets)))

        return F.when(F.size(matches) == 0, F.array().cast(SPAN)).otherwise(let(F.split(text, p.pattern, -1), at))

    return let(F.regexp_extract_all(text, F.lit(p.pattern), F.lit(0)), placed)


def _apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``, which are sorted and don't overlap each other."""

    def free(s: Column) -> Column:
        halves = F.array(*[F.lit(1 << n) for n in reversed(range(30))])
        earlier = F.aggregate(  # how many of the others start before the span's end, by halving
            halves, F.lit(0), lambda n, step: F.when(F.get(others, n + step - 1).start < s.end, n + step).otherwise(n)
        )
        return F.coalesce(F.get(others, earlier - 1).end <= s.start, F.lit(True))

    return F.filter(spans, free)


def with_personal_data(docs: DataFrame, text: str = "text", into: str = "personal") -> DataFrame:
    """``docs`` with a struct column ``into`` of two span arrays, ``base`` and ``all``.

    ``base`` holds the matches of :data:`BASE`, ``all`` also those of
    :data:`ADDED` that overlap no span of the same kind; both are ordered by
    kind, as :data:`KINDS` lists them, then by start. Null and empty texts
    have none. A column of ``docs`` already called ``into`` is replaced.
    """
    found, every, long_number = (free_name(docs, c) for c in ("_base", "_all", "_long_number"))
    whole = F.coalesce(F.col(text), F.lit(""))
    email = F.when(F.contains(whole, F.lit("@")), _spans(whole, BASE[0])).otherwise(F.array().cast(SPAN))
    digits = F.when(whole.rlike("[0-9]"), F.concat(*[_spans(whole, p) for p in BASE[1:]]))
    base = F.concat(email, F.coalesce(digits, F.array().cast(SPAN)))

    def of_kind(spans: Column, kind: str) -> Column:
        return F.array_sort(F.filter(spans, lambda s: s.kind == kind))

    def added(p: Proposal) -> Column:
        apart = let(of_kind(F.col(every), p.kind), lambda others: _apart(_spans(whole, p), others))
        return F.when(F.col(long_number), F.concat(every, apart)).otherwise(F.col(every))

    rows = docs.withColumn(found, base).withColumn(every, F.col(found)).withColumn(
        long_number, whole.rlike(r"[0-9]{4}|[0-9]{3}[\x20.-][0-9]{3}")
    )
    for p in ADDED:  # a column each: Spark resolves deeply nested lambdas only up to a limit
        rows = rows.withColumn(every, added(p))
    by_kind = F.concat(*[of_kind(F.col(every), kind) for kind in KINDS])
    spans = F.struct(F.col(found).alias("base"), F.when(F.col(long_number), by_kind).otherwise(F.col(every)).alias("all"))
    return rows.withColumn(into, spans).drop(found, every, long_number)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every personal span of its text replaced by ``[KIND]``; other columns and null texts stay."""
    spans = free_name(docs, "_personal")
    whole = F.col(text)

    def masked(found: Column) -> Column:
        def pieces(ends: Column, sheets: Column) -> Column:
            def piece(s: Column, i: Column) -> Column:
                done = F.coalesce(F.get(ends, i - 1), F.lit(0))  # of all earlier spans, of other kinds too
                before = _excerpt(sheets, done, F.greatest(s.start - done, F.lit(0)))
                return F.when(s.end > done, F.concat(before, F.lit("["), F.upper(s.kind), F.lit("]"))).otherwise("")

            last = F.get(ends, F.size(ends) - 1)
            return F.concat(F.array_join(F.transform(found, piece), ""), _excerpt(sheets, last, F.length(whole) - last))

        ends = let(F.transform(found, lambda s: s.end), lambda x: _running(x, lambda a, b: F.greatest(a, b)))
        return let(ends, lambda e: let(_sheets(whole), lambda sheets: pieces(e, sheets)))

    by_start = F.sort_array(F.transform(F.col(spans).all, lambda s: F.struct(s.start, s.end, s.kind)))
    hidden = F.when(F.size(F.col(spans).all) > 0, let(by_start, masked)).otherwise(whole)
    return with_personal_data(docs, text, spans).withColumn(text, hidden).drop(spans)
