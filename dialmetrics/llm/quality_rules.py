"""Quality rules: a threshold table compiled into one Spark projection.

Every rule bounds a ratio of two counts of a text. The counts are built-in
Spark expressions, so texts are judged inside the scan's own stage: no shuffle
and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmetrics.llm.common import free_name, let, words_of

#: Words in a repeated window.
WINDOW = 5
#: Markup-like characters that prose rarely has.
SYMBOLS = "#*$%&|<>"
#: Languages whose function words are listed; texts in others aren't judged by them.
LANGUAGES = ("en", "fr", "de", "es")
#: Frequent function words of these languages.
STOP_WORDS = (
    "the of and to in is that it for as with was on are by this be at from or an a not have "
    "et la le les de des un une du en que qui dans pour pas sur au par est avec il elle "
    "der die das und ist nicht von zu mit den dem ein eine im auf für sich des sie er "
    "el los las y con para por se su al del es no una lo como más"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a text only while ``low <= (count + slack) / per <= high``.

    ``count`` and ``per`` name counts of :func:`text_counts`. ``slack`` lets
    short texts pass a lower bound that only means something over many words.
    """

    name: str
    count: str
    per: str
    low: float = 0.0
    high: float = float("inf")
    slack: int = 0


#: The default table: length, symbol, stop-word and line ratios.
RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 12.0),
    Rule("symbols_per_word", "n_symbols", "n_words", high=0.1),
    Rule("stop_words_per_word", "n_stop_words", "n_words", low=0.05, slack=2),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words inside any :data:`WINDOW`-word window that the text holds twice or more."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)

    def window(i: Column) -> Column:
        return F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])

    def covered(windows: Column) -> Column:
        twice = F.filter(
            windows,
            lambda x, i: x.h.eqNullSafe(F.get(windows, i - 1).h) | x.h.eqNullSafe(F.get(windows, i + 1).h),
        )
        places = F.sort_array(F.transform(twice, lambda x: x.i))
        return F.aggregate(
            places,
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda acc, i: F.struct((acc.n + F.least(F.lit(WINDOW), i - acc.last)).alias("n"), i.alias("last")),
            lambda acc: acc.n,
        )

    def count(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(by_hash, covered))

    return F.when(F.size(words) < WINDOW, 0).otherwise(let(F.transform(starts, window), count))


def text_counts(text: Column) -> Column:
    """A struct of the counts the rules are about, all ``bigint``; zeros for null or empty texts."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    stop = F.array(*[F.lit(w) for w in dict.fromkeys(STOP_WORDS)])

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(whole, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
            (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.size(F.filter(words, lambda w: F.array_contains(stop, w))).cast("long").alias("n_stop_words"),
            let(lines, lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            )).alias("lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    return let(words_of(text), counts)


def judge(
    docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, into: str = "quality", lang: str = "lang",
) -> DataFrame:
    """``docs`` with a struct column ``into``: the counts, ``base_failed``, ``failed_rules`` and ``kept``.

    A text fails the base rule with under 10 words or with over a fifth of its
    words in repeated windows; null and empty texts have no words and fail.
    Otherwise ``kept`` is the verdict of the whole rule table. If ``docs`` has
    a column ``lang`` of language codes, rules about stop words pass texts in
    languages other than :data:`LANGUAGES`; null counts as one of these. Rows are judged
    one by one, so repeated rows get equal verdicts; a column of ``docs``
    already called ``into`` is replaced.
    """
    raw = free_name(docs, "_counts")
    counted = docs.withColumn(raw, text_counts(F.col(text)))
    c = F.col(raw)
    value = {n: c[n] for n in ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_repeat_words")}
    value |= {n: c.lines[n] for n in ("n_lines", "n_dup_lines")}
    base = (value["n_words"] < 10) | (100 * value["n_repeat_words"] > 20 * value["n_words"])

    listed = F.lit(True)
    if lang.lower() in (n.lower() for n in docs.columns):
        code = F.lower(F.regexp_extract(F.col(lang).cast("string"), "^[A-Za-z]+", 0))
        listed = F.coalesce(code.isin("", *LANGUAGES), F.lit(True))

    def broken(rule: Rule) -> Column:
        ratio = (value[rule.count] + rule.slack) / F.greatest(value[rule.per], F.lit(1))
        outside = ~ratio.between(rule.low, rule.high)
        return outside & listed if "n_stop_words" in (rule.count, rule.per) else outside

    failed = F.filter(
        F.array(*[F.when(broken(r), F.lit(r.name)) for r in rules], F.lit(None).cast("string")), lambda x: x.isNotNull()
    )
    kept = reduce(lambda a, b: a & b, [~broken(r) for r in rules], ~base)
    verdict = F.struct(
        *[v.alias(k) for k, v in value.items()],
        base.alias("base_failed"), failed.alias("failed_rules"), kept.alias("kept"),
    )
    return counted.withColumn(into, verdict).drop(raw)


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text the rules keep, with unchanged columns."""
    verdict = free_name(docs, "_quality")
    return judge(docs, text, rules, verdict).where(F.col(verdict).kept).drop(verdict)
