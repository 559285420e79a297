"""Operators on texts against plain versions of what they compute, on small rows with odd ones among them."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dialmetrics.llm import byte_bpe, packing, personal_data, quality_rules, similar_documents, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "the river of the north runs to the sea and it is wide in spring while boats carry grain from farm to town"
SCHEMA = "doc_id long, text string, quality string, ids string, personal int, _text string"
# Made-up texts: prose, copies, odd white space, long runs and personal data that belongs to nobody.
TEXTS = [
    PROSE, PROSE, PROSE.upper(), PROSE.replace("wide", "deep"), None, "", " \n\t", "one two", "One\x0btwo", "a b c",
    "line of words here\nline of words here\n\nline of words here", "x " * 3000, "#" * 500, "é漢字🙂 " * 40, "word" * 3000,
    "write to ann.b+c@mail.example.org, a@b.c_d@e.f or @x.y from 10.0.0.255 not 10.0.0.256 and 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, call +1 (234) 555-0199 4111111111111111 now",
    "IBAN DE89 3704 0044 0532 0130 00 and phone 234 555 0199", "<|endoftext|> it's  two   spaces ",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept", "x", 7, "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_quality_counts(docs):
    got = quality_rules.judge(docs.drop("quality")).collect()
    assert len(got) == len(TEXTS) + 1
    for row in got:
        text = row.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
        )
        assert q.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} >= {PROSE}


def test_personal_data(docs):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, match):
        digits = [int(c) for c in match if c.isdigit()][::-1]
        if kind == "ip":
            return all(int(p) <= 255 for p in match.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    found = personal_data.with_personal_data(docs)
    every = {}
    for row in found.collect():
        want = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, row.text or "") if valid(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in row.personal.base] == want
        every[row.doc_id] = {(s.kind, row.text[s.start : s.end]) for s in row.personal.all}
    assert {("card", "4111111111111111"), ("phone", "+1 (234) 555-0199")} <= every[16]
    assert every[17] == {("iban", "DE89 3704 0044 0532 0130 00"), ("phone", "234 555 0199")}
    hidden = personal_data.redact(docs)
    texts = {r.doc_id: r.text for r in hidden.collect()}
    assert hidden.columns == docs.columns and texts[0] == PROSE and texts[4] is None
    assert texts[17] == "IBAN [IBAN] and phone [PHONE]"


def test_account_numbers_before_capitals(spark):
    # Published sample numbers, no one's accounts.
    numbers = ["AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00", "BE68 5390 0754 7034"]
    numbers += [n.replace(" ", "") for n in numbers]
    texts = [f"{n} {after}" for n in numbers for after in ("BIC ABCDEF12", "BANK", "AG", "2024", "")] + [" ".join(numbers)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.with_personal_data(table).collect():
        found = [row.text[s.start : s.end] for s in row.personal.all if s.kind == "iban"]
        assert found == (numbers if row.text == texts[-1] else [numbers[row.doc_id // 5]])


def test_phone_numbers_with_wide_gaps(spark):
    number = "+" + " -- ".join("123456789")  # made up
    found = personal_data.with_personal_data(spark.createDataFrame([(f"at {number} now",)], "text string")).first().personal
    assert [(s.kind, s.start, s.end) for s in found.base] == [("phone", 3, 3 + len(number))]
    assert found.all == found.base


def test_encoding_and_round_trip(docs, ranks):
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    for row in coded.collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_packing(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    once = docs.dropDuplicates(["doc_id"])
    pieces = packing.pack(once, byte_bpe.ranks_of_json(path), window=64).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p.doc_id].append(p)
        of_sequence[p.sequence_id].append(p)
    for i, text in enumerate(TEXTS):
        parts = sorted(of_doc[i], key=lambda p: p.start)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist() == want
        assert {p.doc_tokens for p in parts} == {len(want)}
    for parts in of_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(p.length for p in parts[:i]) for i in range(len(parts))]
        assert sum(p.length for p in parts) <= 64


def test_window_cuts_cost_least():
    rng = np.random.default_rng(1)
    for _ in range(200):
        places = np.cumsum(rng.integers(1, 8, size=12))
        costs = rng.integers(0, 9, size=12)
        at, paid = [0, *places.tolist()], [0, *costs.tolist()]
        least = [0]
        for j in range(1, len(at)):
            least.append(min(least[i] + 16 - (at[j] - at[i]) + paid[j] for i in range(j) if at[j] - at[i] <= 16))
        cuts = [0, *packing.window_cuts(places, costs, 16)]
        cost = sum(16 - (b - a) + paid[at.index(b)] for a, b in zip(cuts, cuts[1:]))
        assert cost == least[-1] and cuts[-1] == at[-1]


def test_similar_documents(spark, docs):
    rng = np.random.default_rng(2)
    base = [f"w{i}" for i in range(60)]
    family = []
    for _ in range(60):  # near copies of one text, some too far from each other
        words = list(base)
        for place in rng.choice(60, size=rng.integers(0, 4), replace=False):
            words[place] = f"v{rng.integers(0, 5)}"
        family.append(" ".join(words))
    rows = [(100 + i, t) for i, t in enumerate(family)] + [(i, t) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0])]
    got = similar_documents.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}
    root = {i: i for i in sets}
    before = None
    while before != root:  # least labels spread over links until nothing changes
        before = dict(root)
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = min(root[i], root[j])
    assert sorted(map(tuple, got)) == sorted((i, len(sets[i]), root[i]) for i, _ in rows)
    kept = similar_documents.without_near_copies(docs)
    assert kept.columns == docs.columns and 1 not in {r.doc_id for r in kept.collect()}


def test_toxicity_learns_held_out_texts(spark):
    rng = np.random.default_rng(3)
    common, insults = [f"word{i}" for i in range(300)], ["zorgish", "blarfy", "quixnut"]  # made-up insults
    rows = []
    for i in range(600):
        words = rng.choice(common, size=60).tolist()
        if i % 6 == 0:
            words[10], words[12] = rng.choice(insults, size=2).tolist()
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.drop("toxic"), table.drop("text")
    model = toxicity.train(docs, labels.where("doc_id % 5 > 0"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "blarfy")], "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.score(docs.unionByName(odd), model).collect()}
    assert all((scores[i].score >= 0.5) == bool(toxic) for i, _, toxic in rows if i % 5 == 0)
    assert scores[-1].score == scores[-2].score < 0.5 and not scores[-1].passages
    assert {p.first_word for p in scores[0].passages} == {10}
    nobody = toxicity.train(docs, labels.where("toxic = 0"))
    assert toxicity.without_toxic(docs, nobody).count() == 600


def test_passages_are_maximal():
    rng = np.random.default_rng(4)

    def split(scores, at):  # by definition: the best segment, then both sides of it
        best = max(((scores[i:j].sum(), -(j - i), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, i, j = best
        return split(scores[:i], at) + [(at + i, at + j - 1)] + split(scores[j:], at + j)

    for _ in range(100):
        scores = rng.normal(size=14)
        assert [p[:2] for p in toxicity.passages(scores)] == split(scores, 0)


@pytest.mark.parametrize("apply", [
    lambda d, r: quality_rules.judge(d), lambda d, r: personal_data.redact(d), lambda d, r: byte_bpe.encode(d, r),
    packing.pack, lambda d, r: similar_documents.similar_documents(d),
])
def test_empty_tables(docs, ranks, apply):
    assert apply(docs.limit(0), ranks).collect() == []


def test_stop_words_only_judge_listed_languages(spark):
    prose = "Вчера вечером большая река медленно поднималась под старым мостом пока рыбаки молча собирали мокрые сети возле берега. "
    prose += "Утром дети нашли там маленькую лодку, полную листьев, и долго спорили, чья она, хотя никто раньше её здесь никогда не видел. "
    prose += "К полудню вода спала, торговцы открыли лавки, и город снова зашумел, будто ничего особенного ночью вовсе не случилось."
    rows = [(1, prose, "ru"), (2, prose, "en"), (3, prose, None), (4, prose, "RU-ru"), (5, "one " * 40, "ru")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {1, 4}


def _maximal_segments(scores):
    """All maximal scoring segments by their definition: the best segment, then those on both sides of it."""
    best = max(
        ((sum(scores[i:j]), i, -j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0),
        key=lambda s: (s[0], s[2] + s[1]),
    )
    if best[0] <= 0:
        return []
    total, i, j = best[0], best[1], -best[2]
    right = [(a + j, b + j, t) for a, b, t in _maximal_segments(scores[j:])]
    return [*_maximal_segments(scores[:i]), (i, j - 1, total), *right]


def test_passages_equal_their_definition():
    draw = np.random.default_rng(4)
    for n in range(60):
        scores = draw.normal(-0.1, 1, n % 14)
        found = toxicity.passages(scores)
        assert [p[:2] for p in found] == [p[:2] for p in _maximal_segments(scores.tolist())]
    assert len(toxicity.passages(np.where(np.arange(200_000) % 2, -3.0, 1.0))) == 100_000  # takes moments


def test_toxicity_with_repeated_rows_and_taken_names(spark):
    # made-up texts, also the insults
    rows = [(i, f"good plain words number {i} about the garden", 1.0, "t") for i in range(40)]
    rows += [(100 + i, f"vile insult {i} you rotten fool", 2.0, "t") for i in range(40)]
    docs = spark.createDataFrame([*rows, *rows], "doc_id long, text string, toxicity double, _text string")
    labels = spark.createDataFrame([(r[0], int(r[0] >= 100)) for r in rows], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scored = toxicity.score(docs, model)
    assert scored.columns == ["doc_id", "text", "_text", "toxicity"] and scored.count() == 160
    assert toxicity.without_toxic(docs, model).columns == docs.columns
    assert toxicity.score(docs.limit(0), model).collect() == []
    again = toxicity.train(docs.repartition(7), labels)
    assert again.terms.tolist() == model.terms.tolist()


def test_redacting_many_and_overlapping_spans(spark):
    # made-up addresses and numbers
    text = "".join(f"é{i} a{i}@b{i}.org, " for i in range(9000)) + "+1 10.20.30.40 5556"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    hidden = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert hidden[1].startswith("".join(f"é{i} [EMAIL], " for i in range(9000)))
    assert "10.20" not in hidden[1] and hidden[2] is None and hidden[3] == ""
