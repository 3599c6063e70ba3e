"""Personal data: spans against plain regular expressions, long texts, and each labelled kind.

All names, numbers, keys and addresses in these texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

from quarry.llm import private

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    odd = [int(d) for d in digits[::-1]]
    return sum(odd[::2] + [d * 2 - 9 * (d > 4) for d in odd[1::2]]) % 10 == 0


def expected_spans(text):
    out = []
    for kind, rule in RULES.items():
        for m in re.finditer(rule, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else True,
                    "card": 13 <= len(digits) <= 19 and luhn(digits),
                    "phone": 9 <= len(digits) <= 15}[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def test_fixed_kinds_equal_plain_search(spark):
    rnd = random.Random(11)
    parts = ["a.b@c.org", "@", "x@y", "1.2.3.4", "300.1.1.1", ".", "4111 1111 1111 1111", "+49 (30) 1234-567",
             " ", "\n", "é", "😀", "-", "0", "12", "+1", "word", "4111-1111-1111-1112", "5.", "%"]
    rows = [(i, "".join(rnd.choice(parts) for _ in range(rnd.choice([3, 12, 900])))) for i in range(150)]
    df = spark.createDataFrame([*rows, (900, None), (901, ""), (900, None)], "doc_id long, text string")
    got = [(r.doc_id, r.base_sha256, r.n_email + r.n_ip + r.n_card + r.n_phone)
           for r in private.span_report(df).collect()]
    want = []
    for i, text in [*rows, (900, ""), (901, ""), (900, "")]:
        spans = expected_spans(text)
        want.append((i, hashlib.sha256(",".join(spans).encode()).hexdigest(), len(spans)))
    assert sorted(got) == sorted(want)


def test_labelled_kinds_are_found_and_other_text_stays(spark):
    private_texts = {
        "iban": "Please transfer it to account: DE89 3704 0044 0532 0130 00 today",
        "address": "My home address: 12 Long Meadow Lane, come by",
        "birth": "She was born on 12.03.1984 in the north",
        "device": "device address: 00:1B:44:11:3A:B7 was seen",
        "secret": "api_key=Zx81kQp02LmN47vTr9",
    }
    clean = ["The meeting on 12.03.1984 was long", "see chapter 12 of the book",
             "it took 10:20:30 hours", "the counterrevolutionaries-and-others met", "sold 1,250,000 copies"]
    rows = [(k, t, "kept") for k, t in private_texts.items()] * 6 + [("clean", t, "kept") for t in clean] * 20
    df = spark.createDataFrame(rows, "name string, text string, _base string")
    out = private.with_spans(df)
    assert out.columns == [*df.columns, "private_spans"]
    for r in out.distinct().collect():
        first = min(r.private_spans, key=lambda s: s.start, default=None)
        assert (first.kind if first else "clean") == r.name, r


def test_time_does_not_grow_with_the_square_of_spans(spark):
    numbers = 32_000
    text = "".join(f"+49 30 {i:07d}, " for i in range(numbers))
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.monotonic()
    spanned = private.with_spans(df)
    row = spanned.select("private_spans", private.redact(spanned["text"], spanned["private_spans"])).first()
    assert len(row[0]) == numbers and row[1] == "[PHONE], " * numbers
    assert time.monotonic() - start < 60


def test_overlapping_spans_and_empty_tables(spark):
    df = spark.createDataFrame([("ab +4111 1111 1111 1111 cd",)], "text string")
    spanned = private.with_spans(df)
    assert spanned.select(private.redact(spanned["text"], spanned["private_spans"])).first()[0].count("[") == 1
    assert private.span_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_candidates_equal_plain_search(spark):
    rules = {
        "secret": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}",
        "number": r"(?<![0-9.,/-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}+(?![0-9])",
        "address": r"(?<![0-9.,])[0-9]{1,5} (?:[A-Z][a-z]{1,20} ){1,3}(?:Street|Lane)\b"
                   r"|(?<![A-Za-z])[A-Z][a-zß]{2,30}(?:straße|gasse) [0-9]{1,4}\b",
        "device": r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}:(?:[0-9A-Fa-f]{1,4}:){4,6}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    }
    rnd = random.Random(5)
    parts = ["(030) 123-4567", "(", ")", "((", "12", "3.", ",", "/", " ", " ", "\n", "-", "9" * 19, "Zx81kQp02LmN47vT",
             "12 Long Meadow Lane", "Hauptstraße 5", "Lindengasse 12", "A", "b", "00:1B:44:11:3A:B7", ":", "word"]
    texts = ["", *("".join(rnd.choice(parts) for _ in range(rnd.choice([2, 5, 60]))) for _ in range(400))]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in df.select("text", private.candidate_spans(df["text"]).alias("spans")).collect():
        for kind, rule in rules.items():
            got = [(s.start, s.end, s.text, s.before) for s in r.spans if s.kind == kind]
            ends = [0, *(m.end() for m in re.finditer(rule, r.text))]
            assert got == [(m.start(), m.end(), m[0], r.text[max(end, m.start() - 24):m.start()])
                           for m, end in zip(re.finditer(rule, r.text), ends)], (kind, r.text)


def test_a_pattern_is_searched_twice_at_most(spark):
    pattern = private.CANDIDATES["secret"]
    df = spark.createDataFrame([("word",)], "text string")
    found = df.select(private.find_spans(df["text"], "secret", pattern).alias("spans"))
    plan = found._jdf.queryExecution().analyzed().toString()
    assert plan.partition("\n")[0].count(pattern) == 2
