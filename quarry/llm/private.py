"""Find and redact personal data with DataFrame functions only.

Four kinds follow fixed rules: e-mail and IP addresses, card and phone numbers.
Further candidates are judged by labellers: access keys, bank accounts, postal addresses,
dates of birth, device addresses, and card-like or phone-like numbers that break the rules.
One labeller looks at the shape, one for telling words before the span (a gazetteer), one
at the characters around it.  A label model estimates how far each can be trusted, and its
probabilities train a small logistic classifier.  All of this runs on counts of feature
patterns, whose number is bounded.

The time for a text grows with its length and its number of spans, not with their square.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.votes import posteriors

# The kinds in their output order.  Possessive repeats and the look-behinds keep the
# search linear on long runs; \G lets a match begin right after the last one.
# A look-ahead for the first character rules out most places before anything else is tested.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Candidates, too, test their first character before what precedes it.
FOUND = "\x01"      # stands for each character of a span that is already found
CANDIDATES = {
    "secret": r"(?<![A-Za-z0-9+/_\x01-])[A-Za-z0-9+/_-]{16,}+(?!\x01)",
    "number": r"(?=[(0-9])(?<![0-9.,/\x01-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}+(?![0-9\x01])",
    "iban": r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "address": r"(?=[0-9A-Z])(?:"
               r"[0-9](?<![0-9.,][0-9])[0-9]{0,4}\x20(?:[A-Z][a-z]{1,20}\x20){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln"
               r"|Drive|Boulevard|Blvd|Court|Square)\b|[A-Z](?<![A-Za-z][A-Z])[a-z\u00DF-\u00FF]{2,30}(?:stra\u00DFe|strasse"
               r"|str\.|gasse|allee)\x20[0-9]{1,4}\b)",
    "birth": r"[0-9](?<![0-9./-][0-9])(?:[0-9]?[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}"
             r"|(?:(?<=1)9|(?<=2)0)[0-9]{2}-[0-9]{2}-[0-9]{2})(?![0-9/-])",
    "device": r"[0-9A-Fa-f](?<![0-9A-Fa-f:][0-9A-Fa-f])[0-9A-Fa-f]{0,3}:(?:[0-9A-Fa-f]{1,4}:){4,6}"
              r"[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
}
# A sign that every span of the kind has: texts without it need no search.
SIGNS = {"email": "@", "phone": "+", "device": ":"}
CLUES = {
    "secret": "token|secret|passw|pwd|api.?key|access.?key|credential|bearer|auth",
    "number": "card|visa|account|iban|konto|compte|cuenta|phone|tel|call|mobile|fax|ssn",
    "iban": "iban|account|konto|compte|cuenta|bank|transfer",
    "address": "address|live|home|resid|ship|deliver|wohn|anschrift|adresse|domicil|direcci",
    "birth": "born|birth|dob|geboren|geb\\.|naissance|n\u00E9e? le|nacid|nacimiento",
    "device": "mac|ipv6|device|hardware|address|host",
}
CHUNK = 256
_SPAN = "struct<kind:string,start:int,end:int,text:string,before:string>"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """What ``body`` makes of a value that is computed only once."""
    return F.transform(F.array(value), body)[0]


def chunks(items: Column) -> Column:
    """An array cut into arrays of up to 256 elements."""
    return once(items, lambda all_items: F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(all_items) - 1), F.lit(CHUNK)),
        lambda i: F.slice(all_items, i + 1, CHUNK)))


def running(items: Column, step: Callable[[Column, Column], tuple[Column, Column]],
            result_type: str) -> Column:
    """Results of all elements, each made with a place that the elements before it moved on.

    ``step`` takes the place and an element and gives the next place and an array of results.
    Results are gathered by chunks, because adding to one long array copies it each time.
    """
    def one(state: Column, item: Column) -> Column:
        place, made = step(state["at"], item)
        return F.struct(place.alias("at"), F.concat(state["out"], made).alias("out"))

    def many(state: Column, chunk: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), F.array().cast(f"array<{result_type}>").alias("out"))
        return once(F.aggregate(chunk, begin, one), lambda done: F.struct(
            done["at"].alias("at"), F.concat(state["out"], F.array(done["out"])).alias("out")))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{result_type}>>").alias("out"))
    return F.flatten(F.aggregate(chunks(items), begin, many)["out"])


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """All leftmost non-overlapping matches with their places in code points.

    Matches and the gaps between them take turns, so lengths give the places.
    """
    none = F.array().cast(f"array<{_SPAN}>")

    def step(at: Column, piece: Column) -> tuple[Column, Column]:
        start = at + F.length(piece["g"])
        end = start + F.length(piece["m"])
        return end, F.array(F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
            piece["m"].alias("text"), F.right(piece["g"], F.lit(24)).alias("before")))

    def placed(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
        pieces = F.arrays_zip(matches.alias("m"), gaps.alias("g"))
        return F.when(F.size(matches) > 0, running(pieces, step, _SPAN)).otherwise(none)

    spans = once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    return F.when(text.contains(SIGNS[kind]), spans).otherwise(none) if kind in SIGNS else spans


def _follows_rules(span: Column) -> Column:
    digits = F.regexp_replace(span["text"], "[^0-9]", "")
    size = F.length(digits)
    return (F.when(span["kind"] == "ip", span["text"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
            .when(span["kind"] == "card", size.between(13, 19) & F.call_function("luhn_check", digits))
            .when(span["kind"] == "phone", size.between(9, 15)).otherwise(True))


def base_spans(text: Column) -> Column:
    """Spans of the four fixed kinds, in order of kind, then place."""
    return F.concat(*(F.filter(find_spans(text, kind, pattern), _follows_rules)
                      for kind, pattern in PATTERNS.items()))


def candidate_spans(text: Column) -> Column:
    """Spans that may be personal data, in order of kind, then place."""
    return F.concat(*(find_spans(text, kind, pattern) for kind, pattern in CANDIDATES.items()))


def _vote(yes: Column, no: Column | None = None) -> Column:
    """1 for yes, 0 for no, -1 for an abstention."""
    rest = F.lit(-1) if no is None else F.when(no, 0).otherwise(-1)
    return F.when(yes, 1).otherwise(rest)


def _valid_iban(value: Column) -> Column:
    """Whether the check digits hold: the number with its head moved last leaves 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _labels(span: Column) -> dict[str, tuple[Column, Column, Column]]:
    """Votes on each kind of candidate: its shape, telling words before it, characters around it."""
    value, before = span["text"], F.lower(span["before"])
    letters, digits = value.rlike("[A-Za-z]"), value.rlike("[0-9]")
    count = F.length(F.regexp_replace(value, "[^0-9]", ""))
    told = {kind: _vote(before.rlike(clue)) for kind, clue in CLUES.items()}
    named, open_end = before.rlike("[=:]\\s*[\"']?$"), before.rlike("(^|\\s)$")
    return {
        "secret": (_vote(letters & (count >= 4), ~digits | ~letters), told["secret"],
                   _vote(named, before.rlike("[a-z]\\s$"))),
        "number": (_vote((count >= 13) & ~value.rlike("[.]"), count < 9), told["number"],
                   _vote(open_end, before.rlike("[=$#/]$"))),
        "iban": (_vote(_valid_iban(value), ~_valid_iban(value)), told["iban"], _vote(named)),
        "address": (_vote(value.rlike("(Street|Avenue|Road|Lane|stra\u00DFe|strasse) ?[0-9]*$")),
                    told["address"], _vote(named, before.rlike("(on|of|the)\\s$"))),
        "birth": (_vote(value.rlike("19[2-9][0-9]|20[01][0-9]"), value.rlike("20[2-9][0-9]")), told["birth"],
                  _vote(before.rlike("(born|birth|dob|geboren|geb\\.)[^.;\\n]{0,8}$"),
                        ~before.rlike(CLUES["birth"]))),
        "device": (_vote(value.rlike("^(..:){5}..$|^([^:]+:){7}[^:]+$"), ~value.rlike("[A-Fa-f]")),
                   told["device"], _vote(named | open_end)),
    }


def span_pattern(span: Column) -> Column:
    """Features of a candidate as text: kind, three votes, class of length, mix of characters."""
    votes = F.lit(None).cast("string")
    for kind, labels in _labels(span).items():
        votes = F.when(span["kind"] == kind, F.concat_ws(",", *labels)).otherwise(votes)
    value = span["text"]
    size = F.least(F.floor(F.length(value) / 8), F.lit(6))
    mixed = value.rlike("[A-Za-z]").cast("int") * 2 + value.rlike("[0-9]").cast("int")
    return F.concat_ws(",", span["kind"], votes, size, mixed)


def train_classifier(patterns: dict[str, int], rounds: int = 60) -> set[str]:
    """Patterns that the trained span classifier accepts.

    For each kind the label model gives every pattern of votes a probability; a
    logistic model over all features learns from them, weighted by their counts.
    """
    accepted: set[str] = set()
    for kind in CLUES:
        rows = {p: n for p, n in patterns.items() if p.startswith(kind + ",")}
        votes = {p: tuple(map(int, p.split(",")[1:4])) for p in rows}
        counts: dict[tuple[int, ...], float] = {}
        for p, n in rows.items():
            counts[votes[p]] = counts.get(votes[p], 0) + n
        belief = posteriors(counts, prior=0.3)
        features = {p: [f"{i}={v}" for i, v in enumerate(p.split(","))] for p in rows}
        weights: dict[str, float] = {}
        total = sum(rows.values()) or 1
        for _ in range(rounds):
            slope: dict[str, float] = {}
            for p, n in rows.items():
                odds = sum(weights.get(f, 0.0) for f in features[p])
                error = belief[votes[p]] - 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
                for f in features[p]:
                    slope[f] = slope.get(f, 0.0) + error * n / total
            for f, s in slope.items():
                weights[f] = weights.get(f, 0.0) + 2 * s
        accepted |= {p for p in rows if sum(weights.get(f, 0.0) for f in features[p]) > 0}
    return accepted


def with_spans(documents: DataFrame, output: str = "private_spans") -> DataFrame:
    """Add all spans of personal data as an array of (kind, start, end, text, before).

    Places count code points, the end is exclusive.  Spans of the fixed kinds come
    first; accepted candidates follow, and none of them touches a span of a fixed kind.
    Otherwise spans of different kinds may overlap.  A null or empty text has none, an empty table stays empty.  All
    rows and other columns stay; only a column named like ``output`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select(F.explode(candidate_spans(text)).alias("s"))
    counts = found.groupBy(span_pattern(F.col("s")).alias("pattern")).count().collect()
    accepted = sorted(train_classifier({r[0]: r[1] for r in counts}))
    known = F.split(F.lit(";".join(accepted)), ";")
    hidden = replace_spans(text, F.col(output), lambda s: F.repeat(F.lit(FOUND), s["end"] - s["start"]))
    more = F.filter(once(hidden, candidate_spans), lambda s: F.array_contains(known, span_pattern(s)))
    return documents.withColumn(output, base_spans(text)).withColumn(output, F.concat(output, more))


def replace_spans(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """The text with ``by(part)`` in place of each part that the spans cover.

    A part has kind, start and end.  Of overlapping spans, the later ones give only what
    they add to those before; ``apart`` is false for them.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(at: Column, s: Column) -> tuple[Column, Column]:
        part = F.struct(at.alias("after"), F.greatest(at, s["start"]).alias("start"),
                        F.greatest(at, s["end"]).alias("end"), s["kind"].alias("kind"),
                        (s["start"] >= at).alias("apart"))
        return F.greatest(at, s["end"]), F.array(part)

    def written(parts: Column) -> Column:
        """One chunk: its own stretch of the text is cut out first, so that places in it are near."""
        first = parts[0]["after"]
        stretch = F.substring(text, first + 1, F.element_at(parts, -1)["end"] - first)
        return once(stretch, lambda near: F.array_join(F.transform(parts, lambda p: F.concat(
            F.substring(near, p["after"] - first + 1, p["start"] - p["after"]),
            by(p))), ""))

    parts = running(ordered, step, "struct<after:int,start:int,end:int,kind:string,apart:boolean>")
    whole = once(parts, lambda p: F.concat(
        F.array_join(F.transform(chunks(p), written), ""),
        F.substring(text, F.element_at(p, -1)["end"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def redact(text: Column, spans: Column) -> Column:
    """Replace every span by its kind in brackets; overlapping spans become one."""
    return replace_spans(text, spans, lambda s: F.when(s["apart"], F.concat(
        F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(""))


def span_report(documents: DataFrame) -> DataFrame:
    """Counts of the fixed kinds, a digest of their places, and all spans as text."""
    df = with_spans(documents.select("doc_id", "text"))
    kinds = list(PATTERNS)
    fixed = F.filter("private_spans", lambda s: s["kind"].isin(kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"],
                                                                     s["end"])), ",")

    def count(kind: str) -> Column:
        own = F.filter("private_spans", lambda s: s["kind"] == kind)
        return F.size(own).cast("long").alias(f"n_{kind}")

    return df.select(
        "doc_id", *map(count, kinds),
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("private_spans")).alias("spans"))
