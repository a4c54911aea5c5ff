"""Finding personal data by weak supervision.

Exact patterns find e-mail addresses, IP addresses, payment cards and
international phone numbers; these always count. Looser patterns propose
further spans: identity and local phone numbers, and spelled-out e-mail
addresses. Three labelers vote on every span: its layout, a gazetteer of
names and units beside it, and cue words before it. Nobody labels spans by
hand. Expectation-maximisation estimates from the votes alone how reliable
each labeler is, and a classifier of span features is trained on the
resulting probabilities. It decides which proposed spans are added.

The driver sees only a table of vote and feature combinations, of which
there are fewer than 30,000 whatever the corpus's size.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.llm.text import whole_text

# Possessive quantifiers keep Java's matcher from recursing on long runs; a
# look-behind starts a run at its first character only. Neither changes a match.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Identity and phone numbers in their usual layouts, not as part of a longer dotted or dashed number.
LAYOUTS = r"(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4})"
WHOLE_LAYOUT = r"(?<![0-9A-Za-z+(])(?<![0-9][.-])" + LAYOUTS + r"(?![0-9A-Za-z])(?![.-][0-9])"
# Where a number in no usual layout ends at the latest: before one that has a layout, an IP address or a new sentence.
NEXT = WHOLE_LAYOUT + r"|(?<![0-9.])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]|\.\x20"
PROPOSED = {
    "number": WHOLE_LAYOUT + r"|(?<![0-9A-Za-z+(])[0-9(](?:(?!" + NEXT + r")[0-9()\x20.-]){7,19}(?<=[0-9])(?![0-9A-Za-z])",
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?[(\[](?:at|AT)[)\]]\x20?[A-Za-z0-9-]{1,63}(?:\x20?[(\[](?:dot|DOT)[)\]]\x20?|\.)[A-Za-z]{2,24}",
}
#: What a text must hold to be searched for a kind at all.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9\x20-]{11}", "phone": r"\+[0-9]", "number": r"[0-9]", "mail": r"[(\[](?:at|AT)[)\]]"}

# Layouts of personal numbers, and of dates, amounts and short numbers.
PERSONAL_LAYOUT = f"^{LAYOUTS}$"
OTHER_LAYOUT = r"^(?:(?:19|20)[0-9]{2}[ .-].*|[0-9]{1,2}[.-][0-9]{1,2}[.-](?:19|20)?[0-9]{2}|[0-9]+|[0-9]+\.[0-9]+|[0-9]{1,3}(?:[ .][0-9]{3})+)$"
# Frequent given names before a span, and units after one.
NAMES = r"\b(?:Anna|Ana|Carlos|Carmen|David|Emma|Hans|James|Jean|John|José|Juan|Laura|Luis|Maria|María|Marie|Mary|Michael|Peter|Pierre|Robert|Thomas)\b"
UNITS = r"^\x20?(?:%|€|\$|EUR|USD|km|kg|cm|mm|MB|GB|years|pages|items)"
# Words that announce personal data, and words that announce other numbers.
PERSONAL_CUES = r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|ssn|social security|passport|e-?mail|contact|card)\b"
OTHER_CUES = r"(?i)\b(?:order|invoice|version|isbn|issn|page|figure|table|section|chapter|total|price)\b"

HIT = "array<struct<start:int,end:int,hit:string,before:string,after:string>>"
ROUNDS = 100


def _found(text: Column, pattern: str, needs: str) -> Column:
    """Leftmost non-overlapping matches with their place and surroundings, in order.

    The text between the matches gives the places: each match begins where
    the gaps and matches before it end.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def add(done: Column, hit: Column, n: Column, gaps: Column) -> Column:
        start = done["at"] + F.char_length(F.get(gaps, n))
        end = start + F.char_length(hit)
        row = F.struct(
            start.alias("start"), end.alias("end"), hit.alias("hit"),
            F.right(F.get(gaps, n), F.lit(40)).alias("before"), F.left(F.get(gaps, n + 1), F.lit(12)).alias("after"),
        )
        return F.struct(end.alias("at"), F.array_append(done["out"], row).alias("out"))

    empty = F.array().cast(HIT)
    placed = F.transform(F.array(F.struct(hits.alias("hits"), gaps.alias("gaps"))), lambda x: F.aggregate(
        F.transform(x["hits"], lambda h, n: F.struct(h.alias("h"), n.alias("n"))),
        F.struct(F.lit(0).alias("at"), empty.alias("out")),
        lambda done, h: add(done, h["h"], h["n"], x["gaps"]),
        lambda done: done["out"],
    ))
    return F.when(F.regexp_like(text, F.lit(needs)) & F.regexp_like(text, F.lit(pattern)), F.get(placed, F.lit(0))).otherwise(empty)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]+", "")


def _luhn(digits: Column) -> Column:
    """Whether the sum passes in which every second digit from the right counts double, less 9 if above 9."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2).cast("int") - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, d: a + d) % 10 == 0


def _only_valid(kind: str) -> Column:
    return F.filter(kind, lambda h: _valid(kind, h["hit"]))


def _valid(kind: str, hit: Column) -> Column:
    count = F.char_length(_digits(hit))
    if kind == "ip":
        return F.forall(F.split(hit, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255)
    if kind == "card":
        return F.when(count.between(13, 19), _luhn(_digits(hit))).otherwise(False)
    if kind == "phone":
        return count.between(9, 15)
    return F.lit(True)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _judged(kind: str, hits: Column) -> Column:
    """The spans with their kind, the labelers' votes and the features of the classifier."""
    return F.transform(hits, lambda h: F.struct(
        F.lit(kind).alias("kind"), h["start"].alias("start"), h["end"].alias("end"),
        (_vote(F.regexp_like(h["hit"], F.lit(PERSONAL_LAYOUT)), F.regexp_like(h["hit"], F.lit(OTHER_LAYOUT))) if kind == "number" else F.lit(1)).alias("layout"),
        _vote(F.regexp_like(h["before"], F.lit(NAMES)), F.regexp_like(h["after"], F.lit(UNITS))).alias("gazetteer"),
        _vote(F.regexp_like(h["before"], F.lit(PERSONAL_CUES)), F.regexp_like(h["before"], F.lit(OTHER_CUES))).alias("context"),
        F.least(F.char_length(_digits(h["hit"])), F.lit(20)).alias("digits"),
        F.char_length(F.regexp_replace(F.left(F.regexp_replace(h["hit"], r"[^\x20().-]+", ""), F.lit(4)), "[^-]+", "")).alias("dashes"),
    ))


VOTES = ("layout", "gazetteer", "context")
FEATURES = ("kind", "digits", "dashes", *VOTES)


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``base`` spans, and the ``proposed`` ones that overlap none of them."""
    texts = docs.select("doc_id", whole_text().alias("text"))
    found = texts.withColumns({k: _found(F.col("text"), p, NEEDS[k]) for k, p in (BASE | PROPOSED).items()})
    valid = {k: _judged(k, _only_valid(k)) for k in BASE}
    spans = found.select("doc_id", F.concat(*valid.values()).alias("base"), F.concat(*(_judged(k, F.col(k)) for k in PROPOSED)).alias("more"))
    apart = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return spans.select("doc_id", "base", apart.alias("proposed"))


def estimate(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """The probability of personal data for each combination of votes, by expectation-maximisation.

    Labelers are taken to err independently. They start out as right four
    times in five; each round weighs the combinations by the reliabilities
    and then counts the reliabilities anew, with one vote of each kind added.
    """
    share = 0.5
    says = [{True: {1: 0.6, 0: 0.25, -1: 0.15}, False: {1: 0.15, 0: 0.25, -1: 0.6}} for _ in VOTES]
    found: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        for votes in counts:
            yes = share * math.prod(s[True][v] for s, v in zip(says, votes, strict=True))
            no = (1 - share) * math.prod(s[False][v] for s, v in zip(says, votes, strict=True))
            found[votes] = yes / (yes + no)
        total = sum(counts.values())
        share = (1 + sum(n * found[v] for v, n in counts.items())) / (2 + total)
        for i in range(len(VOTES)):
            for truth in (True, False):
                mass = {vote: 1 + sum(n * (found[v] if truth else 1 - found[v]) for v, n in counts.items() if v[i] == vote) for vote in (1, 0, -1)}
                says[i][truth] = {vote: m / sum(mass.values()) for vote, m in mass.items()}
    return found


def train(spans: DataFrame) -> dict[str, float]:
    """The classifier: for each feature value, how much it speaks for personal data (naive Bayes log odds)."""
    each = spans.select(F.explode(F.concat("base", "proposed")).alias("s")).groupBy(*(F.col(f"s.{f}").alias(f) for f in FEATURES)).count().collect()
    counts: Counter = Counter()
    for row in each:
        counts[tuple(row[v] for v in VOTES)] += row["count"]
    likely = estimate(counts)
    seen: dict[str, list[float]] = defaultdict(lambda: [1.0, 1.0])
    for row in each:
        p = likely[tuple(row[v] for v in VOTES)]
        for name in ("", *(f"{f}={row[f]}" for f in FEATURES)):
            seen[name][0] += row["count"] * p
            seen[name][1] += row["count"] * (1 - p)
    all_yes, all_no = seen[""]
    return {name: math.log(yes / no) - (math.log(all_yes / all_no) if name else 0) for name, (yes, no) in seen.items()}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and its ``spans`` (kind, start, end).

    Spans are ordered by kind, then place; positions count code points and
    ``end`` is exclusive. Null and empty texts have none. Repeated rows are
    searched each for itself, an empty table gives an empty result, and
    columns other than ``doc_id`` and ``text`` are not read.
    """
    spans = candidates(docs)
    weights = train(spans)
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
    score = lambda s: sum((F.coalesce(F.try_element_at(table, F.concat(F.lit(f"{f}="), s[f].cast("string"))), F.lit(0.0)) for f in FEATURES), F.lit(weights.get("", 0.0)))
    all_spans = F.concat("base", F.filter("proposed", lambda s: score(s) > 0)) if weights else F.col("base")
    return spans.select("doc_id", F.transform(all_spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
