"""Personal data in texts: where it is, and texts without it.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual
formats are found by rules. Generators then propose every further stretch that
looks remotely like one of these. Some of it is known to be clean; of the rest,
boosted trees, which weigh the stretch's format and the words before it, pick
what is personal data too. All of it is column expressions, the fitted trees included, so applying it needs one
pass over the texts and no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsight.llm.spans import match_spans
from revsight.llm.staging import staged

EMAIL, IP, CARD, PHONE = KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int>>"

# possessive quantifiers (++) and the look-behinds only keep the search linear in long runs
EMAIL_PATTERN = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# what might be an address or a number: far wider than the rules
LOOSE_ADDRESS = r"(?<![^\s<>\x22'(),;\[\]])[^\s<>\x22'(),;@\[\]]{1,64}+\x20?(?:@|\[at\]|\(at\))\x20?[^\s<>\x22'(),;@]{2,}+"
LOOSE_NUMBER = r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,39}+(?![0-9A-Za-z])"
CUES = {"mail_cue": r"(?i)mail|contact|write", "phone_cue": r"(?i)phone|call|tel|fax|mobile",
        "card_cue": r"(?i)card|visa|pay|credit", "ip_cue": r"(?i)\bip\b|host|server|address"}
CONTEXT = 24

# what tells clean proposals from possible personal data
AT = r"\x20?(?:@|\[at\]|\(at\))\x20?"
POSSIBLE_ADDRESS = r"\[at\]|\(at\)|@[^@]*[^\s@.]\.\p{L}{2,}"
PHONE_WORD = r"(?i)\b(?:(?:tele)?phone|call|tel|fax|mobile|cell|dial)\b(?:[^\w(+]+[a-z]+){0,2}[^\w(+]*$"
PHONE_GROUPS = r"^(?:1[\x20.-])?(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}$"
OTHER_WORD = r"(?i)\b(?:order|invoice|item|part|ref|reference|serial|isbn|tracking|ticket|id)\b(?:\x20(?:no|number)\b)?\W*$"
DATE = r"^(?:(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2})(?![0-9])"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a digit string is right."""
    def value(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * (place % 2 + 1)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def _valid_card(match: Column) -> Column:
    digits = _digits(match)
    return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)


def _valid_ip(match: Column) -> Column:
    return F.regexp_like(match, F.lit(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))


def rule_spans(text: Column) -> dict[str, Column]:
    """By kind, the ``(start, end, match)`` of personal data in its usual
    format: the leftmost matches, of which those with wrong numbers go."""
    return {
        EMAIL: match_spans(text, EMAIL_PATTERN, "@"),
        IP: F.filter(match_spans(text, IP_PATTERN), lambda s: _valid_ip(s["match"])),
        CARD: F.filter(match_spans(text, CARD_PATTERN), lambda s: _valid_card(s["match"])),
        PHONE: F.filter(match_spans(text, PHONE_PATTERN, "+"),
                        lambda s: F.length(_digits(s["match"])).between(9, 15)),
    }


def _labelled(spans: dict[str, Column]) -> Column:
    def labelled(kind: str):
        return lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))

    return F.concat(*(F.transform(column, labelled(kind)).cast(SPANS) for kind, column in spans.items()))


def _before(text: Column, span: Column) -> Column:
    return F.substring(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)),
                       F.least(span["start"], F.lit(CONTEXT)))


def _known_clean(text: Column, span: Column, kind: Column) -> Column:
    """Whether a proposal is surely no personal data: a mention or price with an
    @, an impossible IP address, a date, a number too long for a phone, one that
    a word before it calls something else, or one that neither a word before it
    nor its groups of digits show to be a phone number."""
    match, before = span["match"], _before(text, span)
    phone = F.regexp_like(before, F.lit(PHONE_WORD)) | F.regexp_like(match, F.lit(PHONE_GROUPS))
    other = F.regexp_like(match, F.lit(DATE)) | F.regexp_like(before, F.lit(OTHER_WORD))
    return (F.when(kind == EMAIL, ~F.regexp_like(match, F.lit(POSSIBLE_ADDRESS)))
            .when(kind == IP, ~_valid_ip(match))
            .when(kind == CARD, F.lit(False))
            .otherwise((F.length(_digits(match)) > 15) | other | ~phone))


def _features(text: Column, span: Column) -> Column:
    """Format of the stretch and the words just before it, as numbers. What the
    rules ask for, such as a plus sign or a right check digit, is left out, so
    that other formats of the same data look alike."""
    match = F.regexp_replace(F.regexp_replace(span["match"], r"^\+", ""), AT, "@")
    digits = _digits(match)
    before = _before(text, span)

    def flag(condition: Column) -> Column:
        return F.coalesce(condition.cast("double"), F.lit(0.0))

    def count(pattern: str) -> Column:
        return F.regexp_count(match, F.lit(pattern)).cast("double")

    return F.array(
        F.length(match).cast("double"), F.length(digits).cast("double"),
        count(r"\."), count(r"[\x20-]"), count(r"[()]"), count("[A-Za-z]"), count(r"[^\x00-\x7F]"),
        *(flag(F.regexp_like(before, F.lit(cue))) for cue in CUES.values()))


def proposed_spans(text: Column) -> Column:
    """Array of ``(kind, start, end, clean, features)``: all that looks remotely
    like an address or a number, and whether it is known to be none. Proposals
    may overlap each other and the rules'."""
    def proposal(kind) -> object:
        return lambda s: F.struct(kind(s["match"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                  _known_clean(text, s, kind(s["match"])).alias("clean"),
                                  _features(text, s).alias("features"))

    def number_kind(match: Column) -> Column:
        return (F.when(F.regexp_like(match, F.lit(r"^[0-9]+(?:\.[0-9]+){3}$")), F.lit(IP))
                .when(_valid_card(match), CARD).otherwise(PHONE))

    addresses = match_spans(text, LOOSE_ADDRESS, "@", "[at]", "(at)")
    return F.concat(F.transform(addresses, proposal(lambda m: F.lit(EMAIL))),
                    F.transform(match_spans(text, LOOSE_NUMBER), proposal(number_kind)))


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, as a fitted ensemble describes itself, and the score from
    which a proposal counts as personal data; no trees accept nothing."""

    trees: str | None
    threshold: float

    def accepts(self, features: Column) -> Column:
        if self.trees is None:
            return F.lit(False)
        scores = F.transform(F.array(features), lambda f: self._score(f))
        return F.element_at(scores, 1) >= self.threshold

    def _score(self, f: Column) -> Column:
        total = F.lit(0.0)
        for weight, tree in _trees(self.trees):
            total = total + tree_column(tree, f) * weight
        return total


def _trees(description: str) -> list[tuple[float, list[str]]]:
    """The trees of a fitted ensemble's description, with their weights."""
    parts = re.split(r"\n\s*Tree \d+ \(weight ([0-9.eE+-]+)\):\n", description)
    return [(float(w), [line.strip() for line in tree.splitlines() if line.strip()])
            for w, tree in zip(parts[1::2], parts[2::2])]


def tree_column(lines: list[str], f: Column) -> Column:
    """One described tree as nested conditions on the feature array ``f``."""
    rest = iter(lines)

    def node() -> Column:
        line = next(rest)
        if line.startswith("Predict:"):
            return F.lit(float(line.split(":")[1]))
        index, limit = re.fullmatch(r"If \(feature (\d+) <= ([0-9.eE+-]+)\)", line).groups()
        low = node()
        next(rest)  # the matching Else
        return F.when(F.get(f, F.lit(int(index))) <= float(limit), low).otherwise(node())

    return node()


def fit_span_model(docs: DataFrame, precision: float = 0.99, trees: int = 10, depth: int = 3,
                   seed: int = 42) -> SpanModel:
    """Learn from all texts which proposals are personal data.

    Proposals that meet a span of the rules are the examples, those known to be
    clean the counterexamples; the others teach nothing. Both sorts weigh the
    same in total, however common they are. The trees are fitted on all texts. For
    the threshold, each half of the texts, chosen by a hash of their id, is scored by
    trees fitted on the other half. These scores are gone through in steps from the
    highest down, and the threshold is the last one before a step in which less than
    ``precision`` of the weight are examples. Without proposals of both sorts in
    either half the model accepts nothing.
    """
    # proposals that look alike are counted, so that few rows are kept of many texts
    rows = staged(
        docs.select("doc_id", _labelled(rule_spans(F.col("text"))).alias("rules"), F.explode(proposed_spans(F.col("text"))).alias("p"))
        .select(F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(2)).alias("half"), "p.features",
                F.when(F.exists("rules", lambda r: _overlaps(r, F.col("p"))), 1.0)
                .when(F.col("p.clean"), 0.0).alias("label")).where("label IS NOT NULL")
        .groupBy("half", "features", "label").agg(F.count(F.lit(1)).alias("n")),
        "span-proposals")
    sizes = {(r["half"], r["label"]): r["n"] for r in rows.groupBy("half", "label").agg(F.sum("n").alias("n")).collect()}
    if len(sizes) < 4:
        return SpanModel(None, 0.0)
    examples, others = (sizes[0, label] + sizes[1, label] for label in (1.0, 0.0))
    weight = F.col("n") * F.when(F.col("label") == 1, 1.0).otherwise(examples / others)

    def fitted(part: DataFrame) -> str:
        return GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed, weightCol="weight").fit(part.select(
            "label", weight.alias("weight"), array_to_vector("features").alias("features"))).toDebugString

    def scored(half: int) -> DataFrame:
        score = SpanModel(fitted(rows.where(F.col("half") != half)), 0.0)._score(F.col("features"))
        return rows.where(F.col("half") == half).select(F.floor(score * 100).alias("step"), "label", "n")

    # at most a few hundred rows: scores in steps of a hundredth
    steps = (scored(0).unionByName(scored(1)).groupBy("step")
             .agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("step")).collect())
    threshold = None
    for row in steps:
        right, wrong = row["right"] / examples, (row["n"] - row["right"]) / others
        if right < precision * (right + wrong):
            break
        threshold = row["step"] / 100
    return SpanModel(None, 0.0) if threshold is None else SpanModel(fitted(rows), threshold)


def personal_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``rules`` and ``added`` (arrays of ``kind, start, end``; code points,
    end exclusive) to ``docs``: the spans of the rules by kind and start, and the
    proposals that the model accepts, no rule covers in part and nothing shows to
    be clean, by start.

    A null text has none. Input columns of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.drop("rules", "added").withColumn("rules", _labelled(rule_spans(text)))
    if model.trees is None:
        return found.withColumn("added", F.array().cast(SPANS))
    chosen = F.filter(proposed_spans(text), lambda p: ~F.exists("rules", lambda r: _overlaps(r, p))
                      & ~p["clean"] & model.accepts(p["features"]))
    return found.withColumn("added", F.array_distinct(F.transform(chosen, lambda p: F.struct(
        p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end")))))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each of ``spans`` (``kind, start, end``) replaced by its
    kind in brackets, such as ``[email]``; of overlapping spans the later ones
    only extend what goes."""
    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        kept = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(fresh, F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.concat(state["parts"], F.array(kept, mark)).alias("parts"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    done = F.aggregate(ordered, start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
