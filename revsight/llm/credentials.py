"""Secrets that were left in texts.

Assignments of passwords and tokens, access key ids and long hexadecimal runs
are reported wherever they stand. Weaker hints are common in harmless text: an
account name, an opaque string, the address of a service. They are reported
only where the parts of a credential stand together, which a join of nearby
positions finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsight.llm.spans import match_spans
from revsight.llm.staging import staged

ASSIGN, ACCESS, HEX = KINDS = ("assign", "access", "hex")
ASSIGN_PATTERN = (r"(?i:password|passwd|secret|token|api_?key)[\x22']?\x20*[:=]\x20*[\x22']?([A-Za-z0-9+/_.=-]+)")
ACCESS_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_PATTERN = r"(?<![0-9a-f])[0-9a-f]{24,}"

# the parts of a credential; each pattern alone proves nothing
IDENTIFIER, SECRET, ENDPOINT = "identifier", "opaque", "endpoint"
WEAK_PATTERNS = {
    IDENTIFIER: r"(?i:\b(?:user(?:_?name)?|login|account|client_?id|access_?key(?:_?id)?))[\x22']?\x20?[:=]\x20?"
                r"[\x22']?[A-Za-z0-9_.@-]{3,}+",
    SECRET: r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]{0,40}[0-9])(?=[a-z0-9+/_-]{0,40}[A-Z])(?=[A-Z0-9+/_-]{0,40}[a-z])"
            r"[A-Za-z0-9+/_-]{16,}+={0,2}",
    ENDPOINT: r"\b[a-z][a-z0-9+]{1,15}+(?::[a-z]{1,15}+)?://[^\s\x22'<>]++|"
              r"(?i:\b(?:host|server|endpoint)(?:_?name)?)\x20?[:=]\x20?[\x22']?[A-Za-z0-9_.:-]{3,}+",
}
WEAK_HINTS = {IDENTIFIER: (":", "="), SECRET: (), ENDPOINT: ("://", "=", ":")}
SPAN = "struct<start:int,end:int,kind:string>"


def _spans(matches: Column, kind: str) -> Column:
    return F.transform(matches, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                   F.lit(kind).alias("kind")))


def strong_spans(text: Column) -> Column:
    """``(start, end, kind)`` of what is a secret by its form, by start and then
    kind (assign, access, hex)."""
    assigned = F.filter(match_spans(text, ASSIGN_PATTERN, ":", "="),
                        lambda s: F.length(F.regexp_extract(s["match"], ASSIGN_PATTERN, 1)) >= 6)
    found = F.concat(_spans(assigned, ASSIGN), _spans(match_spans(text, ACCESS_PATTERN, "AKIA"), ACCESS),
                     _spans(match_spans(text, HEX_PATTERN), HEX))

    def key(span: Column) -> Column:
        place = F.when(span["kind"] == ASSIGN, 0).when(span["kind"] == ACCESS, 1).otherwise(2)
        return F.struct(span["start"].alias("start"), place.alias("place"), span.alias("span"))

    return F.transform(F.array_sort(F.transform(found, key)), lambda k: k["span"])


def weak_spans(text: Column) -> Column:
    return F.concat(*(_spans(match_spans(text, pattern, *WEAK_HINTS[part]), part)
                      for part, pattern in WEAK_PATTERNS.items()))


def linked_parts(parts: DataFrame, scope: int) -> DataFrame:
    """Those of ``parts`` (``row, start, end, role, weak``) that are weak and
    stand in one text within ``scope`` code points of complementary parts: a
    secret near an identifier, an identifier near a secret, an endpoint near
    both.

    Positions fall into bins as wide as the scope. Each part stands in all bins
    from its start to its end and meets those that its scope touches, so the
    join is one of equal keys.
    """
    placed = parts.withColumn("bin", F.explode(F.sequence(
        F.expr(f"(start - {scope}) div {scope} - 1"), F.expr(f"(end + {scope}) div {scope}"))))
    spots = (parts.select("row", "role", F.col("start").alias("from"), F.col("end").alias("to"))
             .withColumn("bin", F.explode(F.sequence(F.expr(f"from div {scope}"), F.expr(f"to div {scope}")))))

    def near(rows: DataFrame, role: str) -> DataFrame:
        other = spots.where(F.col("role") == role).drop("role")
        close = F.expr(f"from < end + {scope} AND start < to + {scope}")
        same = (rows["row"] == other["row"]) & (rows["bin"] == other["bin"])
        return rows.join(other, same & close, "left_semi")

    weak = placed.where("weak")
    by_secret = near(weak.where(F.col("role") != SECRET), SECRET)
    endpoints = by_secret.where(F.col("role") == ENDPOINT).select("row", "start", "end", "role").distinct()
    again = endpoints.withColumn("bin", F.explode(F.sequence(
        F.expr(f"(start - {scope}) div {scope} - 1"), F.expr(f"(end + {scope}) div {scope}"))))
    return (near(weak.where(F.col("role") == SECRET), IDENTIFIER).select("row", "start", "end", "role")
            .unionByName(by_secret.where(F.col("role") == IDENTIFIER).select("row", "start", "end", "role"))
            .unionByName(near(again, IDENTIFIER).select("row", "start", "end", "role"))
            .distinct())


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Secrets in each text of ``docs`` (``doc_id, text``; other columns are
    ignored): returns ``doc_id``, ``strong`` and ``linked``, arrays of
    ``start, end, kind`` in the order of positions (code points, end exclusive).

    ``strong`` holds what is a secret by its form, ``linked`` the weaker parts of
    credentials within ``scope`` of each other that ``strong`` doesn't cover.
    Strong finds count as parts too: access keys as identifiers, the others as
    secrets. Each row has its own result, also for null or repeated ids; a null
    text has no secrets.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = staged(docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                               strong_spans(text).alias("strong"), weak_spans(text).alias("weak")), "secret-spans")
    held = F.filter("weak", lambda w: ~F.exists("strong", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    strong = F.transform("strong", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.when(s["kind"] == ACCESS, IDENTIFIER).otherwise(SECRET).alias("role"), F.lit(False).alias("weak")))
    weak = F.transform(held, lambda w: F.struct(
        w["start"].alias("start"), w["end"].alias("end"), w["kind"].alias("role"), F.lit(True).alias("weak")))
    parts = (found.where(F.size("weak") > 0)
             .select("row", F.inline(F.concat(strong, weak))))
    linked = (linked_parts(parts, scope).groupBy("row")
              .agg(F.array_sort(F.collect_list(F.struct("start", "end", F.col("role").alias("kind")))).alias("linked")))
    return (found.join(linked, "row", "left")
            .select("doc_id", "strong", F.coalesce("linked", F.array().cast(f"array<{SPAN}>")).alias("linked")))
