"""Rule-based lexicon sentiment (valence-aware scoring of raw review text).

Rules, after Hutto and Gilbert's valence-aware scorer (ICWSM 2014):

* Tokens are the whitespace-split text with outer ASCII punctuation removed,
  unless the token is one of the lexicon's emoticons; they are matched to
  the lexicon in lower case.
* A word token of valence v scores v, plus ``caps_boost`` in v's direction
  when the token is all capitals and the text also has lower-case letters.
* Each booster (dampener) among the three preceding tokens adds (subtracts)
  ``booster`` in v's direction, weighted 1, 0.95, 0.9 by distance; each
  negator there multiplies the score by ``negation``.
* With a token ``but``, scores before the first one count half and scores
  after it one and a half.
* s is the sum of scores; when s is not 0, each ``!`` (at most four) adds
  ``exclamation`` in s's direction. compound = s / sqrt(s^2 + alpha).
* Shares: a positive score adds score + 1 to the positive mass, a negative
  one |score| + 1 to the negative mass, every other token 1 to the neutral
  mass; each mass is divided by the total.

Two plans compute the same result. The inline plan keeps each review's
tokens in one row and reads neighbours by index with higher-order
functions, so it needs no shuffle; the lexicon travels inside the
expression and is therefore size-checked first. The joined plan explodes
tokens, joins the lexicon and regroups by review; it serves lexicons too
large to inline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsight.functions.labels import compound_label
from revsight.functions.text import split_ws
from revsight.functions.sql import sql_double_list, sql_in, sql_map
from revsight.sources.lookups import LookupTooLarge, collect_bounded

# Tunable constants of the scorer, with the published defaults.
@dataclass(frozen=True)
class LexiconRules:
    booster: float = 0.293
    distance_weights: tuple = (1.0, 0.95, 0.9)
    negation: float = -0.74
    caps_boost: float = 0.733
    but_before: float = 0.5
    but_after: float = 1.5
    exclamation: float = 0.292
    max_exclamations: int = 4
    alpha: float = 15.0
    pos_threshold: float = 0.05
    neg_threshold: float = -0.05


DEFAULT_RULES = LexiconRules()

# Largest lexicon carried inside the expression of the inline plan.
MAX_INLINE_LEXICON = 200_000

SCORE_COLUMNS = ["lexicon_neg", "lexicon_neu", "lexicon_pos", "lexicon_compound",
                 "lexicon_prediction"]

_ASCII_PUNCT = r"\p{Punct}"
_STRIP = f"^{_ASCII_PUNCT}+|{_ASCII_PUNCT}+$"


@dataclass(frozen=True)
class Lexicon:
    """A lexicon collected for inlining: valences and modifier word sets."""
    valence: dict
    boosters: list
    dampeners: list
    negators: list
    emoticons: list

    @staticmethod
    def from_table(df: DataFrame, limit: int = MAX_INLINE_LEXICON) -> "Lexicon":
        rows = collect_bounded(df.select("token", "valence", "kind"), limit)
        valence, boosters, dampeners, negators, emoticons = {}, [], [], [], []
        for token, val, kind in rows:
            if token is None:
                continue
            key = token.lower()
            if kind == "word" and val is not None:
                valence.setdefault(key, float(val))
                if not key.isalpha():
                    emoticons.append(key)
            elif kind == "booster":
                boosters.append(key)
            elif kind == "dampener":
                dampeners.append(key)
            elif kind == "negator":
                negators.append(key)
        return Lexicon(valence, sorted(set(boosters)), sorted(set(dampeners)),
                       sorted(set(negators)), sorted(set(emoticons)))


def _in(x: Column, words: list) -> Column:
    return x.isin(*words) if words else F.lit(False)


def _tokens(text: Column, emoticons: list) -> Column:
    """Whitespace tokens with outer punctuation stripped (emoticons kept)."""
    return F.transform(split_ws(text), lambda t: F.when(_in(F.lower(t), emoticons), t)
                       .otherwise(F.regexp_replace(t, _STRIP, "")))


def _summarise(df: DataFrame, scores: str, text: str, rules: LexiconRules) -> DataFrame:
    """Compound, shares and label from an array column of per-token scores.
    The masses are materialised once, then combined."""
    masses = df.withColumns({
        "_lx_s": F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x),
        "_lx_pm": F.aggregate(F.filter(scores, lambda x: x > 0), F.lit(0.0),
                              lambda a, x: a + x + 1),
        "_lx_nm": F.aggregate(F.filter(scores, lambda x: x < 0), F.lit(0.0),
                              lambda a, x: a + F.abs(x) + 1),
        "_lx_neu": F.size(F.filter(scores, lambda x: x == 0)).cast("double"),
        "_lx_bangs": F.least(F.regexp_count(text, F.lit("!")), F.lit(rules.max_exclamations))})
    s = F.col("_lx_s")
    s = F.when(s != 0, s + F.signum(s) * F.col("_lx_bangs") * rules.exclamation).otherwise(s)
    staged = masses.withColumns({
        "lexicon_compound": F.round(s / F.sqrt(s * s + rules.alpha), 4),
        "_lx_total": F.col("_lx_pm") + F.col("_lx_nm") + F.col("_lx_neu")})
    total = F.col("_lx_total")

    def share(m):
        return F.when(total > 0, F.round(F.col(m) / total, 3)).otherwise(F.lit(0.0))

    out = staged.withColumns({
        "lexicon_neg": share("_lx_nm"), "lexicon_neu": share("_lx_neu"),
        "lexicon_pos": share("_lx_pm"),
        "lexicon_prediction": compound_label("lexicon_compound", rules.pos_threshold,
                                             rules.neg_threshold)})
    cols = [c for c in out.columns if c not in SCORE_COLUMNS] + SCORE_COLUMNS
    return out.select(*cols).drop("_lx_s", "_lx_pm", "_lx_nm", "_lx_neu", "_lx_bangs", "_lx_total")


def with_lexicon_scores(df: DataFrame, text, lexicon: Lexicon,
                        rules: LexiconRules = DEFAULT_RULES) -> DataFrame:
    """Add the score columns, computed inside each row.

    Per-review arrays are materialised as columns first (tokens, lower-case
    tokens, kind codes, valences), so the per-token lambdas read them by
    index instead of recomputing whole-array expressions.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = list(lexicon.valence.keys())
    staged = df.withColumn("_lx_text", text)
    staged = staged.withColumn("_lx_toks", _tokens(F.col("_lx_text"), lexicon.emoticons))
    staged = staged.withColumns({
        "_lx_low": F.transform("_lx_toks", lambda t: F.lower(t)),
        "_lx_lower": F.col("_lx_text").rlike(r"\p{Ll}")})
    vmap = sql_map(words, sql_double_list(lexicon.valence[w] for w in words))
    staged = staged.withColumns({
        "_lx_v": F.expr(f"transform(_lx_low, t -> CASE WHEN {sql_in('t', words)} "
                        f"THEN element_at({vmap}, t) END)"),
        # kind code per token: 2 booster, 3 dampener, 4 negator, 0 other
        "_lx_k": F.expr(f"transform(_lx_low, t -> CASE WHEN {sql_in('t', lexicon.boosters)} THEN 2 "
                        f"WHEN {sql_in('t', lexicon.dampeners)} THEN 3 "
                        f"WHEN {sql_in('t', lexicon.negators)} THEN 4 ELSE 0 END)"),
        # 0-based position of the first 'but'; -1 when absent
        "_lx_but": F.array_position("_lx_low", "but") - 1})
    r = rules
    boosts = " + ".join(
        f"CASE get(_lx_k, i - {d}) WHEN 2 THEN {r.booster * w!r}D WHEN 3 THEN {-r.booster * w!r}D "
        f"ELSE 0D END" for d, w in enumerate(r.distance_weights, start=1))
    negators = " + ".join(f"CASE WHEN get(_lx_k, i - {d}) = 4 THEN 1 ELSE 0 END"
                          for d in range(1, len(r.distance_weights) + 1))
    # per token: valence, capitals boost, boosters/dampeners in the valence's
    # direction, negators, then the 'but' weighting; 0 for non-words
    score = f"""transform(_lx_v, (v, i) -> CASE WHEN v IS NULL THEN 0D ELSE
        (v + CASE WHEN _lx_lower AND upper(get(_lx_toks, i)) = get(_lx_toks, i)
                       AND lower(get(_lx_toks, i)) <> get(_lx_toks, i)
                  THEN {r.caps_boost!r}D * signum(v) ELSE 0D END
           + ({boosts}) * signum(v))
        * power({r.negation!r}D, {negators})
        * CASE WHEN _lx_but < 0 THEN 1D WHEN i < _lx_but THEN {r.but_before!r}D
               WHEN i > _lx_but THEN {r.but_after!r}D ELSE 1D END END)"""
    staged = staged.withColumn("_lx_scores", F.expr(score))
    out = _summarise(staged, "_lx_scores", "_lx_text", rules)
    return out.drop("_lx_text", "_lx_toks", "_lx_low", "_lx_v", "_lx_k", "_lx_lower",
                    "_lx_but", "_lx_scores")


def lexicon_scores(df: DataFrame, lexicon_table: DataFrame, text: str = "text",
                   rules: LexiconRules = DEFAULT_RULES, key: str = "row_no") -> DataFrame:
    """Add the five lexicon score columns to every row with non-null text.

    Uses the inline plan when the lexicon fits the bound, else the joined
    plan (which needs a unique ``key`` column).
    """
    try:
        lex = Lexicon.from_table(lexicon_table)
    except LookupTooLarge:
        return lexicon_scores_joined(df, lexicon_table, text=text, rules=rules, key=key)
    return with_lexicon_scores(df.where(F.col(text).isNotNull()), text, lex, rules)


def lexicon_scores_joined(df: DataFrame, lexicon_table: DataFrame, text: str = "text",
                          rules: LexiconRules = DEFAULT_RULES, key: str = "row_no") -> DataFrame:
    """The same scores through explode, join and regroup.

    Only tokens that match the lexicon (and one header row per review)
    cross the shuffle; context within three positions is read with range
    window frames over token positions.
    """
    lex = (lexicon_table.where(F.col("token").isNotNull())
           .select(F.lower("token").alias("lt"), "kind", "valence")
           .dropDuplicates(["lt"]))
    emo = lex.where((F.col("kind") == "word") & ~F.col("lt").rlike(r"^\p{L}+$")).select("lt")
    base = df.where(F.col(text).isNotNull())
    raw = base.select(key, F.col(text).alias("_text"),
                      F.posexplode_outer(split_ws(F.col(text))).alias("pos", "raw"))
    raw = raw.join(emo.withColumnRenamed("lt", "_emo"), F.lower(raw["raw"]) == F.col("_emo"), "left")
    tok = raw.withColumn("t", F.when(F.col("_emo").isNotNull(), F.col("raw"))
                         .otherwise(F.regexp_replace("raw", _STRIP, ""))).drop("_emo")
    matched = tok.join(lex, F.lower(tok["t"]) == lex["lt"], "inner")
    header = base.select(
        key, F.lit(-1).alias("pos"), F.lit(None).cast("string").alias("t"),
        F.lit(None).cast("string").alias("kind"), F.lit(None).cast("double").alias("valence"),
        F.size(split_ws(F.col(text))).alias("n_tok"),
        F.array_position(F.transform(split_ws(F.col(text)),
                                     lambda t: F.lower(F.regexp_replace(t, _STRIP, ""))), "but")
         .alias("but_pos"),
        F.col(text).rlike(r"\p{Ll}").alias("has_lower"),
        F.least(F.regexp_count(F.col(text), F.lit("!")), F.lit(rules.max_exclamations)).alias("bangs"))
    rows = matched.select(key, "pos", "t", "kind", "valence",
                          F.lit(None).cast("int").alias("n_tok"),
                          F.lit(None).cast("int").alias("but_pos"),
                          F.lit(None).cast("boolean").alias("has_lower"),
                          F.lit(None).cast("int").alias("bangs")).unionByName(header)
    w = Window.partitionBy(key)
    wo = w.orderBy("pos")
    rows = rows.withColumn("has_lower", F.max("has_lower").over(w)) \
               .withColumn("but_pos", F.max("but_pos").over(w))
    boost = F.lit(0.0)
    negs = F.lit(0)
    for d, wgt in enumerate(rules.distance_weights, start=1):
        frame = wo.rangeBetween(-d, -d)
        boost = boost + F.coalesce(F.sum(F.when(F.col("kind") == "booster", rules.booster * wgt)
                                          .when(F.col("kind") == "dampener", -rules.booster * wgt))
                                    .over(frame), F.lit(0.0))
        negs = negs + F.coalesce(F.count(F.when(F.col("kind") == "negator", 1)).over(frame), F.lit(0))
    v = F.col("valence")
    sgn = F.signum(v)
    caps = (F.upper("t") == F.col("t")) & (F.lower("t") != F.col("t"))
    v = v + F.when(caps & F.col("has_lower"), F.lit(rules.caps_boost) * sgn).otherwise(0.0)
    v = (v + boost * sgn) * F.pow(F.lit(rules.negation), negs)
    but0 = F.col("but_pos") - 1
    v = v * (F.when(but0 < 0, 1.0).when(F.col("pos") < but0, rules.but_before)
              .when(F.col("pos") > but0, rules.but_after).otherwise(1.0))
    scored = rows.withColumn("score", F.when(F.col("kind") == "word", F.coalesce(v, F.lit(0.0))))
    per = scored.groupBy(key).agg(
        F.sum("score").alias("s"),
        F.sum(F.when(F.col("score") > 0, F.col("score") + 1)).alias("pm"),
        F.sum(F.when(F.col("score") < 0, F.abs("score") + 1)).alias("nm"),
        F.count(F.when(F.col("score") != 0, 1)).alias("n_nonzero"),
        F.max("n_tok").alias("n_tok"), F.max("bangs").alias("bangs"))
    s = F.coalesce(F.col("s"), F.lit(0.0))
    s = F.when(s != 0, s + F.signum(s) * F.col("bangs") * rules.exclamation).otherwise(s)
    compound = F.round(s / F.sqrt(s * s + rules.alpha), 4)
    pm = F.coalesce("pm", F.lit(0.0))
    nm = F.coalesce("nm", F.lit(0.0))
    neu = (F.col("n_tok") - F.col("n_nonzero")).cast("double")
    total = pm + nm + neu

    def share(m):
        return F.when(total > 0, F.round(m / total, 3)).otherwise(F.lit(0.0))

    scores = per.select(key, share(nm).alias("lexicon_neg"), share(neu).alias("lexicon_neu"),
                        share(pm).alias("lexicon_pos"), compound.alias("lexicon_compound"),
                        compound_label(compound, rules.pos_threshold, rules.neg_threshold)
                        .alias("lexicon_prediction"))
    return base.join(scores, key, "inner")
