"""Lexicon-and-rules sentiment scorer for post lines.

The scorer gives each line a compound score in [-1, 1]:

1. Lowercase the line, split it at spaces and drop empty tokens. A token's *word* is the token
   without leading and trailing ``. , ! ? ; : " ( )``.
2. Valence ``v`` is the lexicon valence of the token, else of its word, else 0.
3. Each booster or dampener among the previous three words adds ``sign(v) * weight * scale``
   with scale 1, 0.95, 0.9 for distance 1, 2, 3.
4. Each negator among the previous three words multiplies ``v`` by its weight (-0.74).
5. With a word ``but`` in the line, valences before its first occurrence are halved and those after
   it multiplied by 1.5.
6. ``s = round(sum(v), 6)``; then ``s += sign(s) * 0.292`` per ``!`` in the line, at most four.
7. ``compound = round(s / sqrt(s^2 + 15), 4)``, halves away from zero. No tokens scores 0.

Everything except the lexicon lookup is line-local and runs as JVM array expressions
(:func:`with_token_context`). The lookup has two forms that give equal scores:

* tables – :func:`score_lines`: explode tokens, join the lexicon twice
  (token, then word) and regroup per line with one partially aggregated shuffle;
* streams – :func:`score_lines_stream`: a stateless Arrow-batched pandas UDF looks valences up in a
  broadcast dictionary, because a stream cannot regroup tokens and then aggregate again.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.sources.tables import ScoringRules, lexicon_entries

# Scale of a booster or dampener one, two and three words before the scored word.
MODIFIER_SCALE = (1.0, 0.95, 0.9)
# Factors applied before and after the first "but" of a line.
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
# Emphasis added per "!" (at most four) and the normalization constant of the compound score.
EXCLAMATION_BOOST = 0.292
EXCLAMATION_CAP = 4
NORMALIZATION_ALPHA = 15.0

# Characters stripped from both ends of a token to get its word.
WORD_EDGE_CHARS = '.,!?;:"()'
_EDGE_RE = r'^[.,!?;:"()]+|[.,!?;:"()]+$'

def _map_literal(d: dict[str, float]) -> Column | None:
    if not d:
        return None
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(float(v))) for k, v in sorted(d.items())))


def _lookup(words: Column, d: dict[str, float], default: float) -> Column:
    m = _map_literal(d)
    if m is None:
        return F.transform(words, lambda w: F.lit(default))
    return F.transform(words, lambda w: F.coalesce(F.try_element_at(m, w), F.lit(default)))


def _shift(arr: str, n: Column, d: int, fill: float) -> Column:
    """The array moved right by ``d`` places, filled with ``fill``: element i holds element i-d."""
    return F.concat(
        F.array_repeat(F.lit(fill), F.least(F.lit(d), n)),
        F.slice(F.col(arr), 1, F.greatest(n - d, F.lit(0))),
    )


def with_token_context(df: DataFrame, line_col: str, rules: ScoringRules) -> DataFrame:
    """Add ``_ctx`` (per-token word and rule factors) and ``_excl`` (capped '!' count) to lines.

    Every factor of the scorer that does not depend on the valence is computed here, per line, so
    that the lexicon lookup is the only per-token work left.
    """
    lowered = F.lower(F.col(line_col))
    out = df.withColumn("_toks", F.filter(F.split(lowered, " ", -1), lambda t: t != ""))
    out = out.withColumn("_words", F.transform("_toks", lambda t: F.btrim(t, F.lit(WORD_EDGE_CHARS))))
    out = out.withColumn("_n", F.size("_toks"))
    out = out.withColumn("_modw", _lookup(F.col("_words"), rules.modifiers, 0.0))
    out = out.withColumn("_negw", _lookup(F.col("_words"), rules.negators, 1.0))
    n = F.col("_n")
    out = out.select(
        "*",
        *[_shift("_modw", n, d, 0.0).alias(f"_m{d}") for d in (1, 2, 3)],
        *[_shift("_negw", n, d, 1.0).alias(f"_g{d}") for d in (1, 2, 3)],
        F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>")).alias("_idx"),
        F.array_repeat(F.array_position("_words", "but").cast("int"), n).alias("_butpos"),
    )
    zipped = F.arrays_zip("_toks", "_words", "_m1", "_m2", "_m3", "_g1", "_g2", "_g3", "_idx", "_butpos")
    s1, s2, s3 = MODIFIER_SCALE

    def ctx(z: Column) -> Column:
        but = z["_butpos"]
        i = z["_idx"]
        butf = (
            F.when(but == 0, F.lit(1.0))
            .when(i < but, F.lit(BUT_BEFORE))
            .when(i > but, F.lit(BUT_AFTER))
            .otherwise(F.lit(1.0))
        )
        return F.struct(
            z["_toks"].alias("token"),
            z["_words"].alias("word"),
            (z["_m1"] * s1 + z["_m2"] * s2 + z["_m3"] * s3).alias("boost"),
            (z["_g1"] * z["_g2"] * z["_g3"]).alias("negf"),
            butf.alias("butf"),
        )

    out = out.withColumn("_ctx", F.transform(zipped, ctx))
    out = out.withColumn("_excl", F.least(F.length(lowered) - F.length(F.replace(lowered, F.lit("!"), F.lit(""))),
                                          F.lit(EXCLAMATION_CAP)))
    return out.drop("_toks", "_words", "_n", "_modw", "_negw", "_m1", "_m2", "_m3", "_g1", "_g2", "_g3", "_idx",
                    "_butpos")


def token_value(v: Column, boost: Column, negf: Column, butf: Column) -> Column:
    """Contribution of one token once its valence is known."""
    return (v + F.signum(v) * boost) * negf * butf


def compound_from_sum(total: Column, excl: Column) -> Column:
    """Final compound score from the summed valences and the capped '!' count."""
    s = F.round(F.coalesce(total, F.lit(0.0)), 6)
    s = s + F.signum(s) * F.lit(EXCLAMATION_BOOST) * excl
    return F.round(s / F.sqrt(s * s + F.lit(NORMALIZATION_ALPHA)), 4)


def _shift_words(col: str, n: Column, d: int) -> Column:
    """Element i holds word i-d of the line (null for the first d tokens)."""
    return F.concat(
        F.array_repeat(F.lit(None).cast("string"), F.least(F.lit(d), n)),
        F.slice(F.col(col), 1, F.greatest(n - d, F.lit(0))),
    )


def _weight(d: dict[str, float], word: Column, default: float) -> Column:
    m = _map_literal(d)
    return F.lit(default) if m is None else F.coalesce(F.try_element_at(m, word), F.lit(default))


def score_lines(lines: DataFrame, lexicon: DataFrame, rules: ScoringRules, line_col: str = "line",
                keep_line: bool = False) -> DataFrame:
    """Add ``compound`` to every row of ``lines`` (table form).

    Each input row is one line; identical rows stay separate. Plan: per line, the tokens, their
    words and the words one, two and three places back are zipped into one array (built-in array
    functions, linear in the line length) -> explode to one row per token -> rule factors as plain
    column expressions -> two joins with the lexicon (token, then word; broadcast as long as Spark finds it small) -> partial
    sum per line (map side, so the shuffle carries one row per line) -> final sum and compound. The
    line text itself is dropped once its tokens exist (unless ``keep_line``), so neither the exploded
    tokens nor the shuffle carry it.

    Tokens are regrouped by the line's own columns plus two hashes of its text, never by a position
    based id, so a task retried after an executor loss produces the same keys. Rows identical in all
    of these merge in that group; the score depends only on the text, so the group's sum is divided
    by its multiplicity and the rows are emitted again that many times.
    """
    keep = [c for c in lines.columns if keep_line or c != line_col]
    tok = lexicon_values(lines, lexicon, rules, line_col, keep)
    # Tokens without an entry add nothing; the first row of each copy of a line stays, to count the copies.
    first = F.coalesce("_i", F.lit(0)) == 0
    tok = tok.where(first | F.col("_entry").isNotNull())
    # Grouping keys only (no first() over strings) keep this a hash aggregation with a map-side partial sum.
    agg = tok.groupBy(*keep, "_lh1", "_lh2", "_n", "_excl").agg(F.sum("_vf").alias("_s"), F.count_if(first).alias("_copies"))
    copies = F.col("_copies").cast("int")
    scored = agg.select(*keep, compound_from_sum(F.col("_s") / copies, F.col("_excl")).alias("compound"),
                        copies.alias("_copies"))
    repeated = scored.select(*keep, "compound", F.explode(F.array_repeat(F.lit(1), F.col("_copies"))).alias("_c"))
    return repeated.drop("_c")


def lexicon_values(lines: DataFrame, lexicon: DataFrame, rules: ScoringRules, line_col: str, keep: list[str]) -> DataFrame:
    """One row per token (one for a line without any) with what it adds to its line's sum, ``_vf``.

    ``_entry`` is the lexicon entry that matched, null for none. The columns ``keep`` stay; ``_lh1`` and
    ``_lh2`` are hashes of the line, ``_n`` its number of tokens and ``_excl`` its capped number of '!'.
    """
    lowered = F.lower(F.col(line_col))
    df = lines.withColumn("_lh1", F.xxhash64(F.col(line_col))).withColumn("_lh2", F.hash(F.col(line_col)))
    df = df.withColumn("_toks", F.array_remove(F.split(lowered, " ", -1), ""))
    df = df.withColumn("_words", F.transform("_toks", lambda t: F.btrim(t, F.lit(WORD_EDGE_CHARS))))
    n = F.size("_toks")
    df = df.select(
        *keep, "_lh1", "_lh2", "_toks", "_words", n.alias("_n"),
        *[_shift_words("_words", n, d).alias(f"_w{d}") for d in (1, 2, 3)],
        F.array_position("_words", "but").cast("int").alias("_but"),
        F.least(F.length(lowered) - F.length(F.replace(lowered, F.lit("!"), F.lit(""))),
                F.lit(EXCLAMATION_CAP)).alias("_excl"),
    )
    tok = df.select(*keep, "_lh1", "_lh2", "_n", "_but", "_excl",
                    F.posexplode_outer(F.arrays_zip("_toks", "_words", "_w1", "_w2", "_w3")).alias("_i", "_t"))
    tok = tok.select(*keep, "_lh1", "_lh2", "_n", "_but", "_excl", "_i", F.col("_t._toks").alias("token"),
                     F.col("_t._words").alias("word"), *[F.col(f"_t._w{d}").alias(f"_w{d}") for d in (1, 2, 3)])
    lex = lexicon_entries(lexicon)
    by_token = lex.select(F.col("token").alias("_lt"), F.col("valence").alias("_vt"))
    by_word = lex.select(F.col("token").alias("_lw"), F.col("valence").alias("_vw"))
    tok = tok.join(by_token, tok["token"] == by_token["_lt"], "left").join(
        by_word, tok["word"] == by_word["_lw"], "left"
    )
    s1, s2, s3 = MODIFIER_SCALE
    w = [F.col(f"_w{d}") for d in (1, 2, 3)]
    boost = (_weight(rules.modifiers, w[0], 0.0) * s1 + _weight(rules.modifiers, w[1], 0.0) * s2
             + _weight(rules.modifiers, w[2], 0.0) * s3)
    negf = _weight(rules.negators, w[0], 1.0) * _weight(rules.negators, w[1], 1.0) * _weight(rules.negators, w[2], 1.0)
    pos = F.col("_i") + 1
    butf = (F.when(F.col("_but") == 0, F.lit(1.0)).when(pos < F.col("_but"), F.lit(BUT_BEFORE))
            .when(pos > F.col("_but"), F.lit(BUT_AFTER)).otherwise(F.lit(1.0)))
    v = F.coalesce(F.col("_vt"), F.col("_vw"), F.lit(0.0))
    # Most tokens have no valence, so the words before them are only looked up for the others.
    return tok.withColumns({"_vf": F.when(v != 0, token_value(v, boost, negf, butf)).otherwise(F.lit(0.0)),
                            "_entry": F.coalesce("_lt", "_lw")})


def lexicon_dict(lexicon: DataFrame) -> dict[str, float]:
    """The lexicon as a dictionary for the stream form; each Python worker must be able to hold it."""
    return {r["token"]: float(r["valence"]) for r in lexicon_entries(lexicon).collect()}


def valence_udf(spark, lexicon: dict[str, float]):
    """Pandas UDF ``(tokens, words) -> valences``: token, else word, else 0, per array element."""
    shared = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def valences(tokens: pd.Series, words: pd.Series) -> pd.Series:
        lex = shared.value
        toks = [a if a is not None else np.array([], dtype=object) for a in tokens]
        wrds = [a if a is not None else np.array([], dtype=object) for a in words]
        lengths = np.fromiter((len(a) for a in toks), dtype=np.int64, count=len(toks))
        if lengths.sum() == 0:
            return pd.Series([np.array([], dtype=np.float64) for _ in toks])
        flat_t = pd.Series(np.concatenate(toks))
        flat_w = pd.Series(np.concatenate(wrds))
        vals = flat_t.map(lex).fillna(flat_w.map(lex)).fillna(0.0).to_numpy(dtype=np.float64)
        return pd.Series(np.split(vals, np.cumsum(lengths)[:-1]))

    return valences


def score_lines_stream(lines: DataFrame, lexicon: dict[str, float], rules: ScoringRules,
                       line_col: str = "line") -> DataFrame:
    """Add ``compound`` to every row of ``lines`` without any aggregation (stream form)."""
    keep = lines.columns
    df = with_token_context(lines, line_col, rules)
    df = df.withColumn("_vals", valence_udf(lines.sparkSession, lexicon)(F.col("_ctx.token"), F.col("_ctx.word")))
    contrib = F.zip_with("_vals", "_ctx", lambda v, c: token_value(v, c["boost"], c["negf"], c["butf"]))
    total = F.aggregate(contrib, F.lit(0.0), lambda acc, x: acc + x)
    return df.select(*keep, compound_from_sum(total, F.col("_excl")).alias("compound"))


def polarity(compound: Column, threshold: float = 0.0) -> Column:
    """Positive above the threshold, Negative below its negative, Neutral otherwise (exactly 0 by default)."""
    return (
        F.when(compound > threshold, F.lit("Positive"))
        .when(compound < -threshold, F.lit("Negative"))
        .otherwise(F.lit("Neutral"))
    )


# ---------------------------------------------------------------------------------------------
# The scoring rules as DuckDB SQL, for expected-result queries that state what the scoring jobs return.


def scored_lines_sql(lower) -> str:
    """CTEs turning ``score_input(line_id, line)`` into ``line_scores(line_id, compound)``.

    ``lower`` maps a SQL expression to its Spark-equivalent lowercase expression.
    """
    mods = "(SELECT word, weight FROM sentiment_rules WHERE kind IN ('booster', 'dampener'))"
    negs = "(SELECT word, weight FROM sentiment_rules WHERE kind = 'negator')"
    s1, s2, s3 = MODIFIER_SCALE
    return f"""sc_tok AS (
  SELECT line_id, toks, words, coalesce(list_position(words, 'but'), 0) AS butpos
  FROM (SELECT line_id, toks,
               list_transform(toks, lambda t: regexp_replace(t, '{_EDGE_RE}', '', 'g')) AS words
        FROM (SELECT line_id, list_filter(string_split({lower('line')}, ' '), lambda t: t <> '') AS toks
              FROM score_input))),
sc_each AS (
  SELECT line_id, words, butpos, unnest(toks) AS tok, unnest(words) AS word, generate_subscripts(toks, 1) AS i
  FROM sc_tok),
sc_val AS (
  SELECT e.line_id, e.i, e.butpos, coalesce(lt.valence, lw.valence, 0.0) AS v,
         (CASE WHEN e.i > 1 THEN coalesce(m1.weight, 0) ELSE 0 END) * {s1}
         + (CASE WHEN e.i > 2 THEN coalesce(m2.weight, 0) ELSE 0 END) * {s2}
         + (CASE WHEN e.i > 3 THEN coalesce(m3.weight, 0) ELSE 0 END) * {s3} AS boost,
         (CASE WHEN e.i > 1 THEN coalesce(n1.weight, 1) ELSE 1 END)
         * (CASE WHEN e.i > 2 THEN coalesce(n2.weight, 1) ELSE 1 END)
         * (CASE WHEN e.i > 3 THEN coalesce(n3.weight, 1) ELSE 1 END) AS negf
  FROM sc_each e
  LEFT JOIN lexicon lt ON lt.token = e.tok
  LEFT JOIN lexicon lw ON lw.token = e.word
  LEFT JOIN {mods} m1 ON e.i > 1 AND m1.word = e.words[e.i - 1]
  LEFT JOIN {mods} m2 ON e.i > 2 AND m2.word = e.words[e.i - 2]
  LEFT JOIN {mods} m3 ON e.i > 3 AND m3.word = e.words[e.i - 3]
  LEFT JOIN {negs} n1 ON e.i > 1 AND n1.word = e.words[e.i - 1]
  LEFT JOIN {negs} n2 ON e.i > 2 AND n2.word = e.words[e.i - 2]
  LEFT JOIN {negs} n3 ON e.i > 3 AND n3.word = e.words[e.i - 3]),
sc_sum AS (
  SELECT line_id,
         sum((v + sign(v) * boost) * negf * CASE WHEN butpos = 0 THEN 1.0 WHEN i < butpos THEN {BUT_BEFORE}
                                                  WHEN i > butpos THEN {BUT_AFTER} ELSE 1.0 END) AS s
  FROM sc_val GROUP BY line_id),
sc_round AS (
  SELECT si.line_id,
         CAST(round(CAST(coalesce(ss.s, 0.0) AS DECIMAL(38, 12)), 6) AS DOUBLE) AS s1,
         least(length(si.line) - length(replace(si.line, '!', '')), {EXCLAMATION_CAP}) AS excl
  FROM score_input si LEFT JOIN sc_sum ss USING (line_id)),
line_scores AS (
  SELECT line_id,
         CAST(round(CAST(s2 / sqrt(s2 * s2 + {NORMALIZATION_ALPHA}) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS compound
  FROM (SELECT line_id, s1 + sign(s1) * {EXCLAMATION_BOOST} * excl AS s2 FROM sc_round))"""
