"""Small tables built by the tests, and plain-Python versions of the rules to compare against."""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal

from trendlens.sources.tables import ScoringRules, Topic

WATCH = ["#covid", "#fathersday", "#frenchgp", "#italia", "#nintendo"]

TOPICS = [
    Topic("redbull", "RedBull", 1, ("redbull", "verstappen", "perez", "sp11", "checoperez", "mv33")),
    Topic("ferrari", "Ferrari", 2, ("ferrari", "sainz", "leclerc", "cl16", "cs55")),
    Topic("astonmartin", "AstonMartin", 3, ("astonmartin", "vettel", "stroll", "amf1", "sv5", "ls18")),
    Topic("mercedes", "Mercedes", 4, ("hamilton", "mercedes", "bottas", "vb77", "lh44")),
    Topic("alpine", "Alpine", 5, ("alpine", "renault", "ocon", "alonso", "fa14", "eo31")),
]

# A small test lexicon; the valences are invented for easy arithmetic.
LEXICON = {"good": 2.0, "great": 3.0, "love": 3.0, ":)": 2.0, "slow": -1.0, "bad": -2.0, "terrible": -3.0}
RULES = ScoringRules({"very": 0.293, "slightly": -0.293}, {"not": -0.74, "never": -0.74})


def lexicon_df(spark, lexicon=LEXICON):
    return spark.createDataFrame(sorted(lexicon.items()), "token string, valence double")


def topic_keywords_df(spark, topics=TOPICS):
    return spark.createDataFrame([(t.topic, k) for t in topics for k in t.keywords], "topic string, keyword string")


def lines_of(text: str) -> list[str]:
    return re.split("\r\n|\r|\n", text)


def round_half_up(x: float, digits: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def brute_score(line: str, lexicon=LEXICON, rules: ScoringRules = RULES) -> float:
    """The scoring rules written out directly, one token at a time."""
    toks = [t for t in line.lower().split(" ") if t != ""]
    words = [re.sub(r'^[.,!?;:"()]+|[.,!?;:"()]+$', "", t) for t in toks]
    but = words.index("but") if "but" in words else -1
    total = 0.0
    for i, (tok, word) in enumerate(zip(toks, words)):
        v = lexicon.get(tok, lexicon.get(word, 0.0))
        if v == 0.0:
            continue
        sign = 1.0 if v > 0 else -1.0
        for d, scale in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - d >= 0 and words[i - d] in rules.modifiers:
                v += sign * rules.modifiers[words[i - d]] * scale
        for d in (1, 2, 3):
            if i - d >= 0 and words[i - d] in rules.negators:
                v *= rules.negators[words[i - d]]
        if but >= 0:
            v *= 0.5 if i < but else (1.5 if i > but else 1.0)
        total += v
    s = round_half_up(total, 6)
    bangs = min(line.count("!"), 4)
    if s != 0:
        s += (1 if s > 0 else -1) * 0.292 * bangs
    return round_half_up(s / math.sqrt(s * s + 15.0), 4)
