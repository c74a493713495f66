import random

from trendlens.functions.sentiment import lexicon_dict, score_lines, score_lines_stream

from tests.helpers import LEXICON, RULES, brute_score, lexicon_df

# Lines with scores worked out by hand from the scoring rules and the small test lexicon.
WORKED = [
    ("Ferrari is great", 0.6124),
    ("FERRARI IS GREAT", 0.6124),
    ("Leclerc and Sainz on track", 0.0),
    ("Hamilton vs Verstappen is terrible", -0.6124),
    ("Bottas is not good", -0.357),
    ("#RedBullRacing is very good!", 0.5551),
    ("Perez is good but bad", -0.4588),
    ("Sainz good bad!", 0.0),
    ("coconut :)", 0.4588),
    ("Red Bull is great", 0.6124),
    ("", 0.0),
    ("   ", 0.0),
]


def _lines(spark, lines):
    return spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "id long, line string")


def test_worked_examples_both_forms(spark):
    df = _lines(spark, [t for t, _ in WORKED] + [WORKED[0][0]])
    table = {r.id: r.compound for r in score_lines(df, lexicon_df(spark), RULES).collect()}
    stream = {r.id: r.compound for r in score_lines_stream(df, lexicon_dict(lexicon_df(spark)), RULES).collect()}
    for i, (_, want) in enumerate(WORKED):
        assert table[i] == want, (i, table[i])
        assert stream[i] == want, (i, stream[i])
    assert table[len(WORKED)] == WORKED[0][1]


def test_generated_lines_match_plain_rules(spark):
    rng = random.Random(7)
    vocab = list(LEXICON) + ["very", "slightly", "not", "never", "but", "but,", "GOOD!", "(bad)", "x", "", "!!",
                             "Great.", "\"love\"", "not,", "very..."]
    lines = [" ".join(rng.choice(vocab) for _ in range(rng.randint(0, 14))) for _ in range(400)]
    df = _lines(spark, lines)
    table = {r.id: r.compound for r in score_lines(df, lexicon_df(spark), RULES).collect()}
    stream = {r.id: r.compound for r in score_lines_stream(df, lexicon_dict(lexicon_df(spark)), RULES).collect()}
    for i, line in enumerate(lines):
        want = brute_score(line)
        assert table[i] == want, (line, table[i], want)
        assert stream[i] == want, (line, stream[i], want)
        assert -1.0 <= want <= 1.0


def test_identical_lines_stay_separate(spark):
    df = spark.createDataFrame([(1, "great"), (1, "great"), (1, "bad")], "id long, line string")
    out = score_lines(df, lexicon_df(spark), RULES).collect()
    assert sorted(r.compound for r in out) == sorted([brute_score("great")] * 2 + [brute_score("bad")])
