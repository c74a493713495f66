from trendlens.operators.topics import topic_lines
from trendlens.sources.tables import Topic


def test_lines_are_lowercased_once(spark):
    topics = [Topic("a", "A", 1, ("one", "two", "three")), Topic("b", "B", 2, ("four", "wo"))]
    lines = spark.createDataFrame([(1, "TWO cars"), (2, "nothing"), (3, "Fourth"), (4, "")], "id int, line string")
    found = topic_lines(lines, topics)
    assert sorted((r.id, r.line, r.topics) for r in found.collect()) == [(1, "TWO cars", ["a", "b"]), (3, "Fourth", ["b"])]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("lower(") == 1
