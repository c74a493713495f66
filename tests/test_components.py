import pytest

from trendlens.operators import components


@pytest.mark.parametrize("few", [components.FEW, 3])
def test_paths_stars_and_loops(spark, monkeypatch, few):
    """A path in mixed order, a star whose hub is dealt out in parts if few neighbours are enough for that, and loops."""
    monkeypatch.setattr(components, "FEW", few)
    path = [(i * 37 % 101, (i + 1) * 37 % 101) for i in range(100)]
    star = [(500, 501 + i) if i % 2 else (501 + i, 500) for i in range(200)]
    edges = spark.createDataFrame([*path, *star, (300, 300), (200, 201), (201, 200)], "u long, v long")
    found = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(1, 101), 0), **dict.fromkeys(range(501, 701), 500), 201: 200}
    assert components.connected_components(edges.limit(0)).count() == 0
