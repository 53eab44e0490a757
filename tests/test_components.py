"""Connected components on a chain longer than any fixed number of passes, a star and loops."""

from incidentlab.operators.components import connected_components


def test_long_chain_and_star(spark):
    links = [(i + 1, i) for i in range(100, 400)] + [(900, 900 + i) for i in range(1, 50)] + [(5, 5), (None, 7), (950, 949)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 401)}, **{i: 900 for i in range(900, 951)}}
