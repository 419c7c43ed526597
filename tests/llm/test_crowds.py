"""Test block assignment for a large near-duplicate cluster that spans many home subtrees."""

from starlex.llm import jaccard_join


def test_block_assignment_avoids_per_tree_join_fanout(spark, monkeypatch):
    join_row_counts = []
    original_lookup = jaccard_join.lookup

    def lookup_spy(df, table, *on, **options):
        result = original_lookup(df, table, *on, **options)
        if on == ("subtree",):
            join_row_counts.append(result.count())
        return result

    monkeypatch.setattr(jaccard_join, "lookup", lookup_spy)
    nodes = spark.range(110).selectExpr(
        "id AS node", "id AS digest", "9 AS bytes", "1 AS copies"
    )
    home_subtrees = nodes.selectExpr("node", "node % 10 AS subtree")
    shared_subtrees = nodes.filter("node >= 10").selectExpr(
        "node", "explode(sequence(10, 29)) AS subtree"
    )
    subtrees = home_subtrees.union(shared_subtrees)
    assignments = (
        jaccard_join._assign_blocks(subtrees, nodes, 1 << 20)
        .select("node", "home")
        .collect()
    )
    assert sorted(assignments) == [
        (n, h) for n in range(110) for h in range(10) if n >= 10 or n == h
    ]
    assert max(join_row_counts) == subtrees.count()
