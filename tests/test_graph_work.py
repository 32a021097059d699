"""What a graph algorithm asks of the query that gives its edges."""

from pyspark.sql import functions as F

from soundledger.operators.graph import weighted_pagerank


def test_edges_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def note(node):
        seen.add(1)
        return node

    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 4), (1, 3, 2)], "src long, dst long, weight long")
    ranks = weighted_pagerank(edges.withColumn("src", F.udf(note, "long").asNondeterministic()("src"))).collect()
    assert len(ranks) == 3 and seen.value == 3
