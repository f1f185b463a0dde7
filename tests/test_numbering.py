import random

from idgraph.operators.numbering import dense_rank_within, number_keys


def test_numbers_are_gap_free_and_ordered(spark):
    rnd = random.Random(3)
    keys = [rnd.choice(["", " a", "a", "B", "b", "é", "z" * 3]) + str(rnd.randrange(50)) for _ in range(2000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    got = {r["k"]: r["n"] for r in number_keys(df, ["k"], "n").collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(set(keys), key=lambda s: s.encode()))}
    assert got == expected


def test_rank_within_partitions(spark):
    df = spark.createDataFrame([("r1", 5), ("r1", 3), ("r1", 5), ("r2", 9), ("r2", 1)], "p string, v int")
    got = sorted(tuple(r) for r in dense_rank_within(df, ["p"], ["v"], "n").collect())
    assert got == [("r1", 3, 1), ("r1", 5, 2), ("r1", 5, 2), ("r2", 1, 1), ("r2", 9, 2)]
