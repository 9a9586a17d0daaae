"""The heavy-key join gives exactly the rows of the plain join."""

from helpers import bag

from tripleslice.operators.skew import hot_keys, split_hot_join


def test_split_hot_join_matches_plain_join(spark):
    big = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(999, None)],
                                "id long, key string")
    other = spark.createDataFrame([("hot", 1), ("hot", 2), ("k0", 3), ("k3", 4), ("zz", 5)], "key string, v long")
    assert "hot" in hot_keys(big, "key", 0.1)
    for how in ("inner", "left_semi", "left_anti"):
        plain = big.join(other, "key", how) if how != "inner" else big.join(other, "key", "inner").select("id", "key", "v")
        split = split_hot_join(big, other, "key", "key", how, support=0.1)
        if how == "inner":
            split = split.select("id", "key", "v")
        assert bag(split) == bag(plain.select(*split.columns))
