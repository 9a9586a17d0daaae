"""Small helpers shared by the tests."""


def triples_df(spark, rows):
    return spark.createDataFrame(rows, "subject string, predicate string, object string")


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
