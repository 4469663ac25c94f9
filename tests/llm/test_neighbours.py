import numpy as np

from millrace.llm.neighbours import MultiIndex, nearest, thinned

SCHEMA = "vec_id bigint, embedding array<float>, row string, v string"


def brute(ids, data, query, k):
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    score = unit @ unit[query]
    score[query] = -2
    return ids[np.lexsort((ids, -score.round(12)))[:k]]


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(0)
    data = rng.normal(size=(3000, 48)).astype(np.float32)
    ids = rng.permutation(3000)
    frame = spark.createDataFrame([(int(i), v.tolist(), "", "") for i, v in zip(ids, data)], SCHEMA)
    rows = nearest(frame, "id % 20 = 0", block_rows=700, query_rows=40).toPandas()
    hits = 0
    for query, own in rows.groupby("query_id"):
        assert own.sort_values("rank")["rank"].tolist() == [1, 2, 3, 4, 5]
        assert own.sort_values("rank")["score"].is_monotonic_decreasing
        hits += len(set(own["id"]) & set(brute(ids, data.astype(float), np.nonzero(ids == query)[0][0], 5)))
    assert rows["query_id"].nunique() == 150
    assert hits / 750 >= 0.9


def test_equal_odd_and_few_vectors(spark):
    nan = float("nan")
    rows = [(i, [1.0, 2.0], "", "") for i in range(30)] + [
        (100, [2.0, 1.0], "", ""), (101, None, "", ""), (102, [0.0, 0.0], "", ""), (103, [nan, 1.0], "", ""),
        (104, [1.0, None], "", ""), (105, [float("inf"), 1.0], "", ""), (106, [], "", ""), (107, [1.0], "", ""),
    ]
    found = nearest(spark.createDataFrame(rows, SCHEMA), "id in (0, 3, 100, 102)").toPandas().sort_values(["query_id", "rank"])
    near = found.groupby("query_id")["id"].apply(list).to_dict()
    assert near == {0: [1, 2, 3, 4, 5], 3: [0, 1, 2, 4, 5], 100: [0, 1, 2, 3, 4]}
    few = nearest(spark.createDataFrame(rows[30:31] + rows[:2], SCHEMA), "id = 100").toPandas()
    assert sorted(few["id"]) == [0, 1]
    assert nearest(spark.createDataFrame(rows[30:31], SCHEMA), "true").count() == 0
    assert nearest(spark.createDataFrame([], SCHEMA), "true").count() == 0


def test_probing_finds_every_code_within_the_radius():
    codes = np.random.default_rng(1).integers(0, 1 << 63, 2000).astype(np.uint64)
    index = MultiIndex(codes)
    for code in codes[:20]:
        want = np.nonzero(np.bitwise_count(codes ^ code) <= 25)[0]
        assert index.within(code, 25).tolist() == want.tolist()


def test_the_driver_gets_no_more_rows_from_a_larger_table(spark):
    for count in (1500, 20_000, 200_000):
        assert min(count, 1600) <= thinned(spark.range(count).toDF("row"), count, 1000).count() <= 3500
