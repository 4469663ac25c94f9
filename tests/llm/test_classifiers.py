import os
import random
import tracemalloc

import numpy as np
from pyspark.sql.classic.dataframe import DataFrame

from millrace.llm import language, quality
from millrace.llm.queries import document_languages, document_quality
from millrace.llm.training import held_out, labelled_excerpts
from tests.llm.rows import documents, odd_texts

TONGUES = {"aa": ["sol", "mira", "ento", "casa"], "bb": ["zwk", "grosz", "trk", "wny"], "cc": ["é", "çà", "où", "hé"]}


def spoken(rng, tongue, words):
    return " ".join(rng.choice(TONGUES[tongue]) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    known = [(spoken(rng, t, rng.randrange(3, 60)), t) for t in TONGUES for _ in range(60)]
    frame = spark.createDataFrame([*known, (None, "aa"), ("sol", None), ("", "bb")], "text string, lang string")
    network = language.train(frame, rounds=80)
    assert network.labels == ["aa", "bb", "cc"]
    texts = odd_texts() + ["123 !?"] + [spoken(rng, t, rng.randrange(5, 900)) for t in TONGUES for _ in range(20)]
    rows = language.identify(documents(spark, texts), network).toPandas().sort_values("id")
    assert rows["lang_pred"][:3].tolist() == ["und"] * 3 and rows["lang_pred"].iloc[9] == "und"
    assert (rows["lang_pred"][3:9] != "und").all()
    right = rows["lang_pred"][10:].to_numpy() == np.repeat(list(TONGUES), 20)
    assert right.mean() > 0.95
    assert rows["score"].between(0, 1).all()


def test_copies_take_one_place_in_a_sample(spark):
    rows = [(f"text {i}", "aa" if i % 2 else "bb") for i in range(20) for _ in range(200)]
    frame = spark.createDataFrame([*rows, ("text 0", "aa")], "text string, lang string")
    assert sorted(labelled_excerpts(frame, "text", "lang", 21, 50)) == sorted({*rows, ("text 0", "aa")})
    assert len(set(labelled_excerpts(frame, "text", "lang", 10, 50))) == 10


def shuffled_columns(plan):
    """The columns on each side of every join that shuffles its input."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    found = [shuffled_columns(child) for child in children]
    if plan.nodeName().startswith(("SortMergeJoin", "ShuffledHashJoin")):
        names = [[c.output().apply(i).name() for i in range(c.output().size())] for c in children]
        return names + sum(found, [])
    return sum(found, [])


def test_texts_are_not_moved_to_their_labels(spark, monkeypatch):
    texts = documents(spark, [f"text {i % 30}" for i in range(90)] + [None, ""])
    labels = spark.createDataFrame([(i, i % 2 if i < 80 else None) for i in [*range(85), 500]], "doc_id bigint, quality int")
    joined = texts.join(labels, "doc_id")
    assert labelled_excerpts(texts, "text", "quality", 25, 50, labels) == labelled_excerpts(joined, "text", "quality", 25, 50)
    plans, collect = [], DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda df: plans.append(df) or collect(df))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        labelled_excerpts(texts, "text", "quality", 25, 50, labels)
        moved = shuffled_columns(plans[0]._jdf.queryExecution().sparkPlan())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(map(sorted, moved)) == [["h", "id"], ["id", "label"]]


def test_held_out_quality_and_languages(spark):
    """On real tables: learned from three quarters of the labelled documents, judged on the rest."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    found = document_quality(spark, folder).where("held_out").join(labels.dropna(), "doc_id").toPandas()
    order = found.sort_values("score")["quality"].to_numpy()
    good, poor = order.sum(), (1 - order).sum()
    above = (np.cumsum(1 - order) * order).sum() / (good * poor)  # the chance that a good text scores higher than a poor one
    assert above > 0.95
    spoken_in = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").dropna()
    found = document_languages(spark, folder).where("held_out AND lang_pred <> 'und'").join(spoken_in, "doc_id").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string, lang string, quality int")
    rows = language.identify(documents(spark, ["some text"]), language.train(empty)).toPandas()
    assert rows["lang_pred"].tolist() == ["und"]
    assert quality.score(documents(spark, ["some text", None]), quality.train(empty)).count() == 2
    assert language.identify(documents(spark, []), language.train(empty)).count() == 0


def test_recurrent_gradients_match_differences():
    rng = np.random.default_rng(0)
    table, inner = rng.normal(size=(256, 9)), rng.normal(size=(3, 9))
    steps, aim = rng.integers(0, 256, (5, 4)), rng.normal(size=(5, 4, 3))
    loss = lambda: (language.gru(table, inner, steps).astype(float) * aim).sum()
    kept = []
    language.gru(table, inner, steps, kept)
    to_table, to_inner = language.gru_gradients(table, inner, kept, aim)
    for weights, gradient, at in ((table, to_table, (steps[1, 2], 4)), (inner, to_inner, (1, 7)), (inner, to_inner, (2, 0))):
        weights[at] += 1e-3
        above = loss()
        weights[at] -= 2e-3
        assert abs((above - loss()) / 2e-3 - gradient[at]) < 1e-2
        weights[at] += 1e-3


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    good = lambda: spoken(rng, "aa", rng.randrange(5, 900))
    poor = lambda: spoken(rng, "aa", rng.randrange(5, 900)).replace(" ", "!! ").upper()
    known = [(good(), 1) for _ in range(100)] + [(poor(), 0) for _ in range(60)] + [(None, 1), ("x", None)]
    network = quality.train(spark.createDataFrame(known, "text string, quality int"), rounds=60)
    texts = odd_texts() + [good() for _ in range(20)] + [poor() for _ in range(20)]
    rows = quality.score(documents(spark, texts), network).toPandas().sort_values("id")
    assert rows["score"].between(0, 1).all() and len(rows) == len(texts)
    assert (rows["score"][9:29] > 0.7).mean() > 0.9 and (rows["score"][29:] < 0.7).mean() > 0.9


def test_the_end_of_a_long_text_counts():
    network = quality.Network(seed=3)
    text = b"plain words " * 9000
    scores = network.scores([text, text + b"!! LOUD!! " * 3000])
    assert scores[0] != scores[1]


def test_held_out_rows(spark):
    from zlib import crc32

    rows = spark.createDataFrame([(i,) for i in [*range(50), None]], "doc_id bigint").select("doc_id", held_out("doc_id")).collect()
    assert [r[1] for r in rows] == [crc32(str(i).encode()) % 4 == 2 for i in range(50)] + [False]


def test_a_long_text_is_read_in_little_memory():
    network, text = language.Network(["one", "two"]), b"some words " * 50_000
    tracemalloc.start()
    try:
        shares = network.pooled([text, b""])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert shares[0].sum() > 0.999 and shares[1].sum() == 0
    assert peak < 25_000_000


def test_texts_that_are_returned_go_to_python_once(spark):
    docs = documents(spark, ["some words", None, "123"])
    network = language.Network(["one"])
    found = language.identify(docs, network, with_text=True)
    assert [(r["id"], r["text"], r["lang_pred"]) for r in found.orderBy("id").collect()] == [
        (0, "some words", "one"), (1, None, "und"), (2, "123", "und")
    ]
    assert found.columns == ["id", "text", "lang_pred", "score"]
