import random

from corpus_pipeline import STAGES, known_language, run
from tests.llm.rows import sentence

SCHEMA = "doc_id bigint, text string, lang string, id string, hash bigint, row int"


def test_each_stage_drops_only_what_it_should(spark, tmp_path):
    rng = random.Random(1)
    clean = [sentence(rng, rng.randrange(40, 300), 5000) for _ in range(30)]
    leak = sentence(rng, 40, 5000)
    texts = clean + [None, "", "123 456", clean[0], f"{sentence(rng, 50, 5000)}\n{leak}"]
    rows = [(i if i else None, t, "xx", "other", 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        left[name] = docs.count()
        if number < len(STAGES) - 1:
            assert docs.schema.simpleString() == spark.read.parquet(f"{tmp_path}/documents.parquet").schema.simpleString()
    assert [left[name] for name, _ in STAGES[:4]] == [32, 32, 32, 31]
    assert docs.where("doc_id is null or doc_id < 34").select("doc_id").distinct().count() == 31
    assert run(spark, str(tmp_path)).count() == left["training_sequences"]


def test_documents_without_labels_stay(spark, tmp_path):
    texts = ["some words", "漢字", None, "", "123 456"]
    rows = [(i, t, None, "other", 1, 2) for i, t in enumerate(texts)]
    kept = known_language(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1]


def test_an_unlabelled_corpus_passes_all_stages(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 60, 5000), None, "other", 1, 2) for i in range(10)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert run(spark, str(tmp_path)).count() > 0


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert run(spark, str(tmp_path)).count() == 0
