import random

from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.llm.frames import file_row
from millrace.llm.lines import dedupe_lines, near_lines
from tests.llm.rows import documents, odd_texts, sentence


def alike(a, b):
    one, other = ({line[i : i + 5] for i in range(len(line))} for line in (a, b))
    return len(one & other) / len(one | other) >= 0.8


def test_the_first_line_stays_of_each_group(spark):
    rng = random.Random(1)
    lines = []
    for _ in range(80):
        words = sentence(rng, rng.randrange(10, 120), 4000).split(" ")
        lines.append(" ".join(words))
        for _ in range(rng.randrange(5)):
            copy = list(words)
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(99)}"
            lines.append(" ".join(copy))
    rng.shuffle(lines)
    group = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            if group[i] != group[j] and alike(lines[i], lines[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
    rows = dedupe_lines(documents(spark, texts)).toPandas().sort_values("doc_id")
    kept = [line for text in rows["text"] for line in text.split("\n") if line]
    first = [line for i, line in enumerate(lines) if group[i] == i]
    assert set(first) <= set(kept)
    assert len(kept) - len(first) <= 0.03 * (len(lines) - len(first))  # banding may miss a few


def test_lines_without_spaces_are_judged_whole(spark):
    rng = random.Random(3)
    letters = lambda alphabet, n: "".join(rng.choice(alphabet) for _ in range(n))
    latin, han = "abcdefghijklmnopqrstuvwxyz/", [chr(c) for c in range(0x4E00, 0x5200)]
    apart = [f"https://www.{letters(latin, 30)}" for _ in range(20)] + ["今天我们在这里一起讨论关于" + letters(han, 30) for _ in range(20)]
    apart += [f"same first field\t{letters(latin, 40)}".replace(" ", "_") for _ in range(20)]
    long = [letters(latin, 120) for _ in range(20)] + [letters(han, 120) for _ in range(20)]
    near = [line[:60] + "#" + line[61:] for line in long]
    rows = dedupe_lines(documents(spark, apart + long + near)).toPandas().sort_values("doc_id")
    assert rows["text"].tolist() == apart + long + [""] * len(near)


def test_odd_rows_and_order(spark):
    texts = odd_texts() + ["first line here\n\nsecond line there\n", "second line there\nthird", "all different words stand in this", None]
    frame = documents(spark, texts)
    rows = dedupe_lines(frame)
    assert rows.columns == frame.columns
    found = rows.toPandas().sort_values("doc_id")["text"].tolist()
    assert found[:5] == [None, "", " \n\t ", "one", ""]
    assert found[5:] == texts[5:10] + ["third", *texts[11:]]
    assert dedupe_lines(documents(spark, [])).count() == 0


def test_near_copies_among_many_lines_of_one_template(spark):
    rng = random.Random(7)
    shared = sentence(rng, 24, 4000).split()
    own = lambda: f"v{rng.randrange(10**6)}y"

    def filled():
        words = list(shared)
        for place in (3, 8, 13, 18, 23, 28):
            words.insert(place, own())
        return words

    lines = [filled() for _ in range(6000)]
    planted = []
    for words in lines[:100]:
        copy = list(words)
        copy[rng.choice([3, 8, 13])] = own()
        planted.append(copy)
    texts = [" ".join(words) for words in lines + planted]
    assert not any(alike(texts[i], texts[i + 1]) for i in range(200))  # lines of the template alone are not alike
    assert all(alike(texts[i], texts[6000 + i]) for i in range(100))
    rows = dedupe_lines(documents(spark, texts)).toPandas().sort_values("doc_id")["text"].tolist()
    assert rows[:6000] == texts[:6000]
    assert rows[6000:] == [""] * 100


def test_near_copies_are_found_with_other_lines_between_them(spark):
    rng = random.Random(11)
    own = lambda: f"v{rng.randrange(10**6)}y"
    planted = []
    for _ in range(30):
        shared = sentence(rng, 16, 4000).split()
        for _ in range(20):
            words = list(shared)
            for place in (2, 6, 10, 14):
                words.insert(place, own())
            planted.append((" ".join(words), " ".join([*words[:2], own(), *words[3:]])))
    assert all(alike(*pair) for pair in planted)
    lines = spark.createDataFrame([(line,) for pair in planted for line in pair], "line string")
    lines = lines.select(F.xxhash64("line").alias("hash"), "line")
    hashes = {r["line"]: r["hash"] for r in lines.collect()}
    roots = {r["node"]: r["root"] for r in connected_components(near_lines(lines, 0.8, 8, 1_000_000)).collect()}
    joined = sum(hashes[a] in roots and roots[hashes[a]] == roots.get(hashes[b]) for a, b in planted)
    assert joined >= 0.975 * len(planted)


def test_no_near_copy_is_missed_among_lines_that_share_bands(spark):
    rng = random.Random(19)
    own = lambda: f"v{rng.randrange(10**6)}y"
    planted = []
    for _ in range(25):
        shared = sentence(rng, 16, 4000).split()
        for _ in range(24):
            words = list(shared)
            for place in (2, 6, 10, 14):
                words.insert(place, own())
            planted.append((" ".join(words), " ".join([*words[:2], own(), *words[3:]])))
    assert all(alike(*pair) for pair in planted)
    lines = spark.createDataFrame([(line,) for pair in planted for line in pair], "line string")
    lines = lines.select(F.xxhash64("line").alias("hash"), "line")
    hashes = {r["line"]: r["hash"] for r in lines.collect()}
    roots = {r["node"]: r["root"] for r in connected_components(near_lines(lines, 0.8, 12, 1_000_000)).collect()}
    assert [pair for pair in planted if roots.get(hashes[pair[0]], 0) != roots.get(hashes[pair[1]], 1)] == []


def test_blank_lines_with_carriage_returns_stay(spark):
    texts = ["first line here\r\n\r\nsecond line there\r\n", "third one says more\r\n\r\n\t\r\nfourth and last of them\r\n"]
    assert sorted(r["text"] for r in dedupe_lines(documents(spark, texts)).collect()) == texts


def test_repeated_rows_keep_one_copy(spark):
    rows = dedupe_lines(documents(spark, ["some line\nother things"] * 50, [3] * 50)).toPandas()
    assert sorted(rows["text"])[-1] == "some line\nother things" and (rows["text"] == "").sum() == 49


def test_rows_keep_their_keys_however_files_are_split(spark, tmp_path):
    rng = random.Random(2)
    shared = [sentence(rng, 12, 4000) for _ in range(20)]
    texts = [f"{sentence(rng, 12, 4000)}\n{rng.choice(shared)}" for _ in range(400)]
    documents(spark, texts).repartition(5).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    keys = docs.select("doc_id", file_row(docs).alias("key")).collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        assert sorted(keys) == sorted(docs.select("doc_id", file_row(docs).alias("key")).collect())
        result = dedupe_lines(docs, row_key=file_row(docs))  # its last reading has other splits
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = {r["doc_id"]: r["text"].split("\n") for r in result.collect()}
    assert len({r["key"] for r in keys}) == len(found) == 400
    assert all(found[i][0] == text.split("\n")[0] for i, text in enumerate(texts))
    assert sorted(line for kept in found.values() for line in kept[1:]) == sorted(set(t.split("\n")[1] for t in texts))
