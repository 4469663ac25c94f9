"""Streams whose earlier results later input completes or corrects."""

import datetime as dt
import random

import pytest

from millrace.streaming import tail

PIECES = "chunk_id bigint, file_name string, data string"


@pytest.mark.parametrize("seed", [1, 2])
def test_lines_of_growing_files_for_any_cutting(spark, tmp_path, seed):
    rng = random.Random(seed)
    # Made-up log text with carriage returns, empty lines and an unfinished end.
    texts = {"a.log": "one\ntwo\r\n\n  é three\n" * 9 + "open", "b.log": "x" * 300 + "\nlast\n", "c.log": "never finished"}
    pieces = []
    for name, text in texts.items():
        while text:
            size = rng.choice([0, 1, 2, 7, 40])
            pieces.append((name, text[:size]))
            text = text[size:]
    order = sorted(range(len(pieces)), key=lambda i: (rng.random(), i))
    queues = {name: [p for p in pieces if p[0] == name] for name in texts}  # files interleave, each keeps its order
    rows = [(i, *queues[pieces[k][0]].pop(0)) for i, k in enumerate(order)]
    folders = [str(tmp_path / n) for n in ("lines", "state", "checkpoint")]
    arrived, third = str(tmp_path / "in"), len(rows) // 3
    for start in (0, third, 2 * third, len(rows)):  # the stream stops and starts again each time; some pieces come twice
        some = rows[max(start - 3, 0) : start + third] if start < 2 * third else rows[start - 3 :]
        spark.createDataFrame(some + some[:2], PIECES).write.mode("append").parquet(arrived)
        tail.follow(spark.readStream.schema(PIECES).parquet(arrived), *folders)
    found = sorted(tuple(r) for r in tail.read_lines(spark, folders[0]).collect())
    assert found == sorted((n, i, line) for n, t in texts.items() for i, line in enumerate(t.split("\n")[:-1], 1))


def test_a_repeated_batch_delivers_nothing_twice(spark, tmp_path):
    state = spark.createDataFrame([("a", 5, 2, "be")], tail.STATE)
    pieces = spark.createDataFrame([(5, "a", "old\n"), (6, "a", "gun\nnext"), (7, "b", "")], PIECES)
    lines, after = tail.finish_lines(pieces, state)
    assert [tuple(r) for r in lines.collect()] == [("a", 3, "begun")]
    assert sorted(tuple(r) for r in after.collect()) == [("a", 6, 3, "next"), ("b", 7, 0, "")]
    assert tail.finish_lines(pieces, after)[0].count() == 0
