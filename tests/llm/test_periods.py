import random

import pytest

from millrace.llm.periods import periodic_runs
from tests.llm.rows import documents, odd_texts


def brute(words, least):
    """Compare all words with those of every lag; the smallest lag of a stretch is its period."""
    runs = {}
    for lag in range(1, len(words) // 2 + 1):
        at = 0
        while at + lag < len(words):
            start = at
            while at + lag < len(words) and words[at] == words[at + lag]:
                at += 1
            if at > start and at + lag - start >= max(least, 2 * lag):
                runs.setdefault((start, at + lag - start), lag)
            at += 1
    return sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [12, 5, 30])
def test_matches_comparing_every_lag(spark, least):
    rng = random.Random(least)
    texts = [t for t in odd_texts() if len(t or "") < 1000]
    for _ in range(150):
        letters, words = "abcdefgh"[: rng.choice([1, 2, 3, 8])], []
        for _ in range(rng.randrange(8)):
            words += [rng.choice(letters) for _ in range(rng.randrange(1, 25))] * rng.randrange(1, 6)
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    rows = periodic_runs(documents(spark, texts), least_words=least).orderBy("id").collect()
    for text, row in zip(texts, rows, strict=True):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute(words, least)
        assert list(zip(row.starts, row.lengths, row.periods)) == runs
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert (row.n_words, row.collapsed) == (len(words), " ".join(w for i, w in enumerate(words) if i not in dropped))
    assert sum(len(r.starts) for r in rows) > 50


def test_long_loops_repeated_rows_and_no_rows(spark):
    texts = ["word " * 30_000, "word " * 30_000, ("a " * 5000 + "b ") * 4]
    rows = periodic_runs(documents(spark, texts, [1, 1, None])).collect()
    assert [r.periods for r in rows] == [[1], [1], [1, 5001, 1, 1, 1]]
    assert [r.collapsed for r in rows] == ["word", "word", "a b"]
    assert periodic_runs(documents(spark, [])).count() == 0
