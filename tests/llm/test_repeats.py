import random
from collections import Counter

import pytest

from millrace.llm.repeats import remove_repeats
from tests.llm.rows import documents, odd_texts, sentence


def brute(texts, window):
    """Count every window of words in plain Python and drop the words of those seen twice."""
    words = [(t or "").encode().split() for t in texts]
    runs = [[tuple(w[i : i + window]) for i in range(len(w) - window + 1)] for w in words]
    seen = Counter(r for own in runs for r in own)
    out = []
    for own, w in zip(runs, words):
        gone = {i + k for i, r in enumerate(own) if seen[r] > 1 for k in range(window)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


@pytest.mark.parametrize(("window", "sizes"), [(35, {}), (6, {"chunk_bytes": 3000, "bucket_hashes": 200}), (7, {"chunk_bytes": 900})])
def test_matches_counting_all_windows(spark, window, sizes):
    rng = random.Random(window)
    shared = [sentence(rng, rng.randrange(window - 3, window * 3)) for _ in range(12)]
    texts = odd_texts() + ["a b c d e f " * 12, sentence(rng, window), ""]
    for _ in range(90):
        parts = [sentence(rng, rng.randrange(0, 2 * window)) for _ in range(4)]
        parts += rng.sample(shared, rng.randrange(0, 3))
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts))
    texts += texts[-5:]
    rows = remove_repeats(documents(spark, texts), window=window, **sizes).toPandas().sort_values("id")
    got = list(rows[["n_words", "n_removed", "kept"]].itertuples(index=False, name=None))
    assert got == brute(texts, window)
    assert 0 < rows["n_removed"].sum() < rows["n_words"].sum()


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = sentence(random.Random(0), 50)
    rows = remove_repeats(documents(spark, [text] * 4, [1, 1, None, None])).toPandas()
    assert rows["n_removed"].tolist() == [50] * 4
    assert remove_repeats(documents(spark, [])).count() == 0
