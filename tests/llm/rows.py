"""Documents made up for the tests: ordinary prose and awkward rows."""

import random

SCHEMA = "doc_id bigint, text string, fingerprint string, id string"


def sentence(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(words))


def documents(spark, texts, ids=None):
    """Texts as a table whose other columns carry names that operators use inside."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "other", "other") for i, t in zip(ids, texts)], SCHEMA)


def odd_texts() -> list[str | None]:
    return [None, "", " \n\t ", "one", "one", "Ünï çödé 漢字 \U0001f600", "a  b\n  c ", "\x00 \x1c x   y", "word " * 30_000]
