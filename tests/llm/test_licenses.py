import random
import re

from millrace.llm.licenses import PHRASES, scan_licenses
from tests.llm.rows import documents, odd_texts


def plain_places(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), found


def test_phrases_match_plain_search(spark):
    rng = random.Random(2)
    parts = ["CC", "by", "general", "Public", "license", "all", "rights", "reserved", "é", "K"]
    texts = odd_texts() + ["".join(rng.choice(parts) + rng.choice([" ", "-", ". ", ""]) for _ in range(60)) for _ in range(80)]
    rows = scan_licenses(documents(spark, texts)).toPandas().sort_values("id")
    for text, row in zip(texts, rows.itertuples()):
        n, found = plain_places(text)
        assert (row.n_words, row.n_base) == (n, len(found))
        assert row.base_labels == ",".join(sorted({label for _, label in found}))
        if found:
            assert (row.first_word, row.last_word) == (min(found)[0], max(found)[0])
        else:
            assert row.first_word != row.first_word or row.first_word is None


def test_short_notices_are_found_in_their_common_wordings(spark):
    texts = [f"This code is {how} under the MIT License." for how in ("licensed", "distributed", "released", "available")]
    texts += ["Licensed under the terms of the MIT license", "They met under the bridge at MIT, without a license"]
    rows = scan_licenses(documents(spark, texts)).toPandas().sort_values("id")
    assert rows["labels"].tolist() == ["mit"] * 5 + [""]


def test_repeated_or_disordered_words_are_no_notice(spark):
    texts = ["under the sea under the sun under the moon", "the mit license was not what he was under", "mit license the mit under the"]
    texts += ["under the " * 5000, "under the new mit license"]
    rows = scan_licenses(documents(spark, texts)).toPandas().sort_values("id")
    assert rows["labels"].tolist() == [""] * 5 and rows["score"].max() == 0


def test_notices_are_found_with_changed_words(spark):
    notice = "Permission is hereby granted, free of charge, to any person {} obtaining a copy of this software"
    texts = [notice.format(""), notice.format("or body"), "Permission is granted to any person", "free software"]
    rows = scan_licenses(documents(spark, texts, [1, 1, None, 3])).toPandas()
    assert sorted(rows["labels"]) == ["", "", "mit", "mit"]
    assert rows["score"].between(0, 1).all()
    assert scan_licenses(documents(spark, [])).count() == 0
