import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from millrace.llm.packing import fullest, pack
from millrace.llm.tokens import Encoder
from tests.llm.rows import documents, odd_texts, sentence

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_words_give_the_ids_of_the_whole_text(whole):
    rng = random.Random(5)
    encode = Encoder(RANKS, most_words=20)
    texts = [t for t in odd_texts() if t] + ["  x", "x  ", "it's 10% off!\n\n  def f(x):\n    return x", " 　 a"]
    texts += ["a <|endoftext|> b", "a<|endoftext|>  b", "<|endoftext|><|endoftext|>", "<|endoftext", "x\n<|endoftext|>\n y"]
    texts += ["".join(rng.choice("ab ,.\n\t '1é ") for _ in range(60)) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole(text), text[:80]


def test_every_token_is_placed_once(spark, whole):
    rng = random.Random(1)
    texts = odd_texts() + [sentence(rng, rng.randrange(1, 1200)) for _ in range(60)]
    rows = pack(documents(spark, texts), RANKS, capacity=256, with_ids=True).toPandas()
    for doc, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own["ids"]])
        assert ids.tolist() == (whole(texts[doc]) if texts[doc] else []) + [2]
        assert own["start"].tolist() == [0, *np.cumsum(own["length"])[:-1]]
        assert (own["length"].iloc[1:] == 256).all()
        assert own["ids_crc32"].tolist() == [crc32(x) for x in own["ids"]]
    assert rows["doc_id"].nunique() == len(texts)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]]
        assert own["length"].sum() <= 256
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 256) + 1


def test_repeated_ids_and_no_documents(spark):
    rows = pack(documents(spark, ["same text"] * 5, [7, 7, 7, None, None]), RANKS).toPandas()
    assert len(rows) == 5 and rows["offset"].nunique() == 5
    assert pack(documents(spark, []), RANKS).count() == 0


def test_fullest_matches_trying_all_combinations():
    rng = random.Random(2)
    for _ in range(300):
        pieces = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))]
        counts = np.bincount(pieces, minlength=41)
        rest = sorted(pieces)[:-1]
        sums = {0}
        for p in rest:
            sums |= {s + p for s in sums}
        best = max(s for s in sums if s + max(pieces) <= 40) + max(pieces)
        chosen = fullest(counts, 40)
        assert sum(chosen) == best
        assert (np.bincount(chosen, minlength=41) <= counts).all()
