import random

import numpy as np
import xxhash

from millrace.llm.components import connected_components
from millrace.llm.simhash import close_pairs, fingerprint, fingerprint_links, simhash_groups
from tests.llm.rows import documents, odd_texts, sentence


def components(n, links):
    """Smallest reachable number of each of n nodes, by plain search."""
    near = {i: {i} for i in range(n)}
    for i, j in links:
        near[i].add(j)
        near[j].add(i)
    found = {}
    for i in range(n):
        if i not in found:
            todo = [i]
            while todo:
                if (x := todo.pop()) not in found:
                    found[x] = i
                    todo += near[x]
    return [found[i] for i in range(n)]


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(g, seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(3)
    texts = odd_texts()
    for _ in range(40):
        words = sentence(rng, rng.randrange(3, 400)).split(" ")
        for _ in range(rng.randrange(1, 5)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = rng.choice(["Changed", "ÉTÉ"])
    prints = [plain_fingerprint(t) for t in texts]
    n = len(texts)
    links = [(i, j) for i in range(n) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    rows = simhash_groups(documents(spark, texts)).toPandas().sort_values("id")
    assert [int(x) & (1 << 64) - 1 for x in rows["fingerprint"]] == prints
    assert rows["component_id"].tolist() == components(n, links)


def test_blocks_lose_no_link(spark):
    rng = random.Random(4)
    values = []
    for _ in range(150):
        values.append(rng.getrandbits(64))
        for _ in range(rng.randrange(4)):
            values.append(values[-1] ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(1, 7))) % (1 << 64))
    values = sorted({v % (1 << 64) for v in values})
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    roots = connected_components(fingerprint_links(frame, 4, block_rows=32)).toPandas()
    root = dict(zip(roots["node"], roots["root"]))
    links = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 4]
    want = components(len(values), links)
    groups = {}
    for v, w in zip(signed, want):
        groups.setdefault(w, set()).add(root.get(v, v))
    assert all(len(g) == 1 for g in groups.values())
    assert len({min(g) for g in groups.values()}) == len(groups)


def test_trie_finds_each_close_pair():
    rng = np.random.default_rng(0)
    a = np.unique(rng.integers(0, 1 << 63, 500).astype(np.uint64) >> np.uint64(40))
    found = set()
    close_pairs(a, a, 3, lambda i, j: found.update(zip(i.tolist(), j.tolist())), at_once=100)
    want = np.nonzero(np.bitwise_count(a[:, None] ^ a[None, :]) <= 3)
    assert found == set(zip(want[0].tolist(), want[1].tolist()))


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = simhash_groups(documents(spark, ["a b", "a b", "a b", None], [5, 5, None, None])).toPandas()
    assert rows["component_id"].fillna(-1).tolist().count(5) == 3
    assert simhash_groups(documents(spark, [])).count() == 0
    assert fingerprint("x " * 3, 4) == plain_fingerprint("x x x")


def test_components_of_a_long_chain(spark):
    chain = list(range(40))
    random.Random(0).shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:]), (100, 101), (7, 7), (None, 3)], "a int, b int")
    rows = connected_components(links).toPandas()
    assert dict(zip(rows["node"], rows["root"])) == {i: 0 for i in range(40)} | {100: 100, 101: 100}
