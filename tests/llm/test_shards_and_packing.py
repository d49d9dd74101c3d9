"""Shards, packed sequences, near-duplicates, top-k search and chat repair against exact restatements."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordbond.llm import chat, maxscore, packing, sharding, simhash
from wordbond.llm.components import component_roots


@pytest.mark.parametrize("total", [1, 2, 3, 7, 64, 1000, 1023])
def test_permutation_and_its_inverse(spark, total):
    rows = spark.range(total).select("id", sharding.permuted(F.col("id"), total, 5).alias("p"))
    rows = rows.select("id", "p", sharding.unpermuted(F.col("p"), total, 5).alias("back")).collect()
    assert sorted(r["p"] for r in rows) == list(range(total))
    assert all(r["back"] == r["id"] for r in rows)


def test_shards_do_not_depend_on_partitions(spark):
    rows = [(i % 50 if i % 3 else None, i % 7, "clash") for i in range(500)]
    df = spark.createDataFrame(rows, "k long, v long, shard string")
    one, other = (sharding.shuffled_shards(df.repartition(n), ["k", "v"], 8, seed=3) for n in (1, 9))
    key = lambda r: (str(r["k"]), r["v"], r["shard"], r["slot"])
    assert sorted(map(key, one.collect())) == sorted(map(key, other.collect()))
    slots = defaultdict(list)
    for r in one.collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffled_shards(df.limit(0), ["k"], 8).count() == 0


ODD_TEXTS = [
    None, "", " ", "a  b", "\n\n x", "a \nb", "a\n b", "don't we'll", "x y z", "tea.\nThe end", "1,2 a1b, ", "日本 語。x", "ab', c", "'s 's",
    "word " * 3000, "tail.\n", "a\tb c",
]


def test_rank_tokenizer_equals_the_library():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    own = packing.RankTokenizer(os.path.join(folder, packing.RANK_FILE))
    for text in [t or "" for t in ODD_TEXTS] * 2:
        assert own.ids(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_packing_keeps_every_id(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*ODD_TEXTS, *ODD_TEXTS])], "doc_id long, text string, start int")
    pieces = packing.packed_pieces(docs.repartition(5), length=64, with_ids=True).collect()
    own = packing.RankTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE))
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4").tobytes())
        assert p["start"] == len(documents[p["doc_id"]]) and p["length"] == len(p["ids"])
        documents[p["doc_id"]] += p["ids"]
    for i, text in enumerate([*ODD_TEXTS, *ODD_TEXTS]):
        assert documents[i] == [*own.ids(text or "").tolist(), packing.END_ID]
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == len(sequences[p["sequence_id"]])
        sequences[p["sequence_id"]] += p["ids"]
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(len(s) == 64 for i, s in sequences.items() if i < len(sequences) - 1)
    assert packing.packed_pieces(docs.limit(0)).count() == 0


def naive_groups(prints, limit=4):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= limit and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    return group


def test_golay_keys_find_every_close_pair():
    rng = np.random.default_rng(4)
    one = rng.integers(-(2**63), 2**63 - 1, 3000)
    other = one.copy()
    for i in range(len(other)):
        for bit in rng.choice(64, i % 5, replace=False):
            other[i] ^= np.uint64(1 << int(bit)).astype(np.int64)
    keys = [defaultdict(set), defaultdict(set)]
    for table, prints in zip(keys, (one, other), strict=True):
        for row, key in zip(*simhash.search_keys(prints), strict=True):
            table[row].add(key)
    assert all(keys[0][i] & keys[1][i] for i in range(len(one)))


def test_near_duplicate_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_SMALL_KEY", 5)
    monkeypatch.setattr(simhash, "_BLOCK", 10)
    words = [f"word{i * 7919 % 1000}" for i in range(300)]
    texts = [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(0, 300, 4)]
    texts += [None, "", " \t", "One two", "one  TWO", *[f"text number {i} about {i * i}" for i in range(40)], *texts[:9]]
    docs = spark.createDataFrame([(i + 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    prints = [simhash.fingerprint(t) for t in texts]
    group, least = naive_groups(prints), {}
    for i, g in enumerate(group):
        least.setdefault(g, i + 3)
    rows = simhash.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i + 3: least[g] for i, g in enumerate(group)}
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {i + 3: f"{p:016x}" for i, p in enumerate(prints)}
    kept = simhash.one_of_each_group(docs.union(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(least.values())
    assert simhash.one_of_each_group(docs.limit(0)).count() == 0


def test_fingerprint_by_definition():
    import xxhash

    text = "The quick brown fox jumps over the lazy dog the quick brown fox"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text) == expected


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(5, 5)]
    roots = {r["node"]: r["root"] for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({roots[i] for i in range(100, 161)}) == 1 and len({roots[i] for i in [7, *range(200, 300)]}) == 1
    assert len(set(roots.values())) == 2


def test_top_inner_products(spark, monkeypatch):
    monkeypatch.setattr(maxscore, "VECTORS_PER_BLOCK", 150)
    monkeypatch.setattr(maxscore, "QUERIES_PER_BLOCK", 20)
    monkeypatch.setattr(maxscore, "_CHUNK", 40)
    rng = np.random.default_rng(8)
    vectors = rng.normal(0, 0.12, (600, 16)).round(2).tolist()
    vectors[10:200] = [vectors[10]] * 190  # a very common vector
    vectors[30], vectors[40], vectors[300], vectors[301] = None, [], [float("nan")] * 16, [None, 1.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    columns = df.select("vec_id", maxscore.scaled_components("embedding").alias("components"))
    found = maxscore.top_inner_products(columns, F.col("vec_id") % 20 == 0, k=20).collect()
    whole = {i: np.floor(64 * np.array(v + [0.0] * (16 - len(v)))) for i, v in enumerate(vectors) if i not in (30, 300, 301)}
    results = defaultdict(list)
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        results[r["query_id"]].append((-r["score"], r["vec_id"]))
    assert set(results) == {i for i in whole if i % 20 == 0}
    for q, rows in results.items():
        assert rows == sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
    assert maxscore.top_inner_products(columns.limit(0), F.lit(True)).count() == 0


def test_pruned_search_multiplies_less():
    rng = np.random.default_rng(9)
    shard = np.floor(rng.normal(0, 8, (6000, 64)))
    order, chunks = maxscore.chunks_of(shard)
    for query in shard[:5]:
        scores = shard @ query
        floor = np.sort(scores)[-20]
        products = 0
        for chunk in chunks[1:]:
            position, score, used = chunk.candidates(query, floor)
            here = order[chunk.first : chunk.first + chunk.postings.shape[1]]
            assert dict(zip(order[position], score, strict=True)) == {i: scores[i] for i in here if scores[i] >= floor}
            assert used < chunk.postings.size  # in every chunk, the first vectors included
            products += used
        assert products < 0.8 * shard.size


def test_search_with_dimensions_of_constant_sign(spark, monkeypatch):
    queries, shard = np.array([[1.0, -1.0]]), np.array([[10.0, 10], [9, 1], [8, 20]])
    _, position, score = maxscore.search_shard(queries, np.array([-1]), shard, np.arange(3), np.arange(3), 1)
    assert (position.tolist(), score.tolist()) == ([1], [8.0])
    monkeypatch.setattr(maxscore, "VECTORS_PER_BLOCK", 100)
    monkeypatch.setattr(maxscore, "_MIN_BLOCK", 50)
    monkeypatch.setattr(maxscore, "_CHUNK", 40)
    rng = np.random.default_rng(3)
    vectors = rng.integers(1, 50, (400, 6)) * np.array([1, 1, -1, 1, -1, 1])
    vectors[::20] *= rng.choice([-1, 1], (20, 6))  # only the queries have other signs
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, components array<long>")
    results = defaultdict(list)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # blocks must meet across many tasks
    try:
        found = maxscore.top_inner_products(df, F.col("vec_id") % 20 == 0, k=5).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for r in sorted(found):
        results[r["query_id"]].append((-r["score"], r["vec_id"]))
    for q in range(0, 400, 20):
        assert results[q] == sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]


def cheapest(roles):
    """The least repair cost by trying every new role and every place for an empty turn."""
    price = {("user", "assistant"): 4, ("assistant", "user"): 4, ("system", "user"): 2, ("system", "assistant"): 2}
    price |= {(None, "user"): 2, (None, "assistant"): 2} | {(r, r): 0 for r in ("system", "user", "assistant")}
    best = float("inf")
    for new in product(("system", "user", "assistant"), repeat=len(roles)):
        if any(pair not in price for pair in zip(roles, new, strict=True)) or new[-1] == "system":
            continue
        cost = sum(price[pair] for pair in zip(roles, new, strict=True))
        talk = ["", *new]
        for before, role in zip(talk, talk[1:], strict=False):
            if before == role:
                cost += 1  # merged; an empty turn of the other speaker would cost more
            elif (before, role) in (("", "assistant"), ("system", "assistant")):
                cost += 3  # an empty user turn
            elif role == "system" and before:
                cost = float("inf")
        best = min(best, cost)
    return best


def test_repair_is_cheapest():
    names = {None: None, 1: "system", 2: "user", 3: "assistant"}
    actions = set()
    for length in (1, 2, 3, 4, 5):
        for roles in product(names, repeat=length):
            steps = chat.repair(list(roles))
            assert sum(c[0] for c in steps) == cheapest([names[r] for r in roles]), roles
            assert all(new != chat.SYSTEM or old == chat.SYSTEM for old, (*_, new) in zip(roles, steps, strict=True))
            actions |= {"insert" if inserted else action for _, action, inserted, _ in steps}
    assert actions == {"keep", "merge", "relabel", "insert"}


def test_conversations_across_chunks(spark, monkeypatch):
    roles = ["user", "user", None, "assistant", "System", "assistant", "robot"]
    turns = [(c, t, roles[(t * 5 + (c or 0)) % 7], f"t{t} <|user|>") for c in [1, 2, None, 30] for t in range(3 if c == 1 else 25)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    results = []
    for size in (4096, 8):
        monkeypatch.setattr(chat, "TURNS_PER_CHUNK", size)
        rows = chat.repaired_turns(df).collect()
        assert Counter(r["conv_id"] for r in rows) == Counter(t[0] for t in turns)
        costs = Counter()
        for r in rows:
            costs[r["conv_id"]] += r["cost"]
        results.append(costs)
        for conversation in costs:
            parts = sorted((r["turn"], r["rendered"]) for r in rows if r["conv_id"] == conversation)
            text = "".join(p for _, p in parts)
            opened = [line[2:-2] for line in text.split("\n") if line.startswith("<|") and line != "<|end|>"]
            assert text.count("<|end|>\n") == len(opened) and text.endswith("<|end|>\n")
            talk = opened[1:] if opened[0] == "system" else opened
            assert all(role == ("user", "assistant")[i % 2] for i, role in enumerate(talk))
    assert results[0] == results[1]
    assert chat.repaired_turns(df.limit(0)).count() == 0
