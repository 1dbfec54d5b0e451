from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lakeworks.llm import simhash
from lakeworks.llm.components import component_roots


def _fingerprint(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, max_bits):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def test_odd_documents_match_brute_force(make_docs, odd_rows):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(make_docs(odd_rows)).collect()}
    prints = {i: _fingerprint(text) for i, text in odd_rows}
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in found.items()} == _groups(prints, 2)


@pytest.mark.parametrize("node_size", [20_000, 40])
def test_index_finds_all_links_in_dense_groups(spark, node_size):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(90)}
    prints = dict(enumerate(sorted(values)))
    rows = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)), i) for i, v in prints.items()],
                                 "bits long, id long")
    roots = {r["id"]: r["root"] for r in component_roots(simhash.near_links(rows, 2, node_size), "t").collect()}
    assert {i: roots.get(i, i) for i in prints} == _groups(prints, 2)


def test_chain_of_links_has_one_root(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r["root"] for r in component_roots(chain, "t").collect()} == {0}


def test_no_documents(make_docs):
    assert simhash.near_duplicates(make_docs([])).count() == 0
