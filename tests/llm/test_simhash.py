"""Near-duplicate groups against comparing every pair of fingerprints."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash
from documents import odd_documents, table_documents

from sqlharbor.llm import components, simhash
from sqlharbor.llm.components import connected_components
from sqlharbor.llm.simhash import links, near_duplicate_groups, signed
from sqlharbor.llm.staging import staged


def fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42)
              for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_linked(prints):
    """Smallest id each id is linked to, by trying all pairs."""
    group = {doc: doc for doc in prints}
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return group


@pytest.mark.parametrize("source", ["made", "odd"])
def test_matches_all_pairs(spark, odd_dir, source):
    docs = odd_documents(spark) if source == "made" else table_documents(spark, odd_dir)
    rows = [(r["doc_id"], fingerprint(r["text"])) for r in docs.collect()]
    group = smallest_linked({d: f for d, f in rows if d is not None})
    want = Counter((d, f"{f:016x}", group.get(d)) for d, f in rows)
    assert Counter(map(tuple, near_duplicate_groups(docs).collect())) == want


def test_links_reach_every_pair_within_three_bits(spark):
    rng = random.Random(4)
    bases = [rng.getrandbits(64) for _ in range(60)]
    values = {b ^ sum(1 << i for i in rng.sample(range(64), k)) for b in bases
              for k in (0, 1, 2, 3, 3, 4, 6)} | {0, 7, (1 << 64) - 1}
    prints = dict(enumerate(sorted(values)))
    distinct = spark.createDataFrame([(signed(v), d) for d, v in prints.items()],
                                     "bits long, doc long")
    found = {r["node"]: r["component"] for r in connected_components(links(distinct)).collect()}
    assert {d: found.get(d, d) for d in prints} == smallest_linked(prints)


def test_components_of_a_long_path_and_no_edges(spark):
    path = spark.range(300).selectExpr("(id * 11) % 301 a", "((id + 1) * 11) % 301 b").repartition(9)
    found = connected_components(path).collect()
    assert len(found) == 300 and {r["component"] for r in found} == {0}
    assert connected_components(path.limit(0)).count() == 0
    assert near_duplicate_groups(odd_documents(spark).limit(0)).count() == 0


def test_driver_gathers_no_fingerprints_or_nodes(spark, monkeypatch):
    plans = []

    def seen(df, purpose):
        plans.append(df)
        return staged(df, purpose)

    for module in (components, simhash):
        monkeypatch.setattr(module, "staged", seen)
    plans.append(near_duplicate_groups(odd_documents(spark)))
    assert len(plans) > 4
    assert not [p for p in plans if "Broadcast" in p._jdf.queryExecution().executedPlan().toString()]
