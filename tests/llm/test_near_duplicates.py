"""The forest join against all pairs, on sample documents and on odd rows."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd

from railpulse.llm.near_duplicates import Forest, _shingler, jaccard_join, keep_one_per_class


def brute_force(texts):
    """doc_id -> (least doc_id of its component, number of similar documents)."""
    sets = {}
    for key, text in texts.items():
        words = (text or "").lower().split()
        n = min(5, len(words))
        sets[key] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()
    holders = defaultdict(list)
    for key, own in sets.items():
        for shingle in own:
            holders[shingle].append(key)
    near = defaultdict(set)
    for key, own in sets.items():
        common = defaultdict(int)
        for shingle in own:
            for other in holders[shingle]:
                common[other] += 1
        near[key] = {o for o, n in common.items() if o != key and n >= 0.8 * (len(own) + len(sets[o]) - n)}
    root = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for key in sets:
            least = min([root[key], *(root[o] for o in near[key])])
            changed |= least != root[key]
            root[key] = least
    return {key: (root[key], len(near[key])) for key in sets}


def joined(docs, **shape):
    return {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join(docs, Forest(**shape)).collect()}


def test_matches_all_pairs_on_sample_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    want = brute_force({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()})
    got = joined(docs)
    assert got.keys() == want.keys()
    missed = [key for key in want if got[key] != want[key]]
    assert len(missed) <= 0.001 * len(want)


def test_blocks_give_the_same_links(documents):
    base = [f"w{i}" for i in range(60)]
    rows = {i: " ".join(base[:30] + [f"own{i}"] + base[31:]) if i else " ".join(base) for i in range(40)}
    want = brute_force(rows)
    assert joined(documents(rows.items())) == want
    assert joined(documents(rows.items()), block_sets=7) == want


def test_odd_rows(documents):
    rows = [(1, None), (2, ""), (3, "  \n"), (4, "a b"), (5, "A  B"), (6, "a b c d e f"), (None, "a b"), (7, "x " * 30_000)]
    got = joined(documents(rows))
    assert got == {1: (1, 0), 2: (2, 0), 3: (3, 0), 4: (4, 1), 5: (4, 1), 6: (6, 0), 7: (7, 0)}
    assert joined(documents([]).limit(0)) == {}


def test_prefix_is_shortened_to_the_target_recall():
    assert Forest().prefix() == 5
    assert Forest(target_recall=0.9).prefix() > Forest().prefix()


def test_ids_in_steps_fill_all_blocks_of_a_crowded_node():
    places = [{"node": 1, "tree": 0, "blocks": 10}]
    rows = pd.DataFrame([(1000 * k, 1, [1], places, "a text") for k in range(500)], columns=["rep", "copies", "nodes", "places", "text"])
    placed = pd.concat(_shingler(Forest())([rows])).drop_duplicates("rep")
    sizes = placed["own"].value_counts()
    assert len(sizes) == 10 and sizes.max() < 100


def test_no_text_is_lost_with_its_copy(documents):
    texts = ["one two three four five", "six seven eight nine ten"]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[0]), (3, texts[1]), (None, texts[0])]
    kept = keep_one_per_class(documents(rows))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, texts[0]), (1, texts[0]), (1, texts[1])]
