"""Near-duplicate documents and vectors against brute force."""

from __future__ import annotations

import numpy as np
import xxhash

from grantscope.llm import simhash
from grantscope.llm.embeddings import near_duplicate_vectors
from grantscope.llm.simhash import BKTree, fingerprint, near_duplicate_documents


def smallest_reachable(ids, linked):
    """Component labels by repeated relabelling."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "HASH_BLOCK", 7)
    rng = np.random.default_rng(1)
    vocabulary = [f"Wört{i}" for i in range(400)]
    texts = {}
    for i in range(60):
        words = list(rng.choice(vocabulary, 300))
        for copy in range(4):
            texts[i * 4 + copy] = " ".join(words)
            words[rng.integers(300)] = "changed"
    texts |= {900: None, 901: "", 902: " \t", 903: "one", 904: "ONE", 905: "a b"}
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, "one", "x"), (903, "one", "x")]
    got = near_duplicate_documents(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = {i: slow_fingerprint(t or "") for i, t in texts.items()}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = smallest_reachable(prints, near)
    assert len(near) > 20 and len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], want[r.doc_id])
    assert near_duplicate_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fingerprint_of_a_very_long_text():
    text = "The same few words again " * 4000
    assert fingerprint(text, 3) == slow_fingerprint(text)


def test_tree_finds_all_values_within_the_radius():
    rng = np.random.default_rng(2)
    values = [int(v) for v in rng.integers(0, 1 << 10, 300)]
    tree = BKTree()
    for i, value in enumerate(values):
        assert sorted(tree.add(value, i, 2)) == [j for j in range(i) if (values[j] ^ value).bit_count() <= 2]


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    vectors = [(int(i), (centres[i % 40] + 0.12 * rng.standard_normal(16)).tolist(), i % 40 % 3) for i in range(400)]
    vectors += [(1000 + i, vectors[0][1], 0) for i in range(50)]
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [None] * 16, 1), (2004, [], 1),
           (2005, vectors[0][1], None), (2006, [1.0, 2.0], 1), (2007, [1e30] * 16, 2), (2008, [1e-30] * 16, 2)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, label int")
    good = [v for v in vectors + odd[7:]]
    units = np.array([np.array(v[1]) / max(v[1], key=abs) * np.sign(max(v[1], key=abs)) for v in good])
    units /= np.linalg.norm(units, axis=1)[:, None]
    same = np.array([v[2] for v in good])
    near = (units @ units.T >= 0.93) & (same[:, None] == same[None, :])
    np.fill_diagonal(near, False)
    ids = [v[0] for v in good]
    want = smallest_reachable(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))])
    links = dict(zip(ids, near.sum(axis=1).tolist()))
    got = near_duplicate_vectors(table).collect()
    assert len(got) == len(vectors) + len(odd)
    for r in got:
        component = want.get(r.vec_id, r.vec_id)
        assert (r.n_links, r.component_id, r.kept) == (links.get(r.vec_id, 0), component, component == r.vec_id)
    assert near_duplicate_vectors(table.where("false")).count() == 0


def test_pairs_in_a_large_label_are_found(spark):
    # Made-up vectors: lone pairs just within the limit, in a label much larger than the window.
    rng = np.random.default_rng(4)
    first, other = rng.standard_normal((2, 1000, 32))
    first /= np.linalg.norm(first, axis=1)[:, None]
    other -= (other * first).sum(axis=1)[:, None] * first
    other /= np.linalg.norm(other, axis=1)[:, None]
    second = 0.931 * first + (1 - 0.931**2) ** 0.5 * other
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([first, second]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = near_duplicate_vectors(table, passes=1, window=32).where("n_links > 0").count() / len(rows)
    assert found >= 0.995
