"""Near-duplicate vectors against all pairs in double precision."""

from __future__ import annotations

import numpy as np

from costscope.llm import embeddings


def brute_force(rows, threshold):
    good = {i: np.array(v, float) for i, v in rows
            if v and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in good.items()}
    near = {i: {j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= threshold}
            for i in unit}
    out = {}
    for i, _ in rows:
        seen, new = {i}, {i}
        while new:
            new = {k for j in new for k in near.get(j, ())} - seen
            seen |= new
        out[i] = (len(near.get(i, ())), min(seen), min(seen) == i)
    return out


def test_links_match_brute_force(spark):
    rnd = np.random.default_rng(5)
    centres = rnd.normal(size=(12, 16))
    rows = [(int(i), (centres[i % 12] + rnd.normal(size=16) * rnd.choice([0, .1, .25, .4])).tolist())
            for i in rnd.permutation(400)]
    rows += [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [None] + [1.0] * 15), (1004, [float("nan")] * 16),
             (1005, [float("inf")] + [1.0] * 15), (1006, [1.0, 0.0]), (1007, [2.0, 0.0]), (1008, rows[0][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in embeddings.near_duplicate_vectors(df.unionByName(df.limit(3)), 0.95, tile_rows=90).collect()}
    assert got == brute_force(rows, 0.95)


def test_rounding_bound_holds_for_every_pair():
    x = np.random.default_rng(1).normal(size=(300, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    codes, scale, error = embeddings.quantise(x)
    rough = (codes.astype(float) * scale[:, None]) @ (codes.astype(float) * scale[:, None]).T
    assert (np.abs(rough - x @ x.T) <= (1 + error[:, None]) * (1 + error) - 1).all()


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embeddings.near_duplicate_vectors(df).collect() == []
