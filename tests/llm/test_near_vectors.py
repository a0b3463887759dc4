"""Links between vectors against all pairs, on vectors made up for the test."""

import numpy as np
import pytest

from tickflow.llm.near_vectors import near_vectors, wanted_meetings

COLUMNS = "vec_id bigint, embedding array<float>, label int, id int, vector string, block int"


def _made_up():
    rng = np.random.default_rng(2)
    vectors = list(rng.standard_normal((300, 24)))
    for centre, n, noise in ((vectors[0], 150, 0.15), (vectors[1], 40, 0.3), (vectors[2], 40, 0.38)):
        vectors += list(centre + noise * rng.standard_normal((n, 24)))
    rows = [(i, v.astype(np.float32).tolist(), i % 3 and 1) for i, v in enumerate(vectors)]
    rows += [(1_000 + i, rows[5][1], rows[5][2]) for i in range(30)]  # equal vectors
    rows += [(2_000, [2 * x for x in rows[5][1]], rows[5][2]), rows[7]]
    rows += [(3_000, None, 1), (3_001, [0.0] * 24, 1), (3_002, [float("nan")] * 24, 1), (3_003, [None, *rows[5][1][1:]], 1)]
    rows += [(3_004, rows[5][1], None), (3_005, rows[5][1][:12], 1), (3_006, [], 1), (3_007, [1e-30] * 24, 1), (3_008, [1e30] * 24, 1)]
    return rows


def _all_pairs(rows, cosine=0.93):
    def fit(v, label):
        return label is not None and v and None not in v and np.isfinite(v).all() and any(v)

    links, root = [0] * len(rows), {r[0]: r[0] for r in rows}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a, (i, v, label) in enumerate(rows):
        for b, (j, w, other) in enumerate(rows):
            if a != b and label == other and fit(v, label) and fit(w, other) and len(v) == len(w):
                x, y = np.array(v, np.float64), np.array(w, np.float64)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine:
                    links[a] += 1
                    low, high = sorted((find(i), find(j)))
                    root[high] = low
    return sorted((i, n, find(i)) for (i, _, _), n in zip(rows, links))


@pytest.mark.parametrize("cell, block", [(4_096, 1_024), (64, 50)])
def test_equals_all_pairs(spark, cell, block):
    rows = _made_up()
    table = spark.createDataFrame([(*r, 0, "x", 0) for r in rows], COLUMNS)
    assert sorted(map(tuple, near_vectors(table, cell=cell, block=block).collect())) == _all_pairs(rows)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], COLUMNS)).count() == 0


def test_nearly_all_true_pairs_meet_often_enough():
    rng = np.random.default_rng(3)
    apart = np.abs(rng.standard_normal((100_000, 32))) <= 2.0
    assert (apart.sum(axis=1) < wanted_meetings()).mean() < 5e-4
