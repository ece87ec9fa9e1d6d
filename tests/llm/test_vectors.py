"""Vector operators against brute-force versions, on small rows made up here."""

import numpy as np
import pytest

from ledgerlens.llm import vector_join
from ledgerlens.llm.code_search import binary_code, nearest_codes
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.vector_join import link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    points = rng.standard_normal((260, 8))
    points[100:160] = points[100] + 0.12 * rng.standard_normal((60, 8))  # a dense group
    points[160:180] = points[160]
    rows = [(i, [float(x) for x in np.float32(p)], int(i >= 230)) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    return rows + [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], 1)]


def test_linked_vectors_match_all_pairs(spark, vectors):
    good = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in vectors if label is not None and not 1000 <= i < 1006}
    links = {i: set() for i, *_ in vectors}
    for i, (v, a) in good.items():
        for j, (w, b) in good.items():
            if i != j and a == b and len(v) == len(w) and v @ w >= 0.98:
                links[i].add(j)
    root = {}
    for i in sorted(links):
        stack = [i]
        while stack:
            x = stack.pop()
            if x not in root:
                root[x] = i
                stack.extend(links[x])
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(spark.createDataFrame(vectors, SCHEMA).repartition(4)).collect()}
    assert found == {i: (len(links[i]), root[i], root[i] == i) for i in links}
    assert link_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rows_that_share_an_id_are_vectors_of_their_own(spark):
    a, b = [1.0, 0.0], [0.0, 1.0]
    rows = [(1, a, 0), (1, b, 0), (2, a, 0), (3, b, 0), (3, b, 0), (4, [1.0, 1.0], 0)]
    found = sorted((r.vec_id, r.n_links, r.component_id) for r in link_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(1, 1, 1), (1, 2, 1), (2, 1, 1), (3, 2, 1), (3, 2, 1), (4, 0, 4)]


@pytest.mark.parametrize("most", [4, 1 << 15])
def test_cells_lose_no_link(spark, vectors, monkeypatch, most):
    table = spark.createDataFrame(vectors, SCHEMA).repartition(4)
    whole = sorted(link_vectors(table, cosine=0.9).collect())
    monkeypatch.setattr(vector_join, "CELL_ROWS", 16)
    monkeypatch.setattr(vector_join, "MAX_PIVOTS", most)
    assert sorted(link_vectors(table, cosine=0.9).collect()) == whole


def test_nearest_codes_match_a_full_scan(spark, vectors):
    table = spark.createDataFrame(vectors, SCHEMA).selectExpr("vec_id AS id", "embedding")
    codes = table.select("id", binary_code(table["embedding"]).alias("code"))
    known = {r.id: r.code for r in codes.collect() if r.code is not None}
    found = {}
    for r in sorted(nearest_codes(codes, codes.where("id % 20 = 0"), k=5).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.distance, r.id))
    expected = {
        q: sorted((((known[q] ^ c) & (2**64 - 1)).bit_count(), i) for i, c in known.items() if i != q)[:5] for q in known if q % 20 == 0
    }
    assert found == expected


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i + 1, i) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}
