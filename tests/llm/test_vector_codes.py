"""Vector codes against the same steps in plain Python integers."""

import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reckon.llm import vector_codes

ROW = "vec_id long, embedding array<double>, label int, code string"


def plain_codes(rows, entries, parts=4, rounds=4, scale=1024):
    """Codes, errors and codebooks by loops over whole numbers of any size."""
    vectors = [(k, [math.floor(x * scale) for x in v]) for k, v in rows
               if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = len(vectors[0][1]) // parts
    cut = lambda v, p: v[p * size:(p + 1) * size]
    first = sorted(vectors, key=lambda r: (r[0] is None, r[0] or 0, r[1]))[:entries]
    books = [[cut(v, p) for _, v in first] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))

    def assign(v, p):
        return min((distance(cut(v, p), c), i) for i, c in enumerate(books[p]))
    for _ in range(rounds):
        members = {}
        for _, v in vectors:
            for p in range(parts):
                members.setdefault((p, assign(v, p)[1]), []).append(cut(v, p))
        for (p, i), m in members.items():
            books[p][i] = [sum(c) // len(m) for c in zip(*m, strict=True)]
    found = [[assign(v, p) for p in range(parts)] for _, v in vectors]
    return sorted((k, "".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for (k, _), f in zip(vectors, found)), books


@pytest.mark.parametrize("spread", [0.3, 40000.0])
def test_codes_equal_plain_integers(spark, spread):
    """The wide spread needs several limbs per number."""
    draw = random.Random(7)
    rows = [(i, [draw.uniform(-spread, spread) for _ in range(8)]) for i in range(120)]
    rows += [(500 + i, rows[3][1]) for i in range(40)] + [(7, rows[7][1])]
    rows += [(900, None), (901, [None] * 8), (902, [math.nan] * 8), (903, [math.inf, *[0.0] * 7])]
    table = spark.createDataFrame([(k, v, None, "old") for k, v in rows], ROW).repartition(5)
    books = vector_codes.learn_codebooks(table, entries=16)
    expected, plain = plain_codes(rows, 16)
    assert books.tolist() == plain
    found = vector_codes.encode(table, books)
    assert found.columns == ["vec_id", "label", "code", "error"]
    assert sorted((r.vec_id, r.code, r.error) for r in found.collect()) == expected


@given(st.integers(1, 40), st.integers(0, 2**32), st.sampled_from([5, 20, 27]))
def test_products_are_exact(width, seed, bits):
    draw = np.random.default_rng(seed)
    a, b = (draw.integers(-2**bits, 2**bits, (n, width), endpoint=True) for n in (3, 4))
    assert (vector_codes.exact_products(a, b) == a @ b.T).all()


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None, 1, None), (2, [math.nan], 1, None)], ROW)
    books = vector_codes.learn_codebooks(table)
    assert vector_codes.encode(table, books).count() == 0


def test_mixed_lengths_and_huge_components_are_refused(spark):
    for other in ([1.0] * 4, [1e30] * 8):
        table = spark.createDataFrame([(1, [0.0] * 8, 1, None), (2, other, 1, None)], ROW).coalesce(1)
        with pytest.raises(Exception, match="cannot share codebooks|too large for exact"):
            vector_codes.learn_codebooks(table)
