"""Vector codes and whitening against plain computations on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from pvsignals.llm import eigenpairs, product_codes, whitening

SCHEMA = "vec_id long, embedding array<double>, label int, width string, n int"


def made_up_rows(width=16, count=90):
    draw = np.random.default_rng(width)
    rows = [(k, draw.normal(size=width).tolist(), k % 3 or None, "x", 0) for k in range(count)]
    rows += [(count + k, rows[k][1], 1, None, None) for k in range(10)]
    gaps = [None, [None] * width, [float("nan")] * width, [0.5] * (width - 1) + [float("inf")]]
    return rows + [(200 + k, vector, 1, "x", 0) for k, vector in enumerate(gaps)]


def usable(rows):
    return [row for row in rows if row[1] is not None and None not in row[1] and np.isfinite(row[1]).all()]


def plain_codes(rows, rounds=6):
    """Codes and errors of vectors of one length by full comparisons in every round."""
    rows = sorted(usable(rows), key=lambda row: row[0])
    x = np.floor(np.array([row[1] for row in rows]) * 4096).astype(np.int64).reshape(len(rows), 8, -1)
    books = x[:16].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        distance = ((x[:, :, None] - books) ** 2).sum(3)
        code = distance.argmin(2)
        for part, entry in np.ndindex(books.shape[:2]) if left else ():
            mine = x[code[:, part] == entry, part]
            if len(mine):
                books[part, entry] = mine.sum(0) // len(mine)
    return {row[0]: ("".join(f"{k:02x}" for k in own), int(error)) for row, own, error in zip(rows, code, distance.min(2).sum(1))}, books


def test_codes_equal_full_comparisons(spark):
    """Two lengths, each with codebooks of its own, and one vector of a third."""
    long, short = made_up_rows(), [(row[0] + 1000, *row[1:]) for row in made_up_rows(8, 12)]
    rows = [*long, *short, (5000, [1.0] * 9, 1, "x", 0)]
    codes, books = product_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4))
    (one, one_books), (two, two_books) = plain_codes(long), plain_codes(short)
    assert {row["vec_id"]: (row["code"], row["error"]) for row in codes.collect()} == one | two | {5000: ("00" * 8, 0)}
    assert (books[16] == one_books).all() and (books[8] == two_books).all() and books[9].shape == (8, 1, 2)


def test_equally_near_entries_give_the_lower_one():
    part, entries = np.array([[0], [10], [4]]), np.array([[5], [-5], [3], [5]])
    code, distance = product_codes._nearest(part, np.array([[9], [-5], [30], [5]]))
    product_codes._renewed(part, entries, np.array([True, False, True, False]), code, distance)
    assert code.tolist() == [2, 0, 0] and distance.tolist() == [9, 25, 1]


@pytest.mark.parametrize("operator", [lambda table: product_codes.compress_vectors(table)[0], whitening.whitened_vectors])
def test_no_vectors(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
    assert operator(spark.createDataFrame([(1, None, 1, "x", 0)], SCHEMA)).collect() == []


def test_whitened_values(spark):
    rows = made_up_rows()
    found = {(row["vec_id"], row["component"]): row for row in whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    x = {row[0]: np.floor(np.array(row[1]) * 256) for row in usable(rows)}
    distinct = np.unique(list(x.values()), axis=0)
    n, mean = len(distinct), distinct.mean(0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert set(found) == {(vec_id, k) for vec_id in x for k in range(1, 5)} and n == 90
    for k in range(1, 5):
        wanted = np.array([(own - mean) @ vectors[:, -k] for own in x.values()]) / np.sqrt(values[-k])
        given = np.array([found[vec_id, k]["whitened"] for vec_id in x])
        assert np.allclose(given * np.sign(given @ wanted), wanted, atol=1e-10)
        assert np.isclose(found[0, k]["explained"], values[-k] / values.sum(), rtol=1e-12) and found[0, k]["identity_error"] < 1e-12
    for vec_id, own in x.items():
        exact = sum((n * int(a) - int(total)) ** 2 for a, total in zip(own, distinct.sum(0)))
        assert int(found[vec_id, 1]["deviation"]) == exact and found[vec_id, 1]["n"] == n


def test_deviations_of_very_many_rows_are_exact():
    x, n = np.array([[5, -2**23, 7], [0, 1, 2]]), 10**12 + 7
    sums = [3 * n + 5, -(2**22) * n - 1, n // 2]
    assert [int(value) for value in whitening._deviations(x, n, sums)] == [sum((n * int(a) - b) ** 2 for a, b in zip(row, sums)) for row in x]


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0, 2.0, 3.0]), (4, [3.0, 2.0, 1.0])], "vec_id long, embedding array<double>")
    found = {(row["vec_id"], row["component"]): row["whitened"] for row in whitening.whitened_vectors(same).collect()}
    assert [found[1, 1], found[2, 2], found[3, 2], found[4, 3]] == [None] * 4
    assert np.isclose(abs(found[3, 1]), 1) and np.isclose(found[3, 1], -found[4, 1]) and len(found) == 10


@pytest.mark.parametrize("width", [1, 3, 40])
def test_eigenpairs_of_close_values(width):
    """Also where one eigenvalue occurs several times."""
    draw = np.random.default_rng(width)
    turn = np.linalg.qr(draw.normal(size=(width, width)))[0]
    values = np.sort(np.round(draw.uniform(1, 3, width), 1))[::-1]
    matrix = (turn * values) @ turn.T
    found, vectors = eigenpairs.leading_eigenpairs(lambda block: matrix @ block, width, 4)
    assert np.allclose(found, values[:4], atol=1e-12) and np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
