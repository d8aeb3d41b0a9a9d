"""Leading eigenpairs of a symmetric matrix that is only known by its products."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Largest residual of a finished pair, as a share of the largest eigenvalue.
RESIDUAL = 2e-14
#: Steps of the inner solver for each correction.
INNER_STEPS = 5
Product = Callable[[np.ndarray], np.ndarray]


def _without(block: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """A block's part orthogonal to orthonormal bases; the second pass takes away rounding errors."""
    for basis in bases * 2:
        block = block - basis @ (basis.T @ block)
    return block


def _new_directions(block: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """Orthonormal directions that a block adds to the bases."""
    block = _without(block / np.maximum(np.linalg.norm(block, axis=0), 1e-300), *bases)
    left, size, _ = np.linalg.svd(block, full_matrices=False)
    return np.linalg.qr(_without(left[:, size > 1e-8], *bases))[0]


def _divided(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b != 0)


def _minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions for each column of ``right``; all columns share the products."""
    beta = np.linalg.norm(right, axis=0)
    v, v_before, rest = _divided(right, beta), np.zeros_like(right), beta.copy()
    w = w_before = solution = np.zeros_like(right)
    link, cos, cos_before = np.zeros_like(beta), np.ones_like(beta), np.ones_like(beta)
    sin = sin_before = np.zeros_like(beta)
    for _ in range(steps):
        image = product(v)
        alpha = (v * image).sum(0)
        image = image - alpha * v - link * v_before
        length = np.linalg.norm(image, axis=0)
        turned = cos * alpha - cos_before * sin * link
        size = np.hypot(turned, length)
        w, w_before = _divided(v - sin_before * link * w_before - (sin * alpha + cos_before * cos * link) * w, size), w
        cos_before, sin_before, cos, sin = cos, sin, _divided(turned, size), _divided(length, size)
        solution = solution + cos * rest * w
        rest, v_before, v, link = -sin * rest, v, _divided(image, length), length
    return solution


def leading_eigenpairs(product: Product, width: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors by the Jacobi-Davidson method.

    ``product`` multiplies the matrix by a block of vectors.  In each round the best vectors of
    the search space are taken (Rayleigh-Ritz), finished ones are locked, and the others'
    projected correction equations are solved roughly, all with shared products, to widen
    the space.  A pair is finished when its residual is down to the rounding of the products.
    """
    wanted, largest = min(wanted, width), 4 * wanted + 8
    locked, values = np.empty((width, 0)), []
    basis = _new_directions(np.random.default_rng(seed).normal(size=(width, min(width, 2 * wanted))), locked)
    images, before, waits = product(basis), np.inf, 0
    while len(values) < wanted:
        inner = basis.T @ images
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        left = wanted - len(values)
        residual = _without(images[:, :left] - basis[:, :left] * ritz[:left], locked)
        error, scale = np.linalg.norm(residual, axis=0), max([*values[:1], ritz[0]])
        waits = waits + 1 if error[0] > before / 2 else 0
        # products of many rows can round more coarsely: a pair that no longer improves is finished too
        done = error <= RESIDUAL * scale if waits < 4 or error[0] > 1e-11 * scale else error <= error[0]
        before = error[0]
        if done[0]:
            ready = left if done.all() else int(done.argmin())
            locked, values = np.hstack([locked, basis[:, :ready]]), [*values, *ritz[:ready]]
            basis, images, residual, ritz, left = basis[:, ready:], images[:, ready:], residual[:, ready:], ritz[ready:], left - ready
            before, waits = np.inf, 0
            if not left:
                break
        if basis.shape[1] > largest:
            basis, images = basis[:, :2 * wanted], images[:, :2 * wanted]
        if basis.shape[1] + len(values) < width:
            near = basis[:, :left]
            shifts = ritz[:residual.shape[1]]
            steps = _minres(lambda v: _without(product(v) - shifts * v, locked, near), -_without(residual, near), INNER_STEPS)
            more = _new_directions(steps, locked, basis)
            if not more.shape[1]:
                more = _new_directions(np.random.default_rng(len(basis)).normal(size=(width, 1)), locked, basis)
            basis, images = np.hstack([basis, more]), np.hstack([images, product(more)])
        else:
            # the space is whole: only rounding errors are left to take away
            images = product(basis)
    order = np.argsort(values)[::-1]
    return np.array(values)[order], locked[:, order]
