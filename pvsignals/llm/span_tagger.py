"""A small character-level tagger: bidirectional LSTM scores under CRF transitions.

It is trained and run with numpy alone.  Tags are 0 for outside, and ``2k + 1`` and
``2k + 2`` for the first and the other characters of a span of kind ``k``.
"""

from __future__ import annotations

import numpy as np

#: Characters by code up to 126; then other letters, other digits and all else.
LETTER, DIGIT, OTHER, CODES = 127, 128, 129, 130


def char_codes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    for at in np.flatnonzero(codes >= LETTER):
        char = text[at]
        codes[at] = LETTER if char.isalpha() else DIGIT if char.isdigit() else OTHER
    return codes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class SpanTagger:
    """Parameters are in ``weights``; sequences run along the first axis of all arrays."""

    def __init__(self, kinds: int, embedding: int = 12, hidden: int = 16, seed: int = 7):
        random, tags = np.random.default_rng(seed), 2 * kinds + 1
        self.hidden, self.tags = hidden, tags
        shapes = {"embed": (CODES, embedding), "out": (2 * hidden, tags)}
        for side in "fb":
            shapes |= {f"{side}_in": (embedding, 4 * hidden), f"{side}_back": (hidden, 4 * hidden)}
        self.weights = {name: random.normal(0, shape[0] ** -0.5 if name != "embed" else 0.5, shape)
                        for name, shape in shapes.items()}
        self.weights |= {"f_bias": np.zeros(4 * hidden), "b_bias": np.zeros(4 * hidden),
                         "out_bias": np.zeros(tags), "move": np.zeros((tags, tags))}
        for side in "fb":
            self.weights[f"{side}_bias"][hidden:2 * hidden] = 1
        # inside a span only its own first or inner characters may come before
        self.barred = np.zeros((tags, tags))
        for inner in range(2, tags, 2):
            self.barred[:, inner] = -1e4
            self.barred[[inner - 1, inner], inner] = 0

    def _run(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list[tuple]]:
        w, size = self.weights, self.hidden
        given = x @ w[f"{side}_in"] + w[f"{side}_bias"]
        state = cell = np.zeros((x.shape[1], size))
        states, kept = np.empty((*x.shape[:2], size)), []
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            z = given[t] + state @ w[f"{side}_back"]
            gates, new = _sigmoid(z[:, :3 * size]), np.tanh(z[:, 3 * size:])
            before, before_state = cell, state
            cell = gates[:, size:2 * size] * cell + gates[:, :size] * new
            squashed = np.tanh(cell)
            state = gates[:, 2 * size:] * squashed
            states[t] = state
            kept.append((t, gates, new, before, before_state, squashed))
        return states, kept

    def _run_back(self, x: np.ndarray, side: str, kept: list[tuple], wanted: np.ndarray, grads: dict) -> np.ndarray:
        w, size = self.weights, self.hidden
        d_given = np.empty((*x.shape[:2], 4 * size))
        d_state = d_cell = np.zeros((x.shape[1], size))
        d_back = np.zeros_like(w[f"{side}_back"])
        for t, gates, new, before, before_state, squashed in reversed(kept):
            d_state = d_state + wanted[t]
            take, keep, show = gates[:, :size], gates[:, size:2 * size], gates[:, 2 * size:]
            d_cell = d_cell + d_state * show * (1 - squashed ** 2)
            d_z = np.concatenate([d_cell * new * take * (1 - take), d_cell * before * keep * (1 - keep),
                                  d_state * squashed * show * (1 - show), d_cell * take * (1 - new ** 2)], axis=1)
            d_given[t] = d_z
            d_back += before_state.T @ d_z
            d_state, d_cell = d_z @ w[f"{side}_back"].T, d_cell * keep
        flat = d_given.reshape(-1, 4 * size)
        grads[f"{side}_back"] = d_back
        grads[f"{side}_bias"] = flat.sum(0)
        grads[f"{side}_in"] = x.reshape(-1, x.shape[2]).T @ flat
        return d_given @ w[f"{side}_in"].T

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Score of each tag at each character; codes are (length, windows)."""
        x = self.weights["embed"][codes]
        states = np.concatenate([self._run(x, "f")[0], self._run(x, "b")[0]], axis=2)
        return states @ self.weights["out"] + self.weights["out_bias"]

    def _step(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Loss of a batch and its gradients."""
        w, (length, width) = self.weights, codes.shape
        x = w["embed"][codes]
        (ahead, kept_f), (back, kept_b) = self._run(x, "f"), self._run(x, "b")
        states = np.concatenate([ahead, back], axis=2)
        scores, move = states @ w["out"] + w["out_bias"], w["move"] + self.barred
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0] + self.barred[0]
        for t in range(1, length):
            alpha[t] = _log_sum(alpha[t - 1][:, :, None] + move, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            beta[t] = _log_sum(move + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        d_scores = np.exp(alpha + beta - total[None, :, None])
        pairs = np.exp(alpha[:-1, :, :, None] + move + (scores[1:] + beta[1:])[:, :, None, :] - total[None, :, None, None])
        d_move = pairs.sum((0, 1))
        np.subtract.at(d_move, (tags[:-1], tags[1:]), 1)
        rows, columns = np.indices(tags.shape)
        gold = scores[rows, columns, tags].sum() + move[tags[:-1], tags[1:]].sum()
        d_scores[rows, columns, tags] -= 1
        grads = {"move": d_move, "out_bias": d_scores.sum((0, 1)),
                 "out": states.reshape(-1, states.shape[2]).T @ d_scores.reshape(-1, self.tags)}
        d_states = d_scores @ w["out"].T
        d_x = self._run_back(x, "f", kept_f, d_states[:, :, :self.hidden], grads)
        d_x += self._run_back(x, "b", kept_b, d_states[:, :, self.hidden:], grads)
        grads["embed"] = np.zeros_like(w["embed"])
        np.add.at(grads["embed"], codes, d_x)
        return float(total.sum() - gold) / width, {name: grad / width for name, grad in grads.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 48,
            rate: float = 0.02, seed: int = 7) -> list[float]:
        """Train on windows (length, windows) with their tags; returns the loss of each step."""
        random, losses = np.random.default_rng(seed), []
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = random.integers(0, codes.shape[1], batch)
            loss, grads = self._step(codes[:, chosen], tags[:, chosen])
            losses.append(loss)
            size = max(1.0, np.sqrt(sum((grad ** 2).sum() for grad in grads.values())) / 5)
            for name, grad in grads.items():
                grad = grad / size
                mean[name] = 0.9 * mean[name] + 0.1 * grad
                square[name] = 0.99 * square[name] + 0.01 * grad ** 2
                fixed = (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
                self.weights[name] -= rate * (1 - 0.9 * step / steps) * fixed
        return losses

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Best tags (length, windows) under the transitions."""
        move, length = self.weights["move"] + self.barred, len(scores)
        best, came = scores[0] + self.barred[0], np.zeros(scores.shape, np.int16)
        for t in range(1, length):
            paths = best[:, :, None] + move
            came[t] = paths.argmax(1)
            best = paths.max(1) + scores[t]
        tags = np.empty(scores.shape[:2], np.int64)
        tags[-1] = best.argmax(1)
        for t in range(length - 1, 0, -1):
            tags[t - 1] = came[t][np.arange(scores.shape[1]), tags[t]]
        return tags
