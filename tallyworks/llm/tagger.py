"""A character tagger: a bidirectional LSTM with conditional-random-field transitions, in numpy.

Texts are coded as one number per character: ASCII as it is, other letters and
other characters as one class each. Windows have a fixed length and are trained
and scored many at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 64
CODES = 131
PAD, LETTER, OTHER = 128, 129, 130


def encode(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    wide = codes > 127
    out = np.where(wide, LETTER, codes).astype(np.int16)
    for i in np.flatnonzero(wide):
        if not text[i].isalpha():
            out[i] = OTHER
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Weights by name; the leading axis of ``inputs`` and ``recur`` is the reading direction."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, tags: int, hidden: int = 24, seed: int = 0) -> Tagger:
        rng = np.random.default_rng(seed)
        inputs = rng.normal(0, 0.3, (2, CODES, 4 * hidden))
        inputs[:, :, hidden : 2 * hidden] += 1  # gates that keep the state start open
        return cls(
            {
                "inputs": inputs.astype(np.float32),
                "recur": rng.normal(0, 0.2, (2, hidden, 4 * hidden)).astype(np.float32),
                "out": rng.normal(0, 0.2, (2 * hidden, tags)).astype(np.float32),
                "bias": np.zeros(tags, np.float32),
                "moves": np.zeros((tags, tags), np.float32),
            }
        )

    def _run(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Scores (time, window, tag), states and what training needs of each step."""
        w = self.weights
        size = w["recur"].shape[1]
        both = np.stack([codes.T, codes.T[::-1]], axis=1)
        h = c = np.zeros((2, len(codes), size), np.float32)
        states, steps = np.empty((len(both), 2, len(codes), size), np.float32), []
        for t, code in enumerate(both):
            z = h @ w["recur"]
            z[0] += w["inputs"][0, code[0]]
            z[1] += w["inputs"][1, code[1]]
            gates, new = _sigmoid(z[..., : 3 * size]), np.tanh(z[..., 3 * size :])
            before, earlier = c, h
            c = gates[..., size : 2 * size] * c + gates[..., :size] * new
            squashed = np.tanh(c)
            h = gates[..., 2 * size :] * squashed
            states[t] = h
            steps.append((code, gates, new, before, earlier, squashed))
        joined = np.concatenate([states[:, 0], states[::-1, 1]], axis=-1)
        return joined @ w["out"] + w["bias"], joined, steps

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Tag scores for each character of each window: (window, time, tag)."""
        return self._run(codes)[0].transpose(1, 0, 2)

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradients."""
        w, n = self.weights, len(codes)
        scores, joined, steps = self._run(codes)
        moves, truth = w["moves"], tags.T
        ahead = [scores[0]]
        for s in scores[1:]:
            ahead.append(_log_sum(ahead[-1][:, :, None] + moves, 1) + s)
        whole = _log_sum(ahead[-1], 1)
        behind, d_moves = np.zeros_like(scores[0]), np.zeros_like(moves)
        d_scores = np.empty_like(scores)
        for t in range(len(scores) - 1, -1, -1):
            d_scores[t] = np.exp(ahead[t] + behind - whole[:, None])
            if t:
                later = scores[t] + behind
                pair = ahead[t - 1][:, :, None] + moves + later[:, None, :] - whole[:, None, None]
                d_moves += np.exp(pair).sum(axis=0)
                behind = _log_sum(moves + later[:, None, :], 2)
        at, who = np.arange(len(scores))[:, None], np.arange(n)
        right = scores[at, who, truth].sum(axis=0) + moves[truth[:-1], truth[1:]].sum(axis=0)
        d_scores[at, who, truth] -= 1
        np.subtract.at(d_moves, (truth[:-1], truth[1:]), 1)

        grads = {"moves": d_moves, "bias": d_scores.sum(axis=(0, 1)), "out": np.einsum("tbh,tbk->hk", joined, d_scores)}
        size = w["recur"].shape[1]
        back = d_scores @ w["out"].T
        d_states = np.stack([back[..., :size], back[::-1, :, size:]], axis=1)
        grads["inputs"], grads["recur"] = np.zeros_like(w["inputs"]), np.zeros_like(w["recur"])
        dh = dc = np.zeros_like(d_states[0])
        for t in range(len(steps) - 1, -1, -1):
            code, gates, new, before, earlier, squashed = steps[t]
            i, f, o = gates[..., :size], gates[..., size : 2 * size], gates[..., 2 * size :]
            dh = dh + d_states[t]
            dc = dc + dh * o * (1 - squashed**2)
            d_gates = np.concatenate([dc * new, dc * before, dh * squashed], axis=-1) * gates * (1 - gates)
            dz = np.concatenate([d_gates, dc * i * (1 - new**2)], axis=-1)
            grads["recur"] += earlier.transpose(0, 2, 1) @ dz
            for side in (0, 1):
                np.add.at(grads["inputs"][side], code[side], dz[side])
            dh, dc = dz @ w["recur"].transpose(0, 2, 1), dc * f
        return float((whole - right).mean()), {k: g / n for k, g in grads.items()}

    def train(self, codes: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.01, seed: int = 0) -> None:
        """Stochastic gradient descent with momentum and per-weight step sizes."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(codes), batch)
            _, grads = self.gradients(codes[pick], tags[pick])
            for k, g in grads.items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                size = rate * (1 - step / (steps + 1))
                self.weights[k] -= (size * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """The most likely tags for (time, tag) scores of any length."""
        moves, total, came = self.weights["moves"], scores[0], []
        for s in scores[1:]:
            paths = total[:, None] + moves
            came.append(paths.argmax(axis=0))
            total = paths.max(axis=0) + s
        path = [int(total.argmax())]
        for step in reversed(came):
            path.append(int(step[path[-1]]))
        return np.array(path[::-1])
