"""A small bidirectional LSTM in numpy that labels every item of a sequence."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _backwards(lengths: np.ndarray, steps: int) -> np.ndarray:
    """For each sequence, its items from last to first; padding stays where it is."""
    place = np.arange(steps)[:, None]
    return np.where(place < lengths, lengths - 1 - place, place)


class SequenceLabeller:
    """Reads items as sums of embeddings of their features, in both directions."""

    def __init__(self, features: int, numbers: int, width: int = 24, hidden: int = 16, seed: int = 7):
        random = np.random.default_rng(seed)
        inputs = width + numbers
        self.hidden = hidden
        self.weights = {"embed": random.normal(0, 0.1, (features, width)), "out": random.normal(0, 0.1, (2 * hidden, 1)),
                        "bias": np.zeros(1)}
        for way in "fb":
            self.weights |= {f"in_{way}": random.normal(0, 0.2, (inputs, 4 * hidden)),
                             f"re_{way}": random.normal(0, 0.2, (hidden, 4 * hidden)),
                             f"start_{way}": np.repeat([0.0, 1.0, 0.0, 0.0], hidden)}
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        self.steps = 0

    def _read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states of all steps, and what the way back needs."""
        w, n = self.weights, self.hidden
        given = x @ w[f"in_{way}"] + w[f"start_{way}"]
        state = memory = np.zeros((x.shape[1], n))
        states, trace = np.empty((*x.shape[:2], n)), []
        for t in range(len(x)):
            gates = given[t] + state @ w[f"re_{way}"]
            take, keep, give = (_sigmoid(gates[:, i * n:(i + 1) * n]) for i in range(3))
            new = np.tanh(gates[:, 3 * n:])
            before, memory = memory, keep * memory + take * new
            trace.append((take, keep, give, new, before, np.tanh(memory), state))
            state = states[t] = give * trace[-1][5]
        return states, trace

    def _learn_back(self, x: np.ndarray, way: str, trace: list, slope: np.ndarray, slopes: dict) -> np.ndarray:
        """Back through time: adds the slopes of this direction's weights and returns those of its input."""
        w = self.weights
        gates, from_state, from_memory = np.empty((*x.shape[:2], 4 * self.hidden)), 0.0, 0.0
        for t in reversed(range(len(x))):
            take, keep, give, new, before, level, _ = trace[t]
            out = slope[t] + from_state
            inner = out * give * (1 - level ** 2) + from_memory
            gates[t] = np.concatenate((inner * new * take * (1 - take), inner * before * keep * (1 - keep),
                                       out * level * give * (1 - give), inner * take * (1 - new ** 2)), axis=1)
            from_state, from_memory = gates[t] @ w[f"re_{way}"].T, inner * keep
        slopes[f"in_{way}"] = np.einsum("tbi,tbg->ig", x, gates)
        slopes[f"re_{way}"] = np.einsum("tbh,tbg->hg", np.stack([s[6] for s in trace]), gates)
        slopes[f"start_{way}"] = gates.sum(axis=(0, 1))
        return gates @ w[f"in_{way}"].T

    def score(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of the label for items given as embeddings and numbers (steps x sequences x inputs)."""
        turn = _backwards(lengths, len(x))[:, :, None]
        ahead, _ = self._read(x, "f")
        behind, _ = self._read(np.take_along_axis(x, turn, 0), "b")
        both = np.concatenate((ahead, np.take_along_axis(behind, turn, 0)), axis=2)
        return _sigmoid(both @ self.weights["out"] + self.weights["bias"])[:, :, 0]

    def train(self, features: np.ndarray, numbers: np.ndarray, labels: np.ndarray, lengths: np.ndarray, rate: float = 0.01) -> float:
        """One Adam step on a batch (steps x sequences x ...); returns the mean loss."""
        w, slopes = self.weights, {}
        real = np.arange(len(labels))[:, None] < lengths
        turn = _backwards(lengths, len(labels))[:, :, None]
        x = np.concatenate((features @ w["embed"], numbers), axis=2)
        turned = np.take_along_axis(x, turn, 0)
        (ahead, trace_f), (behind, trace_b) = self._read(x, "f"), self._read(turned, "b")
        both = np.concatenate((ahead, np.take_along_axis(behind, turn, 0)), axis=2)
        guess = _sigmoid(both @ w["out"] + w["bias"])[:, :, 0]
        error = ((guess - labels) * real / real.sum())[:, :, None]
        slopes["out"], slopes["bias"] = np.einsum("tbh,tbo->ho", both, error), error.sum(axis=(0, 1))
        back = error @ w["out"].T
        n = self.hidden
        given = self._learn_back(x, "f", trace_f, back[:, :, :n], slopes)
        given = given + np.take_along_axis(
            self._learn_back(turned, "b", trace_b, np.take_along_axis(back[:, :, n:], turn, 0), slopes), turn, 0)
        width = w["embed"].shape[1]
        slopes["embed"] = np.einsum("tbf,tbw->fw", features, given[:, :, :width], optimize=True)
        self.steps += 1
        for k, slope in slopes.items():
            mean, square = self.moments[k]
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            w[k] -= rate * mean / (1 - 0.9 ** self.steps) / (np.sqrt(square / (1 - 0.999 ** self.steps)) + 1e-8)
        return float(-(np.log(np.where(labels > 0.5, guess, 1 - guess) + 1e-9) * real).sum() / real.sum())
