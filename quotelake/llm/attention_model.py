"""Multiple-instance learning with gated attention over the passages of a text."""

from __future__ import annotations

import numpy as np

HIDDEN, GATE = 24, 12


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class AttentionModel:
    """Encodes passages, weighs them by a gated attention and scores their weighted sum."""

    def __init__(self, features: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        scale = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.mean, self.scale = np.zeros(features), np.ones(features)
        self.weights = {
            "encode": scale(features, HIDDEN),
            "encode_bias": np.zeros(HIDDEN),
            "look": scale(HIDDEN, GATE),
            "gate": scale(HIDDEN, GATE),
            "attend": scale(GATE, 1)[:, 0],
            "score": scale(HIDDEN, 1)[:, 0],
            "score_bias": np.zeros(1),
        }

    def _forward(self, passages: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, np.cumsum(sizes) - sizes
        x = np.clip((passages - self.mean) / self.scale, -8, 8)
        encoded = np.tanh(x @ w["encode"] + w["encode_bias"])
        look, gate = np.tanh(encoded @ w["look"]), _sigmoid(encoded @ w["gate"])
        heat = (look * gate) @ w["attend"]
        heat = np.exp(heat - np.repeat(np.maximum.reduceat(heat, starts), sizes))
        attention = heat / np.repeat(np.add.reduceat(heat, starts), sizes)
        text = np.add.reduceat(attention[:, None] * encoded, starts)
        chance = _sigmoid(text @ w["score"] + w["score_bias"])
        return {"x": x, "encoded": encoded, "look": look, "gate": gate, "attention": attention, "text": text, "chance": chance}

    def scores(self, passages: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The chance of label 1 for texts with ``sizes`` passages each, all at least one."""
        return self._forward(passages, sizes)["chance"]

    def _gradients(self, passages, sizes, labels, importance) -> dict[str, np.ndarray]:
        w, f, starts = self.weights, self._forward(passages, sizes), np.cumsum(sizes) - sizes
        error = (f["chance"] - labels) * importance / importance.sum()
        of_text = np.repeat(error[:, None] * w["score"], sizes, axis=0)
        pull = (of_text * f["encoded"]).sum(axis=1)
        mean_pull = np.repeat(np.add.reduceat(f["attention"] * pull, starts), sizes)
        of_heat = f["attention"] * (pull - mean_pull)
        of_look = of_heat[:, None] * w["attend"] * f["gate"] * (1 - f["look"] ** 2)
        of_gate = of_heat[:, None] * w["attend"] * f["look"] * f["gate"] * (1 - f["gate"])
        of_encoded = f["attention"][:, None] * of_text + of_look @ w["look"].T + of_gate @ w["gate"].T
        inner = of_encoded * (1 - f["encoded"] ** 2)
        return {
            "encode": f["x"].T @ inner,
            "encode_bias": inner.sum(axis=0),
            "look": f["encoded"].T @ of_look,
            "gate": f["encoded"].T @ of_gate,
            "attend": (f["look"] * f["gate"]).T @ of_heat,
            "score": f["text"].T @ error,
            "score_bias": error.sum(keepdims=True),
        }

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, importance: np.ndarray, epochs: int = 40, batch: int = 64):
        """Adam on the weighted log loss."""
        together = np.concatenate(texts)
        self.mean, self.scale = together.mean(axis=0), together.std(axis=0) + 1e-3
        rng, step = np.random.default_rng(11), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for start in range(0, len(order), batch):
                chosen, step = order[start : start + batch], step + 1
                sizes = np.array([len(texts[i]) for i in chosen])
                passages = np.concatenate([texts[i] for i in chosen])
                for k, g in self._gradients(passages, sizes, labels[chosen], importance[chosen]).items():
                    g = g + 1e-4 * self.weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    rate = 0.005 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    self.weights[k] = self.weights[k] - rate * first[k] / (np.sqrt(second[k]) + 1e-8)
        return self
