"""A bidirectional gated recurrent network with attention pooling, in numpy.

The input of a step is a word: its own vector and the mean vector of its character
n-grams, side by side. Both directions read a window of words; attention weighs their
states, and one unit turns the weighted sum into the log-odds of the label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD_BITS = 15
GRAM_BITS = 16
WIDTH = 8  # of a word's vector, of an n-gram's vector and of the state of one direction
NO_WORD = 1 << WORD_BITS
RATE = 0.02
DECAY = 0.02  # pull of the vectors towards zero, for each step and unit of rate
DROPPED = 0.5  # share of words that training shows by their characters alone


@dataclass
class Words:
    """Distinct words: bucket of each, and the n-gram buckets of all in a row with their counts."""

    buckets: np.ndarray
    grams: np.ndarray
    counts: np.ndarray

    def gram_means(self, table: np.ndarray) -> np.ndarray:
        out = np.zeros((len(self.buckets), table.shape[1]), table.dtype)
        has = self.counts > 0
        if has.any():
            out[has] = np.add.reduceat(table[self.grams], (np.cumsum(self.counts) - self.counts)[has]) / self.counts[has, None]
        return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


class Network:
    def __init__(self, seed: int = 11):
        random = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return random.normal(0, shape[0] ** -0.5 / 2, shape).astype(np.float32)

        self.p = {
            "words": random.normal(0, 0.05, (NO_WORD + 1, WIDTH)).astype(np.float32),
            "grams": random.normal(0, 0.05, (1 << GRAM_BITS, WIDTH)).astype(np.float32),
            "input": normal(2 * WIDTH, 6 * WIDTH),
            "state0": normal(WIDTH, 3 * WIDTH),
            "state1": normal(WIDTH, 3 * WIDTH),
            "bias": np.zeros(6 * WIDTH, np.float32),
            "attend": normal(2 * WIDTH, WIDTH),
            "weigh": normal(WIDTH),
            "out": normal(2 * WIDTH),
            "shift": np.zeros(1, np.float32),
        }
        self.p["words"][NO_WORD] = 0
        self.known = np.ones(NO_WORD + 1, bool)

    def know(self, words: np.ndarray) -> None:
        """Give vectors of their own to these word buckets only; all others are read by their characters."""
        self.known[:NO_WORD] = words

    def inputs(self, words: Words) -> np.ndarray:
        """What every distinct word adds to the gates of both directions."""
        p = self.p
        buckets = np.where(self.known[words.buckets], words.buckets, NO_WORD)
        return p["words"][buckets] @ p["input"][:WIDTH] + words.gram_means(p["grams"]) @ p["input"][WIDTH:] + p["bias"]

    def forward(self, gates: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, dict]:
        """Log-odds of windows. gates: (steps, windows, 6 * WIDTH) input parts; real: (steps, windows), false for padding."""
        steps, n, _ = gates.shape
        states = np.zeros((steps, n, 2 * WIDTH), np.float32)
        kept = []
        for side, order in enumerate((range(steps), range(steps - 1, -1, -1))):
            h, u = np.zeros((n, WIDTH), np.float32), self.p[f"state{side}"]
            mine = slice(side * WIDTH, (side + 1) * WIDTH)
            for t in order:
                x, s = gates[t, :, side * 3 * WIDTH : (side + 1) * 3 * WIDTH], h @ u
                zr = sigmoid(x[:, : 2 * WIDTH] + s[:, : 2 * WIDTH])
                z, r = zr[:, :WIDTH], zr[:, WIDTH:]
                new = np.tanh(x[:, 2 * WIDTH :] + r * s[:, 2 * WIDTH :])
                kept.append((side, t, h, z, r, new, s[:, 2 * WIDTH :]))
                h = new + z * (h - new)
                states[t, :, mine] = h
        seen = np.tanh(states @ self.p["attend"])
        weight = np.where(real, seen @ self.p["weigh"], -1e9)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = (weight[:, :, None] * states).sum(0)
        return pooled @ self.p["out"] + self.p["shift"][0], {"kept": kept, "states": states, "seen": seen, "weight": weight, "pooled": pooled}

    def backward(self, slope: np.ndarray, memory: dict) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the dense parameters and of the gates' inputs, for the slope of the loss by log-odds."""
        p, states, seen, weight = self.p, memory["states"], memory["seen"], memory["weight"]
        grad = {"out": memory["pooled"].T @ slope, "shift": slope.sum(keepdims=True)}
        d_pooled = slope[:, None] * p["out"]
        d_states = weight[:, :, None] * d_pooled
        d_weight = (states * d_pooled).sum(2)
        d_weight = weight * (d_weight - (weight * d_weight).sum(0))
        d_seen = d_weight[:, :, None] * p["weigh"] * (1 - seen * seen)
        grad["weigh"] = np.einsum("tn,tnk->k", d_weight, seen)
        grad["attend"] = np.einsum("tni,tnk->ik", states, d_seen)
        d_states = d_states + d_seen @ p["attend"].T
        d_gates = np.zeros((*states.shape[:2], 6 * WIDTH), np.float32)
        carried = {0: 0.0, 1: 0.0}
        for side in (0, 1):
            grad[f"state{side}"] = np.zeros_like(p[f"state{side}"])
        for side, t, h, z, r, new, s in reversed(memory["kept"]):
            d = d_states[t, :, side * WIDTH : (side + 1) * WIDTH] + carried[side]
            d_new = d * (1 - z) * (1 - new * new)
            d_s = np.concatenate([d * (h - new) * z * (1 - z), d_new * s * r * (1 - r), d_new * r], 1)
            d_gates[t, :, side * 3 * WIDTH : (side + 1) * 3 * WIDTH] = np.concatenate([d_s[:, : 2 * WIDTH], d_new], 1)
            grad[f"state{side}"] += h.T @ d_s
            carried[side] = d * z + d_s @ p[f"state{side}"].T
        return grad, d_gates

    def fit(self, words: Words, windows: np.ndarray, labels: np.ndarray, updates: int, batch: int = 128, seed: int = 5) -> None:
        """Logistic loss by adaptive gradient steps. windows: distinct word numbers, -1 for padding."""
        if not len(labels):
            return
        random = np.random.default_rng(seed)
        past = {name: np.full_like(value, 1e-4) for name, value in self.p.items()}
        begins = np.cumsum(words.counts) - words.counts
        order = random.permutation(len(labels))
        for k in range(updates):
            rows = order[np.arange(k * batch, (k + 1) * batch) % len(order)]
            used, at = np.unique(windows[rows].T, return_inverse=True)
            at = at.reshape(windows.shape[1], len(rows))
            real = used >= 0
            own = np.maximum(used, 0)
            counts = np.where(real, words.counts[own], 0)
            shown = real & self.known[words.buckets[own]] & (random.random(len(used)) > DROPPED)
            some = Words(np.where(shown, words.buckets[own], NO_WORD), words.grams[np.concatenate([np.arange(b, b + c) for b, c in zip(begins[own], counts)])], counts)
            raw, memory = self.forward(self.inputs(some)[at], real[at])
            slope = ((sigmoid(raw) - labels[rows]) / len(rows)).astype(np.float32)
            grad, d_gates = self.backward(slope, memory)
            d_word = np.zeros((len(used), 6 * WIDTH), np.float32)
            np.add.at(d_word, at.ravel(), d_gates.reshape(-1, 6 * WIDTH))
            vectors = np.concatenate([self.p["words"][some.buckets], some.gram_means(self.p["grams"])], 1)
            grad |= {"bias": d_word.sum(0), "input": vectors.T @ d_word}
            d_vector = d_word @ self.p["input"].T
            spread = np.repeat(d_vector[:, WIDTH:] / np.maximum(counts, 1)[:, None], counts, 0)
            for name, index, value in (("words", some.buckets[shown], d_vector[shown, :WIDTH]), ("grams", some.grams, spread)):
                places, back = np.unique(index, return_inverse=True)
                total = np.zeros((len(places), WIDTH), np.float32)
                np.add.at(total, back, value)
                past[name][places] += total**2
                self.p[name][places] -= RATE * (total / np.sqrt(past[name][places]) + DECAY * self.p[name][places])
            for name, value in grad.items():
                past[name] += value**2
                self.p[name] -= RATE * value / np.sqrt(past[name])
