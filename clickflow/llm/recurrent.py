"""A bidirectional gated recurrent network with attention pooling, in numpy.

Every word has two inputs: a learned vector of its own if it is in the vocabulary, and
the mean of learned vectors of its character triples, so unseen spellings carry meaning too.
Training minimises the log loss of windows by Adam.
"""

from __future__ import annotations

import numpy as np

from clickflow.llm import text_arrays

WINDOW = 48
STEP = 32
TRIPLES = 4096
_punctuation = np.zeros(256, bool)
_punctuation[list(b"""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~""")] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def word_table(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words without case and closing punctuation: hashes, triples and the triples' words;
    then for every word of the texts its place in the table and its row."""
    starts, ends, rows = text_arrays.word_spans(data, offsets)
    for _ in range(3):
        ends = ends - (_punctuation[data[ends - 1]] & (ends > starts + 1))
    hashes, first, place = np.unique(text_arrays.span_hashes(data, starts, ends, fold_case=True),
                                     return_index=True, return_inverse=True)
    s, length = starts[first], np.maximum(ends[first] - starts[first] - 2, 0)
    owner = np.repeat(np.arange(len(first)), length)
    at = np.repeat(s - (np.cumsum(length) - length), length) + np.arange(length.sum())
    triple = np.zeros(len(at), np.uint64)
    for i in range(3):
        triple = triple << np.uint64(8) | _lower[data[at + i]]
    return hashes, (text_arrays.mix(triple) % np.uint64(TRIPLES)).astype(np.int64), owner, place.ravel(), rows


def cut_windows(rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words, lengths and rows of overlapping windows that cover every word."""
    begin = np.searchsorted(rows, np.arange(n_rows + 1))
    words = np.diff(begin)
    each = np.where(words > 0, np.maximum(-(-(words - (WINDOW - STEP)) // STEP), 1), 0)
    owner = np.repeat(np.arange(n_rows), each)
    number = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    first = begin[owner] + number * STEP
    return first, np.minimum(begin[owner + 1] - first, WINDOW), owner


class WindowClassifier:
    def __init__(self, vocabulary: np.ndarray, size: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.vocabulary, self.size = np.sort(vocabulary), size
        n, h = len(vocabulary) + 1, size
        self.p = {
            "word": rng.normal(0, 0.1, (n, h)), "triple": rng.normal(0, 0.1, (TRIPLES, h)),
            "in": rng.normal(0, 0.5, (2 * h, 6 * h)), "gate": np.zeros(6 * h),
            "again0": rng.normal(0, 0.3, (h, 3 * h)), "again1": rng.normal(0, 0.3, (h, 3 * h)),
            "look": rng.normal(0, 0.3, 2 * h), "out": rng.normal(0, 0.3, 2 * h), "bias": np.zeros(1),
        }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}
        self.scale, self.shift = 1.0, 0.0

    def inputs(self, hashes: np.ndarray, triples: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The input vector of each distinct word, its vocabulary place and its number of triples."""
        place = np.searchsorted(self.vocabulary, hashes)
        known = self.vocabulary[np.minimum(place, len(self.vocabulary) - 1)] == hashes if len(self.vocabulary) else np.zeros(len(hashes), bool)
        place = np.where(known, place, len(self.vocabulary))
        count = np.bincount(owner, minlength=len(hashes))
        chars = np.zeros((len(hashes), self.size), np.float32)
        full = np.flatnonzero(count)
        if len(full):
            chars[full] = np.add.reduceat(self.p["triple"][triples], (np.cumsum(count) - count)[full], axis=0) / count[full, None]
        word = self.p["word"][place] * (place < len(self.vocabulary))[:, None]
        return np.concatenate([word, chars], axis=1), place, count

    def _run(self, gates: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States of both directions, (step, window, 2 * size)."""
        steps, n, h = gates.shape[0], gates.shape[1], self.size
        states = np.zeros((steps, n, 2 * h), np.float32)
        for way in (0, 1):
            again, state = self.p[f"again{way}"], np.zeros((n, h), np.float32)
            for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
                x, back = gates[t, :, 3 * h * way:3 * h * (way + 1)], state @ again
                zr = _sigmoid(x[:, :2 * h] + back[:, :2 * h])
                new = np.tanh(x[:, 2 * h:] + zr[:, h:] * back[:, 2 * h:])
                if keep is not None:
                    keep.append((way, t, state, back, zr, new))
                state = (new + zr[:, :h] * (state - new)) * mask[t][:, None]
                states[t, :, way * h:(way + 1) * h] = state
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weight = np.exp(np.clip(states @ self.p["look"], -30, 30)) * mask
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return pooled @ self.p["out"] + self.p["bias"], weight, pooled

    def window_logits(self, vectors: np.ndarray, words: np.ndarray, first: np.ndarray, length: np.ndarray,
                      batch: int = 4096) -> np.ndarray:
        """Logits of the windows; ``words`` are places in ``vectors``."""
        table = vectors @ self.p["in"] + self.p["gate"]
        out = np.zeros(len(first), np.float32)
        for i in range(0, len(first), batch):
            steps = np.arange(WINDOW)[:, None]
            mask = (steps < length[i:i + batch]).astype(np.float32)
            at = np.minimum(first[i:i + batch] + steps, len(words) - 1)
            out[i:i + batch] = self._pool(self._run(table[words[at]], mask), mask)[0]
        return out

    def gradients(self, hashes, triples, owner, words, first, length, labels, weights) -> tuple[float, dict]:
        """Weighted log loss of the windows and its gradients."""
        p, h = self.p, self.size
        steps = np.arange(WINDOW)[:, None]
        mask = (steps < length).astype(np.float32)
        used, at = np.unique(words[np.minimum(first + steps, len(words) - 1)], return_inverse=True)  # only the batch's words
        at = at.reshape(mask.shape)
        begin, end = np.searchsorted(owner, used), np.searchsorted(owner, used, "right")
        owner = np.repeat(np.arange(len(used)), end - begin)
        triples = triples[np.arange(len(owner)) + np.repeat(begin - np.cumsum(end - begin) + (end - begin), end - begin)]
        vectors, place, count = self.inputs(hashes[used], triples, owner)
        keep: list = []
        x = vectors[at]
        states = self._run(x @ p["in"] + p["gate"], mask, keep)
        logit, weight, pooled = self._pool(states, mask)
        prob = _sigmoid(logit)
        loss = -np.sum(weights * np.log(np.where(labels == 1, prob, 1 - prob) + 1e-7))
        d = ((prob - labels) * weights).astype(np.float32)
        g = {"out": pooled.T @ d, "bias": d.sum(keepdims=True)}
        d_pooled = d[:, None] * p["out"]
        d_weight = np.einsum("nh,tnh->tn", d_pooled, states)
        d_look = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["look"] = np.einsum("tn,tnh->h", d_look, states)
        d_states = weight[:, :, None] * d_pooled + d_look[:, :, None] * p["look"]
        d_gates = np.zeros((*mask.shape, 6 * h), np.float32)
        g["again0"], g["again1"] = np.zeros_like(p["again0"]), np.zeros_like(p["again1"])
        carried = {0: 0.0, 1: 0.0}
        for way, t, state, back, zr, new in reversed(keep):
            ds = (d_states[t, :, way * h:(way + 1) * h] + carried[way]) * mask[t][:, None]
            z, r = zr[:, :h], zr[:, h:]
            d_new = ds * (1 - z) * (1 - new * new)
            d_zr = np.concatenate([ds * (state - new), d_new * back[:, 2 * h:]], axis=1) * zr * (1 - zr)
            d_back = np.concatenate([d_zr, d_new * r], axis=1)
            g[f"again{way}"] += state.T @ d_back
            carried[way] = ds * z + d_back @ p[f"again{way}"].T
            d_gates[t, :, 3 * h * way:3 * h * (way + 1)] = np.concatenate([d_zr, d_new], axis=1)
        flat = d_gates.reshape(-1, 6 * h)
        g["in"], g["gate"] = x.reshape(-1, 2 * h).T @ flat, flat.sum(axis=0)
        d_vectors = np.zeros_like(vectors)
        np.add.at(d_vectors, at.ravel(), flat @ p["in"].T)
        known = place < len(self.vocabulary)
        g["word"], g["triple"] = np.zeros_like(p["word"]), np.zeros_like(p["triple"])
        g["word"][place[known]] = d_vectors[known, :h]
        np.add.at(g["triple"], triples, (d_vectors[:, h:] / np.maximum(count, 1)[:, None])[owner])
        return float(loss), g


class Adam:
    def __init__(self, params: dict[str, np.ndarray], rate: float):
        self.params, self.rate, self.t = params, rate, 0
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.t += 1
        for k, g in gradients.items():
            self.m[k] += 0.1 * (g - self.m[k])
            self.v[k] += 0.001 * (g * g - self.v[k])
            self.params[k] -= self.rate * (self.m[k] / (1 - 0.9**self.t)) / (np.sqrt(self.v[k] / (1 - 0.999**self.t)) + 1e-8)


def fit_logistic(x: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a one-input logistic regression, by damped Newton steps."""
    x, a, b = x.astype(float), 1.0, 0.0
    for _ in range(steps):
        p = _sigmoid(a * x + b)
        w = p * (1 - p) + 1e-6
        grad = np.array([((p - labels) * x).sum() + 0.1 * (a - 1), (p - labels).sum() + 0.01 * b])
        hess = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.01]])
        step = np.clip(np.linalg.solve(hess, grad), -1, 1)
        a, b = a - step[0], b - step[1]
    return float(a), float(b)
