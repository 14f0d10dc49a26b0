"""A small causal self-attention network in numpy that mixes experts for the next subword.

Subwords are reduced to classes: one each for the frequent ones, and one for
all others.  Texts are cut into blocks; a block attends to itself and the block
before it, so context windows overlap by half and every subword is predicted
once.  The network weighs experts, each of which tilts the corpus' own table of
what follows what towards some classes.  Each is a distribution over all classes,
so their mixture is one too and no sum over the vocabulary is needed per subword.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

BLOCK = 16  # subwords predicted per window; the window also sees the block before
WIDTH = 24  # of a subword's embedding
KEYS = 12
HIDDEN = 32
EXPERTS = 32  # learned versions of the table
STEPS = 500  # batches that one task trains on
BATCH = 256  # windows in one of them
RATE = 0.01
NEVER = -1e9
GROUP = 16  # classes whose rows are added up together
SLICE = 128  # windows whose gradients are computed at once, so that they stay in the processor's cache


def _exponentials(x: np.ndarray, visible: np.ndarray | None) -> np.ndarray:
    """exp(x) up to a factor per row, and zero where ``visible`` is."""
    if x.max() > 80 or x.min() < -80:  # only then are rows shifted, which takes longest
        if visible is not None:
            x += np.where(visible, np.float32(0), np.float32(NEVER))
        x -= x.max(-1, keepdims=True)
    np.exp(x, out=x)
    if visible is not None:
        x *= visible
    return x


def _totals(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which a product with ones finds fastest."""
    return x @ np.ones((x.shape[-1], 1), np.float32)


def _sums(rows: np.ndarray, classes: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows of each class: of ``GROUP`` classes at once, as a product with ones and zeros."""
    order = np.argsort(classes, kind="stable")
    rows, classes = rows.take(order, 0), classes[order]
    member = np.eye(GROUP, dtype=np.float32).take(classes % GROUP, 0)
    sums = np.empty((-(-size // GROUP), GROUP, rows.shape[1]), np.float32)
    ends = np.searchsorted(classes, np.arange(0, size + GROUP, GROUP)).tolist()
    for (i, j), group in zip(pairwise(ends), sums):
        np.matmul(member[i:j].T, rows[i:j], out=group)
    return sums.reshape(-1, rows.shape[1])[:size]


class AttentionModel:
    """Weights of the network for a table ``follows`` (class before, class): probabilities from the corpus."""

    def __init__(self, follows: np.ndarray, seed: int = 0):
        random, classes = np.random.default_rng(seed), len(follows)
        size = {
            "embed": (classes, WIDTH), "query": (WIDTH, KEYS), "key": (WIDTH, KEYS), "value": (WIDTH, WIDTH),
            "hidden": (2 * WIDTH, HIDDEN), "mix": (HIDDEN, EXPERTS), "tilt": (classes, EXPERTS),
        }
        self.w = {name: random.normal(0, s[0] ** -0.5, s).astype(np.float32) for name, s in size.items()}
        self.w["embed"] *= classes**0.5 / 2
        self.w["tilt"] *= classes**0.5 / 10
        self.w |= {
            "near": np.zeros(2 * BLOCK, np.float32),
            "hidden_bias": np.zeros(HIDDEN, np.float32),
            "mix_bias": np.zeros(EXPERTS, np.float32),
        }
        self.follows = follows.astype(np.float32)
        self.leads = np.ascontiguousarray(self.follows.T)
        back = np.arange(2 * BLOCK)[:, None] - np.arange(2 * BLOCK)  # how far back a query's keys lie
        self.back, self.visible = np.maximum(back, 0), (back >= 0).astype(np.float32)

    def finish(self) -> None:
        """Compute once per class what windows need of it, so that they only look it up."""
        w = self.w
        self.factor = np.exp(w["tilt"])  # what the experts make of the table: a factor per class,
        self.scale = 1 / (self.follows @ self.factor)  # and one that makes each row sum to one
        self.query, self.key = w["embed"] @ w["query"], w["embed"] @ w["key"]
        self.value = w["embed"] @ (w["value"] @ w["hidden"][WIDTH:])
        self.own = w["embed"] @ w["hidden"][:WIDTH] + w["hidden_bias"]

    def _attend(self, x: np.ndarray, window: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Queries, keys, values, attention and context of ``x``, the end of each ``window`` of two blocks.

        Where the second block is the ``first`` of a text, it does not see the one before.
        """
        query, key, value = self.query.take(x, 0), self.key.take(window, 0), self.value.take(window, 0)
        seen = query @ key.transpose(0, 2, 1)
        seen += self.w["near"][self.back[-x.shape[1] :]]
        visible = self.visible[-x.shape[1] :]
        if first.any():
            visible = np.repeat(visible[None], len(x), 0)
            visible[first, -BLOCK:, :BLOCK] = 0
        attention = _exponentials(seen, visible)
        attention /= _totals(attention)
        return query, key, value, attention, attention @ value

    def _choose(self, x: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer, and each expert's share up to a factor per subword."""
        z = self.own.take(x.ravel(), 0)
        z += context.reshape(-1, HIDDEN)
        np.maximum(z, 0, out=z)
        shares = z @ self.w["mix"]
        shares += self.w["mix_bias"]
        return z, _exponentials(shares, None)

    def probability(self, x: np.ndarray, y: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Of each class in ``y``, which follows the one at the same place in ``x``."""
        window = np.concatenate([np.roll(x, 1, 0), x], 1)
        _, shares = self._choose(x, self._attend(x, window, first)[-1])
        total = _totals(shares)
        shares *= self.scale.take(x.ravel(), 0)
        shares *= self.factor.take(y.ravel(), 0)
        return self.follows[x, y] * (_totals(shares) / total).reshape(x.shape)

    def _changes(self, x: np.ndarray, y: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """How the loss of some windows changes with what :meth:`finish` computed, and with the other weights."""
        query, key, value, attention, context = self._attend(x, x, first)
        z, shares = self._choose(x, context)
        part = shares * self.scale.take(x.ravel(), 0)
        part *= self.factor.take(y.ravel(), 0)
        part /= _totals(part)
        shares /= _totals(shares)
        shares -= part
        own = shares @ self.w["mix"].T
        own *= z > 0
        d = own.reshape(context.shape)
        seen = d @ value.transpose(0, 2, 1)
        context *= d
        seen -= _totals(context)
        seen *= attention
        near = np.ones(len(x), np.float32) @ seen.reshape(len(x), -1)
        changes = part, own, attention.transpose(0, 2, 1) @ d, seen @ key, seen.transpose(0, 2, 1) @ query
        changes = np.concatenate([c.reshape(x.size, -1) for c in changes], 1)
        ones, size = np.ones(x.size, np.float32), len(self.follows)
        return _sums(changes, x.ravel(), size), _sums(part, y.ravel(), size), z.T @ shares, ones @ shares, near

    def _gradients(self, x: np.ndarray, y: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Of the loss per subword, for pairs of blocks; the second also sees the one before unless it is a ``first``."""
        self.finish()
        w, n = self.w, x.size
        x, y, first = x.reshape(-1, 2 * BLOCK), y.reshape(-1, 2 * BLOCK), first[1::2]
        slices = [slice(at, at + SLICE) for at in range(0, len(x), SLICE)]
        sums, used, mix, mix_bias, near = map(sum, zip(*(self._changes(x[s], y[s], first[s]) for s in slices)))
        before, own, values, queries, keys = np.split(sums, np.cumsum([EXPERTS, HIDDEN, HIDDEN, KEYS]), 1)
        embed, early, late = w["embed"], w["hidden"][:WIDTH], w["hidden"][WIDTH:]
        passed = embed.T @ values
        g = {
            "embed": own @ early.T + values @ (w["value"] @ late).T + queries @ w["query"].T + keys @ w["key"].T,
            "query": embed.T @ queries,
            "key": embed.T @ keys,
            "value": passed @ late.T,
            "hidden": np.concatenate([embed.T @ own, w["value"].T @ passed]),
            "hidden_bias": own.sum(0),
            "mix": mix,
            "mix_bias": mix_bias,
            "tilt": self.factor * (self.leads @ (before * self.scale)) - used,
            "near": np.bincount(self.back.ravel(), near * self.visible.ravel(), 2 * BLOCK).astype(np.float32),
        }
        return {name: v / n for name, v in g.items()}

    def weights(self) -> np.ndarray:
        """All weights in a row."""
        return np.concatenate([v.ravel() for v in self.w.values()])

    def take(self, weights: np.ndarray) -> None:
        """Replace all weights by those of :meth:`weights`."""
        ends = np.cumsum([v.size for v in self.w.values()])
        for (name, old), new in zip(self.w.items(), np.split(weights.astype(np.float32), ends[:-1])):
            self.w[name] = new.reshape(old.shape)

    def train(self, windows: np.ndarray, steps: int = STEPS, done: float = 0.0, share: float = 1.0) -> None:
        """Fit by Adam to all windows of 2 * BLOCK + 1 consecutive classes.

        Each window is used at least once, and all of them again until there were
        ``steps`` batches.  ``done`` is how much of the whole training lies behind,
        ``share`` how much of it this is; the rate falls accordingly.
        """
        random = np.random.default_rng(1)
        mean, square = ({n: np.zeros_like(v) for n, v in self.w.items()} for _ in range(2))
        steps = max(steps, -(-len(windows) // BATCH)) if len(windows) else 0
        order = np.empty(0, np.int64)
        for step in range(1, steps + 1):
            while len(order) < min(BATCH, len(windows)):
                order = np.append(order, random.permutation(len(windows)))
            some, order = windows[order[:BATCH]], order[BATCH:]
            x, y = some[:, :-1].reshape(-1, BLOCK), some[:, 1:].reshape(-1, BLOCK)
            rate = RATE * min(step / 50, 1 - done - share * step / (steps + 1))
            for name, g in self._gradients(x, y, np.arange(len(x)) % 2 == 0).items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                self.w[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
        self.finish()
