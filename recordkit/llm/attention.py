"""A small causal self-attention model of token sequences, in numpy.

The next token is predicted from the last one, the one before it, and a weighted
mean over the tokens before those, whose weights come from comparing the last token
with each of them (one attention head with learned weights for the distance). The
probability of a token is that of its *class* times that within the class, so a
prediction costs two sums over the square root of the vocabulary, not one over all.

Sequences are cut into blocks. A block is a batch entry whose window also holds the
tokens before it as context, so windows overlap and every token is scored once.
Masks keep a token from seeing later ones and other texts.

Tokens that the training texts don't have share one entry of the vocabulary, whose
probability is divided among them.
"""

from __future__ import annotations

import numpy as np

BLOCK = 16
CONTEXT = 16
HEAD = 16
HIDDEN = 32
FORBIDDEN = np.float32(-30)  # e to this power is as good as 0
RATE = 0.02
# Share of the probability that all tokens have alike, so that none is impossible.
ANY = 0.001
# Blocks scored at once, so that they fit the processor's cache.
BATCH = 256
# The same for training.
LEARNED = 512
# Steps in a round of training, unless one would take more than the most blocks, and the least for a step.
STEPS = 150
LEAST, MOST = 128, 4096


class Vocabulary:
    """Tokens by falling frequency, and their classes."""

    def __init__(self, counts: np.ndarray):
        """``counts`` has the occurrences of every token id in the training texts."""
        order = np.argsort(-counts, kind="stable")
        self.known = int((counts > 0).sum())
        self.unseen = len(counts) - self.known
        self.rank = np.full(len(counts), self.known, np.int32)
        self.rank[order[:self.known]] = np.arange(self.known)
        self.members = int(np.ceil(np.sqrt(self.known + 1)))
        self.classes = -(-(self.known + 1) // self.members)
        self.counts = np.append(counts[order[:self.known]], 0)

    def shapes(self) -> dict[str, tuple[int, ...]]:
        n, c, m = self.known + 1, self.classes, self.members
        # What a token brings as one that is seen (key and value) and as the last one (query and state) lies together.
        return {"seen": (n, 2 * HEAD), "own": (n, HEAD + HIDDEN), "before": (n, HIDDEN), "mix": (HEAD, HIDDEN),
                "distance": (CONTEXT + 1,), "class": (HIDDEN, c), "class_bias": (c,),
                "member": (c, HIDDEN, m), "member_bias": (c, m)}

    def weights(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Views of a model's vector by name."""
        found, at = {}, 0
        for name, shape in self.shapes().items():
            size = int(np.prod(shape))
            found[name] = vector[at:at + size].reshape(shape)
            at += size
        return found

    def initial(self) -> np.ndarray:
        """A model that predicts tokens by their frequency."""
        vector = np.zeros(sum(int(np.prod(s)) for s in self.shapes().values()), np.float32)
        weights, draw = self.weights(vector), np.random.default_rng(1)
        seen, own = weights["seen"], weights["own"]
        for part in (own[:, :HEAD], seen[:, :HEAD], seen[:, HEAD:], own[:, HEAD:], weights["before"], weights["mix"],
                     weights["distance"], weights["class"], weights["class_bias"], weights["member"]):
            part[:] = draw.standard_normal(part.shape) * 0.1
        every = np.full(self.classes * self.members, 1e-6)
        every[:len(self.counts)] = self.counts + 0.5
        every = every.reshape(self.classes, self.members)
        weights["member_bias"][:] = np.log(every)
        weights["class_bias"][:] = np.log(every.sum(1))
        weights["distance"][:] = 0
        return vector


class Stream:
    """Texts one after the other, cut into blocks; ``lengths`` has the tokens of each, its end included."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, end: int, none: int):
        n = len(tokens)
        first = np.cumsum(lengths) - lengths
        self.size, self.blocks = n, -(-n // BLOCK)
        full = self.blocks * BLOCK
        self.target = np.zeros(full, np.int32)
        self.target[:n] = tokens
        # Context comes first; a text is preceded by an end, and that by nothing.
        self.last = np.full(CONTEXT + full, none, np.int32)
        self.last[CONTEXT + 1:CONTEXT + n] = tokens[:-1]
        self.last[CONTEXT + first] = end
        self.before = np.full(full, none, np.int32)
        self.before[1:] = self.last[CONTEXT:-1]
        self.before[first] = none
        self.start = np.full(full, n, np.int64)
        self.start[:n] = np.repeat(first, lengths)


_DISTANCE = np.arange(BLOCK)[:, None] + CONTEXT - np.arange(BLOCK + CONTEXT)
_VISIBLE = (_DISTANCE >= 0) & (_DISTANCE <= CONTEXT)  # wherever a text stands, it gets the same scores


def _scores(query: np.ndarray, key: np.ndarray, distance: np.ndarray, stream: Stream, at: np.ndarray
            ) -> np.ndarray:
    """How much each token of a block looks at each one of its window, before normalisation."""
    scores = query @ key.transpose(0, 2, 1)
    scores += np.where(_VISIBLE, distance[np.clip(_DISTANCE, 0, CONTEXT)], FORBIDDEN)
    start = stream.start.reshape(-1, BLOCK)[at]
    mixed = np.flatnonzero(start[:, -1] > at * BLOCK - CONTEXT)
    if len(mixed):
        seen = (at[mixed] * BLOCK - CONTEXT)[:, None] + np.arange(BLOCK + CONTEXT)
        scores[mixed] += np.where(seen[:, None, :] < start[mixed][:, :, None], FORBIDDEN, np.float32(0))
    return np.exp(scores, out=scores)


def log_probabilities(vocabulary: Vocabulary, vector: np.ndarray, stream: Stream) -> np.ndarray:
    """Natural logarithm of the probability of every token, given those before it."""
    w = vocabulary.weights(vector)
    n, tail = stream.blocks, BLOCK + CONTEXT
    # The mean over values is mixed into the hidden state; mixing the values first saves a step per token.
    key, value, query, state = w["seen"][:, :HEAD], w["seen"][:, HEAD:], w["own"][:, :HEAD], w["own"][:, HEAD:]
    both = np.concatenate([key, value @ w["mix"], np.ones((len(key), 1), np.float32)], axis=1)
    ones = np.ones(max(vocabulary.classes, vocabulary.members), np.float32)  # sums as products are faster
    hidden = np.empty((n * BLOCK, HIDDEN), np.float32)
    found = np.empty(n * BLOCK, np.float32)
    group, member = np.divmod(stream.target, vocabulary.members)
    for a in range(0, n, BATCH):
        b = min(n, a + BATCH)
        rows = slice(a * BLOCK, b * BLOCK)
        seen = both[stream.last[a * BLOCK:b * BLOCK + CONTEXT]]
        step = seen.strides[0]
        seen = np.lib.stride_tricks.as_strided(
            seen, (b - a, tail, seen.shape[1]), (BLOCK * step, step, seen.itemsize))
        last = stream.last[a * BLOCK + CONTEXT:b * BLOCK + CONTEXT]
        scores = _scores(query[last].reshape(b - a, BLOCK, HEAD), seen[:, :, :HEAD], w["distance"],
                         stream, np.arange(a, b))
        mean = (scores @ seen[:, :, HEAD:]).reshape(-1, HIDDEN + 1)
        h = hidden[rows]
        np.divide(mean[:, :HIDDEN], mean[:, HIDDEN:], out=h)
        h += state[last]
        h += w["before"][stream.before[rows]]
        np.tanh(h, out=h)
        odds = h @ w["class"]
        odds += w["class_bias"]
        np.exp(odds, out=odds)
        found[rows] = np.log(odds[np.arange(len(odds)), group[rows]] / (odds @ ones[:odds.shape[1]]))
    order = np.argsort(group.astype(np.int16 if vocabulary.classes < 1 << 15 else np.int32), kind="stable")
    bounds = np.searchsorted(group[order], np.arange(vocabulary.classes + 1))
    for c in range(vocabulary.classes):
        for a in range(bounds[c], bounds[c + 1], BATCH * BLOCK):
            own = order[a:min(bounds[c + 1], a + BATCH * BLOCK)]
            odds = hidden[own] @ w["member"][c]
            odds += w["member_bias"][c]
            np.exp(odds, out=odds)
            found[own] += np.log(odds[np.arange(len(own)), member[own]] / (odds @ ones[:odds.shape[1]]))
    found = found[:stream.size]
    found[stream.target[:stream.size] == vocabulary.known] -= np.log(max(vocabulary.unseen, 1))
    np.exp(found, out=found)
    found *= np.float32(1 - ANY)
    found += np.float32(ANY / (vocabulary.known + vocabulary.unseen))
    return np.log(found, out=found)


def _add(total: np.ndarray, tokens: np.ndarray, values: np.ndarray) -> None:
    """Adds each row of ``values`` to the row of its token."""
    tokens = tokens.ravel()
    if len(total) <= 1 << 16:  # numbers of 16 bits are sorted in linear time
        tokens = tokens.astype(np.uint16)
    order = np.argsort(tokens, kind="stable")
    own = tokens[order]
    first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
    total[own[first]] += np.add.reduceat(values.reshape(-1, values.shape[-1]).take(order, 0), first)


def _wrong(odds: np.ndarray, right: np.ndarray, counted: np.ndarray) -> float:
    """Turns odds into probabilities less the right answer, in place; returns the loss."""
    np.exp(odds, out=odds)
    k = np.arange(len(right))
    share = counted / (odds @ np.ones(odds.shape[1], np.float32))  # sums as products are faster
    loss = -np.log(odds[k, right] * share + (1 - counted)).sum()
    odds *= share[:, None]
    odds[k, right] -= counted
    return float(loss)


def _add_slopes(vocabulary: Vocabulary, w: dict[str, np.ndarray], g: dict[str, np.ndarray], stream: Stream,
                at: np.ndarray) -> tuple[float, int]:
    """Adds the slopes of the blocks ``at`` to ``g``; returns their loss and how many tokens they have."""
    here = at[:, None] * BLOCK + np.arange(BLOCK)
    window = stream.last[at[:, None] * BLOCK + np.arange(BLOCK + CONTEXT)]
    last, before = window[:, CONTEXT:], stream.before[here]
    seen, own = w["seen"].take(window, 0), w["own"].take(last, 0)
    key, value, query = seen[:, :, :HEAD], seen[:, :, HEAD:], own[:, :, :HEAD]
    look = _scores(query, key, w["distance"], stream, at)
    look /= look.sum(2, keepdims=True)
    mean = (look @ value).reshape(-1, HEAD)
    hidden = mean @ w["mix"]
    hidden += own[:, :, HEAD:].reshape(-1, HIDDEN)
    hidden += w["before"].take(before.ravel(), 0)
    np.tanh(hidden, out=hidden)
    real = (here < stream.size).ravel().astype(np.float32)
    group, member = np.divmod(stream.target[here].ravel(), vocabulary.members)

    odds = hidden @ w["class"]
    odds += w["class_bias"]
    loss = _wrong(odds, group, real)
    g["class"] += hidden.T @ odds
    g["class_bias"] += np.ones(len(odds), np.float32) @ odds
    back = odds @ w["class"].T
    # By class, so that the members of one are compared at once.
    by_group = np.argsort(group.astype(np.int16 if vocabulary.classes < 1 << 15 else np.int32), kind="stable")
    bounds = np.searchsorted(group[by_group], np.arange(vocabulary.classes + 1)).tolist()
    grouped, member, counted = hidden.take(by_group, 0), member[by_group], real[by_group]
    returned = np.empty_like(grouped)
    for c, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if a < b:
            odds = grouped[a:b] @ w["member"][c]
            odds += w["member_bias"][c]
            loss += _wrong(odds, member[a:b], counted[a:b])
            g["member"][c] += grouped[a:b].T @ odds
            g["member_bias"][c] += odds.sum(0)
            np.matmul(odds, w["member"][c].T, out=returned[a:b])
    back[by_group] += returned
    hidden *= hidden
    back *= np.subtract(1, hidden, out=hidden)

    _add(g["before"], before, back)
    g["mix"] += mean.T @ back
    mean = (back @ w["mix"].T).reshape(len(at), BLOCK, HEAD)
    change = mean @ value.transpose(0, 2, 1)
    change -= (change * look).sum(2, keepdims=True)
    change *= look
    slopes = np.empty_like(seen)
    np.matmul(change.transpose(0, 2, 1), query, out=slopes[:, :, :HEAD])
    np.matmul(look.transpose(0, 2, 1), mean, out=slopes[:, :, HEAD:])
    _add(g["seen"], window, slopes)
    slopes = np.empty_like(own)
    np.matmul(change, key, out=slopes[:, :, :HEAD])
    slopes[:, :, HEAD:] = back.reshape(len(at), BLOCK, HIDDEN)
    _add(g["own"], last, slopes)
    np.add.at(g["distance"], _DISTANCE[_VISIBLE], change.sum(0)[_VISIBLE])
    return loss, int(real.sum())


def gradient(vocabulary: Vocabulary, vector: np.ndarray, stream: Stream, at: np.ndarray
             ) -> tuple[float, np.ndarray]:
    """Loss per token of the blocks ``at`` (their negative log-probability), and its gradient."""
    slope = np.zeros_like(vector)
    w, g = vocabulary.weights(vector), vocabulary.weights(slope)
    loss, n = 0.0, 0
    for a in range(0, len(at), LEARNED):
        more, tokens = _add_slopes(vocabulary, w, g, stream, at[a:a + LEARNED])
        loss, n = loss + more, n + tokens
    slope /= max(1, n)
    return loss / max(1, n), slope


def trained(vocabulary: Vocabulary, vector: np.ndarray, stream: Stream, done: int, rounds: int, seed: int
            ) -> np.ndarray:
    """The model after one of ``rounds`` rounds of gradient descent (Adam), ``done`` of them before.

    A round takes every block of the stream, in random order; a short stream is taken several times.
    """
    vector = vector.copy()
    draw = np.random.default_rng([seed, done])
    steps = max(STEPS, -(-stream.blocks // MOST))
    size = max(LEAST, -(-stream.blocks // steps))
    order = np.concatenate([draw.permutation(stream.blocks) for _ in range(-(-steps * size // stream.blocks))])
    mean, square, change = np.zeros_like(vector), np.zeros_like(vector), np.empty_like(vector)
    for k in range(steps):
        _, slope = gradient(vocabulary, vector, stream, order[k * size:(k + 1) * size])
        # In place, as these are as large as the model.
        mean *= np.float32(0.9)
        mean += np.multiply(slope, np.float32(0.1), out=change)
        square *= np.float32(0.99)
        slope *= np.multiply(slope, np.float32(0.01), out=change)
        square += slope
        rate = RATE * min(1, (done * steps + k + 1) / 30, (k + 1) / 10) * (1 - (done + k / steps) / rounds)
        unbiased = np.sqrt(1 - 0.99 ** (k + 1))
        np.sqrt(square, out=change)
        change += np.float32(1e-7 * unbiased)
        np.divide(mean, change, out=change)
        change *= np.float32(rate * unbiased / (1 - 0.9 ** (k + 1)))
        vector -= change
    return vector
