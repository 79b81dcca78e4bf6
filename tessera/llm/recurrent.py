"""A gated recurrent language model in numpy.

The output softmax is factored: first the class of the next word, then the word
within its class. Documents run side by side in lanes; the hidden state is carried
across windows and starts anew with each document, so a document's likelihood
covers its whole text. Training is truncated backpropagation: gradients stop at
the window's start, the state does not.
"""

from __future__ import annotations

import heapq

import numpy as np

CLASSES = 32
WORDS = 32  # in each class
HIDDEN = 16
WINDOW = 32
RATE = 0.1
LANES = 128  # texts that train side by side
TOGETHER = 4096  # tokens behind each change of the weights
CALM = 0.1  # squared gradients assumed before the first step

Model = dict[str, np.ndarray]


def new_model(counts: np.ndarray, seed: int = 1) -> Model:
    """A model that starts from the words' frequencies; ``counts`` by word id, class by class."""
    rng = np.random.default_rng(seed)
    table = counts.reshape(CLASSES, WORDS).astype(float) + 0.5

    def drawn(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.1).astype(np.float32)

    return {
        "input": drawn(CLASSES * WORDS, 3 * HIDDEN),
        "state": drawn(HIDDEN, 3 * HIDDEN),
        "class": np.zeros((HIDDEN, CLASSES), np.float32),
        "class_bias": np.log(table.sum(axis=1) / table.sum()).astype(np.float32),
        "word": np.zeros((CLASSES, HIDDEN, WORDS), np.float32),
        "word_bias": np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32),
    }


def pack(model: Model) -> bytes:
    return b"".join(model[k].tobytes() for k in sorted(model))


def unpack(like: Model, data: bytes) -> Model:
    flat, at, out = np.frombuffer(data, np.float32), 0, {}
    for k in sorted(like):
        out[k] = flat[at : at + like[k].size].reshape(like[k].shape).copy()
        at += like[k].size
    return out


class Lanes:
    """Texts side by side in ``width`` lanes, each lane a row of texts that follow one another.

    :meth:`take` cuts off what all lanes can fill. The rest waits for further texts, so a
    very long text shares its steps with many others instead of running on alone.
    """

    def __init__(self, width: int) -> None:
        # per lane: token, number of its text, and whether the text begins here
        self.waiting = [np.empty((3, 0), np.int64) for _ in range(width)]
        self.texts = 0

    def add(self, tokens: np.ndarray, counts: np.ndarray) -> None:
        """Queue texts, the longest first, each in the shortest lane; ``counts``: tokens before each text."""
        sizes = np.diff(counts)
        heap = [(rest.shape[1], lane) for lane, rest in enumerate(self.waiting)]
        heapq.heapify(heap)
        queued: list[list[int]] = [[] for _ in heap]
        for text in np.argsort(-sizes, kind="stable").tolist():
            length, lane = heap[0]
            queued[lane].append(text)
            heapq.heapreplace(heap, (length + int(sizes[text]), lane))
        begins = np.zeros(len(tokens), np.int64)
        begins[counts[:-1]] = 1
        rows = np.stack([tokens, np.repeat(np.arange(len(sizes)), sizes) + self.texts, begins])
        for lane, own in enumerate(queued):
            if own:
                self.waiting[lane] = np.concatenate([self.waiting[lane], *[rows[:, counts[t] : counts[t + 1]] for t in own]], axis=1)
        self.texts += len(sizes)

    def take(self) -> np.ndarray:
        """The next whole windows of all lanes: token, text and begin by step and lane."""
        steps = min(rest.shape[1] for rest in self.waiting) // WINDOW * WINDOW
        out = np.stack([rest[:, :steps] for rest in self.waiting], axis=2)
        self.waiting = [rest[:, steps:] for rest in self.waiting]
        return out

    def take_all(self) -> tuple[np.ndarray, np.ndarray]:
        """All that is left, the longest lane first and -1 after a lane's end, and the lanes' order."""
        sizes = np.array([rest.shape[1] for rest in self.waiting])
        order = np.argsort(-sizes, kind="stable")
        out = np.full((3, sizes.max(), len(sizes)), -1)
        for place, lane in enumerate(order.tolist()):
            out[:, : sizes[lane], place] = self.waiting[lane]
            self.waiting[lane] = self.waiting[lane][:, :0]
        return out, order

    def unfinished(self) -> int:
        """Texts before this number are through."""
        return min((int(rest[1].min()) for rest in self.waiting if rest.shape[1]), default=self.texts)


def _cells(model: Model, words: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of the gated unit: new state, gates, candidate and the state's part in it."""
    given, own = model["input"][words], state @ model["state"]
    gates = given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN]
    gates = 1 / (1 + np.exp(-gates))
    fresh = np.tanh(given[:, 2 * HIDDEN :] + gates[:, HIDDEN:] * own[:, 2 * HIDDEN :])
    return fresh + gates[:, :HIDDEN] * (state - fresh), gates, fresh, own[:, 2 * HIDDEN :]


_ONES = np.ones(max(CLASSES, WORDS), np.float32)


def _softmax(logits: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities (in place of the logits), and the log of the chosen one in each row."""
    picked = logits[np.arange(len(chosen)), chosen]
    np.exp(logits, out=logits)
    total = logits @ _ONES[: logits.shape[1]]
    logits /= total[:, None]
    return logits, picked - np.log(total)


def _outputs(model: Model, hidden: np.ndarray, target: np.ndarray, grads: Model | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probabilities of the target words; with ``grads``, adds to them and returns the hidden states' part."""
    kinds = target // WORDS
    order = np.argsort(kinds, kind="stable")  # the words of a class lie side by side
    hidden, kinds, words = hidden[order], kinds[order], target[order] % WORDS
    edges = np.searchsorted(kinds, np.arange(CLASSES + 1)).tolist()
    error, logs = _softmax(hidden @ model["class"] + model["class_bias"], kinds)
    if grads is not None:
        error[np.arange(len(kinds)), kinds] -= 1
        grads["class"] += hidden.T @ error
        grads["class_bias"] += error.sum(axis=0)
        back = error @ model["class"].T
    for k in range(CLASSES):
        a, b = edges[k], edges[k + 1]
        if a == b:
            continue
        error, own = _softmax(hidden[a:b] @ model["word"][k] + model["word_bias"][k], words[a:b])
        logs[a:b] += own
        if grads is not None:
            error[np.arange(b - a), words[a:b]] -= 1
            grads["word"][k] += hidden[a:b].T @ error
            grads["word_bias"][k] += error.sum(axis=0)
            back[a:b] += error @ model["word"][k].T
    out = np.empty_like(logs)
    out[order] = logs
    if grads is None:
        return out, None
    given = np.empty_like(back)
    given[order] = back
    return out, given


class Reader:
    """Runs a model over texts in lanes; a lane's state goes on from one window to the next."""

    def __init__(self, model: Model, end: int, width: int) -> None:
        self.model, self.end = model, end
        self.lanes = Lanes(width)
        self.state = np.zeros((width, HIDDEN), np.float32)
        self.before = np.full(width, end)

    def add(self, tokens: np.ndarray, counts: np.ndarray) -> None:
        """Queue texts and read what fills all lanes."""
        if len(tokens):
            self.lanes.add(tokens, counts)
            self._read(self.lanes.take())

    def finish(self) -> None:
        """Read the rest."""
        rest, order = self.lanes.take_all()
        self.state, self.before = self.state[order], self.before[order]
        self._read(rest)

    def _read(self, part: np.ndarray) -> None:
        tokens, texts, begins = part
        active = (tokens >= 0).sum(axis=1).tolist()
        for first in range(0, len(tokens), WINDOW):
            trace = []
            for t in range(first, min(first + WINDOW, len(tokens))):
                n = active[t]
                state, before, fresh = self.state[:n], self.before[:n], begins[t, :n] == 1
                if fresh.any():
                    state, before = state * ~fresh[:, None], np.where(fresh, self.end, before)
                new, *parts = _cells(self.model, before, state)
                trace.append((before, fresh, state, *parts, new))
                self.state, self.before = new, tokens[t, :n]
            used = tokens[first : first + WINDOW] >= 0
            self.window(trace, tokens[first : first + WINDOW][used], texts[first : first + WINDOW][used])

    def window(self, trace: list[tuple[np.ndarray, ...]], target: np.ndarray, texts: np.ndarray) -> None:
        """Called with each window's steps, its words and the numbers of their texts."""
        raise NotImplementedError


class Scorer(Reader):
    """Natural log probability of every text, each word given all before it."""

    def __init__(self, model: Model, end: int, width: int = LANES) -> None:
        super().__init__(model, end, width)
        self.first, self.scores = 0, np.empty(0)  # number of the first text not yet handed out, and sums from there on

    def window(self, trace: list[tuple[np.ndarray, ...]], target: np.ndarray, texts: np.ndarray) -> None:
        logs = _outputs(self.model, np.concatenate([step[-1] for step in trace]), target)[0]
        if len(self.scores) < self.lanes.texts - self.first:
            self.scores = np.append(self.scores, np.zeros(self.lanes.texts - self.first - len(self.scores)))
        self.scores += np.bincount(texts - self.first, logs, len(self.scores))

    def through(self) -> int:
        """How many texts, in the order they came, are scored and not yet handed out."""
        return self.lanes.unfinished() - self.first

    def hand_out(self, n: int) -> np.ndarray:
        out, self.scores = self.scores[:n], self.scores[n:]
        self.first += n
        return out


def _through_time(model: Model, trace: list[tuple[np.ndarray, ...]], back: np.ndarray, grads: Model) -> None:
    """Carry the hidden states' gradients back to the window's start."""
    flow, stop, given, words = np.zeros((0, HIDDEN), np.float32), len(back), [], []
    for before, fresh, old, gates, candidate, own, _ in reversed(trace):
        here = back[stop - len(before) : stop]
        here[: len(flow)] += flow
        stop -= len(before)
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        to_candidate = here * (1 - keep) * (1 - candidate * candidate)
        to_gates = np.concatenate([here * (old - candidate), to_candidate * own], axis=1) * gates * (1 - gates)
        local = np.concatenate([to_gates, to_candidate * reset], axis=1)
        grads["state"] += old.T @ local
        flow = here * keep + local @ model["state"].T
        if fresh.any():
            flow *= ~fresh[:, None]
        given.append(np.concatenate([to_gates, to_candidate], axis=1))
        words.append(before)
    word = np.concatenate(words)
    order = np.argsort(word, kind="stable")
    word = word[order]
    first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    grads["input"][word[first]] += np.add.reduceat(np.concatenate(given)[order], first, axis=0)


class Trainer(Reader):
    """Truncated backpropagation over all texts, with per-weight step sizes.

    The weights change once windows with enough tokens have come together. So the last
    windows of a few long texts don't outweigh those that many texts share.
    """

    def __init__(self, model: Model, end: int, width: int = LANES, rate: float = RATE) -> None:
        super().__init__(model, end, width)
        self.rate = np.float32(rate)
        self.past = {k: np.full_like(v, CALM) for k, v in model.items()}
        self.grads, self.seen = {k: np.zeros_like(v) for k, v in model.items()}, 0

    def window(self, trace: list[tuple[np.ndarray, ...]], target: np.ndarray, texts: np.ndarray) -> None:
        _, back = _outputs(self.model, np.concatenate([step[-1] for step in trace]), target, self.grads)
        _through_time(self.model, trace, back, self.grads)
        self.seen += len(target)
        if self.seen >= TOGETHER:
            self.update()

    def update(self) -> None:
        scale = np.float32(max(self.seen, TOGETHER)) ** -0.5
        for k, grad in self.grads.items():
            grad *= scale
            self.past[k] += grad * grad
            self.model[k] -= self.rate * grad / np.sqrt(self.past[k])
            if k.startswith(("class", "word")):  # no exponential of an output can overflow within these limits
                np.clip(self.model[k], -30, 4, out=self.model[k])
            grad[:] = 0
        self.seen = 0

    def finish(self) -> None:
        super().finish()
        self.update()
