"""A small gated recurrent language model in numpy.

Words come in ranks by frequency, cut into as many classes as each has words;
the output is factored into the class and the word within it.  Texts run side by side,
the longest first, and each carries its state from window to window, so a
text of any length is scored and learnt whole.  Gradients reach back to the
start of the window.

Arrays hold one column per word, those of a window place by place, so that
only the recurrence itself runs one place after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Classes of the smallest model, each of as many words, and the number of training words up to which it serves.
CLASSES = 32
SMALL_CORPUS = 100_000_000

STATE = 16

#: Words of each text between updates, and texts that run side by side.
WINDOW = 32
TOGETHER = 256

#: Words of each text that are scored at once; without updates the length changes no result.
SCORED_WINDOW = 256

LEARNING_RATE = 0.02

Parameters = dict[str, np.ndarray]


def vocabulary_size(training_words: int) -> int:
    """Number of the model's words: a square number that grows with the fourth root of the corpus."""
    return round(CLASSES * max(1.0, training_words / SMALL_CORPUS) ** 0.125) ** 2


def first_parameters(counts: np.ndarray, seed: int = 7) -> Parameters:
    """Parameters that start as the unigram model of ``counts``, which holds a count per word, a square number."""
    draw = np.random.default_rng(seed)
    classes = round(len(counts) ** 0.5)
    share = (counts + 0.5).reshape(classes, classes, 1)
    return {
        "input": draw.normal(0, 0.1, (3 * STATE, len(counts))).astype(np.float32),
        "recur": draw.normal(0, STATE**-0.5, (3 * STATE, STATE)).astype(np.float32),
        "class_weight": np.zeros((classes, STATE), np.float32),
        "class_bias": np.log(share.sum(axis=1)).astype(np.float32),
        "word_weight": np.zeros((classes, classes, STATE), np.float32),
        "word_bias": np.log(share).astype(np.float32),
    }


class Window(NamedTuple):
    """The next words of the texts that still run, which are the longest ones.

    ``read`` and ``target`` hold each word's predecessor and the word itself;
    place ``i`` has the columns ``edges[i]`` to ``edges[i + 1]``.
    """

    read: np.ndarray
    target: np.ndarray
    edges: list[int]


def windows(texts: list[np.ndarray], length: int) -> Iterator[Window]:
    """All words of ``texts``, which come longest first, ``length`` places at a time."""
    sizes = np.array([len(text) for text in texts])
    last = np.zeros(len(texts), np.int64)  # word 0 ends a text, and so comes before the first word
    for start in range(0, int(sizes.max(initial=0)), length):
        running = int((sizes > start).sum())
        words = np.zeros((min(length, int(sizes[0]) - start) + 1, running), np.int64)
        words[0] = last[:running]
        for i in range(running):
            part = texts[i][start : start + length]
            words[1 : len(part) + 1, i] = part
        last = words[-1]
        filled = np.arange(len(words) - 1)[:, None] < sizes[:running] - start
        yield Window(words[:-1][filled], words[1:][filled], [0, *np.cumsum(filled.sum(axis=1)).tolist()])


class States(NamedTuple):
    """What the recurrence computed for each column of a window."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    new: np.ndarray
    after: np.ndarray


def forward(p: Parameters, window: Window, state: np.ndarray) -> States:
    """Run the recurrence over a window from the texts' ``state``."""
    given = p["input"].take(window.read, axis=1)
    columns = given.shape[1]
    out = States(*(np.empty((rows * STATE, columns), given.dtype) for rows in (1, 2, 1, 1, 1)))
    for a, b in zip(window.edges, window.edges[1:]):
        state = state[:, : b - a]
        kept = p["recur"] @ state
        gates = given[: 2 * STATE, a:b] + kept[: 2 * STATE]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        new = gates[STATE:] * kept[2 * STATE :]
        new += given[2 * STATE :, a:b]
        np.tanh(new, out=new)
        after = state - new
        after *= gates[:STATE]
        after += new
        for whole, part in zip(out, (state, gates, kept[2 * STATE :], new, after), strict=True):
            whole[:, a:b] = part
        state = after
    return out


def backward(p: Parameters, window: Window, states: States, back: np.ndarray, gradients: Parameters) -> None:
    """Carry the gradient ``back`` of the states to the start of the window and add up those of the parameters."""
    hold, reset, new = states.gates[:STATE], states.gates[STATE:], states.new
    of_new = (1 - hold) * (1 - new * new)
    of_hold = (states.before - new) * hold * (1 - hold)
    of_reset = of_new * states.recalled * reset * (1 - reset)
    slopes = np.stack((of_hold, of_reset, of_new * reset))
    turned = np.ascontiguousarray(p["recur"].T)
    ahead = back[:, :0]
    for a, b in zip(window.edges[-2::-1], window.edges[:0:-1]):
        gradient = back[:, a:b]
        gradient[:, : ahead.shape[1]] += ahead
        slopes[:, :, a:b] *= gradient
        ahead = turned @ slopes[:, :, a:b].reshape(3 * STATE, b - a)
        ahead += gradient * hold[:, a:b]
    gradients["recur"] += slopes.reshape(3 * STATE, -1) @ states.before.T
    slopes[2] = back * of_new
    order = np.argsort(window.read, kind="stable")
    starts = np.flatnonzero(np.diff(window.read[order], prepend=-1))
    of_input = slopes.reshape(3 * STATE, -1).take(order, axis=1)
    gradients["input"][:, window.read[order[starts]]] += np.add.reduceat(of_input, starts, axis=1)


def choose(logits: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the chosen row of each column, and ``logits`` turned into probabilities."""
    logits -= logits.max(axis=0)
    found = logits[chosen, np.arange(len(chosen))]
    np.exp(logits, out=logits)
    total = logits.sum(axis=0)
    logits /= total
    return found - np.log(total), logits


def predict(p: Parameters, states: np.ndarray, target: np.ndarray, gradients: Parameters | None = None
            ) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each target word, and with ``gradients`` also the gradient of the states."""
    classes = len(p["class_weight"])
    of_class, of_word = np.divmod(target, classes)
    found, error = choose(p["class_weight"] @ states + p["class_bias"], of_class)
    back = None
    if gradients is not None:
        error[of_class, np.arange(len(target))] -= 1
        gradients["class_weight"] += error @ states.T
        gradients["class_bias"] += error.sum(axis=1, keepdims=True)
        back = p["class_weight"].T @ error
    order = np.argsort(of_class, kind="stable")
    edges = np.searchsorted(of_class[order], np.arange(classes + 1))
    for c, members in enumerate(np.split(order, edges[1:-1])):
        if not len(members):
            continue
        own = states.take(members, axis=1)
        logs, error = choose(p["word_weight"][c] @ own + p["word_bias"][c], of_word[members])
        found[members] += logs
        if gradients is not None:
            error[of_word[members], np.arange(len(members))] -= 1
            gradients["word_weight"][c] += error @ own.T
            gradients["word_bias"][c] += error.sum(axis=1, keepdims=True)
            back[:, members] += p["word_weight"][c].T @ error
    return found, back


def groups(texts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Numbers of the texts that run side by side: those of similar length."""
    order = np.argsort([-len(text) for text in texts], kind="stable")
    return (order[start : start + TOGETHER] for start in range(0, len(order), TOGETHER))


class Learner:
    """Parameters with the running moments that scale their updates."""

    def __init__(self, parameters: Parameters):
        self.p = {name: value.copy() for name, value in parameters.items()}
        self.mean = {name: np.zeros_like(value) for name, value in parameters.items()}
        self.square = {name: np.zeros_like(value) for name, value in parameters.items()}
        self.updates = 0

    def update(self, gradients: Parameters, words: int) -> None:
        self.updates += 1
        for name, value in self.p.items():
            gradient = gradients[name] / words
            self.mean[name] += 0.1 * (gradient - self.mean[name])
            self.square[name] += 0.01 * (gradient * gradient - self.square[name])
            mean = self.mean[name] / (1 - 0.9**self.updates)
            square = self.square[name] / (1 - 0.99**self.updates)
            value -= LEARNING_RATE * mean / (np.sqrt(square) + 1e-6)


def run(p: Parameters, texts: list[np.ndarray], learner: Learner | None = None) -> np.ndarray:
    """Natural log probability of each text; with a ``learner`` (whose parameters ``p`` is), learns from them."""
    order = np.argsort([-len(text) for text in texts], kind="stable")
    scores = np.zeros(len(texts))
    state = np.zeros((STATE, len(texts)), np.float32)
    for window in windows([texts[i] for i in order], WINDOW if learner else SCORED_WINDOW):
        states = forward(p, window, state)
        state = states.after[:, window.edges[-2] :]
        gradients = {name: np.zeros_like(value) for name, value in p.items()} if learner else None
        found, back = predict(p, states.after, window.target, gradients)
        for a, b in zip(window.edges, window.edges[1:]):
            scores[: b - a] += found[a:b]
        if learner:
            backward(p, window, states, back, gradients)
            learner.update(gradients, len(window.target))
    scores[order] = scores.copy()
    return scores
