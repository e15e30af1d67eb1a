"""A gated recurrent network over word ids in numpy.

Inputs are word ids, outputs the probability of the next id, factored into the
probability of its class and of the id within the class.  Texts lie in lanes,
one behind the other; a lane's state is carried from window to window and
cleared where a new text begins.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(counts: np.ndarray, hidden: int, members: int, seed: int = 0) -> Weights:
    """Small random weights; the output biases start at the frequencies in ``counts``."""
    rnd = np.random.default_rng(seed)
    classes = -(-len(counts) // members)
    grid = np.full(classes * members, 1e-6)
    grid[: len(counts)] = counts + 0.5
    grid = grid.reshape(classes, members)
    small = lambda *shape: rnd.normal(0, 0.1, shape).astype(np.float32)
    return {
        "inputs": small(classes * members, 3 * hidden),
        "state": small(hidden, 3 * hidden),
        "class": small(hidden, classes),
        "class_bias": np.log(grid.sum(1) / grid.sum()).astype(np.float32),
        "word": small(classes, hidden, members),
        "word_bias": np.log(grid / grid.sum(1, keepdims=True)).astype(np.float32),
    }


def lanes(texts: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, text) by step and lane, -1 where a lane has ended; the lanes are about equally long."""
    sizes = np.array([len(t) for t in texts])
    width = int(np.clip(sizes.sum() // max(1, sizes.max()), 1, most))
    heap, placed = [(0, lane) for lane in range(width)], np.zeros(len(texts), int)
    for text in np.argsort(-sizes, kind="stable").tolist():
        used, placed[text] = heapq.heappop(heap)
        heapq.heappush(heap, (used + int(sizes[text]), int(placed[text])))
    steps, filled = max(used for used, _ in heap), [0] * width
    ids, owner = np.full((steps, width), -1, np.int32), np.full((steps, width), -1, np.int32)
    for text, lane in enumerate(placed.tolist()):  # in the given order, so that long texts do not all come first
        part = slice(filled[lane], filled[lane] + int(sizes[text]))
        ids[part, lane], owner[part, lane], filled[lane] = texts[text], text, part.stop
    return ids, owner


def windows(ids: np.ndarray, owner: np.ndarray, steps: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(previous id, whether the state goes on, next id, text) of one window after another."""
    width = ids.shape[1]
    goes_on = np.concatenate([np.zeros((1, width), bool), owner[1:] == owner[:-1]])
    previous = np.where(goes_on, np.concatenate([np.zeros((1, width), np.int32), ids[:-1]]), 0)
    for t in range(0, len(ids), steps):
        part = slice(t, t + steps)
        yield np.maximum(previous[part], 0), goes_on[part], ids[part], owner[part]


def forward(w: Weights, previous: np.ndarray, goes_on: np.ndarray, state: np.ndarray, keep: list | None = None):
    """States after each step, and the last one; ``keep`` collects what ``backward`` needs."""
    hidden = state.shape[1]
    states = np.empty((*previous.shape, hidden), np.float32)
    fed = w["inputs"][previous]
    for t in range(len(previous)):
        state = state * goes_on[t][:, None]
        inner = state @ w["state"]
        gates = fed[t, :, : 2 * hidden] + inner[:, : 2 * hidden]
        np.exp(np.negative(gates, out=gates), out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        update, reset = gates[:, :hidden], gates[:, hidden:]
        fresh = np.tanh(fed[t, :, 2 * hidden :] + reset * inner[:, 2 * hidden :])
        if keep is not None:
            keep.append((state, inner[:, 2 * hidden :], update, reset, fresh))
        state = fresh + update * (state - fresh)
        states[t] = state
    return states, state


def log_softmax(x: np.ndarray) -> np.ndarray:
    """Log-probabilities by column; numpy adds up many columns faster than many short rows."""
    x -= x.max(0)
    x -= np.log(np.exp(x).sum(0))
    return x


def outputs(w: Weights, states: np.ndarray, target: np.ndarray, grads: Weights | None = None):
    """(log-probability of each target, gradient of its mean loss by state when ``grads`` is given)."""
    members = w["word"].shape[2]
    group = target // members
    order = np.argsort(group.astype(np.int16), kind="stable")
    states, group, member = states[order], group[order], target[order] % members
    columns = np.arange(len(target))
    logs = log_softmax(w["class"].T @ states.T + w["class_bias"][:, None])
    total = logs[group, columns]
    back = None
    if grads is not None:
        error = np.exp(logs)
        error[group, columns] -= 1
        error /= len(target)
        grads["class"] += (error @ states).T
        grads["class_bias"] += error.sum(1)
        back = error.T @ w["class"].T
    cuts = np.searchsorted(group, np.arange(len(w["word"]) + 1))
    for c in np.flatnonzero(np.diff(cuts)).tolist():
        at = slice(cuts[c], cuts[c + 1])
        columns = np.arange(cuts[c + 1] - cuts[c])
        logs = log_softmax(w["word"][c].T @ states[at].T + w["word_bias"][c][:, None])
        total[at] += logs[member[at], columns]
        if grads is not None:
            error = np.exp(logs)
            error[member[at], columns] -= 1
            error /= len(target)
            grads["word"][c] += (error @ states[at]).T
            grads["word_bias"][c] += error.sum(1)
            back[at] += error.T @ w["word"][c].T
    given = np.empty_like(order)
    given[order] = np.arange(len(order))
    return total[given], back if back is None else back[given]


def backward(w: Weights, grads: Weights, previous: np.ndarray, goes_on: np.ndarray, keep: list, by_state: np.ndarray) -> None:
    """Add the gradients of one window, cut off at its start."""
    hidden = w["state"].shape[0]
    later = np.zeros_like(by_state[0])
    fed = np.empty((*previous.shape, 3 * hidden), np.float32)
    inward = np.empty_like(fed)
    for t in reversed(range(len(previous))):
        state, inner, update, reset, fresh = keep[t]
        d = by_state[t] + later
        stays = 1 - update
        d_fresh = d * stays * (1 - fresh**2)
        fed[t, :, :hidden] = d * (state - fresh) * update * stays
        fed[t, :, hidden : 2 * hidden] = d_fresh * inner * reset * (1 - reset)
        fed[t, :, 2 * hidden :] = d_fresh
        inward[t, :, : 2 * hidden] = fed[t, :, : 2 * hidden]
        inward[t, :, 2 * hidden :] = d_fresh * reset
        later = (d * update + inward[t] @ w["state"].T) * goes_on[t][:, None]
    grads["state"] += np.concatenate([kept[0] for kept in keep]).T @ inward.reshape(-1, 3 * hidden)
    order = np.argsort(previous, axis=None, kind="stable")
    words, first = np.unique(previous.ravel()[order], return_index=True)
    grads["inputs"][words] += np.add.reduceat(fed.reshape(-1, 3 * hidden)[order], first)


def train(w: Weights, texts: list[np.ndarray], passes: int, steps: int = 20, most_lanes: int = 256, rate: float = 0.01) -> Weights:
    """Adam over truncated windows of the texts, in order of the lanes; returns new weights."""
    w = {k: v.copy() for k, v in w.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    ids, owner = lanes(texts, most_lanes)
    done = 0
    for _ in range(passes):
        state = np.zeros((ids.shape[1], w["state"].shape[0]), np.float32)
        for previous, goes_on, target, _ in windows(ids, owner, steps):
            grads = {k: np.zeros_like(v) for k, v in w.items()}
            keep: list = []
            states, state = forward(w, previous, goes_on, state, keep)
            valid = target >= 0
            back = np.zeros_like(states)
            back[valid] = outputs(w, states[valid], target[valid], grads)[1]
            backward(w, grads, previous, goes_on, keep, back)
            done += 1
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                w[k] -= rate * (mean[k] / (1 - 0.9**done)) / (np.sqrt(square[k] / (1 - 0.99**done)) + 1e-6)
    return w


def log_likelihoods(w: Weights, texts: list[np.ndarray], steps: int = 64, most_lanes: int = 1024) -> np.ndarray:
    """Natural log-probability of each whole text."""
    total = np.zeros(len(texts))
    ids, owner = lanes(texts, most_lanes)
    state = np.zeros((ids.shape[1], w["state"].shape[0]), np.float32)
    for previous, goes_on, target, text in windows(ids, owner, steps):
        states, state = forward(w, previous, goes_on, state)
        valid = target >= 0
        logs, _ = outputs(w, states[valid], target[valid])
        total += np.bincount(text[valid], logs, len(texts))
    return total
