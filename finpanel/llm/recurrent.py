"""A small bidirectional gated recurrent network over bytes, in numpy.

Both directions have a table with one row of gate inputs per byte value and one
matrix for the state.  Every position gets label probabilities from the states
that reach it from the left and from the right.  Training is backpropagation
through time with Adam steps.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Direction(NamedTuple):
    """Gate inputs by byte and by state, each for reset, update and candidate, side by side."""

    table: np.ndarray
    state: np.ndarray


class Network(NamedTuple):
    forward: Direction
    backward: Direction
    #: Weights of the states (both directions, one below the other) for each label.
    output: np.ndarray
    bias: np.ndarray


def new_network(hidden: int, labels: int, rng: np.random.Generator) -> Network:
    def normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)

    def direction() -> Direction:
        return Direction(normal(256, 3 * hidden), normal(hidden, 3 * hidden))

    return Network(direction(), direction(), normal(2 * hidden, labels), np.zeros(labels, np.float32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _run(net: Direction, bytes_by_step: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """The state after each step, and what the gradient needs."""
    hidden = net.state.shape[0]
    state = np.zeros((bytes_by_step.shape[1], hidden), np.float32)
    states, kept = [], []
    for values in bytes_by_step:
        given, own = net.table[values], state @ net.state
        gates = _sigmoid(given[:, :2 * hidden] + own[:, :2 * hidden])
        reset, update = gates[:, :hidden], gates[:, hidden:]
        candidate = np.tanh(given[:, 2 * hidden:] + reset * own[:, 2 * hidden:])
        kept.append((state, reset, update, candidate, own[:, 2 * hidden:]))
        state = candidate + update * (state - candidate)
        states.append(state)
    return np.stack(states), kept


def _gradient(net: Direction, bytes_by_step: np.ndarray, kept: list[tuple[np.ndarray, ...]],
              wanted: np.ndarray) -> Direction:
    """The gradient of the weights for the gradient ``wanted`` of each step's state."""
    table, weights = np.zeros_like(net.table), np.zeros_like(net.state)
    later = np.zeros_like(wanted[0])
    for step in reversed(range(len(kept))):
        before, reset, update, candidate, own = kept[step]
        change = wanted[step] + later
        inner = change * (1 - update) * (1 - candidate * candidate)
        gates = np.concatenate([inner * own * reset * (1 - reset),
                                change * (before - candidate) * update * (1 - update)], 1)
        by_state = np.concatenate([gates, inner * reset], 1)
        np.add.at(table, bytes_by_step[step], np.concatenate([gates, inner], 1))
        weights += before.T @ by_state
        later = change * update + by_state @ net.state.T
    return Direction(table, weights)


def _step_gradient(net: Network, values: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> Network:
    """Gradient of the cross-entropy of ``labels`` over all positions, each with its ``weight``."""
    hidden = net.forward.state.shape[0]
    ahead, kept_ahead = _run(net.forward, values)
    back, kept_back = _run(net.backward, values[::-1])
    states = np.concatenate([ahead, back[::-1]], 2)
    scores = states @ net.output + net.bias
    odds = np.exp(scores - scores.max(2, keepdims=True))
    odds /= odds.sum(2, keepdims=True)
    odds[:, np.arange(len(labels)), labels] -= 1
    odds *= (weight / max(1.0, weight.sum()))[:, :, None]
    wanted = odds @ net.output.T
    return Network(_gradient(net.forward, values, kept_ahead, wanted[:, :, :hidden]),
                   _gradient(net.backward, values[::-1], kept_back, wanted[::-1, :, hidden:]),
                   np.einsum("tbh,tbk->hk", states, odds), odds.sum((0, 1)))


def _arrays(net: Network) -> list[np.ndarray]:
    return [*net.forward, *net.backward, net.output, net.bias]


def train(samples: np.ndarray, labels: np.ndarray, weight: np.ndarray, label_count: int, hidden: int = 8,
          steps: int = 300, batch: int = 128, rate: float = 0.02, seed: int = 5) -> Network:
    """Fits a network to ``samples`` (rows of bytes) with one label each.

    ``weight`` says how much each byte counts.  The rate falls to zero over the steps.
    """
    rng = np.random.default_rng(seed)
    net = new_network(hidden, label_count, rng)
    mean, spread = [np.zeros_like(x) for x in _arrays(net)], [np.zeros_like(x) for x in _arrays(net)]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(samples), batch)
        gradient = _step_gradient(net, samples[rows].T, labels[rows], weight[rows].T.astype(np.float32))
        size = np.sqrt(sum(float((x * x).sum()) for x in _arrays(gradient)))
        for value, change, m, v in zip(_arrays(net), _arrays(gradient), mean, spread):
            change = change * min(1.0, 1.0 / (size + 1e-9))
            m += 0.1 * (change - m)
            v += 0.01 * (change * change - v)
            fit = (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
            value -= (rate * (1 - step / (steps + 1)) * fit).astype(np.float32)
    return net


class Labeller:
    """Label probabilities with the weights laid out for speed: one array per gate."""

    def __init__(self, net: Network) -> None:
        hidden = net.forward.state.shape[0]
        # A sigmoid is half a tanh of half its input plus a half; the halves go into the weights.
        scale = np.repeat(np.float32([0.5, 0.5, 1.0]), hidden), np.repeat(np.float32([0.5, 0.5, 0.5]), hidden)
        self.directions = [[(np.ascontiguousarray(t), np.ascontiguousarray(s)) for t, s in
                            zip(np.split(d.table * scale[0], 3, 1), np.split(d.state * scale[1], 3, 1))]
                           for d in (net.forward, net.backward)]
        self.outputs = np.split(net.output, 2)
        self.bias = net.bias

    def _states(self, direction: int, steps: np.ndarray) -> np.ndarray:
        gates = self.directions[direction]
        state = np.zeros((steps.shape[1], gates[0][1].shape[0]), np.float32)
        reset, update, candidate, own = (np.empty_like(state) for _ in range(4))
        for values in steps:
            for out, (table, weights) in zip((reset, update), gates):
                np.matmul(state, weights, out=out)
                out += table.take(values, 0)
                np.tanh(out, out=out)
                out += 1
            np.matmul(state, gates[2][1], out=own)
            own *= reset
            own += gates[2][0].take(values, 0)
            np.tanh(own, out=candidate)
            state -= candidate
            state *= update
            state *= 0.5
            state += candidate
            yield state

    def pooled(self, steps: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Sums of the label probabilities of each column's positions, by their ``weight``."""
        ahead = np.empty((*steps.shape, len(self.bias)), np.float32)
        for out, state in zip(ahead, self._states(0, steps)):
            np.matmul(state, self.outputs[0], out=out)
        total = np.zeros(ahead.shape[1:], np.float32)
        for step, state in zip(reversed(range(len(steps))), self._states(1, steps[::-1])):
            odds = ahead[step]
            odds += state @ self.outputs[1]
            odds += self.bias
            np.exp(odds, out=odds)
            odds *= (weight[step] / odds.sum(1))[:, None]
            total += odds
        return total
