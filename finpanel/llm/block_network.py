"""A bidirectional LSTM in numpy that labels each block of a sequence.

A block is given by its path slots, its hashed words and a few measures.  Every
slot has a row of gate inputs; rows of names that training never saw stay zero.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

HIDDEN = 12


class Blocks(NamedTuple):
    """Padded sequences (step, sequence): measures, presence, and owners of path slots and words."""

    measures: np.ndarray
    present: np.ndarray
    #: Flat block numbers (step * sequences + sequence) and the slots they have.
    path_of: np.ndarray
    paths: np.ndarray
    word_of: np.ndarray
    words: np.ndarray


class Direction(NamedTuple):
    path: np.ndarray
    word: np.ndarray
    measure: np.ndarray
    state: np.ndarray
    bias: np.ndarray
    output: np.ndarray


def new_direction(path_slots: int, word_slots: int, measures: int, rng: np.random.Generator) -> Direction:
    def normal(rows: int, columns: int) -> np.ndarray:
        return (rng.standard_normal((rows, columns)) * 0.3).astype(np.float32)

    bias = np.zeros(4 * HIDDEN, np.float32)
    bias[HIDDEN:2 * HIDDEN] = 1  # states are kept at first
    return Direction(np.zeros((path_slots, 4 * HIDDEN), np.float32), np.zeros((word_slots, 4 * HIDDEN), np.float32),
                     normal(measures, 4 * HIDDEN), normal(HIDDEN, 4 * HIDDEN), bias, normal(HIDDEN, 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _sums(table: np.ndarray, owners: np.ndarray, slots: np.ndarray, count: int) -> np.ndarray:
    """For each owner the sum of its slots' rows; owners are in order."""
    out = np.zeros((count, table.shape[1]), np.float32)
    if len(owners):
        first = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
        out[owners[first]] = np.add.reduceat(table[slots], first)
    return out


def _word_share(blocks: Blocks) -> np.ndarray:
    return 1 / np.maximum(1, np.bincount(blocks.word_of, minlength=blocks.present.size)).astype(np.float32)


def run(net: Direction, blocks: Blocks, backward: bool) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """The state at each block (step, sequence, hidden), and what the gradient needs."""
    steps, width = blocks.present.shape
    given = (_sums(net.path, blocks.path_of, blocks.paths, steps * width)
             + _sums(net.word, blocks.word_of, blocks.words, steps * width) * _word_share(blocks)[:, None]
             ).reshape(steps, width, -1) + blocks.measures @ net.measure + net.bias
    state = memory = np.zeros((width, HIDDEN), np.float32)
    states, kept = np.empty((steps, width, HIDDEN), np.float32), [()] * steps
    for step in reversed(range(steps)) if backward else range(steps):
        gates = given[step] + state @ net.state
        let_in, keep, out = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, 1)
        new = np.tanh(gates[:, 3 * HIDDEN:])
        here = blocks.present[step][:, None]
        kept[step] = (state, memory, let_in, keep, out, new)
        memory = (keep * memory + let_in * new) * here
        state = out * np.tanh(memory)
        states[step] = state
    return states, kept


def gradient(net: Direction, blocks: Blocks, states: np.ndarray, kept: list[tuple[np.ndarray, ...]],
             error: np.ndarray, backward: bool) -> Direction:
    """The gradient for the ``error`` of each block's score."""
    steps, width = blocks.present.shape
    by_gate = np.empty((steps, width, 4 * HIDDEN), np.float32)
    later_state = later_memory = np.zeros((width, HIDDEN), np.float32)
    of_state = np.zeros_like(net.state)
    for step in range(steps) if backward else reversed(range(steps)):
        state, memory, let_in, keep, out, new = kept[step]
        here = blocks.present[step][:, None]
        held = np.tanh((keep * memory + let_in * new) * here)
        wanted = error[step][:, None] * net.output[:, 0] + later_state
        inner = (wanted * out * (1 - held * held) + later_memory) * here
        by_gate[step] = np.concatenate([
            inner * new * let_in * (1 - let_in), inner * memory * keep * (1 - keep),
            wanted * held * out * (1 - out), inner * let_in * (1 - new * new)], 1)
        of_state += state.T @ by_gate[step]
        later_state, later_memory = by_gate[step] @ net.state.T, inner * keep
    flat = by_gate.reshape(steps * width, -1)
    path, word = np.zeros_like(net.path), np.zeros_like(net.word)
    np.add.at(path, blocks.paths, flat[blocks.path_of])
    np.add.at(word, blocks.words, (flat * _word_share(blocks)[:, None])[blocks.word_of])
    return Direction(path, word, np.einsum("tbm,tbg->mg", blocks.measures, by_gate), of_state, flat.sum(0),
                     np.einsum("tbh,tb->h", states, error)[:, None])


Network = tuple[Direction, Direction]


def scores(net: Network, blocks: Blocks) -> np.ndarray:
    """For each block how much speaks for main text; above 0 it is."""
    return sum((run(d, blocks, backward)[0] @ d.output)[:, :, 0] for d, backward in zip(net, (False, True)))


def train(batches: list[tuple[Blocks, np.ndarray]], path_slots: int, word_slots: int, rounds: int = 6,
          rate: float = 0.02, seed: int = 3) -> Network:
    """Fits both directions to batches of sequences with a 0 or 1 for each block, by Adam steps."""
    rng = np.random.default_rng(seed)
    net = tuple(new_direction(path_slots, word_slots, batches[0][0].measures.shape[2], rng) for _ in range(2))
    values = [x for d in net for x in d]
    mean, spread = [np.zeros_like(x) for x in values], [np.zeros_like(x) for x in values]
    total, step = rounds * len(batches), 0
    for _ in range(rounds):
        for number in rng.permutation(len(batches)):
            blocks, labels = batches[number]
            step += 1
            runs = [run(d, blocks, backward) for d, backward in zip(net, (False, True))]
            score = sum((states @ d.output)[:, :, 0] for d, (states, _) in zip(net, runs))
            error = ((_sigmoid(score) - labels) * blocks.present / blocks.present.sum()).astype(np.float32)
            found = [x for d, (states, kept), backward in zip(net, runs, (False, True))
                     for x in gradient(d, blocks, states, kept, error, backward)]
            for value, change, m, v in zip(values, found, mean, spread):
                m += 0.1 * (change - m)
                v += 0.01 * (change * change - v)
                fit = (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
                value -= (rate * (1 - step / (total + 1)) * fit).astype(np.float32)
    return net
