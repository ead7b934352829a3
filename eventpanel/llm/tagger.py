"""A character tagger: a bidirectional LSTM under a CRF, in numpy.

Windows of characters go through one LSTM in each direction.  Their outputs
score each character's tags, and the CRF's transitions score how tags follow
one another, so that the best sequence of tags is chosen as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Characters told apart; all others fall into a few classes.
SIGNS = "@.-_+()/:,=\"'%#\n "
PAD, LOWER, UPPER, DIGIT, LETTER, OTHER = range(6)
CLASSES = 6 + len(SIGNS)


def _class_table() -> np.ndarray:
    table = np.full(0x250, OTHER, np.uint8)
    for code in range(len(table)):
        char = chr(code)
        if char in SIGNS:
            table[code] = 6 + SIGNS.index(char)
        elif char.isdecimal() and char.isascii():
            table[code] = DIGIT
        elif char.isalpha():
            table[code] = LETTER if not char.isascii() else LOWER if char.islower() else UPPER
    return table


CLASS_OF = _class_table()


def char_classes(text: str) -> np.ndarray:
    """The class of each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return CLASS_OF[np.minimum(codes, len(CLASS_OF) - 1)]


@dataclass
class Tagger:
    """The weights: those of the LSTMs have a first axis for the direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @staticmethod
    def new(tags: int, hidden: int = 16, seed: int = 5) -> Tagger:
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.normal(size=shape) / np.sqrt(hidden)).astype(np.float32)
        inputs = draw(2, CLASSES, 4 * hidden)
        inputs[:, :, hidden : 2 * hidden] += 1  # begin by remembering
        return Tagger(inputs, draw(2, hidden, 4 * hidden), draw(2 * hidden, tags), np.zeros(tags, np.float32), np.zeros((tags, tags), np.float32))

    def run(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Each character's tag scores, and what the gradient needs."""
        both = np.stack([windows, windows[:, ::-1]])
        hidden = self.recurrent.shape[1]
        state = cell = np.zeros((2, len(windows), hidden), np.float32)
        kept, outputs = [], np.empty((windows.shape[1], 2, len(windows), hidden), np.float32)
        direction = np.arange(2)[:, None]
        for t in range(windows.shape[1]):
            gates = self.inputs[direction, both[:, :, t]] + state @ self.recurrent
            gates[..., : 3 * hidden] = 1 / (1 + np.exp(-gates[..., : 3 * hidden]))
            gates[..., 3 * hidden :] = np.tanh(gates[..., 3 * hidden :])
            enter, keep, show, new = np.split(gates, 4, axis=-1)
            before, cell = cell, keep * cell + enter * new
            shown = np.tanh(cell)
            kept.append((state, before, gates, shown))
            state = outputs[t] = show * shown
        joined = np.concatenate([outputs[:, 0], outputs[::-1, 1]], axis=-1).transpose(1, 0, 2)
        return joined @ self.output + self.bias, [both, kept, joined]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best sequence of tags of each window."""
        scores, _ = self.run(windows)
        begins = np.zeros(windows.shape, bool)
        begins[:, 0] = True
        return self.best_tags(scores.reshape(-1, scores.shape[2]), begins.ravel()).reshape(windows.shape)

    def best_tags(self, scores: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The best tags of sequences of any length that stand one behind the other, each scored as a whole.

        ``begins`` marks their first characters, which no transition leads to.
        The characters are cut in blocks: first the best score of each block
        is found for every tag before it and at its end, then the best way
        through the blocks, and then the tags in all blocks at once.
        """
        n, k = scores.shape
        size = max(1, int(np.sqrt(n)))
        blocks = -(-n // size)
        padded, free = np.zeros((blocks * size, k), np.float32), np.ones(blocks * size, bool)
        padded[:n], free[:n] = scores, begins
        padded, free = padded.reshape(blocks, size, k), free.reshape(blocks, size)
        step = lambda t: np.where(free[:, t, None, None], np.float32(0), self.transitions)

        through = np.broadcast_to(np.where(np.eye(k, dtype=bool), 0, -np.inf).astype(np.float32), (blocks, k, k))
        for t in range(size):
            through = (through[:, :, :, None] + step(t)[:, None]).max(2) + padded[:, t, None]
        best, before = np.zeros(k, np.float32), np.zeros((blocks, k), np.int64)
        for block in range(blocks):
            ways = best[:, None] + through[block]
            before[block], best = ways.argmax(0), ways.max(0)
            best = best - best.max()
        last = np.zeros(blocks + 1, np.int64)  # the tag before each block, and the very last
        last[blocks] = best.argmax()
        for block in range(blocks - 1, -1, -1):
            last[block] = before[block, last[block + 1]]

        best, choices = np.where(np.arange(k) == last[:-1, None], 0, -np.inf).astype(np.float32), []
        for t in range(size):
            ways = best[:, :, None] + step(t)
            choices.append(ways.argmax(1))
            best = ways.max(1) + padded[:, t]
        tags = [last[1:]]
        for choice in reversed(choices[1:]):
            tags.append(choice[np.arange(blocks), tags[-1]])
        return np.stack(tags[::-1], axis=1).ravel()[:n]

    def gradient(self, windows: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """The gradient of the windows' mean log-likelihood."""
        scores, (both, kept, joined) = self.run(windows)
        n, length, k = scores.shape
        # The CRF's marginals, by the forward and backward recursions on scaled probabilities.
        chance, step = np.exp(scores - scores.max(2, keepdims=True)), np.exp(self.transitions)
        ahead, behind = np.empty_like(chance), np.ones_like(chance)
        ahead[:, 0] = chance[:, 0]
        for t in range(1, length):
            ahead[:, t] = (ahead[:, t - 1] / ahead[:, t - 1].sum(1, keepdims=True)) @ step * chance[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = (chance[:, t + 1] * behind[:, t + 1]) @ step.T
            behind[:, t] /= behind[:, t].sum(1, keepdims=True)
        marginal = ahead * behind
        marginal /= marginal.sum(2, keepdims=True)
        right = (chance * behind)[:, 1:]
        pairs = ahead[:, :-1, :, None] * step * right[:, :, None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        seen = np.zeros((k, k), np.float32)
        np.add.at(seen, (tags[:, :-1], tags[:, 1:]), 1)
        slope = (np.eye(k, dtype=np.float32)[tags] - marginal) / n
        transitions = (seen - pairs.sum((0, 1))) / n
        output = joined.reshape(-1, joined.shape[2]).T @ slope.reshape(-1, k)
        # Back through time, both directions at once.
        down = slope @ self.output.T
        hidden = self.recurrent.shape[1]
        inputs, recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        d_state = d_cell = np.zeros((2, n, hidden), np.float32)
        rows = np.arange(2)[:, None]
        for t in range(length - 1, -1, -1):
            state, before, gates, shown = kept[t]
            enter, keep, show, new = np.split(gates, 4, axis=-1)
            d_state = d_state + np.stack([down[:, t, :hidden], down[:, length - 1 - t, hidden:]])
            d_cell = d_cell + d_state * show * (1 - shown**2)
            d_gates = np.concatenate(
                [d_cell * new * enter * (1 - enter), d_cell * before * keep * (1 - keep), d_state * shown * show * (1 - show), d_cell * enter * (1 - new**2)], axis=-1
            )
            one_hot = np.eye(CLASSES, dtype=np.float32)[both[rows[:, 0], :, t]]
            inputs += one_hot.transpose(0, 2, 1) @ d_gates
            recurrent += state.transpose(0, 2, 1) @ d_gates
            d_state, d_cell = d_gates @ self.recurrent.transpose(0, 2, 1), d_cell * keep
        return [inputs, recurrent, output, slope.sum((0, 1)), transitions]

    def train(self, windows: np.ndarray, tags: np.ndarray, steps: int, batch: int = 128, rate: float = 0.01, seed: int = 6) -> None:
        """Gradient steps on random batches, with falling rate."""
        random = np.random.default_rng(seed)
        weights = [self.inputs, self.recurrent, self.output, self.bias, self.transitions]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(windows), batch)
            for w, slope, mean, square in zip(weights, self.gradient(windows[chosen], tags[chosen]), means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                w += rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
