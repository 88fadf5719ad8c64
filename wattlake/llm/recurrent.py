"""A small gated recurrent language model in numpy.

A state of a few numbers runs through a text and predicts each next token: first its class,
then the token within the class, so a prediction costs far less than the vocabulary's size.
Many texts run side by side, in lanes. The state is carried from window to window, so a
token is predicted from the whole text before it; in training, errors go back to the start
of the window only (truncated backpropagation).
"""

from __future__ import annotations

import heapq

import numpy as np

#: Numbers in the state.
STATE = 16
#: Tokens of a class.
CLASS_TOKENS = 64
#: Steps of a window, and lanes side by side in training and in scoring.
WINDOW = 16
TRAINING_LANES = 128
SCORING_LANES = 512
#: The step size, and the squared gradient that every weight starts with.
RATE = 0.3
DAMPING = 1e-3
#: Rows of a matrix product. Larger products would start threads, though Spark has a task for every core.
PRODUCT_ROWS = 128


def _slices(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slices of ``PRODUCT_ROWS`` rows, and the rows left over."""
    whole = len(rows) // PRODUCT_ROWS * PRODUCT_ROWS
    return rows[:whole].reshape(-1, PRODUCT_ROWS, rows.shape[1]), rows[whole:]


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right``, slice by slice."""
    out = np.empty((len(left), right.shape[1]), np.float32)
    for rows, own in zip(_slices(left), _slices(out), strict=True):
        np.matmul(rows, right, out=own)
    return out


def _summed_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left.T @ right``, slice by slice."""
    (a, a_rest), (b, b_rest) = _slices(left), _slices(right)
    return np.matmul(a.transpose(0, 2, 1), b).sum(axis=0) + a_rest.T @ b_rest


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(np.minimum(x, 60, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities, in place."""
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= np.reciprocal(logits.sum(axis=1, keepdims=True))
    return logits


def _log_share(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The log-probability of one chosen column of each row; changes ``logits``."""
    most = logits.max(axis=1)
    own = logits[np.arange(len(chosen)), chosen] - most
    logits -= most[:, None]
    return own - np.log(np.exp(logits, out=logits).sum(axis=1))


class Lanes:
    """Texts laid end to end in lanes of similar length, longest lane first.

    ``tokens`` holds all texts one after the other, each with its end token.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, n_lanes: int) -> None:
        starts = np.cumsum(sizes) - sizes
        heap = [(0, lane) for lane in range(min(n_lanes, len(sizes)))]
        lanes: list[list[int]] = [[] for _ in heap]
        for text in np.argsort(-sizes, kind="stable").tolist():
            length, lane = heap[0]
            heapq.heapreplace(heap, (length + int(sizes[text]), lane))
            lanes[lane].append(text)
        lengths = dict((lane, length) for length, lane in heap)
        lanes_in_order = sorted(lengths, key=lambda lane: -lengths[lane])
        self.texts = np.array([text for lane in lanes_in_order for text in lanes[lane]], np.int64)
        self.sizes = sizes[self.texts]
        self.lengths = np.array([lengths[lane] for lane in lanes_in_order], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        own = np.cumsum(self.sizes) - self.sizes
        self.tokens = tokens[np.arange(len(tokens)) + np.repeat(starts[self.texts] - own, self.sizes)]

    def windows(self):
        """Positions in ``tokens`` of each window's steps and lanes, and which are within the lane."""
        for at in range(0, int(self.lengths.max(initial=0)), WINDOW):
            active = int(np.searchsorted(-self.lengths, -at))
            steps = np.arange(at, min(at + WINDOW, int(self.lengths[0])))[:, None]
            inside = steps < self.lengths[:active]
            yield np.where(inside, self.starts[:active] + steps, self.starts[:active]), inside


def even_lanes(tokens: np.ndarray) -> Lanes:
    """All texts as one run of tokens, cut into lanes of equal length to learn from.

    Every window then holds many texts. With whole texts, the last windows would hold the
    few longest ones alone, and the model would follow those.
    """
    cuts = np.linspace(0, len(tokens), min(TRAINING_LANES, len(tokens)) + 1).astype(np.int64)
    return Lanes(tokens, np.diff(cuts), TRAINING_LANES)


class GatedModel:
    """The model's weights, as one array with a view for each layer.

    Tokens are numbered by class: those of class c lie from ``bounds[c]`` to ``bounds[c + 1]``.
    ``end`` is the token that ends each text. A new model predicts by ``counts`` alone.
    """

    def __init__(self, counts: np.ndarray, bounds: np.ndarray, end: int, weights: np.ndarray | None = None) -> None:
        n, n_classes = len(counts), len(bounds) - 1
        self.counts, self.bounds, self.end = counts, bounds, end
        self.class_of = np.repeat(np.arange(n_classes), np.diff(bounds))
        shapes = [(n, 3 * STATE), (STATE, 2 * STATE), (STATE, STATE), (STATE, n_classes), (n_classes,), (n, STATE), (n,)]
        sizes = [int(np.prod(s)) for s in shapes]
        fresh = weights is None
        self.weights = np.zeros(sum(sizes), np.float32) if fresh else weights.astype(np.float32)
        parts = np.split(self.weights, np.cumsum(sizes)[:-1])
        self.layers = [p.reshape(s) for p, s in zip(parts, shapes, strict=True)]
        if fresh:
            rng = np.random.default_rng(1)
            for layer in self.layers[:4]:
                layer[:] = rng.normal(0, 0.1, layer.shape)
            share = np.maximum(counts, 0.5) / np.maximum(counts, 0.5).sum()
            of_class = np.add.reduceat(share, bounds[:-1])
            self.layers[4][:] = np.log(of_class)
            self.layers[6][:] = np.log(share / of_class[self.class_of])

    def _states(self, inputs: np.ndarray, state: np.ndarray) -> dict[str, np.ndarray]:
        """Every step's state and gates; a state starts anew after an end token."""
        embedded, recurrent, candidate = self.layers[:3]
        entered = embedded[inputs]
        keep = (inputs != self.end)[:, :, None].astype(np.float32)
        shape = (*inputs.shape, STATE)
        seen = {k: np.empty(shape, np.float32) for k in ("before", "new", "after")}
        gates = np.empty((*inputs.shape, 2 * STATE), np.float32)
        for t in range(len(inputs)):
            before = np.multiply(state, keep[t], out=seen["before"][t])
            both = before @ recurrent
            both += entered[t, :, : 2 * STATE]
            gates[t] = _sigmoid(both)
            reset, update = gates[t, :, :STATE], gates[t, :, STATE:]
            new = (reset * before) @ candidate
            new += entered[t, :, 2 * STATE :]
            np.tanh(new, out=seen["new"][t])
            state = np.add(before, update * (seen["new"][t] - before), out=seen["after"][t])
        return {**seen, "gates": gates, "keep": keep}

    def _by_class(self, targets: np.ndarray):
        """The targets of each class that has more than one token."""
        classes = self.class_of[targets]
        order = np.argsort(classes, kind="stable")
        cuts = np.searchsorted(classes[order], np.arange(len(self.bounds)))
        for c, (low, high) in enumerate(zip(self.bounds[:-1], self.bounds[1:], strict=True)):
            if high - low > 1 and cuts[c + 1] > cuts[c]:
                yield slice(low, high), order[cuts[c] : cuts[c + 1]]

    def log_probabilities(self, lanes: Lanes) -> np.ndarray:
        """The natural log-probability of each token of ``lanes``, given the text before it."""
        to_class, class_bias, to_token, token_bias = self.layers[3:]
        scores = np.empty(len(lanes.tokens), np.float64)
        state = np.zeros((len(lanes.lengths), STATE), np.float32)
        for positions, inside in lanes.windows():
            state = self._states(self._inputs(lanes, positions), state[: positions.shape[1]])["after"]
            at, states, state = positions[inside], state[inside], state[-1]
            targets = lanes.tokens[at]
            own = _log_share(_product(states, to_class) + class_bias, self.class_of[targets])
            for tokens, rows in self._by_class(targets):
                logits = _product(states[rows], to_token[tokens].T) + token_bias[tokens]
                own[rows] += _log_share(logits, targets[rows] - tokens.start)
            scores[at] = own
        return scores

    def _inputs(self, lanes: Lanes, positions: np.ndarray) -> np.ndarray:
        """The token before each position; a lane starts as if a text had just ended."""
        before = lanes.tokens[np.maximum(positions - 1, 0)]
        return np.where(positions == lanes.starts[: positions.shape[1]], self.end, before)

    def train(self, lanes: Lanes) -> None:
        """Learn from each window once, by steps that shrink with the gradients seen so far."""
        self.squares = [np.full_like(layer, DAMPING) for layer in self.layers]
        state = np.zeros((len(lanes.lengths), STATE), np.float32)
        for positions, inside in lanes.windows():
            inputs = self._inputs(lanes, positions)
            seen = self._states(inputs, state[: positions.shape[1]])
            state = seen["after"][-1].copy()
            self._learn_window(inputs, lanes.tokens[positions], inside, seen)

    def _step(self, layer: int, at, gradient: np.ndarray) -> None:
        squares = self.squares[layer][at]
        squares += gradient * gradient
        self.squares[layer][at] = squares
        self.layers[layer][at] -= RATE * gradient / np.sqrt(squares)

    def _learn_window(self, inputs: np.ndarray, targets: np.ndarray, inside: np.ndarray, seen: dict) -> None:
        to_class, class_bias, to_token, token_bias = self.layers[3:]
        states, targets = seen["after"][inside], targets[inside]
        scale = np.float32(1 / (WINDOW * TRAINING_LANES))
        whole = slice(None)

        # Outputs: the error of a softmax is its probabilities, less one for the target.
        error = _softmax(_product(states, to_class) + class_bias)
        error[np.arange(len(targets)), self.class_of[targets]] -= 1
        error *= scale
        back = _product(error, to_class.T)
        self._step(3, whole, _summed_product(states, error))
        self._step(4, whole, error.sum(axis=0))
        for tokens, rows in self._by_class(targets):
            error = _softmax(_product(states[rows], to_token[tokens].T) + token_bias[tokens])
            error[np.arange(len(rows)), targets[rows] - tokens.start] -= 1
            error *= scale
            back[rows] += _product(error, to_token[tokens])
            self._step(5, tokens, _summed_product(error, states[rows]))
            self._step(6, tokens, error.sum(axis=0))

        # Back through the window's steps.
        _, recurrent, candidate = self.layers[:3]
        errors = np.zeros_like(seen["after"])
        errors[inside] = back
        entered = np.empty((*inputs.shape, 3 * STATE), np.float32)
        carried = np.float32(0)
        for t in range(len(inputs) - 1, -1, -1):
            before, new, gates = seen["before"][t], seen["new"][t], seen["gates"][t]
            reset, update = gates[:, :STATE], gates[:, STATE:]
            after = errors[t] + carried
            entered[t, :, 2 * STATE :] = after * update * (1 - new * new)
            through = entered[t, :, 2 * STATE :] @ candidate.T
            entered[t, :, :STATE] = through * before
            entered[t, :, STATE : 2 * STATE] = after * (new - before)
            entered[t, :, : 2 * STATE] *= gates * (1 - gates)
            carried = after * (1 - update) + through * reset + entered[t, :, : 2 * STATE] @ recurrent.T
            carried *= seen["keep"][t]
        flat, before = entered.reshape(-1, 3 * STATE), seen["before"].reshape(-1, STATE)
        reset = seen["gates"].reshape(-1, 2 * STATE)[:, :STATE]
        self._step(1, whole, _summed_product(before, flat[:, : 2 * STATE]))
        self._step(2, whole, _summed_product(reset * before, flat[:, 2 * STATE :]))
        order = np.argsort(inputs, axis=None, kind="stable")
        tokens, first = np.unique(inputs.ravel()[order], return_index=True)
        self._step(0, tokens, np.add.reduceat(flat[order], first))
