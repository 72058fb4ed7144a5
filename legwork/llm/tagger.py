"""A character-level BiLSTM-CRF sequence tagger in NumPy (Lample et al., 2016).

The model runs on every character of a corpus, so it is small and uses piecewise-linear activations,
which cost a tenth as much as smooth ones. Arrays have shape (position, feature, window), so each
time step is vectorized across windows. Tag 0 marks characters outside any span.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from legwork.llm import arrays
from legwork.llm.spans import Span
from legwork.llm.texts import TextBatch

WINDOW = 384
MARGIN = 24

_INFERENCE_BATCH_SIZE = 512
_EMBEDDING_SIZE = 7
# ASCII characters use their code points as IDs. These two IDs cover out-of-vocabulary characters.
_OTHER_LETTER, _OTHER_SYMBOL = 128, 129
_PADDING = ord(" ")

Example = tuple[str, Sequence[Span]]


class Weights(NamedTuple):
    """Model parameters or their gradients. Axis 0 of ``cell`` and ``output`` is the direction.

    ``cell`` maps the hidden state, the embedding and a bias term to the input, forget and output
    gates and the candidate cell state. ``transitions[a, b]`` scores tag ``b`` following tag ``a``.
    """

    embedding: np.ndarray
    cell: np.ndarray
    output: np.ndarray
    transitions: np.ndarray


class Tagger(NamedTuple):
    """A trained model and its span kinds. Tag ``i + 1`` corresponds to ``kinds[i]``."""

    kinds: list[str]
    weights: Weights

    def find(
        self, texts: TextBatch, window: int = WINDOW, margin: int = MARGIN
    ) -> list[list[Span]]:
        """Predict the spans in each text using sliding-window inference.

        Windows overlap by ``2 * margin`` and are decoded independently. Each character takes its
        tag from the window where it is farthest from an edge. Spans are extracted from the merged
        tags, so they can cross any number of windows. A span's kind is its most frequent tag.
        """
        char_ids, offsets = texts.characters(_encode_character)
        lengths = np.diff(offsets)
        stride = window - 2 * margin
        # Each text starts a new window, with a margin of padding on both sides.
        starts = stride * arrays.offsets_from_lengths(-(-(lengths + margin) // stride))
        positions = arrays.ranges(starts[:-1], lengths)
        padded = np.full(starts[-1] + 2 * margin, _PADDING, np.uint8)
        padded[positions + margin] = char_ids
        windows = np.lib.stride_tricks.sliding_window_view(padded, window)[::stride]

        batches = np.array_split(windows, -(-len(windows) // _INFERENCE_BATCH_SIZE))
        decoded = [
            self._decode(batch.T)[margin : margin + stride].T for batch in batches
        ]
        tags = np.zeros(starts[-1], np.uint8)
        tags[positions] = np.concatenate(decoded).ravel()[positions]

        spans = [[] for _ in range(len(texts))]
        for start, end in zip(*arrays.find_true_runs(tags > 0)):
            row_id = np.searchsorted(starts, start, "right") - 1
            kind = self.kinds[np.bincount(tags[start:end]).argmax() - 1]
            spans[row_id].append(
                Span(kind, int(start - starts[row_id]), int(end - starts[row_id]))
            )
        return spans

    def _decode(self, char_ids: np.ndarray) -> np.ndarray:
        return viterbi_decode(
            compute_emissions(self.weights, char_ids), self.weights.transitions
        )


def train_tagger(
    examples: Sequence[Example],
    hidden_size: int = 12,
    steps: int = 500,
    batch_size: int = 48,
    window: int = 80,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on random windows of labelled text, maximising the CRF likelihood with Adam.

    If the examples contain no labelled spans, the returned tagger predicts none.
    """
    rng = np.random.default_rng(seed)
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    weights = initialize_weights(hidden_size, len(kinds) + 1, rng)
    if not kinds:
        return Tagger(kinds, weights)

    char_ids, tags = _encode_examples(examples, kinds)
    means, variances = ([np.zeros_like(param) for param in weights] for _ in range(2))
    for step in range(1, steps + 1):
        positions = np.arange(window)[:, None] + rng.integers(
            len(char_ids), size=batch_size
        )
        _, grads = compute_loss_and_gradients(
            weights,
            char_ids.take(positions, mode="wrap"),
            tags.take(positions, mode="wrap"),
        )
        norm = max(np.sqrt(sum(np.square(grad).sum() for grad in grads)), 1)
        step_size = learning_rate * min(1, 2 * (1 - step / (steps + 1)))
        step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, grad, mean, variance in zip(weights, grads, means, variances):
            mean += 0.1 * (grad / norm - mean)
            variance += 0.01 * (np.square(grad / norm) - variance)
            param -= step_size * mean / (np.sqrt(variance) + 1e-8)
    return Tagger(kinds, weights)


def initialize_weights(
    hidden_size: int, num_tags: int, rng: np.random.Generator
) -> Weights:
    """Return small random weights with near-identical letter embeddings.

    Gates start about half open, with a higher forget gate bias to retain long-range context.
    """
    embedding = rng.normal(0, 0.7, (_EMBEDDING_SIZE, _OTHER_SYMBOL + 1))
    letter_ids = [*range(ord("a"), ord("z") + 1), _OTHER_LETTER]
    embedding[:, letter_ids] *= 0.1
    cell = rng.normal(0, 0.08, (2, 4, hidden_size, hidden_size + _EMBEDDING_SIZE + 1))
    cell[:, 3] *= 3
    cell[..., -1] = np.array([0.5, 0.8, 0.6, 0.0])[:, None]
    output = rng.normal(0, 0.2, (2, num_tags, hidden_size))
    params = (
        embedding,
        cell.reshape(2, 4 * hidden_size, -1),
        output,
        2 * np.eye(num_tags) - 2,
    )
    return Weights(*(param.astype(np.float32) for param in params))


def compute_emissions(
    weights: Weights, char_ids: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Run the BiLSTM over the windows and return emission scores for each position and tag.

    If ``tape`` is given, each step's inputs, activations and previous cell state are appended to it
    for backpropagation.
    """
    (seq_len, batch_size), (_, num_tags, hidden_size) = (
        char_ids.shape,
        weights.output.shape,
    )
    dtype = weights.cell.dtype
    char_ids = np.ascontiguousarray(char_ids, np.intp)
    inputs = np.zeros((2, weights.cell.shape[2], batch_size), dtype)
    inputs[:, -1] = 1
    hidden = inputs[:, :hidden_size]
    embedded = inputs[:, hidden_size:-1]
    gates = np.empty((2, 4, hidden_size, batch_size), dtype)
    input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
    cell_state = np.zeros((2, hidden_size, batch_size), dtype)
    scores = np.empty((seq_len, 2, num_tags, batch_size), dtype)
    zero, one = dtype.type(0), dtype.type(1)

    for step in range(seq_len):
        weights.embedding.take(char_ids[step], 1, embedded[0], "clip")
        weights.embedding.take(char_ids[-1 - step], 1, embedded[1], "clip")
        np.matmul(weights.cell, inputs, out=gates.reshape(2, -1, batch_size))
        gates[:, :3].clip(zero, one, out=gates[:, :3])
        candidate.clip(-one, one, out=candidate)
        if tape is not None:
            tape.append((inputs.copy(), gates.copy(), cell_state.copy()))
        cell_state *= forget_gate
        candidate *= input_gate
        cell_state += candidate
        cell_state.clip(-one, one, out=hidden)
        hidden *= output_gate
        np.matmul(weights.output, hidden, out=scores[step])
    return scores[:, 0] + scores[::-1, 1]


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the most likely tag sequence for each window using the Viterbi algorithm."""
    # Score relative to the path with no spans, so windows without spans can skip backtracking.
    path_scores = scores - scores[:, :1]
    transitions = transitions - transitions[0, 0]
    for step in range(1, len(path_scores)):
        path_scores[step] += (
            path_scores[step - 1][:, None] + transitions[:, :, None]
        ).max(axis=0)

    paths = np.zeros((len(path_scores), path_scores.shape[2]), np.uint8)
    span_windows = np.flatnonzero(path_scores[-1].max(axis=0) > 0)
    path_scores = path_scores[:, :, span_windows]
    paths[-1, span_windows] = tags = path_scores[-1].argmax(axis=0)
    for step in range(len(path_scores) - 2, -1, -1):
        paths[step, span_windows] = tags = (
            path_scores[step] + transitions[:, tags]
        ).argmax(axis=0)
    return paths


def compute_loss_and_gradients(
    weights: Weights, char_ids: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean negative log-likelihood of the tag sequences and its gradients."""
    tape = []
    scores = compute_emissions(weights, char_ids, tape)
    loss, d_scores, d_transitions = _compute_crf_gradients(
        scores, weights.transitions, tags
    )
    d_scores = np.stack((d_scores, d_scores[::-1]), axis=1).astype(scores.dtype)

    inputs, gates, prev_cell_state = map(np.stack, zip(*tape))
    input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
    cell_state = prev_cell_state * forget_gate + candidate * input_gate
    clipped_state = cell_state.clip(-1, 1)
    hidden_size = cell_state.shape[2]
    dh_dc = output_gate * (np.abs(cell_state) < 1)
    # Derivative of the cell or hidden state with respect to each activation. Zero where clipped.
    d_gates = np.stack((candidate, prev_cell_state, clipped_state, input_gate), axis=2)
    d_gates *= (gates != 0) & (np.abs(gates) != 1)

    d_hidden = weights.output.mT @ d_scores
    d_inputs = np.empty_like(inputs)
    d_cell_state = np.zeros_like(cell_state[0])
    d_gates_flat = d_gates.reshape(len(char_ids), 2, 4 * hidden_size, -1)
    d_hidden_next = 0
    for step in reversed(range(len(char_ids))):
        d_hidden_total = d_hidden[step] + d_hidden_next
        d_cell_state += d_hidden_total * dh_dc[step]
        d_gates[step, :, :2] *= d_cell_state[:, None]
        d_gates[step, :, 2] *= d_hidden_total
        d_gates[step, :, 3] *= d_cell_state
        d_cell_state *= forget_gate[step]
        d_hidden_next = np.matmul(
            weights.cell.mT, d_gates_flat[step], out=d_inputs[step]
        )[:, :hidden_size]

    d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1])[:, hidden_size:-1].swapaxes(0, 1)
    d_embedding = [
        np.bincount(char_ids.ravel(), row.ravel(), _OTHER_SYMBOL + 1)
        for row in d_embedded
    ]
    d_cell = (d_gates_flat @ inputs.mT).sum(axis=0)
    d_output = (d_scores @ (clipped_state * output_gate).mT).sum(axis=0)
    return loss, Weights(np.array(d_embedding), d_cell, d_output, d_transitions)


def _compute_crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and gradients (expected minus observed counts) by forward-backward."""
    seq_len, num_tags, batch_size = scores.shape
    scores = scores.astype(np.float64) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_trans = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty((seq_len, 1, batch_size))
    for step in range(seq_len):
        if step:
            forward[step] *= exp_trans.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    exp_scores /= scales
    for step in range(seq_len - 1, 0, -1):
        backward[step - 1] = exp_trans @ (exp_scores[step] * backward[step])

    one_hot = (tags[:, None] == np.arange(num_tags)[:, None]).astype(np.float64)
    observed_trans = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_trans = exp_trans * (forward[:-1] @ (exp_scores * backward)[1:].mT).sum(
        axis=0
    )
    loss = (
        np.log(scales).sum()
        - (scores * one_hot).sum()
        - (transitions * observed_trans).sum()
    )
    d_scores = forward * backward - one_hot
    return (
        loss / batch_size,
        d_scores / batch_size,
        (expected_trans - observed_trans) / batch_size,
    )


def _encode_examples(
    examples: Sequence[Example], kinds: list[str]
) -> tuple[np.ndarray, ...]:
    """Encode the examples as flat character ID and tag arrays, with a space after each text."""
    char_ids = np.fromiter(
        map(_encode_character, "".join(f"{text} " for text, _ in examples)), np.uint8
    )
    tags, offset = np.zeros_like(char_ids), 0
    for text, spans in examples:
        for kind, start, end in spans:
            tags[offset + start : offset + end] = kinds.index(kind) + 1
        offset += len(text) + 1
    return char_ids, tags


def _encode_character(character: str) -> int:
    """Map a character to its ID, ignoring case. Digits share one ID, as does all whitespace."""
    if character.isdecimal():
        return ord("0")
    if character.isspace():
        return _PADDING
    if character.isascii():
        return ord(character.lower())
    return _OTHER_LETTER if character.isalpha() else _OTHER_SYMBOL
