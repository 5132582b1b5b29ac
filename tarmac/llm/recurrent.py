"""A bidirectional GRU with attention pooling, plus backpropagation and Adam, in NumPy.

Inputs have shape (steps, batch, features). Internally, the batch is the last axis and the two
directions are the first, so each time step is a few operations on contiguous arrays.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_ATTENTION_MASK_VALUE = np.float32(-1e9)


def init_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int, attention_size: int
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(attention_size, 2 * hidden_size),
        "attention_query": sample_normal(attention_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


def compute_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return one logit per sequence. Attention ignores time steps where ``mask`` is false."""
    return _attention_pool(weights, _rnn_forward(weights, inputs), mask)[0]


def compute_logits_with_backward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return the logits and a function that maps their gradient to weight and input gradients."""
    tape = []
    states = _rnn_forward(weights, inputs, tape)
    logits, keys, attn_weights, step_logits = _attention_pool(weights, states, mask)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_step_logits = attn_weights * grad_logits
        grad_scores = grad_step_logits * (
            step_logits - (attn_weights * step_logits).sum(0)
        )
        grad_keys = (
            weights["attention_query"][:, None] * grad_scores[:, None] * (1 - keys**2)
        )
        grad_states = (
            weights["output"][:, None] * grad_step_logits[:, None]
            + weights["attention"].T @ grad_keys
        )
        gradients, grad_inputs = _rnn_backward(weights, inputs, tape, grad_states)
        return (
            gradients
            | {
                "attention": (grad_keys @ states.swapaxes(1, 2)).sum(0),
                "attention_query": np.einsum("tab,tb->a", keys, grad_scores),
                "output": np.einsum("thb,tb->h", states, grad_step_logits),
                "output_bias": grad_logits.sum(keepdims=True),
            },
            grad_inputs,
        )

    return logits, backward


class Adam:
    """The Adam optimizer (Kingma and Ba). Updates the weights in place."""

    def __init__(self, weights: Weights, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            )


def _rnn_forward(
    weights: Weights, inputs: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return the concatenated forward and backward hidden states at each time step."""
    n_steps, batch_size, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    states = np.empty((n_steps, 2, hidden_size, batch_size), inputs.dtype)
    state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    for step in range(n_steps):
        input_proj = weights["input"] @ inputs[[step, -1 - step]].swapaxes(1, 2)
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, :hidden_size] + reset * hidden_proj[:, :hidden_size]
        )
        if tape is not None:
            tape.append((state, update, reset, candidate, hidden_proj[:, :hidden_size]))
        state = state + update * (candidate - state)
        states[step, 0], states[-1 - step, 1] = state
    return states.reshape(n_steps, 2 * hidden_size, batch_size)


def _rnn_backward(
    weights: Weights, inputs: np.ndarray, tape: list, grad_states: np.ndarray
) -> tuple[Weights, np.ndarray]:
    hidden_size = weights["recurrent"].shape[2]
    gradients = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "gate_bias")
    }
    grad_inputs, grad_carry = np.zeros_like(inputs), 0
    for step, (prev_state, update, reset, candidate, hidden_proj) in reversed(
        list(enumerate(tape))
    ):
        grad_state = grad_carry + np.stack(
            [grad_states[step, :hidden_size], grad_states[-1 - step, hidden_size:]]
        )
        grad_candidate = grad_state * update * (1 - candidate**2)
        grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
        grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
        grad_input_proj = np.concatenate(
            [grad_candidate, grad_update, grad_reset], axis=1
        )
        grad_hidden_proj = np.concatenate(
            [grad_candidate * reset, grad_update, grad_reset], axis=1
        )

        gradients["input"] += grad_input_proj @ inputs[[step, -1 - step]]
        gradients["recurrent"] += grad_hidden_proj @ prev_state.swapaxes(1, 2)
        gradients["gate_bias"] += grad_input_proj.sum(2, keepdims=True)
        grad_forward, grad_backward = grad_input_proj.swapaxes(1, 2) @ weights["input"]
        grad_inputs[step] += grad_forward
        grad_inputs[-1 - step] += grad_backward
        grad_carry = (
            grad_state * (1 - update)
            + weights["recurrent"].swapaxes(1, 2) @ grad_hidden_proj
        )
    return gradients, grad_inputs


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    keys = np.tanh(weights["attention"] @ states)
    scores = np.where(mask, weights["attention_query"] @ keys, _ATTENTION_MASK_VALUE)
    attn_weights = np.exp(scores - scores.max(0))
    attn_weights /= attn_weights.sum(0)
    step_logits = weights["output"] @ states
    return (
        (attn_weights * step_logits).sum(0) + weights["output_bias"],
        keys,
        attn_weights,
        step_logits,
    )
