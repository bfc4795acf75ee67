"""Per-batch NumPy kernels that run inside tasks: LSTM steps, softmax, gradients and Adam."""

import math
from functools import cached_property
from typing import NamedTuple

import numpy as np

from wordloom.model.arrays import ScratchBuffers, blocked_matmul

# Adam's moment decay rates, and the epsilon that prevents division by zero (Kingma and Ba, 2015).
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-8

NO_LABEL = -1

_ADAM_BLOCK_SIZE = 1 << 14

# sigmoid(z) = 1 / (1 + exp(-z)) and tanh(z) = 2 * sigmoid(2z) - 1. Scaling the weights by these
# factors lets a single exp call compute all four gates.
_GATE_FACTORS = np.array([-1.0, -1.0, -1.0, -2.0]).reshape(4, 1, 1)


class ParameterLayout(NamedTuple):
    """The shape and position of each tensor in a network's flat parameter vector."""

    dim: int
    hidden: int
    n_classes: int

    def shapes(self) -> dict[str, tuple[int, int]]:
        n_gate_units = 4 * self.hidden
        return {
            "w_in": (self.dim, n_gate_units),
            "w_rec": (self.hidden, n_gate_units),
            "bias": (1, n_gate_units),
            "w_out": (self.hidden, self.n_classes),
            "b_out": (1, self.n_classes),
        }

    def n_params(self) -> int:
        return sum(rows * columns for rows, columns in self.shapes().values())

    def split(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return a view of each tensor, in the order of ``shapes``."""
        shapes = self.shapes().values()
        segments = np.split(
            flat, np.cumsum([rows * columns for rows, columns in shapes])
        )
        return [segment.reshape(shape) for segment, shape in zip(segments, shapes)]


class LSTMNetwork:
    """An LSTM with the given weights. The gate order is input, forget, output, candidate.

    Gates are stored consecutively so that operations on each gate use contiguous memory.
    Networks that run sequentially in one task may share their ``scratch`` buffers.
    """

    def __init__(
        self,
        layout: ParameterLayout,
        weights: np.ndarray,
        scratch: ScratchBuffers | None = None,
    ):
        self.layout = layout
        self.weights = weights
        self.scratch = scratch or ScratchBuffers()
        dim, hidden, n_classes = layout
        # A layer's tensors are contiguous, so they form one matrix with the bias as its last row.
        n_cell_params = (dim + hidden + 1) * 4 * hidden
        self._cell = weights[:n_cell_params].reshape(-1, 4 * hidden)
        self._output = weights[n_cell_params : layout.n_params()].reshape(-1, n_classes)

    @cached_property
    def _scaled(self) -> np.ndarray:
        gate_weights = self._cell.reshape(-1, 4, self.layout.hidden).swapaxes(0, 1)
        return np.multiply(gate_weights, _GATE_FACTORS, order="C")

    @cached_property
    def _bias_first(self) -> np.ndarray:
        return np.roll(
            self._scaled.swapaxes(1, 2).reshape(-1, len(self._cell)), 1, axis=1
        )

    @cached_property
    def _aligned_output(self) -> np.ndarray:
        matrix = ScratchBuffers()("output", *self._output[:-1].shape)
        matrix[:] = self._output[:-1]
        return matrix

    @cached_property
    def _by_unit(self) -> np.ndarray:
        return self._cell.T.copy()

    @cached_property
    def _by_class(self) -> np.ndarray:
        return self._output[:-1].T.copy()

    def drive(self, inputs: np.ndarray) -> np.ndarray:
        """Return the input and bias terms of the scaled gate pre-activations."""
        gate_inputs = inputs @ self._scaled[:, : self.layout.dim]
        gate_inputs += self._scaled[:, -1:]
        return gate_inputs

    def step(
        self, gate_inputs: np.ndarray, h: np.ndarray | None, c: np.ndarray | float
    ):
        """Return the next ``(h, c)``, overwriting ``gate_inputs``.

        For the zero state, pass None as ``h`` and 0 as ``c``.
        """
        if h is not None:
            gate_inputs += h @ self._scaled[:, self.layout.dim : -1]
        return _next_state(gate_inputs, c, out=(gate_inputs[2], gate_inputs[1]))

    def run(self, inputs: np.ndarray) -> np.ndarray:
        """Return the hidden states for slots x examples x dim inputs, starting from zero state.

        The next call overwrites the returned buffer.
        """
        n_slots, n, dim = inputs.shape
        hidden, scratch = self.layout.hidden, self.scratch
        outputs = scratch("outputs", n_slots, n, hidden)
        gates = scratch("gates", 4, hidden, n)
        cell_inputs = scratch("seen", 1 + dim + hidden, n)
        c = scratch("cell", hidden, n)
        cell_inputs[0], c[:], h = 1, 0, cell_inputs[1 + dim :]
        for t, x_t in enumerate(inputs):
            cell_inputs[1 : 1 + dim] = x_t.T
            active = slice(None if t else 1 + dim)
            blocked_matmul(
                self._bias_first[:, active], cell_inputs[active], gates.reshape(-1, n)
            )
            _next_state(gates, c, out=(h, c))
            outputs[t] = h.T
        return outputs

    def logits(self, h: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
        logits = (
            h @ self._output[:-1]
            if out is None
            else blocked_matmul(h, self._aligned_output, out)
        )
        logits += self._output[-1]
        return logits

    def gradient(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, float, int, int]:
        """Return the loss gradient, loss, label count and hit count, summed over scored labels.

        ``inputs`` has shape slots x examples x dim, and ``labels`` has shape slots x examples.
        """
        n_slots, n, dim = inputs.shape
        hidden, scratch = self.layout.hidden, self.scratch
        cell_inputs, local_grads = self._forward(inputs)

        is_scored = labels != NO_LABEL
        outputs = cell_inputs[1:, dim:].swapaxes(1, 2)[is_scored]
        logits = scratch("logits", len(outputs), self.layout.n_classes)
        blocked_matmul(outputs, self._output, logits)
        n_hits = np.count_nonzero(logits.argmax(axis=1) == labels[is_scored])
        d_logits, loss = cross_entropy(logits, labels[is_scored])
        d_outputs = scratch("d_outputs", n_slots, n, hidden)
        d_scored = scratch("d_scored", len(outputs), hidden)
        d_outputs[is_scored] = blocked_matmul(d_logits, self._by_class, d_scored)
        d_outputs[~is_scored] = 0

        d_gates = self._backward(local_grads, d_outputs)
        inputs_by_feature = scratch("all_seen", len(self._cell), n_slots, n)
        inputs_by_feature[:] = cell_inputs[:-1].swapaxes(0, 1)
        gradient = np.empty_like(self.weights)
        d_cell = gradient[: self._cell.size].reshape(self._cell.shape)
        d_output = gradient[d_cell.size :][: self._output.size].reshape(
            self._output.shape
        )
        np.matmul(inputs_by_feature.reshape(len(d_cell), -1), d_gates.T, out=d_cell)
        np.matmul(outputs.T, d_logits, out=d_output)
        gradient[d_cell.size + d_output.size :] = 0
        return gradient, loss, len(outputs), n_hits

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return each slot's cell inputs and local gradients.

        The cell inputs are the input vector, the previous hidden state and a 1 for the bias.
        Examples are the last axis because typical batch sizes fill whole SIMD registers.
        """
        n_slots, n, dim = inputs.shape
        hidden = self.layout.hidden
        cell_inputs = self.scratch("seen", n_slots + 1, len(self._cell), n)
        cell_inputs[:-1, :dim], cell_inputs[0, dim:], cell_inputs[:, -1] = (
            inputs.swapaxes(1, 2),
            0,
            1,
        )
        local_grads = self.scratch("slopes", n_slots, 6, hidden, n)
        c, tanh_c, in_gate, c_update, c_retained = self.scratch("cell", 5, hidden, n)
        c[:] = 0
        for t, slot_grads in enumerate(local_grads):
            d_in_gate, d_forget_gate, d_out_gate, candidate, forget_gate, out_gate = (
                slot_grads
            )
            blocked_matmul(self._by_unit, cell_inputs[t], slot_grads[:4].reshape(-1, n))
            # 1 / (1 + exp(z)) equals 1 - sigmoid(z), the complement of the gate activation.
            complements = np.reciprocal(
                _sigmoid_denominators(slot_grads[:3]), out=slot_grads[:3]
            )
            np.subtract(1, complements[0], out=in_gate)
            np.subtract(1, complements[1:], out=slot_grads[4:])
            d_in_gate *= np.multiply(
                in_gate, np.tanh(candidate, out=candidate), out=c_update
            )
            np.subtract(
                in_gate, np.multiply(c_update, candidate, out=candidate), out=candidate
            )
            d_forget_gate *= np.multiply(forget_gate, c, out=c_retained)
            np.tanh(np.add(c_update, c_retained, out=c), out=tanh_c)
            h = np.multiply(out_gate, tanh_c, out=cell_inputs[t + 1, dim:-1])
            d_out_gate *= h
            out_gate -= np.multiply(h, tanh_c, out=tanh_c)
        return cell_inputs, local_grads

    def _backward(self, local_grads: np.ndarray, d_outputs: np.ndarray) -> np.ndarray:
        """Return the gradient of the loss with respect to the gate pre-activations.

        The result has one row per gate unit and one column per slot and example.
        """
        n_slots, _, hidden, n = local_grads.shape
        all_d_gates = self.scratch("d_gates", 4 * hidden, n_slots, n)
        d_c, d_h = self.scratch("cell", 2, hidden, n)
        d_c[:] = d_h[:] = 0
        for t in reversed(range(n_slots)):
            *gate_grads, dc_dc_prev, dh_dc = local_grads[t]
            d_h += d_outputs[t].T
            d_c += np.multiply(dh_dc, d_h, out=dh_dc)
            for gate_grad, upstream_grad in zip(gate_grads, (d_c, d_c, d_h, d_c)):
                gate_grad *= upstream_grad
            all_d_gates[:, t] = d_gates = local_grads[t, :4].reshape(-1, n)
            if t:
                d_c *= dc_dc_prev
                blocked_matmul(self._cell[self.layout.dim : -1], d_gates, d_h)
        return all_d_gates.reshape(4 * hidden, -1)


def _next_state(gate_inputs: np.ndarray, c: np.ndarray | float, out: tuple) -> tuple:
    """Compute the next ``(h, c)`` from ``c`` and write it to ``out``. Overwrites ``gate_inputs``."""
    input_denom, forget_denom, output_denom, candidate = _sigmoid_denominators(
        gate_inputs
    )
    np.divide(2, candidate, out=candidate)
    candidate -= 1
    candidate /= input_denom
    c = np.divide(c, forget_denom, out=out[1])
    c += candidate
    return np.divide(np.tanh(c, out=input_denom), output_denom, out=out[0]), c


def _sigmoid_denominators(gate_inputs: np.ndarray) -> np.ndarray:
    """Compute each gate's sigmoid denominator, ``1 + exp(gate_inputs)``, in place."""
    with np.errstate(over="ignore"):
        np.exp(gate_inputs, out=gate_inputs)
    gate_inputs += 1
    return gate_inputs


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the gradient and value of the summed loss. The gradient overwrites ``logits``."""
    targets = (np.arange(len(logits)), labels)
    logits -= logits.max(axis=1, keepdims=True)
    target_logit_sum = logits[targets].sum()
    sum_exp = np.exp(logits, out=logits).sum(axis=1, keepdims=True)
    logits *= 1 / sum_exp
    logits[targets] -= 1
    return logits, np.log(sum_exp).sum() - target_logit_sum


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log probabilities, in place."""
    logits -= logits.max(axis=1, keepdims=True)
    logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
    return logits


def bias_corrected_rate(
    learning_rate: np.ndarray | float, t: np.ndarray | int
) -> np.ndarray | float:
    """Return Adam's bias-corrected learning rate for step ``t`` (1-based)."""
    return learning_rate * np.sqrt(1 - BETA_2**t) / (1 - BETA_1**t)


def adam_step(
    state, gradient: np.ndarray, rate: np.ndarray | float, out: np.ndarray | None = None
) -> np.ndarray:
    """Apply one Adam update and return the new weights, m and v as three rows.

    ``rate`` is this step's ``bias_corrected_rate``. The result is written to ``out`` if given,
    which may be ``state`` itself.
    """
    if out is None:
        out = state = np.stack(np.broadcast_arrays(*state))
    # The arrays are as large as the model, so process them in blocks that fit in the CPU cache.
    rows_per_block = math.ceil(_ADAM_BLOCK_SIZE / math.prod(gradient.shape[1:]))
    for start in range(0, len(gradient), rows_per_block):
        block = slice(start, start + rows_per_block)
        prev_state, (weights, m, v) = state[:, block], out[:, block]
        delta = gradient[block] - prev_state[1]
        delta *= 1 - BETA_1
        np.add(prev_state[1], delta, out=m)
        np.square(gradient[block], out=delta)
        delta -= prev_state[2]
        delta *= 1 - BETA_2
        np.sqrt(np.add(prev_state[2], delta, out=v), out=delta)
        delta += EPSILON
        np.divide(m, delta, out=delta)
        delta *= rate[block] if np.ndim(rate) else rate
        np.subtract(prev_state[0], delta, out=weights)
    return out
