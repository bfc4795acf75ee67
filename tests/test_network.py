"""Tests for the LSTM network's numerical correctness and memory use on a single batch."""

import tracemalloc

import numpy as np

from wordloom.model.network import ParameterLayout, LSTMNetwork, adam_step
from wordloom.model.scoring import iter_hidden_states


def test_lstm_step_uses_one_contiguous_block_per_gate():
    layout = ParameterLayout(dim=3, hidden=5, n_classes=2)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=layout.n_params())
    inputs = rng.normal(size=(6, 3))
    h, c = rng.normal(size=(2, 6, 5))
    w_in, w_rec, bias, *_ = layout.split(weights)
    *gates, candidate = np.split(inputs @ w_in + h @ w_rec + bias, 4, axis=1)
    input_gate, forget_gate, output_gate = 1 / (1 + np.exp(-np.array(gates)))
    next_c = forget_gate * c + input_gate * np.tanh(candidate)

    network = LSTMNetwork(layout, weights)
    input_projection = network.drive(inputs)
    assert input_projection.shape == (4, 6, 5) and input_projection.flags.c_contiguous
    np.testing.assert_allclose(
        network.step(input_projection, h, c), [output_gate * np.tanh(next_c), next_c]
    )


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_gradients_reuse_buffers_and_are_additive_across_sub_batches():
    layout = ParameterLayout(dim=50, hidden=100, n_classes=200)
    rng = np.random.default_rng(0)
    network = LSTMNetwork(layout, rng.normal(0, 0.1, layout.n_params() + 3))
    inputs = rng.normal(size=(10, 64, 50))
    labels = rng.integers(-50, 200, (10, 64)).clip(-1)
    full_gradient, *_ = network.gradient(inputs, labels)
    assert measure_peak_bytes(lambda: network.gradient(inputs, labels)) < 2 << 20
    partial_gradients = [
        network.gradient(inputs[:, batch], labels[:, batch])[0]
        for batch in np.s_[:1, 1:23, 23:]
    ]
    np.testing.assert_allclose(
        sum(partial_gradients), full_gradient, rtol=0, atol=1e-12
    )
    assert not full_gradient[-3:].any()


def test_adam_step_updates_state_in_place():
    weights, m, v, gradient, lr = np.random.default_rng(0).random((5, 100_000))
    state = np.stack([weights, m, v])
    m = 0.9 * m + 0.1 * gradient
    v = 0.999 * v + 0.001 * gradient**2
    assert (
        measure_peak_bytes(lambda: adam_step(state, gradient, lr, out=state))
        < gradient.nbytes
    )
    np.testing.assert_allclose(
        state, [weights - lr * m / (np.sqrt(v) + 1e-8), m, v], atol=1e-12
    )


def test_hidden_states_for_distinct_tokens_match_single_steps_with_bounded_memory():
    layout = ParameterLayout(dim=50, hidden=100, n_classes=2)
    rng = np.random.default_rng(0)
    network = LSTMNetwork(layout, rng.normal(0, 0.1, layout.n_params()))
    vectors = rng.normal(size=(3000, 50))
    encodings = rng.normal(size=(10, 50))
    vector_indices = np.arange(3000).reshape(10, -1)
    states = np.empty((10, 300, 100))

    def compute_states() -> None:
        for chunk, outputs in iter_hidden_states(
            network, vectors, vector_indices, encodings
        ):
            states[:, chunk] = outputs

    assert measure_peak_bytes(compute_states) < 4 << 20
    h, c = None, 0.0
    for timestep, encoding in enumerate(encodings):
        h, c = network.step(
            network.drive(vectors[vector_indices[timestep]] + encoding), h, c
        )
        np.testing.assert_allclose(states[timestep], h, rtol=0, atol=1e-13)
