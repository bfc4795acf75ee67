"""Reference model that runs one example and one word at a time. Shares no code with the library."""

import math
from functools import cache

import numpy as np

from tests.helpers import select


def reference_positional_encoding(t: int, i: int) -> float:
    if i % 2:
        return math.cos(t / 10000 ** (2 * (i - 1) / 50))
    return math.sin(t / 10000 ** (2 * i / 50))


POSITIONAL_ENCODINGS = np.array(
    [[reference_positional_encoding(t, i) for i in range(50)] for t in range(10)]
)


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def split_words(text: str) -> list[str]:
    words = text.split(" ")
    while text and words and words[-1] == "":
        words.pop()
    return words


class ReferenceModel:
    def __init__(self, data_dir: str, name: str):
        self.vectors = dict(select(data_dir, "SELECT token, vector FROM lexicon"))
        self.classes = select(
            data_dir, "SELECT token, class_no FROM model_vocab ORDER BY class_no"
        )
        self.tokens = [token for token, _ in self.classes]
        self.examples = select(
            data_dir, "SELECT seq_id, start_pos, tokens FROM examples"
        )
        self.prompts = select(data_dir, "SELECT * FROM texts WHERE prompt IS NOT NULL")
        weight_rows = select(
            data_dir,
            f"SELECT * EXCLUDE model_name FROM model_weights WHERE model_name = '{name}'",
        )
        self.load({row[:3]: row[3:] for row in weight_rows})

    def load(self, cells: dict) -> None:
        self.cells = cells
        class_nos = [class_no for _, class_no in self.classes]
        gate_columns = range(400)
        self.axes = {
            "w_in": (50, gate_columns),
            "w_rec": (100, gate_columns),
            "bias": (1, gate_columns),
        }
        self.axes |= {"w_out": (100, class_nos), "b_out": (1, class_nos)}
        self.w = {
            name: np.array(
                [[cells.get((name, r, c), [0.0])[0] for c in columns] for r in range(n)]
            )
            for name, (n, columns) in self.axes.items()
        }

    def step(self, x, h, c):
        i, f, o, g = np.split(
            x @ self.w["w_in"] + h @ self.w["w_rec"] + self.w["bias"][0], 4
        )
        gates = sigmoid(i), sigmoid(f), sigmoid(o), np.tanh(g)
        c = gates[1] * c + gates[0] * gates[3]
        h = gates[2] * np.tanh(c)
        exp_logits = np.exp(h @ self.w["w_out"] + self.w["b_out"][0])
        return h, c, exp_logits / exp_logits.sum(), gates

    def run(self, inputs) -> list[tuple]:
        states = [(np.zeros(100), np.zeros(100))]
        for x in inputs:
            states.append(self.step(x, *states[-1][:2]))
        return states

    def encode(self, tokens: list[str]) -> list[np.ndarray]:
        return [
            self.vectors[token][:50] + POSITIONAL_ENCODINGS[t]
            for t, token in enumerate(tokens)
        ]

    def score(self, tokens: list[str]) -> list[dict]:
        """Return the prediction and metrics for each position whose label is in the vocabulary."""
        scores = []
        for slot, (_, _, p, _) in enumerate(self.run(self.encode(tokens[:10]))[1:]):
            if (label := tokens[slot + 1]) in self.tokens:
                top_tokens = [self.tokens[k] for k in np.argsort(-p, kind="stable")[:5]]
                loss = -math.log(p[self.tokens.index(label)])
                metrics = {
                    "hit": top_tokens[0] == label,
                    "top5": label in top_tokens,
                    "loss": loss,
                }
                scores.append(
                    {"slot": slot, "label": label, "prediction": top_tokens[0]}
                    | metrics
                )
        return scores

    def context(self, text: str) -> list[str]:
        return [
            word for word in split_words(text) if len(self.vectors.get(word, [])) >= 50
        ][-10:]

    def probabilities(self, text: str) -> np.ndarray:
        return self.run(self.encode(self.context(text)) or [np.zeros(50)])[-1][2]

    def generate(self, text: str, stepwise: bool = False) -> tuple:
        h, c, log_prob = np.zeros(100), np.zeros(100), 0.0
        for n_generated in range(1, 11):
            if stepwise:
                features = [
                    value
                    for word in split_words(text)
                    for value in self.vectors.get(word, [])
                ]
                h, c, p, _ = self.step(
                    np.array(features if len(features) == 50 else [0] * 50), h, c
                )
            else:
                p = self.probabilities(text)
            word = self.tokens[p.argmax()]
            text, log_prob = f"{text} {word}", log_prob + math.log(p.max())
            if word in (".", "END"):
                return text, n_generated, "stop_word", log_prob
        return text, 10, "limit", log_prob

    def mean_gradient(self, examples: list[list[str]]) -> dict | None:
        """Return the gradient of the mean loss for each weight, or None if no labels are scored."""
        factors = {name: ([], []) for name in self.w}

        def append_factors(name: str, activation, delta) -> None:
            factors[name][0].append(activation)
            factors[name][1].append(delta)

        for tokens in examples:
            inputs = self.encode(tokens[:10])
            states = self.run(inputs)
            d_h = np.zeros(100)
            d_c = np.zeros(100)
            for t in reversed(range(10)):
                (h_prev, c_prev, *_), (h, c, p, (i, f, o, g)) = states[t : t + 2]
                if tokens[t + 1] in self.tokens:
                    d_logits = p - np.array(
                        [token == tokens[t + 1] for token in self.tokens]
                    )
                    append_factors("w_out", h, d_logits)
                    append_factors("b_out", [1], d_logits)
                    d_h = d_h + self.w["w_out"] @ d_logits
                d_c = d_c + d_h * o / np.cosh(c) ** 2
                d_z = np.concatenate(
                    [
                        d_c * g * i * (1 - i),
                        d_c * c_prev * f * (1 - f),
                        d_h * np.tanh(c) * o * (1 - o),
                        d_c * i * (1 - g * g),
                    ]
                )
                append_factors("w_in", inputs[t], d_z)
                append_factors("w_rec", h_prev, d_z)
                append_factors("bias", [1], d_z)
                d_h, d_c = self.w["w_rec"] @ d_z, d_c * f

        if not (n_labels := len(factors["b_out"][0])):
            return None
        grad_sums = {
            name: np.array(activations).T @ np.array(deltas)
            for name, (activations, deltas) in factors.items()
        }
        return {
            (name, r, column): grad_sums[name][r, k] / n_labels
            for name, (n, columns) in self.axes.items()
            for r in range(n)
            for k, column in enumerate(columns)
        }

    def averaging_round(self, examples_by_worker: list[list[list[str]]]) -> None:
        gradients = [g for g in map(self.mean_gradient, examples_by_worker) if g]
        if not gradients:
            return
        weight, m, v, step = np.array(list(self.cells.values())).T
        replicas = []
        for gradient in gradients:
            g = np.array([gradient.get(cell, 0.0) for cell in self.cells])
            new_m = 0.9 * m + 0.1 * g
            new_v = 0.999 * v + 0.001 * g * g
            step_size = (
                0.001 * np.sqrt(1 - 0.999 ** (step + 1)) / (1 - 0.9 ** (step + 1))
            )
            replicas.append(
                [weight - step_size * new_m / (np.sqrt(new_v) + 1e-8), new_m, new_v]
            )
        means = np.mean(replicas, axis=0).T.tolist()
        self.load(
            {
                cell: (*mean, int(t) + 1)
                for cell, mean, t in zip(self.cells, means, step)
            }
        )


class ReferenceTwoLevelModel(ReferenceModel):
    """Two-level softmax over the full vocabulary at each step. ``tokens`` is in code point order."""

    def __init__(self, data_dir: str):
        super().__init__(data_dir, "no checkpoint")

        def finite_or_zero(value):
            return value if value is not None and math.isfinite(value) else 0.0

        word_rows = select(
            data_dir, "SELECT * EXCLUDE word_id FROM word_weights ORDER BY token"
        )
        self.tokens, group_nos, biases, weights = map(list, zip(*word_rows))
        unique_group_nos, self.groups = np.unique(group_nos, return_inverse=True)
        self.classes = [(None, group_no) for group_no in unique_group_nos]
        self.biases = np.array(list(map(finite_or_zero, biases)))
        self.weights = np.array(
            [[*map(finite_or_zero, row or []), *[0] * 100][:100] for row in weights]
        )
        cells = select(data_dir, "SELECT * FROM trunk_weights")
        self.load({row[:3]: [finite_or_zero(row[3])] for row in cells})

    def step(self, x, h, c):
        h, c, group_probs, _ = super().step(x, h, c)
        exp_logits = np.exp((self.weights * h).sum(axis=1) + self.biases)
        conditional_probs = (
            exp_logits / np.bincount(self.groups, exp_logits)[self.groups]
        )
        return h, c, group_probs[self.groups] * conditional_probs, conditional_probs

    def perplexity_row(self) -> tuple:
        scores = []
        for *_, tokens in self.examples:
            for label, (_, _, p, conditional_probs) in zip(
                tokens[1:], self.run(self.encode(tokens[:10]))[1:]
            ):
                if label in self.tokens:
                    k = self.tokens.index(label)
                    losses = math.log(conditional_probs[k] / p[k]), -math.log(
                        conditional_probs[k]
                    )
                    scores.append((*losses, p.argmax() == k))
        *losses, accuracy = np.mean(scores, axis=0).tolist()
        return len(self.examples), len(scores), *losses, math.exp(sum(losses)), accuracy


@cache
def slow_model(data_dir: str, name: str = "current") -> ReferenceModel:
    return ReferenceModel(data_dir, name)


@cache
def slow_scores(data_dir: str, name: str = "current") -> dict[tuple, list[dict]]:
    """Return the per-position scores of every example, keyed by ``(seq_id, start_pos)``."""
    model = slow_model(data_dir, name)
    return {
        (seq_id, start): model.score(tokens) for seq_id, start, tokens in model.examples
    }


def field_mean(scores: list[dict], field: str) -> float | None:
    return math.fsum(score[field] for score in scores) / len(scores) if scores else None
