"""Pure-Python reference implementation of the topic model, processing one post and one token at a time."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import cache

from tests.helpers import read_table_records


def tokens(text: str | None) -> list[str]:
    return re.findall("[a-z0-9_]+", (text or "").lower())


def stop_words(data_dir: str) -> set[str]:
    lines = read_table_records(data_dir, "stop_word_lines")
    return {
        word for line in lines for word in line["line_text"].strip().lower().split(",")
    }


def digamma(x: float) -> float:
    correction = 0.0
    while x < 30:
        correction += 1 / x
        x += 1
    return (
        math.log(x)
        - 1 / (2 * x)
        - 1 / (12 * x**2)
        + 1 / (120 * x**4)
        - 1 / (252 * x**6)
        + 1 / (240 * x**8)
        - correction
    )


class Model:
    """An LDA model defined by each term's per-topic weights."""

    def __init__(self, weights: dict[str, list[float]], version: int = 0):
        self.weights, self.version = weights, version
        self.totals = [math.fsum(column) for column in zip(*weights.values())]
        self.topics = range(len(self.totals))
        self.affinity = {
            term: [
                math.exp(digamma(weight) - digamma(total))
                for weight, total in zip(row, self.totals)
            ]
            for term, row in weights.items()
        }
        self.infer = cache(self._infer)

    def known(self, text: str | None) -> list[str]:
        return [token for token in tokens(text) if token in self.weights]

    def mix(self, text: str | None) -> list[float]:
        return self.infer(text)[0]

    def log_likelihood(self, text: str | None) -> float:
        distribution = self.mix(text)
        return sum(
            math.log(
                sum(
                    distribution[topic]
                    * self.weights[token][topic]
                    / self.totals[topic]
                    for topic in self.topics
                )
            )
            for token in self.known(text)
        )

    def single_topic_fit(self, texts: Iterable[str | None]) -> float:
        """Return the mean log probability of in-vocabulary tokens, assigning each text its most likely topic."""
        tokenized_docs = [self.known(text) for text in texts]
        best_log_likelihoods = [
            max(
                sum(
                    math.log(self.weights[token][topic] / self.totals[topic])
                    for token in doc
                )
                for topic in self.topics
            )
            for doc in tokenized_docs
        ]
        return sum(best_log_likelihoods) / sum(map(len, tokenized_docs))

    def refitted(self, texts: Iterable[str | None], incremental: bool = False) -> Model:
        """Return the model after one EM pass, adding to the current weights if ``incremental``, else to a 1/k prior."""
        weights = {
            term: list(row) if incremental else [1 / len(row)] * len(row)
            for term, row in self.weights.items()
        }
        for text in texts:
            for token, phi in self.infer(text)[1]:
                weights[token] = [
                    weight + probability
                    for weight, probability in zip(weights[token], phi)
                ]
        return Model(weights)

    def _infer(
        self, text: str | None
    ) -> tuple[list[float], list[tuple[str, list[float]]]]:
        known_tokens, gamma = self.known(text), [1.0 for _ in self.topics]
        if not known_tokens:
            return [0.0 for _ in self.topics], []
        while True:
            topic_weights, responsibilities = [
                math.exp(digamma(gamma_k)) for gamma_k in gamma
            ], []
            for token in known_tokens:
                scores = [
                    weight * affinity
                    for weight, affinity in zip(topic_weights, self.affinity[token])
                ]
                responsibilities.append(
                    (token, [score / sum(scores) for score in scores])
                )
            previous_gamma = gamma
            gamma = [
                1 / len(previous_gamma) + sum(phi[topic] for _, phi in responsibilities)
                for topic in self.topics
            ]
            if (
                sum(abs(new - old) for new, old in zip(gamma, previous_gamma))
                / len(previous_gamma)
                <= 0.001
            ):
                return [gamma_k / sum(gamma) for gamma_k in gamma], responsibilities


def load_published_models(data_dir: str) -> list[tuple[object, Model]]:
    """Return (publish time, model) pairs for the published models, earliest first."""
    terms = read_table_records(data_dir, "model_terms")
    versions = sorted(
        (row["published_at"], row["model_version"])
        for row in read_table_records(data_dir, "model_versions")
        if row["published_at"]
    )
    return [
        (
            published_at,
            Model(
                {
                    row["term"]: row["weights"]
                    for row in terms
                    if row["model_version"] == version
                },
                version,
            ),
        )
        for published_at, version in versions
    ]


def build_model(rows: Iterable[dict]) -> Model:
    """Build a model from rows of topic label, term and weight."""
    weights: dict[str, list[float]] = {}
    for row in sorted(rows, key=lambda row: row["topic"]):
        weights.setdefault(row["term"], []).append(row["weight"])
    return Model(weights)
