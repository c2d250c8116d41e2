"""A two-level hierarchy of one-versus-one linear classifiers."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

# Sigmoid slope that maps a decision margin of 1 to a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Multiclass classifier that votes over one linear SVM per pair of ``labels``.

    ``weights`` has one row per pair, in ``itertools.combinations`` order. A positive margin
    is a vote for the pair's first label.
    """

    labels: tuple[str, ...]
    weights: np.ndarray

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted label and a 0-1 confidence based on its smallest margin.

        Ties are broken by confidence, then by label order.
        """
        n_labels = len(self.labels)
        first, second = np.triu_indices(n_labels, 1)
        margins = np.full((len(features), n_labels, n_labels), np.inf)
        # Unlike matmul, einsum gives bit-identical results for a text regardless of its batch.
        margins[:, first, second] = np.einsum("tb,pb->tp", features, self.weights)
        margins[:, second, first] = -margins[:, first, second]
        confidence = (1 + np.tanh(_CONFIDENCE_SLOPE / 2 * margins.min(axis=2))) / 2
        best = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return (
            np.array(self.labels, object)[best],
            confidence[np.arange(len(best)), best],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier plus one language classifier per family. May be empty."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's language, score (product of both levels' confidences) and family."""
        family, score = self.families.play(features)
        language = np.empty(len(features), object)
        for name in set(family):
            mask = family == name
            language[mask], confidence = self.languages[name].play(features[mask])
            score[mask] *= confidence
        return language, score, family
