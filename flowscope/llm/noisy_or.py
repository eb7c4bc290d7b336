"""A sentence-level noisy-OR model, trained on document-level labels.

A sentence's odds of being toxic are the base odds plus the weights of its terms, and a document is
toxic if any sentence is: ``1 - prod(1 - p)``. Computations use the hazard ``-log(1 - p)``, which
equals ``log(1 + odds)``, is additive across sentences and does not underflow.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flowscope.llm.sentences import Sentences

_MIN_ODDS = 1e-8
_INITIAL_ODDS = 1e-3
_L1_PENALTY = 0.8
_L2_PENALTY = 0.1
# Prune terms below this weight: they flag no sentence, but would accumulate over a long text.
_MIN_WEIGHT = 0.2
_TRAINING_STEPS = 300
_INITIAL_LEARNING_RATE = 0.5
_DECAY = 0.9


@dataclass(frozen=True)
class NoisyOrModel:
    """A model that adds per-term ``weights`` to a sentence's ``base_odds`` of being toxic."""

    weights: dict[str, float]
    base_odds: float

    def hazards(self, sentences: Sentences) -> np.ndarray:
        """Return the hazard of each sentence."""
        sentence_idx, term_idx = sentences.find(
            pa.array(list(self.weights), pa.string())
        )
        weights = np.array(list(self.weights.values()))
        weight_sums = np.bincount(
            sentence_idx, weights[term_idx], len(sentences.text_of)
        )
        return np.log1p(self.base_odds + weight_sums)

    def scores(self, texts: pa.StringArray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        sentences = Sentences(texts)
        return hazard_to_probability(
            np.bincount(sentences.text_of, self.hazards(sentences), len(texts))
        )


@dataclass(frozen=True)
class TrainingBags:
    """Labelled documents, represented sparsely by their occurrences of lexicon terms.

    ``toxic`` and ``sentence_count`` have one entry per document. ``document``, ``sentence`` (the
    index within that document) and ``term`` have one entry per occurrence.
    """

    toxic: np.ndarray
    sentence_count: np.ndarray
    document: np.ndarray
    sentence: np.ndarray
    term: np.ndarray


def hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    """Convert a hazard to a probability: ``1 - exp(-hazard)``."""
    return np.abs(np.expm1(-hazard))


def fit_noisy_or(bags: TrainingBags, lexicon: list[str]) -> NoisyOrModel:
    """Fit the model by maximising the label likelihood with Adam in log-odds space.

    An elastic-net penalty distributes the credit for a toxic document among its terms. Terms that
    explain many different documents get large weights, while those that only co-occur stay small.
    """
    sentence_keys, sentence_idx = np.unique(
        bags.document << 32 | bags.sentence, return_inverse=True
    )
    doc_idx = sentence_keys >> 32
    # Sentences without lexicon terms all have the same hazard, so only their count is needed.
    unmatched_counts = bags.sentence_count - np.bincount(
        doc_idx, minlength=len(bags.toxic)
    )

    def compute_gradient(weights: np.ndarray, base_odds: float) -> np.ndarray:
        odds = base_odds + np.bincount(sentence_idx, weights[bags.term], len(doc_idx))
        hazard = unmatched_counts * np.log1p(base_odds) + np.bincount(
            doc_idx, np.log1p(odds), len(unmatched_counts)
        )
        hazard_grad = np.where(bags.toxic, -1 / np.expm1(hazard.clip(_MIN_ODDS, 50)), 1)
        odds_grad = hazard_grad[doc_idx] / (1 + odds)
        penalty_grad = _L1_PENALTY + _L2_PENALTY * weights
        weight_grad = (
            np.bincount(bags.term, odds_grad[sentence_idx], len(weights)) + penalty_grad
        )
        return np.append(
            weight_grad,
            odds_grad.sum() + (hazard_grad * unmatched_counts).sum() / (1 + base_odds),
        )

    params = np.full(len(lexicon) + 1, _INITIAL_ODDS if bags.toxic.any() else _MIN_ODDS)
    moments = np.zeros((2, len(params)))
    for step in range(1, _TRAINING_STEPS + 1):
        log_param_grad = params * compute_gradient(params[:-1], params[-1])
        moments = _DECAY * moments + (1 - _DECAY) * np.stack(
            [log_param_grad, log_param_grad**2]
        )
        first_moment, second_moment = moments / (1 - _DECAY**step)
        update = (
            _INITIAL_LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-12)
        )
        params = (params * np.exp(-update)).clip(_MIN_ODDS, 1 / _MIN_ODDS)
    *weights, base_odds = params.tolist()
    retained_weights = {
        term: weight for term, weight in zip(lexicon, weights) if weight >= _MIN_WEIGHT
    }
    return NoisyOrModel(retained_weights, base_odds)
