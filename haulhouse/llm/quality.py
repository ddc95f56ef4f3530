"""Document quality classification using attention-based multiple-instance learning.

Labels apply to whole documents, but low quality is often caused by a single passage. Each document is therefore
modelled as a bag of passages: every passage is encoded, gated attention learns passage weights
from the document labels, and the weighted representation is scored (Ilse, Tomczak and Welling,
"Attention-based Deep Multiple Instance Learning", 2018).

The network is trained on a bounded sample of whole documents. Scoring also reads every passage and needs no shuffle.
"""

import tempfile
import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.batches import make_text_udf, chunk_slices, run_ids, run_starts
from haulhouse.llm.characters import Alphabet, TextChunks, WordHasher, pieces
from haulhouse.llm.frames import bounded_sample, checkpoint_to_parquet
from haulhouse.operators.joins import skew_aware_join

PASSAGE_CHARACTERS = 512

_NUM_CHAR_CLASSES = 8
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 128
NUM_FEATURES = _NUM_CHAR_CLASSES**2 + _WORD_LENGTH_BINS + _WORD_BUCKETS + 3

_ENCODING, _ATTENTION = 16, 8
_BAGS_PER_STEP = 64

# Training fetches whole bags and computes their gradients in chunks of about this many passages (28 MB).
_PORTION_PASSAGES = 2**15


class Weights(NamedTuple):
    """The parameters of the network."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Outputs of a forward pass. The first four fields have one row per passage, the rest one row per document."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A passage encoder, gated attention pooling and a logistic output."""

    weights: Weights

    def encode(self, features: np.ndarray) -> np.ndarray:
        """Return the encoded representation of each passage."""
        return np.tanh(features @ self.weights.encoder + self.weights.encoder_bias)

    def pool(self, encoded: np.ndarray, bag_starts: np.ndarray) -> Activations:
        """Apply attention pooling and score the documents whose passages begin at ``bag_starts``."""
        weights = self.weights
        bag_ids = run_ids(bag_starts, len(encoded))
        content = np.tanh(encoded @ weights.content)
        gate = _sigmoid(encoded @ weights.gate)
        logits = (content * gate) @ weights.attention
        attention = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_ids])
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        scores = _sigmoid(pooled @ weights.output + weights.output_bias)
        return Activations(encoded, content, gate, attention, pooled, scores)

    def gradient(
        self, features: np.ndarray, bag_starts: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradient of the documents' mean cross-entropy loss by backpropagation."""
        weights = self.weights
        bag_ids = run_ids(bag_starts, len(features))
        encoded, content, gate, attention, pooled, scores = self.pool(
            self.encode(features), bag_starts
        )
        errors = (scores - labels) / len(labels)
        weighted_errors = errors[bag_ids] * attention
        grad_logits = weighted_errors * ((encoded - pooled[bag_ids]) @ weights.output)
        grad_gated = np.outer(grad_logits, weights.attention)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = (
            np.outer(weighted_errors, weights.output)
            + grad_content @ weights.content.T
            + grad_gate @ weights.gate.T
        )
        grad_encoder = grad_encoded * (1 - encoded**2)
        return Weights(
            encoder=features.T @ grad_encoder,
            encoder_bias=grad_encoder.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            attention=grad_logits @ (content * gate),
            output=errors @ pooled,
            output_bias=errors.sum(keepdims=True),
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 4000, steps: int = 1000
) -> QualityModel:
    """Train the model on ``labels``, which has ``doc_id`` and a ``label`` of 1 for good and 0 for bad.

    Training uses every passage of at most ``sample_size`` labelled documents. Their features are spilled
    to a temporary file at 844 bytes per passage. Rows with a null id or label are ignored.
    For duplicate ids, the labels are averaged and the lexicographically smallest text is used.
    If there are no labels, every score is 0.5.
    """
    doc_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sampled_labels = bounded_sample(
        skew_aware_join(
            doc_labels, docs.select("doc_id").distinct(), "doc_id", "left_semi"
        ),
        sample_size,
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    extract_features = PassageFeatureExtractor()

    def serialise_bag(text: str) -> bytes:
        return b"".join(
            extract_features(passages).tobytes()
            for passages in pieces([text], PASSAGE_CHARACTERS)
        )

    bag_udf = make_text_udf(lambda texts: map(serialise_bag, texts), "binary")
    return fit(
        *_collect_training_bags(
            checkpoint_to_parquet(
                examples.select("doc_id", "label", bag_udf("text").alias("bag"))
            )
        ),
        steps
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality`` struct column: the ``score`` of ``text`` from 0 to 1, its number of ``passages``, and its ``focus``.

    ``focus`` is the zero-based index of the passage with the highest attention weight. A null or empty text is
    scored as one empty passage. Rows are processed independently, so duplicates, null ids and empty input
    need no special handling. An existing ``quality`` column is replaced.
    """
    return docs.withColumn("quality", _make_scoring_udf(model)("text"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``, unchanged."""
    return docs.filter(_make_scoring_udf(model)("text")["score"] >= min_score)


def fit(
    bags: list[np.ndarray],
    labels: np.ndarray,
    steps: int,
    learning_rate: float = 0.01,
    weight_decay: float = 1e-3,
) -> QualityModel:
    """Train with Adam on mini-batches of bags, using an L2 penalty and a learning rate that decays to zero.

    The penalty is warmed up gradually. While attention is still uniform, the signal from one passage of a long bag
    is so weak that the full penalty would shrink the weights to zero before the model learns to attend to it.
    """
    rng = np.random.default_rng(0)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    weights = Weights(
        encoder=init_weights(NUM_FEATURES, _ENCODING),
        encoder_bias=np.zeros(_ENCODING, np.float32),
        content=init_weights(_ENCODING, _ATTENTION),
        gate=init_weights(_ENCODING, _ATTENTION),
        attention=init_weights(_ATTENTION),
        output=np.zeros(_ENCODING, np.float32),
        output_bias=np.zeros(1, np.float32),
    )
    model = QualityModel(weights)
    if not bags:
        return model
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(bags), size=_BAGS_PER_STEP)
        grads = _mean_gradient(
            model, [bags[idx] for idx in batch_indices], labels[batch_indices]
        )
        step_size = (
            learning_rate
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        penalty = weight_decay * min(2 * step / steps, 1) ** 2
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            grad += penalty * weight
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


class PassageFeatureExtractor:
    """Extracts passage features as square roots of proportions, which need no scaling and are language-agnostic.

    The proportions are the relative frequencies of character class bigrams, word lengths and hashed words, then the
    fractions of duplicate words and of consecutively repeated words, and the length relative to a full passage.
    """

    def __init__(self):
        self._classes = Alphabet(_character_class, np.uint8)
        self._words = WordHasher()

    def __call__(self, passages: TextChunks) -> np.ndarray:
        num_passages = len(passages.starts)
        char_classes = self._classes(passages.points)
        passage_ids = run_ids(passages.starts - 1, len(char_classes) - 1)
        starts, ends, word_hashes = self._words(passages.points * (char_classes > 1))
        word_passage_ids = passage_ids[starts]

        def build_histograms(
            row_ids: np.ndarray, values: np.ndarray, num_bins: int
        ) -> np.ndarray:
            return np.bincount(
                row_ids * num_bins + values, minlength=num_passages * num_bins
            ).reshape(num_passages, num_bins)

        def count_adjacent_duplicates(keys: np.ndarray) -> np.ndarray:
            return np.bincount(
                keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=num_passages
            )[:, None]

        word_keys = word_passage_ids << 32 | (word_hashes >> np.uint64(32)).view(
            np.int64
        )
        bigram_counts = build_histograms(
            passage_ids,
            char_classes[:-1] * _NUM_CHAR_CLASSES + char_classes[1:],
            _NUM_CHAR_CLASSES**2,
        )
        length_counts = build_histograms(
            word_passage_ids,
            np.minimum(ends - starts, _WORD_LENGTH_BINS) - 1,
            _WORD_LENGTH_BINS,
        )
        bucket_counts = build_histograms(
            word_passage_ids, word_keys % _WORD_BUCKETS, _WORD_BUCKETS
        )
        word_features = np.hstack(
            [
                length_counts,
                bucket_counts,
                count_adjacent_duplicates(np.sort(word_keys)),
                count_adjacent_duplicates(word_keys),
            ]
        )
        num_chars = bigram_counts.sum(axis=1, keepdims=True)
        num_words = np.maximum(length_counts.sum(axis=1, keepdims=True), 1)
        proportions = np.hstack(
            [
                bigram_counts / num_chars,
                word_features / num_words,
                num_chars / PASSAGE_CHARACTERS,
            ]
        )
        return np.sqrt(proportions, dtype=np.float32)


def _collect_training_bags(examples: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect each ``bag`` and ``label``, ordered by ``doc_id``. Bags are memory-mapped, so they need not fit in memory."""
    total_bytes = examples.agg(F.sum(F.octet_length("bag"))).first()[0]
    if not total_bytes:
        return [], np.empty(0, np.float32)
    passage_bytes = NUM_FEATURES * np.float32().itemsize
    bag_metadata = []
    with tempfile.TemporaryFile() as file:
        for row in examples.repartition(
            total_bytes // (passage_bytes * _PORTION_PASSAGES) + 1
        ).toLocalIterator():
            bag_metadata.append(
                (
                    row.doc_id,
                    row.label,
                    file.tell() // passage_bytes,
                    len(row.bag) // passage_bytes,
                )
            )
            file.write(row.bag)
        file.flush()
        features = np.asarray(np.memmap(file, np.float32, "r")).reshape(
            -1, NUM_FEATURES
        )
    _, labels, starts, counts = zip(*sorted(bag_metadata))
    return [
        features[start : start + count] for start, count in zip(starts, counts)
    ], np.array(labels, np.float32)


def _mean_gradient(
    model: QualityModel, bags: list[np.ndarray], labels: np.ndarray
) -> Weights:
    """Compute the mean gradient over ``bags``, accumulating in chunks to limit memory use on long documents."""
    bag_sizes = np.array([len(bag) for bag in bags])
    chunk_grads = []
    for chunk in chunk_slices(bag_sizes, _PORTION_PASSAGES):
        counts = bag_sizes[chunk]
        grads = model.gradient(
            np.concatenate(bags[chunk]), np.cumsum(counts) - counts, labels[chunk]
        )
        chunk_grads.append([grad * (len(counts) / len(bags)) for grad in grads])
    return Weights(*map(sum, zip(*chunk_grads)))


def _character_class(character: str) -> int:
    """Return the class (0-7): space, line break, uppercase, other letter, digit, punctuation, quote/bracket/dash, other."""
    category = unicodedata.category(character)
    if character.isspace():
        return int(character in "\r\n")
    if category[0] in "LM":
        return 2 if category == "Lu" else 3
    if category[0] == "N":
        return 4
    if character in ".,;:?。、，":
        return 5
    return 6 if character in "\"'" or category in ("Ps", "Pe", "Pi", "Pf", "Pd") else 7


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _make_scoring_udf(model: QualityModel):
    extract_features = PassageFeatureExtractor()

    def score_batch(texts: list[str]) -> zip:
        encoded_chunks = [
            (model.encode(extract_features(passages)), passages.rows)
            for passages in pieces(texts, PASSAGE_CHARACTERS)
        ]
        encoded, row_ids = map(np.concatenate, zip(*encoded_chunks))
        bag_starts = run_starts(row_ids)
        activations = model.pool(encoded, bag_starts)
        focus_indices = (
            np.lexsort((-activations.attention, row_ids))[bag_starts] - bag_starts
        )
        return zip(
            activations.scores.tolist(),
            np.bincount(row_ids).tolist(),
            focus_indices.tolist(),
        )

    return make_text_udf(
        score_batch, "struct<score: double, passages: int, focus: int>"
    )
