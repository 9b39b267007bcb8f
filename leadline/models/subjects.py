"""Topic modelling for text lines, based on their long words.

Lines are short and cover a single topic, so the model is a mixture of unigrams. One anchor word
per topic is selected from the co-occurrence matrix of all informative words (Arora et al.,
"A practical algorithm for topic modeling with provable guarantees", 2013), and a few passes of
expectation maximisation (EM) refine the topics. Each pass sums a fixed-size matrix over all lines.

Feature hashing maps all words to a fixed number of features, so rare words need not be dropped
and the model size is bounded regardless of the number of distinct words.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, transform
from pyspark.sql.types import StructType

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_FEATURES = 2**18
MAX_OCCURRENCES_PER_LINE = 0.25
SUBSPACE_ITERATIONS = 6
OVERSAMPLING_DIMS = 8
SMOOTHING = 0.1

# A word is boilerplate if it has the same neighbour at least this many times and in at least a
# third of its occurrences.
MIN_BOILERPLATE_OCCURRENCES = 5


@dataclass(frozen=True)
class TopicModel:
    """Topic model holding counts per ``vocabulary`` feature (rows) and topic (columns).

    ``names`` holds the most frequent word for each feature.
    """

    vocabulary: pa.Array
    names: pa.Array
    counts: np.ndarray

    def assign(self, lines: DataFrame) -> DataFrame:
        """Predict the most likely topic for each line.

        Replaces ``words`` with ``subject``, ``confidence`` and ``subject_words``. A line with no
        informative words is assigned the most common topic.
        """
        schema = StructType(list(lines.drop("words").schema))
        schema.add("subject", "integer").add("confidence", "double").add(
            "subject_words", "string"
        )
        labels = pa.array(self.labels(), pa.string())

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bag = _Bag.of(batch["words"], self.vocabulary)
                probabilities = self.chances(bag)
                topic_ids = pa.array(probabilities.argmax(axis=1), pa.int32())
                yield (
                    batch.drop_columns("words")
                    .append_column("subject", topic_ids)
                    .append_column("confidence", pa.array(probabilities.max(axis=1)))
                    .append_column("subject_words", labels.take(topic_ids))
                )

        return _hash_words(lines).mapInArrow(predict_batches, schema)

    def labels(self, num_words: int = 5) -> list[str]:
        """Label each topic with the words whose counts most exceed their mean across topics."""
        excess_counts = self.counts - self.counts.mean(axis=1, keepdims=True)
        top_indices = np.argsort(-excess_counts, axis=0, kind="stable")[:num_words].T
        return [" ".join(self.names.take(row).to_pylist()) for row in top_indices]

    def chances(self, bag: "_Bag") -> np.ndarray:
        """Return the posterior probability of each topic (columns) for each line (rows)."""
        smoothed = self.counts + SMOOTHING
        scores = np.tile(np.log(smoothed.sum(axis=0) + SMOOTHING), (bag.lines, 1))
        np.add.at(scores, bag.line, np.log(smoothed / smoothed.sum(axis=0))[bag.word])
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def train_topic_model(lines: DataFrame, num_topics: int, passes: int = 6) -> TopicModel:
    """Fit a topic model on the array column ``words``.

    The input is scanned ten times for initialisation, then once per EM pass.
    """
    vocabulary, names = _build_vocabulary(lines)
    vocab_size = len(vocabulary)
    num_topics = max(1, min(num_topics, len(vocabulary)))
    if vocab_size == 0:
        return TopicModel(vocabulary, names, np.zeros((0, num_topics)))

    anchors = np.zeros((vocab_size, num_topics))
    anchors[
        _select_anchor_words(_compute_top_eigenvectors(lines, vocabulary, num_topics)),
        range(num_topics),
    ] = 1
    counts = _sum_matrices(
        lines,
        vocabulary,
        anchors.shape,
        lambda bag: bag.co_occurrence(anchors, with_itself=True),
    )

    model = TopicModel(vocabulary, names, counts)
    for _ in range(passes):
        model = _refine_model(model, lines)
    return model


@dataclass(frozen=True)
class _Bag:
    """Sparse bag of in-vocabulary words for a batch, as distinct (line index, word index) pairs."""

    lines: int
    words: int
    line: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, lines: pa.ListArray, vocabulary: pa.Array) -> "_Bag":
        word_ids = pc.index_in(pc.list_flatten(lines), vocabulary)
        line_ids = pc.list_parent_indices(lines).filter(word_ids.is_valid())
        width = max(len(vocabulary), 1)
        pairs = np.unique(line_ids.to_numpy() * width + word_ids.drop_null().to_numpy())
        return cls(len(lines), len(vocabulary), *np.divmod(pairs, width))

    def sizes(self) -> np.ndarray:
        return np.bincount(self.line, minlength=self.lines)

    def co_occurrence(
        self, matrix: np.ndarray, with_itself: bool = False
    ) -> np.ndarray:
        """Multiply the word co-occurrence matrix by ``matrix`` without materialising the former.

        Each word in a line has a total weight of one, split evenly across that line's words.
        """
        weights = 1 / self.sizes()[self.line]
        product = np.empty(matrix.shape[::-1])
        for i, column in enumerate(matrix.T):
            weighted = column[self.word] * weights
            line_sums = np.bincount(self.line, weighted, self.lines)[self.line]
            contributions = line_sums if with_itself else line_sums - weighted
            product[i] = np.bincount(self.word, contributions, self.words)
        return product.T

    def counts_by(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the expected word counts per topic, given each line's topic ``probabilities``."""
        counts = np.zeros((self.words, probabilities.shape[1]))
        np.add.at(counts, self.word, probabilities[self.line])
        return counts


def _build_vocabulary(lines: DataFrame) -> tuple[pa.Array, pa.Array]:
    """Return features and names by descending frequency, excluding stop words and boilerplate."""
    neighbours = lines.selectExpr(
        """inline(flatten(transform(words, (word, place) -> array(
            struct(word, 0 AS side, get(words, place - 1) AS neighbour),
            struct(word, 1 AS side, get(words, place + 1) AS neighbour)))))"""
    )
    word_stats = (
        neighbours.groupBy("word", "side", "neighbour")
        .count()
        .groupBy("word")
        .agg(
            expr("sum(count * side) AS uses"),
            expr("max(if(neighbour != word, count, 0)) AS in_one_phrase"),
        )
    )
    max_occurrences = MAX_OCCURRENCES_PER_LINE * lines.count()
    is_informative = f"""uses <= {max_occurrences}
        AND in_one_phrase < greatest({MIN_BOILERPLATE_OCCURRENCES}, uses / 3)"""
    feature_stats = word_stats.groupBy(
        _feature_index(col("word")).alias("feature")
    ).agg(
        expr("max(struct(uses, word)).word AS word"),
        expr("sum(uses) AS all_uses"),
        expr(f"sum(uses) FILTER (WHERE {is_informative}) AS telling_uses"),
    )
    selected = feature_stats.filter("2 * telling_uses > all_uses").toArrow()
    selected = selected.sort_by([("all_uses", "descending"), ("word", "ascending")])
    return selected["feature"].combine_chunks(), selected["word"].combine_chunks()


def _feature_index(word: Column) -> Column:
    return pmod(F.hash(word), lit(NUM_FEATURES))


def _hash_words(lines: DataFrame) -> DataFrame:
    return lines.withColumn("words", transform("words", _feature_index))


def _compute_top_eigenvectors(
    lines: DataFrame, vocabulary: pa.Array, k: int
) -> np.ndarray:
    """Compute the top ``k`` eigenvectors of the normalised word co-occurrence matrix.

    Uses subspace iteration. Degrees are regularised by adding the degree-weighted mean degree, so
    a few rare words cannot form a spurious topic. Rows are rescaled at the end because frequent
    words make the best anchors.
    """

    def apply_co_occurrence(matrix: np.ndarray) -> np.ndarray:
        return _sum_matrices(
            lines, vocabulary, matrix.shape, lambda bag: bag.co_occurrence(matrix)
        )

    degrees = apply_co_occurrence(np.ones((len(vocabulary), 1))) + SMOOTHING
    scales = np.sqrt(degrees + np.average(degrees, weights=degrees))
    subspace = scales * np.random.default_rng(0).normal(
        size=(len(scales), k + OVERSAMPLING_DIMS)
    )
    for _ in range(SUBSPACE_ITERATIONS):
        basis, _ = np.linalg.qr(subspace)
        subspace = apply_co_occurrence(basis / scales) / scales
    _, eigenvectors = np.linalg.eigh(basis.T @ subspace)
    return scales * (basis @ eigenvectors[:, -k:])


def _select_anchor_words(embeddings: np.ndarray) -> list[int]:
    """Select one anchor word (row index) per embedding dimension by successive projection."""
    anchors = []
    for _ in range(embeddings.shape[1]):
        anchors.append(int(np.linalg.norm(embeddings, axis=1).argmax()))
        anchor_vector = embeddings[anchors[-1]][None, :]
        embeddings = (
            embeddings - embeddings @ np.linalg.pinv(anchor_vector) @ anchor_vector
        )
    return sorted(anchors)


def _refine_model(model: TopicModel, lines: DataFrame) -> TopicModel:
    def compute_expected_counts(bag: _Bag) -> np.ndarray:
        return bag.counts_by(model.chances(bag))

    counts = _sum_matrices(
        lines, model.vocabulary, model.counts.shape, compute_expected_counts
    )
    return TopicModel(model.vocabulary, model.names, counts)


def _sum_matrices(
    lines: DataFrame,
    vocabulary: pa.Array,
    shape: tuple[int, int],
    compute_matrix: Callable[[_Bag], np.ndarray],
) -> np.ndarray:
    """Sum per-batch matrices within each partition, then by matrix row across partitions.

    The driver collects at most one row per feature, regardless of the input size.
    """
    columns = [f"amount{i}" for i in range(shape[1])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags = (_Bag.of(batch["words"], vocabulary) for batch in batches)
        total = sum(map(compute_matrix, bags), np.zeros(shape))
        nonzero_rows = np.flatnonzero(total.any(axis=1)).astype(np.int32)
        yield pa.record_batch(
            {"word": nonzero_rows, **dict(zip(columns, total[nonzero_rows].T))}
        )

    schema = ", ".join(["word INT", *(f"{name} DOUBLE" for name in columns)])
    partial_sums = _hash_words(lines.select("words")).mapInArrow(sum_partition, schema)
    word_ids, *sums = partial_sums.groupBy("word").sum(*columns).toArrow().columns
    matrix = np.zeros(shape)
    matrix[word_ids.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return matrix
