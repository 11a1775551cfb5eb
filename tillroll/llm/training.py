"""Train linear classifiers on a bounded sample of labelled documents."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.frames import iter_text_chunks, text_bytes, text_digest
from tillroll.llm.hashing import RaggedArray

_DOCS_PER_TASK = 1000


class SparseRows(NamedTuple):
    """A sparse feature matrix: sorted feature indices per text (``numbers``) and a flat array of their ``values``."""

    numbers: RaggedArray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        terms = weights[self.numbers.values] * self.values
        return np.bincount(
            self.numbers.owners, terms, minlength=len(self.numbers.counts)
        )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of up to ``max_docs`` labelled documents, sampled by ``doc_id`` hash.

    Null ids and labels other than 0 and 1 are ignored. An id with multiple labels or texts keeps the maximum of
    each. Duplicate texts with the same label are dropped.
    """
    binary_labels = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    ).where(F.col("label").isin(0, 1))
    doc_labels = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    unique_docs = examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    deduplicated = unique_docs.withColumn("digest", text_digest()).dropDuplicates(
        ["digest", "label"]
    )
    return deduplicated.select("text", "label")


def fit_logistic(
    sample: DataFrame,
    features: Callable[[list[bytes]], SparseRows],
    num_features: int,
    **options: float
) -> tuple[np.ndarray, float]:
    """Fit an MLlib logistic regression with the given options and return its weights and intercept.

    If the sample does not contain both classes, training is skipped: all weights are 0, and the intercept is the
    smoothed log odds of the positive class.
    """
    num_examples, num_positives = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        return np.zeros(num_features), float(
            np.log((num_positives + 1) / (num_examples - num_positives + 1))
        )
    schema = StructType().add("label", "double").add("features", VectorUDT())
    arrow_schema = to_arrow_schema(schema)

    def vectorise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_text_chunks(batch["content"]):
                indices, values = features(texts)
                vector_fields = (
                    np.zeros(len(texts), np.int8),
                    np.full(len(texts), num_features, np.int32),
                    RaggedArray(
                        indices.values.astype(np.int32), indices.counts
                    ).to_arrow(),
                    RaggedArray(values.astype(np.float64), indices.counts).to_arrow(),
                )
                vectors = pa.StructArray.from_arrays(
                    vector_fields, ["type", "size", "indices", "values"]
                )
                columns = {
                    "label": batch["label"].slice(offset, len(texts)),
                    "features": vectors,
                }
                yield pa.record_batch(columns).cast(arrow_schema)
                offset += len(texts)

    repartitioned = sample.select("label", text_bytes().alias("content")).repartition(
        num_examples // _DOCS_PER_TASK + 1
    )
    model = LogisticRegression(standardization=False, **options).fit(
        repartitioned.mapInArrow(vectorise, schema)
    )
    return model.coefficients.toArray(), model.intercept


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))
