"""A byte-level CNN for document classification.

Each text is split into overlapping chunks so that every ``FILTER_BYTES``-byte window is fully contained in a chunk.
Each chunk goes through byte embedding, 1D convolution and max pooling. A hidden layer maps the pooled features to a
chunk logit, and the document's probability is the sigmoid of the mean chunk logit.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession

from foldspar.functions.columns import ColumnLike
from foldspar.llm.batches import (
    Batches,
    lengths_to_offsets,
    wrap_bytes,
    flatten_bytes,
    map_batches,
    concat_ranges,
    slice_text_batches,
)
from foldspar.llm.frames import select_id_and_text, column_type_ddl
from foldspar.llm.samples import sample_labelled_docs
from foldspar.sources import storage

FILTER_BYTES = 8
CHUNK_STRIDE = 128
CHUNK_BYTES = CHUNK_STRIDE + FILTER_BYTES - 1
EMBEDDING_SIZE, N_FILTERS, N_HIDDEN = 8, 32, 32

# Pads short texts to one full chunk. This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
# Number of chunks convolved at a time. Keeps the working set in the CPU cache regardless of text length.
_CHUNKS_PER_BATCH = 16
_CHUNKS_PER_GRADIENT = 256


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of bytes per chunk and per-text chunk offsets. The last chunk is aligned to its text's end."""
    data, text_offsets = flatten_bytes(wrap_bytes(texts, b"", _PADDING * CHUNK_BYTES))
    last_starts = np.maximum(np.diff(text_offsets) - 2 * CHUNK_BYTES, 0)
    n_chunks = -(-last_starts // CHUNK_STRIDE) + 1
    starts = np.minimum(
        CHUNK_STRIDE * concat_ranges(np.zeros_like(n_chunks), n_chunks),
        np.repeat(last_starts, n_chunks),
    )
    return sliding_window_view(data, CHUNK_BYTES)[
        starts + np.repeat(text_offsets[:-1], n_chunks)
    ], lengths_to_offsets(n_chunks)


class ByteCnn(NamedTuple):
    """The model weights, a few thousand parameters in total."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text: ColumnLike = "text"
    ) -> DataFrame:
        """Return the id, ``score`` (the probability of label 1) and ``n_chunks`` for each input row.

        Null text is treated as empty and scored as one padding chunk. Ids pass through, other columns are ignored,
        and empty input returns no rows. Long texts are not truncated; memory use is under ten times the text size.
        """

        def score_batches(batches: Batches) -> Iterator[dict]:
            for batch in slice_text_batches(batches):
                chunks, offsets = chunk_texts(batch["text"])
                yield {
                    "id": batch["id"],
                    "score": self.probabilities(chunks, offsets),
                    "n_chunks": np.diff(offsets),
                }

        input_df = select_id_and_text(docs, id_column, text)
        scored_df = map_batches(
            input_df,
            score_batches,
            f"id {column_type_ddl(input_df, 'id')}, score double, n_chunks long",
        )
        return scored_df.withColumnRenamed("id", id_column)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a new JSON file."""
        storage.write_json(
            spark,
            path,
            {name: weights.tolist() for name, weights in self._asdict().items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(
            **{
                name: np.float32(weights)
                for name, weights in storage.read_json(spark, path).items()
            }
        )

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> Self:
        """Initialise a model with random weights and a zero output layer, so every text scores 0.5."""
        n_inputs = FILTER_BYTES * EMBEDDING_SIZE
        weights = [
            rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
            rng.normal(0, n_inputs**-0.5, (N_FILTERS, n_inputs)),
            -np.ones(N_FILTERS),
            rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
            np.zeros(N_HIDDEN),
            np.zeros(N_HIDDEN),
            np.zeros(1),
        ]
        return cls(*map(np.float32, weights))

    def probabilities(self, chunks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the forward pass and return one probability per document."""
        pooled = np.concatenate(
            [feature_maps.max(axis=2) for feature_maps in self._responses(chunks)]
        )
        return self._head(pooled, offsets)[1]

    def gradient(
        self, chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Compute the gradient of the mean log loss. Max pooling backpropagates only to each filter's argmax."""
        max_indices = np.empty((len(chunks), N_FILTERS), np.uint8)
        pooled = np.empty(max_indices.shape, self.filters.dtype)
        n_processed = 0
        for feature_maps in self._responses(chunks):
            batch_slice = slice(n_processed, n_processed + len(feature_maps))
            n_processed = n_processed + len(feature_maps)
            max_indices[batch_slice] = feature_maps.argmax(axis=2)
            pooled[batch_slice] = np.take_along_axis(
                feature_maps, max_indices[batch_slice, :, None], axis=2
            )[:, :, 0]
        activations, probabilities = self._head(pooled, offsets)

        n_chunks = np.diff(offsets)
        grad_logits = np.repeat(
            (probabilities - labels) / (len(labels) * n_chunks), n_chunks
        ).astype(pooled.dtype)
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        return type(self)(
            *self._peak_gradients(chunks, max_indices, grad_pooled),
            grad_pooled.sum(axis=0),
            (pooled + self.filter_bias).T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ activations,
            grad_logits.sum(keepdims=True),
        )

    def _peak_gradients(
        self, chunks: np.ndarray, max_indices: np.ndarray, grad_pooled: np.ndarray
    ) -> list[np.ndarray]:
        """Accumulate the embedding and filter gradients over bounded batches of chunks."""
        grad_embedding = np.zeros(self.embedding.shape)
        grad_filters = np.zeros(self.filters.shape)
        for start in range(0, len(chunks), _CHUNKS_PER_GRADIENT):
            batch_indices = np.arange(
                start, min(start + _CHUNKS_PER_GRADIENT, len(chunks))
            )
            window_bytes = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
                batch_indices[:, None], max_indices[batch_indices]
            ]
            window_inputs = self.embedding.take(window_bytes, axis=0).reshape(
                len(batch_indices), N_FILTERS, -1
            )
            grad_inputs = (grad_pooled[batch_indices, :, None] * self.filters).reshape(
                -1, EMBEDDING_SIZE
            )
            grad_embedding += np.stack(
                [
                    np.bincount(window_bytes.ravel(), values, 256)
                    for values in grad_inputs.T
                ],
                axis=1,
            )
            grad_filters += np.einsum(
                "cf,cfi->fi", grad_pooled[batch_indices], window_inputs
            )
        return [grad_embedding, grad_filters]

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the convolution feature maps for each batch of chunks, with axes (chunk, filter, position)."""
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = chunks[start : start + _CHUNKS_PER_BATCH]
            embedded = self.embedding.take(batch, axis=0).reshape(len(batch), -1)
            windows = sliding_window_view(
                embedded, FILTER_BYTES * EMBEDDING_SIZE, axis=1
            )[:, ::EMBEDDING_SIZE]
            yield self.filters @ np.ascontiguousarray(windows).mT

    def _head(
        self, pooled: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(
            (pooled + self.filter_bias) @ self.hidden + self.hidden_bias, 0
        )
        chunk_logits = activations @ self.output + self.output_bias
        logits = np.add.reduceat(chunk_logits, offsets[:-1], dtype=float) / np.diff(
            offsets
        )
        return activations, np.exp(-np.logaddexp(0, -logits))


def train_byte_cnn(
    texts: pa.Array,
    labels: np.ndarray,
    n_steps: int,
    seed: int,
    batch_size: int = 24,
    learning_rate: float = 0.01,
) -> ByteCnn:
    """Minimise log loss on mini-batches of full texts with Adam (Kingma and Ba, 2015) and learning rate decay."""
    rng = np.random.default_rng(seed)
    model = ByteCnn.untrained(rng)
    if not len(labels):
        return model
    chunks, offsets = chunk_texts(texts)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch = rng.choice(len(labels), min(batch_size, len(labels)), replace=False)
        n_chunks = np.diff(offsets)[batch]
        grads = model.gradient(
            chunks[concat_ranges(offsets[batch], n_chunks)],
            lengths_to_offsets(n_chunks),
            labels[batch],
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def fit_byte_cnn(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    id_column: str = "doc_id",
    text: ColumnLike = "text",
    max_rows: int = 6_000,
    max_bytes: int = 24 << 20,
    n_steps: int = 500,
    seed: int = 0,
) -> ByteCnn:
    """Train on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of untruncated text.

    See ``samples.sample_labelled_docs`` for edge-case handling. With no labelled rows, every text scores 0.5.
    """
    sample = (
        sample_labelled_docs(
            docs, labels, label, max_rows, max_bytes, seed, id_column, text
        )
        .toArrow()
        .sort_by("lot")
    )
    return train_byte_cnn(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), n_steps, seed
    )
