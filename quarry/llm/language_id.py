"""Language identification with a small convolutional network over bytes.

The network embeds bytes, slides filters of several widths over them, keeps each
filter's largest response in a window and turns those into language probabilities. It is
trained with numpy on a bounded sample of labelled texts and applied to batches of
windows that together cover every text from beginning to end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import top_k_per_group
from quarry.sources.tables import read_table
from quarry.worker import ship_module

WINDOW = 256
EMBEDDED, WIDTHS, FILTERS = 4, (2, 3, 4), 12
#: The sample for training holds up to so many windows of every language.
WINDOWS_PER_LANGUAGE = 1_000
#: Windows that are evaluated at once; keeps the working arrays in the processor's cache.
STEP = 32
UNKNOWN = "und"
LOWER = bytes(range(256)).lower()


def windows_of(text: str) -> np.ndarray:
    """A text's UTF-8 bytes in lower-case windows of fixed length, the last filled up with zeros."""
    data = text.encode("utf-8").translate(LOWER)
    return np.frombuffer(data + bytes(-len(data) % WINDOW), dtype=np.uint8).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """``kernel`` holds the filters of all widths side by side, narrow ones padded with zeros."""

    languages: list[str]
    embedding: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def spans(self, windows: np.ndarray) -> np.ndarray:
        """The embedded bytes under the widest filter at every position."""
        embedded = self.embedding[windows].reshape(len(windows), -1)
        spans = np.lib.stride_tricks.sliding_window_view(embedded, max(WIDTHS) * EMBEDDED, axis=1)[:, ::EMBEDDED]
        return np.ascontiguousarray(spans)

    def chances(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of every window."""
        found = []
        for start in range(0, len(windows), STEP):
            pooled = (self.spans(windows[start:start + STEP]) @ self.kernel).max(axis=1)
            found.append(softmax(np.maximum(pooled + self.bias, 0) @ self.out + self.out_bias))
        return np.concatenate(found)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 6, batch: int = 64, seed: int = 3) -> ByteNetwork:
    """Fit a network to the first window of every text with the Adam method."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows = np.concatenate([windows_of(text or " ")[:1] for text in texts])
    wanted = np.eye(len(languages), dtype=np.float32)[[languages.index(label) for label in labels]]
    span, filters = max(WIDTHS) * EMBEDDED, len(WIDTHS) * FILTERS
    reach = np.zeros((span, filters), dtype=np.float32)
    for k, width in enumerate(WIDTHS):
        reach[:width * EMBEDDED, k * FILTERS:(k + 1) * FILTERS] = 1
    draw = lambda scale, *shape: random.normal(0, scale, shape).astype(np.float32)
    weights = [draw(0.5, 256, EMBEDDED), draw(0.2, span, filters) * reach, np.zeros(filters, np.float32),
               draw(0.1, filters, len(languages)), np.zeros(len(languages), np.float32)]
    net = ByteNetwork(languages, *weights)
    mean, spread, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        order = random.permutation(len(windows))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            spans = net.spans(windows[rows])
            responses = spans @ net.kernel
            best = responses.argmax(axis=1)
            pooled = np.take_along_axis(responses, best[:, None], axis=1)[:, 0] + net.bias
            active = np.maximum(pooled, 0)
            error = (softmax(active @ net.out + net.out_bias) - wanted[rows]) / len(rows)
            back = (error @ net.out.T) * (pooled > 0)
            chosen = spans[np.arange(len(rows))[:, None], best]
            to_bytes = (back[:, :, None] * net.kernel.T[None]).reshape(-1, EMBEDDED)
            under = windows[rows][np.arange(len(rows))[:, None, None], best[:, :, None] + np.arange(max(WIDTHS))]
            embedding = np.stack([np.bincount(under.ravel(), weights=to_bytes[:, k], minlength=256) for k in range(EMBEDDED)], axis=1)
            slopes = (embedding, np.einsum("nf,nfs->sf", back, chosen) * reach, back.sum(0), active.T @ error, error.sum(0))
            step += 1
            for k, slope in enumerate(slopes):
                mean[k] = 0.9 * mean[k] + 0.1 * slope.astype(np.float32)
                spread[k] = 0.999 * spread[k] + 0.001 * slope.astype(np.float32) ** 2
                rate = 0.01 * (1 - epoch / epochs) / (1 - 0.9 ** step)
                weights[k] -= rate * mean[k] / (np.sqrt(spread[k] / (1 - 0.999 ** step)) + 1e-8)
    return net


def classify(net: ByteNetwork | None, texts: list[str | None]) -> Iterator[tuple[str, float]]:
    """The most probable language of every text and its probability, averaged over all windows.

    ``und`` and 0 for null, for texts without a letter, and without a network.
    """
    for text in texts:
        if net is None or not text or not any(map(str.isalpha, text)):
            yield UNKNOWN, 0.0
            continue
        windows = windows_of(text)
        lengths = np.full(len(windows), float(WINDOW))
        lengths[-1] = np.count_nonzero(windows[-1]) or 1
        chances = np.average(net.chances(windows), axis=0, weights=lengths)
        best = int(chances.argmax())
        yield net.languages[best], float(min(1.0, chances[best]))


def learn_languages(labelled: DataFrame) -> ByteNetwork | None:
    """A network for the languages in ``lang``; none if no row has a language and a text.

    Per language, the :data:`WINDOWS_PER_LANGUAGE` documents with the smallest hashes of their ids are
    chosen, and from each a window at a place that also depends on the id. Hashes far above the
    expected limit are left out first, so that few rows of a frequent language meet.
    """
    labelled = labelled.where("lang is not null and length(text) > 0")
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    windows = (labelled.join(counts, "lang").where(share * F.col("n") <= 2 * WINDOWS_PER_LANGUAGE)
               .select("doc_id", "lang", F.substring("text", start, F.lit(WINDOW)).alias("text")))
    sample = top_k_per_group(windows, ["lang"], [F.xxhash64("doc_id"), F.col("doc_id"), F.col("text")],
                             WINDOWS_PER_LANGUAGE).select("text", "lang").collect()
    return train([row.text for row in sample], [row.lang for row in sample]) if sample else None


def identify(net: ByteNetwork | None, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` for a text."""
    ship_module(__name__)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(classify(net, texts), columns=["lang", "score"])

    return predict(text)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document. A quarter of the documents, by a checksum
    of their id, is held out from learning to measure the accuracy."""
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    net = learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), identify(net, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
