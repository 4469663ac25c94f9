"""Text quality from a convolutional network over bytes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from millrace.llm.frames import map_texts
from millrace.llm.training import Adam, labelled_excerpts

#: A chunk is two blocks and starts at every block, so chunks overlap by half.
BLOCK = 256


def byte_blocks(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Whole texts as zero-padded blocks, and the first block of each text.

    At least ``width`` zeros follow a text, so no filter sees two texts at once.
    """
    counts = [-(-(len(t) + width) // BLOCK) for t in texts]
    padded = b"".join(t.ljust(n * BLOCK, b"\0") for t, n in zip(texts, counts))
    starts = np.cumsum([0, *counts[:-1]])
    return np.frombuffer(padded + b"\0" * width, np.uint8), starts


class Network:
    """Filters over bytes, the strongest response in each chunk, and a small classifier.

    ``filters[w, byte]`` is what a byte adds to each filter at place ``w``: the
    byte's embedding and the filter's weights in one table.
    """

    def __init__(self, filters: int = 16, width: int = 6, hidden: int = 16, seed: int = 0):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, size: (draw.normal(size=shape) * size).astype(np.float32)
        self.width = width
        self.weights = {
            "filters": normal(width, 256, filters, size=0.3),
            "hidden": normal(filters, hidden, size=0.3), "hidden_bias": np.zeros(hidden, np.float32),
            "out": normal(hidden, size=0.3), "out_bias": np.zeros(1, np.float32),
        }

    def blocks(self, data: np.ndarray, places: bool = False, at_once: int = 128):
        """The strongest response of each filter in each block, and where it is."""
        table, n = self.weights["filters"], (len(data) - self.width) // BLOCK
        top = np.empty((n, table.shape[2]), np.float32)
        where = np.empty(top.shape, np.int64) if places else None
        for at in range(0, n, at_once):
            first, size = at * BLOCK, min(at_once, n - at) * BLOCK
            found = table[0][data[first : first + size]]
            for w in range(1, self.width):
                found += table[w][data[first + w : first + w + size]]
            found = found.reshape(-1, BLOCK, found.shape[1])
            top[at : at + at_once] = found.max(axis=1)
            if places:
                where[at : at + at_once] = found.argmax(axis=1) + (at + np.arange(len(found)))[:, None] * BLOCK
        return top, where

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled @ self.weights["hidden"] + self.weights["hidden_bias"], 0)
        return hidden, 1 / (1 + np.exp(-np.clip(hidden @ self.weights["out"] + self.weights["out_bias"], -30, 30)))

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that a text is good, from all its chunks."""
        data, starts = byte_blocks(texts, self.width)
        top, _ = self.blocks(data)
        return self.classify(self.pool(top, starts)[0])[1]

    @staticmethod
    def pool(top: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mean over each text's chunks of the strongest response within the chunk."""
        n = len(top)
        after = np.minimum(np.arange(n) + 1, n - 1)
        after[starts[1:] - 1] = starts[1:] - 1  # a text's last chunk is its last block alone
        better = top[after] > top
        chunks = np.maximum(np.where(better, top[after], top), 0)
        counts = np.diff(np.append(starts, n))
        source = np.where(better, after[:, None], np.arange(n)[:, None])
        return np.add.reduceat(chunks, starts, axis=0) / counts[:, None].astype(np.float32), source, chunks

    def fit(self, texts: list[bytes], good: np.ndarray, rounds: int, at_once: int = 64, seed: int = 0) -> None:
        draw, steps = np.random.default_rng(seed), Adam(self.weights, 0.01)
        for _ in range(rounds):
            some = draw.integers(0, len(texts), at_once)
            data, starts = byte_blocks([texts[i] for i in some], self.width)
            top, where = self.blocks(data, places=True)
            pooled, source, chunks = self.pool(top, starts)
            hidden, score = self.classify(pooled)
            error = ((score - good[some]) / at_once).astype(np.float32)
            at_hidden = error[:, None] * self.weights["out"] * (hidden > 0)
            counts = np.diff(np.append(starts, len(top)))
            at_chunks = np.repeat(at_hidden @ self.weights["hidden"].T / counts[:, None], counts, axis=0) * (chunks > 0)
            to_filters = np.zeros_like(self.weights["filters"])
            number = np.arange(top.shape[1])
            spots = where[source, number]
            for w in range(self.width):
                np.add.at(to_filters[w], (data[spots + w], np.broadcast_to(number, spots.shape)), at_chunks)
            steps.update({
                "filters": to_filters, "hidden": pooled.T @ at_hidden, "hidden_bias": at_hidden.sum(axis=0),
                "out": hidden.T @ error, "out_bias": error.sum(keepdims=True),
            })


def train(
    docs: DataFrame, text_col: str = "text", label_col: str = "quality", most: int = 4000, rounds: int = 500,
    labels: DataFrame | None = None, id_col: str = "doc_id",
) -> Network:
    """Learn from at most ``most`` labelled excerpts (label 1: good, 0: poor).

    The labels are a column of the documents, or stand in ``labels`` by the documents' ids.
    Without any labelled text the network stays untrained.
    """
    sample = labelled_excerpts(docs, text_col, label_col, most, 8 * BLOCK, labels, id_col)
    network = Network()
    if sample:
        good = np.array([float(label) for _, label in sample], np.float32)
        network.fit([t.encode("utf-8", "surrogatepass") for t, _ in sample], good, rounds)
    return network


def score(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher is better) of every whole text; null counts as empty."""

    def rows_of(texts):
        return [network.scores([(t or "").encode("utf-8", "surrogatepass") for t in texts]).astype(float)]

    return map_texts(docs, text_col, {"id": id_col}, "score double", rows_of)
