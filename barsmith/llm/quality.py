"""Text quality from bytes: a small convolutional network in numpy.

Filters slide over the bytes of a text. Their strongest responses are taken per chunk, with
chunks overlapping by half and covering the whole text; the mean and the maximum over all
chunks feed one hidden layer, which gives a single probability.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import read_table, sample_of
from barsmith.llm.language_id import held_out

WIDTH, STRIDE, DEPTH = 8, 2, 4  # bytes a filter sees, step between places, numbers per byte
FILTERS, HIDDEN = 24, 16
HALF = 128  # bytes; two neighbouring halves make a chunk
SLICE = 1 << 18  # bytes convolved at once, a multiple of HALF


class ByteNetwork:
    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.weights = {
            "bytes": draw(0, 0.5, (256, DEPTH)),
            "filters": draw(0, (WIDTH * DEPTH) ** -0.5, (WIDTH * DEPTH, FILTERS)),
            "shift": np.zeros(FILTERS),
            "hidden": draw(0, (2 * FILTERS) ** -0.5, (2 * FILTERS, HIDDEN)),
            "hidden_shift": np.zeros(HIDDEN),
            "out": draw(0, HIDDEN**-0.5, HIDDEN),
            "out_shift": np.zeros(1),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def halves(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter per half chunk, and the byte where it begins."""
        best, where = [], []
        for start in range(0, len(data) - WIDTH, SLICE):
            part = data[start : start + SLICE + WIDTH]
            places = np.lib.stride_tricks.sliding_window_view(part, WIDTH)[:-1:STRIDE]
            seen = self.weights["bytes"][places].reshape(len(places), -1) @ self.weights["filters"]
            seen = seen.reshape(-1, HALF // STRIDE, FILTERS)
            best.append(seen.max(axis=1))
            first = np.arange(len(seen))[:, None] * HALF + start
            where.append(first + STRIDE * seen.argmax(axis=1) if self.training else first)
        return np.concatenate(best), np.concatenate(where)

    training = False

    def pool(self, texts: list[bytes]) -> tuple[np.ndarray, list]:
        """Mean and maximum over the chunks of each text, and what training needs to go back."""
        # zeros before each text, so that filters at the end of one do not see the next
        texts = [bytes(WIDTH) + t for t in texts]
        sizes = [-(-len(t) // HALF) for t in texts]
        data = b"".join(t.ljust(n * HALF, b"\0") for t, n in zip(texts, sizes)) + bytes(WIDTH)
        data = np.frombuffer(data, dtype=np.uint8)
        best, where = self.halves(data)
        features, trail, at = np.empty((len(texts), 2 * FILTERS), dtype=np.float32), [], 0
        for i, n in enumerate(sizes):
            half = best[at : at + n]
            chunk = np.maximum(half[:-1], half[1:]) if n > 1 else half
            chunk = np.maximum(chunk + self.weights["shift"], 0)
            features[i, :FILTERS], features[i, FILTERS:] = chunk.mean(axis=0), chunk.max(axis=0)
            if self.training:
                place = where[at : at + n]
                place = np.where(half[:-1] >= half[1:], place[:-1], place[1:]) if n > 1 else place
                trail.append((chunk, place))
            at += n
        return features, [data, trail]

    def predict(self, texts: list[bytes]) -> np.ndarray:
        w, (features, _) = self.weights, self.pool(texts)
        hidden = np.maximum(features @ w["hidden"] + w["hidden_shift"], 0)
        return 1 / (1 + np.exp(-(hidden @ w["out"] + w["out_shift"]).astype(np.float64)))

    def gradients(self, texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, (features, (data, trail)) = self.weights, self.pool(texts)
        hidden = np.maximum(features @ w["hidden"] + w["hidden_shift"], 0)
        miss = (1 / (1 + np.exp(-(hidden @ w["out"] + w["out_shift"]))) - labels) / len(texts)
        d_hidden = np.outer(miss, w["out"]) * (hidden > 0)
        d_features = d_hidden @ w["hidden"].T
        grads = {"out": hidden.T @ miss, "out_shift": miss.sum(keepdims=True)}
        grads |= {"hidden": features.T @ d_hidden, "hidden_shift": d_hidden.sum(axis=0)}
        flows, places = [], []
        for (chunk, place), d in zip(trail, d_features):
            flow = np.repeat(d[None, :FILTERS] / len(chunk), len(chunk), axis=0)
            flow[chunk.argmax(axis=0), np.arange(FILTERS)] += d[FILTERS:]
            flows.append(flow * (chunk > 0))
            places.append(place)
        flow, place = np.concatenate(flows), np.concatenate(places)
        seen = data[place[:, :, None] + np.arange(WIDTH)]  # chunks x filters x bytes
        values = w["bytes"][seen].reshape(*place.shape, -1)
        grads["shift"] = flow.sum(axis=0)
        grads["filters"] = np.einsum("cf,cfd->df", flow, values)
        back = (flow[:, :, None] * w["filters"].T[None]).reshape(-1, DEPTH)
        grads["bytes"] = np.stack([np.bincount(seen.ravel(), back[:, d], 256) for d in range(DEPTH)], axis=1)
        return grads

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.01) -> None:
        """Adam on shuffled batches, with a falling rate."""
        order, step = np.random.default_rng(1), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        total = epochs * -(-len(texts) // batch)
        self.training = True
        for _ in range(epochs):
            for picked in np.array_split(order.permutation(len(texts)), -(-len(texts) // batch)):
                step += 1
                for k, g in self.gradients([texts[i] for i in picked], labels[picked]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                    self.weights[k] = (self.weights[k] - rate * (1 - step / (total + 1)) * move).astype(np.float32)
        self.training = False


def train(labelled: DataFrame, max_documents: int = 1500, max_bytes: int = 20_000) -> ByteNetwork:
    """Fit a network on ``doc_id, text, label`` rows (label 0 or 1) inside one task.

    About ``max_documents`` rows are used, picked among those of up to ``max_bytes`` bytes, so
    the work does not grow with the corpus. Without rows, or with one label only, the network
    still trains and predicts what it has seen.
    """
    fitting = labelled.where(F.octet_length("text") <= max_bytes)
    picked = sample_of(fitting, max_documents).select("text", F.col("label").cast("double"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "label": []}), *batches]).sort_values(["text", "label"])
        network = ByteNetwork()
        if len(rows):
            network.fit([t.encode() for t in rows["text"]], rows["label"].to_numpy(dtype=np.float32))
        yield pd.DataFrame({"weights": [pickle.dumps(network.weights)]})

    network = ByteNetwork()
    network.weights = pickle.loads(picked.coalesce(1).mapInPandas(run, "weights binary").first()["weights"])
    return network


def score(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id, score`` for every document, from its whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(network.weights)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = ByteNetwork()
        own.weights = shared.value
        for batch in batches:
            scores = []
            texts = [(t or "").encode() for t in batch["text"]]
            for start in range(0, len(texts), 64):
                scores.extend(own.predict(texts[start : start + 64]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each of the ``documents``; a fifth of them never trains the network."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).where("label is not null")
    network = train(docs.where(~held_out(0, 5)).select("doc_id", "text").join(labels, "doc_id"))
    return score(docs, network).select(
        "doc_id", held_out(0, 5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
