"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  Its evidence is its own shape (length, symbols, capitals,
repetition) and that of the lines before and after; the chain adds how likely
neighbours share a label.  Forward-backward sums give each line's probability of being
good, and their mean, weighted by line length, is the score of the document.

Only whole documents are labelled, so every line of a training document takes its
document's label.  The model is a few dozen numbers, fitted in the driver program on a
bounded sample; scoring reads every document where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import documents

#: Most labelled documents that a fit uses, the first by a hash of their ids.
TRAINING_DOCUMENTS = 5000
THRESHOLD = 0.3
FEATURES = 13


def line_features(line: str, seen: set[str]) -> tuple[float, ...]:
    """Shape of one line; ``seen`` holds the document's earlier lines."""
    words = line.split()
    n, chars = max(1, len(words)), max(1, len(line))
    letters = sum(map(str.isalpha, words))
    distinct = len(set(words))
    repeated = sum(map(str.__eq__, words, words[1:]))
    symbols = chars - 1 - len(words) - len(line.translate(_WITHOUT_SYMBOLS)) + len(words) + 1
    capitals = sum(map(str.isupper, words))
    again = line in seen
    seen.add(line)
    return (
        1.0, np.log1p(len(line)) / 5, float(len(words) < 5), min(chars / n, 30) / 10, letters / n, distinct / n,
        repeated / n, symbols / n, min(symbols / n, 0.2) * 5, capitals / n, float(again), float(line[-1:] in ".!?"),
        sum(map(str.isdigit, words)) / n,
    )


_WITHOUT_SYMBOLS = str.maketrans("", "", "#*$%&|<>!=_~^{}[]\\/@+")


class Chains:
    """Lines of several documents, side by side, the longest document first."""

    def __init__(self, texts: list[str | None]):
        rows, sizes, weights = [], [], []
        for text in texts:
            lines, seen = [x for x in (text or "").split("\n") if x.strip()] or [""], set()
            rows += [line_features(x, seen) for x in lines]
            weights += [len(x) + 1 for x in lines]
            sizes.append(len(lines))
        own = np.array(rows, float).reshape(-1, FEATURES)
        self.sizes, self.weights = np.array(sizes, np.int64), np.array(weights, float)
        self.starts = np.cumsum(self.sizes) - self.sizes
        before, after = np.zeros_like(own), np.zeros_like(own)
        before[1:], after[:-1] = own[:-1], own[1:]
        before[self.starts], after[self.starts + self.sizes - 1] = 0.0, 0.0
        self.x = np.hstack([own, before, after])
        self.order = np.argsort(-self.sizes, kind="stable")
        longest = int(self.sizes.max(initial=0))
        alive = np.searchsorted(-self.sizes[self.order], -np.arange(longest), side="left")
        self.steps = [self.starts[self.order[:n]] + t for t, n in enumerate(alive)]

    def sums(self, evidence: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log partition per document, label probabilities per line, and expected label pairs.

        ``evidence`` is added where a line is good; ``change[i, j]`` where label j follows i.
        """
        scores = np.stack([np.zeros_like(evidence), evidence], 1)
        ahead, back = scores.copy(), np.zeros_like(scores)
        for now in self.steps[1:]:
            ahead[now] += np.logaddexp(*(ahead[now - 1][:, i, None] + change[i] for i in (0, 1)))
        for now in reversed(self.steps[1:]):
            rest = scores[now] + back[now]
            back[now - 1] = np.logaddexp(rest[:, :1] + change[:, 0], rest[:, 1:] + change[:, 1])
        total = np.logaddexp(*ahead[self.starts + self.sizes - 1].T)
        line_total = np.repeat(total, self.sizes)
        inner = np.ones(len(evidence), bool)
        inner[self.starts] = False
        now = np.flatnonzero(inner)
        joint = ahead[now - 1][:, :, None] + change + (scores + back)[now][:, None, :] - line_total[now, None, None]
        return total, np.exp(ahead + back - line_total[:, None]), np.exp(joint).sum(0)


def fit(texts: list[str | None], labels: np.ndarray, rounds: int = 250, penalty: float = 1e-3) -> dict[str, np.ndarray]:
    """Weights that maximise the likelihood of the labels, by gradient steps with momentum."""
    if not len(texts):
        return {"weights": np.zeros(3 * FEATURES), "change": np.zeros((2, 2))}
    chains = Chains(texts)
    good = np.repeat(labels.astype(float), chains.sizes)
    pairs = np.zeros((2, 2))
    for label in (0, 1):
        pairs[label, label] = (chains.sizes[labels == label] - 1).sum()
    theta = np.zeros(3 * FEATURES + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        _, marginal, expected = chains.sums(chains.x @ theta[:-4], theta[-4:].reshape(2, 2))
        gradient = np.r_[chains.x.T @ (good - marginal[:, 1]), (pairs - expected).ravel()] / len(texts)
        gradient -= penalty * theta
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return {"weights": theta[:-4], "change": theta[-4:].reshape(2, 2)}


def score_texts(texts: list[str | None], model: dict[str, np.ndarray]) -> np.ndarray:
    """Length-weighted share of good lines of each text."""
    if not texts:
        return np.zeros(0)
    chains = Chains(texts)
    _, marginal, _ = chains.sums(chains.x @ model["weights"], model["change"])
    good = np.add.reduceat(marginal[:, 1] * chains.weights, chains.starts)
    return np.clip(good / np.add.reduceat(chains.weights, chains.starts), 0, 1)


def fit_quality_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """Fit on at most ``most`` labelled documents; rows without a label or text are skipped."""
    chosen = labels.where("quality IS NOT NULL").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "quality").limit(most)
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(chosen, "doc_id").select("doc_id", "text", "quality")
    sample = sorted(rows.collect(), key=lambda r: (r["doc_id"], r["text"]))
    return fit([r["text"] for r in sample], np.array([r["quality"] for r in sample], np.int64))


def add_quality_score(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``score`` (0 to 1).  NULL and blank texts count as one empty line."""
    kept = [c for c in docs.columns if c not in (text, "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                scores = pa.array(score_texts(part.column(1).to_pylist(), model), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column(0), scores], names=["row", "score"])

    rows = docs.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(text).alias("text"))
    out = rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double")
    return out.select(*(F.col("row")[c].alias(c) for c in kept), "score")


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by checksum of the id, is never learned from."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    scored = add_quality_score(docs, fit_quality_model(docs, labels))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
