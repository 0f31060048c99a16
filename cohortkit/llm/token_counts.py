"""Token counts under a unigram language model, shared along a trie of words.

The best way to split a word into vocabulary pieces is found from left to right:
each position keeps the best score of reaching it and the number of pieces used.
Words with the same beginning share these positions.  Walking the sorted distinct
words visits their trie in preorder, so every trie node is computed once and only
the nodes on the current path are held.  The count at a word's last node is stored
and looked up for each of its occurrences.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import documents

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"


def piece_scores(path: str) -> dict[str, float]:
    """Log probabilities of the pieces: by Zipf's law, the inverse of their rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_byte)
    ranked = [model.id_to_piece(i) for i in range(len(model)) if not any(f(i) for f in special)]
    total = math.log(sum(1 / r for r in range(1, len(ranked) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(ranked, 1)}


class TrieCounts:
    """Number of tokens per word; `add` fills in words that are not known yet.

    A character that no piece covers costs one token per UTF-8 byte.
    """

    def __init__(self, scores: dict[str, float], most_words: int = 1_500_000):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 10
        self.most_words = most_words
        self.counts: dict[str, int] = {}

    def add(self, words: set[str]) -> None:
        if len(self.counts) > self.most_words:
            self.counts.clear()
        scores, longest = self.scores, self.longest
        path, last = [(0.0, 0)], ""
        for word in sorted(w for w in words if w not in self.counts):
            shared = len(os.path.commonprefix((last, word)))
            del path[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                n_bytes = len(word[end - 1].encode("utf-8", "surrogatepass"))
                before = path[end - 1]
                best, tokens = before[0] + n_bytes * self.byte_score, before[1] + n_bytes
                for start in range(max(0, end - longest), end):
                    score = scores.get(word[start:end])
                    if score is not None and path[start][0] + score > best:
                        best, tokens = path[start][0] + score, path[start][1] + 1
                path.append((best, tokens))
            self.counts[word] = path[-1][1]
            last = word


def count_tokens(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``n_words`` and ``n_tokens`` of each whole text.

    Words are parted by white space.  NULL and blank texts have none.  Columns with
    these names are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "n_words", "n_tokens")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TrieCounts(piece_scores(vocabulary_path))
        for batch in batches:
            texts = [[WORD_START + w for w in (t or "").split()] for t in batch.column(1).to_pylist()]
            trie.add(set().union(*texts))
            known = trie.counts
            sums = [sum([known[w] for w in words]) for words in texts]
            columns = [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "n_words", "n_tokens"])

    rows = docs.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    out = rows.mapInArrow(count, f"row {kind}, n_words long, n_tokens long")
    return out.select(*(F.col("row")[c].alias(c) for c in kept), "n_words", "n_tokens")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(documents(spark, folder).select("doc_id", "text"), path)
