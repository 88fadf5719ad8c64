"""Token counts of texts under a unigram model, without segmenting any text.

The distinct pre-tokens of a batch form a trie. The best score of a prefix only depends
on the prefix, so it is computed once for all pre-tokens that share it. Where a pre-token
ends, the length of its best path is its count; a text's count is the sum over its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from wattlake.llm.pieces import OWN_MARK, SPACE, Vocabulary, into, load_vocabulary, pre_tokens


def token_counts(words: Iterable[str], vocabulary: Vocabulary) -> dict[str, int]:
    """Pieces of the best segmentation of each distinct pre-token.

    In sorted order, pre-tokens are a walk through their trie, and the scores along the
    current path are a stack. Of equally good segmentations, the shortest counts.
    """
    counts, last = {}, ""
    path = [(0.0, 0)]  # score, minus the number of pieces
    for word in sorted(words):
        if word == OWN_MARK:
            counts[word] = len(SPACE.encode())
            continue
        shared, most = 0, min(len(last), len(word))
        while shared < most and last[shared] == word[shared]:
            shared += 1
        del path[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            best = (-float("inf"), 0)
            for start, score, piece in into(word, end, vocabulary):
                before, pieces = path[start]
                size = 1 if piece >= 0 else len(word[start].encode())
                best = max(best, (before + score, pieces - size))
            path.append(best)
        counts[word] = -path[-1][1]
        last = word
    return counts


def count_tokens(docs: DataFrame, model: str, *, text: str = "text") -> DataFrame:
    """All columns of ``docs``, then ``n_tokens`` and ``n_pre_tokens``.

    A null or empty text has none. ``model`` is a SentencePiece model with byte fallback,
    at a path that every executor can read.
    """
    added = ("n_tokens", "n_pre_tokens")
    own = docs.select(*(c for c in docs.columns if c not in added))
    position, names = own.columns.index(text), [*own.columns, *added]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model)
        for batch in batches:
            cut = [pre_tokens(t) if t else [] for t in batch.column(position).to_pylist()]
            counts = token_counts(set().union(*cut), vocabulary)
            totals = [sum(map(counts.__getitem__, words)) for words in cut]
            columns = [pa.array(totals, pa.int64()), pa.array(map(len, cut), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names)

    fields = [StructField(name, LongType()) for name in added]
    return own.mapInArrow(count, StructType([*own.schema, *fields]))
