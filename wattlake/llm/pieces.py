"""SentencePiece encoding and decoding, with the n best segmentations.

Forward Viterbi scores say how good the best way from the start to each position is. A
search from the end backwards uses them as its estimate of what is left. The estimate is
exact, so A* finishes paths strictly from best to worst, and stops after n.

The forward scores of many words are found together. They also tell what the second best
way of each word loses, so only the words where a text can change at the least loss are
searched for their other ways.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StructField, StructType

from wattlake.llm.workers import kept_for_stage, text_slices

SPACE = "▁"
OWN_MARK = SPACE + "\n"
#: What an unknown character costs beyond the worst piece.
UNKNOWN_COST = 10.0
#: Pre-tokens: no piece goes on after a space that follows a word, or across a new line.
_PRE_TOKENS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: Pre-tokens whose segmentation a worker remembers: half of them new, half from before.
REMEMBERED = 300_000
#: Characters of pre-tokens that are segmented together.
TOGETHER = 30_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores.

    ``pieces`` finds the ids of all pieces of a word in one pass; ``sizes`` and ``scores`` have
    their lengths and scores. ``endings``
    serves words that are extended to the right: it has each piece with (score, id), and
    each proper ending of one with None.
    """

    pieces: ahocorasick.Automaton
    sizes: np.ndarray
    scores: np.ndarray
    endings: dict[str, tuple[float, int] | None]
    unknown: float
    byte_ids: tuple[int, ...]
    text: tuple[bytes, ...]


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model with byte fallback.

    Unigram models have log-probabilities. Models of merges only have ranks; a rank is
    taken as log-probability by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(len(model))
    names = [model.id_to_piece(i) for i in ids]
    usual = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    if any(SPACE in names[i].lstrip(SPACE) or "\n" in names[i] for i in usual):
        raise ValueError(f"{path} has pieces that go beyond a word")
    scores = {i: model.get_score(i) for i in usual}
    if all(s == int(s) for s in scores.values()):
        scores = {i: -math.log(2 - s) for i, s in scores.items()}
    endings: dict[str, tuple[float, int] | None] = {}
    pieces = ahocorasick.Automaton()
    for i in usual:
        pieces.add_word(names[i], i)
        for k in range(1, len(names[i])):
            endings.setdefault(names[i][k:], None)
        endings[names[i]] = (scores[i], i)
    pieces.make_automaton()
    byte_ids = tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256))
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte pieces")
    text = [b""] * len(names)
    for i in usual:
        text[i] = names[i].replace(SPACE, " ").encode()
    for b, i in enumerate(byte_ids):
        text[i] = bytes([b])
    by_id = np.array([scores.get(i, -math.inf) for i in ids])
    return Vocabulary(pieces, np.array([*map(len, names)]), by_id, endings, min(scores.values()) - UNKNOWN_COST, byte_ids, tuple(text))


def default_model() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def pre_tokens(text: str) -> list[str]:
    """Parts of a text that are segmented on their own; ``SPACE`` stands for a space.

    A mark that the text has itself becomes ``OWN_MARK``, which is spelled in bytes, so
    that decoding gives it back.
    """
    first, *others = text.split(SPACE)
    cut = _PRE_TOKENS.findall(SPACE + first.replace(" ", SPACE))
    for other in others:
        cut.append(OWN_MARK)
        cut += _PRE_TOKENS.findall(other.replace(" ", SPACE))
    return cut


def into(word: str, end: int, vocabulary: Vocabulary) -> Iterator[tuple[int, float, int]]:
    """(start, score, id) of the pieces of a word that end at a position; id -1: bytes."""
    known, start = False, end - 1
    while start >= 0 and (ending := word[start:end]) in vocabulary.endings:
        if piece := vocabulary.endings[ending]:
            known |= start == end - 1
            yield start, *piece
        start -= 1
    if not known:
        yield end - 1, vocabulary.unknown, -1


def segmentations(word: str, n: int, vocabulary: Vocabulary) -> list[tuple[float, tuple[int, ...]]]:
    """Up to n best (score, ids) of a pre-token, best first."""
    if word == OWN_MARK:
        return [(vocabulary.unknown, tuple(vocabulary.byte_ids[b] for b in SPACE.encode()))]
    # Of each position: all pieces that end there, the best score of the way, its last piece.
    edges, best, last = [[] for _ in range(len(word) + 1)], [0.0], [(0, 0.0, 0)]
    for at, i in vocabulary.pieces.iter(word):
        edges[at + 1].append((at + 1 - vocabulary.sizes.item(i), vocabulary.scores.item(i), i))
    for end in range(1, len(word) + 1):
        ways, top = edges[end], -math.inf
        # Pieces come from long to short, so a character of its own is last.
        if not ways or ways[-1][0] != end - 1:
            ways.append((end - 1, vocabulary.unknown, -1))
        for way in ways:
            score = best[way[0]] + way[1]
            if score > top:
                top, chosen = score, way
        best.append(top)
        last.append(chosen)
    # Least first: minus the score of the best whole path through here.
    found, order, heap = [], 0, [(-best[-1], 0, len(word), 0.0, None)]
    while heap and len(found) < n:
        _, _, end, behind, path = heapq.heappop(heap)
        # As many more paths as are of use after this one.
        turns, more, limit = [], n - 1 - len(found), math.inf
        # The best way on has the same estimate, so it is next in line without the heap.
        while end:
            chosen = last[end]
            if more:
                for way in edges[end]:
                    if way is not chosen:
                        start, score, i = way
                        loss = -(best[start] + score + behind)
                        if loss < limit:
                            order += 1
                            turns.append((loss, order, start, behind + score, (start, i, path)))
                            if more == 1:
                                limit = loss
            end, score, i = chosen
            behind, path = behind + score, (end, i, path)
        ids = []
        while path:
            at, i, path = path
            if i >= 0:
                ids.append(i)
            else:
                ids += [vocabulary.byte_ids[b] for b in word[at].encode()]
        found.append((behind, tuple(ids)))
        if more:
            # Each entry is a whole path, so only as many as are still to be found matter.
            heap = sorted(heap + turns)[: n - len(found)]
    return found


#: Of a pre-token: ids and score of the best segmentation, and what the second best loses on
#: it (infinite if there is none). Ids are kept as 32-bit values in bytes, which are small and
#: quick to join.
Ranked = tuple[bytes, float, float]


def _best_together(words: Sequence[str], vocabulary: Vocabulary) -> Iterator[Ranked]:
    """The best segmentation of each word, found for all words one position at a time."""
    # No piece has a new line, so none goes beyond a word. Positions count through all words.
    joined = "\n".join([*words, ""])
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    last = np.cumsum(sizes + 1) - 1
    word = np.repeat(np.arange(len(words)), sizes + 1)
    depth = np.arange(len(joined)) - (last - sizes)[word]
    found = np.fromiter(chain.from_iterable(vocabulary.pieces.iter(joined)), np.int64)
    end, ids = found[::2] + 1, found[1::2]
    start = end - vocabulary.sizes[ids]
    unknown = np.ones(len(joined), bool)
    unknown[last] = unknown[start[end - start == 1]] = False
    unknown = np.flatnonzero(unknown)
    score = np.r_[vocabulary.scores[ids], np.full(len(unknown), vocabulary.unknown)]
    start, end, ids = np.r_[start, unknown], np.r_[end, unknown + 1], np.r_[ids, np.full(len(unknown), -1)]
    order = np.lexsort((end, depth[end]))
    start, end, ids, score = (x[order] for x in (start, end, ids, score))

    # Forward: the best score of the way to each position.
    heads = np.flatnonzero(np.diff(end, prepend=-1))
    levels = np.searchsorted(depth[end[heads]], np.arange(1, sizes.max() + 2))
    heads = np.r_[heads, len(end)]
    best, way = np.zeros(len(joined)), np.empty(len(end))
    for a, b in pairwise(levels):
        own = slice(heads[a], heads[b])
        way[own] = best[start[own]] + score[own]
        best[end[heads[a:b]]] = np.maximum.reduceat(way[own], heads[a:b] - heads[a])

    # Backward along the best ways. Of equally good pieces, the longest counts.
    top, chosen = np.flatnonzero(way == best[end])[::-1], np.zeros(len(joined), np.int64)
    chosen[end[top]] = top
    steps, at = [], last
    while len(at):
        steps.append(chosen[at])
        at = start[steps[-1]]
        at = at[depth[at] > 0]
    path = np.concatenate(steps)
    path = path[np.argsort(end[path])]
    # The second best way leaves the best one once, where that loses least.
    passed = np.zeros(len(joined), bool)
    passed[end[path]] = True
    turns = passed[end]
    turns[path] = False
    least = np.full(len(words), math.inf)
    np.minimum.at(least, word[end[turns]], (best[end] - way)[turns])

    own = ids[path]
    spelled = [joined[i].encode() for i in start[path[own < 0]]]
    count = np.ones(len(own), np.int64)
    count[own < 0] = [*map(len, spelled)]
    in_bytes, own = np.repeat(own < 0, count), np.repeat(own, count).astype(np.int32)
    own[in_bytes] = np.array(vocabulary.byte_ids)[np.frombuffer(b"".join(spelled), np.uint8)]
    stops = 4 * np.cumsum(count)[np.searchsorted(end[path], last, "right") - 1]
    data = own.tobytes()
    parts = (data[a:b] for a, b in pairwise([0, *stops.tolist()]))
    return zip(parts, best[last].tolist(), least.tolist(), strict=True)


def best_segmentations(words: Sequence[str], vocabulary: Vocabulary) -> Iterator[Ranked]:
    """The best segmentation of each pre-token, and what its second best loses."""
    part = np.cumsum([0, *map(len, words)])[:-1] // TOGETHER
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
    for a, b in pairwise(cuts):
        yield from _best_together(words[a:b], vocabulary)


def least_changes(
    least: Sequence[float], others: Callable[[int], Iterable[tuple[float, bytes]]], n: int
) -> list[tuple[float, tuple[tuple[int, bytes], ...]]]:
    """The n best segmentations of a text, as changes to the best: (loss, (position, ids) ...).

    Only the n - 1 pre-tokens whose second best loses least can differ from their best.
    ``others`` gives (loss, ids) of each other segmentation of the pre-token at a position.
    """
    ways = [(0.0, ())]
    for at in heapq.nsmallest(n - 1, range(len(least)), key=least.__getitem__):
        changed = [(loss + more, (*changes, (at, ids))) for more, ids in others(at) for loss, changes in ways]
        ways = heapq.nsmallest(n, ways + changed, key=itemgetter(0))
    return ways


class Encoder:
    """Segments texts, and remembers the pre-tokens it has met."""

    def __init__(self, vocabulary: Vocabulary, n_best: int) -> None:
        self.vocabulary, self.n_best = vocabulary, n_best
        self.known: dict[str, Ranked] = {}
        self.before: dict[str, Ranked] = {}
        [(score, ids)] = segmentations(OWN_MARK, 1, vocabulary)
        self.own_mark = (array("i", ids).tobytes(), score, math.inf)
        self.others = lru_cache(REMEMBERED // 10)(self._others)

    def _others(self, word: str) -> list[tuple[float, bytes]]:
        """(loss, ids) of the further segmentations of a pre-token."""
        (best, _), *rest = segmentations(word, self.n_best, self.vocabulary)
        # Sums differ by their order, so an equally good one may seem better by a hair.
        return [(max(0.0, best - score), array("i", ids).tobytes()) for score, ids in rest]

    def _ranked(self, words: set[str]) -> dict[str, Ranked]:
        found = {w: self.known.get(w) or self.before.get(w) for w in words}
        found[OWN_MARK] = self.own_mark
        # In order, so that words with a common beginning find its pieces in the CPU's cache.
        new = sorted(w for w, ranked in found.items() if not ranked)
        found.update(zip(new, best_segmentations(new, self.vocabulary), strict=True))
        # Words in use move on to the new half; the others go when that is full.
        if len(self.known) >= REMEMBERED // 2:
            self.before, self.known = self.known, {}
        self.known.update((w, ranked) for w, ranked in found.items() if len(w) < 40)
        return found

    def encode(self, texts: Sequence[str]) -> list[tuple[np.ndarray, list[float], list[np.ndarray]]]:
        """Of each text: ids of the best segmentation, scores of the n best, ids of the others."""
        cut = [pre_tokens(t) if t else [] for t in texts]
        ranked, encoded = self._ranked(set().union(*cut)), []
        for words in cut:
            if not words:
                encoded.append((np.empty(0, np.int32), [], []))
                continue
            ids, scores, least = zip(*map(ranked.__getitem__, words), strict=True)
            score = math.fsum(scores)
            ways = least_changes(least, lambda at, words=words: self.others(words[at]), self.n_best)
            spelled = []
            for _, changes in ways:
                parts = list(ids)
                for at, own in changes:
                    parts[at] = own
                spelled.append(np.frombuffer(b"".join(parts), np.int32))
            encoded.append((spelled[0], [score - loss for loss, _ in ways], spelled[1:]))
        return encoded


def decode(ids: Iterable[int], vocabulary: Vocabulary) -> str:
    """The text that was encoded, exactly."""
    return b"".join(map(vocabulary.text.__getitem__, ids))[1:].decode()


def _encoder(path: str, n_best: int) -> Encoder:
    return Encoder(load_vocabulary(path), n_best)


def _ends(lists: Sequence) -> np.ndarray:
    """Where each list starts in all of them joined, and the end."""
    return np.cumsum([0, *map(len, lists)], dtype=np.int32)


def _lists(ids: Sequence[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(_ends(ids), np.concatenate([np.empty(0, np.int32), *ids]))


def encode_texts(docs: DataFrame, model: str, *, text: str = "text", n_best: int = 2) -> DataFrame:
    """All columns of ``docs``, then ``ids``, ``other_ids``, ``scores`` and ``exact``.

    ``ids`` are the pieces of the best segmentation, ``other_ids`` those of each further one
    of the ``n_best`` best, and ``scores`` the log-probabilities of all of them, best first.
    ``exact`` says that decoding ``ids`` gave the text back. A null or empty text has no
    pieces. Equally good segmentations: the one found first, which only depends on the
    text. ``model`` is a path that every executor can read. Repeated rows stay as they are,
    and columns that already have the names of the new ones are replaced.
    """
    added = ("ids", "other_ids", "scores", "exact")
    own = docs.select(*(c for c in docs.columns if c not in added))
    position, names = own.columns.index(text), [*own.columns, *added]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_for_stage(_encoder, model, n_best)
        # A few texts at a time, since pieces take more room than text.
        for part in text_slices(batches, position):
            texts = [t or "" for t in part.column(position).to_pylist()]
            ids, scores, others = zip(*encoder.encode(texts), strict=True)
            exact = [decode(own.tolist(), encoder.vocabulary) == t for own, t in zip(ids, texts, strict=True)]
            further = pa.ListArray.from_arrays(_ends(others), _lists([own for each in others for own in each]))
            columns = [_lists(ids), further, pa.array(scores, pa.list_(pa.float64())), pa.array(exact)]
            yield pa.RecordBatch.from_arrays([*part.columns, *columns], names)

    types = (ArrayType(IntegerType()), ArrayType(ArrayType(IntegerType())), ArrayType(DoubleType()), BooleanType())
    fields = [StructField(n, t) for n, t in zip(added, types, strict=True)]
    return own.mapInArrow(encode, StructType([*own.schema, *fields]))


def decode_texts(docs: DataFrame, model: str, *, ids: str = "ids", text: str = "text") -> DataFrame:
    """``docs`` with ``text`` decoded from ``ids``; null ids give an empty text."""

    @F.pandas_udf("string")
    def decoded(column):
        vocabulary = load_vocabulary(model)
        return column.map(lambda own: decode(own, vocabulary) if own is not None else "")

    return docs.withColumn(text, decoded(ids))
