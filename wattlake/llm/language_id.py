"""Language identification by cross-parsing.

Labelled text of each language is indexed in a suffix automaton, which accepts exactly
the strings that occur in it. A text is parsed from left to right into the longest
phrases that the automaton knows. The fewer phrases a text takes per character, the
more it is like the language; the language that needs the fewest wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from wattlake.llm.workers import kept_for_stage, text_slices

UNDETERMINED = "und"
#: A long text is parsed in blocks, side by side. The characters before a block tell in
#: which phrase it begins; where they don't, it is parsed again.
BLOCK_CHARS, LEAD_CHARS = 512, 32
#: Labelled passages are first chosen in so many parts of each language.
SAMPLE_PARTS = 64

_NO_LETTER = regex.compile(r"\P{L}+")


def _letters(text: str) -> str:
    """Lower-case letters, with one space for whatever stands between them."""
    return _NO_LETTER.sub(" ", text.lower()).strip()


def _automaton(text: str, codes: dict[str, int]) -> list[dict[int, int]]:
    """For each state of the suffix automaton of a text, the next state by character.

    State 1 is the start; state 0 is none.
    """
    moves: list[dict[int, int]] = [{}, {}]
    length, link, last = [0, 0], [0, 0], 1
    for c in map(codes.__getitem__, text):
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(1)
        state = last
        while state and c not in moves[state]:
            moves[state][c] = new
            state = link[state]
        if state:
            target = moves[state][c]
            if length[state] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state and moves[state].get(c) == target:
                    moves[state][c] = copy
                    state = link[state]
        last = new
    return moves


def _places(state: np.ndarray, char: np.ndarray, n_states: int, size: int) -> np.ndarray:
    """A number for each state, so that no two moves have the same sum of number and character.

    Numbers are drawn until they fit, for states with many moves first. States without
    moves share the number ``size``.
    """
    rng = np.random.default_rng(0)
    moves = np.bincount(state, minlength=n_states)
    place = np.full(n_states, size)
    numbered, filled = np.full(size, -1), np.full(size + int(char.max(initial=0)) + 1, -1)
    for level in reversed(range(int(moves.max()).bit_length())):
        left = np.flatnonzero(moves[state] >> level == 1)
        while len(left):
            own = state[left]
            waiting = np.unique(own)
            place[waiting] = rng.integers(size, size=len(waiting))
            at, slot = place[waiting], place[own] + char[left]
            new, free = numbered[at] < 0, filled[slot] < 0
            numbered[at[new]], filled[slot[free]] = waiting[new], own[free]
            failed = np.zeros(n_states, bool)
            failed[waiting[numbered[at] != waiting]] = True
            failed[own[filled[slot] != own]] = True
            # States that did not fit give back what they took.
            again = failed[own]
            given = at[failed[waiting] & (numbered[at] == waiting)]
            numbered[given] = -1
            filled[slot[again & (filled[slot] == own)]] = -1
            left = left[again]
    return place


class Languages:
    """The automata of all languages in one table, and the parse of many texts at once.

    The table has room for twice the moves there are, however many characters a
    language has. The move of a state for a character is at the sum of both; its upper
    half names the state it belongs to, its lower half the next one.
    """

    def __init__(self, texts: tuple[tuple[str, str], ...]) -> None:
        self.names = [name for name, _ in texts]
        letters = sorted(set("".join(text for _, text in texts)))
        codes = {c: i + 1 for i, c in enumerate(letters)}
        state, char, to, starts, n_states = [], [], [], [], 0
        for _, text in texts:
            moves = _automaton(text, codes)
            sizes = [len(out) for out in moves]
            state.append(np.repeat(np.arange(len(moves)), sizes) + n_states)
            char.append(np.fromiter((c for out in moves for c in out), np.int64, sum(sizes)))
            to.append(np.fromiter((t for out in moves for t in out.values()), np.int64, sum(sizes)) + n_states)
            starts.append(n_states + 1)
            n_states += len(moves)
        state, char, to = map(np.concatenate, (state, char, to))
        size = 2 * len(state) + len(codes) + 1
        place = _places(state, char, n_states, size)
        self.moves = np.full(size + len(codes) + 1, -1)
        self.moves[place[state] + char] = place[state] << 32 | place[to]
        # Nothing goes on from here: before a text, and after a character that the language
        # never uses, which is a phrase of its own.
        self.nowhere = size
        self.first = np.full((len(texts), len(codes) + 1), size)
        for own, start in zip(self.first, starts, strict=True):
            mine = state == start
            own[char[mine]] = place[to[mine]]
        self.codes = np.zeros(0x110000, np.uint16 if len(codes) < 1 << 16 else np.int32)
        self.codes[[ord(c) for c in letters]] = range(1, len(codes) + 1)

    def _read(
        self, codes: np.ndarray, begin: np.ndarray, sizes: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that begin in each block, and the state after it, by language."""
        order = np.argsort(-sizes, kind="stable")
        begin, state = begin[order], state[:, order]
        begun = np.zeros(state.shape, np.int64)
        for i, n in enumerate(np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")):
            c, now = codes[begin[:n] + i], state[:, :n]
            move = self.moves[now + c]
            over = move >> 32 != now
            begun[:, :n] += over
            # The character opens the next phrase.
            state[:, :n] = np.where(over, self.first[:, c], move & 0xFFFFFFFF)
        back = np.argsort(order)
        return begun[:, back], state[:, back]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per character of each text, by language."""
        codes = self.codes[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        sizes = np.array([len(t) for t in texts])
        n_blocks = -(-sizes // BLOCK_CHARS)
        doc = np.repeat(np.arange(len(texts)), n_blocks)
        within = np.arange(len(doc)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
        begin = (np.cumsum(sizes) - sizes)[doc] + within * BLOCK_CHARS
        length = np.minimum(sizes[doc] - within * BLOCK_CHARS, BLOCK_CHARS)
        entry = np.full((len(self.names), len(doc)), self.nowhere)
        later = np.flatnonzero(within)
        lead = np.full(len(later), LEAD_CHARS)
        _, entry[:, later] = self._read(codes, begin[later] - LEAD_CHARS, lead, entry[:, later])
        begun, after, todo = np.zeros_like(entry), np.zeros_like(entry), np.arange(len(doc))
        while len(todo):
            begun[:, todo], after[:, todo] = self._read(codes, begin[todo], length[todo], entry[:, todo])
            wrong = np.zeros(len(doc), bool)
            wrong[later] = (after[:, later - 1] != entry[:, later]).any(0)
            # The state before a wrong block may still change, so the block after it waits.
            todo = np.flatnonzero(wrong & ~np.r_[False, wrong[:-1]])
            entry[:, todo] = after[:, todo - 1]
        return np.array([np.bincount(doc, own, len(texts)) for own in begun]) / sizes


def learn(
    labelled: DataFrame, *, text: str = "text", lang: str = "lang", passages: int = 300, passage_chars: int = 160
) -> tuple[tuple[str, str], ...]:
    """(language, sample text) for each language of the labelled rows.

    A sample has up to ``passages`` passages of ``passage_chars`` characters, from
    the middle of texts spread evenly over the rows. Null labels and texts without a
    letter teach nothing.
    """
    middle = F.greatest(F.lit(1), ((F.length(text) - passage_chars) / 2).cast("int"))
    found = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"),
        F.substring(F.col(text), middle, F.lit(passage_chars)).alias("passage"),
        F.xxhash64(text).alias("spread"),
    )
    # First within parts of a language, so that no task gets rows from all over the table.
    for keys in (("lang", F.pmod("spread", F.lit(SAMPLE_PARTS))), ("lang",)):
        spread = Window.partitionBy(*keys).orderBy("spread", "passage")
        found = found.withColumn("n", F.row_number().over(spread)).where(F.col("n") <= passages)
    texts: dict[str, list[str]] = {}
    for row in sorted(found.collect(), key=lambda r: (r.lang, r.n)):
        texts.setdefault(row.lang, []).append(_letters(row.passage))
    return tuple((name, " ".join(parts)) for name, parts in texts.items())


def identify(
    docs: DataFrame,
    learned: tuple[tuple[str, str], ...],
    text: str = "text",
    *,
    lang_pred: str = "lang_pred",
    score: str = "score",
) -> DataFrame:
    """All columns of ``docs``, then the predicted language and its score.

    The score is how far the next best language is behind, as a share of its phrases
    (1 if only one is known). A null text or one without a letter is ``und`` with score
    0, as is any text if no language was learned. Equally good languages: the first by
    name, with score 0. Columns that already have the names of the new ones are replaced.
    """
    columns = [c for c in docs.columns if c not in (lang_pred, score)]
    position = columns.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, position):
            texts = [_letters(t or "") for t in batch.column(position).to_pylist()]
            named, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            known = np.array([i for i, t in enumerate(texts) if t], int)
            if learned and len(known):
                languages = kept_for_stage(Languages, learned)
                phrases = languages.phrases([texts[i] for i in known])
                named[known] = np.array(languages.names, object)[phrases.argmin(0)]
                ranked = np.sort(phrases, 0)
                scores[known] = 1 - ranked[0] / ranked[1] if len(ranked) > 1 else 1.0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(named, pa.string()), pa.array(scores, pa.float64())],
                [*columns, lang_pred, score],
            )

    own = docs.select(*columns)
    added = [StructField(lang_pred, StringType()), StructField(score, DoubleType())]
    schema = StructType([*own.schema, *added])
    return own.mapInArrow(predict, schema)


def held_out(doc_id: str) -> Column:
    """A fixed third of the documents, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predicted_languages(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for every row.

    Learns from the labelled documents that aren't held out.
    """
    learned = learn(docs.where(~held_out(doc_id)), text=text, lang=lang)
    rows = docs.select(F.col(doc_id).alias("doc_id"), held_out(doc_id).alias("held_out"), F.col(text).alias("text"))
    return identify(rows, learned).drop("text")
