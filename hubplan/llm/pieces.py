"""SentencePiece encoding and decoding: the best unigram segmentation over a double-array trie.

A space becomes part of the piece that follows it, as the marker U+2581 in the vocabulary, and one is
put before the text. Characters without a piece are written as their UTF-8 bytes, U+2581 itself
included, so decoding restores every text exactly.

No piece has a space after another character, so a text falls apart into units, each of spaces and
what follows them, whose best segmentations don't depend on each other. Each distinct unit of a batch
is segmented once, and all units of a batch advance through the trie and the Viterbi recurrence together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubplan.llm.arrow_text import slices, text_bytes
from hubplan.session import ship_package

MARKER = "▁"
#: How much less likely than the rarest piece an unknown character is, as a logarithm.
UNKNOWN_PENALTY = 10.0
BATCH_BYTES = 1 << 21
#: Units whose segmentation a task remembers; beyond that it starts to remember anew.
REMEMBERED_UNITS = 400_000


@dataclass
class Vocabulary:
    """Pieces by id with their log scores; None stands for ids that no text yields. byte_ids[b] is the piece of byte b."""

    pieces: list[bytes | None]
    scores: np.ndarray
    byte_ids: np.ndarray


def read_vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model with byte fallback.

    Models made by pair merging store minus the rank of a piece as its score, which is no
    log-probability; such ranks r become -log(r + 2), after Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    byte_ids = np.full(256, -1)
    for i in ids:
        if model.is_byte(i):
            byte_ids[int(model.id_to_piece(i)[1:-1], 16)] = i
    if (byte_ids < 0).any():
        raise ValueError("the model has no byte fallback")
    ordinary = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids]
    scores = np.array([model.get_score(i) for i in ids])
    ranks = -scores[ordinary]
    if len(ranks) > 2 and (np.diff(ranks) == 1).all():
        scores = np.where(ordinary, -np.log(np.maximum(-scores, 0) + 2), scores)
    return Vocabulary([model.id_to_piece(i).replace(MARKER, " ").encode() if o else None for i, o in zip(ids, ordinary, strict=True)], scores, byte_ids)


def default_model() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Trie:
    """Double-array trie over bytes: from state s, byte b leads to t = base[s] + b if check[t] == s. Piece id by state, else -1."""

    def __init__(self, vocabulary: Vocabulary):
        root: dict = {}
        for i, piece in enumerate(vocabulary.pieces):
            if piece:
                if b" " in piece.lstrip(b" "):
                    raise ValueError("a piece has a space after another character")
                node = root
                for b in piece:
                    node = node.setdefault(b, {})
                node[-1] = i
        size = 1024
        self.base, self.check, self.piece = (np.full(size, v, np.int32) for v in (0, -1, -1))
        # where the search for room begins, for states with one way on and with more; a long search moves it
        self.check[0], free, queue = 0, [1, 1], [(0, root)]
        taken = bytearray(size)
        taken[0] = 1
        for state, node in queue:
            self.piece[state] = node.pop(-1, -1)
            if not node:
                self.base[state] = 0
                continue
            codes = sorted(node)
            tries, at = 0, free[len(codes) > 1]
            while taken[at] or any(taken[at - codes[0] + c] for c in codes) or at <= codes[0]:
                tries, at = tries + 1, at + 1
            if tries > 20 or len(codes) == 1:
                free[len(codes) > 1] = at
            base = at - codes[0]
            self.base[state] = base
            while at + 1024 > len(taken):
                taken += bytes(len(taken))
                self.base, self.check, self.piece = (np.concatenate((a, np.full(len(a), v, np.int32))) for a, v in (
                    (self.base, 0), (self.check, -1), (self.piece, -1)))
            for c in codes:
                taken[base + c], self.check[base + c] = 1, state
                queue.append((base + c, node[c]))

    def matches(self, data: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece at every place of the data that ends by last[start]."""
        start, state, depth, found = np.arange(len(data)), np.zeros(len(data), np.int32), 0, []
        while len(start):
            to = self.base[state] + data[start + depth]
            stay = (self.check[to] == state) & (self.base[state] > 0)
            start, state, depth = start[stay], to[stay], depth + 1
            ends = self.piece[state] >= 0
            found.append((start[ends], np.full(ends.sum(), depth), self.piece[state[ends]]))
            more = start + depth < last[start]
            start, state = start[more], state[more]
        start, length, piece = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 3
        return start, start + length, piece


class Encoder:
    def __init__(self, vocabulary: Vocabulary, trie: Trie | None = None):
        self.vocabulary, self.trie = vocabulary, trie or Trie(vocabulary)
        known = [s for s, p in zip(vocabulary.scores, vocabulary.pieces, strict=True) if p]
        self.unknown = min(known, default=0.0) - UNKNOWN_PENALTY
        named = [p if p is not None else b"" for p in vocabulary.pieces]
        for b, i in enumerate(vocabulary.byte_ids):
            named[i] = bytes([b])
        self.text = np.frombuffer(b"".join(named), np.uint8)
        self.text_at = np.concatenate(([0], np.cumsum([len(n) for n in named])))
        self._forget()

    def _forget(self) -> None:
        self.remembered: dict[bytes, int] = {}
        self.ids, self.ids_at = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; null gives null, an empty text an empty list."""
        spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = text_bytes(spaced)
        opens = data == 32
        opens[1:] &= data[:-1] != 32
        opens[offsets[:-1][np.diff(offsets) > 0]] = True
        first = np.flatnonzero(opens)
        bounds = pa.py_buffer(np.append(first, len(data)).astype(np.int64))
        units = pa.Array.from_buffers(pa.large_binary(), len(first), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        if len(self.remembered) > REMEMBERED_UNITS:
            self._forget()
        known, distinct = self.remembered, units.dictionary.to_pylist()
        new = [u for u in distinct if u not in known]
        ids, at = self._segment(*text_bytes(pa.array(new, pa.large_binary())))
        known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
        self.ids, self.ids_at = np.concatenate((self.ids, ids)), np.concatenate((self.ids_at, self.ids_at[-1] + at[1:]))
        which = np.array([known[u] for u in distinct], np.int64)[units.indices.to_numpy()]
        flat, counts = _runs(self.ids, self.ids_at, which)
        rows = np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(first, offsets)]
        return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(flat, pa.int32()), mask=texts.is_null())

    def _segment(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best segmentation of each unit, and where each unit's ids begin."""
        unit = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        start, end, piece = self.trie.matches(data, offsets[1:][unit])
        # characters that are no piece by themselves can be written as bytes
        head = np.flatnonzero((data & 0xC0) != 0x80)
        tail = np.append(head[1:], len(data))[:len(head)]
        width = np.zeros(len(data), np.int64)
        width[head] = tail - head
        single = np.zeros(len(data), bool)
        single[start[end - start == width[start]]] = True
        bare = head[~single[head]]
        start, end = np.concatenate((start, bare)), np.concatenate((end, bare + width[bare]))
        score = np.concatenate((self.vocabulary.scores[piece], np.full(len(bare), self.unknown)))
        piece = np.concatenate((piece, np.full(len(bare), -1)))
        # best score of reaching each place, by distance from the unit's start; units have own places for their ends
        begin = offsets[:-1][unit]
        own_start, own_end = start + unit[start], end + unit[start]
        distance = end - begin[start]
        order = np.lexsort((own_end, distance))
        best = np.full(len(data) + len(offsets), -np.inf)
        best[offsets[:-1] + np.arange(len(offsets) - 1)] = 0
        back = np.full(len(best), -1)
        cuts = np.append(np.flatnonzero(np.diff(distance[order], prepend=-1)), len(order))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            edge = order[a:b]
            total = best[own_start[edge]] + score[edge]
            to = own_end[edge]
            firsts = np.flatnonzero(np.diff(to, prepend=-1))
            top = np.maximum.reduceat(total, firsts)
            wins = np.flatnonzero(total == np.repeat(top, np.diff(np.append(firsts, len(to)))))
            best[to[firsts]] = top
            back[to[wins]] = edge[wins]
        at, chosen = offsets[1:] + np.arange(len(offsets) - 1), []
        while len(at):
            edge = back[at]
            edge = edge[edge >= 0]
            chosen.append(edge)
            at = own_start[edge]
        path = np.sort(np.concatenate(chosen)) if chosen else np.zeros(0, int)
        path = path[np.argsort(start[path], kind="stable")]
        counts = np.where(piece[path] < 0, end[path] - start[path], 1)
        ids = np.repeat(piece[path], counts)
        place = np.repeat(start[path] - np.cumsum(counts) + counts, counts) + np.arange(len(ids))
        ids[ids < 0] = self.vocabulary.byte_ids[data[place[ids < 0]]]
        of_unit = np.bincount(unit[start[path]], weights=counts, minlength=len(offsets) - 1).astype(np.int64)
        return ids, np.concatenate(([0], np.cumsum(of_unit)))

    def decode(self, ids: pa.Array) -> list[str | None]:
        """Texts of lists of ids; ids without text add nothing, bytes that are no UTF-8 become U+FFFD."""
        counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        data, lengths = _runs(self.text, self.text_at, ids.flatten().to_numpy(zero_copy_only=False))
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))]
        data = data.tobytes()
        return [data[a + 1:b].decode("utf-8", "replace") if v else None
                for a, b, v in zip(ends[:-1].tolist(), ends[1:].tolist(), ids.is_valid().to_pylist(), strict=True)]


def _runs(values: np.ndarray, at: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """values[at[w]:at[w + 1]] for each w, one after another, and the length of each."""
    counts = at[which + 1] - at[which]
    return values[np.repeat(at[which] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())], counts


def encode(documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """The rows with a column of piece ids added, in place of any column of that name."""
    return _mapped(documents, vocabulary, text_col, ids_col, "array<int>", lambda e, column: e.encode(column.cast(pa.string())))


def decode(documents: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """The rows with the text of their piece ids added, in place of any column of that name."""
    return _mapped(documents, vocabulary, ids_col, text_col, "string", lambda e, column: pa.array(e.decode(column), pa.string()))


def _mapped(rows: DataFrame, vocabulary: Vocabulary, source: str, target: str, kind: str, convert) -> DataFrame:
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((vocabulary, Trie(vocabulary)))
    kept = [c for c in rows.columns if c != target]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*shared.value)
        cut = slices(batches, source, BATCH_BYTES) if kind != "string" else (b.slice(a, 500) for b in batches for a in range(0, b.num_rows, 500))
        for batch in cut:
            yield pa.record_batch([*[batch.column(c) for c in kept], convert(encoder, batch.column(source))], [*kept, target])

    schema = rows.select(*[F.col(f"`{c}`") for c in kept]).withColumn(target, F.lit(None).cast(kind)).schema
    return rows.mapInArrow(run, schema)
