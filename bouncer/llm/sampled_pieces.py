"""Sampled SentencePiece segmentations: forward filtering, backward sampling over the piece lattice.

A text is a lattice of vocabulary pieces. A segmentation is drawn with a
probability in proportion to the product of its pieces' weights: the forward
pass sums the weights of all ways to reach each position, the backward pass
draws pieces from the end by those sums. No piece of the vocabulary reaches
over the space before a word, so words are independent, and each distinct
word needs one forward pass for all its occurrences in a batch. Words that come
up in one batch after another keep their sums.

Draws come from a counter hashed with the row's key, so a row gets the same
segmentation in every run, whatever batch or task it falls into. Decoding any
segmentation gives back the text, byte for byte: characters without a piece
become byte pieces.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator
from copy import copy
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncer.llm.text import table

SPACE = "▁"
# A word with the spaces before it, or spaces at the end.
SEGMENT = re.compile(r" *[^ ]+| +")
# Weight of a character without a piece of its own, against that of the rarest piece.
FALLBACK = 1e-6
CODE_BITS = 21
SLOT_BITS = 19


@dataclass(frozen=True)
class Vocabulary:
    """A trie of the pieces, as keys (node and next character) with the node each leads to.

    The keys are sorted by a hash; ``slots`` holds where those of each hash begin,
    of which there are ``longest`` at most.

    ``piece`` and ``log_weight`` are those of the piece that ends at a node
    (-1 if none does), ``content`` the bytes that each id stands for. ``first``
    holds the node of each first character by its code, 0 if no piece begins with it.
    """

    steps: np.ndarray
    nodes: np.ndarray
    slots: np.ndarray
    longest: int
    first: np.ndarray
    piece: np.ndarray
    log_weight: np.ndarray
    byte_ids: np.ndarray
    content: list[bytes]

    def follow(self, node: np.ndarray, character: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each node has a next one by the character, and the nodes of those that do."""
        key = node << CODE_BITS | character
        at = self.slots[_slot(key)]
        for _ in range(self.longest - 1):
            at += self.steps[at] != key
        on = self.steps[at] == key
        return on, self.nodes[at[on]]


def _slot(key: np.ndarray) -> np.ndarray:
    return (key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def load_vocabulary(model_file: str, sharpness: float = 1.0) -> Vocabulary:
    """Reads a SentencePiece model with byte fallback.

    Its pieces are ranked; a piece of rank r weighs (r + 1) ** -``sharpness``
    over the sum of all: the higher the sharpness, the fewer and commoner the
    pieces of a sample. Pieces without a rank weigh as much as the last one.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ranked = sorted((i for i in plain if model.get_score(i) > -1e8), key=lambda i: -model.get_score(i))
    rank = {i: r for r, i in enumerate(ranked)}
    total = sum((r + 1) ** -sharpness for r in range(len(ranked)))
    content, byte_ids = [b""] * len(ids), np.zeros(256, dtype=np.int32)
    children: dict[int, int] = {}
    piece, weight = [-1], [0.0]
    for i in plain:
        content[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
        node = 0
        for c in model.id_to_piece(i):
            key = node << CODE_BITS | ord(c)
            if key not in children:
                children[key] = len(piece)
                piece.append(-1)
                weight.append(0.0)
            node = children[key]
        piece[node], weight[node] = i, math.log((rank.get(i, len(ranked)) + 1) ** -sharpness / total)
    for i in ids:
        if model.is_byte(i):
            byte = int(model.id_to_piece(i)[3:5], 16)
            byte_ids[byte], content[i] = i, bytes([byte])
    steps, nodes = np.array(list(children)), np.array(list(children.values()))
    begins = steps < 1 << CODE_BITS
    first = np.zeros(steps[begins].max() + 2, dtype=np.int64)
    first[steps[begins]] = nodes[begins]
    order = np.argsort(_slot(steps))
    sizes = np.bincount(_slot(steps), minlength=1 << SLOT_BITS)
    # A search may go on behind the last key.
    steps = np.concatenate([steps[order], np.full(sizes.max(), -1)])
    return Vocabulary(steps, nodes[order], np.cumsum(sizes) - sizes, int(sizes.max()), first, np.array(piece, dtype=np.int32), np.array(weight), byte_ids, content)


class Lattices:
    """The lattices of some distinct words, with forward sums.

    A state is a position after a character of a word. Its choices are the
    pieces that can end there, each with the state before it (-1 at the start
    of a word) and the cumulated probability of drawing it.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[str]):
        lengths = np.array([len(w) for w in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        # The vocabulary writes a space as SPACE; that character itself has no piece.
        seen = np.where(codes == ord(" "), ord(SPACE), np.where(codes == ord(SPACE), (1 << CODE_BITS) - 1, codes))
        self.last = np.cumsum(lengths) - 1
        ends = np.repeat(self.last, lengths)
        begin = np.repeat(self.last + 1 - lengths, lengths)

        # Walk the trie from every position at once.
        node, hits = vocabulary.first[np.minimum(seen, len(vocabulary.first) - 1)], []
        start = np.flatnonzero(node)
        node = node[start]
        single = np.zeros(len(codes), dtype=bool)
        size = 0
        while True:
            found = vocabulary.piece[node] >= 0
            hits.append((start[found], start[found] + size, vocabulary.piece[node[found]], vocabulary.log_weight[node[found]]))
            if size == 0:
                single[start[found]] = True
            size += 1
            more = start + size <= ends[start]
            start, node = start[more], node[more]
            if not len(start):
                break
            on, node = vocabulary.follow(node, seen[start + size])
            start = start[on]
        bare = np.flatnonzero(~single)
        low = vocabulary.log_weight.min() + math.log(FALLBACK)
        hits.append((bare, bare, (-1 - codes[bare]).astype(np.int32), np.full(len(bare), low)))
        first, end, piece, weight = (np.concatenate(x) for x in zip(*hits, strict=True))
        del hits

        # Forward: states in order of their place in the word, choices of a state side by side.
        order = np.argsort(((end - begin[end]) * len(codes) + end) * size + (size - 1 - (end - first)))
        first, end, self.piece, weight = first[order], end[order], piece[order], weight[order]
        self.before = np.where(first == begin[first], -1, first - 1)
        groups = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])
        sizes = np.diff(np.r_[groups, len(end)])
        self.low, self.high = np.empty(len(codes), dtype=np.int64), np.empty(len(codes), dtype=np.int64)
        self.low[end[groups]], self.high[end[groups]] = groups, groups + sizes - 1
        sums = np.zeros(len(codes) + 1)  # the last one, which -1 finds, is the start of a word
        score = np.empty(len(end))
        place = (end - begin[end])[groups]
        levels = np.r_[np.flatnonzero(np.r_[True, place[1:] != place[:-1]]), len(groups)]
        for a, b in zip(levels[:-1], levels[1:], strict=True):
            i, j = groups[a], groups[b] if b < len(groups) else len(end)
            paths = sums[self.before[i:j]] + weight[i:j]
            most = np.maximum.reduceat(paths, groups[a:b] - i)
            share = np.exp(paths - np.repeat(most, sizes[a:b]))
            total = np.add.reduceat(share, groups[a:b] - i)
            sums[end[groups[a:b]]] = most + np.log(total)
            score[i:j] = share / np.repeat(total, sizes[a:b])
        # Cumulated choice by choice, so a word's numbers don't depend on the words around it.
        self.chance = score
        rank = np.arange(len(end)) - np.repeat(groups, sizes)
        by_rank = np.argsort(rank.astype(np.uint16), kind="stable")  # a state has at most as many choices as a piece has characters
        cuts = np.cumsum(np.bincount(rank))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            self.chance[by_rank[a:b]] += self.chance[by_rank[a:b] - 1]

    def followed_by(self, other: Lattices) -> Lattices:
        """The lattices of both, those of ``other`` after these."""
        both, states, choices = copy(self), len(self.low), len(self.piece)
        both.last = np.concatenate([self.last, other.last + states])
        both.low = np.concatenate([self.low, other.low + choices])
        both.high = np.concatenate([self.high, other.high + choices])
        both.before = np.concatenate([self.before, np.where(other.before < 0, -1, other.before + states)])
        both.piece = np.concatenate([self.piece, other.piece])
        both.chance = np.concatenate([self.chance, other.chance])
        return both

    def draw(self, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all words in order, and how many each has. ``keys``: a random 64-bit number for each word."""
        counts, steps, active, step = np.zeros(len(words), dtype=np.int64), [], np.arange(len(words)), 0
        states = self.last[words]
        while len(active):
            chance = (_mix(keys[active] + np.uint64(step)) >> np.uint64(12)).astype(np.float64) / 2.0**52
            drawn, last = self.low[states], self.high[states]
            on = np.flatnonzero((self.chance[drawn] <= chance) & (drawn < last))
            while len(on):
                drawn[on] += 1
                on = on[(self.chance[drawn[on]] <= chance[on]) & (drawn[on] < last[on])]
            steps.append((active, self.piece[drawn]))
            counts[active] += 1
            states = self.before[drawn]
            active, states, step = active[states >= 0], states[states >= 0], step + 1
        ends = np.cumsum(counts)
        out = np.empty(ends[-1] if len(ends) else 0, dtype=np.int32)
        for back, (at, drawn) in enumerate(steps, 1):
            out[ends[at] - back] = drawn
        return out, counts


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number (the finaliser of SplitMix64)."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class KnownWords:
    """Keeps the lattices of words that come up in two batches in a row, of about ``room`` characters in all."""

    LONGEST = 50

    def __init__(self, vocabulary: Vocabulary, room: int = 200_000):
        self.vocabulary, self.room = vocabulary, room
        self.places: dict[str, int] = {}
        self.lattices: Lattices | None = None
        self.previous: set[str] = set()

    def find(self, words: Iterable[str]) -> tuple[Lattices, dict[str, int]]:
        """Lattices that hold all of these distinct words, and the place of each."""
        new = [w for w in words if w not in self.places]
        if self.room > 0:
            again = [w for w in new if len(w) <= self.LONGEST and w in self.previous]
            if again:
                self.lattices, self.places = self._with(again)
                self.room -= sum(map(len, again))
                new = [w for w in new if w not in self.places]
            self.previous = set(new) if self.room > 0 else set()
        return self._with(new)

    def _with(self, new: list[str]) -> tuple[Lattices, dict[str, int]]:
        if not new:
            return self.lattices, self.places
        lattices = Lattices(self.vocabulary, new)
        places = self.places | {w: i for i, w in enumerate(new, len(self.places))}
        return self.lattices.followed_by(lattices) if self.lattices else lattices, places


def encode_batch(vocabulary: Vocabulary, texts: list[str | None], keys: np.ndarray, known: KnownWords | None = None) -> list[np.ndarray]:
    """Sampled piece ids of each text; an empty text has none. ``known`` saves work over several batches."""
    found = [SEGMENT.findall(" " + text) if text else [] for text in texts]
    counts = np.array([*map(len, found)])
    joined = list(chain.from_iterable(found))
    if not joined:
        return [np.empty(0, dtype=np.int32) for _ in texts]
    lattices, places = (known or KnownWords(vocabulary)).find(dict.fromkeys(joined))
    words = np.fromiter(map(places.__getitem__, joined), dtype=np.int64, count=len(joined))
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    seeds = _mix(np.repeat(_mix(keys), counts) + place.astype(np.uint64))
    pieces, lengths = lattices.draw(words, seeds)
    stops = np.r_[0, np.cumsum(lengths)][np.cumsum(counts)]
    return [_with_bytes(vocabulary, p) for p in np.split(pieces, stops[:-1])]


def _with_bytes(vocabulary: Vocabulary, pieces: np.ndarray) -> np.ndarray:
    """Replaces each character without a piece, written as -1 minus its code, by the pieces of its bytes."""
    bare = np.flatnonzero(pieces < 0)
    if not len(bare):
        return pieces
    code = -1 - pieces[bare]
    if (code < 128).all():
        pieces = pieces.copy()
        pieces[bare] = vocabulary.byte_ids[code]
        return pieces
    parts, done = [], 0
    for at, c in zip(bare.tolist(), code.tolist(), strict=True):
        parts += [pieces[done:at], vocabulary.byte_ids[list(chr(c).encode())]]
        done = at + 1
    return np.concatenate([*parts, pieces[done:]])


def decode(vocabulary: Vocabulary, pieces: np.ndarray) -> str:
    """The text of any segmentation that ``encode_batch`` gives."""
    return b"".join(map(vocabulary.content.__getitem__, pieces.tolist())).decode()[1:]


def _chunks(batch: pa.RecordBatch, size: int = 150_000) -> Iterator[pa.RecordBatch]:
    """Slices of about so many bytes of text; the lattices of one slice are in memory at a time."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def sample_pieces(docs: DataFrame, model_file: str, seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """``docs`` with piece_ids, and lossless: whether decoding them gives the text back.

    The row's key is its ``doc_id``; rows that share one, and rows without
    one, draw the same numbers. NULL text has no pieces and counts as empty.
    A column of ``docs`` named like a new one is replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file, sharpness))
    kept = [c for c in docs.columns if c not in ("piece_ids", "lossless")]
    rows = docs.select(*kept, F.xxhash64(F.lit(seed), "doc_id").alias("__key"))
    schema = docs.select(*kept).withColumn("piece_ids", F.array(F.lit(0))).withColumn("lossless", F.lit(True)).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownWords(vocabulary.value)
        for batch in batches:
            for part in _chunks(batch):
                texts = part.column("text").to_pylist()
                found = encode_batch(vocabulary.value, texts, part.column("__key").to_numpy().astype(np.uint64), known)
                same = [decode(vocabulary.value, p) == (t or "") for p, t in zip(found, texts, strict=True)]
                offsets = np.concatenate([[0], np.cumsum([len(p) for p in found])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), ids, pa.array(same)], [*kept, "piece_ids", "lossless"])

    return rows.mapInArrow(encode, schema)


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """doc_id, piece_ids, n_pieces and lossless of every document.

    Without a ``model_file``, the one in the folder TOKENIZER_DIR is used.
    """
    found = sample_pieces(table(spark, folder, "documents").select("doc_id", "text"), model_file or default_model())
    return found.select("doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"), "lossless")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
