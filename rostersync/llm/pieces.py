"""Sampled SentencePiece segmentations, and their decoding.

A text can be cut into pieces in many ways; all of them form a lattice in which
a segmentation's chance is the product of its pieces' weights.  Sampling
without replacement is a search: every set of segmentations has a perturbed
score (a Gumbel variable located at the set's log probability), and the search
always opens the set with the highest one.  Opening yields that set's best
segmentation and splits what is left by the first piece that differs; the
remains get scores below the one just seen.  The first k segmentations found
are a sample of k different ones, and the next score, the threshold, tells how
likely each was to be included.

No piece reaches across a word boundary, so lattice probabilities are computed
in numpy once for each distinct beginning of a word, and kept for the texts that
follow.  Random numbers are hashes of the row's key and the place in its text:
the same row gets the same sample however the rows are dealt.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import Rows, map_batches
from .hashing import mix

_STEP = np.uint64(0x100000001B3)
_TABLE_BITS = 22
TEXT_AT_ONCE = 1_500_000  # bytes whose words are worked out together
_BUILT_AT_ONCE = 200_000  # bytes of new words
_KEPT = 600_000  # beginnings of words whose lattices stay for the texts to come
_IS_ONE, _ENDS_ONE = np.uint8(1), np.uint8(2)  # marks of a hash: that of a piece, that of the end of a longer one


def _uniform(key: np.ndarray) -> np.ndarray:
    """A number over 0 and under 1 for every 64-bit key."""
    return ((mix(key) >> np.uint64(12)).astype(float) + 0.5) / 2.0**52


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a model as text, their ids and log weights, and the ids of the 256 byte pieces."""

    pieces: list[str]
    ids: np.ndarray
    weights: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Reads a model file.  Merge ranks (whole scores) become weights by Zipf's law; other scores are log weights."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = np.array([i for i in range(model.get_piece_size()) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))])
        scores = np.array([model.get_score(int(i)) for i in ids])
        if (scores == np.round(scores)).all():
            scores = -np.log(2 + np.minimum(-scores, len(ids)))
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        return cls([model.id_to_piece(int(i)).replace("▁", " ") for i in ids], ids.astype(np.int32), scores, byte_ids.astype(np.int32))

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation, without the blank that encoding puts before it."""
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0]

    def decode_all(self, ids: pa.ListArray) -> list[str | None]:
        """The texts of many segmentations; that of null is null."""
        texts = self._bytes().take(ids.flatten())
        if texts.null_count:
            raise KeyError("an id that stands for no text")
        ends = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_numpy()])
        _, offsets, data = texts.buffers()
        at, data = np.frombuffer(offsets, dtype=np.int32)[ends].tolist(), data.to_pybytes() if data else b""
        return [data[a + 1:b].decode("utf-8", "replace") if valid else None
                for a, b, valid in zip(at, at[1:], ids.is_valid().to_pylist())]

    def _bytes(self) -> pa.BinaryArray:
        if "texts" not in self.__dict__:
            texts = [None] * (1 + int(max(self.ids.max(), self.byte_ids.max())))
            for i, text in [*zip(self.byte_ids, (bytes([b]) for b in range(256))), *zip(self.ids, map(str.encode, self.pieces))]:
                texts[i] = text
            self.__dict__["texts"] = pa.array(texts, pa.binary())
        return self.__dict__["texts"]


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)


class _Pieces:
    """Finds pieces by the hash of their characters, and keeps the words that were cut into them."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.longest = max(map(len, vocabulary.pieces))
        size = np.array([len(p) for p in vocabulary.pieces])
        ends, codes = np.cumsum(size), _codes("".join(vocabulary.pieces))
        keys, power = np.zeros(len(size), dtype=np.uint64), np.ones(1, dtype=np.uint64)
        self.known = np.zeros(1 << _TABLE_BITS, dtype=np.uint8)
        for k in range(self.longest):  # hashes grow from the last character to the first
            longer = np.flatnonzero(size > k)
            self.known[self._slot(keys[longer])] |= _ENDS_ONE
            keys[longer] += (codes[ends[longer] - 1 - k] + np.uint64(1)) * power
            power = power * _STEP
        self.known[self._slot(keys)] |= _IS_ONE
        order = np.argsort(keys)
        self.vocabulary, self.keys, self.order = vocabulary, keys[order], order
        self.byte_weight = float(vocabulary.weights.min())
        self.words = _Words(self)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which keys are pieces, the numbers of those, and which keys may be the end of a longer piece."""
        known = self.known[self._slot(keys)]
        maybe = np.flatnonzero(known & _IS_ONE)
        wanted = keys[maybe]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        real = self.keys[at] == wanted
        return maybe[real], self.order[at[real]], np.flatnonzero(known & _ENDS_ONE)


class _Lattice:
    """All cuts of many words at once.

    Nodes are the different beginnings of words, shorter ones first; node 0 is
    the empty one.  Words that begin alike share nodes, as the ways to cut a
    beginning do not depend on what follows.  Edges are pieces, sorted by the
    node they end at; ``log_chance`` is the log of an edge's share among those,
    once everything before it is summed up, and ``running`` the share of an edge
    and those before it, without end for a node's last one.  ``last`` has the
    node of each whole word.
    """

    def __init__(self, words: pa.StringArray, pieces: _Pieces) -> None:
        """``words`` are sorted and differ."""
        parent, letter, levels = self._beginnings(words)
        nodes = len(parent)
        # Pieces are looked up from their last character back to the first.
        target, up = np.arange(1, nodes), np.arange(1, nodes)
        key, power, found = np.zeros(nodes - 1, np.uint64), np.ones(1, np.uint64), []
        alone = np.ones(nodes, dtype=bool)
        alone[0] = False
        for size in range(1, pieces.longest + 1):
            key = key + (letter[up] + np.uint64(1)) * power
            power, up = power * _STEP, parent[up]
            at, number, longer = pieces.find(key)
            found.append((up[at], target[at], pieces.vocabulary.ids[number], pieces.vocabulary.weights[number]))
            if size == 1:
                alone[target[at]] = False
            longer = longer[up[longer] > 0]
            target, up, key = target[longer], up[longer], key[longer]
        rare = np.flatnonzero(alone)  # characters that are no piece are spelt in bytes
        code = letter[rare].astype(np.int32)
        width = 1 + (code > 0x7F).astype(int) + (code > 0x7FF) + (code > 0xFFFF)
        found.append((parent[rare], rare, -1 - code, width * pieces.byte_weight))
        self.degree = sum(np.bincount(f[1], minlength=nodes) for f in found).astype(np.int32)
        self.begins = np.concatenate([[0], np.cumsum(self.degree)])
        edges, free = int(self.begins[-1]), self.begins[:-1].copy()
        self.source, self.piece, weight = np.zeros(edges, np.int32), np.zeros(edges, np.int32), np.zeros(edges)
        for source, target, piece, own in found:
            at = free[target]
            self.source[at], self.piece[at], weight[at] = source, piece, own
            free[target] += 1
        del found
        # Sum up from the left: all beginnings of one character together, then all of two, and so on.
        total = np.zeros(nodes)
        for a, b in pairwise(levels):
            begin, end = self.begins[a], self.begins[b]
            value, at = total[self.source[begin:end]] + weight[begin:end], self.begins[a:b] - begin
            top = np.maximum.reduceat(value, at)
            total[a:b] = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, self.degree[a:b])), at))
        self.target = np.repeat(np.arange(nodes, dtype=np.int32), self.degree)
        self.log_chance = total[self.source] + weight - total[self.target]
        self.log_chance[self.begins[:-1][self.degree == 1]] = 0  # exactly, as there is no choice
        self.running = np.cumsum(np.exp(self.log_chance))
        self.running -= np.repeat(np.concatenate([[0], self.running])[self.begins[:-1]], self.degree)
        self.running[self.begins[2:] - 1] = np.inf

    def _beginnings(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The node before each node, its last character, and where the nodes of each length begin."""
        codes, sizes = _codes("".join(words.to_numpy(zero_copy_only=False))), pc.utf8_length(words).to_numpy().astype(np.int64)
        ends = np.cumsum(sizes)
        first = ends - sizes
        depth = np.arange(len(codes)) - np.repeat(first, sizes)
        # A beginning is new if it differs from that of the word before.
        beside = np.repeat(np.concatenate([[0], first[:-1]]), sizes) + depth
        differs = (codes[beside] != codes) | (depth >= np.repeat(np.concatenate([[0], sizes[:-1]]), sizes))
        so_far = np.cumsum(differs)
        new = so_far > np.repeat(so_far[first] - differs[first], sizes)
        order = np.argsort(depth.astype(np.uint16) if sizes.max() < 1 << 16 else depth, kind="stable")
        node = np.zeros(len(codes), dtype=np.int64)
        node[order] = np.cumsum(new[order])
        made = order[new[order]]
        self.last = node[ends - 1]
        return (np.concatenate([[0], np.where(depth[made] > 0, node[made - 1], 0)]), np.concatenate([codes[:1], codes[made]]),
                np.cumsum([1, *np.bincount(depth[made])]))

    def followed_by(self, others: list[_Lattice]) -> _Lattice:
        """One lattice of the words of this one and then those of ``others``."""
        parts, joined = [self, *others], object.__new__(_Lattice)
        nodes = np.cumsum([0, *[len(p.degree) - 1 for p in parts]])
        edges = np.cumsum([0, *[len(p.source) for p in parts]])
        for name in ("piece", "log_chance", "running"):
            setattr(joined, name, np.concatenate([getattr(p, name) for p in parts]))
        for name in ("last", "source", "target"):  # the empty beginning stays node 0
            setattr(joined, name, np.concatenate([(k := getattr(p, name)) + (k > 0) * k.dtype.type(n) for p, n in zip(parts, nodes)]))
        joined.degree = np.concatenate([self.degree[:1], *[p.degree[1:] for p in parts]])
        joined.begins = np.concatenate([[0], *[p.begins[1:-1] + n for p, n in zip(parts, edges)], edges[-1:]])
        return joined

    def step(self, node: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """An edge into every node, drawn by its share."""
        edge = self.begins[node]
        going = np.flatnonzero(self.running[edge] < chance)
        now, chance = edge[going], chance[going]
        while len(going):
            now += 1
            edge[going] = now
            more = np.flatnonzero(self.running[now] < chance)
            going, now, chance = going[more], now[more], chance[more]
        return edge

    def draw(self, word: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A segmentation of each of ``word`` (numbers), last piece first: the edges, and where each word's begin."""
        node, going, steps = self.last[word], np.arange(len(word)), []
        count = np.zeros(len(word), dtype=np.int64)
        while len(going):
            edge = self.step(node, _uniform(key + np.uint64(len(steps))))
            steps.append((going, edge))
            count[going] += 1
            node = self.source[edge]
            more = np.flatnonzero(node)
            node, going, key = node[more], going[more], key[more]
        begins = np.concatenate([[0], np.cumsum(count)])
        out = np.zeros(int(begins[-1]), dtype=np.int64)
        for k, (at, edge) in enumerate(steps):
            out[begins[at] + k] = edge
        return out, begins


class _Words:
    """Numbers for words, and the lattice of all that have one."""

    def __init__(self, pieces: _Pieces) -> None:
        self.pieces, self.known, self.lattice = pieces, pa.array([], pa.string()), None

    def number(self, words: pa.StringArray) -> np.ndarray:
        """The numbers of ``words``; earlier ones may change if many words are held."""
        if self.lattice and len(self.lattice.degree) > _KEPT:
            self.known, self.lattice = self.known[:0], None
        coded = words.dictionary_encode()
        numbers = pc.index_in(coded.dictionary, value_set=self.known).fill_null(-1).to_numpy().copy()
        if len(missing := np.flatnonzero(numbers < 0)):
            missing = missing[pc.sort_indices(coded.dictionary.take(pa.array(missing))).to_numpy()]
            numbers[missing] = len(self.known) + np.arange(len(missing))
            new = coded.dictionary.take(pa.array(missing))
            size = np.cumsum(pc.binary_length(new).to_numpy())
            cuts = np.unique([0, *np.searchsorted(size, np.arange(_BUILT_AT_ONCE, size[-1], _BUILT_AT_ONCE)), len(new)])
            built = [_Lattice(new[a:b], self.pieces) for a, b in pairwise(cuts.tolist())]
            self.lattice = self.lattice.followed_by(built) if self.lattice else built[0].followed_by(built[1:])
            self.known = pa.concat_arrays([self.known, new])
        return numbers[coded.indices.to_numpy()]


def _split(texts: list[str | None]) -> tuple[pa.StringArray, np.ndarray]:
    """The words of all texts, and how many each text has.

    A word has the blanks before it, and each text gets one before its first; line breaks stand alone.
    """
    encoded = [f" {t}".encode() if t else b"" for t in texts]
    data, ends = b"".join(encoded), np.cumsum([0, *map(len, encoded)])
    byte = np.frombuffer(data, dtype=np.uint8)
    line, blank = byte == ord("\n"), byte == ord(" ")
    begins = line | blank
    begins[1:] &= ~(blank[1:] & blank[:-1])
    begins[1:] |= line[:-1]
    begins[ends[:-1][np.diff(ends) > 0]] = True
    at = np.flatnonzero(begins)
    offsets = np.append(at, len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data)), np.diff(np.searchsorted(at, ends))


@dataclass
class _Set:
    """All segmentations that follow ``path`` for a while and leave it at choice ``start`` or later.

    At a choice in ``without`` they may not take the edges named there either.
    """

    path: np.ndarray
    chances: np.ndarray  # log chance of each edge in path
    words: np.ndarray  # where each word's edges begin in path
    start: int
    without: dict[int, set[int]]

    def total(self, lattice: _Lattice) -> float:
        """The chance of the whole set."""
        before = float(self.chances[:self.start].sum())
        gone = sum(np.exp(self.chances[:at].sum()) * sum(np.exp(lattice.log_chance[e]) for e in edges) for at, edges in self.without.items())
        return float(-np.exp(before) * np.expm1(self.chances[self.start:].sum()) - gone)

    def masses(self, lattice: _Lattice) -> np.ndarray:
        """The chance to leave the path at each choice from ``start`` on, up to where the rest is too small to count."""
        size = 64
        while True:
            chance = np.exp(self.chances[self.start:self.start + size])
            other = np.maximum(1 - chance, 0)
            for at, edges in self.without.items():
                if (k := at - self.start) < len(chance):
                    choices = lattice.degree[lattice.target[self.path[at]]]
                    other[k] = max(other[k] - sum(np.exp(lattice.log_chance[e]) for e in edges), 0) if choices > 1 + len(edges) else 0
            stays = np.cumprod(chance)
            other[1:] *= stays[:-1]
            if self.start + size >= len(self.path) or stays[-1] < 1e-18 * other.sum():
                return other
            size *= 2


def _numbers(keys: np.ndarray) -> list[Iterator[float]]:
    """For each key endless random numbers over 0 and under 1 that depend on it alone."""
    def some(keys: np.ndarray, begin: int) -> list:
        return _uniform(keys[..., None] ^ (np.arange(begin, begin + 16, dtype=np.uint64) << np.uint64(20))).tolist()

    def endless(key: np.uint64, first: list[float]) -> Iterator[float]:
        yield from first
        for begin in count(17, 16):
            yield from some(key, begin)
    return [endless(key, first) for key, first in zip(keys, some(keys, 1))]


def _search(lattice: _Lattice, draws: list[tuple[np.ndarray, np.ndarray]], numbers: Iterator[float]) -> list[tuple[np.ndarray, float, float]]:
    """Different segmentations of one text, as many as ``draws``: edges from the last, log probability, log inclusion chance.

    ``draws`` are independent segmentations of all its words; a set's best
    member takes from them what comes after the choice that leads into the set.
    """
    top = -np.log(-np.log(next(numbers)))
    path, begins = draws[0]
    chances = lattice.log_chance[path]
    found, heap, fresh = [(path, float(chances.sum()))], [], iter(draws[1:])

    def put(rest: _Set, below: float) -> None:
        if (total := rest.total(lattice)) > 1e-300:
            heapq.heappush(heap, (np.log(np.exp(-below) - np.log(next(numbers)) / total), len(heap), id(rest), rest))
    put(_Set(path, chances, begins, 0, {}), top)
    while heap and len(found) < len(draws):
        score, _, _, rest = heapq.heappop(heap)
        mass = rest.masses(lattice)
        if not mass.any():  # what seemed left was a rounding error
            continue
        new, new_begins = next(fresh)
        at = rest.start + min(int(np.searchsorted(np.cumsum(mass), next(numbers) * mass.sum())), int(np.flatnonzero(mass)[-1]))
        node = int(lattice.target[rest.path[at]])
        banned = {int(rest.path[at]), *rest.without.get(at, ())}
        edges = [e for e in range(lattice.begins[node], lattice.begins[node + 1]) if e not in banned]
        shares = np.cumsum(np.exp(lattice.log_chance[edges]))
        edge = edges[min(int(np.searchsorted(shares, next(numbers) * shares[-1])), len(edges) - 1)]
        word = int(np.searchsorted(rest.words, at, side="right")) - 1
        own, node = [edge], int(lattice.source[edge])
        while node:
            drawn, chance = int(lattice.begins[node]), next(numbers)
            while lattice.running[drawn] < chance:
                drawn += 1
            own.append(drawn)
            node = int(lattice.source[drawn])
        path = np.concatenate([rest.path[:at], own, new[new_begins[word + 1]:]])
        begins = np.concatenate([rest.words[:word + 1], new_begins[word + 1:] - new_begins[word + 1] + at + len(own)])
        chances = lattice.log_chance[path]
        found.append((path, float(chances.sum())))
        put(_Set(rest.path, rest.chances, rest.words, rest.start, {**rest.without, at: {*rest.without.get(at, ()), edge}}), -score)
        put(_Set(path, chances, begins, at + 1, {}), -score)
    threshold = -heap[0][0] if heap else -np.inf
    out = []
    for path, chance in found:
        over = chance - threshold
        out.append((path, chance, 0.0 if over > 30 else over if over < -30 else float(np.log(-np.expm1(-np.exp(over))))))
    return out


def segmentations(texts: list[str | None], keys: list[int], pieces: _Pieces, count: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``count`` different segmentations: piece ids, log probability, log inclusion chance."""
    words, sizes = _split(texts)
    if not len(words):
        return [[(np.zeros(0, np.int32), 0.0, 0.0)] for _ in texts]
    ends = np.cumsum(sizes)
    begins = ends - sizes
    place = np.arange(len(words)) - np.repeat(begins, sizes)
    flat = pieces.words.number(words)[np.repeat(ends - 1, sizes) - place]  # last word first, as the choices run
    lattice = pieces.words.lattice
    text_key = np.array(keys, dtype=np.int64).view(np.uint64)
    row_key = np.repeat(text_key, sizes) + place.astype(np.uint64)
    draws = [lattice.draw(flat, mix(row_key + (np.uint64(n + 1) << np.uint64(56)))) for n in range(count)]
    out = []
    for a, b, numbers in zip(begins.tolist(), ends.tolist(), _numbers(text_key)):
        if a == b:
            out.append([(np.zeros(0, np.int32), 0.0, 0.0)])
            continue
        own = [(edges[at[a]:at[b]], at[a:b + 1] - at[a]) for edges, at in draws]
        found = []
        for path, chance, included in _search(lattice, own, numbers):
            chosen = lattice.piece[path][::-1]
            rare = np.flatnonzero(chosen < 0)
            if len(rare):
                spelt = (-1 - chosen[rare]).astype("<u4").tobytes().decode("utf-32-le")
                repeats = np.ones(len(path), dtype=np.int64)
                repeats[rare] = [len(c.encode()) for c in spelt]
                chosen = np.repeat(chosen, repeats)
                chosen[chosen < 0] = pieces.vocabulary.byte_ids[np.frombuffer(spelt.encode(), dtype=np.uint8)]
            found.append((chosen, chance, included))
        out.append(found)
    return out


def sample_segmentations(docs: DataFrame, vocabulary: Vocabulary, count: int = 2) -> DataFrame:
    """Every text of ``docs`` (doc_id, text) cut into pieces in ``count`` different ways.

    Returns one row per segmentation: doc_id, sample (from 1, in the order
    drawn), ids, log_probability of the segmentation and log_inclusion, the log
    of its chance to be in such a sample.  A text with fewer segmentations gives
    all it has; a null or empty one gives a single row without ids.  The sample
    depends on doc_id and the text alone, so repeated rows give equal samples.
    Other columns are ignored.
    """
    def prepare() -> Rows:
        pieces = _Pieces(vocabulary)

        def rows(batch: pa.RecordBatch) -> dict:
            texts, keys = batch["text"].to_pylist(), batch["key"].to_pylist()
            row, sample, ids, chance, included = [], [], [], [], []
            for k, found in enumerate(segmentations(texts, keys, pieces, count)):
                for n, (chosen, one, two) in enumerate(found, 1):
                    row.append(k)
                    sample.append(n)
                    ids.append(chosen)
                    chance.append(one)
                    included.append(two)
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            return {"doc_id": batch["doc_id"].take(pa.array(row, pa.int64())), "sample": sample,
                    "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))).cast(
                        pa.list_(pa.field("element", pa.int32()))),
                    "log_probability": chance, "log_inclusion": included}
        return rows
    return map_batches(docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key")),
                       "doc_id bigint, sample int, ids array<int>, log_probability double, log_inclusion double", prepare, TEXT_AT_ONCE)


def decode_segmentations(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``rows`` with text, what their ids stand for; null ids have a null text.  All columns stay; one named text is replaced."""
    rows = rows.drop("text")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    def decoded(batch: pa.RecordBatch) -> dict:
        return {**{c: batch[c] for c in batch.schema.names}, "text": vocabulary.decode_all(batch["ids"])}
    return map_batches(rows, f"{kinds}, text string", lambda: decoded, TEXT_AT_ONCE)
