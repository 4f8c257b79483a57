"""Sampled SentencePiece segmentations of whole texts, reproducible by row key, and lossless decoding.

The segmentation of a text is drawn from all its segmentations into vocabulary pieces,
each weighted by the product of its pieces' probabilities: a forward pass sums the
weights up to every position, then pieces are drawn backwards from the end. Pieces never
reach over a space, so the lattice falls apart into one small lattice per word. The lattices of
all different words in a group of texts are built together and dropped with the group.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import mix64

MARK = "▁"
#: Stands for a mark inside a word, which no piece may contain, as it would decode to a space.
_INNER_MARK = 2**21 - 1
#: Characters that are sampled together; a longer text is taken alone.
_GROUP_CHARS = 500_000


class PieceSampler:
    """Pieces of a model as an automaton: each state is a beginning of pieces, found by the state before it and a character."""

    def __init__(self, model: bytes, sharpness: float):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        self.bytes_of = [b""] * self.size
        self.byte_ids = np.zeros(256, np.int32)
        self.weight: dict[str, tuple[int, float]] = {}
        for i in range(self.size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.bytes_of[i] = bytes([int(piece[1:-1], 16)])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)) and MARK not in piece[1:]:
                # Scores of merge vocabularies are negative ranks; frequencies fall about as 1 / rank.
                self.weight[piece] = i, -sharpness * math.log(2 - processor.get_score(i))
                self.bytes_of[i] = piece.replace(MARK, " ").encode()
        self.byte_weight = -sharpness * math.log(2 + self.size)

        steps: dict[int, int] = {}
        ends: dict[int, tuple[int, float]] = {}
        for piece, end in self.weight.items():
            state = 0
            for char in piece:
                state = steps.setdefault(state << 21 | ord(char), len(steps) + 1)
            ends[state] = end
        self.steps = np.array(sorted(steps), np.int64)
        self.after = np.array([steps[k] for k in self.steps.tolist()], np.int32)
        self.piece_at = np.full(len(steps) + 1, -1, np.int32)
        self.weight_at = np.zeros(len(steps) + 1)
        for state, (piece_id, weight) in ends.items():
            self.piece_at[state], self.weight_at[state] = piece_id, weight
        self.alone = np.array(sorted(ord(p) for p in self.weight if len(p) == 1), np.int64)

    def lattice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Forward pass over all words at once, one more character of each at every step.

        Node 0 is the start of all words; every character has a node behind it. Returns each word's last node, the first arc
        into each node, and for all arcs, sorted by node, where they end in the running sum of chances, where they come from and
        their piece. An arc's chance is the share of its piece in the weight of all ways to its node. A
        character that is no piece is spelled in bytes: it has the number of its code point, counted from the last piece on.
        """
        length = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-length, kind="stable")
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        start = (np.cumsum(length) - length)[order]
        inner = chars == ord(MARK)
        inner[start] = False
        chars[inner] = _INNER_MARK
        strange = ~np.isin(chars, self.alone)
        spelled = self.byte_weight * (1 + (chars > 0x7F) + (chars > 0x7FF) + ((chars > 0xFFFF) & (chars != _INNER_MARK)))
        total = np.zeros(len(chars) + 1)
        reaching = len(words) - np.cumsum(np.bincount(length))
        arcs = []
        who, state, since = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        for j in range(int(length.max())):
            n = reaching[j]
            at = start[:n] + j
            last = at if j else np.zeros(n, np.int64)
            open_ = who < n
            who = np.concatenate([who[open_], np.arange(n)])
            since = np.concatenate([since[open_], last])
            key = np.concatenate([state[open_], np.zeros(n, np.int64)]) << 21 | chars[at][who]
            found = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            goes_on = self.steps[found] == key
            who, since, state = who[goes_on], since[goes_on], self.after[found[goes_on]].astype(np.int64)
            whole = self.piece_at[state] >= 0
            odd = np.flatnonzero(strange[at])
            word = np.concatenate([who[whole], odd])
            before = np.concatenate([since[whole], last[odd]])
            piece = np.concatenate([self.piece_at[state[whole]], self.size + chars[at[odd]]])
            log = total[before] + np.concatenate([self.weight_at[state[whole]], spelled[at[odd]]])
            top = np.full(n, -np.inf)
            np.maximum.at(top, word, log)
            share = np.exp(log - top[word])
            summed = np.bincount(word, share, n)
            total[at + 1] = top + np.log(summed)
            arcs.append((at[word] + 1, share / summed[word], before, piece))
        node, share, before, piece = (np.concatenate(column) for column in zip(*arcs, strict=True))
        by_node = np.argsort(node, kind="stable")
        last_node = np.empty(len(words), np.int64)
        last_node[order] = start + length[order]
        first_arc = np.concatenate([[0, 0], np.cumsum(np.bincount(node, minlength=len(chars) + 1)[1:])])
        return last_node, first_arc, np.cumsum(share[by_node]), before[by_node], piece[by_node]

    def sample(self, texts: list[str], keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts one after another, and where each text ends."""
        split = [(MARK + t.replace(" ", f" {MARK}")).split(" ") if t else [] for t in texts]
        number: dict[str, int] = {}
        found = np.array([number.setdefault(w, len(number)) for ws in split for w in ws], np.int64)
        n_words = np.array([len(ws) for ws in split], np.int64)
        if not len(found):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        last_node, first_arc, reach, before, piece = self.lattice(list(number))
        first = np.repeat(np.cumsum(n_words) - n_words, n_words)
        place = np.arange(len(found)) - first
        state = mix64(np.repeat(np.array(keys, np.int64).astype(np.uint64), n_words) + mix64(place + 1))
        at = last_node[found]
        alive, drawn = np.arange(len(found)), []
        step = 0
        while len(alive):
            step += 1
            chance = (mix64(state[alive] + np.uint64(step)) >> np.uint64(11)) * 2.0**-53
            # The chances into each node sum to 1; rounding must not lead to an arc of another node.
            low, high = first_arc[at], first_arc[at + 1] - 1
            arc = np.clip(np.searchsorted(reach, at - 1 + chance, side="right"), low, high)
            drawn.append((alive, piece[arc]))
            at = before[arc]
            alive, at = alive[at > 0], at[at > 0]
        length = np.zeros(len(found), np.int64)
        for who, _ in drawn:
            length[who] += 1
        last = np.cumsum(length)
        ids = np.empty(last[-1], np.int32)
        for back, (who, which) in enumerate(drawn, 1):
            ids[last[who] - back] = which
        return self.spell(ids, np.concatenate([[0], last])[np.cumsum(n_words)])

    def spell(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no piece by the pieces of their bytes."""
        odd = np.flatnonzero(ids >= self.size)
        if not len(odd):
            return ids, ends
        chars = [MARK if c == _INNER_MARK else chr(c) for c in (ids[odd] - self.size).tolist()]
        spelled = [c.encode() for c in chars]
        size = np.ones(len(ids), np.int64)
        size[odd] = [len(s) for s in spelled]
        stop = np.concatenate([[0], np.cumsum(size)])
        out = np.repeat(ids, size)
        into = np.repeat(stop[odd], size[odd]) + np.concatenate([np.arange(len(s)) for s in spelled])
        out[into] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return out, stop[ends]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode()


@lru_cache(maxsize=1)
def sampler(model: bytes, sharpness: float) -> PieceSampler:
    return PieceSampler(model, sharpness)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def sample_pieces(text: Column, key: Column, model: bytes, sharpness: float = 1.0, seed: int = 0) -> Column:
    """Struct of ``piece_ids`` and ``lossless`` (decoding them gives the text back) for each whole text.

    The draw depends on ``key``, ``seed`` and the text alone, not on partitions or batches.
    A larger ``sharpness`` favours frequent pieces. NULL texts give NULL ids and NULL;
    empty texts give no ids. Characters outside the vocabulary are spelled in bytes.
    """

    @F.arrow_udf("piece_ids array<int>, lossless boolean")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        lattice = sampler(model, sharpness)
        ids, ends, same, total, start = [], [0], [], 0, 0
        sizes = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
        while start < len(texts):
            used = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, used + _GROUP_CHARS, side="right")))
            group = texts.slice(start, stop - start).to_pylist()
            got, cuts = lattice.sample(group, keys.slice(start, stop - start).to_pylist())
            begin = 0
            for t, cut in zip(group, cuts.tolist(), strict=True):
                same.append(None if t is None else lattice.decode(got[begin:cut].tolist()) == t)
                begin = cut
            ids.append(got)
            ends.extend((cuts + total).tolist())
            total += len(got)
            start = stop
        values = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32), pa.int32())
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=texts.is_null() if len(texts) else None)
        return pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], ["piece_ids", "lossless"])

    return encode(text, F.xxhash64(key, F.lit(seed)))


def decode_pieces(piece_ids: Column, model: bytes) -> Column:
    """Text of each list of piece ids; NULL for NULL."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        lattice = sampler(model, 1.0)
        return pa.array([None if ids is None else lattice.decode(ids) for ids in lists.to_pylist()], pa.string())

    return decode(piece_ids)


def vocabulary(model: bytes) -> list[str]:
    """Text pieces of the model, without control and byte pieces."""
    return list(sampler(model, 1.0).weight)
