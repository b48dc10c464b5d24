"""N-best segmentation into SentencePiece pieces, and the way back.

A text is a lattice whose edges are vocabulary pieces.  A forward Viterbi pass gives the
best score of every prefix; an A* search then runs backward from the end and uses those
scores as its heuristic.  They are exact, so complete segmentations leave the queue in
order of score.  No piece crosses from a word into the blank after it, so words are
searched on their own and their alternatives are merged into those of the whole text.

The model file ranks its pieces instead of giving probabilities; by Zipf's law a piece of
rank r weighs 1 / (r + 1).  Characters without a piece become bytes.  Null and empty texts
have no pieces.
"""

from __future__ import annotations

import re
from functools import cache
from heapq import heappop, heappush, nsmallest
from itertools import accumulate, chain
from math import log

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import map_texts

BLANK = "▁"
WORD = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
#: Blanks in a text become the blank mark; a blank mark in a text becomes a character without a piece.
ESCAPE = str.maketrans({" ": BLANK, BLANK: " "})
#: Scores are integers, so that equal segmentations tie exactly.
UNIT = 1 << 20
#: Words kept with their segmentations in one task.
MOST_WORDS = 800_000

Segmentation = tuple[int, tuple[int, ...]]  # cost in units, ids


class PieceLattice:
    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.get_piece_size())
        plain = [i for i in ids if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i))]
        pieces = {self.model.id_to_piece(i): ((i,), round(UNIT * log(1 - self.model.get_score(i)))) for i in plain}
        #: A tree over the pieces' characters; each node has its children, and ids and cost if it ends a piece.
        self.tree: dict[str, list] = {}
        for piece, (ids_, cost) in pieces.items():
            node = [self.tree, None, 0]
            for char in piece:
                node = node[0].setdefault(char, [{}, None, 0])
            node[1:] = ids_, cost
        self.single, self.longest = {p for p in pieces if len(p) == 1}, max(map(len, pieces))
        self.byte_cost = round(UNIT * log(len(ids) + 1))
        self.words = _Words(self)
        self.searched: dict[tuple[int, str], list[Segmentation]] = {}

    def byte_piece(self, char: str) -> tuple[tuple[int, ...], int]:
        """Ids and cost of a character that has no piece."""
        ids = tuple(self.model.piece_to_id(f"<0x{b:02X}>") for b in char.translate(ESCAPE).encode())
        return ids, len(ids) * self.byte_cost

    def edges(self, word: str, i: int) -> list[tuple[int, tuple[int, ...], int]]:
        """End, ids and cost of every piece of ``word`` that starts at ``i``."""
        found, children = [], self.tree
        for j in range(i, len(word)):
            node = children.get(word[j])
            if node is None:
                break
            children, ids, cost = node
            if ids:
                found.append((j + 1, ids, cost))
        if word[i] not in self.single:
            found.append((i + 1, *self.byte_piece(word[i])))
        return found

    def best(self, word: str) -> tuple[int, tuple[int, ...], int]:
        """Cost and ids of the best segmentation of a word, and how much more the second best costs.

        The second best leaves the best path at some place for good, so the second least
        cost of each place on that path is enough to find it.
        """
        size, tree, longest, single = len(word), self.tree, self.longest, self.single
        best, second, back = [0] + [1 << 62] * size, [1 << 62] * (size + 1), [None] * (size + 1)
        for i in range(size):
            so_far, children, j = best[i], tree, i
            for char in word[i : i + longest]:  # as in edges(), without a list, since most time goes here
                node = children.get(char)
                if node is None:
                    break
                children, ids, cost = node
                j += 1
                if ids:
                    cost += so_far
                    if cost < best[j]:
                        second[j] = best[j]
                        best[j] = cost
                        back[j] = i, ids
                    elif cost < second[j]:
                        second[j] = cost
            if word[i] not in single:
                ids, cost = self.byte_piece(word[i])
                if so_far + cost < best[i + 1]:
                    second[i + 1], best[i + 1], back[i + 1] = best[i + 1], so_far + cost, (i, ids)
        at, path, gap = size, [], 1 << 62
        while at:
            gap = min(gap, second[at] - best[at])
            at, ids = back[at]
            path.append(ids)
        path.reverse()
        return best[-1], tuple(chain.from_iterable(path)), gap

    def search(self, word: str, n: int) -> list[Segmentation]:
        """The ``n`` best segmentations of a word, best first, by backward A*."""
        best = [0] + [1 << 62] * len(word)
        into: list[list[tuple]] = [[] for _ in best]
        for i in range(len(word)):
            for j, ids, cost in self.edges(word, i):
                into[j].append((i, ids, cost))
                best[j] = min(best[j], best[i] + cost)
        found: list[Segmentation] = []
        queue, order = [(best[-1], len(word), 0, 0, ())], 0
        while queue and len(found) < n:
            total, at, _, cost, path = heappop(queue)
            if not at:
                ids = []
                while path:
                    part, path = path
                    ids += part
                found.append((total, tuple(ids)))
                continue
            for i, part, more in into[at]:
                order += 1
                heappush(queue, (cost + more + best[i], i, order, cost + more, (part, path)))
        return found

    def alternatives(self, word: str, n: int) -> list[Segmentation]:
        """``search``, kept for words that come again."""
        key = (n, word)
        if key not in self.searched:
            if len(self.searched) >= MOST_WORDS // 16:
                self.searched.clear()
            self.searched[key] = self.search(word, n)
        return self.searched[key]

    def choices(self, text: str | None, n: int) -> tuple[list[tuple[int, ...]], list[tuple[int, tuple]]]:
        """Ids of each word in the best segmentation, and cost and changed words (place, ids) of the ``n`` best."""
        if not text:
            return [], [(0, ())]
        words = WORD.findall(BLANK + (text.translate(ESCAPE) if BLANK in text else text.replace(" ", BLANK)))
        costs, parts, gaps = zip(*map(self.words.__getitem__, words))
        # The n best texts differ only in the n - 1 words whose second choice costs least.
        loose = nsmallest(n - 1, range(len(words)), key=gaps.__getitem__)
        changes = [(cost - costs[i], i, ids) for i in loose for cost, ids in self.alternatives(words[i], n) if ids != parts[i]]
        changes = nsmallest(n - 1, changes)
        merged: list[tuple[int, tuple]] = [(sum(costs), ())]  # cost and changed words of the n best so far
        for i in {i for _, i, _ in changes}:
            choices = [(0, ()), *((more, ((i, ids),)) for more, at, ids in changes if at == i)]
            # What pairs the p-th best so far with the q-th choice has p * q - 1 others at or before it.
            pairs = ((a + b, x + y) for p, (a, x) in enumerate(merged, 1) for b, y in choices[: n // p])
            merged = nsmallest(n, pairs)
        return list(parts), merged

    def nbest(self, text: str | None, n: int) -> list[Segmentation]:
        """The ``n`` best segmentations of a whole text, best first."""
        best, merged = self.choices(text, n)
        found = []
        for cost, chosen in merged:
            parts = best.copy()
            for i, ids in chosen:
                parts[i] = ids
            found.append((cost, tuple(chain.from_iterable(parts))))
        return found

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


class _Words(dict):
    """Best segmentations of the words seen so far; long words are not kept."""

    def __init__(self, lattice: PieceLattice):
        self.lattice = lattice

    def __missing__(self, word: str) -> tuple[int, tuple[int, ...], int]:
        found = self.lattice.best(word)
        if len(word) <= 40:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = found
        return found


@cache
def load_lattice(model_file: str) -> PieceLattice:
    """One PieceLattice for all tasks of a worker."""
    return PieceLattice(model_file)


def segment_pieces(docs: DataFrame, model_file: str, n: int = 4, text: str = "text") -> DataFrame:
    """``docs`` with the ``n`` best segmentations of each whole text.

    Adds ids (of the best one), nbest_ids (of all, best first), nbest_scores (log weights, falling),
    nbest_sizes (their numbers of pieces) and round_trip (whether decoding ids gives back the text).
    """
    fields = {"ids": "array<int>", "nbest_ids": "array<array<int>>", "nbest_scores": "array<double>", "nbest_sizes": "array<int>", "round_trip": "boolean"}

    def start():
        lattice = load_lattice(model_file)

        def segment(value: str | None) -> tuple:
            parts, found = lattice.choices(value, n)
            best = list(chain.from_iterable(parts))  # the first one changes no word
            ids = np.array(best, np.int32)
            ends = list(accumulate(map(len, parts))) if len(found) > 1 else []
            every = [ids]
            for _, chosen in found[1:]:
                pieces, at = [], 0
                for i, changed in sorted(chosen):
                    pieces += ids[at : ends[i] - len(parts[i])], np.array(changed, np.int32)
                    at = ends[i]
                every.append(np.concatenate([*pieces, ids[at:]]))
            return ids, every, [-cost / UNIT for cost, _ in found], list(map(len, every)), lattice.decode(best) == (value or "")

        return lambda texts: [list(column) for column in zip(*map(segment, texts))]

    return map_texts(docs, text, fields, start)


def decode_pieces(docs: DataFrame, model_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that the piece ids in column ``ids`` stand for; null ids give an empty text."""

    @F.pandas_udf("string")
    def decode(values):
        lattice = load_lattice(model_file)
        return values.map(lambda x: "" if x is None else lattice.decode([int(i) for i in x]))

    return docs.withColumn(text, decode(ids))
