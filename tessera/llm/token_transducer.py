"""Token counts from a compiled finite-state tokenizer.

Byte-pair encoding of a word can be followed one byte at a time: the last token of a
prefix depends only on the few earlier places from which a vocabulary token may still
be running.  Those places are the state of a deterministic transducer, whose
transitions carry the change in the number of tokens.  States are compiled when a text
first needs them.  A word starts from the start state; a longer run of bytes is cut into
chunks, each chunk becomes a map from entry state to exit state and count, and the maps
are composed by a parallel prefix scan.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import map_texts

END = "</w>"
SPACE, LETTER, NUMBER, OTHER = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Bytes of a word that are followed directly; longer ones go through chunk maps.
CHUNK = 64
#: Compiled states after which a task starts a new table, so that memory is bounded.
MOST_STATES = 250_000
START = 0


@cache
def character_classes() -> np.ndarray:
    """Space, letter, number or other for every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for point in range(0x110000):
        major = unicodedata.category(chr(point))[0]
        if major in "LN":
            kinds[point] = LETTER if major == "L" else NUMBER
        elif major == "Z":
            kinds[point] = SPACE
    kinds[[9, 10, 11, 12, 13, 0x85]] = SPACE
    return kinds


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class TokenCounter:
    """Counts the tokens of texts as the tokenizer of a vocabulary file would produce them."""

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as file:
            spec = json.load(file)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.tokens = set(spec["model"]["vocab"])
        self.prefixes = {bare[:n] for token in self.tokens for bare in [token.removesuffix(END)] for n in range(len(bare) + (bare == token))}
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.letters = byte_letters()
        self.lowered: dict[int, str] = {}
        self.clear()

    def clear(self) -> None:
        self.states: list[tuple] = [(("", None, 0),)]
        self.numbers = {self.states[START]: START}
        self.pairs: dict[tuple, bool] = {}
        self.columns = np.full(512, -1, np.int32)  # of a byte, and from 256 of a byte that ends a word
        self.used = 0
        self.moves = np.full((1024, 64), -1, np.int32)  # next state * 32 + tokens gained + 16

    def encode(self, symbols: list[str]) -> list[str]:
        """Byte-pair encoding of a few symbols, by its definition."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2 :]]
        return symbols

    def fits(self, before: str | None, token: str, last: bool) -> bool:
        """Whether ``token`` can follow ``before``: encoded together they stay these two tokens."""
        key = (before, token, last)
        if key not in self.pairs:
            symbols = [*(before or ""), *token]
            if last:
                symbols[-1] += END
            self.pairs[key] = self.encode(symbols) == [*([before] if before else []), token + END * last]
        return self.pairs[key]

    def compile(self, state: int, column: int, symbol: int) -> None:
        """Adds the transition of ``state`` by ``symbol``."""
        letter, last = self.letters[symbol % 256], symbol >= 256
        running = self.states[state]  # (text since a token boundary, token before it, tokens up to it less those up to here)
        token, tokens = next((text + letter, n + 1) for text, before, n in running if text + letter + END * last in self.tokens and self.fits(before, text + letter, last))
        to = START
        if not last:
            after = (*((text + letter, before, n - tokens) for text, before, n in running if text + letter in self.prefixes), ("", token, 0))
            to = self.numbers.setdefault(after, len(self.states))
            if to == len(self.states):
                self.states.append(after)
                if to == len(self.moves):
                    self.moves = np.concatenate([self.moves, np.full_like(self.moves, -1)])
        self.moves[state, column] = to * 32 + tokens + 16

    def follow(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ends: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exit state and tokens gained of each stretch of ``data`` from its entry state; ``ends`` marks those that end a word."""
        states, gained = states.copy(), np.zeros(len(starts), np.int64)
        live, step = np.arange(len(starts)), 0
        while len(live):
            symbols = data[starts[live] + step].astype(np.int32)
            symbols[(lengths[live] == step + 1) & ends[live]] += 256
            columns = self.columns[symbols]
            if (columns < 0).any():
                for symbol in np.unique(symbols[columns < 0]):
                    self.columns[symbol] = self.used
                    self.used += 1
                if self.used > self.moves.shape[1]:
                    self.moves = np.concatenate([self.moves, np.full((len(self.moves), self.used), -1, np.int32)], 1)
                columns = self.columns[symbols]
            moves = self.moves[states[live], columns]
            if (new := np.flatnonzero(moves < 0)).size:
                _, first = np.unique(states[live[new]].astype(np.int64) * 512 + symbols[new], return_index=True)
                for i in new[first]:
                    self.compile(int(states[live[i]]), int(columns[i]), int(symbols[i]))
                moves = self.moves[states[live], columns]
            states[live] = moves >> 5
            gained[live] += (moves & 31) - 16
            step += 1
            live = live[lengths[live] > step]
        return states, gained

    def count_long(self, data: np.ndarray, start: int, length: int) -> int:
        """Tokens of one long word, by composing the maps of its chunks."""
        size = max(CHUNK, int(length**0.5))
        starts = np.arange(start, start + length, size)
        lengths = np.minimum(size, start + length - starts)
        ends = np.arange(len(starts)) == len(starts) - 1
        entries, column = [START], {START: 0}
        exits, gains = [], []
        while len(exits) < len(entries):  # every state that a chunk can hand to the next
            to, gained = self.follow(data, starts, lengths, ends, np.full(len(starts), entries[len(exits)], np.int32))
            for state in to[:-1].tolist():
                if state not in column:
                    column[state] = len(entries)
                    entries.append(state)
            exits.append([column.get(state, 0) for state in to.tolist()])
            gains.append(gained)
        maps, counts = np.array(exits).T, np.array(gains).T  # by chunk and entry state
        reach = 1
        while reach < len(starts):
            middle = maps[:-reach]
            counts = np.concatenate([counts[:reach], counts[:-reach] + np.take_along_axis(counts[reach:], middle, 1)])
            maps = np.concatenate([maps[:reach], np.take_along_axis(maps[reach:], middle, 1)])
            reach *= 2
        return int(counts[-1, 0])

    def normal(self, text: str) -> str:
        """Composed characters in lower case, each lowered by itself."""
        if text.isascii():
            return text.lower()
        text = unicodedata.normalize("NFC", text)
        for point in set(map(ord, set(text))) - self.lowered.keys():
            self.lowered[point] = chr(point).lower()
        return text.translate(self.lowered)

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text."""
        if len(self.states) > MOST_STATES:
            self.clear()
        parts, owners, extra = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            pieces = self.special.split(text) if text and self.special else [text or ""]
            extra[i] = len(pieces) - 1
            parts += [self.normal(piece) for piece in pieces]
            owners += [i] * len(pieces)
        whole = " ".join(parts) + " "
        points = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        kinds = character_classes()[points]
        begins = (kinds != SPACE) & ((kinds != np.concatenate([[SPACE], kinds[:-1]])) | (kinds == NUMBER))
        for i in np.flatnonzero((points == ord("'")) & begins):
            if ending := next((c for c in CONTRACTIONS if whole.startswith(c, i + 1)), None):
                begins[i + 1] = False
                begins[i + 1 + len(ending)] = kinds[i + 1 + len(ending)] != SPACE
        data = np.frombuffer(whole.encode(), np.uint8)
        widths = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        places = np.concatenate([[0], np.cumsum(widths)])
        first = np.flatnonzero(begins)
        stops = np.flatnonzero(begins | ((kinds == SPACE) & (np.concatenate([[SPACE], kinds[:-1]]) != SPACE)))
        starts, lengths = places[first], places[stops[np.searchsorted(stops, first, "right")]] - places[first]
        counts = np.zeros(len(starts), np.int64)
        short = lengths <= CHUNK
        n = int(short.sum())
        counts[short] = self.follow(data, starts[short], lengths[short], np.ones(n, bool), np.zeros(n, np.int32))[1]
        for i in np.flatnonzero(~short):
            counts[i] = self.count_long(data, int(starts[i]), int(lengths[i]))
        part = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), first, "right")
        return (extra + np.bincount(np.array(owners)[part], counts, len(texts)).astype(np.int64)).tolist()


@cache
def load_counter(vocabulary_file: str) -> TokenCounter:
    """One TokenCounter for all tasks of a worker."""
    return TokenCounter(vocabulary_file)


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 2048, text: str = "text") -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit of each whole text."""
    counted = map_texts(docs, text, {"n_tokens": "long"}, lambda: lambda texts: [load_counter(vocabulary_file).count(texts)])
    return counted.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "over_limit": F.col("n_tokens") > limit})
