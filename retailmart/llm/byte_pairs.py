"""Byte-level BPE: texts to token ids and back, with a queue of merges that stays fast in very long words.

A text is split by a pattern, and each piece is merged by itself: always the pair of neighbouring tokens whose
union has the lowest rank, the leftmost of equals.  Pieces new to a task are merged together, as one linked list with
gaps between them.  Pairs wait in buckets by rank, and a hierarchy of bitmaps finds the lowest bucket in use, whose
pairs are then merged at once, so the work grows with the bytes, however long a piece is.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from retailmart.llm.tokens import MARKS

# Contractions, words, numbers, other characters, and white space, each with the space before it.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LEVEL_BITS = 6
NEW_AT_ONCE = 150_000
REMEMBERED_BYTES = 150 << 20
REMEMBERED_WORDS = 600_000
LONGEST_REMEMBERED = 48
BYTES_BESIDE_TEXT = 200  # what Python needs for a remembered piece besides its characters and ids


class RankQueue:
    """Places by rank, the lowest rank first.

    A bit at the lowest level says that a rank has places, one above that any of 64 ranks has, and so on up to a single
    number; so the lowest bit set in one number a level leads to the next rank.
    """

    def __init__(self, n_ranks: int):
        self.places: dict[int, list[int]] = {}
        self.levels = [[0] * ((n_ranks >> LEVEL_BITS) + 1)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * ((len(self.levels[-1]) >> LEVEL_BITS) + 1))

    def push(self, rank: int, places: Iterable[int]) -> None:
        known = self.places.get(rank)
        if known is not None:
            known.extend(places)
            return
        self.places[rank] = list(places)
        for level in self.levels:
            bit, rank = 1 << (rank & 63), rank >> LEVEL_BITS
            used = level[rank]
            level[rank] = used | bit
            if used:
                break

    def pop(self) -> tuple[int, list[int]] | None:
        """Take out the lowest rank with all its places; None when the queue is empty."""
        rank = 0
        for level in reversed(self.levels):
            used = level[rank]
            if not used:
                return None
            rank = rank << LEVEL_BITS | (used & -used).bit_length() - 1
        at = rank
        for level in self.levels:
            bit, at = 1 << (at & 63), at >> LEVEL_BITS
            level[at] ^= bit
            if level[at]:
                break
        return rank, self.places.pop(rank)


class PieceNumbers(dict):
    """A number for each piece, given when it is first looked up."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class WordNumbers(dict):
    """The numbers, packed, of the pieces of a space and the word after it.

    In words of letters, and such with punctuation behind, the pieces are plain to see.  A word that begins or ends with
    white space has none of its own (KeyError): they depend on what stands around it.
    """

    def __init__(self, numbers: PieceNumbers, pieces: Callable[[str], list[str]]):
        super().__init__()
        self.numbers, self.pieces = numbers, pieces

    def __missing__(self, word: str) -> bytes:
        if word.strip() != word or not word:
            raise KeyError(word)
        letters = word.rstrip(MARKS)
        if not letters.isalpha():
            own = self.pieces(" " + word)
        elif letters == word:
            own = [" " + word]
        else:
            own = [" " + letters, word[len(letters):]]
        found = array("I", [self.numbers[piece] for piece in own]).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found


class BytePairEncoder:
    """Encodes texts by the ranks of byte strings; what pieces were encoded to is remembered, within a bound.

    All pairs of a rank can be merged at once if every token comes from merging its own bytes in rising order of rank,
    as in any trained vocabulary.  Others are told apart (``in_order``, found out if not given) and merged pair by pair.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, in_order: bool | None = None):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        # All tokens' bytes in a row, where each begins, and how long it is.
        spelled = [b""] * self.size
        for token, rank in ranks.items():
            spelled[rank] = token
        self.letters = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.lengths = np.array([len(token) for token in spelled])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.split = regex.compile(pattern)
        # Letters and numbers that tiktoken's tables do not know yet are other characters to it.
        self.newer = _newer_characters()
        self.as_other = dict.fromkeys(map(ord, self.newer), "\ufffd")
        self.by_words = pattern == SPLIT_PATTERN
        self._forget()
        halves = [(ranks[token[:i]] * (self.size + 1) + ranks[token[i:]], rank) for token, rank in ranks.items()
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        # The last entry is beyond any pair, so that every search ends at one.
        self.pairs, self.unions = np.array(sorted(halves) + [(1 << 62, -1)], dtype=np.int64).T.copy()
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.rising = True
        self.in_order = self._tokens_merge_in_order() if in_order is None else in_order

    def _forget(self) -> None:
        self.numbers, self.encoded, self.held = PieceNumbers(), [], 0
        self.words = WordNumbers(self.numbers, self.pieces)

    def _numbered(self, text: str) -> memoryview:
        """Numbers of a text's pieces.

        ``SPLIT_PATTERN`` never joins what stands before a single space to what follows it, so words are looked up
        without splitting the text by the pattern, unless a space touches other white space.
        """
        first, *words = text.split(" ")
        if self.by_words and first.rstrip() == first:
            try:
                after = b"".join(map(self.words.__getitem__, words))
                begin = array("I", map(self.numbers.__getitem__, self.pieces(first))).tobytes()
                return memoryview(begin + after).cast("I")
            except KeyError:
                pass
        return memoryview(array("I", map(self.numbers.__getitem__, self.pieces(text))))

    def pieces(self, text: str) -> list[str]:
        """The parts of a text that are merged by themselves."""
        if text.isascii() or self.newer.isdisjoint(text):
            return self.split.findall(text)
        return [text[slice(*m.span())] for m in self.split.finditer(text.translate(self.as_other))]

    def _union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each two tokens joined; -1 where that is no token."""
        pair = left * (self.size + 1) + right
        at = self.pairs.searchsorted(pair)
        return np.where(self.pairs[at] == pair, self.unions[at], -1)

    def merge(self, raws: list[bytes]) -> list[bytes]:
        """Packed token ids of each piece, for vocabularies whose tokens merge in order.

        A token is known by the place of its first byte and a pair by its left token; ``before`` and ``after`` link
        tokens.  Pairs whose tokens were merged elsewhere since they were queued are skipped.
        """
        gaps = np.cumsum([0, *(len(raw) + 1 for raw in raws)])
        ids = self.single[np.frombuffer(b"\0".join([b"", *raws, b""]), dtype=np.uint8)]
        ids[gaps] = self.size  # no token, so no pair reaches over it
        before, after = np.arange(-1, len(ids) - 1), np.arange(1, len(ids) + 1)
        union = np.append(self._union(ids[:-1], ids[1:]), -1)
        queue = RankQueue(self.size)
        places = np.flatnonzero(union >= 0)
        places = places[np.argsort(union[places], kind="stable")]
        ranks, begins = np.unique(union[places], return_index=True)
        for rank, own in zip(ranks.tolist(), np.split(places, begins[1:])):
            queue.push(rank, own.tolist())
        while (lowest := queue.pop()) is not None:
            rank, waiting = lowest
            at = np.array(sorted(set(waiting)) if len(waiting) > 1 else waiting)
            at = at[union[at] == rank]
            gone = after[at]
            if len(at) > 1 and (overlaps := gone[:-1] == at[1:]).any():
                # Of pairs that each share a token with the next, the first, third and so on are merged.
                place = np.arange(len(at))
                begins = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, place))
                at = at[(place - begins) % 2 == 0]
                gone = after[at]
            end = after[gone]
            after[at], before[end], ids[at], ids[gone], union[gone] = end, at, rank, -1, -1
            pairs = np.concatenate([before[at], at])
            found = self._union(ids[pairs], ids[after[pairs]])
            union[pairs] = found
            joined = found >= 0
            found, pairs = found[joined], pairs[joined]
            self.rising = self.rising and not (found < rank).any()
            for new, pair in zip(found.tolist(), pairs.tolist()):
                if new in queue.places:
                    queue.places[new].append(pair)
                else:
                    queue.push(new, (pair,))
        left = np.flatnonzero((ids >= 0) & (ids < self.size))
        packed, ends = ids[left].astype("<u4").tobytes(), (4 * np.searchsorted(left, gaps)).tolist()
        return [packed[a:b] for a, b in zip(ends, ends[1:])]

    def _tokens_merge_in_order(self) -> bool:
        self.rising = True
        whole = self.merge([token for token in self.ranks if len(token) > 1])
        return self.rising and all(len(ids) == 4 for ids in whole)

    def _merge_singly(self, raw: bytes) -> bytes:
        parts = [raw[i:i + 1] for i in range(len(raw))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, self.size), i) for i, (a, b) in enumerate(pairwise(parts)))
            if rank == self.size:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return array("I", [self.ranks[part] for part in parts]).tobytes()

    def _learn(self) -> None:
        """Encode the pieces that have a number but no ids yet."""
        merge = self.merge if self.in_order else lambda raws: map(self._merge_singly, raws)
        raws = [p.encode("utf-8", "surrogatepass") for p in islice(self.numbers, len(self.encoded), None)]
        whole = [self.ranks.get(raw) for raw in raws]
        merged = iter(merge([raw for raw, rank in zip(raws, whole) if rank is None]))
        self.encoded += [next(merged) if rank is None else array("I", [rank]).tobytes() for rank in whole]
        self.held += sum(map(len, raws)) * 5 + BYTES_BESIDE_TEXT * len(raws)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each whole text as packed unsigned 32-bit numbers, little-endian."""
        waiting: list[memoryview] = []

        def ready() -> Iterator[bytes]:
            self._learn()
            yield from (b"".join(map(self.encoded.__getitem__, numbers)) for numbers in waiting)
            waiting.clear()
            if self.held > REMEMBERED_BYTES:
                self._forget()

        for text in texts:
            waiting.append(self._numbered(text))
            if len(self.numbers) - len(self.encoded) >= NEW_AT_ONCE:
                yield from ready()
        yield from ready()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for; a text's own bytes if they came from :meth:`encode`."""
        tokens = np.frombuffer(ids, dtype="<u4")
        lengths = self.lengths[tokens]
        shift = self.begins[tokens] - (np.cumsum(lengths) - lengths)  # from a byte's place in the text to its letter's
        places = np.repeat(shift, lengths)
        places += np.arange(len(places))
        return self.letters[places].tobytes()


@lru_cache(maxsize=1)
def _newer_characters() -> frozenset[str]:
    """Letters and numbers of the ``regex`` library that tiktoken's own pattern matching does not know yet."""
    single_bytes = {bytes([b]): b for b in range(256)}
    known = tiktoken.Encoding("letters", pat_str=r"[\p{L}\p{N}]+", mergeable_ranks=single_bytes, special_tokens={})
    ours = "".join(regex.findall(r"[\p{L}\p{N}]+", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))))
    return frozenset(ours) - frozenset(known.decode(known.encode_ordinary(ours)))


def parse_ranks(definition: str) -> dict[bytes, int]:
    """Ranks by token from the text of a ``.tiktoken`` file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, definition.splitlines())}


@lru_cache(maxsize=2)
def encoder(definition: str, pattern: str = SPLIT_PATTERN, in_order: bool | None = None) -> BytePairEncoder:
    """One encoder for each process, with what it remembers from earlier tasks."""
    return BytePairEncoder(parse_ranks(definition), pattern, in_order)


def encode_texts(texts: Column | str, definition: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of whole texts, packed as little-endian unsigned 32-bit numbers; a null text has none.

    ``definition`` is the text of a ``.tiktoken`` file.  Special tokens are not known: their strings are text.
    """
    in_order = encoder(definition, pattern).in_order  # once here instead of in every worker

    @F.pandas_udf("binary")
    def encode(column: pd.Series) -> pd.Series:
        own = encoder(definition, pattern, in_order)
        return pd.Series(list(own.encode(t or "" for t in column)), dtype=object)

    return encode(texts)


def decoder(definition: str, pattern: str = SPLIT_PATTERN) -> Callable[[pd.Series], pd.Series]:
    """What :func:`decode_ids` does with a batch of ids, for functions that do more with them in one go."""
    in_order = encoder(definition, pattern).in_order

    def decode(column: pd.Series) -> pd.Series:
        own = encoder(definition, pattern, in_order)
        return pd.Series([own.decode(i or b"") for i in column], dtype=object)

    return decode


def decode_ids(ids: Column | str, definition: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that packed ids stand for; null ids give no bytes."""
    return F.pandas_udf(decoder(definition, pattern), "binary")(ids)
