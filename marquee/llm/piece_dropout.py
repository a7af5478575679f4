"""Subword encoding with seeded merge dropout, and lossless decoding.

Byte-pair merges run from an agenda: of all neighbouring pieces whose union
is in the vocabulary, the best-ranked pair is merged first. With dropout, a
candidate is skipped when a keyed hash of the seed, the text's own number, the
word's place, the pair and its place in the word falls below the dropout rate.
So a word gets varying segmentations while a retried task gives the same ones.
Any segmentation decodes to the same text.

Pieces never reach across the start of a word. The words of many texts are
therefore merged side by side with array operations: each step takes the best
candidate of every word. Words of more than ``LONG_WORD`` characters go through
a heap one by one, with the same result.
"""

from __future__ import annotations

import heapq
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_WORD = 63
_SPACE = "▁"
_NONE = np.int32((1 << 25) - 1)  # the rank of a pair that can't be merged
_BLOCK = 1 << 19  # characters worked on at once
_TOGETHER = 1 << 13  # words merged side by side
_KEYS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC2B2AE3D27D4EB4F], np.uint64)
_MASK = (1 << 64) - 1


def default_model_path() -> str:
    """The piece vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _mixed(x: np.ndarray) -> np.ndarray:
    return (x ^ (x >> np.uint64(31))) * _KEYS[2]


def _word_starts(codes: np.ndarray) -> np.ndarray:
    """Where words start: at and after a line feed, and at the first space of a run."""
    space, line = codes == 32, codes == 10
    starts = line.copy()
    starts[1:] |= line[:-1] | (space[1:] & ~space[:-1])
    starts[:1] = True
    return np.flatnonzero(starts)


class PieceCodec:
    """Encodes and decodes with the pieces of one SentencePiece BPE model that falls back to bytes."""

    def __init__(self, model_path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        self.size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(self.size)]
        own_bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if model.is_byte(i)}
        if len(own_bytes) != 256:
            raise ValueError("the model has no piece for each byte")
        self.bytes = np.array([own_bytes[b] for b in range(256)], np.int32)
        ids = {p: i for i, p in enumerate(pieces) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.by_rank = np.array(sorted(ids.values(), key=lambda i: (-model.get_score(i), i)), np.int32)

        # Characters without a piece of their own are numbered after the pieces; the last number is for all others.
        numbers = dict(ids)
        for piece in ids:
            for character in piece:
                numbers.setdefault(character, self.size + len(numbers) - len(ids))
        self.span = self.size + len(numbers) - len(ids) + 1
        self.characters = np.full(0x110000, self.span - 1, np.int32)
        for piece, number in numbers.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = number
        self.characters[ord(" ")], self.characters[ord(_SPACE)] = self.characters[ord(_SPACE)], self.span - 1

        ranks = {pieces[i]: rank for rank, i in enumerate(self.by_rank.tolist())}
        pairs = {numbers[p[:cut]] * self.span + numbers[p[cut:]]: rank for p, rank in ranks.items()
                 for cut in range(1, len(p)) if p[:cut] in numbers and p[cut:] in numbers}
        self.unions, self.piece_of_rank = pairs, self.by_rank.tolist()
        self.pairs = pd.Index(np.fromiter(pairs, np.int64, len(pairs)))
        self.ranks = np.append(np.fromiter(pairs.values(), np.int32, len(pairs)), _NONE)

        texts = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.lengths = np.array([len(t) for t in texts])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.texts = np.frombuffer(b"".join(texts), np.uint8)

    def _rank(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, key: np.ndarray, limit: int) -> np.ndarray:
        """The ranks of the unions of pairs; no rank for those outside the vocabulary or skipped."""
        ranks = self.ranks[self.pairs.get_indexer(left.astype(np.int64) * self.span + right)]
        if limit:
            draw = _mixed(key ^ (place.astype(np.uint64) * _KEYS[0]) ^ (ranks.astype(np.uint64) * _KEYS[1]))
            ranks[draw >> np.uint64(32) < limit] = _NONE
        return ranks

    def _merge_long(self, word: np.ndarray, key: int, limit: int) -> None:
        """Merge the pieces of one word in place, from a heap; merged right parts become -1."""
        parts, size = word.tolist(), len(word)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda: list[tuple[int, int, int, int, int]] = []
        by_place, by_rank, last = (int(k) for k in _KEYS[:3])

        def propose(left: int, right: int) -> None:
            rank = self.unions.get(parts[left] * self.span + parts[right])
            if rank is None:
                return
            if limit:  # the same draw as in _rank
                draw = key ^ (left * by_place & _MASK) ^ (rank * by_rank & _MASK)
                if ((draw ^ (draw >> 31)) * last & _MASK) >> 32 < limit:
                    return
            heapq.heappush(agenda, (rank, left, right, parts[left], parts[right]))

        for left in range(size - 1):
            propose(left, left + 1)
        while agenda:
            rank, left, right, first, second = heapq.heappop(agenda)
            if parts[left] != first or parts[right] != second or after[left] != right:
                continue
            parts[left], parts[right] = self.piece_of_rank[rank], -1
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
                propose(left, after[left])
            if before[left] >= 0:
                propose(before[left], left)
        word[:] = parts

    def _merge(self, parts: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray, limit: int) -> None:
        """Merge the pieces of all words in place; merged right parts become -1.

        The last place of ``parts`` belongs to no word and stands beyond each word's ends.
        """
        nowhere = len(parts) - 1
        after, before = np.arange(1, len(parts) + 1), np.arange(-1, nowhere)
        after[starts + sizes - 1] = before[starts] = nowhere
        places = np.arange(nowhere) - np.repeat(starts, sizes)
        first = self._rank(parts[:-1], parts[after[:-1]], places, np.repeat(keys, sizes), limit)
        order = np.argsort(sizes, kind="stable")
        for low in range(np.searchsorted(sizes[order], 2), np.searchsorted(sizes[order], LONG_WORD, "right"), _TOGETHER):
            words = order[low:low + _TOGETHER]
            words = words[sizes[words] <= LONG_WORD]
            start, size, key = starts[words], sizes[words], keys[words]
            width = int(size[-1])
            # For each word and place the rank of the pair that starts there, then the place: the least goes first.
            agenda = np.full((width + 1, len(words)), _NONE << 6, np.int32)
            for place in range(width - 1):
                some = np.searchsorted(size, place + 2)
                agenda[place, some:] = (first[start[some:] + place] << 6) | place
            column = np.arange(len(words))
            while True:
                best = agenda.min(axis=0)
                open_ = best < _NONE << 6
                if not open_.all():
                    agenda, best, start, key = agenda[:, open_], best[open_], start[open_], key[open_]
                    column = column[:len(best)]
                if not len(best):
                    break
                place = best & 63
                left = start + place
                right = after[left]
                beyond, previous = after[right], before[left]
                parts[left], parts[right] = self.by_rank[best >> 6], -1
                after[left], before[beyond] = beyond, left
                agenda[right - start, column] = _NONE << 6
                earlier = np.where(previous == nowhere, width, previous - start)
                merged = parts[left]
                ranks = self._rank(np.concatenate((merged, parts[previous])), np.concatenate((parts[beyond], merged)),
                                   np.concatenate((place, earlier)), np.concatenate((key, key)), limit)
                agenda[place, column] = (ranks[:len(best)] << 6) | place
                agenda[earlier, column] = (ranks[len(best):] << 6) | np.where(previous == nowhere, 0, earlier)
        for word in order[np.searchsorted(sizes[order], LONG_WORD, "right"):]:
            self._merge_long(parts[starts[word]:starts[word] + sizes[word]], int(keys[word]), int(limit))

    def _encode_block(self, codes: np.ndarray, starts: np.ndarray, keys: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of a run of words, and how many of them end before each character and the end."""
        parts = np.append(self.characters[codes], np.int32(self.span - 1))
        self._merge(parts, starts, np.diff(np.append(starts, len(codes))), keys, limit)
        parts = parts[:-1]
        spelled = parts >= self.size
        counts = (parts >= 0).astype(np.int64)
        counts[spelled] += sum((codes[spelled] >= least).astype(np.int64) for least in (0x80, 0x800, 0x10000))
        ids = np.repeat(parts, counts)
        raw = codes[spelled].astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[ids >= self.size] = self.bytes[np.frombuffer(raw, np.uint8)]
        return ids, np.concatenate(([0], np.cumsum(counts)))

    def encode_all(self, texts: pa.Array, own: list[int], dropout: float = 0.0, seed: int = 0) -> pa.Array:
        """The piece ids of each text (null for null); ``own`` numbers vary the segmentation between texts."""
        limit, sizes = np.uint64(int(dropout * (1 << 32))), np.zeros(len(texts), np.int64)
        found, waiting, held = [np.zeros(0, np.int32)], [], 0

        def finish() -> None:
            rows, codes, starts, keys = zip(*waiting, strict=True)
            edges = np.cumsum([0, *map(len, codes)])
            starts = np.concatenate([s + edge for s, edge in zip(starts, edges[:-1], strict=True)])
            ids, ends = self._encode_block(np.concatenate(codes), starts, np.concatenate(keys), limit)
            np.add.at(sizes, list(rows), np.diff(ends[edges]))
            found.append(ids)
            waiting.clear()

        for row, text in enumerate(texts):
            if not text.is_valid:
                continue
            codes = np.frombuffer((" " + text.as_py()).encode("utf-32-le"), np.uint32)
            starts = _word_starts(codes)
            salt = np.uint64((seed * int(_KEYS[3]) ^ own[row] * int(_KEYS[1])) & _MASK)
            keys = _mixed(_mixed(starts.astype(np.uint64) * _KEYS[3] ^ salt))
            low = 0
            while low < len(starts):  # a long text is cut between words
                high = max(low + 1, int(np.searchsorted(starts, starts[low] + _BLOCK)))
                end = starts[high] if high < len(starts) else len(codes)
                waiting.append((row, codes[starts[low]:end], starts[low:high] - starts[low], keys[low:high]))
                held += int(end - starts[low])
                low = high
                if held >= _BLOCK:
                    finish()
                    held = 0
        if waiting:
            finish()
        offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)),
                                        mask=pa.array(texts.is_null()) if texts.null_count else None)

    def encode(self, text: str, dropout: float = 0.0, seed: int = 0, own: int = 0) -> list[int]:
        """The piece ids of one text."""
        return self.encode_all(pa.array([text]), [own], dropout, seed)[0].as_py()

    def decode(self, ids: np.ndarray) -> str:
        """The text of any segmentation."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        places = np.repeat(self.begins[ids] - ends + lengths, lengths)
        return self.texts[places + np.arange(len(places))].tobytes()[1:].decode()


@lru_cache(maxsize=2)
def codec(model_path: str) -> PieceCodec:
    """The codec of a model file, loaded once in each Python process."""
    return PieceCodec(model_path)


def encode_pieces(text: Column, own: Column, model_path: str, dropout: float = 0.1, seed: int = 0) -> Column:
    """Piece ids of a whole text as array<int>; null for a null text.

    ``own`` is a whole number, such as a hash of the row's id, that varies the
    segmentation between rows; null counts as 0. The empty text has the one
    piece of the space that stands before each text.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        return codec(model_path).encode_all(texts, [n or 0 for n in numbers.to_pylist()], dropout, seed)

    # Spark repeats a deterministic function for each use of its result; encoding costs too much for that.
    return encode.asNondeterministic()(text, own)


def count_pieces(text: Column, model_path: str) -> Column:
    """The number of pieces of a whole text without dropout; null for a null text."""

    @F.arrow_udf("int")
    def count(texts: pa.Array) -> pa.Array:
        return codec(model_path).encode_all(texts, [0] * len(texts)).value_lengths()

    return count.asNondeterministic()(text)  # so that it isn't repeated for each use of its result


def decode_pieces(ids: Column, model_path: str) -> Column:
    """The text of an array of piece ids; null for null."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        own = codec(model_path)
        return pa.array([own.decode(row.values.to_numpy()) if row.is_valid else None for row in rows], pa.string())

    return decode(ids)
