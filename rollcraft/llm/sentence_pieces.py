"""Encode texts with a SentencePiece model (byte-pair merges, byte fallback) and decode them, a batch at a time.

Texts are cut wherever no piece of the vocabulary has the two characters next to
each other, since no merge can cross such a place.  The distinct words that this gives
for a batch are joined to one string and indexed by a suffix array.  Each piece is
looked up there by binary search, which gives all places where it occurs; laid out by
place, these occurrences are the edges of a graph over the characters.  Merging
relaxes the graph: every word starts as single characters, and in each step the edge
with the best score that joins two neighbouring parts replaces them, the first of
equals, until none is left.  Characters outside the vocabulary become bytes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import BASE, BASE_INVERSE, mixed, powers

SPACE = "\u2581"
#: Characters of the longest piece that the index finds.
DEPTH = 16
#: Texts are encoded in runs of so many characters; longer ones are cut where no piece can cross.
SLICE_CHARS = 400_000
#: Longer words are merged one by one with a heap, so that one of them doesn't hold up the others.
LONG_WORD = 64
NEVER = np.iinfo(np.int32).max


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes starts[k], starts[k] + 1, ..., for sizes[k] of each k, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


class Vocabulary:
    """Pieces of a model: small numbers for characters, the pieces written in them, scores as ranks."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(pieces))]
        self.first_byte = pieces.index("<0x00>")
        plain = [(i, p) for i, p in enumerate(pieces) if not special[i]]
        long = [(i, p) for i, p in plain if len(p) > 1]
        if max(len(p) for _, p in long) > DEPTH:
            raise ValueError(f"the model has pieces of more than {DEPTH} characters")
        scores = np.array([model.get_score(i) for i in range(len(pieces))])
        #: Lower is better; equal scores have equal ranks.
        self.ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.char_ids = np.full(0x110000, -1, np.int32)
        for i, p in plain:
            if len(p) == 1:
                self.char_ids[ord(p)] = i
        chars = sorted({c for _, p in long for c in p})
        self.numbers = np.zeros(0x110000, np.uint16)
        self.numbers[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
        self.neighbours = np.zeros((len(chars) + 1, len(chars) + 1), bool)
        for _, p in long:
            own = self.numbers[[ord(c) for c in p]]
            self.neighbours[own[:-1], own[1:]] = True
        self.ids = np.array([i for i, _ in long], np.int32)
        self.sizes = np.array([len(p) for _, p in long])
        self.codes = np.zeros((len(long), DEPTH), ">u2")
        for k, (_, p) in enumerate(long):
            self.codes[k, : len(p)] = self.numbers[[ord(c) for c in p]]
        texts = [bytes([i - self.first_byte]) if model.is_byte(i) else " \u2047 ".encode() if model.is_unknown(i) else b"" if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.text_sizes = np.array([len(t) for t in texts])
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        #: A text and its ids by the library, to tell models that need other steps than these.
        self.probe = SPACE + " ".join(p for _, p in long[:: len(long) // 200 + 1]).replace(SPACE, " ") + " \ufb01  x"
        self.probe_ids = model.encode(self.probe[1:])
        self.checked = False

    def check(self) -> None:
        """Fail if the model isn't one of byte-pair merges over unchanged text; done once in each worker."""
        if not self.checked and encode_batch(self, [self.probe])[1].tolist() != self.probe_ids:
            raise ValueError("the model isn't one of byte-pair merges over unchanged text")
        self.checked = True


def _edges(vocabulary: Vocabulary, numbers: np.ndarray) -> np.ndarray:
    """Table by place and length: the id of the piece that stands there, or -1.  Words end with a 0."""
    n = len(numbers)
    padded = np.zeros(n + DEPTH, ">u2")
    padded[:n] = numbers
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, DEPTH)[:n]
    # Sort by the first 4 characters, then by twice as many each time: the ranks so far stand for them.
    key = np.ascontiguousarray(suffixes[:, :4]).view(">u8")[:, 0].astype(np.uint64)
    known = 4
    while True:
        order = np.argsort(key)
        if known >= DEPTH:
            break
        key = key[order]
        rank = np.zeros(n + known, np.uint64)
        rank[order] = np.cumsum(np.concatenate(([True], key[1:] != key[:-1])))
        key = rank[:n] << np.uint64(32) | rank[known:]
        known *= 2
    index = np.ascontiguousarray(suffixes[order]).view(f"S{2 * DEPTH}")[:, 0]
    low = np.searchsorted(index, vocabulary.codes.view(f"S{2 * DEPTH}")[:, 0])
    above = vocabulary.codes.copy()
    above[np.arange(len(above)), vocabulary.sizes - 1] += 1
    found = np.searchsorted(index, above.view(f"S{2 * DEPTH}")[:, 0]) - low
    table = np.full((n, DEPTH + 1), -1, np.int32)
    table[order[ragged(low, found)], np.repeat(vocabulary.sizes, found)] = np.repeat(vocabulary.ids, found)
    return table


def _merge_long(sizes: np.ndarray, start: int, end: int, table: np.ndarray, ranks: np.ndarray) -> None:
    """Merge one word; `sizes` has the length of the part at each place, 0 inside parts."""
    before = {k: k - 1 for k in range(start + 1, end)}
    heap: list[tuple[int, int, int]] = []

    def offer(k: int) -> None:
        after = k + int(sizes[k])
        if after < end and (size := int(sizes[k] + sizes[after])) <= DEPTH and table[k, size] >= 0:
            heapq.heappush(heap, (int(ranks[table[k, size]]), k, size))

    for k in range(start, end):
        offer(k)
    while heap:
        _, k, size = heapq.heappop(heap)
        after = k + int(sizes[k])
        if not sizes[k] or after >= end or sizes[k] + sizes[after] != size:
            continue
        sizes[k], sizes[after] = size, 0
        if k + size < end:
            before[k + size] = k
        offer(k)
        if k > start:
            offer(before[k])


def _merged(vocabulary: Vocabulary, table: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Length of the part that begins at each place after all merges, 0 inside parts and at the ends of words."""
    sizes = np.zeros(len(table), np.int32)
    sizes[ragged(starts, lengths)] = 1
    for k in np.flatnonzero(lengths > LONG_WORD):
        _merge_long(sizes, int(starts[k]), int(starts[k] + lengths[k]), table, vocabulary.ranks)
    short = np.flatnonzero((lengths <= LONG_WORD) & (lengths > 1))
    at, word = ragged(starts[short], lengths[short]), np.repeat(np.arange(len(short)), lengths[short])
    size = np.ones(len(at), np.int32)
    ranks = np.append(vocabulary.ranks, NEVER)  # -1, no piece, is the last
    while len(at):
        joined = np.full(len(at), NEVER, np.int64)
        both = size[:-1] + size[1:]
        fit = np.flatnonzero((word[:-1] == word[1:]) & (both <= DEPTH))
        joined[fit] = ranks[table[at[fit], both[fit]]]
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        best = np.minimum.reduceat(joined << 32 | np.arange(len(at)), firsts)
        merging = best >> 32 != NEVER
        done = np.repeat(~merging, np.diff(firsts, append=len(at)))
        sizes[at[done]] = size[done]
        left = (best & 0xFFFFFFFF)[merging]
        size[left] += size[left + 1]
        sizes[at[left + 1]] = 0
        keep = ~done
        keep[left + 1] = False
        at, word, size = at[keep], word[keep], size[keep]
    return sizes


def encode_batch(vocabulary: Vocabulary, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(number of ids of each text, ids of all texts one after another); no piece goes across two texts."""
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    if not len(chars):
        return np.zeros(len(texts), np.int64), np.zeros(0, np.int32)
    chars[chars == 32] = ord(SPACE)
    numbers = vocabulary.numbers[chars]
    ends = np.cumsum([len(t) for t in texts])
    new = np.ones(len(chars), bool)
    new[1:] = ~vocabulary.neighbours[numbers[:-1], numbers[1:]]
    new[ends[ends < len(chars)]] = True
    starts = np.flatnonzero(new)
    lengths = np.diff(starts, append=len(chars))
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(mixed(chars.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(chars)), dtype=np.uint64, out=sums[1:])
    hashes = (sums[starts + lengths] - sums[starts]) * powers(BASE_INVERSE, len(chars))[starts]
    _, example, word = np.unique(hashes, return_index=True, return_inverse=True)
    # The distinct words, each with a 0 behind it.
    sizes = lengths[example]
    places = np.cumsum(sizes + 1) - sizes - 1
    own = np.zeros(int(places[-1] + sizes[-1] + 1), np.uint32)
    at = ragged(places, sizes)
    own[at] = chars[ragged(starts[example], sizes)]
    indexed = np.zeros(len(own), np.uint16)
    indexed[at] = vocabulary.numbers[own[at]]
    table = _edges(vocabulary, indexed)
    parts = _merged(vocabulary, table, places, sizes)
    begin = np.flatnonzero(parts)
    ids = np.where(parts[begin] > 1, table[begin, parts[begin]], vocabulary.char_ids[own[begin]])
    # Unknown characters take an id for each byte.
    unknown = np.flatnonzero(ids < 0)
    spelled = [chr(c).encode("utf-8", "surrogatepass") for c in own[begin[unknown]]]
    count = np.ones(len(ids), np.int64)
    count[unknown] = [len(b) for b in spelled]
    ids = np.repeat(ids, count)
    ids[ids < 0] = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int32) + vocabulary.first_byte
    ids_before = np.concatenate(([0], np.cumsum(count)))
    first = ids_before[np.searchsorted(begin, places)]
    per_word = np.diff(first, append=len(ids))
    totals = np.concatenate(([0], np.cumsum(per_word[word])))
    return np.diff(totals[np.searchsorted(starts, ends)], prepend=0), ids[ragged(first[word], per_word[word])]


def decode_batch(vocabulary: Vocabulary, counts: np.ndarray, ids: np.ndarray, begin: bool = True) -> list[str]:
    """The texts of runs of ids, without the space that begins each text; bytes that aren't UTF-8 become replacement characters."""
    sizes = vocabulary.text_sizes[ids]
    data = vocabulary.text_bytes[ragged(vocabulary.text_starts[ids], sizes)].tobytes()
    ends = np.concatenate(([0], np.cumsum(sizes)))[np.cumsum(counts)].tolist()
    texts = (data[a:b].decode(errors="replace") for a, b in zip([0, *ends], ends, strict=False))
    return [t[1:] if begin and t.startswith(" ") else t for t in texts]


def _cut(vocabulary: Vocabulary, text: str) -> Iterator[str]:
    """Parts of a text of about SLICE_CHARS characters, cut where no piece can cross; a longer run without such a place stays whole."""
    start, end = 0, SLICE_CHARS
    while end < len(text):
        chars = np.frombuffer(text[start:end].replace(" ", SPACE).encode("utf-32-le", "surrogatepass"), np.uint32)
        numbers = vocabulary.numbers[chars]
        places = np.flatnonzero(~vocabulary.neighbours[numbers[:-1], numbers[1:]])
        if len(places):
            yield text[start : start + int(places[-1]) + 1]
            start += int(places[-1]) + 1
            end = start + SLICE_CHARS
        else:
            end += end - start
    yield text[start:]


def _slices(vocabulary: Vocabulary, texts: pa.Array) -> Iterator[tuple[list[int], list[str]]]:
    """Runs of (row of each part, parts) of a column, each text with the space that begins it; empty texts have no part."""
    rows, parts, total = [], [], 0
    for row, value in enumerate(texts):
        for part in _cut(vocabulary, SPACE + text) if (text := value.as_py()) else ():
            if total + len(part) > SLICE_CHARS and parts:
                yield rows, parts
                rows, parts, total = [], [], 0
            rows.append(row)
            parts.append(part)
            total += len(part)
    if parts:
        yield rows, parts


def _encoded(vocabulary: Vocabulary, texts: pa.Array, check: bool = False) -> tuple[pa.Array, pa.Array]:
    """(ids of each text, whether they decode to it); without `check`, nothing is decoded."""
    vocabulary.check()
    counts, restored, ids = np.zeros(len(texts), np.int64), np.ones(len(texts), bool), [np.zeros(0, np.int32)]
    for rows, parts in _slices(vocabulary, texts):
        sizes, own = encode_batch(vocabulary, parts)
        np.add.at(counts, rows, sizes)
        ids.append(own)
        if check:
            same = [a == b.replace(SPACE, " ") for a, b in zip(decode_batch(vocabulary, sizes, own, begin=False), parts, strict=True)]
            np.logical_and.at(restored, rows, same)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), pa.array(np.concatenate(ids))), pa.array(restored)


def encode(docs: DataFrame, model_file: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """`docs` with the ids of each text; a null or empty text has none.

    The model file is read where the job is started and its vocabulary, of
    fixed size, is sent to the executors.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _encoded(sent.value, batch)[0]

    return docs.withColumn(into, ids_of(F.col(text)))


def encode_and_check(docs: DataFrame, model_file: str, text: str = "text", into: str = "token_ids", restored: str = "restored") -> DataFrame:
    """As `encode`, and whether the ids decode to the text, a slice at a time; U+2581 counts as the space that the model takes it for."""
    sent = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    @F.arrow_udf("ids array<int>, restored boolean")
    def both_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.StructArray.from_arrays([*_encoded(sent.value, batch, check=True)], ["ids", "restored"])

    return docs.select("*", both_of(F.col(text)).alias("_encoded")).withColumns({into: F.col("_encoded.ids"), restored: F.col("_encoded.restored")}).drop("_encoded")


def decode(docs: DataFrame, model_file: str, ids: str = "token_ids", into: str = "text") -> DataFrame:
    """`docs` with the text of each array of ids; null counts as no ids.

    It gives back an encoded text, but for the character U+2581, which the model
    takes for a space.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts = batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            yield pa.array(decode_batch(sent.value, counts, batch.flatten().to_numpy()), pa.string())

    return docs.withColumn(into, text_of(F.col(ids)))
