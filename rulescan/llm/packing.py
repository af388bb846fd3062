"""Pack tokenised documents into training sequences of fixed length.

Documents are tokenised and cut into pieces of at most one sequence. The packing is
planned on the histogram of piece lengths alone: longest first, each length joins
the packs that are shortest so far, and equal packs are one pattern with a count.
The plan has as many rows as patterns, however many documents there are. Pieces of a
length are numbered, and the pattern that covers a piece's number gives its place.
"""

from __future__ import annotations

import heapq
import os
import re
import sys
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from rulescan.llm.storage import stored
from rulescan.llm.words import mix, row_groups, text_bytes, word_spans

SEQUENCE = 2048
END_ID = 1
CHUNKS = 256
KNOWN_WORDS = 1 << 21
SHORT_WORD = 12
GROUP_BYTES = 1 << 21


_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


class WordTable:
    """Short words and their token ids in flat arrays, found by open addressing for many words at once.

    A word of up to ``SHORT_WORD`` bytes is its own key: its bytes as two numbers.
    """

    def __init__(self):
        self.slots = np.zeros(2 * KNOWN_WORDS, dtype=np.int32)  # entry number, 0 where free
        self.low = np.zeros(KNOWN_WORDS + 1, dtype=np.uint64)
        self.high = np.zeros(KNOWN_WORDS + 1, dtype=np.uint32)
        self.ends = np.zeros(KNOWN_WORDS + 1, dtype=np.int64)  # in ``ids``; an entry begins where the one before ends
        self.ids = np.zeros(1 << 16, dtype="<u4")
        self.entries = 0

    def _first_slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return (mix(low ^ mix(high.astype(np.uint64))) % np.uint64(len(self.slots))).astype(np.int64)

    def find(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Entry of each word, 0 for unknown ones."""
        slot = self._first_slots(low, high)
        entry = self.slots[slot]
        looking = np.flatnonzero((entry > 0) & ((self.low[entry] != low) | (self.high[entry] != high)))
        while len(looking):
            slot[looking] = (slot[looking] + 1) % len(self.slots)
            entry[looking] = self.slots[slot[looking]]
            own = entry[looking]
            looking = looking[(own > 0) & ((self.low[own] != low[looking]) | (self.high[own] != high[looking]))]
        return entry

    def clear(self) -> None:
        """Forget all words."""
        self.slots[:] = 0
        self.entries = 0

    def add(self, low: np.ndarray, high: np.ndarray, ids: list[bytes]) -> None:
        """Remember distinct, unknown words, for which there must be room."""
        own = np.arange(self.entries + 1, self.entries + len(low) + 1)
        self.low[own], self.high[own] = low, high
        self.ends[own] = self.ends[self.entries] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) // 4
        self.entries += len(low)
        self.keep(int(self.ends[own[0] - 1]), b"".join(ids))
        slot = self._first_slots(low, high)
        while len(own):
            free = self.slots[slot] == 0
            self.slots[slot[free]] = own[free]
            left = self.slots[slot] != own
            own, slot = own[left], (slot[left] + 1) % len(self.slots)

    def keep(self, at: int, ids: bytes) -> None:
        """Write ``ids`` to the pool from ``at`` on."""
        new = np.frombuffer(ids, dtype="<u4")
        if at + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids[:at], np.zeros(at + 2 * len(new), dtype="<u4")])
        self.ids[at : at + len(new)] = new


class WordTokenizer:
    """Token ids of texts, for a vocabulary whose tokens never span white space.

    Short words, which make up nearly all text, are tokenised once and remembered in a
    ``WordTable``; each longer one once in a call. Words of Latin letters, with or without
    closing punctuation, go straight to the vocabulary's merges, many at once; all
    others through the whole tokenizer.
    """

    def __init__(self, path: str):
        # Spark already runs one task for each core; threads of its own would only compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = Tokenizer.from_file(path)
        self.merges.normalizer = None
        self.merges.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.merges.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[no for token, no in vocabulary.items() if token.endswith("</w>")]] = True
        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {code: spelled(chr(code))[0][0] for code in range(0xC0, 0x100)}
        self.table = WordTable()
        self.tails: dict[str, bytes] = {"": b""}

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts without special tokens, and each text's range among them (n + 1 offsets)."""
        data, offsets = text_bytes(texts)
        starts, ends = word_spans(data, offsets)
        length = ends - starts
        low, high = _word_keys(data, starts, length)
        # A zero byte could not be told from the end of a shorter word.
        zeros = np.concatenate([[0], np.cumsum(data == 0)])
        short = (length <= SHORT_WORD) & (zeros[ends] == zeros[starts])
        entry = np.zeros(len(starts), dtype=np.int64)
        entry[short] = self.table.find(low[short], high[short])
        raw = data.tobytes()
        fresh = np.flatnonzero(short & (entry == 0))
        new = _distinct(low, high, fresh)
        if self.table.entries + len(new) > KNOWN_WORDS:
            self.table.clear()
            fresh = np.flatnonzero(short)
            new = _distinct(low, high, fresh)[:KNOWN_WORDS]
        if len(new):
            self.table.add(low[new], high[new], self._tokenised([raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())]))
            entry[fresh] = self.table.find(low[fresh], high[fresh])
        begin, end = self.table.ends[entry - 1], self.table.ends[entry]
        rest = np.flatnonzero(entry == 0)
        if len(rest):
            words = [raw[a:b] for a, b in zip(starts[rest].tolist(), ends[rest].tolist())]
            distinct = list(dict.fromkeys(words))
            ids = self._tokenised(distinct)
            pool = int(self.table.ends[self.table.entries])  # past the remembered words; the next call writes over it
            self.table.keep(pool, b"".join(ids))
            after = dict(zip(distinct, accumulate((len(one) // 4 for one in ids), initial=0)))
            size = dict(zip(distinct, (len(one) // 4 for one in ids)))
            begin[rest] = [pool + after[word] for word in words]
            end[rest] = begin[rest] + [size[word] for word in words]
        count = end - begin
        bounds = np.concatenate([[0], np.cumsum(count)])
        flat = self.table.ids[np.repeat(begin - bounds[:-1], count) + np.arange(bounds[-1])]
        return flat, bounds[np.searchsorted(starts, offsets)]

    def _tokenised(self, words: list[bytes]) -> list[bytes]:
        """Ids of each of some distinct words."""
        found: list[bytes] = [b""] * len(words)
        plain, other = [], []
        for at, word in enumerate(words):
            parts = _PLAIN.fullmatch(word.decode())
            if parts:
                head = parts[1].lower()
                plain.append((at, head if head.isascii() else head.translate(self.spelling), parts[2]))
            else:
                other.append(at)
        heads = list({head for _, head, _ in plain})
        known = dict(zip(heads, self._merged(heads), strict=True))
        for at, head, tail in plain:
            if tail not in self.tails:
                self.tails[tail] = self._whole([tail])[0]
            found[at] = known[head] + self.tails[tail]
        for at, ids in zip(other, self._whole([words[at].decode() for at in other]), strict=True):
            found[at] = ids
        return found

    def _merged(self, heads: list[str]) -> list[bytes]:
        """Ids of words that need no normalising or splitting; a word's last token is marked in the vocabulary."""
        groups = [" ".join(heads[at : at + 1000]) for at in range(0, len(heads), 1000)]
        ids = [one.ids for one in self.merges.encode_batch_fast(groups, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(ids), dtype="<u4")
        ends = 4 * (np.flatnonzero(self.ends_word[flat]) + 1)
        raw = flat.tobytes()
        return [raw[begin:end] for begin, end in pairwise([0, *ends.tolist()])]

    def _whole(self, words: list[str]) -> list[bytes]:
        return [np.array(one.ids, dtype="<u4").tobytes() for one in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def _distinct(low: np.ndarray, high: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One of ``places`` for each distinct word there."""
    order = places[np.lexsort((low[places], high[places]))]
    first = np.ones(len(order), dtype=bool)
    first[1:] = (low[order[1:]] != low[order[:-1]]) | (high[order[1:]] != high[order[:-1]])
    return order[first]


def _word_keys(data: np.ndarray, starts: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first 8 and the next 4 bytes of each word as numbers; bytes past its end count as zero."""
    padded = np.concatenate([data, np.zeros(SHORT_WORD, np.uint8)])
    low = sliding_window_view(padded, 8)[starts].view("<u8").ravel()
    high = sliding_window_view(padded, 4)[starts + 8].view("<u4").ravel().astype(np.uint64)
    past = 8 * (8 - np.minimum(length, 8)).astype(np.uint64)
    low = low << past >> past
    past = 8 * (8 - np.clip(length - 8, 0, 4)).astype(np.uint64)
    return low, np.where(length > 8, high << past >> past, 0).astype(np.uint32)


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, kept over its tasks.

    Tasks bring their own copy of this module, so it is kept where all of a worker's tasks look.
    """
    kept = vars(sys).setdefault("kept_word_tokenizers", {})
    if path not in kept:
        kept[path] = WordTokenizer(path)
    return kept[path]


def token_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Every document as pieces of at most ``sequence`` token ids.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    ``tokenizer`` is a file that every executor can read. ``end_id`` follows each
    document. Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens`` and ``tokens`` (the ids as little-endian unsigned 32-bit
    numbers). A null or empty text is the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(tokenizer)
        for batch in batches:
            texts = batch.column("text").fill_null("").cast(pa.large_string())
            bounds = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))])
            for first, last in row_groups(bounds, GROUP_BYTES):
                ids, at = words.ids(texts.slice(first, last - first))
                total = np.diff(at) + 1
                ids = np.insert(ids, at[1:], end_id)
                pieces = -(-total // sequence)
                owner = np.repeat(np.arange(last - first), pieces)
                start = sequence * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                length = np.minimum(total[owner] - start, sequence)
                cuts = pa.array(np.concatenate([[0], 4 * np.cumsum(length)]), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first).take(pa.array(owner)),
                        *(pa.array(column, pa.int64()) for column in (start, length, total[owner])),
                        pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(owner), [None, cuts.buffers()[1], pa.py_buffer(ids.tobytes())]).cast(pa.binary()),
                    ],
                    names=["doc_id", "start", "length", "doc_tokens", "tokens"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, tokens binary"
    )


def plan_packs(histogram: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first, last, sequence_id, offset)``.

    Pieces ``first`` to ``last`` (exclusive) of that length lie at ``offset`` of the
    sequences from ``sequence_id`` on, one in each. ``histogram`` has the number of pieces
    of each length.
    """
    # Open packs, shortest first: tokens used, then how many such packs, then the lengths in them.
    open_packs: list[tuple[int, int, int, tuple[int, ...]]] = []
    closed: list[tuple[int, tuple[int, ...]]] = []
    serial = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        grown = []
        while left:
            if open_packs and open_packs[0][0] + length <= sequence:
                used, _, count, lengths = heapq.heappop(open_packs)
                taken = min(left, count)
                if taken < count:
                    serial += 1
                    heapq.heappush(open_packs, (used, serial, count - taken, lengths))
            else:
                used, taken, lengths = 0, left, ()
                # New packs could take several pieces of this length each.
                each = sequence // length
                if each > 1 and left >= each:
                    taken = left // each
                    grown.append((taken, (length,) * each))
                    left -= taken * each
                    continue
            grown.append((taken, (*lengths, length)))
            left -= taken
        for count, lengths in grown:
            used = sum(lengths)
            serial += 1
            if used + 1 > sequence:
                closed.append((count, lengths))
            else:
                heapq.heappush(open_packs, (used, serial, count, lengths))
    closed += [(count, lengths) for _, _, count, lengths in open_packs]
    places, placed, sequence_id = [], dict.fromkeys(histogram, 0), 0
    for count, lengths in closed:
        offset = 0
        for length in lengths:
            places.append((length, placed[length], placed[length] + count, sequence_id, offset))
            placed[length] += count
            offset += length
        sequence_id += count
    return places


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """``pieces``, all its columns, with ``sequence_id`` and ``offset`` of each piece.

    ``pieces`` needs ``length`` (1 to ``sequence``), ``doc_id`` and ``start``, and must give
    the same rows when read again, as stored tables do. Every sequence is filled
    without gaps from offset 0. The histogram that is planned on has at most
    ``sequence`` rows.
    """
    spark = pieces.sparkSession
    chunk = F.pmod(F.xxhash64("doc_id", "start"), F.lit(CHUNKS)).cast("int")
    counts = pieces.groupBy("length", chunk.alias("chunk")).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    begins = stored(counts.withColumn("begin", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    histogram = {row.length: row.n for row in begins.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_packs(histogram, sequence), "of_length long, first long, last long, first_sequence long, at_offset long"
    )
    place = F.row_number().over(Window.partitionBy("length", "chunk").orderBy("doc_id", "start"))
    number = (
        pieces.select(F.struct("*").alias("piece"), "length", "doc_id", "start", chunk.alias("chunk"))
        .withColumn("place", place)
        .join(begins.select("length", "chunk", "begin"), ["length", "chunk"])
        .withColumn("number", F.col("begin") + F.col("place") - 1)
    )
    return (
        number.join(F.broadcast(plan), F.expr("length = of_length and number >= first and number < last"))
        .select(
            "piece.*",
            (F.col("first_sequence") + F.col("number") - F.col("first")).alias("sequence_id"),
            F.col("at_offset").alias("offset"),
        )
    )


def pack_documents(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Tokenise ``docs`` and pack them: ``token_pieces`` with their ``sequence_id`` and ``offset``."""
    return pack(stored(token_pieces(docs, tokenizer, sequence), "pieces"), sequence)


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
