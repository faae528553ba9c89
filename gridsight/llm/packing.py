"""Pack tokenised documents into sequences of a fixed length, cutting only long ones.

The plan is made on the histogram of piece lengths, which has at most as many
entries as a sequence has tokens, so it costs the same for any number of
documents.  Patterns of one to three lengths that fill a sequence are
enumerated, non-negative least squares fits how often each is repeated so that
together they use up the histogram, and the rounded counts are laid out.  What
rounding leaves over goes, longest first, to the sequence with the least room
that still holds it.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.llm.common import byte_characters, corpus, running_total, written

SEQUENCE_TOKENS = 4096
END_ID = 1
CACHED_WORDS = 1_000_000
VOCABULARY_FILE = "word_bpe_49k.json"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# str.split also splits at these four, which the tokenizer does not count as white space.
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Words of Latin letters, digits and ASCII signs, which normalisation only lower-cases, and
# the pieces that the tokenizer splits them into.  Special tokens begin with "<|".
_LATIN = re.compile("(?!.*<\\|)[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017e]+")
_PIECE = re.compile("'(?:[stmd]|re|ve|ll)|[a-z\u00df-\u017e]+|[0-9]|[^a-z0-9\u00df-\u017e]+")

_encoders: dict[int, WordEncoder] = {}


class PieceIds(dict):
    """Token ids (little-endian 32-bit) of lower-case pieces, which the tokenizer's model encodes as they are."""

    def __init__(self, model):
        super().__init__()
        self.model, self.bytes = model, byte_characters()

    def __missing__(self, piece: str) -> bytes:
        spelled = piece.encode().decode("latin-1").translate(self.bytes)
        self[piece] = ids = b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(spelled))
        return ids


class WordEncoder(dict):
    """Token ids (little-endian 32-bit) by word, each distinct word encoded once.

    The tokenizer drops white space and never joins characters across it, so a
    text's ids are its words' ids in a row.  Nor does it join letters, digits and signs,
    so new words are put together from pieces, of which there are fewer.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.pieces = PieceIds(self.tokenizer.model)

    def learn(self, words: list[str]) -> None:
        """Add the ids of new words."""
        if len(self.pieces) > CACHED_WORDS:
            self.pieces.clear()
        other = []
        for word in words:
            if _LATIN.fullmatch(word):
                self[word] = b"".join(map(self.pieces.__getitem__, _PIECE.findall(word.lower())))
            else:
                other.append(word)
        if other:
            self.update(zip(other, self.encode(other)))

    def encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def texts(self, texts: list[str | None]) -> Iterator[bytes]:
        for text in texts:
            if not text:
                yield b""
            elif _SEPARATORS.search(text):
                yield self.encode([text])[0]
            else:
                found = text.split()
                new = list({w for w in found if w not in self})
                if len(self) + len(new) > CACHED_WORDS:
                    self.clear()
                    new = list(set(found))
                if new:
                    self.learn(new)
                yield b"".join(map(self.__getitem__, found))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """Tokenise every whole document, add `end_id`, and cut it every `capacity` tokens.

    A null or empty text is the end token alone.  A row per piece: `doc_id`,
    `piece` (from 0), `start`, `length` and `ids_crc32` of its ids.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = zlib.crc32(shared.value.encode())
        if key not in _encoders:
            _encoders[key] = WordEncoder(shared.value)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), _encoders[key].texts(batch["text"].to_pylist())):
                ids += end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, n, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pattern_counts(histogram: np.ndarray, rounds: int = 400) -> list[tuple[tuple[int, ...], int]]:
    """How often to repeat each pattern of two or three classes that add up to the last one.

    `histogram[c]` counts the pieces of class c.  Solves min |A x - histogram|,
    x >= 0, by multiplicative updates, where a column of A is a pattern.
    """
    full = len(histogram) - 1
    a, b = np.meshgrid(np.arange(full // 3 + 1), np.arange(full // 2 + 1), indexing="ij")
    c = full - a - b
    fits = (a <= b) & (b <= c) & (b > 0)
    parts = np.stack([a[fits], b[fits], c[fits]])  # class 0 in front: a pattern of two
    parts = parts[:, ((histogram[parts] > 0) | (parts == 0)).all(axis=0)]
    if not parts.size:
        return []
    used = (parts > 0).astype(float)

    def share(values: np.ndarray) -> np.ndarray:
        return (values[parts] * used).sum(axis=0)

    times = np.full(parts.shape[1], histogram.sum() / (3.0 * parts.shape[1]))
    wanted = share(histogram.astype(float))
    for _ in range(rounds):
        made = np.bincount(parts.ravel(), (used * times).ravel(), minlength=full + 1)
        times *= wanted / np.maximum(share(made), 1e-9)
    order = np.argsort(-times, kind="stable")
    return [(tuple(int(p) for p in parts[:, k] if p), int(times[k])) for k in order if times[k] >= 1]


def plan_sequences(lengths: dict[int, int], capacity: int = SEQUENCE_TOKENS,
                   step: int = 8) -> list[tuple[tuple[int, ...], int]]:
    """Lay out all pieces: (lengths in a sequence, number of such sequences).

    `lengths` counts the pieces of each length from 1 to `capacity`.  Patterns
    are fitted on classes of `step` lengths, rounded up so that they always fit.
    """
    left = Counter({k: n for k, n in lengths.items() if n})
    open_by_room: dict[int, list[list]] = defaultdict(list)
    rooms: list[int] = []

    def put(content: tuple[int, ...], times: int) -> None:
        room = capacity - sum(content)
        if not open_by_room[room]:
            insort(rooms, room)
        open_by_room[room].append([content, times])

    classes: dict[int, list[int]] = defaultdict(list)
    for length in sorted(left):
        classes[-(-length // step)].append(length)
    histogram = np.zeros(capacity // step + 1, np.int64)
    for c, members in classes.items():
        if c < len(histogram):
            histogram[c] = sum(left[x] for x in members)
    for pattern, times in pattern_counts(histogram):
        while times > 0:
            content = []
            for c in pattern:
                longest = next((x for x in reversed(classes[c]) if left[x] > content.count(x)), None)
                if longest is None:
                    break
                content.append(longest)
            if len(content) < len(pattern):
                break
            n = min([times] + [left[x] // content.count(x) for x in content])
            left.subtract({x: n * k for x, k in Counter(content).items()})
            put(tuple(content), n)
            times -= n
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(n, capacity // length)
                put((length,) * each, n // each)
                n %= each
                continue
            room = rooms[at]
            content, times = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms.pop(at)
            taken = min(n, times)
            put(content + (length,), taken)
            if times > taken:
                put(content, times - taken)
            n -= taken
    return [(content, times) for groups in open_by_room.values() for content, times in groups]


def place(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """The plan as runs: pieces `rank` to `rank + times` of a length go to one offset each
    of as many sequences from `sequence` on."""
    runs, ranks, sequence = [], Counter(), 0
    for content, times in plan:
        offset = 0
        for length in content:
            runs.append((length, ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(runs, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its `sequence_id` and `offset`.

    Sequences are filled without gaps from offset 0.  Repeated rows are packed
    as often as they come; an empty table gives no rows.
    """
    pieces = written(token_pieces(docs, tokenizer_path, capacity), "pieces")
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = place(plan_sequences(lengths, capacity))
    keys = (runs["length"].to_numpy(np.int64), runs["rank"].to_numpy(np.int64))
    firsts, offsets = runs["sequence"].to_numpy(np.int64), runs["offset"].to_numpy(np.int64)
    # One sorted number for (length, rank): ranks stay below the number of pieces.
    span = max(lengths.values(), default=0) + 1
    starts = keys[0] * span + keys[1]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place_of = batch["length"].to_numpy() * span + batch["rank"].to_numpy()
            run = np.searchsorted(starts, place_of, side="right") - 1
            arrays = batch.columns[:5] + [pa.array(firsts[run] + place_of - starts[run]), pa.array(offsets[run])]
            yield pa.RecordBatch.from_arrays(arrays, batch.schema.names[:5] + ["sequence_id", "offset"])

    numbered = (pieces.withColumn("one", F.lit(1).cast("long"))
                .withColumn("shuffled", F.xxhash64("doc_id", "piece", "ids_crc32")))
    numbered = running_total(numbered, "length", "shuffled", "one", "rank")
    return (numbered.select(*pieces.columns, "rank")
            .mapInArrow(assign, PIECES + ", sequence_id long, offset long"))


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """The tokenizer file in `tokenizer_dir`, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack(corpus(spark, folder), vocabulary_path())
