"""Token counts of every prefix of a text, by dynamic programming over the tokenizer's merges.

A byte-pair encoding of a prefix ends in exactly one token that may follow the last
token of what stands before it.  So the count of a prefix is that of a shorter one
plus one, and a single pass over a text finds the counts of all its prefixes.  Stored
once, they tell how long a text is in tokens, where it must be cut to fit a budget,
and what any beginning of it costs, without encoding anything again.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.llm.common import byte_characters, corpus

VOCABULARY_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
CACHED_UNITS = 500_000
CACHED_PAIRS = 2_000_000
BATCH_CHARS = 4_000_000

# Unicode white space, which the tokenizer's pattern calls so.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

_counters: dict[int, PrefixCounter] = {}


def _units(first: int, last: int) -> str:
    """The pattern of a unit of text for characters from `first` to `last`.

    Letters and digits are those of the tokenizer library's Unicode version.
    """
    from tokenizers import Regex, pre_tokenizers
    characters = "".join(chr(c) for c in range(first, last + 1) if not 0xD800 <= c < 0xE000)

    def members(pattern: str) -> str:
        runs = pre_tokenizers.Split(Regex(f"{pattern}+"), "removed", invert=True).pre_tokenize_str(characters)
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run, _ in runs)

    letter, digit, space = members(r"\p{L}"), members(r"\p{N}"), WHITE_SPACE
    return f"[{space}]*(?:(?<! )'(?:[stmd]|re|ve|ll)|[{letter}]+|[{digit}]+|[^{space}{letter}{digit}]+)|[{space}]+"


class PrefixCounter(dict):
    """Changes of the token count from character to character, by unit of text.

    A unit is a run of white space with the letters, digits or signs after it.  The
    tokenizer never joins tokens across units, so a text's counts are the sums of its
    units' changes.  Each distinct unit is worked out once.
    """

    def __init__(self, definition: str):
        from ahocorasick import Automaton
        from tokenizers import Tokenizer
        super().__init__()
        self.model = Tokenizer.from_str(definition).model
        self.pairs: dict[tuple[str, str], bool] = {}
        self.bytes = byte_characters()
        self.tokens = Automaton()
        description = json.loads(definition)
        special = sorted((t["content"] for t in description["added_tokens"]), key=len, reverse=True)
        for token in description["model"]["vocab"]:
            if token not in special:
                self.tokens.add_word(token, token)
        self.tokens.make_automaton()
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.unit = re.compile(_units(0, 0xFFFF))

    @cached_property
    def wide_unit(self) -> re.Pattern:
        """For texts with characters beyond 0xFFFF, whose many ranges are slow to test."""
        return re.compile(_units(0, 0x10FFFF))

    def follows(self, before: str, token: str) -> bool:
        """Whether the encoding of both together is just these two tokens."""
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        found = [t.value for t in self.model.tokenize(before + token)]
        known = self.pairs[before, token] = found == ([before, token] if before else [token])
        return known

    def piece(self, text: str) -> list[int]:
        """Token counts after each character of a text that is encoded as one piece."""
        encoded = text.encode()
        spelled = encoded.decode("latin-1").translate(self.bytes)
        last, count = [""] * (len(spelled) + 1), [0] * (len(spelled) + 1)
        known = self.pairs.get
        for at, token in self.tokens.iter(spelled):
            at += 1
            if not count[at]:
                start = at - len(token)
                fits = known((last[start], token))
                if fits or fits is None and self.follows(last[start], token):
                    last[at], count[at] = token, count[start] + 1
        if len(encoded) == len(text):
            return count[1:]
        return [count[e] for e in accumulate(len(c.encode()) for c in text)]

    def __missing__(self, unit: str) -> bytes:
        word = unit.lstrip(WHITE_SPACE)
        blank = len(unit) - len(word)
        counts = self.piece(unit[:blank]) if blank != 1 else [1] if unit[0] < "\x80" else self.piece(unit[0])
        if word:
            # Only a plain space joins the word after it; other white space stands alone.
            joined = unit[blank - 1:blank] == " "
            apart = unit[:blank - 1] if blank else ""
            before = counts[len(apart) - 1] if apart else 0
            if joined:
                found = self.piece(" " + word)[1:]
            else:
                before += self.piece(unit[blank - 1:blank])[0] if blank else 0
                found = self.piece(word)
                if word[0] == "'" and word[1:] in ("re", "ve", "ll"):
                    found[1] = 2  # the sign and the letter are two pieces until the third one comes
            counts = counts + [before + n for n in found]
        changes = array("h", map(sub, counts, [0, *counts])).tobytes()
        if len(self) >= CACHED_UNITS:
            self.clear()
        if len(unit) <= 64:
            self[unit] = changes
        return changes

    def plain(self, text: str) -> np.ndarray:
        """Token counts after each character, special strings read as ordinary text."""
        unit = self.unit if len(text.encode("utf-16-le")) == 2 * len(text) else self.wide_unit
        return np.cumsum(np.frombuffer(b"".join(map(self.__getitem__, unit.findall(text))), np.int16), dtype=np.int32)

    def counts(self, text: str) -> np.ndarray:
        """Token counts of all prefixes, from the empty one to the whole text."""
        parts, end, base = [np.zeros(1, np.int32)], 0, 0
        for found in self.special.finditer(text):
            # A special string is one token once complete; a part of it is ordinary text.
            ordinary = self.plain(text[end:found.end() - 1]) + base
            base = (int(self.plain(text[end:found.start()])[-1]) if found.start() > end else 0) + base + 1
            parts += [ordinary, np.array([base], np.int32)]
            end = found.end()
        return np.concatenate([*parts, self.plain(text[end:]) + base])


def with_prefix_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Each document's `doc_id`, `n_bytes` and `prefix_tokens`.

    Element i of `prefix_tokens` is the number of tokens of the first i characters
    (code points), so the last one is that of the whole text.  It is what the tokenizer
    in `tokenizer_path` (a byte-level BPE for the tokenizers library) gives without added
    tokens.  A null text counts as empty and has the one element 0.  Repeated rows stay,
    an empty table gives no rows, and other columns are not read.  A task holds one text
    with its counts (4 bytes a character) or 4 million characters at a time.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = zlib.crc32(shared.value.encode())
        counter = _counters.get(key) or _counters.setdefault(key, PrefixCounter(shared.value))

        def batch_of(ids: list, sizes: list, counts: list[np.ndarray]) -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, counts)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(counts)))
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), lists],
                                              ["doc_id", "n_bytes", "prefix_tokens"])

        for batch in batches:
            ids, sizes, counts, held = [], [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text.as_py() or ""
                if counts and held + len(text) > BATCH_CHARS:
                    yield batch_of(ids, sizes, counts)
                    ids, sizes, counts, held = [], [], [], 0
                ids.append(doc_id.as_py())
                sizes.append(len(text.encode()))
                counts.append(counter.counts(text))
                held += len(text)
            if counts:
                yield batch_of(ids, sizes, counts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, prefix_tokens array<int>")


def total_tokens(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1).cast("long")


def fitting_chars(prefix_tokens: Column, budget: int) -> Column:
    """Length in characters of the longest beginning of the text that has at most `budget` tokens."""
    beyond = F.array_position(F.transform(F.reverse(prefix_tokens), lambda n: n <= budget), True)
    return F.size(prefix_tokens) - beyond


def truncated(docs: DataFrame, tokenizer_path: str, budget: int) -> DataFrame:
    """`doc_id` and the longest beginning of each text that keeps within `budget` tokens, as `text`.

    Needs a `doc_id` for each text; rows with the same id and text give one row.
    """
    lengths = with_prefix_tokens(docs, tokenizer_path).select(
        F.col("doc_id").alias("_id"), fitting_chars(F.col("prefix_tokens"), budget).alias("_chars"))
    texts = docs.select("doc_id", "text").distinct()
    return (texts.join(lengths.distinct(), F.col("doc_id").eqNullSafe(F.col("_id")))
            .select("doc_id", F.substring("text", F.lit(1), F.col("_chars").cast("int")).alias("text")))


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """The tokenizer file in `tokenizer_dir`, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    counts = with_prefix_tokens(corpus(spark, folder), vocabulary_path())
    tokens = total_tokens(F.col("prefix_tokens"))
    return counts.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > TOKEN_LIMIT).alias("over_limit"))
