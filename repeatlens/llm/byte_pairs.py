"""Byte-pair encoding and decoding with an index from each pair to its places.

The distinct words of a record batch lie in one array of symbols.  An index maps each
mergeable pair to all its places there.  Merges are applied to the whole array in ascending rank: every place of the pair
becomes one symbol, and the pairs that arise beside it enter the index.  Frequent words are thus encoded once, and a merge
costs a few array operations however many places it has.
"""

from __future__ import annotations

import heapq
import json
import os
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repeatlens.llm.arrow_text import slices

BATCH_BYTES = 16 << 20
SLICE_BYTES = 4 << 20
KNOWN_WORDS = 1_000_000
#: How byte-level tokenizers of this family cut a text into words.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as itself and the others, in order, from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Merges, token bytes and special tokens of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, byte = spec["model"]["vocab"], byte_of_character()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, number in ids.items():
            self.tokens[number] = bytes(byte[c] for c in token)
        for token, number in self.special.items():
            self.tokens[number] = token.encode()
        self.of_byte = np.array([ids[c] for c, _ in sorted(byte.items(), key=lambda x: x[1])], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left, self.right, self.merged = (np.array(x, np.int64) for x in zip(*((ids[a], ids[b], ids[a + b]) for a, b in pairs), strict=True))
        self.size = len(self.tokens)
        keys = self.left * self.size + self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.find_words = regex.compile(PATTERN)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where none is merged."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)

    def words(self, text: str) -> list[str]:
        """The text cut into words; special tokens stand alone."""
        if self.find_special is None or not any(s in text for s in self.special):
            return self.find_words.findall(text)
        parts = self.find_special.split(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self.find_words.findall(part))]


@lru_cache(4)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def merge_words(vocab: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in a row, and where each word's ids begin (one more at the end)."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    symbols = vocab.of_byte[np.frombuffer(b"".join(words), np.uint8)]
    after = np.arange(1, len(symbols) + 1)
    before = np.arange(-1, len(symbols) - 1)
    after[ends[lengths > 0] - 1] = -1
    before[(ends - lengths)[lengths > 0]] = -1
    index: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def add(places: np.ndarray, ranks: np.ndarray) -> None:
        mergeable = ranks >= 0
        places, ranks = places[mergeable], ranks[mergeable]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        places, ranks = places[order], ranks[order]
        bounds = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            rank = int(ranks[a])
            if rank not in index:
                index[rank] = []
                heapq.heappush(active, rank)
            index[rank].append(places[a:b])

    first = np.flatnonzero(after >= 0)
    add(first, vocab.ranks(symbols[first], symbols[after[first]]))
    while active:
        rank = heapq.heappop(active)
        lists = index.pop(rank)
        left, right, new = int(vocab.left[rank]), int(vocab.right[rank]), int(vocab.merged[rank])
        at = np.concatenate(lists) if len(lists) > 1 else lists[0]
        at = at[(symbols[at] == left) & (after[at] >= 0)]
        at = at[symbols[after[at]] == right]
        if left == right and len(at) > 1:  # in a run such as aaaa, every second place merges
            at = np.unique(at)
            joined = np.concatenate([[False], at[1:] == after[at[:-1]]])
            number = np.arange(len(at))
            at = at[(number - np.maximum.accumulate(np.where(joined, 0, number))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        symbols[at], symbols[gone] = new, -1
        following = after[gone]
        after[at] = following
        has = following >= 0
        before[following[has]] = at[has]
        previous = before[at]
        previous = previous[previous >= 0]
        previous = previous[symbols[previous] != new]  # else it is in the other half already
        places = np.concatenate([at[has], previous])
        add(places, vocab.ranks(symbols[places], symbols[after[places]]))
    alive = symbols >= 0
    starts = np.concatenate([[0], np.cumsum(alive)])[np.concatenate([[0], ends])]
    return symbols[alive].astype(np.int32), starts


class WordNumbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes batches of texts and remembers the words it has met, up to a bound."""

    def __init__(self, path: str):
        self.vocab = vocabulary(path)
        self.forget()

    def forget(self) -> None:
        self.numbers, self.ids, self.starts = WordNumbers(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self) -> None:
        """Merge the words that are new since the last call."""
        new = list(self.numbers)[len(self.starts) - 1 :]
        ids, starts = merge_words(self.vocab, [w.encode() for w in new])
        for k, word in enumerate(new):
            if word in self.vocab.special:  # a special token is never cut; put its id in place of its pieces
                a, b = starts[k], starts[k + 1]
                ids = np.concatenate([ids[:a], [self.vocab.special[word]], ids[b:]]).astype(np.int32)
                starts[k + 1 :] -= b - a - 1
        self.starts = np.concatenate([self.starts, self.starts[-1] + starts[1:]])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array):
        """Lists of token ids for the texts, in slices; null counts as empty."""
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        number, cut = self.numbers.__getitem__, self.vocab.words
        rows = []
        for text in texts:
            found = cut(text.as_py() or "")
            rows.append(np.fromiter(map(number, found), np.int32, len(found)))
        self.learn()
        lengths = np.diff(self.starts)
        for row in rows:
            counts = lengths[row]
            ends = np.cumsum(counts)
            yield self.ids[np.repeat(self.starts[row] - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)]


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    columns = {c: batch.column(k) for k, c in enumerate(batch.schema.names)} | {name: values}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int32), pa.int32()))


def _encode(batches, text: str, into: str, path: str):
    encoder = Encoder(path)
    for batch in slices(batches, text, BATCH_BYTES):
        ids = encoder.encode(batch.column(text))
        for part in slices([batch], text, SLICE_BYTES):
            yield _with_column(part, into, _lists([next(ids) for _ in range(part.num_rows)]))


def _decode(batches, ids: str, into: str, path: str):
    tokens = vocabulary(path).tokens
    for batch in batches:
        texts = [b"".join([tokens[i] for i in row.values.to_numpy()]).decode("utf-8", "replace") if row.is_valid else None for row in batch.column(ids)]
        yield _with_column(batch, into, pa.array(texts, pa.string()))


def _schema(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    fields = {f.name: f for f in df.schema.fields} | {name: T.StructField(name, kind)}
    return T.StructType(list(fields.values()))


def encode(docs: DataFrame, path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of ``text`` as the column ``into``, replacing one of that name.

    ``path`` is a byte-level BPE tokenizer file in JSON, readable on every executor.  Special tokens
    written in a text get their own id; none are added.  Null and empty texts give an empty
    list.  All other columns pass through, and no row depends on another.
    """
    return docs.mapInArrow(partial(_encode, text=text, into=into, path=path), _schema(docs, into, T.ArrayType(T.IntegerType())))


def decode(docs: DataFrame, path: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """Add the text that the token ids of ``ids`` stand for as the column ``into``.

    Special tokens are written out.  Bytes that are no UTF-8 become U+FFFD.  A null list gives null, an empty one
    an empty text.
    """
    return docs.mapInArrow(partial(_decode, ids=ids, into=into, path=path), _schema(docs, into, T.StringType()))


def round_trip_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the number of its tokens, and digests of the token ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode(docs, tokenizer_path()).drop("text")
    decoded = decode(encoded, tokenizer_path())
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
