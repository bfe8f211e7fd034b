"""Token ids of a corpus as compact files, in the order of the document ids.

Each file is Parquet with one row for each block: the documents in it, how many ids each has, how many ids of the same file
part come before, and the ids as a block of ``range_coder``.  Blocks are coded and checked independently of each other, so
a reader can start at any of them, and a lost task writes its part again.
"""

from __future__ import annotations

import uuid
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repeatlens.llm.arrow_text import slices
from repeatlens.llm.byte_pairs import WordNumbers, tokenizer_path
from repeatlens.llm.range_coder import decode_block, encode_block
from repeatlens.sources.sinks import shared_state_dir

BLOCK_IDS = 1 << 20
KNOWN_WORDS = 800_000
WORDS_AT_ONCE = 5_000
MARK = "^"
ROW_GROUP_BYTES = 16 << 20
FILE_SCHEMA = "part int, block int, ids_before long, doc_ids array<long>, lengths array<int>, data binary"


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space, each different word once.

    Words stand between ASCII white space, which no token of such a tokenizer spans.  New words are encoded many at a time,
    with a mark between them that is a single token; words that hold the mark are encoded by themselves.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        (self.mark,) = self._ids(MARK)
        self.forget()

    def forget(self) -> None:
        self.numbers, self.ids, self.starts = WordNumbers(), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def learn(self) -> None:
        """Encode the words that are new since the last call."""
        new = [w.decode() for w in list(self.numbers)[len(self.starts) - 1 :]]
        found, ends = [self.ids], [self.starts]
        for k in range(0, len(new), WORDS_AT_ONCE):
            part = new[k : k + WORDS_AT_ONCE]
            marked = [(i, w) for i, w in enumerate(part) if MARK in w]
            for i, _ in marked:
                part[i] = ""
            ids = np.array(self._ids(f" {MARK} ".join([*part, ""])), np.int64)
            at = np.flatnonzero(ids == self.mark)
            lengths, ids = np.diff(at, prepend=-1) - 1, np.delete(ids, at)
            for i, word in marked:
                own = self._ids(word)
                ids = np.insert(ids, lengths[:i].sum(), own)
                lengths[i] = len(own)
            found.append(ids)
            ends.append(ends[-1][-1] + np.cumsum(lengths))
        self.ids, self.starts = np.concatenate(found), np.concatenate(ends)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text ended by ``end_id``, and the number of ids of each."""
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        number = self.numbers.__getitem__
        words = [np.fromiter(map(number, found), np.int64, len(found)) for found in (t.as_py().split() for t in pc.fill_null(texts.cast(pa.binary()), b""))]
        self.learn()
        row = np.concatenate(words)
        counts = np.diff(self.starts)[row]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(self.starts[row] - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)]
        text_ends = np.concatenate([[0], ends])[np.cumsum([len(w) for w in words])]
        return np.insert(ids, text_ends, end_id), np.diff(text_ends, prepend=0) + 1


@lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that they share the words."""
    return WordEncoder(path)


def _blocks(batches, path: str, end_id: int, block_ids: int):
    encoder, part = word_encoder(path), TaskContext.get().partitionId()
    docs, lengths, ids, size, before, number = [], [], [], 0, 0, 0

    def block() -> pa.RecordBatch:
        columns = [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([before], pa.int64()), pa.array([docs], pa.list_(pa.int64()))]
        columns += [pa.array([np.concatenate(lengths)], pa.list_(pa.int32())), pa.array([encode_block(np.concatenate(ids))], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["part", "block", "ids_before", "doc_ids", "lengths", "data"])

    for batch in slices(batches, "text"):
        found, counts = encoder.encode(batch.column("text"), end_id)
        docs += batch.column("doc_id").to_pylist()
        lengths.append(counts)
        ids.append(found)
        size += len(found)
        if size >= block_ids:
            yield block()
            before, number = before + size, number + 1
            docs, lengths, ids, size = [], [], [], 0
    if docs:
        yield block()


def write_token_files(docs: DataFrame, folder: str, path: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 2, block_ids: int = BLOCK_IDS) -> None:
    """Write the token ids of all texts to the new ``folder``, in ascending order of ``doc_id``.

    ``path`` is a tokenizer file in JSON whose tokens never hold white space; every executor reads it.  No special tokens are added but ``end_id``
    after each text, which is all that a null or empty text has.  Rows without an id come first; rows that repeat an id are all
    written, ordered by text.  A block holds whole documents, and a little over ``block_ids`` ids unless a document is longer.
    Other columns are not stored, and an empty table gives an empty folder of files.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = rows.mapInArrow(partial(_blocks, path=path, end_id=end_id, block_ids=block_ids), FILE_SCHEMA)
    blocks.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)


def _documents(batches, first: dict[int, int]):
    for batch in batches:
        for row in range(batch.num_rows):
            part, before, docs, lengths, data = (batch.column(c)[row] for c in ("part", "ids_before", "doc_ids", "lengths", "data"))
            ids = decode_block(data.as_py()).astype("<u4")
            ends = np.cumsum(lengths.values.to_numpy(), dtype=np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            offsets = pa.py_buffer((4 * np.append(starts, ends[-1])).astype(np.int32))
            texts = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([docs.values, pa.array(starts + first[part.as_py()] + before.as_py()), texts], ["doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents stored in ``folder``: doc_id, start (the number of ids before it in the whole corpus), ids.

    ``ids`` are little-endian unsigned 32-bit numbers.  A damaged block raises an error.
    The driver holds one number for each task that wrote.
    """
    blocks = spark.read.schema(FILE_SCHEMA).parquet(folder)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = blocks.groupBy("part").agg(F.max(F.col("ids_before") + size).alias("ids")).orderBy("part").collect()
    ends = np.cumsum([p["ids"] for p in parts], dtype=np.int64).tolist()
    first = {p["part"]: end - p["ids"] for p, end in zip(parts, ends, strict=True)}
    return blocks.mapInArrow(partial(_documents, first=first), "doc_id long, start long, ids binary")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: where each starts, its number of ids and their checksum."""
    folder = f"{shared_state_dir(spark)}/token-files-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_token_files(docs, folder, tokenizer_path("word_bpe_49k.json"))
    stored = read_token_files(spark, folder)
    return stored.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
