"""Token ids of documents in files of length-delimited binary records.

A record is framed as: payload length (unsigned 32 bit), its masked checksum,
the payload, and the payload's masked checksum, all little-endian. The payload
is a presence byte, the document id (signed 64 bit) and the token ids, two bytes
each if the vocabulary allows it, else four. Files follow the order of the ids.
A separate Parquet index holds the place of every record, so a training job can
read records in any order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import work_path
from marquee.sources.tables import read_table

# Words kept by a worker, some 200 bytes each; its memory stays taken when other work follows.
CACHED_WORDS = 600_000
# A call of the tokenizer costs about as much as a hundred words, so texts are encoded in groups.
TEXTS_AT_ONCE = 200
# New words go to the tokenizer as one text, this mark between them, so its fixed cost is paid once.
WORDS_AT_ONCE = 500
WORD_MARK = "\x1e"
_INDEX = "part int, file string, width int, doc_id long, offset long, length long, n_tokens long"


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted by a constant, so checksums of data that hold checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<I", len(payload))
    return length + struct.pack("<I", masked(length)) + payload + struct.pack("<I", masked(payload))


def read_frame(source) -> bytes | None:
    """Payload of the next record, or None at the end; damaged data raises an error."""
    head = source.read(8)
    if not head:
        return None
    length, check = struct.unpack("<II", head)
    if check != masked(head[:4]):
        raise ValueError("damaged record length")
    payload = source.read(length)
    if len(payload) != length or struct.unpack("<I", source.read(4))[0] != masked(payload):
        raise ValueError("damaged record")
    return payload


class Encoder:
    """Token ids of whole texts as bytes. The tokenizer drops white space, so words are encoded once and kept."""

    def __init__(self, file: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.width = 2 if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        self.end = end_id.to_bytes(self.width, "little")
        self.mark = self.tokenizer.encode(WORD_MARK, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}
        self.again: set[str] = set()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        kind = f"<u{self.width}"
        ids = np.array(self.tokenizer.encode_batch_fast([f" {WORD_MARK} ".join(words)], add_special_tokens=False)[0].ids, kind)
        marks = np.flatnonzero(np.isin(ids, self.mark)) * self.width
        if len(self.mark) != 1 or len(marks) != len(words) - 1:
            # The mark has no id of its own, or a word holds it.
            return [np.array(e.ids, kind).tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        data, ends = ids.tobytes(), marks.tolist()
        return [data[start:end] for start, end in zip([0, *(e + self.width for e in ends)], [*ends, len(data)])]

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        words = set().union(*split)
        old = words.intersection(self.known)
        self.again |= old
        if len(self.known) + len(words) - len(old) > CACHED_WORDS:
            # Most words are met in one group of texts only; those met again are worth their place.
            kept = self.again if len(self.again) < CACHED_WORDS // 2 else old
            self.known, self.again = {w: self.known[w] for w in kept}, set()
        new = [w for w in words if w not in self.known]
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at : at + WORDS_AT_ONCE]
            self.known.update(zip(some, self._encode_words(some)))
        return [b"".join(map(self.known.__getitem__, words)) + self.end for words in split]


@lru_cache(maxsize=1)
def _encoder(file: str, end_id: int) -> Encoder:
    return Encoder(file, end_id)


def _write(batches: Iterable[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Writes one file per task attempt; only the attempt that Spark commits gets into the index."""
    task, encode = TaskContext.get(), _encoder(tokenizer, end_id)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.records"
    at, sink = 0, None
    for batch in batches:
        rows, doc_ids = [], batch["doc_id"].to_pylist()
        some = (encode([t.as_py() or "" for t in batch["text"][i : i + TEXTS_AT_ONCE]]) for i in range(0, batch.num_rows, TEXTS_AT_ONCE))
        for doc_id, ids in zip(doc_ids, chain.from_iterable(some)):
            record = frame(struct.pack("<?q", doc_id is not None, doc_id or 0) + ids)
            sink = sink or store.open_output_stream(f"{root}/{name}")
            sink.write(record)
            rows.append((task.partitionId(), name, encode.width, doc_id, at, len(record), len(ids) // encode.width))
            at += len(record)
        if rows:
            kinds = (pa.int32(), pa.string(), pa.int32(), *[pa.int64()] * 4)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in _INDEX.split(", ")])
    if sink:
        sink.close()


def _uri(path: str) -> str:
    return path if ":/" in path else "file://" + os.path.abspath(path)


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encodes every whole text, writes the record files into ``folder``, and returns the index of records.

    Takes ``doc_id`` and ``text``; other columns are ignored. Each text ends with
    ``end_id``; a NULL or empty one has that id alone. Rows go in ascending order
    of the id, NULL ids first, repeated ids by text. The folder must be in storage
    that all executors reach and pyarrow can open.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
    index = f"{folder}/index"
    ordered.mapInArrow(partial(_write, folder=f"{_uri(folder)}/records", tokenizer=tokenizer, end_id=end_id), _INDEX).write.parquet(index)
    return docs.sparkSession.read.schema(_INDEX).parquet(index)


def _parse(payload: bytes, width: int) -> tuple[int | None, np.ndarray]:
    known, doc_id = struct.unpack_from("<?q", payload)
    return doc_id if known else None, np.frombuffer(payload, f"<u{width}", offset=9).astype("<u4")


def read_record(folder: str, file: str, width: int, offset: int) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of the record at one place of the index."""
    store, root = fs.FileSystem.from_uri(f"{_uri(folder)}/records")
    with store.open_input_file(f"{root}/{file}") as source:
        source.seek(offset)
        return _parse(read_frame(source), width)


def _read(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for file, width, start in zip(*(batch[c].to_pylist() for c in ("file", "width", "start"))):
            with store.open_input_stream(f"{root}/{file}", buffer_size=1 << 20) as source:
                rows = []
                while payload := read_frame(source):
                    doc_id, ids = _parse(payload, width)
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """Reads the record files back: per document its number of token ids, those before it, and their CRC-32."""
    files = index.groupBy("part", "file", "width").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "file", "width", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return starts.repartition(parts, "part").mapInArrow(partial(_read, folder=f"{_uri(folder)}/records"), schema)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes ``docs`` as token records to a new shared folder and returns what the files hold."""
    folder = work_path(docs.sparkSession, "token-records", fresh=True)
    return read_token_records(write_token_records(docs, folder, tokenizer or default_tokenizer(), end_id), folder)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token records of all documents, read back."""
    return tokenized(read_table(spark, data_dir, "documents"))
