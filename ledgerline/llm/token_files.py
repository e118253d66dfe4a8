"""Token ids of a corpus in compact binary files, written and read by Spark tasks.

Layout of one file, little-endian throughout::

    magic  b"PLANES01"
    chunks one after another; each holds up to CHUNK_IDS ids.  The ids are 32-bit
           numbers, transposed into four byte planes (all lowest bytes, then all
           second bytes, and so on), each plane compressed with zstandard
    footer Arrow stream of the documents: doc_id, n_tokens; in order
           Arrow stream of the chunk index: offset, n_ids, sizes of the four planes
    tail   the two streams' sizes as 64-bit numbers, then the magic again

In one plane neighbouring bytes are alike: the upper planes of a vocabulary under
65,536 are all zero and vanish, and the second is far from random.

The files of a folder form one sequence of ids, in ascending doc_id.  Every task
writes a file under a name of its own; the list of files that count is a Parquet
table written by Spark, so a task that ran twice or was lost leaves at most a
file that no list names.
"""

from __future__ import annotations

import re
import struct
import unicodedata
import uuid
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

MAGIC = b"PLANES01"
CHUNK_IDS = 1 << 18
PLANES = 4
#: A worker forgets the words it has encoded beyond this many, to bound its memory.
KNOWN_WORDS = 1_000_000
#: ASCII marks that always form tokens apart from a letter or digit before them.
MARKS = ".,;:!?*$%&#|\"()"

FILE_SCHEMA = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("n_docs", T.LongType()),
    T.StructField("n_ids", T.LongType()),
])


def _open(folder: str):
    uri = re.sub(r"^file:/+", "/", folder)
    return pyarrow.fs.FileSystem.from_uri(uri)


#: What str.split() takes for white space, but a tokenizer's \\s doesn't.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def _words(text: str) -> list[str]:
    if any(c in text for c in SEPARATORS):
        return re.findall(rf"(?:\S|[{SEPARATORS}])+", text)
    return text.split()


class WordEncoder:
    """Ids of whole texts under a tokenizer that drops white space, each word encoded once.

    Such a tokenizer gives the words of a text the same ids apart as together.
    Lower-case forms and trailing marks are shared between words where that is
    exact: an ASCII word's lower-case form, when the tokenizer lower-cases, and
    marks after a letter or digit, which never belong to the same token.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self.known: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}

    def _stems(self, stems: set[str]) -> None:
        """Encode new stems; plain words together, as one text is far cheaper than many."""
        new = [s for s in stems if s not in self.stems]
        plain = [s for s in new if s.isascii() and s.isalpha()
                 or s.lower().isalpha() and unicodedata.is_normalized("NFC", s)]
        if plain:
            found = self.tokenizer.encode(" ".join(plain), add_special_tokens=False)
            ids, word = np.array(found.ids, "<u4"), np.array(found.word_ids)
            cuts = np.flatnonzero(np.diff(word)) + 1
            if len(cuts) == len(plain) - 1:
                at = [0, *cuts.tolist(), len(ids)]
                raw = ids.tobytes()
                self.stems.update((s, raw[4 * a:4 * b]) for s, a, b in zip(plain, at, at[1:]))
        rest = [s for s in new if s not in self.stems]
        for s, found in zip(rest, self.tokenizer.encode_batch(rest, add_special_tokens=False)):
            self.stems[s] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text; none for null."""
        if len(self.known) > KNOWN_WORDS:
            self.known, self.stems = {}, {}
        split = [_words(t or "") for t in texts]
        new = {w for x in split for w in x}.difference(self.known)
        cut = {}
        for w in new:
            stem = w.rstrip(MARKS)
            # Some letters end in a combining mark once normalised, which goes with the marks that follow.
            if stem == w or not stem or not unicodedata.normalize("NFC", stem).lower()[-1:].isalnum():
                stem = w
            cut[w] = (stem.lower() if stem.isascii() else stem, w[len(stem):])
        self._stems({x for pair in cut.values() for x in pair if x})
        for w, (stem, marks) in cut.items():
            self.known[w] = self.stems[stem] + (self.stems[marks] if marks else b"")
        return [b"".join(map(self.known.__getitem__, x)) for x in split]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a worker, so that words known from one serve the next."""
    return WordEncoder(definition)


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


class PlaneWriter:
    """Appends ids to an open file in chunks of byte planes."""

    def __init__(self, out):
        self.out, self.held, self.size, self.index = out, [], 0, []
        self.zstd = zstandard.ZstdCompressor(level=3)
        self.at = out.write(MAGIC)

    def add(self, ids: bytes) -> None:
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= 4 * CHUNK_IDS:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        data = b"".join(self.held)
        whole = len(data) if last else len(data) - len(data) % (4 * CHUNK_IDS)
        for i in range(0, whole, 4 * CHUNK_IDS):
            block = np.frombuffer(data[i:min(i + 4 * CHUNK_IDS, whole)], np.uint8).reshape(-1, PLANES)
            planes = [self.zstd.compress(np.ascontiguousarray(block[:, k])) for k in range(PLANES)]
            self.index.append([self.at, len(block), *map(len, planes)])
            self.at += self.out.write(b"".join(planes))
        self.held, self.size = [data[whole:]], len(data) - whole

    def close(self, docs: pa.Table) -> None:
        self._flush(last=True)
        names = ["offset", "n_ids", *(f"plane{k}" for k in range(PLANES))]
        columns = np.array(self.index, np.int64).reshape(-1, len(names)).T
        parts = [_stream(docs), _stream(pa.table(list(map(pa.array, columns)), names=names))]
        self.out.write(b"".join([*parts, struct.pack("<QQ", *map(len, parts)), MAGIC]))


def write_tokens(docs: DataFrame, folder: str, definition: str, end_id: int | None = None) -> None:
    """Encode every whole text and write the ids in ascending doc_id to files in ``folder``.

    ``definition`` is the JSON text of a tokenizer that drops white space.
    ``end_id`` is appended to each document.  Null and empty texts give the end
    id alone.  Rows without a doc_id come first; rows that repeat a doc_id stand
    side by side.  An empty table gives an empty list of files.
    """
    definition = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def run(batches):
        batches = (b for b in batches if b.num_rows)
        if (first := next(batches, None)) is None:
            return
        encoder = _encoder(definition.value)
        fs, root = _open(folder)
        fs.create_dir(root, recursive=True)
        path = f"tokens-{uuid.uuid4().hex}.bin"
        keys, sizes = [], []
        with fs.open_output_stream(f"{root}/{path}") as out:
            writer, batch = PlaneWriter(out), first
            while batch is not None:
                keys.append(batch.column("doc_id"))
                for i in range(0, batch.num_rows, 200):
                    for ids in encoder.encode(batch.column("text").slice(i, 200).to_pylist()):
                        writer.add(ids + end)
                        sizes.append((len(ids) + len(end)) // 4)
                batch = next(batches, None)
            writer.close(pa.table({"doc_id": pa.chunked_array(keys), "n_tokens": pa.array(sizes, pa.int64())}))
        yield pa.record_batch({"position": [TaskContext.get().partitionId()], "path": [path],
                               "n_docs": [len(sizes)], "n_ids": [sum(sizes)]})

    ordered = docs.select("doc_id", F.col("text").cast("string").alias("text")).repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(run, FILE_SCHEMA).write.parquet(f"{folder}/files")


def _planes(source, chunk: dict) -> np.ndarray:
    source.seek(chunk["offset"])
    block = np.empty((chunk["n_ids"], PLANES), np.uint8)
    for k in range(PLANES):
        raw = zstandard.decompress(source.read(chunk[f"plane{k}"]), max_output_size=chunk["n_ids"])
        block[:, k] = np.frombuffer(raw, np.uint8)
    return block


def read_tokens(spark: SparkSession, folder: str, id_type: T.DataType | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the files of ``folder``.

    ``start`` counts the ids of all documents before it in the whole sequence.
    ``ids`` are little-endian unsigned 32-bit numbers, as bytes.  The list of
    files, one short row each, passes through the driver to number them.
    """
    files = sorted(spark.read.schema(FILE_SCHEMA).parquet(f"{folder}/files").collect())
    starts = accumulate((f["n_ids"] for f in files), initial=0)
    rows = [(i, f["path"], start) for i, (f, start) in enumerate(zip(files, starts))]
    schema = T.StructType([
        T.StructField("doc_id", id_type or T.LongType()), T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])

    def run(batches):
        for file in (row for batch in batches for row in batch.to_pylist()):
            fs, root = _open(folder)
            with fs.open_input_file(f"{root}/{file['path']}") as source:
                size = source.size()
                source.seek(size - 24)
                n_docs, n_index, magic = struct.unpack("<QQ8s", source.read(24))
                if magic != MAGIC:
                    raise ValueError(f"{file['path']} is not a complete token file")
                source.seek(size - 24 - n_index - n_docs)
                docs = pa.ipc.open_stream(source.read(n_docs)).read_all()
                chunks = iter(pa.ipc.open_stream(source.read(n_index)).read_all().to_pylist())
                data, at, start = b"", 0, file["start"]
                sizes, out, first = docs.column("n_tokens").to_pylist(), [], 0
                for i, n in enumerate(sizes, 1):
                    if len(data) - at < 4 * n:
                        parts, have = [data[at:]], len(data) - at
                        while have < 4 * n:
                            parts.append(_planes(source, next(chunks)).tobytes())
                            have += len(parts[-1])
                        data, at = b"".join(parts), 0
                    out.append(data[at:at + 4 * n])
                    at += 4 * n
                    if i - first == 200 or i == len(sizes):
                        ends = np.cumsum([0, *sizes[first:i]]) + start
                        yield pa.record_batch({
                            "doc_id": docs.column("doc_id").slice(first, i - first).combine_chunks(),
                            "start": pa.array(ends[:-1]), "n_tokens": pa.array(np.diff(ends)),
                            "ids": pa.array(out, pa.binary()),
                        })
                        out, first, start = [], i, int(ends[-1])

    listed = spark.createDataFrame(rows, "file int, path string, start long")
    return listed.repartitionByRange(max(1, len(rows)), "file").mapInArrow(run, schema)
