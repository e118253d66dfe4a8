"""Byte-level BPE over a corpus: every distinct word is encoded once, globally.

Encoding.  Documents are packed into blocks of a few megabytes.  Each block
sends its distinct words, dealt by word, to the tasks that encode them; all
copies of a word meet in one task, which runs the tokenizer on it once.  The
ids return to the block, where every word is replaced by its ids in order of
position.  Words travel in compressed lists, one per block and task, so the
exchange carries vocabularies and never one row for each word of the text.

Decoding looks every id up in the table of token bytes and concatenates.

A word is what stands between two single spaces, with the space before it:
the tokenizer's split pattern always starts a new match there, so words can be
encoded apart.  Texts where spaces meet other white space are cut by a
slower pattern with the same property.
"""

from __future__ import annotations

import base64
import re
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Unicode white space, as the split pattern's \s has it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
EDGE = re.compile(f"[{SPACE}]")
BLOCK_BYTES = 10_000_000
BATCH_BYTES = 4_000_000

BLOCK_SCHEMA = T.StructType([
    T.StructField("block", T.LongType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a local rank file of ``base64 id`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}


def _pack(data: bytes) -> bytes:
    return zstandard.compress(data, 3)


def _plain(word: str) -> bool:
    """Whether a part between two spaces neither is empty nor has white space at its ends."""
    return bool(word) and not EDGE.match(word[0]) and not EDGE.match(word[-1])


def _number(docs: pa.Table) -> int:
    """A number for a block that follows from its texts alone, wherever and however often it is read."""
    crc, adler = 0, 1
    for chunk in docs.column("text").cast(pa.large_binary()).chunks:
        edges = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = memoryview(chunk.buffers()[2] or b"")[edges[0]:edges[-1]]
        crc, adler = zlib.crc32(data, crc), zlib.adler32(data, adler)
    return crc << 31 ^ adler


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The partition's documents in blocks of bounded length, each with its number."""
    held, size = [], 0
    for batch in batches:
        lengths = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
        at = 0
        while at < batch.num_rows:
            before = lengths[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(lengths, before + BLOCK_BYTES - size, "right")))
            held.append(batch.slice(at, end - at))
            size += int(lengths[end - 1] - before)
            at = end
            if size >= BLOCK_BYTES or at < batch.num_rows:
                docs = pa.Table.from_batches(held)
                yield _number(docs), docs
                held, size = [], 0
    if held:
        docs = pa.Table.from_batches(held)
        yield _number(docs), docs


def _word_lists(texts: list[str | None], n_parts: int) -> dict[int, bytes]:
    """The distinct words of some texts, as one text for each part of the vocabulary.

    Words after a space come first, then two spaces, then words that start a text.
    """
    spaced: set[str] = set()
    first: set[str] = set()
    for text in texts:
        if text:
            head, *rest = text.split(" ")
            first.add(head)
            spaced.update(rest)
    lists: list[dict[int, list[str]]] = []
    for found in (spaced, first):
        words = sorted(filter(_plain, found))
        parts = (hash_array(np.array(words, object), categorize=False) % n_parts).tolist() if words else []
        lists.append({})
        for word, part in zip(words, parts):
            lists[-1].setdefault(part, []).append(word)
    both = lists[0].keys() | lists[1].keys()
    return {k: "  ".join(" ".join(x.get(k, ())) for x in lists).encode() for k in sorted(both)}


def _words(content: bytes) -> list[str]:
    """The words of one such list as the tokenizer gets them, with the space before them."""
    spaced, first = content.decode().split("  ")
    return [" " + w for w in spaced.split(" ") if w] + [w for w in first.split(" ") if w]


def _rows(block: int, parts: list[int], contents: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch({"block": pa.array([block] * len(parts), pa.int64()), "part": pa.array(parts, pa.int32()),
                            "content": pa.array(contents, pa.binary())})


def _send_words(n_parts: int):
    """Each block's distinct words, one row for each part of the vocabulary."""

    def run(batches):
        for block, docs in _blocks(batches):
            lists = _word_lists(docs.column("text").to_pylist(), n_parts)
            yield _rows(block, list(lists), [_pack(x) for x in lists.values()])

    return run


def _send_texts(batches):
    """Each block's documents as one compressed row; part -1 tells it from the words."""
    for block, docs in _blocks(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, docs.schema) as out:
            out.write_table(docs)
        yield _rows(block, [-1], [_pack(sink.getvalue())])


def _encoder(ranks: dict[bytes, int]):
    """A function from a text to its ids as little-endian 32-bit numbers."""
    encode = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: array("I", encode(text)).tobytes()


def _encode_words(ranks):
    """Replace each list of words by a checksum of it, the words' numbers of ids and the ids.

    All copies of a word come to one task, which encodes it once.
    """

    def run(batches):
        encode, known = _encoder(ranks.value), {}
        for batch in batches:
            out = []
            for packed in batch.column("content").to_pylist():
                content = zstandard.decompress(packed)
                words = _words(content)
                known.update((w, encode(w)) for w in words if w not in known)
                ids = [known[w] for w in words]
                sizes = np.fromiter(map(len, ids), "<u4", len(ids)) // 4
                low, high = np.frombuffer(b"".join(ids), "<u2").reshape(-1, 2).T
                out.append(_pack(struct.pack("<II", zlib.crc32(content), len(ids)) + sizes.tobytes()
                                 + low.tobytes() + high.tobytes()))
            yield batch.set_column(2, "content", pa.array(out, pa.binary()))

    return run


def _assemble(ranks, n_parts: int):
    """Replace the words of each block's texts by their ids, in order of position."""

    def dictionaries(lists: dict[int, bytes], answers: dict[int, bytes]) -> tuple[dict, dict]:
        spaced, first = {}, {}
        for part, content in lists.items():
            answer = answers.get(part, b"")
            checksum, n = struct.unpack("<II", answer[:8]) if answer else (None, 0)
            if checksum != zlib.crc32(content):
                continue  # the block was dealt anew with other rows; its words are encoded here
            ends = np.concatenate([[0], np.cumsum(np.frombuffer(answer, "<u4", n, 8), dtype=np.int64)])
            halves = np.frombuffer(answer, "<u2", offset=8 + 4 * n).reshape(2, -1)
            raw, ends = np.ascontiguousarray(halves.T).tobytes(), (4 * ends).tolist()
            for word, a, b in zip(_words(content), ends[:-1], ends[1:], strict=True):
                if word[0] == " ":
                    spaced[word[1:]] = raw[a:b]
                else:
                    first[word] = raw[a:b]
        return spaced, first

    def run(batches):
        encode, block, answers = None, None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != block:
                    block, answers = row["block"], {}
                if row["part"] >= 0:
                    answers[row["part"]] = zstandard.decompress(row["content"])
                    continue
                docs = pa.ipc.open_stream(zstandard.decompress(row["content"])).read_all()
                keys, texts = docs.column("doc_id"), docs.column("text").to_pylist()
                spaced, first = dictionaries(_word_lists(texts, n_parts), answers)
                answers, held, size, start = {}, [], 0, 0
                for i, text in enumerate(texts, 1):
                    head, *rest = (text or "").split(" ")
                    try:
                        ids = first[head] + b"".join(map(spaced.__getitem__, rest)) if text else b""
                    except KeyError:  # white space other than single spaces, or a word without an answer
                        encode = encode or _encoder(ranks.value)
                        ids = b"".join(map(encode, PIECE.findall(text)))
                    held.append(ids)
                    size += len(ids)
                    if size >= BATCH_BYTES or i == len(texts):
                        ends = np.cumsum([0, *map(len, held)]) // 4
                        yield pa.record_batch({
                            "doc_id": keys.slice(start, len(held)).combine_chunks(),
                            "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                            pa.array(np.frombuffer(b"".join(held), "<i4"))),
                        })
                        held, size, start = [], 0, i
                del docs, keys, texts, spaced, first  # before the next block takes their room

    return run


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``(doc_id, ids array<int>)``: the BPE ids of every whole text, one row for each input row.

    Null and empty texts have no ids.  Rows that repeat, or share or lack a
    doc_id, are encoded like any other.  Special tokens have no meaning:
    their strings are ordinary text.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(ranks)  # one vocabulary, whatever the corpus
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sent = docs.mapInArrow(_send_words(tasks), BLOCK_SCHEMA)
    known = sent.repartition(tasks, "part").mapInArrow(_encode_words(table), BLOCK_SCHEMA)
    texts = docs.mapInArrow(_send_texts, BLOCK_SCHEMA)
    met = known.unionByName(texts).repartition(tasks, "block").sortWithinPartitions("block", F.desc("part"))
    out = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return met.mapInArrow(_assemble(table, tasks), out)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``bytes``: the token bytes of each row's ``ids``, one after another; empty for none.

    The bytes are those of the text, but ids that were cut may end within a
    character, so they stay bytes.  A null list gives null.
    """
    table = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        by_id = {i: token for token, i in table.value.items()}
        tokens = pa.array([by_id.get(i) for i in range(max(by_id, default=-1) + 1)], pa.binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = rows.column("ids")
                ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
                found = tokens.take(ids.flatten())
                offsets = np.frombuffer(found.buffers()[1], np.int32, len(found) + 1) if len(found) else np.zeros(1, np.int32)
                joined = pa.BinaryArray.from_buffers(
                    pa.binary(), rows.num_rows, [None, pa.py_buffer(offsets[ends].astype(np.int32)), found.buffers()[2] or pa.py_buffer(b"")])
                yield rows.append_column("bytes", pc.if_else(pc.is_valid(ids), joined, None))

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("bytes", T.BinaryType())]))
