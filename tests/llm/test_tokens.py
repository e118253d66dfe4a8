"""Token ids against the tokenizer libraries applied to whole texts, and back to bytes."""

import random
import unicodedata

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import byte_bpe, token_files
from ledgerline.llm.queries import tokenizer_file
from ledgerline.plans.workspace import new_workspace

#: Invented texts with white space, case, marks and letters of many kinds.
TEXTS = [
    None, "", " ", "  ", "\n", "a", "a  b", " a\n b \n\n c", "x\x1cy \x1c z", "it's 'S don't ''s DON'T", "é É é a ̊",
    "<|endoftext|> a", "　a　b\xa0 c", "a " * 5000, "日本 語 123 4567 x1! 1.", "İstanbul ß ẞ ΑΣ. ſ ﬁ", "tail \n", "rock'n'roll x² ½",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int")


def test_byte_bpe_equals_whole_text_encoding(docs):
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: (r.ids, bytes(r.bytes)) for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()}
    assert found == {i: (whole.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(TEXTS)}


def test_blocks_get_back_the_ids_of_their_words(docs, monkeypatch):
    """Run the steps here, with nothing to fall back on for plain texts."""

    class Ranks:
        value = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))

    plain = docs.where("doc_id in (5, 11, 14, 15)").select("doc_id", "text").toArrow().to_batches()
    answers = list(byte_bpe._encode_words(Ranks)(byte_bpe._send_words(3)(iter(plain))))
    texts = list(byte_bpe._send_texts(iter(plain)))
    assert {x for b in answers for x in b["block"].to_pylist()} == {x for b in texts for x in b["block"].to_pylist()}
    monkeypatch.setattr(byte_bpe, "_encoder", None)
    assert sum(b.num_rows for b in byte_bpe._assemble(Ranks, 3)(iter(answers + texts))) == 4


def test_byte_bpe_of_odd_rows(spark):
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (1, "c")], "doc_id long, text string")
    found = byte_bpe.decode(byte_bpe.encode(rows, ranks), ranks)
    assert sorted((r.doc_id or 0, bytes(r.bytes)) for r in found.collect()) == [(0, b"a b"), (1, b"a b"), (1, b"a b"), (1, b"c")]
    assert byte_bpe.encode(rows.limit(0), ranks).count() == 0


def test_token_files_hold_the_ids_in_order(spark, docs):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer, folder = Tokenizer.from_file(path), new_workspace(spark, "tokens")
    tokenizer.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        token_files.write_tokens(docs.orderBy(F.rand(1)), folder, file.read(), end_id=2)
    start = 0
    for row in token_files.read_tokens(spark, folder).orderBy("doc_id").collect():
        want = [*tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)
    assert row.doc_id == len(TEXTS) - 1


def test_token_files_of_odd_rows(spark):
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    rows = spark.createDataFrame([(1, "b"), (None, "a"), (1, "c")], "doc_id long, text string")
    for part, want in ((rows, [(None, 0), (1, 1), (1, 2)]), (rows.limit(0), [])):
        folder = new_workspace(spark, "tokens")
        token_files.write_tokens(part, folder, definition)
        assert [(r.doc_id, r.start) for r in token_files.read_tokens(spark, folder).orderBy("start").collect()] == want


def test_planes_round_trip_over_several_chunks(tmp_path):
    ids = np.random.default_rng(1).integers(0, 2**32, 3 * token_files.CHUNK_IDS + 7, dtype=np.uint32)
    with open(tmp_path / "f", "wb") as out:
        writer = token_files.PlaneWriter(out)
        for part in np.array_split(ids, 10):
            writer.add(part.tobytes())
        writer._flush(last=True)
    names = ["offset", "n_ids", *(f"plane{k}" for k in range(token_files.PLANES))]
    with open(tmp_path / "f", "rb") as source:
        read = b"".join(token_files._planes(source, dict(zip(names, chunk))).tobytes() for chunk in writer.index)
    assert read == ids.tobytes()


def test_words_of_any_script_with_marks_after_them():
    rng = random.Random(4)
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    encoder, library = token_files.WordEncoder(definition), Tokenizer.from_str(definition)
    letters = [c for c in map(chr, range(0x21, 0x1F000)) if c.isalpha() or unicodedata.category(c)[0] in "MN"]
    odd = [c for c in letters if not unicodedata.normalize("NFC", c).lower()[-1:].isalnum()]
    words = ["BELEDİYESİ.", "क़."] + ["".join(rng.choices(letters, k=rng.randint(0, 3))) + rng.choice(letters + odd * 20)
                                     + "".join(rng.choices(".,;:!?)\"'-", k=rng.randint(0, 3))) for _ in range(8000)]
    for i in range(0, len(words), 4):
        text = " ".join(words[i:i + 4])
        assert encoder.encode([text])[0] == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), ascii(text)
