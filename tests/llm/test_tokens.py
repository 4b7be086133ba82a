import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterframe.llm import byte_bpe, packing, token_count

ODD = [
    "", " ", "\n\n  a", "a" * 3000, "ab" * 400 + " x", "I'll don't WE'LL", "日本語" * 120, "🙂" * 80, "ΣΑΣ İ ﬁ é", "x\x1c\x85y",
    "<|endoftext|> and <|startoftext|>", "Größe, ação, żółć 12345 ½ ²",
]


def random_texts(n=200):
    rng = random.Random(1)
    kinds = [(32, 127), (0xA0, 0x250), (0x370, 0x500), (0x4E00, 0x4F00), (9, 14)]
    return ["".join(chr(rng.randrange(*rng.choice(kinds))) for _ in range(rng.randrange(200))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows(spark):
    texts = [None, *ODD, *random_texts()]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, rows, tokenizers_folder):
    path = os.path.join(tokenizers_folder, "byte_bpe_multi_50k.tiktoken")
    encoded = rows.withColumn("ids", byte_bpe.encode(spark, F.col("text"), path))
    found = encoded.withColumn("back", byte_bpe.decode(spark, F.col("ids"), path)).collect()
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=byte_bpe.read_tokens(byte_bpe.read_vocabulary(path)))
    for row in found:
        assert row.ids == library.encode_ordinary(row.text or ""), row.text
        assert bytes(row.back).decode() == (row.text or "")


def test_counts_are_those_of_the_library(spark, rows, tokenizers_folder):
    path = os.path.join(tokenizers_folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in rows.withColumn("n", token_count.token_count(spark, F.col("text"), path)).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text


def test_pieces_put_together_are_the_documents(rows, tokenizers_folder):
    path = os.path.join(tokenizers_folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack(rows, path, longest=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length & (p.length - 1) == 0 and p.length <= 64 and p.offset == 0 for p in pieces)
    by_doc = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = by_doc.setdefault(p.doc_id, [])
        assert p.start == len(ids)
        ids += np.frombuffer(p.ids, "<u4").tolist()
    for row in rows.collect():
        assert by_doc[row.doc_id] == [*library.encode(row.text or "", add_special_tokens=False).ids, 0]


def test_piece_lengths():
    assert packing.piece_lengths(2053, 1024) == [1024, 1024, 4, 1]
    assert packing.piece_lengths(1, 1024) == [1]


def test_empty_table(spark, rows, tokenizers_folder):
    none = rows.where("false")
    assert packing.pack(none, os.path.join(tokenizers_folder, "byte_bpe_50k.json")).count() == 0
    assert none.select(byte_bpe.encode(spark, F.col("text"), os.path.join(tokenizers_folder, "byte_bpe_multi_50k.tiktoken"))).count() == 0
