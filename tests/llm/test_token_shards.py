from __future__ import annotations

import zlib

import numpy as np
from corpus import SCHEMA, documents
from tokenizers import Tokenizer

from paylens.llm.mixing import mix
from paylens.llm.queries import document_tokens, tokenizer_path
from paylens.llm.staging import fresh_path
from paylens.llm.token_shards import PerfectHash, look_up, read_documents, write_shards
from paylens.llm.tokens import encoder

SPACES = ["a   b", " \n\n  x\t y ", "don't  'll \r\n", "  wide  　b", "a\x1c b!\x1f", "x <|endoftext|> y", "tail  ", "!? ...  12 3a"]


def plain_ids(texts: list[str]) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4") for t in texts]


def test_pieces_give_the_ids_of_the_whole_text():
    texts = SPACES + [row[1] or "" for row in documents()]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder(tokenizer_path())(texts)]
    assert found == [ids[:-1].tolist() for ids in plain_ids(texts)]


def test_perfect_hash_gives_every_key_its_own_slot():
    hashes = mix(np.arange(5000), 0)
    index = PerfectHash.load(memoryview(PerfectHash.build(hashes).dump()))
    assert sorted(index.slots(hashes)) == list(range(5000))


def test_round_trip_in_key_order(spark):
    rows = documents() + [(3, "again", None, None, None), (None, "no key", None, None, None), (None, None, None, None, None)]
    path = fresh_path(spark, "shards")
    write_shards(spark.createDataFrame(rows, SCHEMA).repartition(5), path, tokenizer_path())
    found = read_documents(spark, path).orderBy("start").collect()
    ids = plain_ids([row[1] or "" for row in rows])
    expected = sorted((str(row[0]), len(x), zlib.crc32(x.tobytes())) for row, x in zip(rows, ids))
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in found) == expected
    keys = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert keys == sorted(keys)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    hits = {r.doc_id: r.ids for r in look_up(spark, path, [0, 7, 99999]).collect()}
    assert hits == {0: ids[0].tolist(), 7: ids[7].tolist()}


def test_end_ids_of_two_bytes(spark):
    path = fresh_path(spark, "shards")
    write_shards(spark.createDataFrame([(1, "one"), (2, "")], "doc_id long, text string"), path, tokenizer_path(), end_id=50000)
    found = {r.doc_id: r.ids for r in look_up(spark, path, [1, 2]).collect()}
    assert found == {1: [*plain_ids(["one"])[0][:-1].tolist(), 50000], 2: [50000]}


def test_empty_and_stored_tables(spark, odd):
    path = fresh_path(spark, "shards")
    write_shards(spark.createDataFrame([], SCHEMA), path, tokenizer_path())
    assert read_documents(spark, path).count() == 0
    assert document_tokens(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
