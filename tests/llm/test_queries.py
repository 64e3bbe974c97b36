"""The jobs over whole tables: every column they promise, recomputed in plain Python."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from salesmart.llm import queries

SOURCE = f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def rows_of(table: str) -> list[dict]:
    return pq.read_table(f"{SOURCE}/{table}.parquet").to_pylist()


def test_nearest_embeddings(spark):
    rows = [r for r in rows_of("embeddings") if r["embedding"]]
    ids = np.array([r["vec_id"] for r in rows])
    vectors = np.floor(64 * np.array([r["embedding"] for r in rows], float)).astype(int)
    want = set()
    for query in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[query]
        best = [k for k in np.lexsort((ids, -scores)) if k != query][:20]
        want |= {(int(ids[query]), rank, int(ids[k]), int(scores[k])) for rank, k in enumerate(best, 1)}
    found = queries.nearest_embeddings(spark, SOURCE).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_encoded_documents(spark):
    tokenizer = Tokenizer.from_file(queries.byte_bpe_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    want = {}
    for row in rows_of("documents"):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        packed = np.array(ids, "<u4").tobytes()
        text = tokenizer.decode(ids, skip_special_tokens=False)
        want[row["doc_id"]] = (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    found = queries.encoded_documents(spark, SOURCE).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == want
