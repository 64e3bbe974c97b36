"""BPE encoding and decoding of whole texts, long ones in parallel parts.

Most texts are encoded where they lie.  A long text is halved until its parts
are small, the parts are encoded by different tasks, and neighbours are joined
pair by pair up the tree.  At each join a window of tokens on both sides is
encoded again and grown until its first and last tokens are those that the
two sides already have.  From there on every token has the neighbours it has
when the whole text is encoded at once, so the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import batches
from salesmart.llm.tokenizer import WordEncoder, load_tokenizer

IDS = np.dtype("<u4")


def packed(encoding) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return np.array(encoding.ids, IDS).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path, packed)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes each token id stands for.

    Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the others as the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    tokenizer = load_tokenizer(path)
    table = [b""] * tokenizer.get_vocab_size()
    for token, k in tokenizer.get_vocab(with_added_tokens=False).items():
        table[k] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    for k, added in tokenizer.get_added_tokens_decoder().items():
        table[k] = added.content.encode()
    return table


def decode_ids(ids: bytes | None, path: str) -> str:
    """The text of packed token ids; broken characters become U+FFFD."""
    table = token_bytes(path)
    return b"".join(map(table.__getitem__, np.frombuffer(ids or b"", IDS).tolist())).decode(errors="replace")


def split_points(text: str, leaf_chars: int, special: list[str]) -> list[int]:
    """Ends of the leaves made by halving a text until no part is over ``leaf_chars``.

    A cut inside a special string moves to the start of that string; a part
    that begins with the string there is not cut again.
    """

    def halve(start: int, end: int) -> list[int]:
        middle = (start + end) // 2
        for token in special:
            at = text.find(token, max(start, middle - len(token) + 1), middle + len(token) - 1)
            middle = at if start <= at < middle else middle
        if end - start <= leaf_chars or middle == start:
            return [end]
        return halve(start, middle) + halve(middle, end)

    return halve(0, len(text))


def join_ids(left: np.ndarray, right: np.ndarray, path: str, window: int = 8) -> np.ndarray:
    """Token ids of two neighbouring texts as if they had been encoded together."""
    table = token_bytes(path)
    while left.size and right.size:
        first, last = max(0, left.size - window), min(right.size, window)
        before = b"".join(table[k] for k in left[first:].tolist())
        after = b"".join(table[k] for k in right[:last].tolist())
        try:
            text = (before + after).decode()
        except UnicodeDecodeError:  # a side begins or ends inside a character
            text = None
        if text is not None:
            again = np.frombuffer(b"".join(encoder(path).words([text])[0]), IDS)
            if (first == 0 or again[0] == left[first]) and (last == right.size or again[-1] == right[last - 1]):
                return np.concatenate((left[:first], again, right[last:]))
        window *= 2
    return np.concatenate((left, right))


def join_tree(parts: list[np.ndarray], path: str) -> np.ndarray:
    """Join neighbours pair by pair until one sequence is left."""
    while len(parts) > 1:
        pairs = [join_ids(a, b, path) for a, b in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[len(pairs) * 2 :]
    return parts[0]


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    leaf_chars: int = 32_768,
    decoded_col: str | None = None,
) -> DataFrame:
    """One row per document: its id, ``n_tokens`` and ``token_ids`` packed as 32-bit integers.

    With ``decoded_col`` the tokens are also decoded again, into a column of
    that name, by the tasks that encode them.

    Texts of up to ``leaf_chars`` characters are encoded in place; only the
    parts of longer ones are shuffled.  NULL and empty texts have no tokens.
    Repeated rows are all returned, and rows of one id with different texts
    are kept apart.  Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [b"".join(words) for words in encoder(tokenizer_path).words(batch.column(batch.num_columns - 1).to_pylist())]
        return pa.record_batch([*batch.columns[:-1], pa.array(ids, pa.binary())], names=[*batch.schema.names[:-1], "ids"])

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        if decoded_col is None:
            return batch
        return batch.append_column("decoded", pa.array([decode_ids(ids.as_py(), tokenizer_path) for ids in batch.column("ids")], pa.string()))

    def split_batch(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = [t.content for t in load_tokenizer(tokenizer_path).get_added_tokens_decoder().values()]
        for batch in stream:
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py()
                ends = split_points(text, leaf_chars, special)
                parts = [text[a:b] for a, b in zip([0, *ends], ends)]
                same = pa.array([row] * len(parts))
                yield pa.record_batch(
                    [batch.column("id").take(same), batch.column("digest").take(same), pa.array(range(len(parts)), pa.int32()), pa.array(parts)],
                    names=["id", "digest", "part", "text"],
                )

    def join_parts(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        copies = sum(1 for k in table.column("part").to_pylist() if k == 0)
        parts = [np.frombuffer(ids, IDS) for ids in table.column("ids").to_pylist()[::copies]]
        ids = pa.array([join_tree(parts, tokenizer_path).tobytes()], pa.binary())
        joined = decode_batch(pa.record_batch([ids], names=["ids"])).take(pa.array([0] * copies))
        return pa.table([table.column("id").slice(0, copies), *joined.columns], names=["id", *joined.schema.names])

    is_long = F.length("text") > leaf_chars
    result = f"id {id_type}, ids binary" + (", decoded string" if decoded_col else "")
    short = source.where(~is_long).mapInArrow(batches(lambda batch: decode_batch(encode_batch(batch))), result)
    leaves = (
        source.where(is_long)
        .select("id", F.sha2("text", 256).alias("digest"), "text")
        .mapInArrow(split_batch, f"id {id_type}, digest string, part int, text string")
        .repartition("digest", "part")
        .mapInArrow(batches(encode_batch, 50), f"id {id_type}, digest string, part int, ids binary")
    )
    long = leaves.groupBy("id", "digest").applyInArrow(join_parts, result)
    decoded = [F.col("decoded").alias(decoded_col)] if decoded_col else []
    return short.union(long).select(
        F.col("id").alias(id_col), F.expr("octet_length(ids) div 4").alias("n_tokens"), F.col("ids").alias("token_ids"), *decoded
    )


def with_decoded(encoded: DataFrame, tokenizer_path: str, *, ids_col: str = "token_ids", output: str = "text") -> DataFrame:
    """``encoded`` with the text of its packed token ids in ``output``; NULL ids give an empty text."""

    def decode(stream: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in stream:
            yield pa.array([decode_ids(k, tokenizer_path) for k in ids.to_pylist()], pa.string())

    decode.__annotations__ = {"stream": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return encoded.withColumn(output, F.arrow_udf(decode, "string")(F.col(ids_col)))
