"""Token counts: how many tokens a tokenizer makes of each text.

An Arrow function encodes texts in batches of about equal size and returns
only the counts.  Long texts are first cut where the tokenizer always cuts
too, so one long text neither holds up nor fills a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tokenizer import WordEncoder, segments


def count_tokens(texts: list[str | None], encoder: WordEncoder, batch_chars: int) -> list[int]:
    """Tokens of each text; NULL has none."""
    counts = [0] * len(texts)
    owners, batch, held = [], [], 0

    def flush() -> None:
        for owner, lengths in zip(owners, encoder.words(batch), strict=True):
            counts[owner] += sum(lengths)

    for k, text in enumerate(texts):
        for segment in segments(text or "", batch_chars):
            owners.append(k)
            batch.append(segment)
            held += len(segment)
            if held >= batch_chars:
                flush()
                owners, batch, held = [], [], 0
    flush()
    return counts


def with_token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    text_col: str = "text",
    output: str = "n_tokens",
    batch_chars: int = 1_000_000,
) -> DataFrame:
    """``docs`` with the number of tokens of each text in column ``output``.

    NULL and empty texts have 0 tokens.  Begin and end tokens are not added;
    special strings inside a text count as the tokenizer's default has it.
    ``output`` replaces a column of that name; other columns and repeated rows
    are kept.
    """

    def count(stream: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(tokenizer_path, len)
        for texts in stream:
            yield pa.array(count_tokens(texts.to_pylist(), encoder, batch_chars), pa.int64())

    count.__annotations__ = {"stream": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(output, F.arrow_udf(count, "long")(F.col(text_col)))
