"""Token counts of whole texts, without keeping the tokens.

Rows are regrouped into batches of about the same number of bytes, texts are
cut where no token can cross, and the distinct pieces of a batch are encoded together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from marketstar.llm.chunks import cut_chunks
from marketstar.llm.words import slices

VOCABULARY = "byte_bpe_50k.json"
#: Bytes of text in a batch, and distinct pieces of it encoded at once.
BATCH_BYTES, TOGETHER = 16 << 20, 10_000


def count_tokens(
    documents: DataFrame, vocabulary: str | os.PathLike | None = None, context: int = 1024
) -> DataFrame:
    """Bytes and tokens of each document's whole text, and whether it has more tokens than a context holds.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit. No begin, end or
    other special token is added; special strings within a text count as the
    single tokens they stand for. A null or empty text has 0 of both. Repeated
    rows are counted one by one; the documents' other columns are dropped.
    vocabulary: a byte-level vocabulary file whose special strings hold no
    white space, by default the one in the folder that TOKENIZER_DIR names.
    """
    content = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], VOCABULARY)).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
        tokenizer = Tokenizer.from_str(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        special = tuple(x.content for x in tokenizer.get_added_tokens_decoder().values())
        for batch in batches:
            for first, end, raw, offsets in slices(batch.column(1), BATCH_BYTES):
                chunks, text_of = cut_chunks(raw, offsets, special)
                coded = chunks.dictionary_encode()
                pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
                sizes = []
                for at in range(0, len(pieces), TOGETHER):
                    encoded = tokenizer.encode_batch_fast(pieces[at : at + TOGETHER], add_special_tokens=False)
                    sizes += [len(x) for x in encoded]
                sizes = np.array(sizes, dtype=np.int64)[coded.indices.to_numpy()]
                tokens = np.bincount(text_of, sizes, end - first).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first).cast(pa.int64()),
                        pa.array(np.diff(offsets)),
                        pa.array(tokens),
                        pa.array(tokens > context),
                    ],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    return documents.select("doc_id", "text").mapInArrow(count, schema)
