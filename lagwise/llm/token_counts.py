"""Token counting with Arrow functions that encode texts in batches and return only the lengths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lagwise.llm.arrays import BATCH_BYTES, map_text_batches, unpack
from lagwise.llm.corpus import select_texts
from lagwise.llm.segments import TokenizerFile


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, matching the ``tokenizers`` library's counts.

    Tasks process ``batch_bytes`` of text at a time, regardless of row count. Texts are split at safe
    boundaries, so the library encodes only short, deduplicated segments. A span with no safe boundary is
    encoded in one piece, as is every text if the tokenizer is not known to support segmentation. Token ids
    stay in the Python worker, and no shuffle is needed.

    Null or empty texts have zero bytes and tokens. Rows are processed independently, so duplicate rows and
    rows with a null id each produce a result. Other columns are ignored, and empty input returns no rows.
    """
    get_encoder = tokenizer.library_encoder(docs.sparkSession)

    def count_batch(batch: pa.Array) -> list:
        return [np.diff(unpack(batch)[1]), get_encoder().lengths(batch)]

    return map_text_batches(
        select_texts(docs), count_batch, "n_bytes long, n_tokens long", batch_bytes
    )
