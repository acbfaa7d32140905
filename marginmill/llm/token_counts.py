"""Exact token counting that skips BPE merges for pre-tokens known to encode to a single token."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marginmill.llm.batches import (
    sizes_to_offsets,
    repartition_small_input,
    broadcast_model,
    make_text_udf,
)
from marginmill.llm.byte_pairs import TOKENIZER_CHUNK_BYTES, BytePairTokenizer
from marginmill.llm.vocabularies import read_vocabulary


class TokenCounter:
    """Counts tokens for a byte-level BPE tokenizer.

    A vocabulary entry does not always encode to one token, because the merge order may split it differently. Every
    entry is therefore encoded once before the job runs, and only those that yield a single token take the fast path.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = BytePairTokenizer(tokenizer_json)
        vocab = self._tokenizer.vocabulary()
        self.whole_tokens = vocab.filter(
            pc.equal(self._tokenizer.merge(vocab).value_lengths(), 1)
        )

    def count(self, texts: pa.Array) -> pa.Array:
        pretokens, offsets, special_ids = self._tokenizer.splitter.split(texts)
        is_single_token = pc.is_in(pretokens, self.whole_tokens).to_numpy(
            zero_copy_only=False
        ) | (special_ids >= 0)
        to_merge = pretokens.filter(~is_single_token).dictionary_encode()
        counts = np.ones(len(pretokens), np.int64)
        counts[~is_single_token] = (
            self._tokenizer.merge(to_merge.dictionary)
            .value_lengths()
            .take(to_merge.indices)
        )
        return pa.array(np.diff(sizes_to_offsets(counts)[offsets]))


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    output_col: str = "n_tokens",
) -> DataFrame:
    """Add each text's untruncated token count, matching ``tokenizers`` with ``add_special_tokens=False``.

    A special token appearing in a text counts as one token. Null and empty texts count as zero. Rows are counted
    independently, including duplicates. Other columns are preserved; an existing ``output_col`` is replaced.
    """
    counter = broadcast_model(
        docs.sparkSession, TokenCounter(read_vocabulary(tokenizer_path))
    )
    count_udf = make_text_udf(
        lambda texts: counter.value.count(texts), "long", TOKENIZER_CHUNK_BYTES
    )
    return repartition_small_input(docs, text_col).withColumn(
        output_col, count_udf(text_col)
    )
