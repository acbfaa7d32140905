"""Feature hashing for words and categorical labels."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF

_NUM_HASH_FEATURES = 1 << 16


def build_token_encoder(input_col: str, output: str) -> HashingTF:
    """Build a binary encoder for a token array column. Hashing retains every token, however rare."""
    return HashingTF(
        inputCol=input_col,
        outputCol=output,
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
