"""Sentence embedders: one float vector per sentence row.

The default is signed feature hashing: the JVM tokenizes each sentence and
hashes every token to a signed bucket (``xxhash64``); an Arrow UDF adds the
signs of a whole batch into dense vectors with numpy and scales them to
unit length. Any model can be used instead through ``model_embedder``,
which wraps ``pyspark.ml.functions.predict_batch_udf``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

DEFAULT_DIMS = 384
TOKEN = r"\p{L}+|\p{N}+"


def signed_buckets(text: Column, dims: int = DEFAULT_DIMS) -> Column:
    """Token hashes as signed 1-based bucket numbers (sign from a second hash)."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)
    return F.transform(tokens, lambda t: (F.pmod(F.xxhash64(t), F.lit(dims)) + 1)
                       * F.when(F.xxhash64(t, F.lit("sign")) % 2 == 0, 1).otherwise(-1))


def _dense(dims: int):
    @F.arrow_udf(ArrayType(FloatType()))
    def dense(buckets: pa.Array) -> pa.Array:
        # One bincount per Arrow batch sums every (row, bucket) sign at once;
        # the vectors go back as one flat buffer with fixed offsets, so no
        # Python work is done per token or per row.
        n = len(buckets)
        lengths = pc.fill_null(pc.list_value_length(buckets), 0).to_numpy(zero_copy_only=False)
        flat = pc.list_flatten(buckets).to_numpy(zero_copy_only=False).astype(np.int64)
        cells = np.repeat(np.arange(n, dtype=np.int64) * dims, lengths) + np.abs(flat) - 1
        out = np.bincount(cells, weights=np.sign(flat).astype(np.float64), minlength=n * dims)
        out = out.astype(np.float64).reshape(n, dims)
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        np.divide(out, norms, out=out, where=norms > 0)
        offsets = pa.array(np.arange(0, (n + 1) * dims, dims, dtype=np.int32))
        return pa.ListArray.from_arrays(offsets, pa.array(out.astype(np.float32).ravel()))
    return dense


def hashing_embedder(dims: int = DEFAULT_DIMS):
    """A function from a sentence Column to its hashed vector Column."""
    dense = _dense(dims)
    return lambda text: dense(signed_buckets(text, dims))


def model_embedder(make_predict_fn, dims: int, batch_size: int = 256):
    """Wrap a sentence model: ``make_predict_fn()`` returns ``fn(np.ndarray[str]) -> np.ndarray``."""
    from pyspark.ml.functions import predict_batch_udf
    udf = predict_batch_udf(make_predict_fn, return_type=ArrayType(FloatType()),
                            batch_size=batch_size, input_tensor_shapes=None)
    return lambda text: udf(text)
