"""Partitioning a large graph into blocks must not change any result."""

import numpy as np
from pytest import approx

from linkrank.functions import arrays
from linkrank.learning.embeddings import compute_walk_embeddings
from linkrank.plans import blocks
from tests.support import edge_table, rows


def test_hash_keys_matches_spark_xxhash64(spark):
    keys = np.array([0, -1, 7, 2**63 - 1, -(2**63)])
    hashed_df = edge_table(spark, [(key, 0) for key in keys.tolist()]).selectExpr(
        "src", "xxhash64(src, 5, -9L)"
    )
    numpy_hashes = arrays.hash_keys(
        np.int64([-9]), arrays.hash_keys(np.int32([5]), arrays.hash_keys(keys))
    )
    assert rows(hashed_df) == sorted(zip(keys.tolist(), numpy_hashes.tolist()))
