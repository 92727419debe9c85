"""Test the permutation helpers that let a forest be rescored in blocks without materialising permuted copies."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from bistrolake.functions.arrays import permute, derive_round_keys, unpermute

TRIAL_KEY = ["feature", "repeat"]


@pytest.mark.parametrize("size", [1, 97, 5_000_000_000])
def test_unpermute_inverts_permute(spark, size):
    key = xxhash64(lit(5))
    rows = (
        spark.range(min(size, 97))
        .select(permute(col("id"), lit(size), key), derive_round_keys(key))
        .collect()
    )
    assert unpermute(
        np.array([row[0] for row in rows]), size, rows[0][1]
    ).tolist() == list(range(len(rows)))
