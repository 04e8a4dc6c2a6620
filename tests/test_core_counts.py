"""Learned features and forests depend on the data and the seed, not on the number of cores."""

import subprocess
import sys
from hashlib import sha256

from ratinglab.plans import models

ON_FOUR_CORES = """
from ratinglab.session import local_session
from tests.test_core_counts import digests
print("digests", *digests(local_session(cores=4), {folder!r}))
"""


def digests(spark, folder):
    """Of the category vectors, the labelled rows and the forest's predictions."""
    result = models.forest_regression_job(spark, folder)
    tables = [spark.read.parquet(f"{result.path}/features/{name}") for name in ("embedding", "rows")] + [result.rows]
    return [sha256("\n".join(sorted(map(str, t.collect()))).encode()).hexdigest() for t in tables]


def test_four_and_eight_cores_agree(spark, sf_dir):
    other = subprocess.run([sys.executable, "-c", ON_FOUR_CORES.format(folder=sf_dir)], capture_output=True, text=True, timeout=600)
    assert other.stdout.split("digests")[-1].split() == digests(spark, sf_dir), other.stderr[-2000:]
