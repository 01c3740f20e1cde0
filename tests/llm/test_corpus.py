"""The stages one after the other, on documents made up for the test."""

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))
from votelens.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


JOBS = [f for f in vars(queries).values() if callable(f) and getattr(f, "__module__", "") == queries.__name__ and "data_dir" in f.__annotations__ and f.__name__[0] != "_"]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_jobs_cover_whole_tables(spark, small_dir, job):
    table = "embeddings" if "embeddings" in job.__name__ else "documents"
    rows = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet")).count()
    got = job(spark, small_dir).toPandas()
    if "searched" in job.__name__:
        items = spark.read.parquet(os.path.join(small_dir, "benchmark.parquet")).count()
        assert got["item_id"].nunique() == items and got["rank"].max() == 50
        return
    assert len(got) == (-(-rows // 100) * 10 if "nearest" in job.__name__ else rows)
