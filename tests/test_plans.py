import contextlib
import io

import pytest

from agora.__main__ import available_jobs
from agora.operators import reviews as review_ops
from agora.plans import  models, reviews

# Jobs whose purpose is to run user Python (functions or scripts) on the cluster.
USER_CODE_JOBS = {"corpus.mapreduce_word_count", "corpus.flat_map_rows", "corpus.reduce_groups",
                  "corpus.streaming_script_word_count"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [j for j in available_jobs() if j not in USER_CODE_JOBS
                                 and not j.startswith("streams.")])
def test_no_python_evaluation_outside_user_code(spark, sf0001, job):
    import importlib
    module, fn = job.split(".")
    df = getattr(importlib.import_module(f"agora.plans.{module}"), fn)(spark, sf0001)
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES), job


def test_flagship_reads_only_the_columns_it_needs(spark, sf0001):
    df = review_ops.pessimistic_users(review_ops.valid_reviews(reviews._reviews(spark, sf0001)))
    plan = _plan(df)
    assert "ReadSchema: struct<review_id:string,user_id:string,business_id:string,stars:double>" in plan
    assert "IsNotNull(stars)" in plan


def test_split_is_disjoint_and_complete(spark, sf001):
    split = models.train_test_split(spark, sf001)
    labelled = models.labelled(spark, sf001)
    assert split.count() == labelled.count() == split.select("review_id").distinct().count()
    assert split.join(labelled, "review_id", "left_anti").count() == 0
    assert {r.split for r in split.select("split").distinct().collect()} == {"train", "test"}
