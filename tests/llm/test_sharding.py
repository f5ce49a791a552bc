import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from agora.llm import jobs, sharding


def written(df, folder):
    df.write.parquet(str(folder))
    return df.sparkSession.read.parquet(str(folder))


def test_counts_follow_the_hypergeometric_law():
    random, kinds = np.random.default_rng(0), np.array([3, 0, 5, 2])
    drawn = np.array([sharding.draw_counts(random, kinds, 4) for _ in range(20_000)])
    assert (drawn.sum(axis=1) == 4).all() and (drawn >= 0).all() and (drawn <= kinds).all()
    assert np.allclose(drawn.mean(axis=0), 0.4 * kinds, atol=0.03)
    assert np.allclose(drawn.var(axis=0), [4 * k / 10 * (10 - k) / 10 * 6 / 9 for k in kinds], atol=0.03)
    large = sharding.draw_counts(random, np.full(4, 10 ** 11), 10 ** 11)
    assert large.sum() == 10 ** 11 and (abs(large - 10 ** 11 / 4) < 10 ** 7).all()


@pytest.mark.parametrize("total, shards, blocks, source_rows", [(103, 4, 3, 10), (5, 8, 1, 2), (64, 8, 2, 64)])
def test_matrix_has_exact_row_and_column_sums(total, shards, blocks, source_rows):
    sizes = sharding.block_sizes(total, shards, blocks)
    per_shard = sizes.reshape(shards, blocks).sum(axis=1)
    assert sizes.sum() == total and per_shard.max() - per_shard.min() <= 1
    rows = [sharding.matrix_row(s, total, source_rows, sizes, 7) for s in range(-(-total // source_rows))]
    assert (np.sum(rows, axis=0) == sizes).all()
    assert [r.sum() for r in rows] == [min(source_rows, total - s * source_rows) for s in range(len(rows))]


def test_every_order_is_equally_likely(spark, tmp_path):
    table = written(spark.range(4).coalesce(1), tmp_path / "four")
    seen = Counter()
    for seed in range(240):
        sizes = sharding.block_sizes(4, 2, 1)
        rows = [sharding.matrix_row(s, 4, 2, sizes, seed) for s in range(2)]
        seen[tuple(rows[0])] += 1
    # of the 6 ways to choose a shard's two rows, 4 take one row from each source
    assert abs(seen[(1, 1)] / 240 - 4 / 6) < 0.1
    orders = {tuple(r.id for r in sharding.shuffle_into_shards(table, 2, seed=s, block_rows=2)
                    .orderBy("shard", "slot").collect()) for s in range(30)}
    assert len(orders) > 12 and orders <= set(itertools.permutations(range(4)))


def test_shards_keep_odd_rows_and_clashing_columns(spark, tmp_path):
    rows = [(k if k % 7 else None, [None, "", "same", "long " * 9000][k % 4], "x", k) for k in range(200)]
    docs = written(spark.createDataFrame(rows, "doc_id bigint, text string, block string, Slot int").repartition(3),
                   tmp_path / "docs")
    got = sharding.shuffle_into_shards(docs, 3, block_rows=16)
    assert got.columns == ["doc_id", "text", "block", "shard", "slot"]
    found = got.collect()
    assert Counter((r.doc_id, r.text, r.block) for r in found) == Counter(r[:3] for r in rows)
    for shard, size in enumerate((67, 67, 66)):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))
    assert sorted(map(str, got.collect())) == sorted(map(str, found))
    assert sharding.shuffle_into_shards(written(docs.where("false"), tmp_path / "none"), 3).count() == 0
    with pytest.raises(ValueError):
        sharding.shuffle_into_shards(docs.where("doc_id > 5"), 3)


def test_documents_fill_all_shards(spark, sf0001):
    got = jobs.shuffled_documents(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    shards = got.groupBy("shard").agg(F.count("*").alias("n"), F.min("slot").alias("low"), F.max("slot").alias("high"),
                                      F.count_distinct("slot").alias("slots")).collect()
    assert len(shards) == 8 and max(r.n for r in shards) - min(r.n for r in shards) <= 1
    assert all((r.low, r.high, r.slots) == (0, r.n - 1, r.n) for r in shards)
    assert got.select("doc_id").exceptAll(docs.select("doc_id")).count() == 0 and got.count() == docs.count()
