from pyspark.sql import functions as F

from agora.operators import custom


def test_reduce_groups_streams_a_hot_key_across_batches(spark):
    # 20k rows, nine in ten on one key, in batches of 500 rows
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 != 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id") % 7))
        .alias("k"), F.col("id"))
    seen_types = []

    def reducer(key, rows):
        seen_types.append(type(rows).__name__)
        n = total = 0
        for r in rows:
            n += 1
            total += r["id"]
        yield key[0], n, total, not isinstance(rows, list)

    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    try:
        got = {r.k: r for r in custom.reduce_groups(
            df, ["k"], reducer, "k string, n bigint, total bigint, streamed boolean").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    want = {r.k: r for r in df.groupBy("k").agg(F.count(F.lit(1)).alias("n"),
                                                F.sum("id").alias("total")).collect()}
    assert set(got) == set(want)
    assert all(got[k].n == want[k].n and got[k].total == want[k].total for k in want)
    assert got["hot"].n == 18000 and all(r.streamed for r in got.values())


def test_map_reduce_with_and_without_combiner(spark):
    df = spark.createDataFrame([("a b a",), ("",), (None,), ("b  c",)], "text string")

    def mapper(row):
        for w in (row["text"] or "").split():
            yield w, 1

    def reducer(key, values):
        yield key, sum(values)

    for combiner in (reducer, None):
        got = sorted(tuple(r) for r in custom.map_reduce(
            df, mapper, reducer, "w string, v bigint", "w string, n bigint", combiner).collect())
        assert got == [("a", 2), ("b", 2), ("c", 1)]


def test_mean_reducer_sees_all_values_of_a_key(spark):
    df = spark.range(0, 22, 1, 4)

    def mean(key, values):
        values = list(values)
        yield key, sum(values) / len(values), 1

    got = custom.map_reduce(df, lambda r: [("k", r["id"])], mean, "k string, v bigint",
                            "k string, mean double, calls int").collect()
    assert [tuple(r) for r in got] == [("k", 10.5, 1)]


def test_large_integers_and_nulls_stay_exact(spark):
    ids = [9007199254740993, 9007199254740992, None]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint").coalesce(1)
    assert {r.id for r in custom.flat_map_rows(df, lambda r: [(r["id"],)], "id bigint").collect()} == set(ids)
    groups = custom.reduce_groups(df, ["id"], lambda k, rows: [(k[0], sum(1 for _ in rows))], "id bigint, n int")
    assert {tuple(r) for r in groups.collect()} == {(i, 1) for i in ids}


def test_scripts_of_one_name_stay_apart_and_keep_backslash_n(spark, tmp_path):
    df = spark.createDataFrame([("\\N",), ("a",)], "text string")
    reducer = tmp_path / "cat.py"
    reducer.write_text("import sys\nsys.stdout.writelines(sys.stdin)\n")
    for folder, value in (("one", "1"), ("two", "2")):
        (tmp_path / folder).mkdir()
        script = tmp_path / folder / "map.py"
        script.write_text(f"import sys\nfor line in sys.stdin: print(line.rstrip(chr(10)), {value}, sep=chr(9))\n")
        got = custom.script_map_reduce(df, "text", str(script), str(reducer), combine=False).collect()
        assert sorted(tuple(r) for r in got) == [("\\N", int(value)), ("a", int(value))]
