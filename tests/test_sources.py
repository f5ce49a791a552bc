import json

from agora.sources.corpus import read_text_corpus
from agora.sources.json_records import read_json_records


def test_json_records_with_declared_schema(spark, tmp_path):
    # made-up review rows for the test, plus a broken line and a wrongly typed value
    path = tmp_path / "reviews.json"
    rows = [{"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 4.0,
             "review_date": "2012-05-01", "text": "fine", "useful": 1, "funny": 0, "cool": 2,
             "extra": "ignored"},
            {"review_id": "r2", "user_id": "u2", "stars": 1}]
    lines = [json.dumps(r) for r in rows] + ['{"review_id": "r3", "stars": ',
                                             '{"review_id": "r4", "useful": "many"}']
    path.write_text("\n".join(lines) + "\n")
    records, quarantine = read_json_records(spark, str(path), table="reviews")
    got = {r.review_id: r for r in records.collect()}
    assert set(got) == {"r1", "r2"}
    assert got["r1"].stars == 4.0 and str(got["r1"].review_date) == "2012-05-01"
    assert got["r2"].business_id is None and got["r2"].stars == 1.0
    assert "extra" not in records.columns
    bad = sorted(r.line for r in quarantine.collect())
    assert bad == sorted(lines[2:])
    assert {r.file for r in quarantine.collect()} == {"reviews.json"}


def test_json_records_inferred(spark, tmp_path):
    path = tmp_path / "members.json"
    path.write_text('{"user_id": "a", "fans": 3}\n{"user_id": "b"}\n')
    records, quarantine = read_json_records(spark, str(path))
    assert sorted((r.user_id, r.fans) for r in records.collect()) == [("a", 3), ("b", None)]
    assert quarantine.count() == 0


def test_reading_a_table_keeps_its_partitions_unless_told(spark, sf0001):
    from agora.sources.tables import read_table
    table = read_table(spark, sf0001, "post_lines")
    assert table.rdd.getNumPartitions() == 1
    assert read_table(spark, sf0001, "post_lines", partitions=3).rdd.getNumPartitions() == 3


def test_fit_partitions_grow_with_rows_beyond_the_cores(spark):
    from agora.ml.sizing import partitions_for
    cores = spark.sparkContext.defaultParallelism
    assert partitions_for(50_000 * 100 * cores, 50_000) == 100 * cores
    assert partitions_for(0, 50_000) == 1


def test_text_files_keep_names_and_lines(spark, tmp_path):
    texts = {"my book+1 100%.txt": "one\r\n\n\ttwo \rthree", "é.txt": "x\nx\n", "none.txt": ""}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    got = sorted(map(tuple, read_text_corpus(spark, str(tmp_path)).collect()))
    assert got == sorted([("my book+1 100%.txt", t) for t in ("one", "", "\ttwo ", "three")] + [("é.txt", "x")] * 2)
    assert read_text_corpus(spark, f"{tmp_path}/é*").count() == 2
    assert read_text_corpus(spark, f"{tmp_path}/é.txt").count() == 2
