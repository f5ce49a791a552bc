import os

import pyarrow as pa
import pyarrow.parquet as pq
from agora.streaming import sessions


def _month_files(src, folder):
    """Split post_lines into one Parquet file per month file, in reverse order."""
    table = pq.read_table(src)
    names = sorted(set(table.column("file").to_pylist()), reverse=True)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, name in enumerate(names):
        part = table.filter(pa.array([f == name for f in table.column("file").to_pylist()]))
        path = os.path.join(folder, f"part-{i:02d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def test_a_late_post_joins_two_sessions(spark, tmp_path):
    # Made-up post lines; the third batch closes the gap between the first two.
    incoming, out, ck = (str(tmp_path / name) for name in ("incoming", "out", "ck"))
    for number, times in enumerate((["10:00:00", "10:30:00"], ["11:30:00", "23:50:00"], ["11:00:00"], ["11:00:00", "x"])):
        lines = [("f", f"2009-06-01 {t}\thttp://social.example/{'Ann' if number % 2 else 'ann'}\thi") for t in times]
        spark.createDataFrame(lines, "file string, line string").write.mode("append").parquet(incoming)
        got = sessions.run_sessions(spark, incoming, out, ck, merge_every=3)
        if number == 1:
            assert [r.posts for r in got.orderBy("session_start").collect()] == [2, 1, 1]
    assert [(str(r.session_start)[11:], str(r.session_end)[11:], r.posts) for r in got.orderBy("session_start").collect()] == [
        ("10:00:00", "11:30:00", 5), ("23:50:00", "23:50:00", 1)]
