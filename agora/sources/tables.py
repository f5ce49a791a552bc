"""Declared schemas of the raw inputs, and a loader for a folder of Parquet tables.

Reading with a declared schema skips schema inference and pins column types, so a
job fails loudly on a changed input instead of silently re-typing a column.
Column pruning and filter push-down still apply: only the columns a job uses are
read from each Parquet file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Monthly tab-separated post logs, one row per physical line.
    "post_lines": "file string, line string",
    # Adjacency list of an undirected friend graph: vertex|friend,friend,...
    "friend_lines": "line string",
    "businesses": (
        "business_id string, name string, city string, state string, latitude double, "
        "longitude double, stars double, review_count bigint, categories array<string>, "
        "is_open boolean, attributes string, hours string"),
    "members": (
        "user_id string, name string, yelping_since string, review_count bigint, "
        "fans bigint, average_stars double"),
    "reviews": (
        "review_id string, user_id string, business_id string, stars double, "
        "review_date date, text string, useful bigint, funny bigint, cool bigint"),
    "checkins": "business_id string, slot string, n bigint",
    # Food-review CSV files, one row per physical line, header lines included.
    "product_review_lines": "file string, line string",
    # Plain-text books, one row per line.
    "corpus_lines": "book string, line_no bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``).

    ``partitions`` deals the rows out again, for a small file whose few row groups
    would leave most cores idle; by default the scan's own partitions are kept.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    return df.repartition(partitions) if partitions else df
