import random

import numpy as np
import pytest

from agora.operators import influence as ops
from agora.operators.common import written


def solved(members, links, damping=0.85):
    """Influence as the solution of its equations."""
    at = {m: k for k, m in enumerate(members)}
    moves = np.zeros((len(members), len(members)))
    for source, target in links:
        moves[at[target], at[source]] = 1
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / len(members))
    share = np.linalg.solve(np.eye(len(members)) - damping * moves, np.full(len(members), (1 - damping) / len(members)))
    return dict(zip(members, share))


@pytest.mark.parametrize("seed", [0, 1])
def test_influence_solves_its_equations(spark, seed):
    random.seed(seed)
    members = [f"m{k}" for k in range(30)]
    links = {(a, b) for a, b in (random.choices(members, k=2) for _ in range(60)) if a != b}
    links |= {(m, "m0") for m in members[1:20]} | {("m1", m) for m in members[2:]}
    links = {(a, b) for a, b in links if a not in ("m0", "m5", "m6")}
    got = ops.influence(spark.createDataFrame(list(links), "source string, target string"),
                        spark.createDataFrame([(m,) for m in members], "member string"))
    expected = solved(members, links)
    found = {r.member: r.influence for r in got.collect()}
    assert found.keys() == expected.keys() and abs(sum(found.values()) - 1) < 1e-12
    assert all(abs(found[m] - expected[m]) < 1e-9 for m in members)


def test_influence_steps_shuffle_no_names(spark, monkeypatch):
    tables = {}

    def kept(df, name):
        tables[name] = dict(df.dtypes)
        return written(df, name)

    monkeypatch.setattr(ops, "written", kept)
    members = spark.createDataFrame([("a",), ("b",), (None,)], "member string")
    links = spark.createDataFrame([("a", "b"), ("b", "a")], "source string, target string")
    assert {r.member: round(r.influence, 9) for r in ops.influence(links, members).collect()} == {"a": 0.5, "b": 0.5}
    assert "string" not in {*tables["influence-links"].values(), *tables["influence"].values()}


def test_influence_without_links_or_members(spark):
    members = spark.createDataFrame([("a",), ("b",)], "member string")
    links = spark.createDataFrame([], "source string, target string")
    assert [r.influence for r in ops.influence(links, members).collect()] == [0.5, 0.5]
    assert ops.influence(links, members.where("false")).count() == 0
