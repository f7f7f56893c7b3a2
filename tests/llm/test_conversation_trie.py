"""The conversation trie against nested dictionaries."""
import hashlib
import random

from wingspan.llm import conversation_trie, queries

SCHEMA = "conv_id long, turn int, role string, text string, size string, id int"


def expected(turns, ids):
    """(smallest member, depth, parent's, members, children, leaves, saved, digest of the ids that end there), sorted."""
    whole = {i: [] for i in ids}
    for conv, turn, role, text in turns:
        if conv is not None:
            whole.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    whole = {i: [t[2:] for t in sorted(said)] for i, said in whole.items()}
    nodes = {}
    for i, said in whole.items():
        for d in range(len(said) + 1):
            nodes.setdefault(tuple(said[:d]), []).append(i)
    children = {n: [m for m in nodes if len(m) == len(n) + 1 and m[:len(n)] == n] for n in nodes}

    def below(node):
        own = (len(nodes[node]) - 1) * len(node[-1][1].encode()) if node else 0
        parts = [below(c) for c in children[node]]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)
    return sorted((min(m), len(n), min(nodes[n[:-1]]) if n else -1, len(m), len(children[n]), *below(n), hashlib.sha256(
        ",".join(str(i) for i in sorted(m) if len(whole[i]) == len(n)).encode()).hexdigest()) for n, m in nodes.items())


def conversations(n):
    """Made-up chat turns with shared beginnings, many whole copies, ties, repeated rows and nulls."""
    draw, rows = random.Random(2), []
    for conv in range(n):
        for turn in range(0 if conv % 3 else draw.randrange(7)):
            rows.append((conv, turn, draw.choice(["user", "assistant", None]), draw.choice(["hello", "été", None])))
        if conv % 3 == 1:
            rows += [(conv, 0, "user", "the same"), (conv, 1, "assistant", "answer")]
    return rows + [(3, None, "user", "first"), (3, 1, "user", "tie"), (3, 1, "user", "tie"), (None, 1, "user", "nobody's")]


def found(spark, rows, ids):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    named = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted((r["conv_id"], r["depth"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_convs"], r["n_children"],
                   r["n_leaves"], r["saved_tokens"], r["ends_sha256"]) for r in queries.shared_beginnings(turns, named).collect())


def test_nodes(spark):
    rows, ids = conversations(200), range(0, 210)
    assert found(spark, rows, ids) == expected(rows, ids)


def test_runs_that_share_nodes_are_joined(spark):
    """Many short runs: every node's conversations are spread over several."""
    rows, ids = conversations(150), range(160)
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    nodes = []
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        nodes = found(spark, rows, ids)
        parts = conversation_trie.trie(turns, "conv_id", "turn", "role", "text").nodes
        assert parts.where("depth = 0").count() == 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert nodes == expected(rows, ids)


def test_odd_tables(spark):
    assert found(spark, [], []) == []
    assert found(spark, [], [4, 9]) == expected([], [4, 9])
    long = [(1, i, "user", "x") for i in range(3000)] + [(2, i, "user", "x" if i < 2990 else "y") for i in range(3000)]
    nodes = found(spark, long, [])
    assert len(nodes) == 1 + 2990 + 20 and max(n[1] for n in nodes) == 3000 and nodes[0][5] == 2
