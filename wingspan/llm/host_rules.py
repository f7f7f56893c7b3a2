"""Host-level quality rules.

Each document is measured and tested against a few rules. A host (a domain,
or any other column that names where a document came from) is then judged by
how often its documents fail: failures are summed per host, and each host's
rate is shrunk towards the rate of all hosts with a beta prior fitted to the
observed rates, so a host with three documents is not condemned by two bad
ones. Documents of a host whose shrunk rate of any rule is too high are dropped
along with the documents that fail on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingspan.llm.frames import stored

COUNTS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of ``window`` words (a power of two) found twice or more."""
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    rank = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    step = 1
    while step < window:  # the rank of twice as many words is the rank of a pair of ranks
        _, rank = np.unique(rank[:-step] * (rank.max() + 1) + rank[step:], return_inverse=True)
        step *= 2
    starts = np.flatnonzero(np.bincount(rank)[rank] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes | None) -> tuple[int, ...]:
    if not text:
        return 0, 0, 0, 0, 0, 0
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip(SPACES)]
    return (len(words), len(b"".join(words).decode("utf-8", "replace")),
            sum(text.count(SYMBOLS[i:i + 1]) for i in range(len(SYMBOLS))),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def text_counts(text: Column) -> Column:
    """A struct of the counts named in ``COUNTS``."""
    names = [c.split()[0] for c in COUNTS.split(", ")]

    @F.pandas_udf(COUNTS)
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([measure(t) for t in batch], columns=names, dtype="int64")

    return count(text.cast("binary"))


def default_rules(c) -> dict[str, Column]:
    """Rule name to failure, given a function from a count's name to its column."""
    return {
        "few_words": c("n_words") < 20,
        "repetition": 100 * c("n_repeat_words") > 30 * c("n_words"),
        "symbols": 10 * c("n_symbols") > c("word_chars"),
        "dup_lines": 2 * c("n_dup_lines") > c("n_lines"),
    }


def beta_prior(docs: int, failed: int, squares: float, hosts: int, docs_squared: int) -> tuple[float, float]:
    """The beta distribution that host failure rates come from, by the method of moments.

    ``squares`` sums failures squared over documents, ``docs_squared`` the
    squared documents of all hosts. Rates of small hosts differ by chance
    alone, so that much is taken off their spread first. If nothing is left,
    all rates count as equal, which a very heavy prior expresses. A prior
    weighs at least as much as one document.
    """
    mean = min(max(failed / docs if docs else 0.0, 1e-6), 1 - 1e-6)
    chance = mean * (1 - mean)
    free = docs - docs_squared / docs - (hosts - 1) if docs else 0.0
    shared = (squares - docs * mean ** 2 - (hosts - 1) * chance) / (chance * free) if free > 0 else 0.0
    weight = min(max(1 / shared - 1, 1.0), 1e6) if shared > 0 else 1e6
    return mean * weight, (1 - mean) * weight


def host_verdicts(failures: DataFrame, rules: list[str], max_rate: float) -> DataFrame:
    """One row per host: documents, each rule's shrunk failure rate and ``host_kept``."""
    hosts = failures.groupBy("host").agg(
        F.count(F.lit(1)).alias("host_docs"), *[F.count_if(F.col(r)).alias(r) for r in rules])
    docs = F.col("host_docs").cast("double")
    sums = hosts.agg(F.sum("host_docs").alias("docs"), F.count(F.lit(1)).alias("hosts"), F.sum(docs * docs).alias("docs_squared"),
                     *[F.sum(r).alias(r) for r in rules], *[F.sum(F.col(r) * F.col(r) / docs).alias(f"{r}_squares") for r in rules]).first()
    for r in rules:
        a, b = beta_prior(sums["docs"] or 0, sums[r] or 0, sums[f"{r}_squares"] or 0.0, sums["hosts"], sums["docs_squared"] or 0)
        hosts = hosts.withColumn(r, (F.col(r) + a) / (F.col("host_docs") + a + b))
    return hosts.select("host", "host_docs", F.greatest(*rules, F.lit(0.0)).alias("host_rate"),
                        (F.greatest(*rules, F.lit(0.0)) <= max_rate).alias("host_kept"))


def judge(docs: DataFrame, id: str, text: str, host: str, rules=default_rules,
          fatal: tuple[str, ...] = ("few_words", "repetition"), max_rate: float = 0.5) -> DataFrame:
    """Measure every document and keep those that pass, on hosts that mostly pass.

    Returns one row per input row: ``id``, ``host``, the counts, ``failed`` (a
    ``fatal`` rule fails), the host's documents, worst shrunk rate and verdict,
    and ``kept``. A null or empty text has counts of 0. Documents without a
    host form a host of their own. Repeated rows count as often as they occur.
    Other columns of ``docs`` are not read, so their names cannot clash.
    """
    counted = docs.select(F.col(id).alias("id"), F.col(host).alias("host"),
                          text_counts(F.col(text)).alias("c"))
    tests = rules(lambda name: F.col(f"c.{name}"))
    tested = stored(counted.select("id", "host", "c.*", *[t.alias(r) for r, t in tests.items()]), "tested")
    hosts = host_verdicts(tested, list(tests), max_rate)
    failed = F.lit(False)
    for r in fatal:
        failed = failed | F.col(r)
    # Hosts are unique, so a host with a third of all documents is split by the join's skew handling.
    hosts = hosts.withColumnRenamed("host", "_host")
    return (tested.join(hosts, F.col("host").eqNullSafe(F.col("_host")), "left")
            .withColumn("failed", failed)
            .withColumn("kept", ~F.col("failed") & F.col("host_kept"))
            .drop("_host", *tests))
