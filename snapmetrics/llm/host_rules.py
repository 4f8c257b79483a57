"""Quality rules for documents and their hosts: a host whose documents keep breaking rules is dropped whole.

The share of failed documents says little about a host with few of them. It is therefore drawn
towards the usual share, by a beta distribution fitted to all hosts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stored import stored

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def repeated_words(words: list[bytes]) -> int:
    """Words inside any run of three words that occurs twice or more, its first occurrence included."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    number = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    pair = np.unique(number[:-1] * len(known) + number[1:], return_inverse=True)[1]
    _, run, times = np.unique(pair[:-1] * len(known) + number[2:], return_inverse=True, return_counts=True)
    often = times[run] > 1
    inside = np.zeros(len(words), bool)
    for i in range(3):
        inside[i : len(words) - 2 + i] |= often
    return int(inside.sum())


def measured(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of a whole text, all zero for NULL and empty texts.

    Words stand between white space. ``n_lines`` has lines with a word; those equal to an earlier one are ``n_dup_lines``.
    """
    if not text:
        return (0,) * len(MEASURES)
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = len(data) - len(data.translate(None, SPACE))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words), len(lines)


def measures(text: Column) -> Column:
    """Struct of the ``MEASURES`` of each text."""

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def counts(texts: pa.Array) -> pa.Array:
        rows = np.array([measured(t.as_py()) for t in texts], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], list(MEASURES))

    return counts(text)


def too_poor() -> Column:
    """Rules for single documents: under 50 words, or more than half of them in repeated runs of three."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def suspicious() -> Column:
    """Rules that count against a host only: odd word lengths, many symbols, many repeated lines."""
    odd_words = (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words"))
    return odd_words | (10 * F.col("n_symbols") > F.col("n_words")) | (100 * F.col("n_dup_lines") > 30 * F.col("n_lines"))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Failed and passed documents that the hosts' shares are worth in advance, from their mean and spread.

    Part of the spread comes from small numbers and is taken off. Hosts that do not differ beyond it
    are drawn to the mean as if by a million documents; without hosts, the share is taken as a half.
    """
    share = F.col("failed") / F.col("docs")
    row = hosts.agg(F.avg(share).alias("mean"), F.var_pop(share).alias("spread"), F.avg(1 / F.col("docs")).alias("noise")).first()
    if row["mean"] is None:
        return 0.5, 0.5
    chance = row["mean"] * (1 - row["mean"])
    spread = row["spread"] - chance * row["noise"]
    weight = min(1e6, max(1.0, chance / spread - 1)) if spread > 0 else 1e6
    return row["mean"] * weight, (1 - row["mean"]) * weight


def host_rates(judged: DataFrame, host: str = "host", failed: str = "failed") -> DataFrame:
    """``docs``, ``failed`` and ``failure_rate`` of every host; the rate is drawn towards that of all hosts."""
    hosts = judged.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
    hosts = stored(hosts.agg(F.count("*").alias("docs"), F.count_if(failed).alias("failed")), "host-failures")
    a, b = beta_prior(hosts)
    return hosts.withColumn("failure_rate", (F.col("failed") + a) / (F.col("docs") + a + b))


def judge(docs: DataFrame, host: str = "source", key: str = "doc_id", text: str = "text", limit: float = 0.5) -> DataFrame:
    """``doc_id``, the ``MEASURES``, ``base_failed``, ``kept`` and ``host_failure_rate`` of every row of ``docs``.

    A document fails by :func:`too_poor`. It is kept if it passes and if its host does: no more than ``limit``
    of the host's documents may fail or be :func:`suspicious`, as :func:`host_rates` has it. A NULL host is no host; its documents are
    judged by themselves and have a NULL rate. NULL and empty texts have no words and fail. Repeated rows stay and count each.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(host).alias("host"), measures(F.col(text)).alias("m")).select("doc_id", "host", "m.*")
    rows = stored(rows.withColumn("base_failed", too_poor()).withColumn("failed", F.col("base_failed") | suspicious()), "rule-measures")
    rates = host_rates(rows).select("host", F.col("failure_rate").alias("host_failure_rate"))
    kept = ~F.col("base_failed") & (F.coalesce("host_failure_rate", F.lit(0)) <= limit)
    return rows.join(rates, "host", "left").select("doc_id", *MEASURES[:-1], "base_failed", kept.alias("kept"), "n_lines", "host_failure_rate")
