"""Quality rules for documents, sharpened by how often each host's documents break them.

Every document is judged by fixed rules on its own text. The failures are then counted per host
and the failure rates are shrunk towards a beta prior fitted to the rates of all hosts, so that a
host with a few documents is not judged by chance. Documents of a host whose shrunk rate is above
the limit are rejected as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.staging import stage
from paylens.llm.text import bind, repeated_words, window_hashes, words

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, text: str = "text", min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """``docs`` with the measures of each text and ``base_failed``, the verdict of the fixed rules.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words in eight-word windows found twice
    or more in the text). A NULL text counts as empty. Input columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = bind(
        words(body),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(window_hashes(w, WINDOW), WINDOW).cast("long").alias("n_repeat_words"),
        ),
    )
    columns = {
        "n_words": F.col("_found.n_words"),
        "word_chars": F.col("_found.word_chars"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("_found.n_repeat_words"),
    }
    measured = docs.withColumn("_found", found).withColumns(columns).drop("_found")
    too_short = F.col("n_words") < min_words
    repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    return measured.withColumn("base_failed", too_short | repetitive)


def failing_hosts(measured: DataFrame, host: str, max_rate: float) -> DataFrame:
    """Hosts whose failure rate, shrunk towards the rates of all hosts, is above ``max_rate``.

    The beta prior takes the mean and the spread of the hosts' rates (method of moments); the share
    of the spread that sampling alone explains is taken off first. With one host, or equal rates,
    the prior counts as much as ``PRIOR_LIMIT`` documents.
    """
    hosts = (
        measured.filter(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("_host"))
        .agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failed"))
    )
    rate = F.col("failed") / F.col("n")
    mean, spread, chance = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n"))).first()
    if mean is None:
        return hosts.select("_host").limit(0)
    limit = mean * (1 - mean)
    between = max((spread or 0.0) - limit * chance, limit / (PRIOR_LIMIT + 1))
    strength = max(limit / between - 1, 0.0) if between > 0 else PRIOR_LIMIT
    shrunk = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return hosts.filter(shrunk > max_rate).select("_host")


#: The prior never weighs more than this many documents.
PRIOR_LIMIT = 1000.0


def apply_host_rules(measured: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """``measured`` with ``kept``: false if the document fails by itself or its host is rejected.

    ``measured`` comes from :func:`measure` and is written once, because it is read twice. Documents
    without a host (NULL) are judged by their own text alone. An empty table gives an empty result.
    """
    measured = stage(measured.drop("kept", "_host", "_rejected"), "measured-documents")
    rejected = stage(failing_hosts(measured, host, max_rate), "failing-hosts").withColumn("_rejected", F.lit(True))
    joined = measured.join(rejected, F.col(host) == F.col("_host"), "left")
    kept = ~F.col("base_failed") & F.col("_rejected").isNull()
    return joined.withColumn("kept", kept).drop("_host", "_rejected")
