"""An exact histogram of encoded document lengths that answers questions about every context limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.tokens import with_token_ids


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row for each encoded length that occurs, with sums over all documents at least as long.

    ``n_tokens``: the length; ``documents``: how many have it; ``documents_from`` and
    ``tokens_from``: documents of that length or more, and their tokens; ``truncated_tokens``:
    tokens of the whole corpus if every document is cut at this length; ``share_within``: share
    of documents that fit in it, so the least length with a share of at least q is the q-quantile.
    For a limit L between two rows take the next longer row r: L * r.documents_from +
    (all tokens - r.tokens_from) is the truncated total.

    Null and empty texts have length 0. Documents are counted by length before any shuffle, and
    the running sums go over distinct lengths only, of which there are no more than the longest
    document has tokens. An empty table gives no rows.
    """
    counts = with_token_ids(docs.select("text"), tokenizer_path, keep_ids=False).groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
    longer = Window.orderBy(F.desc("n_tokens"))
    tokens = F.col("documents") * F.col("n_tokens")
    everything = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        counts.withColumn("documents_from", F.sum("documents").over(longer))
        .withColumn("tokens_from", F.sum(tokens).over(longer))
        .withColumn("truncated_tokens", F.sum(tokens).over(everything) - F.col("tokens_from") + F.col("documents_from") * F.col("n_tokens"))
        .withColumn("share_within", 1 - (F.col("documents_from") - F.col("documents")) / F.sum("documents").over(everything))
    )
