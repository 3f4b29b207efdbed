"""Exact candidate generation by prefix filtering on each text's rarest shingles (Xiao et al., 2008).

Texts that share a long passage fall into the same MinHash buckets even though few of them are near
duplicates. Their rarest shingles lie outside that passage and distinguish them in linear time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, row_number

from farflung.llm.joins import join_summary
from farflung.llm.minhash import MinHash
from farflung.llm.texts import map_texts
from farflung.operators.counting import count_rows
from farflung.workspace import materialize


def rare_shingle_buckets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Map (``id``, ``text``) to (``bucket``, ``id``) so that every similar pair shares a bucket.

    With shingles ordered by ascending frequency, a pair's overlap is confined to the suffix that
    starts at its first common shingle. A text is therefore added to a shingle's bucket only if its
    suffix is long enough to reach the similarity threshold.
    """
    hashes = map_texts(col("text"), minhash.shingle, "array<bigint>")
    shingle_sets = materialize(
        texts.select("id", hashes.alias("set"), F.size(hashes).alias("size"))
    )
    shingles = shingle_sets.select("id", "size", explode("set").alias("shingle"))
    shared = join_summary(
        shingles, count_rows(shingles, "shingle"), "shingle", "n_rows > 1"
    )

    size = col("size").cast("long")
    suffix_size = col("rest").cast("long")
    frequency_window = Window.partitionBy("id").orderBy(desc("n_rows"), "shingle")
    ranked = shared.withColumn("rest", row_number().over(frequency_window)).drop(
        "n_rows"
    )
    prefixes = materialize(
        ranked.filter(minhash.is_similar(suffix_size, size + suffix_size))
    )

    bucket_stats = prefixes.groupBy("shingle").agg(
        F.min(size).alias("least"), count("*").alias("n_rows")
    )
    members = join_summary(prefixes, bucket_stats, "shingle", "n_rows > 1")
    candidates = members.filter(minhash.is_similar(suffix_size, size + col("least")))
    return materialize(candidates.select(col("shingle").alias("bucket"), "id"))
