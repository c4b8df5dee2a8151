"""Windowed counts emitted incrementally with bounded state.

These queries trade completeness for bounded state: a watermark trails the
latest arrival time by ``lateness``, rows behind it are dropped, and the
state of a window (and of the duplicate check) is released once the
watermark passes it. Results are emitted in update mode after every
micro-batch and upserted into a table keyed by window (the newest batch
wins), so a window revised by later rows keeps only its last value.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.functions import lexicon as L
from epiwatch.operators import filters
from epiwatch.operators.decode import decode_posts
from epiwatch.session import new_run_folder
from epiwatch.sources import tables
from epiwatch.streaming import store
from epiwatch.streaming.app import topic_table_stream
from epiwatch.streaming.store import JobFolders

DEFAULT_LATENESS = "1 minute"


def _deduplicated(posts: DataFrame, lateness: str) -> DataFrame:
    return posts.withWatermark("arrival_ts", lateness).dropDuplicatesWithinWatermark(["part", "seq"])


def _run_update(agg: DataFrame, folders: JobFolders, name: str, keys: list[str]) -> DataFrame:
    path = folders.table(name)
    query = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", folders.checkpoint)
        .foreachBatch(lambda df, batch_id: store.overwrite_partitions(df.withColumn(store.BATCH, F.lit(batch_id)), path, store.BATCH))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in agg.schema)
    rows = store.rows_at(agg.sparkSession, path, f"{schema}, {store.BATCH} bigint")
    newest = rows.groupBy(*keys).agg(F.max(store.BATCH).alias(store.BATCH))
    latest = rows.join(newest, [*keys, store.BATCH], "left_semi")
    return latest.select(*agg.columns)


def watermarked_mentions(
    spark: SparkSession, folder: str, lateness: str = DEFAULT_LATENESS, seconds: int = 5
) -> DataFrame:
    """Symptom-mention weight per raw location in 5-second windows, behind a lateness watermark."""
    terms = L.terms_by_topic(tables.read_table(spark, folder, tables.LEXICON), [L.SYMPTOMS])[L.SYMPTOMS]
    posts = filters.located(decode_posts(topic_table_stream(spark, folder, tables.POSTS)))
    kept = filters.with_lowered_text(posts).where(L.mentions_any(F.col("_ltext"), terms)).drop("_ltext")
    agg = (
        _deduplicated(kept.select("part", "seq", "arrival_ts", "location", "counter"), lateness)
        .groupBy(F.window("arrival_ts", f"{seconds} seconds"), "location")
        .agg(F.sum("counter").alias("mentions"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "location",
            "mentions",
        )
    )
    folders = JobFolders(new_run_folder(spark, "watermarked-mentions"))
    return _run_update(agg, folders, "windows", ["window_start", "location"])


def watermarked_post_rate(spark: SparkSession, folder: str, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Valid posts per arrival second, behind a lateness watermark."""
    posts = decode_posts(topic_table_stream(spark, folder, tables.POSTS)).select("part", "seq", "arrival_ts")
    agg = (
        _deduplicated(posts, lateness)
        .groupBy(F.window("arrival_ts", "1 second"))
        .agg(F.count(F.lit(1)).alias("posts"))
        .select(F.unix_seconds(F.col("window.start")).alias("epoch_second"), "posts")
    )
    folders = JobFolders(new_run_folder(spark, "watermarked-rate"))
    return _run_update(agg, folders, "rate", ["epoch_second"])


