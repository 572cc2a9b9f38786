"""Tests for replaying a table as streaming micro-batches."""

from pyspark.sql.functions import col, udf

from coldshelf.streaming.batches import replay
from tests.comparing import rows_of
from tests.shop import create_df

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def collect_batches(df, **options):
    """Replay ``df`` as a stream and return the sorted values of ``n`` in each micro-batch."""
    batches = []

    def record_batch(batch_df, _tag):
        assert batch_df.columns == df.columns
        batches.append(
            sorted((n for (n,) in rows_of(batch_df, "n")), key=lambda n: n or 0)
        )

    replay(
        df,
        "n",
        lambda stream_df, checkpoint: checkpoint.for_each_batch(
            stream_df, record_batch
        ),
        **options
    )
    return batches


def test_each_row_is_computed_once_regardless_of_batch_count(spark):
    call_count = spark.sparkContext.accumulator(0)
    original_conf = spark.conf.get(MAX_WRITERS_CONF)
    counting_udf = udf(lambda: call_count.add(1), "string").asNondeterministic()
    df = spark.range(9, numPartitions=2).select(
        col("id").alias("n"), counting_udf().alias("note")
    )
    assert collect_batches(df) == [[0, 1, 2], [3, 4, 5], [6, 7, 8]]
    assert call_count.value == 9 and spark.conf.get(MAX_WRITERS_CONF) == original_conf


def test_nulls_sort_first_and_empty_batches_are_delivered(spark):
    df = create_df(spark, "n long", [(7,), (None,), (7,)])
    assert collect_batches(df, redeliver=1) == [[None, 7, 7], [], [], []]
