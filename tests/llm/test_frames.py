import threading

from coldshelf.llm.frames import _SHUFFLE_CLEANUP_CONF, shuffles_freed
from coldshelf.session import run_concurrently


def test_shuffle_cleanup_conf_is_restored_after_concurrent_use(spark):
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    barrier = threading.Barrier(4, timeout=60)

    def wait_in_context():
        with shuffles_freed(spark):
            barrier.wait()

    run_concurrently(spark, [wait_in_context] * 4)
    assert spark.conf.get(_SHUFFLE_CLEANUP_CONF) == original_value
