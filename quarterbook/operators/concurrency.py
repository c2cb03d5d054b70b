"""Concurrent submission of independent Spark actions, so small stages don't leave cores idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from quarterbook.storage.workspace import shared_folder


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently and return their results in argument order.

    Jobs inherit the caller's job group and tags, so cancellation applies to them too. The first
    exception in argument order is raised only after all actions finish, so none is still writing.
    """
    # Initialize the checkpoint directory first, or each thread could pick a different one.
    shared_folder(spark)

    def run_in_session(action: Callable[[], object]) -> object:
        # Spark looks up Python data sources in the thread's active session.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), fn)
            for fn in actions
        ]
    return [future.result() for future in futures]
