"""Helpers for running independent job steps concurrently and retrying failed steps."""

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

Step = Callable[[], Any]


def run_concurrently(spark: SparkSession, *steps: Step) -> list[Any]:
    """Run independent steps concurrently, so that straggler tasks in one write don't leave the cluster idle.

    Returns results in input order. Exceptions are raised only after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def with_retry(step: Step, delay_seconds: float = 0) -> Step:
    """Wrap ``step`` to retry once on failure. The step must be idempotent."""

    def run_with_retry() -> Any:
        try:
            return step()
        except Exception:
            logger.warning(
                "A step failed and is repeated in %s seconds",
                delay_seconds,
                exc_info=True,
            )
        time.sleep(delay_seconds)
        return step()

    return run_with_retry
