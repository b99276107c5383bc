"""Retry logic for writes to systems with transient failures."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

Result = TypeVar("Result")

MAX_RETRIES = 3

logger = logging.getLogger(__name__)


def with_retries(
    write: Callable[[], Result],
    max_retries: int = MAX_RETRIES,
    first_pause_seconds: float = 0.5,
) -> Result:
    """Run an idempotent write, retrying with exponential backoff. Raise the last error if all attempts fail."""
    for attempt in range(max_retries):
        try:
            return write()
        except (Py4JJavaError, PySparkException) as error:
            logger.warning(
                "write failed, retry %d of %d: %s", attempt + 1, max_retries, error
            )
            time.sleep(first_pause_seconds * 2**attempt)
    return write()
