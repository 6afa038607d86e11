"""Column expression caching. Every column operation calls into the JVM, so large expressions are slow to build."""

from collections.abc import Callable
from functools import cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext
from pyspark.sql.utils import get_active_spark_context

P = ParamSpec("P")
T = TypeVar("T")


def built_once(build: Callable[P, T]) -> Callable[P, T]:
    """Memoize a column builder per SparkContext. Arguments must be hashable, such as column names and numbers."""

    @cache
    def cached_build(_: SparkContext, *args: P.args, **kwargs: P.kwargs) -> T:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        return cached_build(get_active_spark_context(), *args, **kwargs)

    return wrapper
