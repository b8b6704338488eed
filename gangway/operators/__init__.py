"""Domain-independent DataFrame operators: every column name is passed as an argument.

Some operators scan a table once and return a *transform* for ``DataFrame.transform``. Several
transforms can be prepared concurrently from one materialized table and then chained, so that none
of them has to evaluate another's shuffles.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

Transform = Callable[[DataFrame], DataFrame]
