"""Row count reconciliation: counts a job's input as it is read to detect lost or duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr


class RowCountError(RuntimeError):
    """Raised when the input and output record counts do not match."""


class CountedInput:
    """Counts input records with an `Observation`. Read the `rows` attribute instead of `df`.

    `count_expr` is a SQL expression for the number of records that each row represents.
    """

    def __init__(self, df: DataFrame, count_expr: str = "1"):
        self._input, self._observation = df, Observation()
        self._total = expr(f"coalesce(sum({count_expr}), 0)").alias("records")
        self.rows = df.observe(self._observation, self._total)

    def confirm(self, output_count: int) -> None:
        """Raise unless the input record count equals `output_count`. Call after reading `rows`."""
        if output_count and self._observation.get["records"] == output_count:
            return
        # Recount, since Spark observes nothing on empty input and overcounts on stage retries.
        if (input_count := self._input.agg(self._total).first()[0]) != output_count:
            raise RowCountError(
                f"{input_count} records were read, but {output_count} were written"
            )
