"""The result type shared by all models."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """A model's output ``rows`` and ``quality`` metrics. A metric is None if it could not be computed."""

    rows: DataFrame
    quality: dict[str, float | None]

    def reported(self, model_name: str) -> DataFrame:
        """Log the evaluation metrics and return the output rows."""
        logger.info(
            "%s: %s",
            model_name,
            ", ".join(f"{name}={value}" for name, value in self.quality.items()),
        )
        return self.rows
