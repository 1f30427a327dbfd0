"""Out-of-sample evaluation of models on a time-based train/test split."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from tidemark.schemas import Table
from tidemark.sources.store import Store

logger = logging.getLogger(__name__)

MODEL_QUALITY = Table(
    "model_quality",
    {
        "model": "string",
        "evaluated_at": "timestamp",
        "predictor": "string",
        "measure": "string",
        "value": "double",
        "training_rows": "bigint",
    },
)


@dataclass(frozen=True)
class Backtest:
    """Held-out ``predictions``, and their ``quality`` metrics by ``predictor`` and ``measure``.

    If ``training_rows`` is 0, the model was not fitted and all of its weights are zero.
    """

    model: str
    training_rows: int
    predictions: DataFrame
    quality: DataFrame

    def report(self, store: Store) -> None:
        """Append the few evaluation metrics to ``MODEL_QUALITY``, then collect and log them."""
        if not self.training_rows:
            logger.warning(
                "%s: nothing lies before the split, so it is untrained", self.model
            )
        run_metadata = {
            "model": lit(self.model),
            "evaluated_at": current_timestamp(),
            "training_rows": lit(self.training_rows),
        }
        for row in (
            store[MODEL_QUALITY]
            .append(self.quality.withColumns(run_metadata))
            .collect()
        ):
            logger.info(
                "%s: %s of %s is %s", row.model, row.measure, row.predictor, row.value
            )
