"""Score streaming windows with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.models.classifier import BotModel, build_window_features
from clicksieve.operators.counts import accumulate_windows, with_category_count
from clicksieve.session import SMALL_SPLIT_CONF
from clicksieve.settings import DEFAULTS, DetectorSettings
from clicksieve.streaming.job import AppendingJob


class ScoredWindows(AppendingJob):
    """Appends each closed window, scored by a model trained on `build_window_features` output."""

    name = "scored-windows"
    schema = (
        "ip string, window_start timestamp, events bigint, clicks bigint, categories bigint, "
        "bot_score double"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        model_path: str,
        settings: DetectorSettings = DEFAULTS,
    ) -> None:
        super().__init__(spark, output, checkpoint, settings)
        self.model = BotModel.load(model_path)

    def conf(self) -> dict[str, str]:
        return SMALL_SPLIT_CONF

    def plan(self, events: DataFrame) -> DataFrame:
        windows = accumulate_windows(self.watermarked(events), self.settings.window)
        scored = self.model.score(build_window_features(with_category_count(windows)))
        return scored.select(*self.table.schema.names)
