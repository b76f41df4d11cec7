"""Streaming ML jobs: scoring with saved models, incremental training and per-batch retraining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.models.anomalies import ANOMALY, AnomalyDetector
from tallyhouse.models.least_squares import LinearModel
from tallyhouse.models.profit import PROFIT_REGRESSION, with_prediction
from tallyhouse.models.scorer import SalesScorer, merge_points, training_points
from tallyhouse.operators.cleaning import clean_feed
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.validation import IS_REJECTED_COL, accepted_rows, validate
from tallyhouse.schema import FEATURES, FIELDS, MEASURES
from tallyhouse.streaming.job import HistoryJob, StreamJob


class AnomalyAlerts(HistoryJob):
    """Scores incoming order lines with a detector fitted once on ``history`` and writes anomalies as alerts."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        train_df = PROFIT_REGRESSION.complete_cases(self.history)
        detector_df = self.stored_once(
            "detector", lambda: AnomalyDetector.fit(train_df).to_frame(self.spark)
        )
        flagged_df = AnomalyDetector.from_frame(detector_df).flag(
            stream_df.select("feed_seq", *FEATURES)
        )
        return {"scores": flagged_df.writeStream.foreachBatch(self.store)}

    def store(self, flagged_df: DataFrame, batch_id: int) -> None:
        scores_table = self.table("scores")
        scores_table.write(flagged_df, batch_id)
        self.table("alerts").write(
            scores_table.read_version(batch_id).filter(F.col("anomaly") == ANOMALY),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table("scores").read_all()


class ProfitPredictions(HistoryJob):
    """Predicts profit for incoming order lines with a model fitted once on ``history``."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        model_df = self.stored_once(
            "model", lambda: PROFIT_REGRESSION.fit(self.history).to_frame(self.spark)
        )
        predictions_df = with_prediction(
            stream_df.select("feed_seq", *MEASURES), LinearModel.from_frame(model_df)
        )
        return {"predictions": self.appending_to("predictions", predictions_df)}

    def result(self) -> DataFrame:
        return self.appended("predictions")


class IncrementalProfitModel(StreamJob):
    """Fits a profit model on all feed rows so far. State is a single row of exact sufficient statistics."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "sums": PROFIT_REGRESSION.exact_sums(stream_df)
            .writeStream.outputMode("complete")
            .foreachBatch(self.publish)
        }

    def publish(self, state_df: DataFrame, batch_id: int) -> None:
        (sums,) = state_df.collect()
        self.table("models").write(
            PROFIT_REGRESSION.fit_sums(sums).to_frame(self.spark), batch_id
        )

    def result(self) -> DataFrame:
        return self.table("models").read_latest()


class Retraining(HistoryJob):
    """Scores each batch with the latest saved models, appends its valid rows to the warehouse, and retrains.

    Model version N is fitted on ``history`` and the batches before N, so no row is scored by a model
    trained on it, and a replayed batch uses the same version. Incoming rows are aggregated into a
    table of training points; retraining reads only that table and never rescans the order lines.
    """

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        self._refit(0, self.history)
        return {
            "scores": validate(clean_feed(stream_df)).writeStream.foreachBatch(
                self.process
            )
        }

    def process(self, validated_df: DataFrame, batch_id: int) -> None:
        scorer = self.saved_scorer(batch_id)
        scored_df = scorer.apply(
            validated_df.select("feed_seq", *MEASURES, IS_REJECTED_COL)
        )
        metadata_cols = {
            "model_version": F.lit(batch_id),
            "n_train": F.lit(scorer.model.n_rows).cast("bigint"),
        }
        self.table("scores").write(scored_df.withColumns(metadata_cols), batch_id)
        self.table("arrivals").write(
            accepted_rows(validated_df).select(*FIELDS), batch_id
        )
        self._refit(batch_id + 1, self.table("arrivals").read_version(batch_id))

    def saved_scorer(self, version: int) -> SalesScorer:
        detector = AnomalyDetector.from_frame(
            self.table("detectors").read_version(version)
        )
        return SalesScorer(
            detector, LinearModel.from_frame(self.table("models").read_version(version))
        )

    def result(self) -> DataFrame:
        return self.table("scores").read_all()

    def _refit(self, version: int, new_lines_df: DataFrame) -> None:
        if self.table("models").has(version):
            return
        with self.warehouse.changes() as changes:
            if changes.claim_batch("points", "refits", version):
                points_df = training_points(new_lines_df)
                if version:
                    existing_df = join_lookup(
                        changes.read("points"),
                        points_df.select(*FEATURES),
                        FEATURES,
                        "left_semi",
                    )
                    points_df = merge_points(points_df.unionByName(existing_df))
                changes.merge("points", points_df, FEATURES)
        scorer = SalesScorer.fit_points(self.warehouse.read("points"))
        self.table("detectors").write(scorer.detector.to_frame(self.spark), version)
        self.table("models").write(scorer.model.to_frame(self.spark), version)
