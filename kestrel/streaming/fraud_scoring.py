"""Live fraud scoring of a transaction topic with a saved classifier.

Each valid message (32 finite numbers: id, 30 features, label) is
assembled into a feature vector and scored by the classifier saved by the
training job; scoring is stateless, so it scales with the input.  Every
batch is upserted by transaction id into a keyed table, keeping
for each id the message with the latest (arrived, partition, offset).  A
re-delivered message rewrites the same row, so replays are harmless.
Malformed messages are stored with their raw body.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.fraud import FEATURES
from kestrel.sources.keyed import create_table, read_latest, upsert_by_key
from kestrel.sources.messages import tag_transaction_messages

LATEST = ["arrived", "kafka_partition", "kafka_offset"]


@dataclass
class ScoringQueries:
    scores: StreamingQuery
    rejected: StreamingQuery

    def await_all(self) -> None:
        self.scores.awaitTermination()
        self.rejected.awaitTermination()

    def stop(self) -> None:
        self.scores.stop()
        self.rejected.stop()


def score_messages(tagged: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """``(id, label, prediction)`` plus message identity and arrival, for valid messages."""
    good = tagged.filter("is_valid")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(good)
    return model.transform(vectors).select("id", "label", "prediction", *LATEST)


def start_fraud_scoring(messages: DataFrame, model_path: str, table_path: str, rejected_path: str,
                        checkpoint: str, trigger: dict | None = None) -> ScoringQueries:
    """Start scoring ``messages`` into the keyed table at ``table_path``.

    ``trigger`` defaults to every 2 seconds; ``{"availableNow": True}``
    processes what is there and stops.
    """
    trigger = trigger or {"processingTime": "2 seconds"}
    model = LogisticRegressionModel.load(model_path)
    tagged = tag_transaction_messages(messages)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, batch_id, table_path, "id", order=LATEST)

    scored = score_messages(tagged, model)
    create_table(messages.sparkSession, table_path, scored.schema)
    scores = (scored.writeStream.outputMode("append").foreachBatch(upsert)
              .option("checkpointLocation", f"{checkpoint}/scores").trigger(**trigger).start())
    rejected = (tagged.filter(~F.col("is_valid")).select("kafka_partition", "kafka_offset", "arrived", "body")
                .dropDuplicates(["kafka_partition", "kafka_offset"])
                .writeStream.outputMode("append").format("parquet")
                .option("checkpointLocation", f"{checkpoint}/rejected").trigger(**trigger).start(rejected_path))
    return ScoringQueries(scores, rejected)


def scored_table(spark, table_path: str) -> DataFrame:
    """The current scored-transaction table: one row per id."""
    return read_latest(spark, table_path, "id", order=LATEST).select("id", "label", "prediction")


def monitor_counts(scored: DataFrame) -> DataFrame:
    """Predicted and true fraud counts and correct / incorrect predictions, zeros included.

    One pass over the deduplicated table serves all six numbers.
    """
    p, y = F.col("prediction"), F.col("label")
    return scored.agg(
        F.count_if(p == 1.0).alias("predicted_fraud"), F.count_if(p == 0.0).alias("predicted_normal"),
        F.count_if(y == 1.0).alias("labelled_fraud"), F.count_if(y == 0.0).alias("labelled_normal"),
        F.count_if(p.eqNullSafe(y)).alias("correct"), F.count_if(~p.eqNullSafe(y)).alias("incorrect"))
