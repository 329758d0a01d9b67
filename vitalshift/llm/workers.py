"""Objects cached in a Python worker and reused across tasks."""

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class BroadcastModel:
    """Broadcasts a model of bounded size. Each worker deserializes it once and reuses its tables and caches.

    Unlike a plain broadcast, it uses cloudpickle to ship the model's code too, as Spark does for task functions.
    """

    def __init__(self, spark: SparkSession, model):
        self._shipment = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(model)}
        )

    @property
    def value(self):
        """The worker-local model, deserialized on first access."""
        payload = self._shipment.value
        if "model" not in payload:
            payload["model"] = cloudpickle.loads(payload["packed"])
        return payload["model"]
