"""Streaming sources: file directories and message brokers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulhouse import schemas

# Cap the micro-batch size while catching up on a backlog, so a failure reprocesses at most this much.
MAX_BATCH_BYTES = 256 * 2**30

_OFFSET_BITS = 48


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Stream the files arriving at ``path`` with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .format(file_format)
        .load(path)
    )


def parse_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka-protocol records to telematics messages, deriving a unique ID from the partition and offset."""
    message_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col(
        "offset"
    )
    body = F.make_valid_utf8(F.col("value").cast("string"))
    return kafka_df.select(message_id, "timestamp", body).toDF(*schemas.MESSAGE.names)
