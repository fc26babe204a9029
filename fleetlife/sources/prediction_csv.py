"""Read and write predictions as sorted CSV, partitioned by model or source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, split

from fleetlife.session import batched_listing, get_shuffle_partitions
from fleetlife.sources import folders
from fleetlife.sources.text_lines import number_lines, scan_lines

HEADER = "unit,time,predicted_RUL"

# Part files are numbered with five digits; beyond that, file name order would not match row order.
_MAX_PARTS = 100_000


def write_prediction_csv(predictions: DataFrame, output_dir: str, per: str) -> None:
    """Overwrite `<output_dir>/predictions` with CSV files partitioned by the column `per`.

    Read in name order, a partition's files are sorted by unit and time. Each file has a header.
    """
    sort_cols = [per, "unit", "time"]
    (
        predictions.select(*sort_cols, col("predicted_rul").alias("predicted_RUL"))
        .repartitionByRange(
            min(get_shuffle_partitions(predictions.sparkSession), _MAX_PARTS),
            *sort_cols,
        )
        .sortWithinPartitions(*sort_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(per)
        .csv(f"{output_dir}/predictions", header=True, lineSep="\n")
    )


def read_prediction_csv(spark: SparkSession, output_dir: str, per: str) -> DataFrame:
    """Read the predictions written by `write_prediction_csv`."""
    schema = f"unit bigint, time bigint, predicted_rul double, {per} string"
    with batched_listing(spark):
        df = spark.read.schema(schema).csv(
            f"{output_dir}/predictions", header=True, mode="FAILFAST"
        )
    return df.select(coalesce(per, lit("")).alias(per), "unit", "time", "predicted_rul")


def read_numbered_prediction_csv(
    spark: SparkSession, output_dir: str, per: str
) -> DataFrame:
    """Read predictions with `row_no`, the row number within each `per` partition, excluding headers."""
    if not folders.glob_names(spark, f"{output_dir}/predictions/{per}=*"):
        return read_prediction_csv(spark, output_dir, per).withColumn(
            "row_no", lit(None).cast("bigint")
        )
    reader = spark.read.schema(f"value string, {per} string")
    with batched_listing(spark):
        lines = scan_lines(reader, [f"{output_dir}/predictions"], skip=HEADER)
    return (
        number_lines(lines, [per])
        .withColumn("fields", split("line", ","))
        .selectExpr(
            per,
            "bigint(fields[0]) AS unit",
            "bigint(fields[1]) AS time",
            "double(fields[2]) AS predicted_rul",
            "line_no AS row_no",
        )
    )
