"""Pre-load data quality reports for landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundmart.functions.json_items import (
    KINDS,
    kind_of,
    last_field,
    text_of,
    with_items,
)
from moundmart.operators.joins import skew_join
from moundmart.operators.sizes import spread
from moundmart.sources.folders import materialize
from moundmart.sources.landed_files import file_status

BATCH_KEY = ["table_name", "export_hour"]


def build_file_report(files: DataFrame) -> DataFrame:
    """Report each file's status, item count, and number of missing and duplicate string ids.

    All counts are computed within the file's row, so no grouping is needed.
    """
    string_ids = F.transform("items", lambda item: text_of(last_field(item, "id")))
    parsed = with_items(spread(files)).withColumn("ids", string_ids)
    ids = F.coalesce("ids", F.array())
    non_null_ids = F.array_compact(ids)
    counts = {
        "item_count": F.size(ids),
        "without_id": F.size(ids) - F.size(non_null_ids),
        "repeated_ids": F.size(non_null_ids) - F.size(F.array_distinct(non_null_ids)),
    }
    return (
        parsed.withColumn("status", file_status("ids"))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop("items", "ids")
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Count absent, null, string, numeric and other values per table, export hour and field.

    Fields from the table's first batch are reported for every batch, so dropped fields are also
    detected. Field names are matched exactly.
    """
    counts = materialize(_count_field_types(files))
    field_counts = counts.filter("field_name IS NOT NULL")
    first_hour = F.min("export_hour").over(Window.partitionBy("table_name"))
    batches = counts.filter("field_name IS NULL").select(
        *BATCH_KEY,
        F.col("present").alias("batch_items"),
        first_hour.alias("first_hour"),
    )
    observed = skew_join(field_counts, batches, BATCH_KEY)
    baseline_fields = observed.filter("export_hour = first_hour").select(
        "table_name", "field_name"
    )
    expected = skew_join(baseline_fields, batches, ["table_name"]).withColumn(
        "in_first", F.lit(True)
    )

    count_columns = [f"{kind}_values" for kind in KINDS]
    report = observed.join(expected, [*batches.columns, "field_name"], "full")
    return report.fillna(0, ["present", *count_columns]).selectExpr(
        *BATCH_KEY,
        "field_name",
        "in_first IS NOT NULL AS in_first",
        "batch_items - present AS absent",
        *count_columns,
    )


def _count_field_types(files: DataFrame) -> DataFrame:
    """Count the items containing each field per batch, in total (`present`) and by value type.

    The row with a null `field_name` holds the batch's item count.
    """
    items = with_items(spread(files)).select(
        *BATCH_KEY, F.explode("items").alias("item")
    )
    items = items.withColumn("item", F.reverse("item")).withColumn(
        "names", F.col("item.name")
    )
    unique_fields = F.filter(
        "item",
        lambda field, index: F.array_position("names", field["name"]) == index + 1,
    )
    fields = items.select(
        *BATCH_KEY, F.explode(F.array_append(unique_fields, F.lit(None))).alias("field")
    )
    field = F.col("field")
    fields = fields.withColumns({"field_name": field["name"], "kind": kind_of(field)})
    return fields.groupBy(*BATCH_KEY, "field_name").agg(
        F.count("*").alias("present"),
        *(F.count_if(F.col("kind") == kind).alias(f"{kind}_values") for kind in KINDS),
    )
