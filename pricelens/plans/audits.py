"""Data quality audits for landed files, raw payloads and staging output."""

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.arithmetic import evaluate_exact, ratio
from pricelens.functions.casts import safe_decimal, safe_integer
from pricelens.functions.dates import is_monthly_period, utc_date
from pricelens.functions.payloads import (
    json_integer,
    json_scalar,
    parse_object,
    typed_keys,
)
from pricelens.operators.frames import compute_once, union_all
from pricelens.plans import staging
from pricelens.runtime import materialize
from pricelens.sources.feeds import FOOD_PAGES, PRICE_WORKBOOKS, SERIES_RESPONSES, Feed
from pricelens.sources.landing import decode_content
from pricelens.tables import (
    AREA_MONTH_KEY,
    RAW_NUTRITION,
    RAW_PRICES_BLS,
    RAW_PRICES_FMAP,
    Table,
)

# 2 ** 14 registers give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def audit_payloads(
    pages: DataFrame, responses: DataFrame, workbooks: DataFrame
) -> DataFrame:
    """Report each landed file's size, load eligibility and content summary.

    Workbooks are not opened, and malformed files are reported without raising an error.
    """
    return union_all(
        [
            _audit_documents(
                pages,
                FOOD_PAGES,
                "foods array<string>, totalPages string",
                food_count=_array_size_or_zero("document.foods"),
                total_pages=json_integer("document.totalPages"),
            ),
            _audit_documents(
                responses,
                SERIES_RESPONSES,
                "Results struct<series array<string>>, status string",
                series_count=_array_size_or_zero("document.Results.series"),
                status=F.coalesce(json_scalar("document.status"), F.lit("?")),
            ),
            workbooks.select(*_file_status_columns(PRICE_WORKBOOKS, F.lit(False))),
        ]
    )


def profile_payload_fields(
    raw_foods: DataFrame, raw_worksheets: DataFrame
) -> DataFrame:
    """Count raw payloads by payload kind, top-level key and JSON value type."""
    worksheet_kind = (
        F.when(~staging.is_data_sheet(), "other")
        .when(staging.is_index_workbook(), "supplemental")
        .otherwise("main")
    )
    payloads = union_all(
        df.select(kind.alias("payload_kind"), "raw_json")
        for df, kind in [(raw_foods, F.lit("food")), (raw_worksheets, worksheet_kind)]
    )
    # There are few distinct payload schemas, so aggregate by schema before exploding the fields.
    # A null sentinel field is appended to each schema so the same pass also counts the payloads.
    schemas = payloads.groupBy(
        "payload_kind", typed_keys("raw_json").alias("shape")
    ).count()
    fields = F.expr("concat(array_distinct(coalesce(shape, array())), array(NULL))")
    counts = materialize(
        schemas.select("payload_kind", "count", F.inline(fields))
        .groupBy("payload_kind", "field_name", "json_type")
        .agg(F.sum("count").alias("row_count"))
    )
    is_total = F.col("field_name").isNull()
    totals = counts.filter(is_total).select(
        "payload_kind", F.col("row_count").alias("kind_rows")
    )
    return counts.filter(~is_total).join(totals, "payload_kind")


def reconcile_staging_rows(
    raw_foods: DataFrame, raw_observations: DataFrame, raw_worksheets: DataFrame
) -> DataFrame:
    """Count the rows of each raw table that staging keeps, supersedes or drops, by reason."""
    bls_drop_reason = F.when(~is_monthly_period("period"), "not_monthly").when(
        safe_decimal("value").isNull(), "no_price"
    )
    bls_key = F.struct("series_id", safe_integer("year").alias("year"), "period")

    price_field = {"mean_unit_value": staging.PRICE_FIELDS["mean_unit_value"]}
    fmap_records = staging.parse_worksheet_fields(raw_worksheets, price_field)
    fmap_drop_reason = (
        F.when(~staging.is_data_sheet(), "other_sheet")
        .when(F.col("year").isNull() | F.col("month_num").isNull(), "no_month")
        .when(
            ~staging.is_index_workbook() & F.col("mean_unit_value").isNull(), "no_price"
        )
    )
    fmap_key = F.struct(
        staging.is_index_workbook().alias("is_index"), *staging.KEY_FIELDS
    )

    return union_all(
        [
            _count_row_outcomes(
                RAW_NUTRITION, raw_foods, F.col("fdc_id"), F.lit(None).cast("string")
            ),
            _count_row_outcomes(
                RAW_PRICES_BLS, raw_observations, bls_key, bls_drop_reason
            ),
            _count_row_outcomes(
                RAW_PRICES_FMAP, fmap_records, fmap_key, fmap_drop_reason
            ),
        ]
    )


def count_load_issues(raw_observations: DataFrame, items: DataFrame) -> DataFrame:
    """Count observations and each type of data quality issue per UTC load date.

    Rows are pre-aggregated by series before joining the labels to avoid skew from hot series.
    """
    price = F.col("price")
    issue_conditions = {
        "non_monthly_rows": ~is_monthly_period("period"),
        "unpriced_rows": price.isNull(),
        "negative_rows": price < 0,
    }
    unlabelled_rows = F.when(F.col("is_listed"), 0).otherwise(F.col("row_count"))
    return (
        compute_once(raw_observations, price=safe_decimal("value"))
        .groupBy(utc_date(F.col("loaded_at")).alias("load_date"), "series_id")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
        .join(
            items.select("series_id", F.lit(True).alias("is_listed")),
            "series_id",
            "left",
        )
        .groupBy("load_date")
        .agg(
            *(F.sum(name).alias(name) for name in ("row_count", *issue_conditions)),
            F.sum(unlabelled_rows).alias("unlabelled_rows"),
        )
    )


def reconcile_unit_values(area_prices: DataFrame) -> DataFrame:
    """Return published prices more than 1% off the unit value implied by dollars and grams."""
    published = F.col("mean_unit_value")
    implied = F.col("unit_value_check")
    return (
        area_prices.select(*AREA_MONTH_KEY, published, implied)
        .withColumn("difference", evaluate_exact(operator.sub, published, implied))
        .filter(F.abs("difference") > ratio(F.abs(implied), F.lit(100)))
    )


def estimate_distinct_keys(
    raw_foods: DataFrame, raw_observations: DataFrame
) -> DataFrame:
    """Count rows and estimate daily and cumulative distinct keys per raw table and load date.

    One HyperLogLog sketch is built per day, and the cumulative union reads only those sketches.
    """

    def build_daily_sketches(table: Table, df: DataFrame, key: str) -> DataFrame:
        # Hash the key first because HLL sketches ignore empty strings.
        hashed = F.when(F.col(key).isNotNull(), F.xxhash64(key))
        load_date = utc_date(F.col("loaded_at")).alias("load_date")
        return df.groupBy(F.lit(table.name).alias("table_name"), load_date).agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(hashed, _HLL_LG_CONFIG_K).alias("sketch"),
        )

    daily_sketches = build_daily_sketches(RAW_NUTRITION, raw_foods, "fdc_id").union(
        build_daily_sketches(RAW_PRICES_BLS, raw_observations, "series_id")
    )
    running_window = Window.partitionBy("table_name").orderBy("load_date")
    return daily_sketches.select(
        "table_name",
        "load_date",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("day_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(running_window)).alias(
            "total_keys"
        ),
    )


def _array_size_or_zero(column: str) -> Column:
    return F.zeroifnull(F.array_size(column)).cast("long")


def _file_status_columns(feed: Feed, is_malformed: Column) -> list[Column]:
    is_ignored = ~F.col("source_file").endswith(feed.suffix)
    state = (
        F.when(is_ignored, "ignored").when(is_malformed, "malformed").otherwise("ready")
    )
    source = F.lit(feed.name).alias("source")
    return [source, F.col("source_file"), F.col("size_bytes"), state.alias("state")]


def _audit_documents(
    files: DataFrame, feed: Feed, schema: str, **metrics: Column
) -> DataFrame:
    document = F.when(
        F.col("source_file").endswith(feed.suffix), parse_object("text", schema)
    )
    is_ready = F.col("document").isNotNull()
    return compute_once(decode_content(files), document=document).select(
        *_file_status_columns(feed, ~is_ready),
        *(F.when(is_ready, metric).alias(name) for name, metric in metrics.items()),
    )


def _count_row_outcomes(
    table: Table, df: DataFrame, key: Column, drop_reason: Column
) -> DataFrame:
    """Count rows by outcome. One valid row per key is kept and its duplicates are superseded."""
    reason, count = F.col("reason"), F.col("count")
    valid_outcomes = F.create_map(
        F.lit("kept"), F.lit(1), F.lit("superseded"), count - 1
    )
    outcomes = F.when(reason.isNull(), valid_outcomes).otherwise(
        F.create_map(reason, count)
    )
    return (
        compute_once(df, reason=drop_reason)
        .groupBy(reason, F.when(reason.isNull(), key))
        .count()
        .select(F.explode(outcomes).alias("outcome", "rows"))
        .groupBy(F.lit(table.name).alias("table_name"), "outcome")
        .agg(F.sum("rows").alias("row_count"))
        .filter(F.col("row_count") > 0)
    )
