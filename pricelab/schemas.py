"""Declared schemas of the stored tables; reads never infer them."""

from pyspark.sql import types as T

BAR_COLUMNS = ["year", "date", "symbol", "open", "high", "low", "close", "volume"]

PRICE_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

QUOTE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("env", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("stocks", T.ArrayType(T.StringType())),
    T.StructField("fx_pairs", T.ArrayType(T.StringType())),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("backfill_year", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])

SPEC_SCHEMA = T.StructType([
    T.StructField("spec_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("env", T.StringType()),
    T.StructField("process", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("security", T.StringType()),
    T.StructField("train_from", T.DateType()),
    T.StructField("train_to", T.DateType()),
    T.StructField("test_from", T.DateType()),
    T.StructField("test_to", T.DateType()),
    T.StructField("prediction_date", T.DateType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("model_type", T.StringType()),
    T.StructField("model_path", T.StringType()),
])

INSTRUMENT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("quote_currency", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
])

TABLE_SCHEMAS = {
    "price_history": PRICE_SCHEMA,
    "quote_fetches": QUOTE_SCHEMA,
    "fetch_requests": REQUEST_SCHEMA,
    "model_specs": SPEC_SCHEMA,
    "instruments": INSTRUMENT_SCHEMA,
}
