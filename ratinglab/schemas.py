"""Explicit schemas of the input tables; nothing is inferred at read time."""

from pyspark.sql import types as T

BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("attributes", T.ArrayType(T.StringType())),
])

TIP_SCHEMA = T.StructType([
    T.StructField("tip_id", T.LongType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("compliment_count", T.IntegerType()),
])

MATRIX_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("tag", T.StringType()),
])

TABLE_SCHEMAS = {
    "businesses": BUSINESS_SCHEMA,
    "tips": TIP_SCHEMA,
    "matrix_lines": MATRIX_LINE_SCHEMA,
    "pos_lexicon": LEXICON_SCHEMA,
}

BUSINESS_COLUMNS = [f.name for f in BUSINESS_SCHEMA.fields]
TIP_COLUMNS = [f.name for f in TIP_SCHEMA.fields]
