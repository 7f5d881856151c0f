"""Declared schemas and business constants of the customer-purchase store.

This is the one module that knows the purchase tables' column names, types and
thresholds. Operators take these as arguments, so the same code serves other
tables with other rules.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed purchase rows, in storage order (the bronze layout).
PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("income", T.DoubleType()),
        T.StructField("education", T.StringType()),
        T.StructField("purchase_amount", T.DoubleType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
PURCHASE_COLUMNS = [f.name for f in PURCHASE_SCHEMA.fields]

# Columns that identify a purchase record; delivery metadata is excluded.
DELIVERY_COLUMNS = ["batch_id", "ingested_at"]
RECORD_COLUMNS = [c for c in PURCHASE_COLUMNS if c not in DELIVERY_COLUMNS]

# The six business columns the quality checks look at, with their simple type names.
BUSINESS_TYPES = {
    "age": "int",
    "income": "double",
    "education": "string",
    "purchase_amount": "double",
    "purchase_date": "date",
    "product_category": "string",
}
BUSINESS_COLUMNS = list(BUSINESS_TYPES)

# Columns appended by the silver transform, in order.
DERIVED_COLUMNS = ["purchase_year", "purchase_month", "income_category", "age_group"]
SILVER_COLUMNS = PURCHASE_COLUMNS + DERIVED_COLUMNS

# Canonical labels, in the order the business lists them.
EDUCATION_LEVELS = ["high_school", "bachelor", "master", "phd"]
PRODUCT_CATEGORIES = ["electronics", "clothing", "books", "food", "other"]

# Band edges: a value below edge i gets label i, anything else the last label.
INCOME_EDGES = [30000, 70000, 150000]
INCOME_LABELS = ["low", "medium", "high", "luxury"]
AGE_EDGES = [25, 35, 50, 65]
AGE_LABELS = ["18-24", "25-34", "35-49", "50-64", "65+"]

# Validity rules of the silver layer: name, column, inclusive low, exclusive low, inclusive high.
AGE_MIN, AGE_MAX = 18, 100

GUEST_CUSTOMER_ID = 1000

# Partner feed lines: text fields and their bronze types, in binding order.
FEED_KEY_COLUMNS = ["feed_file", "line_no", "received_at", "external_ref"]
FEED_VALUE_TYPES = {
    "age": "int",
    "income": "double",
    "purchase_amount": "double",
    "purchase_date": "date",
    "education": "string",
    "product_category": "string",
}
FEED_TYPED_COLUMNS = FEED_KEY_COLUMNS + [
    "age",
    "income",
    "education",
    "purchase_amount",
    "purchase_date",
    "product_category",
]

LANDING_BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)
LOADABLE_STATUSES = ["complete", "reloaded"]

PURCHASE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("external_ref", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("income", T.StringType()),
        T.StructField("purchase_amount", T.StringType()),
        T.StructField("purchase_date", T.StringType()),
        T.StructField("education", T.StringType()),
        T.StructField("product_category", T.StringType()),
    ]
)

PROFILE_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("income", T.DoubleType()),
        T.StructField("education", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)
# Precedence of change operations that share a timestamp: higher wins.
OP_PRECEDENCE = {"insert": 0, "update": 1, "delete": 2}

SCORE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("income", T.DoubleType()),
        T.StructField("education", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# Purchases registered for a partner, by the partner's reference.
PARTNER_PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("external_ref", T.StringType()),
        T.StructField("customer_id", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "customer_purchases": PURCHASE_SCHEMA,
    "landing_batches": LANDING_BATCH_SCHEMA,
    "purchase_feed": PURCHASE_FEED_SCHEMA,
    "profile_updates": PROFILE_UPDATE_SCHEMA,
    "score_requests": SCORE_REQUEST_SCHEMA,
    "partner_purchases": PARTNER_PURCHASE_SCHEMA,
}

# Model inputs: categorical columns in vector order, then unscaled numeric columns.
CATEGORICAL_FEATURES = ["product_category", "education", "income_category", "age_group"]
NUMERIC_FEATURES = ["age", "income"]
LABEL_COLUMN = "purchase_amount"

# Forest settings of the training job.
FOREST_TREES = 100
FOREST_DEPTH = 10
SPLIT_SEED = 42
TRAIN_SHARE = 0.8
EXPERIMENT = "customer_analysis"

# Gold tables and the column names the quality checks expect of them.
GOLD_STATISTICS_COLUMNS = {
    "age_statistics": ["age_group", "avg_income", "avg_purchase", "customer_count"],
    "education_statistics": ["education", "avg_income", "avg_purchase", "customer_count"],
}
