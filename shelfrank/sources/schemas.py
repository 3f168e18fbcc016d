"""Explicit schemas for every table that the library reads or writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIME = DateType(), TimestampType()
FLOATS = ArrayType(FloatType())
DOUBLES = ArrayType(DoubleType())


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in keyword argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_EVENT_FIELDS = {
    "event_time": TIME,
    "event_type": TEXT,
    "product_id": LONG,
    "category_id": LONG,
    "category_code": TEXT,
    "brand": TEXT,
    "price": DOUBLE,
    "user_id": LONG,
    "user_session": TEXT,
}
_PRODUCT_FIELDS = {"product_id": LONG, "category_id": LONG, "category_code": TEXT}
_COUNT_FIELDS = {"views": LONG, "carts": LONG, "purchases": LONG}
_WEIGHTED_PAIR_FIELDS = {
    "user_id": LONG,
    "product_id": LONG,
    "views": DOUBLE,
    "carts": DOUBLE,
    "purchases": DOUBLE,
}
_RATE_FIELDS = {
    "purchase_per_view": DOUBLE,
    "cart_per_view": DOUBLE,
    "purchase_per_cart": DOUBLE,
}
_TIME_SPAN_FIELDS = {"first_date": TIME, "last_date": TIME}

EVENT_COLUMNS = tuple(_EVENT_FIELDS)

EVENTS = build_schema(**_EVENT_FIELDS)
EVENT_LINES = build_schema(file_name=TEXT, line_no=LONG, line=TEXT)
EVENTS_BY_DAY = build_schema(**_EVENT_FIELDS, day=DATE)
VALIDATED_LINES = build_schema(
    file_name=TEXT,
    line_no=LONG,
    line=TEXT,
    reason=TEXT,
    **_EVENT_FIELDS,
    table=TEXT,
    day=DATE,
)
LOAD_REPORT = build_schema(file_name=TEXT, outcome=TEXT, line_count=LONG)
REQUESTS = build_schema(
    request_id=LONG, requested_at=TIME, user_id=LONG, anchor_id=LONG
)

PRODUCT_AGGREGATES = build_schema(
    **_PRODUCT_FIELDS,
    **_COUNT_FIELDS,
    price_sum=DOUBLE,
    priced_events=LONG,
    **_TIME_SPAN_FIELDS,
)
PRODUCT_FEATURES = build_schema(
    **_PRODUCT_FIELDS,
    **_COUNT_FIELDS,
    price=DOUBLE,
    **_TIME_SPAN_FIELDS,
    **_RATE_FIELDS,
)
PRODUCTS = build_schema(
    **_PRODUCT_FIELDS,
    **_COUNT_FIELDS,
    price=DOUBLE,
    **_TIME_SPAN_FIELDS,
    **_RATE_FIELDS,
    relative_price=DOUBLE,
)
USERS = build_schema(
    user_id=LONG,
    **_COUNT_FIELDS,
    distinct_products_viewed=LONG,
    distinct_products_carted=LONG,
    distinct_products_purchased=LONG,
    average_price_viewed=DOUBLE,
    average_price_purchased=DOUBLE,
    avg_relative_price_viewed=DOUBLE,
    avg_relative_price_purchased=DOUBLE,
    **_TIME_SPAN_FIELDS,
    **_RATE_FIELDS,
)
INTERACTIONS = build_schema(**_WEIGHTED_PAIR_FIELDS, interaction=DOUBLE)
CART_TIMES = build_schema(
    product_id=LONG, user_id=LONG, user_session=TEXT, event_time=TIME
)
DECAYED_PAIRS = build_schema(**_WEIGHTED_PAIR_FIELDS, aged_to=TIME)

USER_FACTORS = build_schema(user_id=LONG, features=FLOATS)
PRODUCT_FACTORS = build_schema(product_id=LONG, features=FLOATS)
PRODUCT_VECTORS = build_schema(product_id=LONG, features=FLOATS, norm_vector=DOUBLES)
SOLVED_FACTORS = build_schema(
    trial=INT, id=LONG, features=DOUBLES, loss=DOUBLE, round_no=INT
)
HASH_DIRECTIONS = build_schema(table_id=LONG, direction=DOUBLES)
HASH_INDEX = build_schema(table_id=LONG, direction=DOUBLES, bucket_length=DOUBLE)

CONTEXT_LISTS = build_schema(
    user_id=LONG,
    anchor_id=LONG,
    product_id=LONG,
    recommendation_score=DOUBLE,
    recommendation_score_user=DOUBLE,
    paired_score=DOUBLE,
    rank=INT,
)
RESPONSES = build_schema(
    request_id=LONG, product_id=LONG, kind=TEXT, score=DOUBLE, rank=INT
)

_LIST_ENTRY_FIELDS = {
    "user_id": LONG,
    "anchor_id": LONG,
    "rank": INT,
    "product_id": LONG,
}
_SCORE_FIELDS = dict.fromkeys(
    (
        "distance",
        "purchase_per_view",
        "relative_price",
        "recommendation_score",
        "recommendation_score_user",
    ),
    DOUBLE,
)
CONTEXT_SHEETS = build_schema(
    **_LIST_ENTRY_FIELDS, **_SCORE_FIELDS, paired_score=DOUBLE
)
DETAILED_RESPONSES = build_schema(
    request_id=LONG,
    kind=TEXT,
    **_LIST_ENTRY_FIELDS,
    score=DOUBLE,
    rating=DOUBLE,
    **_SCORE_FIELDS,
)

PRODUCT_FUNNEL = build_schema(product_id=LONG, **_COUNT_FIELDS, **_RATE_FIELDS)
DAILY_ACTIVITY = build_schema(day=DATE, events=LONG, users=LONG, sessions=LONG)
TRENDING = build_schema(period_start=TIME, product_id=LONG, points=LONG, rank=INT)
