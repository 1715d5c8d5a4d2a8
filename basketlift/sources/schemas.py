"""Schemas of the raw tables, using the standard column names."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = DoubleType()
FLAG = IntegerType()
TIME = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


CLIENTS = _build_schema(
    client_id=TEXT,
    first_issue_date=TIME,
    first_redeem_date=TIME,
    age=NUMBER,
    gender=TEXT,
)

PRODUCTS = _build_schema(
    product_id=TEXT,
    level_1=TEXT,
    level_2=TEXT,
    level_3=TEXT,
    level_4=TEXT,
    segment_id=LongType(),
    brand_id=TEXT,
    vendor_id=TEXT,
    netto=NUMBER,
    is_own_trademark=FLAG,
    is_alcohol=FLAG,
)

PURCHASES = _build_schema(
    client_id=TEXT,
    transaction_id=TEXT,
    transaction_datetime=TIME,
    regular_points_received=NUMBER,
    express_points_received=NUMBER,
    regular_points_spent=NUMBER,
    express_points_spent=NUMBER,
    purchase_sum=NUMBER,
    store_id=TEXT,
    product_id=TEXT,
    product_quantity=NUMBER,
    trn_sum_from_iss=NUMBER,
    trn_sum_from_red=NUMBER,
)

LATE_PURCHASES = StructType([*PURCHASES, StructField("delivery_date", DateType())])

UPLIFT_TRAIN = _build_schema(client_id=TEXT, treatment_flg=FLAG, target=FLAG)

UPLIFT_TEST = _build_schema(client_id=TEXT)

SCORED_CLIENTS = _build_schema(
    client_id=TEXT, treatment_flg=FLAG, target=FLAG, score=NUMBER
)
