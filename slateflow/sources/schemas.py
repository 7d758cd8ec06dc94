"""Declared schemas of the stored tables.

A file whose column has another type fails at the scan. A column that a file
lacks reads as nulls.
"""

from pyspark.sql import types as T

DECIMAL_CELL = T.DecimalType(10, 6)

ADD_TO_CART = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_time", T.TimestampType()),
])

USER_PRODUCT_RANKINGS = T.StructType([
    T.StructField("customerId", T.StringType()),
    T.StructField("product_rankings", T.MapType(T.IntegerType(), T.StringType())),
])

USER_FEATURES = T.StructType([
    T.StructField("customerId", T.StringType()),
    T.StructField("norm_offline_transactions", T.DoubleType()),
    T.StructField("norm_offline_atv", T.DoubleType()),
    T.StructField("norm_online_transactions", T.DoubleType()),
    T.StructField("norm_online_atv", T.DoubleType()),
])

PRODUCT_FEATURES = T.StructType([
    T.StructField("productCode", T.StringType()),
    T.StructField("norm_global_popularity", T.DoubleType()),
    T.StructField("norm_co_occurrence", T.DoubleType()),
])

PRODUCT_MATRICES = T.StructType([
    T.StructField("productCode", T.StringType()),
    T.StructField("norm_global_popularity", T.DoubleType()),
    T.StructField("norm_co_occurrence", T.DoubleType()),
    T.StructField("A_I", T.ArrayType(T.ArrayType(DECIMAL_CELL))),
    T.StructField("b_i", T.ArrayType(DECIMAL_CELL)),
])

PRODUCT_CATEGORIES = T.StructType([
    T.StructField("productCode", T.StringType()),
    T.StructField("category_path", T.ArrayType(T.StringType())),
])

IMPRESSIONS = T.StructType([
    T.StructField("impression_id", T.LongType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("productCode", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("shown_time", T.TimestampType()),
])

# The model table as the jobs write it: cells are held as doubles, because a
# diagonal of A grows with every observation and would overflow decimal(10,6).
PRODUCT_MODELS = T.StructType([
    T.StructField("productCode", T.StringType()),
    T.StructField("norm_global_popularity", T.DoubleType()),
    T.StructField("norm_co_occurrence", T.DoubleType()),
    T.StructField("A_I", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("b_i", T.ArrayType(T.DoubleType())),
])

TABLE_SCHEMAS = {
    "add_to_cart_data": ADD_TO_CART,
    "user_product_rankings": USER_PRODUCT_RANKINGS,
    "user_features": USER_FEATURES,
    "product_features": PRODUCT_FEATURES,
    "product_matrices": PRODUCT_MATRICES,
    "product_categories": PRODUCT_CATEGORIES,
    "impressions": IMPRESSIONS,
}
