"""Schemas of the JSON documents stored in string columns (profile snapshots)."""

from pyspark.sql import types as T

ORDER_DOC = T.StructType([
    T.StructField("orderId", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("createDate", T.StringType()),
    T.StructField("paymentWay", T.StringType()),
    T.StructField("orderAmount", T.DoubleType()),
    T.StructField("isSubmit", T.IntegerType()),
    T.StructField("isApply", T.IntegerType()),
    T.StructField("isApplySuccess", T.IntegerType()),
])

# orderId -> order document
ORDER_MAP_DOC = T.MapType(T.StringType(), ORDER_DOC)

LITE_PROFILE_DOC = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("consumeAbility", T.StructType([
        T.StructField("totalOrderCount", T.LongType()),
        T.StructField("totalAmount", T.DoubleType()),
    ])),
    T.StructField("consumeHabit", T.StructType([
        T.StructField("paymentway", T.MapType(T.StringType(), T.LongType())),
        T.StructField("usedPayment", T.ArrayType(T.StringType())),
    ])),
])
