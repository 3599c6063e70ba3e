"""Category encoders; the pages are made up."""

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import functions as F

from quarry.operators.features import fixed_codes, frequency_index, indicators
from quarry.plans import web
from tests.compare import assert_same_rows
from tests.conftest import data_dir, odd_dir


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
def test_frequency_vectors_match_sql(spark, base):
    folder = odd_dir() if base == "odd" else data_dir(base)
    assert_same_rows(web.web_category_frequency_vectors(spark, folder), folder,
                     web.WEB_CATEGORY_FREQUENCY_VECTORS_SQL)


def test_encoder_is_reusable(spark, tmp_out):
    pages = spark.createDataFrame([(c,) for c in ["b", "?", "b", "a", "", "a", "c"]], "c string")
    frequency_index("c", "i").save(f"{tmp_out}/plain")
    StringIndexer.load(f"{tmp_out}/plain").fit(pages).save(f"{tmp_out}/fitted")
    again = StringIndexerModel.load(f"{tmp_out}/fitted")
    new = spark.createDataFrame([("c",), ("a",), ("b",), ("",), ("?",)], "c string")
    rows = {r.c: (int(r.i), r.v) for r in again.transform(new).select(
        "c", "i", indicators(F.col("i"), again).alias("v")).collect()}
    assert rows == {"a": (0, [1, 0, 0, 0]), "b": (1, [0, 1, 0, 0]), "": (2, [0, 0, 1, 0]),
                    "?": (3, [0, 0, 0, 1]), "c": (4, [0, 0, 0, 0])}
    for unknown, reason in (("d", "Unseen label: d"), (None, "NULL")):
        with pytest.raises(Exception, match=reason):
            again.transform(spark.createDataFrame([(unknown,)], "c string")).collect()


def test_single_category_has_an_empty_vector(spark, tmp_out):
    pages = spark.read.parquet(f"{odd_dir()}/web_pages.parquet").limit(3)
    pages.withColumn("alchemy_category", F.lit('"x"')).write.parquet(f"{tmp_out}/web_pages.parquet")
    rows = web.web_category_frequency_vectors(spark, tmp_out).collect()
    assert [(r.category, r.idx, r.vector) for r in rows] == [("x", 0, [])] * 3


def test_unknown_name_stops_the_job(spark):
    names = spark.createDataFrame([("low",), ("high",)], "n string")
    codes = {"low": 0, "high": 7}
    assert [r[0] for r in names.select(fixed_codes(F.col("n"), codes)).collect()] == [0, 7]
    for odd in ("Low", None):
        with pytest.raises(PySparkException, match="no code for"):
            spark.createDataFrame([(odd,)], "n string").select(fixed_codes(F.col("n"), codes)).collect()
