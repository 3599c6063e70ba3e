"""Schema-checked readers of the raw input tables.

Every table is one Parquet dataset ``<base>/<name>.parquet``.  The expected
schema is declared here; :func:`read_table` compares it with the file's
footer schema before any data is read, so a changed upstream type fails at
planning time instead of producing wrong answers.  Only the declared columns
are selected, which lets Catalyst prune the rest at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                  T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WEB_NUMERIC_COLUMNS = [
    "alchemy_category_score", "avglinksize", "commonlinkratio_1", "commonlinkratio_2",
    "commonlinkratio_3", "commonlinkratio_4", "compression_ratio", "embed_ratio",
    "framebased", "frametagratio", "hasdomainlink", "html_ratio", "image_ratio",
    "is_news", "lengthylinkdomain", "linkwordscore", "news_front_page",
    "non_markup_alphanum_characters", "numberoflinks", "numwords_in_url",
    "parametrizedlinkratio", "spelling_errors_ratio",
]

MATCH_SCORE_COLUMNS = [
    "cmp_fname_c1", "cmp_fname_c2", "cmp_lname_c1", "cmp_lname_c2", "cmp_sex",
    "cmp_bd", "cmp_bm", "cmp_by", "cmp_plz",
]

SCHEMAS: dict[str, T.StructType] = {
    "install_log": _schema(("upload_date", S), ("uid", S), ("app", S), ("ingest_ts", TS)),
    "user_tags": _schema(("uid", S), ("dt", S), ("score", D)),
    "pay_orders": _schema(
        ("uid", S), ("orderid", S), ("paymentwayidg", S), ("creationdate", S),
        ("issubmitg", I), ("applypays", I), ("amount", D), ("formattedpaytype", S),
        ("formattedsubpaytype", S), ("inblacklist", I)),
    "profile_snapshots": _schema(("uid", S), ("profile_json", S), ("orders_json", S),
                                 ("snapshot_date", S)),
    "match_pairs": _schema(("id_1", L), ("id_2", L),
                           *[(c, S) for c in MATCH_SCORE_COLUMNS], ("is_match", S)),
    "movies": _schema(("movie_id", L), ("title", S), ("release_date", S),
                      ("video_release_date", S), ("imdb_url", S), ("genre_flags", S)),
    "genres": _schema(("genre_name", S), ("genre_id", I)),
    "viewers": _schema(("user_id", L), ("age", I), ("gender", S), ("occupation", S),
                       ("zip_code", S)),
    "ratings": _schema(("user_id", L), ("movie_id", L), ("rating", I), ("rated_at", TS)),
    "web_pages": _schema(("url", S), ("urlid", L), ("boilerplate", S),
                         ("alchemy_category", S),
                         *[(c, S) for c in WEB_NUMERIC_COLUMNS], ("label", S)),
    "bike_hours": _schema(
        ("instant", L), ("station_id", I), ("dteday", S), ("season", I), ("yr", I),
        ("mnth", I), ("hr", I), ("holiday", I), ("weekday", I), ("workingday", I),
        ("weathersit", I), ("temp", D), ("atemp", D), ("hum", D), ("windspeed", D),
        ("casual", I), ("registered", I), ("cnt", I)),
    "embeddings": _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())),
                          ("label", I)),
}


class SchemaMismatch(ValueError):
    """The stored table does not carry a declared column with its declared type."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def check_schema(actual: T.StructType, expected: T.StructType, name: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name}: {found[field.name].simpleString()} "
                            f"instead of {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` and check it against its declared schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    expected = SCHEMAS.get(name)
    if expected is None:
        return df
    check_schema(df.schema, expected, name)
    return df.select(*[f.name for f in expected.fields])
