"""Record-linkage jobs: parse comparison rows and profile the scores.

Scores arrive as decimal text with ``?`` for a missing comparison; the match
flag as ``TRUE`` / ``FALSE``.  Parsing keeps every row (repeats included) and
sends rows with unreadable values to a quarantine with a reason.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.operators.evaluate import hash_side
from quarry.operators.stats import missing_aware_stats, stats_by_flag
from quarry.sources.cleaning import NUMBER_PATTERN, first_failure, split_valid, strip_space
from quarry.sources.sinks import replace_table
from quarry.sources.tables import MATCH_SCORE_COLUMNS, read_table

THRESHOLD_COLUMNS = ["cmp_lname_c1", "cmp_bd", "cmp_bm", "cmp_by", "cmp_plz"]
THRESHOLDS = (4.0, 2.0)
AGREES = 0.9             # a field agrees from this score on
RATE_BOUND = 1e-6        # learned rates stay this far from 0 and 1


def _score(col: str) -> Column:
    c = strip_space(col)
    return F.when(c == "?", F.lit(None).cast("double")).otherwise(c.cast("double"))


def _flag() -> Column:
    return F.upper(strip_space("is_match"))


def checked_pairs(raw: DataFrame) -> DataFrame:
    """Raw rows with ``reason`` for the first unreadable value (null when readable)."""
    checks = [((strip_space(c) == "?") | strip_space(c).rlike(NUMBER_PATTERN), f"bad_{c}")
              for c in MATCH_SCORE_COLUMNS]
    checks.append((_flag().isin("TRUE", "FALSE"), "bad_is_match"))
    return raw.withColumn("reason", first_failure(*checks))


def parse_pairs(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined raw rows with reason)."""
    valid, bad = split_valid(checked_pairs(raw))
    typed = valid.select("id_1", "id_2", *[_score(c).alias(c) for c in MATCH_SCORE_COLUMNS],
                         (_flag() == "TRUE").alias("is_match"))
    return typed, bad


def match_pairs_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed candidate pairs; missing scores are null."""
    return parse_pairs(read_table(spark, base_dir, "match_pairs"))[0]


def match_pairs_ingest_job(spark: SparkSession, base_dir: str, table_path: str,
                           quarantine_path: str) -> None:
    typed, bad = parse_pairs(read_table(spark, base_dir, "match_pairs"))
    replace_table(typed, table_path)
    replace_table(bad, quarantine_path)


def match_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate pairs per match flag, largest first."""
    return (match_pairs_ingest(spark, base_dir).groupBy("is_match")
            .agg(F.count(F.lit(1)).alias("pairs"))
            .orderBy(F.desc("pairs"), F.asc("is_match")))


def match_score_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing-aware statistics of each score column."""
    return missing_aware_stats(match_pairs_ingest(spark, base_dir), MATCH_SCORE_COLUMNS)


def match_score_stats_by_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per score: missing count and mean difference between matched and unmatched pairs."""
    return stats_by_flag(match_pairs_ingest(spark, base_dir), MATCH_SCORE_COLUMNS,
                         F.col("is_match"))


def _summed_score() -> Column:
    return sum((F.coalesce(F.col(c), F.lit(0.0)) for c in THRESHOLD_COLUMNS), F.lit(0.0))


def match_score_threshold_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs per (threshold, flag) whose summed score (missing as 0) reaches the threshold."""
    pairs, score = match_pairs_ingest(spark, base_dir), _summed_score()
    aggs, entries = [], []
    for i, t in enumerate(THRESHOLDS):
        for flag in (True, False):
            name = f"c{i}_{int(flag)}"
            aggs.append(F.count_if((score >= t) & (F.col("is_match") == F.lit(flag))).alias(name))
            entries.append(F.struct(F.lit(t).alias("threshold"), F.lit(flag).alias("is_match"),
                                    F.col(name).alias("pairs")))
    return pairs.agg(*aggs).select(F.inline(F.array(*entries)))


def resolve_entities(pairs: DataFrame, least_score: float = THRESHOLDS[0]) -> DataFrame:
    """One row per record: the smallest record of its entity and the entity's size.

    Pairs whose summed score reaches ``least_score`` link their records, and chains of links
    are followed to their end.  A record without a link is an entity of its own.
    """
    links = pairs.where(_summed_score() >= least_score).select(
        F.col("id_1").alias("a"), F.col("id_2").alias("b"))
    records = pairs.select(F.explode(F.array("id_1", "id_2")).alias("record_id")).distinct()
    linked = connected_components(links).withColumnRenamed("node", "record_id")
    named = records.join(linked, "record_id", "left").select(
        "record_id", F.coalesce("component", "record_id").alias("entity_id"))
    sizes = linked.groupBy(F.col("component").alias("entity_id")).agg(F.count(F.lit(1)).alias("records"))
    return named.join(sizes, "entity_id", "left").select(
        "record_id", "entity_id", F.coalesce("records", F.lit(1)).alias("records"))


def match_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records resolved into entities by their strong matches."""
    return resolve_entities(match_pairs_ingest(spark, base_dir))


def learn_match_weights(pairs: DataFrame, rounds: int = 50) -> DataFrame:
    """How strongly agreement on each field speaks for a match, learned without labels.

    A row counts only by which fields agree, disagree or are missing.  With nine fields there
    are at most 3^9 such patterns, so expectation-maximisation runs on their counts.
    Columns: field, m and u (share of agreement among matches and others), weight (log2 of
    m / u) and match_share.  No pairs give no rows.
    """
    fields = MATCH_SCORE_COLUMNS
    agreement = [(F.col(c) >= AGREES).cast("int").alias(c) for c in fields]
    found = pairs.select(*agreement).groupBy(*fields).count().orderBy(*fields).collect()
    schema = "field string, m double, u double, weight double, match_share double"
    if not found:
        return pairs.sparkSession.createDataFrame([], schema)
    count = np.array([r["count"] for r in found], float)
    yes = np.array([[r[c] == 1 for c in fields] for r in found], float)
    no = np.array([[r[c] == 0 for c in fields] for r in found], float)
    share, m, u = 0.01, np.full(len(fields), 0.9), np.full(len(fields), 0.1)

    def rate(weight: np.ndarray, old: np.ndarray) -> np.ndarray:
        seen = weight @ (yes + no)
        new = np.divide(weight @ yes, seen, out=old.copy(), where=seen > 0)
        return np.clip(new, RATE_BOUND, 1 - RATE_BOUND)

    for _ in range(rounds):
        a = share * np.exp(yes @ np.log(m) + no @ np.log1p(-m))
        b = (1 - share) * np.exp(yes @ np.log(u) + no @ np.log1p(-u))
        match = a / (a + b)
        share = float(np.clip(count @ match / count.sum(), RATE_BOUND, 1 - RATE_BOUND))
        m, u = rate(count * match, m), rate(count * (1 - match), u)
    rows = [(f, float(x), float(y), float(np.log2(x / y)), share) for f, x, y in zip(fields, m, u)]
    return pairs.sparkSession.createDataFrame(rows, schema)


def match_weights_unlabelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement weights of the comparison fields, learned from all candidate pairs."""
    return learn_match_weights(match_pairs_ingest(spark, base_dir))


def with_match_probability(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Pairs with the probability ``w`` that they match, by learned weights."""
    learned = weights.collect()         # one row per field
    share = learned[0].match_share if learned else 0.5
    odds = F.lit(float(np.log(share / (1 - share))))
    for r in learned:
        agrees, score = float(np.log(r.m / r.u)), F.col(r.field)
        differs = float(np.log((1 - r.m) / (1 - r.u)))
        odds += F.when(score >= AGREES, agrees).when(score < AGREES, differs).otherwise(0.0)
    return pairs.withColumn("w", 1 / (1 + F.exp(-odds)))


def match_weights_job(spark: SparkSession, base_dir: str, scored_path: str) -> DataFrame:
    """Learn the weights and write every pair with its match probability."""
    pairs = match_pairs_ingest(spark, base_dir)
    weights = learn_match_weights(pairs)
    replace_table(with_match_probability(pairs, weights), scored_path)
    return weights


def _held_out_pair() -> Column:
    """One pair in five, the same on every run and for all repeats of the pair."""
    return hash_side(["id_1", "id_2"], seed=17, test_fraction=0.2) == "test"


def fit_match_classifier(pairs: DataFrame) -> PipelineModel | None:
    """Logistic regression of ``is_match`` on the scores; None unless both outcomes occur.

    A missing score counts as 0 and has an indicator of its own.  Rows that look alike are
    merged into one weighted row first: the scores take few values, and many pairs share them.
    """
    merged = pairs.groupBy(*MATCH_SCORE_COLUMNS, "is_match").agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    if merged.select("is_match").distinct().count() < 2:
        return None
    filled = ", ".join(f"coalesce({c}, 0D) as {c}_value, cast({c} is null as double) as {c}_missing"
                       for c in MATCH_SCORE_COLUMNS)
    inputs = [f"{c}_{part}" for c in MATCH_SCORE_COLUMNS for part in ("value", "missing")]
    stages = [SQLTransformer(statement=f"select *, {filled} from __THIS__"),
              VectorAssembler(inputCols=inputs, outputCol="features"),
              LogisticRegression(labelCol="label", weightCol="weight", regParam=1e-4, maxIter=100)]
    return Pipeline(stages=stages).fit(merged.withColumn("label", F.col("is_match").cast("double")))


def with_learned_probability(pairs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Pairs with ``match_probability``; without a model it is the share of matches."""
    if model is None:
        share = pairs.agg(F.avg(F.col("is_match").cast("double"))).first()[0]
        return pairs.withColumn("match_probability", F.lit(share).cast("double"))
    chance = F.round(vector_to_array("probability")[1], 9)
    return model.transform(pairs).select(*pairs.columns, chance.alias("match_probability"))


def compare_match_models(scored: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall of the learned model and of the score threshold."""
    verdicts = F.array(
        F.struct(F.lit("learned").alias("model"), (F.col("match_probability") > 0.5).alias("says")),
        F.struct(F.lit("threshold").alias("model"), (_summed_score() >= THRESHOLDS[0]).alias("says")))
    models = scored.sparkSession.createDataFrame([("learned",), ("threshold",)], "model string")
    said, match = F.col("says"), F.col("is_match")
    counts = scored.select("is_match", F.inline(verdicts)).groupBy("model").agg(
        F.count_if(said & match).alias("tp"), F.count_if(said & ~match).alias("fp"),
        F.count_if(~said & ~match).alias("tn"), F.count_if(~said & match).alias("fn"))
    return models.join(counts, "model", "left").fillna(0).select(
        "*", F.try_divide("tp", F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide("tp", F.col("tp") + F.col("fn")).alias("recall"))


def match_pair_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned matching against the fixed score threshold, on pairs held out of training."""
    pairs = match_pairs_ingest(spark, base_dir)
    model = fit_match_classifier(pairs.where(~_held_out_pair()))
    return compare_match_models(with_learned_probability(pairs.where(_held_out_pair()), model))


def match_pair_classifier_job(spark: SparkSession, base_dir: str, scored_path: str,
                              model_path: str) -> DataFrame:
    """Write the match probability of every pair and the fitted model, if there is one."""
    pairs = match_pairs_ingest(spark, base_dir)
    model = fit_match_classifier(pairs.where(~_held_out_pair()))
    if model is not None:
        model.write().overwrite().save(model_path)
    replace_table(with_learned_probability(pairs, model), scored_path)
    return compare_match_models(spark.read.parquet(scored_path).where(_held_out_pair()))


_PARSED_CTE = """
p as (
  select id_1, id_2,
  {scores},
  upper(trim(is_match)) = 'TRUE' as is_match
  from match_pairs
  where upper(trim(is_match)) in ('TRUE', 'FALSE'))""".format(scores=",\n  ".join(
    f"case when trim({c}) = '?' then null else cast(trim({c}) as double) end as {c}"
    for c in MATCH_SCORE_COLUMNS))

# Reference SQL (DuckDB): the typed candidate pairs.
MATCH_PAIRS_INGEST_SQL = f"with {_PARSED_CTE} select * from p"

# Reference SQL (DuckDB): pairs per match flag.
MATCH_VALUE_COUNTS_SQL = f"""with {_PARSED_CTE}
select is_match, count(*) as pairs from p group by is_match order by pairs desc, is_match"""

# Reference SQL (DuckDB): missing-aware statistics per score column.
MATCH_SCORE_STATS_SQL = f"with {_PARSED_CTE}\n" + "\nunion all\n".join(
    f"select '{c}' as score, count({c}) as present, count(*) - count({c}) as missing, "
    f"avg({c}) as mean, stddev_pop({c}) as stdev, min({c}) as min, max({c}) as max from p"
    for c in MATCH_SCORE_COLUMNS)

# Reference SQL (DuckDB): missing count and mean difference by match flag.
MATCH_SCORE_STATS_BY_FLAG_SQL = f"with {_PARSED_CTE}\n" + "\nunion all\n".join(
    f"select '{c}' as score, count(*) - count({c}) as missing, "
    f"avg(case when is_match then {c} end) as mean_match, "
    f"avg(case when not is_match then {c} end) as mean_nonmatch, "
    f"avg(case when is_match then {c} end) - avg(case when not is_match then {c} end) as delta "
    f"from p" for c in MATCH_SCORE_COLUMNS)

# Reference SQL (DuckDB): pairs reaching each threshold of the summed score, per flag.
MATCH_SCORE_THRESHOLD_COUNTS_SQL = f"""with {_PARSED_CTE},
s as (select is_match, {" + ".join(f"coalesce({c}, 0)" for c in THRESHOLD_COLUMNS)} as score from p),
g as (select * from (values (4.0::double, true), (4.0::double, false), (2.0::double, true),
                            (2.0::double, false)) v(threshold, is_match))
select g.threshold, g.is_match,
       (select count(*) from s where s.score >= g.threshold and s.is_match = g.is_match) as pairs
from g"""
