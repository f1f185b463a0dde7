"""Learning from steward decisions how likely two tax IDs belong to one person.

A pair's features compare the master records of its two IDs attribute by
attribute: whether any value is shared, and whether both sides have one.
Values are normalized first (case, spacing; phones to digits).  Records of a
pair's IDs are compared one with the other; where these are many, joins on
(ID, attribute, value) tables take over, so that an ID with many records never
has its values gathered into one list.  The model is Spark ML logistic
regression; every trained model is saved to a new folder for scoring jobs.
Scores are computed from its coefficients with plain column arithmetic.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.functions.text import normalize_text
from idgraph.plans.reviews import unordered
from idgraph.session import materialize, work_path
from idgraph.sources.tables import read_table

ATTRIBUTES = {
    "full_name": lambda: normalize_text(F.col("full_name")),
    "father_name": lambda: normalize_text(F.col("father_name")),
    "birth_date": lambda: F.col("birth_date").cast("string"),
    "birth_year_month": lambda: F.date_format("birth_date", "yyyy-MM"),
    "email": lambda: normalize_text(F.col("email")),
    "email_user": lambda: normalize_text(F.substring_index(F.col("email"), "@", 1)),
    "phone": lambda: F.nullif(F.regexp_replace("phone", r"[^0-9]", ""), F.lit("0000000000")),
    "gender": lambda: normalize_text(F.col("gender")),
    "postcode": lambda: normalize_text(F.col("address.postcode")),
    "line1": lambda: normalize_text(F.col("address.line1")),
    "city": lambda: normalize_text(F.col("address.city")),
    "surname": lambda: F.element_at(F.split(normalize_text(F.col("full_name")), " "), -1),
    "given_name": lambda: F.element_at(F.split(normalize_text(F.col("full_name")), " "), 1),
}
FEATURES = [*(f"{kind}_{name}" for name in ATTRIBUTES for kind in ("shared", "both")), "n_low", "n_high"]
HOLDOUT_MODULUS = 5


def attribute_values(records: DataFrame) -> DataFrame:
    """Distinct (tax_id, attr, value) over all records with a non-null ID and value."""
    structs = [F.struct(F.lit(name).alias("attr"), expr().alias("value"))
               for name, expr in ATTRIBUTES.items()]
    return (records.where(F.col("tax_id").isNotNull())
            .select("tax_id", F.explode(F.array(*structs)).alias("x"))
            .select("tax_id", "x.attr", "x.value").where(F.col("value").isNotNull()).distinct())


def compare_by_record(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """``pairs`` with a flag for each attribute and kind, from all combinations of the two IDs' records.

    Only 64-bit hashes of the values are shuffled, and those of a record together.
    """
    values = (records.where(F.col("tax_id").isNotNull()).select("tax_id", *[expr().alias(name) for name, expr in ATTRIBUTES.items()])
              .select("tax_id", *[F.when(F.col(name).isNotNull(), F.xxhash64(name)).alias(name) for name in ATTRIBUTES]))
    low = values.toDF("id_low", *[f"low_{name}" for name in ATTRIBUTES])
    high = values.toDF("id_high", *[f"high_{name}" for name in ATTRIBUTES])
    flag = lambda holds: F.max(F.when(holds, 1.0).otherwise(0.0))
    flags = [flag(holds).alias(f"{kind}_{name}") for name in ATTRIBUTES for kind, holds in (
        ("shared", F.col(f"low_{name}") == F.col(f"high_{name}")),
        ("both", F.col(f"low_{name}").isNotNull() & F.col(f"high_{name}").isNotNull()))]
    return pairs.join(low, "id_low", "left").join(high, "id_high", "left").groupBy(*pairs.columns).agg(*flags)


def compare_by_value(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """The same as :func:`compare_by_record` for IDs with many records: each distinct value is a row of its own."""
    keys = pairs.select("id_low", "id_high")
    ids = materialize(keys.select(F.explode(F.array("id_low", "id_high")).alias("tax_id")).distinct())
    vals = attribute_values(records.join(ids, "tax_id", "left_semi"))
    a = keys.join(vals.withColumnRenamed("tax_id", "id_low"), "id_low")
    b = keys.join(vals.withColumnRenamed("tax_id", "id_high"), "id_high")
    shared = (a.join(b, ["id_low", "id_high", "attr", "value"], "left_semi")
              .select("id_low", "id_high", "attr").distinct()
              .withColumn("kind", F.lit("shared")))
    has_a = a.select("id_low", "id_high", "attr").distinct()
    has_b = b.select("id_low", "id_high", "attr").distinct()
    both = has_a.join(has_b, ["id_low", "id_high", "attr"]).withColumn("kind", F.lit("both"))
    wide = (shared.unionByName(both).withColumn("f", F.concat_ws("_", "kind", "attr"))
            .groupBy("id_low", "id_high").pivot("f", FEATURES[:-2]).agg(F.lit(1.0)))
    return pairs.join(wide, ["id_low", "id_high"], "left")


def pair_features(pairs: DataFrame, records: DataFrame, max_combinations: int = 1024) -> DataFrame:
    """``pairs`` (id_low, id_high, ...; one row each) with the columns of ``FEATURES``, written.

    Pairs whose IDs have more than ``max_combinations`` combinations of records are compared value by value.
    """
    counts = records.where(F.col("tax_id").isNotNull()).groupBy("tax_id").agg(F.count(F.lit(1)).alias("n"))
    sized = materialize(pairs.join(counts.toDF("id_low", "n_low"), "id_low", "left")
                        .join(counts.toDF("id_high", "n_high"), "id_high", "left").fillna(0, subset=["n_low", "n_high"]))
    many = F.col("n_low") * F.col("n_high") > max_combinations
    out = compare_by_record(sized.where(~many), records)
    if sized.where(many).limit(1).count():
        out = out.unionByName(compare_by_value(sized.where(many), records))
    out = out.withColumns({n: F.log1p(n) for n in ("n_low", "n_high")})
    return materialize(out.fillna(0.0, subset=FEATURES).select(*pairs.columns, *FEATURES))


def labelled_pairs(reviews: DataFrame) -> DataFrame:
    """id_low, id_high, label (1 same, 0 different), last_review for every decided pair."""
    r = unordered(reviews).where(F.col("decision").isNotNull())
    outcome = (r.groupBy("id_low", "id_high")
               .agg(F.max_by("decision", F.struct("decided_at", "review_id")).alias("decision"),
                    F.max("review_id").alias("last_review")))
    return (outcome.where(F.col("decision").isin("same", "different"))
            .select("id_low", "id_high",
                    F.when(F.col("decision") == "same", 1).otherwise(0).alias("label"),
                    "last_review"))


def held_out() -> Column:
    """Decided pairs that no model may learn from; they measure how well it generalises."""
    return F.col("last_review") % HOLDOUT_MODULUS == 0


def train(features: DataFrame) -> LogisticRegressionModel:
    """Fit on ``features`` with ``label``, except the held-out pairs."""
    rows = features.where(~held_out()).select(F.col("label").cast("double").alias("label"), *FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    return lr.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))


def score(model: LogisticRegressionModel) -> Column:
    """The modelled probability that a pair with the columns of ``FEATURES`` is one person."""
    terms = (F.lit(float(weight)) * F.col(name) for name, weight in zip(FEATURES, model.coefficients))
    return 1 / (1 + F.exp(-sum(terms, F.lit(float(model.intercept)))))


def save_model(model: LogisticRegressionModel, spark: SparkSession, root: str | None = None) -> str:
    """Save to a new folder (never overwriting) and return its path."""
    path = f"{(root or work_path(spark, 'models', 'pair_match')).rstrip('/')}/model-{uuid.uuid4().hex}"
    model.write().save(path)
    return path


def learn_pair_match(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Train on decided pairs except the held-out ones and score the held-out pairs."""
    decided = pair_features(labelled_pairs(read_table(spark, data_dir, "review_decisions")),
                            read_table(spark, data_dir, "id_records"))
    model = train(decided)
    save_model(model, spark, model_root)
    return decided.where(held_out()).select("id_low", "id_high", F.col("label").cast("int"), score(model).alias("score"))


def candidate_pairs(members: DataFrame, max_group_ids: int = 100) -> DataFrame:
    """id_low, id_high, n_shared_groups for IDs sharing a group of at most ``max_group_ids`` IDs."""
    m = (members.where(F.col("id").isNotNull() & F.col("group_id").isNotNull())
         .select("id", "group_id").distinct())
    sizes = m.groupBy("group_id").agg(F.count(F.lit(1)).alias("k"))
    kept = m.join(sizes.where(F.col("k") <= max_group_ids).select("group_id"), "group_id", "left_semi")
    lo = kept.select("group_id", F.col("id").alias("id_low"))
    hi = kept.select("group_id", F.col("id").alias("id_high"))
    return (lo.join(hi, "group_id").where(F.col("id_low") < F.col("id_high"))
            .groupBy("id_low", "id_high").agg(F.count(F.lit(1)).alias("n_shared_groups")))


def score_pairs(members: DataFrame, reviews: DataFrame, records: DataFrame,
                model_root: str | None = None) -> DataFrame:
    """Score every pair that shares a group or was decided by stewards; held-out decisions stay unseen."""
    pairs = (candidate_pairs(members).join(labelled_pairs(reviews), ["id_low", "id_high"], "full")
             .fillna(0, subset=["n_shared_groups"]))
    features = pair_features(pairs, records)
    model = train(features.where(F.col("label").isNotNull()))
    save_model(model, records.sparkSession, model_root)
    return features.select("id_low", "id_high", "n_shared_groups", score(model).alias("score"))


def score_member_pairs(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """How likely IDs that share a group, or that stewards judged, belong to one person."""
    return score_pairs(*(read_table(spark, data_dir, name) for name in ("group_members", "review_decisions", "id_records")),
                       model_root=model_root)
