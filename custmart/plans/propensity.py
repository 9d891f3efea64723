"""The chance that a card holder has insurance, learnt from all holders.

Numbers are cut into classes that widen with the number, so that any shape of
dependence can be learnt and a missing value is a class of its own. A logistic
regression without a penalty on its intercept keeps the mean score at the
share of insured holders.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custmart.config import RunParams, fresh_folder
from custmart.functions import parse_date_strict
from custmart.operators import equi_join
from custmart.plans.extracts import Tables
from custmart.plans.persons import first_usable, person_view

# Width of the feature vector: far more than the classes of all inputs together.
FEATURES = 1024
# Keeps classes with few holders near the mean.
PENALTY = 1e-4
YEARS_OF_AGE = 5


def size_class(column: str) -> Column:
    """A class of a number: two classes from one power of two to the next; below one, a single class."""
    return F.coalesce(F.floor(2 * F.log2(F.greatest(F.col(column).cast("double"), F.lit(1.0)))).cast("string"), F.lit("none"))


def insurance_propensity(t: Tables, params: RunParams) -> DataFrame:
    """(person_id, has_insurance, score) of every holder in the accounts.

    Inputs are income, education, marital status, age on the run date, account
    limit, number of approved purchases and number of accounts.
    """
    profiles, birth = t["customer_profiles"], parse_date_strict("birth_text", on_error="null")
    known = first_usable(profiles, {
        "birth_date": (birth, birth.isNotNull()),
        **{c: (F.col(c), F.col(c).isNotNull()) for c in ("education", "marital_status")}})
    incomes = t["accounts"].groupBy(F.col("tax_id").alias("person_id")).agg(F.max("income").alias("income"))
    persons = equi_join(equi_join(person_view(t, params), incomes, "person_id", "left"), known, "person_id", "left")
    age = F.floor(F.months_between(F.lit(params.as_of), "birth_date") / (12 * YEARS_OF_AGE)).cast("string")
    classes = persons.select(
        "person_id", "has_insurance",
        *[size_class(c).alias(c) for c in ("income", "account_limit", "purchase_count", "account_count")],
        *[F.coalesce(c, F.lit("none")).alias(c) for c in ("education", "marital_status")],
        F.coalesce(age, F.lit("none")).alias("age")).checkpoint()
    if classes.isEmpty():
        return classes.select("person_id", "has_insurance", F.lit(None).cast("double").alias("score"))
    inputs = [c for c in classes.columns if c not in ("person_id", "has_insurance")]
    hashed = FeatureHasher(numFeatures=FEATURES, inputCols=inputs, outputCol="features").transform(classes)
    path = fresh_folder(t["accounts"].sparkSession, "propensity")
    LogisticRegression(labelCol="has_insurance", regParam=PENALTY, maxIter=200, tol=1e-9,
                       standardization=False).fit(hashed).save(path)
    # A stored model comes back without its training summary, whose session could not be sent to executors
    # after a job in it had observed metrics.
    return LogisticRegressionModel.load(path).transform(hashed).select(
        "person_id", "has_insurance", vector_to_array("probability")[1].alias("score"))
