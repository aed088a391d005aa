"""Two small MLlib models based on contact attributes that are available before sending.

One predicts delivery failure risk; the other predicts the industry group from the company name. Features are
token arrays built with column expressions, so neither training nor scoring runs Python on executors.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwright.functions.addresses import (
    ADDRESS_PATTERN,
    extract_domain,
    is_valid_address,
)
from postwright.functions.industries import (
    GENERAL_GROUP,
    INDUSTRY_GROUPS,
    industry_group,
)
from postwright.functions.numbers import floor_div, total
from postwright.functions.text import normalize_text, or_default, strip
from postwright.functions.times import timestamp_literal
from postwright.operators.relational import union_by_name
from postwright.session import new_scratch_path

# 'general' is first so that it is the default prediction when there is no training data.
GROUP_LABELS = [GENERAL_GROUP, *INDUSTRY_GROUPS]

# Every fifth company with a known industry is held out to evaluate the industry model.
HOLDOUT_MODULUS = 5

# Feature hashing keeps both models at a fixed size, regardless of the training set size.
_RISK_NUM_FEATURES = 2**14
_NAME_NUM_FEATURES = 2**18
_MIN_NAMES_PER_FEATURE = 5

# Each iteration is a pass over the training set, and holdout metrics plateau at about this many iterations.
_RISK_MAX_ITER = 15
_RISK_REG_PARAM = 2e-3
_RISK_EPSILON = 1e-6
_RISK_ROC_BINS = 10_000


def _build_training_set(
    labeled: DataFrame, tokens: Column, label: Column, classes: Sequence
) -> DataFrame:
    """Return the train split plus one neutral row per class as a prior, so a model can be fit on any input."""
    train_df = labeled.filter(F.col("split") == "train").select(
        tokens.alias("tokens"), label.cast("double").alias("label")
    )
    class_ids = labeled.sparkSession.range(len(classes), numPartitions=1)
    return union_by_name(
        train_df,
        class_ids.select(
            F.lit(["*"]).alias("tokens"), F.col("id").cast("double").alias("label")
        ),
    )


def _risk_tokens() -> Column:
    address = normalize_text("hr_email")
    address_format = (
        F.when(address.rlike(ADDRESS_PATTERN + r"\z"), "plain")
        .when(is_valid_address(address), "annotated")
        .when(address.isNotNull(), "malformed")
    )
    features = {
        "form": address_format,
        "mailbox": F.substring_index(F.substring_index(address, "@", 1), ".", -1),
        "domain": normalize_text(extract_domain("hr_email")),
        "top_domain": F.substring_index(address, ".", -1),
        "has_website": or_default(strip("website"), "") != "",
        "size": F.col("company_size"),
        "industry": industry_group(),
        "decade": floor_div(F.col("founded_year").cast("bigint"), 10),
    }
    return F.array(
        *(
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )


def label_failures(companies: DataFrame, test_start: datetime) -> DataFrame:
    """Add the `failed` label and a time-based `split`: train before `test_start`, test from then on."""
    is_failed = F.when(
        F.col("status").isin("sent", "failed"), F.col("status") == "failed"
    )
    split = (
        F.when(is_failed.isNull() | F.col("sent_timestamp").isNull(), "score")
        .when(F.col("sent_timestamp") < timestamp_literal(test_start), "train")
        .otherwise("test")
    )
    return companies.withColumns({"split": split, "failed": is_failed})


def fit_failure_model(labeled: DataFrame) -> PipelineModel:
    """Fit an L2-regularized logistic regression. Standardization is off so rare features get near-zero weights."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_RISK_NUM_FEATURES
    )
    classifier = LogisticRegression(
        regParam=_RISK_REG_PARAM, standardization=False, maxIter=_RISK_MAX_ITER
    )
    train_df = _build_training_set(
        labeled, _risk_tokens(), F.col("failed"), [False, True]
    )
    # Save and reload to drop the training summary. It holds the session, which is not serializable after an observed write.
    Pipeline(stages=[hashing_tf, classifier]).fit(train_df).save(
        model_path := new_scratch_path(train_df.sparkSession, "model")
    )
    return PipelineModel.load(model_path)


def score_failures(model: PipelineModel, companies: DataFrame) -> DataFrame:
    """Add `failure_probability`, clipped to lie strictly between 0 and 1."""
    scored = model.transform(companies.withColumn("tokens", _risk_tokens()))
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.greatest(
        F.lit(_RISK_EPSILON), F.least(probability, F.lit(1 - _RISK_EPSILON))
    )
    return scored.select(*companies.columns, clipped.alias("failure_probability"))


def evaluate_failure_model(scored: DataFrame) -> DataFrame:
    """Return one row with `test_rows`, `area_under_roc` and `log_loss`. The ROC curve uses a fixed number of bins."""
    probability = F.col("failure_probability")
    is_failed = F.col("failed")
    bins = (
        scored.filter(F.col("split") == "test")
        .groupBy(F.floor(probability * _RISK_ROC_BINS).alias("bin"))
        .agg(
            F.count_if(is_failed).alias("failures"),
            F.count_if(~is_failed).alias("successes"),
            F.sum(
                -F.log(F.when(is_failed, probability).otherwise(1 - probability))
            ).alias("loss"),
        )
    )
    successes_below = (
        F.sum("successes").over(Window.orderBy("bin")) - F.col("successes") / 2
    )
    failures = total("failures")
    successes = total("successes")
    return bins.withColumn("ordered_pairs", F.col("failures") * successes_below).agg(
        (failures + successes).alias("test_rows"),
        F.try_divide(F.sum("ordered_pairs"), failures.cast("double") * successes).alias(
            "area_under_roc"
        ),
        F.try_divide(F.sum("loss"), failures + successes).alias("log_loss"),
    )


def _name_tokens() -> Column:
    words = F.regexp_extract_all(
        F.lower(or_default("company_name", "")), F.lit(r"\p{L}+"), 0
    )
    return F.array_compact(
        F.array_append(
            words, F.concat(F.lit("@"), normalize_text(extract_domain("hr_email")))
        )
    )


def label_industries(companies: DataFrame) -> DataFrame:
    """Add the `known_group` label (null if the industry is missing) and `split`."""
    known_group = F.when(strip("industry") != "", industry_group())
    split = (
        F.when(known_group.isNull(), "score")
        .when(F.col("id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return companies.withColumns({"split": split, "known_group": known_group})


def fit_industry_model(labeled: DataFrame) -> PipelineModel:
    """Fit Naive Bayes on the hashed email domain and name tokens. Training needs two passes and no vocabulary."""
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="hashed",
        binary=True,
        numFeatures=_NAME_NUM_FEATURES,
    )
    idf = IDF(
        inputCol="hashed", outputCol="features", minDocFreq=_MIN_NAMES_PER_FEATURE
    )
    label = F.array_position(F.lit(GROUP_LABELS), F.col("known_group")) - 1
    train_df = _build_training_set(labeled, _name_tokens(), label, GROUP_LABELS)
    # Most hash buckets are empty, so the default smoothing of 1 would outweigh the token counts of small classes.
    return Pipeline(stages=[hashing_tf, idf, NaiveBayes(smoothing=0.01)]).fit(train_df)


def score_industries(model: PipelineModel, companies: DataFrame) -> DataFrame:
    """Add `predicted_group`."""
    scored = model.transform(companies.withColumn("tokens", _name_tokens()))
    predicted_group = F.get(F.lit(GROUP_LABELS), F.col("prediction").cast("int"))
    return scored.select(*companies.columns, predicted_group.alias("predicted_group"))


def evaluate_industry_model(scored: DataFrame) -> DataFrame:
    """Return one row with `test_rows` and `accuracy` for the test split."""
    is_correct = (F.col("predicted_group") == F.col("known_group")).cast("double")
    return scored.filter(F.col("split") == "test").agg(
        F.count("*").alias("test_rows"), F.avg(is_correct).alias("accuracy")
    )
