"""Train a classifier on the provider's spam flag to score unlabelled tokens."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.sources.inputs import Inputs
from worthline.sources.scratch import Scratch, resolve_output_folder
from worthline.sources.wallet_bodies import extract_evm_tokens

# Builds a bag of terms for each token. Saved as a pipeline stage, so training and inference use the same features.
_TERMS_SQL = r"""
    SELECT *, concat(
        transform(split(lower(name), '[ .()]+'), word -> concat('word:', word)),
        transform(regexp_extract_all(lower(concat(' ', name, ' ')), '(?s)(?=(...))'), part -> concat('n:', part)),
        transform(regexp_extract_all(concat(' ', symbol, ' '), '(?s)(?=(..))'), part -> concat('s:', part)),
        array(
            concat('shape:', regexp_replace(regexp_replace(symbol, '[A-Z]+', 'A'), '[a-z]+', 'a')),
            concat('name_has_symbol:', startswith(lower(name), lower(symbol))),
            concat('wallets:', floor(log2(wallets))),
            concat_ws(':', 'decimals', string(decimals)),
            concat_ws(':', 'digits', string(ceil(log2(significant_digits))))
        )
    ) AS terms
    FROM __THIS__
"""


def build_token_features(responses: DataFrame) -> DataFrame:
    """Return one row per symbol and name with its majority `label`, `split` and balance features.

    The split is derived from a hash of the name, so a test token never leaks into the training set.
    """
    # Airdrop amounts are entered manually and have few significant digits; traded balances have many.
    significant_digits = F.length(F.trim("raw_amount", F.lit("0")))
    tokens = (
        extract_evm_tokens(responses)
        .dropna(subset=["symbol", "token_name"])
        .groupBy("symbol", F.col("token_name").alias("name"))
        .agg(
            F.expr("avg(int(possible_spam)) >= 0.5").alias("label"),
            F.count_distinct("account_id").alias("wallets"),
            F.max("decimals").alias("decimals"),
            F.avg(significant_digits).alias("significant_digits"),
        )
    )
    split = (
        F.when(F.isnull("label"), "unlabelled")
        .when(F.md5("name") < "4", "test")
        .otherwise("train")
    )
    return tokens.withColumn("split", split)


def fit_model(tokens: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression pipeline on the training split. Return None if the split is empty."""
    train_df = tokens.filter("split = 'train'").withColumn(
        "is_spam", F.col("label").cast("double")
    )
    if train_df.isEmpty():
        return None
    stages = [
        SQLTransformer(statement=_TERMS_SQL),
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=1 << 16, binary=True
        ),
        LogisticRegression(
            labelCol="is_spam",
            family="binomial",
            regParam=0.01,
            standardization=False,
            maxIter=25,
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def score_tokens(tokens: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each token's spam probability and predicted label. Without a model, every score is 0.5."""
    if model is None:
        scored = tokens.withColumn("score", F.lit(0.5))
    else:
        scored = model.transform(tokens).withColumn(
            "score", vector_to_array("probability")[1]
        )
    return scored.selectExpr(
        "symbol", "name", "label", "split", "score", "score >= 0.5 AS predicted"
    )


def spam_token_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the spam model, save it for later inference, and score every token seen so far."""
    tokens = Scratch(spark, "tokens").stage(
        build_token_features(Inputs(spark, data_dir).wallet_answers("evm"))
    )
    if (model := fit_model(tokens)) is None:
        return score_tokens(tokens, None)
    model_path = resolve_output_folder(spark, output_dir, "spam-model")
    model.save(model_path)
    # Reload the model: a freshly fitted one references its session, which cannot always be serialised to executors.
    return score_tokens(tokens, PipelineModel.load(model_path))
