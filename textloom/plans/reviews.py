"""Labelled-review jobs: clean splits, classifier inputs, batches, a classifier.

Rows sharing a review_id are re-delivered copies and count once. Split
names are compared after trimming white space and lower-casing.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.functions.text import WHITE_SPACE_CHARS, code_points, is_blank, normalised_label
from textloom.functions.tokenizer import IDS_TYPE, Tokenizer, WordPieceTokenizer, codec_for
from textloom.operators import batching as B
from textloom.operators.encoding import encode_examples
from textloom.plans.documents import CLS_ID, PAD_ID, SEP_ID, pretrained_tokenizer
from textloom.session import job_folder
from textloom.sources import tables

SPLITS = ("train", "test", "validation")
EPOCHS = 2
SEED = 42
BATCH_SIZE = 8
MODEL_POSITIONS = 512


def distinct_reviews(spark: SparkSession, root: str) -> DataFrame:
    return tables.reviews(spark, root).dropDuplicates(["review_id"])


def read_dataset_splits(spark: SparkSession, root: str) -> DataFrame:
    """All reviews with a clean split; unsplit rows (null split) are train."""
    reviews = distinct_reviews(spark, root)
    return reviews.select("review_id",
                          F.coalesce(normalised_label("split"), F.lit("train")).alias("split"),
                          "text", "label", "posted_at")


def select_split(df: DataFrame, split: str, columns: list[str]) -> DataFrame:
    """The rows of one split (matched after trimming and lower-casing) and ``columns``."""
    return df.where(normalised_label("split") == F.lit(split.strip().lower())).select(*columns)


def select_split_columns(spark: SparkSession, root: str) -> DataFrame:
    """The train split with only the text and label: review_id, text, label."""
    return select_split(distinct_reviews(spark, root), "train", ["review_id", "text", "label"])


def review_split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per clean split: reviews, positives, negatives, unlabelled and mean text length."""
    reviews = read_dataset_splits(spark, root)
    label = F.col("label")
    return reviews.groupBy("split").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(label == 1, 1)).alias("positives"),
        F.count(F.when(label == 0, 1)).alias("negatives"),
        F.count(F.when(label.isNull() | (label == -1), 1)).alias("unlabelled"),
        F.avg(code_points("text")).alias("mean_chars"))


def review_problems(df: DataFrame) -> DataFrame:
    """Adds ``reason``: the first problem that makes a review unusable, or null."""
    split = normalised_label("split")
    label = F.col("label")
    reason = (F.when(F.col("split").isNull(), "null_split")
              .when(~split.isin(*SPLITS), "unknown_split")
              .when(F.col("text").isNull(), "null_text")
              .when(is_blank("text"), "empty_text")
              .when(label.isNull(), "null_label")
              .when(~label.isin(0, 1) & ~((label == -1) & (split == "test")), "bad_label"))
    return df.withColumn("reason", reason)


def quarantine_bad_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Separates unusable reviews from clean ones; returns the bad rows with reasons.

    Clean rows and bad rows are written to two tables under a new folder of
    the checkpoint area.
    """
    checked = review_problems(distinct_reviews(spark, root)).persist()
    folder = job_folder(spark, "review-quarantine")
    checked.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{folder}/clean")
    bad = checked.where(F.col("reason").isNotNull())
    bad.write.parquet(f"{folder}/quarantine")
    return bad.select("review_id", "split", "reason")


def encode_review_examples(spark: SparkSession, root: str) -> DataFrame:
    """Classifier inputs of every review: review_id, split, label, input_ids, attention_mask."""
    tok = pretrained_tokenizer(spark, root)
    reviews = distinct_reviews(spark, root).select("review_id", "split", "label", "text")
    return encode_examples(reviews, tok, "text", CLS_ID, SEP_ID).select(
        "review_id", "split", "label", "input_ids", "attention_mask")


def truncated_review_examples(spark: SparkSession, root: str) -> DataFrame:
    """Classifier inputs cut to 512 positions (markers included), flagging cut reviews."""
    tok = pretrained_tokenizer(spark, root)
    reviews = distinct_reviews(spark, root).select("review_id", "text")
    return encode_examples(reviews, tok, "text", CLS_ID, SEP_ID, max_length=MODEL_POSITIONS,
                           flag_truncated=True).select(
        "review_id", "input_ids", "attention_mask", "truncated")


_EXAMPLE_COLUMNS = T.StructType([T.StructField("input_ids", IDS_TYPE),
                                 T.StructField("attention_mask", IDS_TYPE)])


def tokenize_batches(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    """Adds input_ids and attention_mask by a function over Arrow column batches."""
    shared = pretrained_tokenizer(spark, root).broadcast()

    def tokenize(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        codec = codec_for(shared)
        ids, masks = [], []
        for text in batch.column("text").to_pylist():
            if text is None:
                ids.append(None)
                masks.append(None)
            else:
                row = [CLS_ID, *codec.encode(text.lower()), SEP_ID]
                ids.append(row)
                masks.append([1] * len(row))
        return {"input_ids": pa.array(ids, type=pa.list_(pa.int32())),
                "attention_mask": pa.array(masks, type=pa.list_(pa.int32()))}

    return B.map_batches(df, tokenize, _EXAMPLE_COLUMNS)


def tokenize_all_splits(spark: SparkSession, root: str) -> DataFrame:
    """Every review with model inputs added by the batch tokenizing function."""
    reviews = distinct_reviews(spark, root).select("review_id", "split", "text", "label")
    return tokenize_batches(spark, root, reviews)


def train_examples(spark: SparkSession, root: str) -> DataFrame:
    """Distinct review ids of the train split."""
    return select_split(distinct_reviews(spark, root), "train", ["review_id"])


def shuffle_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Two reproducible permutations of the train reviews: epoch, review_id, shuffle_key, position."""
    shuffled = B.shuffle_epochs(train_examples(spark, root), "review_id", EPOCHS, SEED)
    return shuffled.select("epoch", "review_id", "shuffle_key", "position")


def assign_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches of eight within each shuffled epoch: epoch, review_id, batch_id, slot."""
    return B.assign_batches(shuffle_epochs(spark, root), BATCH_SIZE).select(
        "epoch", "review_id", "batch_id", "slot")


def usable_training_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Train reviews with text and a 0/1 label, encoded for the classifier."""
    tok = pretrained_tokenizer(spark, root)
    reviews = select_split(distinct_reviews(spark, root), "train", ["review_id", "text", "label"])
    usable = reviews.where(F.col("text").isNotNull() & F.col("label").isin(0, 1))
    return encode_examples(usable, tok, "text", CLS_ID, SEP_ID).select(
        "review_id", "label", "input_ids")


def padded_training_batches(examples: DataFrame) -> DataFrame:
    """Shuffled, batched and padded ``examples`` (review_id, label, input_ids) for two epochs."""
    shuffled = B.assign_batches(B.shuffle_epochs(examples, "review_id", EPOCHS, SEED), BATCH_SIZE)
    return B.pad_batches(shuffled, ["epoch", "batch_id"], "review_id", PAD_ID,
                         label_col="label", keys_name="review_ids")


def write_batches(batches: DataFrame, folder: str) -> None:
    """Writes batches as files ordered by (epoch, batch_id)."""
    (batches.repartitionByRange("epoch", "batch_id").sortWithinPartitions("epoch", "batch_id")
     .write.mode("overwrite").parquet(folder))


def store_padded_batches(spark: SparkSession, root: str) -> DataFrame:
    """Writes the padded training batches and returns them as read back."""
    folder = job_folder(spark, "padded-batches")
    write_batches(padded_training_batches(usable_training_reviews(spark, root)), folder)
    return spark.read.parquet(folder).select("epoch", "batch_id", "review_ids", "input_ids",
                                             "attention_mask", "labels")


def review_inputs(spark: SparkSession, root: str, tokenizer: Tokenizer | WordPieceTokenizer,
                  folder: str) -> DataFrame:
    """Encodes all reviews for a classifier and stores its padded training batches.

    Returns review_id, input_ids and attention_mask as stored in ``<folder>/inputs``.
    The batches in ``<folder>/batches`` are those of :func:`store_padded_batches` with
    these ids.
    """
    reviews = distinct_reviews(spark, root).select("review_id", "split", "label", "text")
    encode_examples(reviews, tokenizer, "text", CLS_ID, SEP_ID).drop("text").write.parquet(
        f"{folder}/inputs")
    inputs = spark.read.parquet(f"{folder}/inputs")
    train = select_split(inputs, "train", ["review_id", "label", "input_ids"])
    write_batches(padded_training_batches(
        train.where(F.col("input_ids").isNotNull() & F.col("label").isin(0, 1))), f"{folder}/batches")
    return inputs.select("review_id", "input_ids", "attention_mask")


# ----------------------------------------------------------------------------
# Classifier

#: Weight of the squared coefficients in the classifier's loss.
PENALTY = 0.02
#: Weights that tuning tries.
PENALTIES = (0.002, 0.02, 0.1, 0.5)


def classifier_pipeline(vocabulary: int, penalty: float = PENALTY) -> Pipeline:
    """Bag of token ids weighted by inverse document frequency, then logistic regression.

    Every one of the tokenizer's ``vocabulary`` ids that occurs is a feature.
    """
    return Pipeline(stages=[
        CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=vocabulary),
        IDF(inputCol="counts", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=penalty, elasticNetParam=0.0, standardization=False),
    ])


def _features(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", F.transform("input_ids", lambda x: x.cast("string")))


def fit_classifier(spark: SparkSession, root: str,
                   examples: DataFrame | None = None,
                   penalty: float = PENALTY) -> PipelineModel:
    """Fits the pipeline on ``examples``, by default the encoded train split.

    The pipeline's stages each pass over the training rows (vocabulary,
    document frequencies, then the optimizer's iterations), so the encoded
    rows are kept, spilling to disk, instead of being encoded on every pass.
    A lost block is recomputed from its lineage.
    """
    if examples is None:
        examples = usable_training_reviews(spark, root)
    training = examples.withColumn("label", F.col("label").cast("double"))
    features = _features(training).select("label", "tokens").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        return classifier_pipeline(tables.tok_vocab(spark, root).count(), penalty).fit(features)
    finally:
        features.unpersist()


def save_classifier(model: PipelineModel, folder: str) -> str:
    model.write().overwrite().save(folder)
    return folder


def encoded_split(spark: SparkSession, root: str, split: str | None) -> DataFrame:
    """Distinct reviews with text (of one clean split, or all) and model inputs."""
    tok = pretrained_tokenizer(spark, root)
    reviews = distinct_reviews(spark, root).where(F.col("text").isNotNull())
    if split is not None:
        reviews = reviews.where(normalised_label("split") == split)
    return encode_examples(reviews.select("review_id", "label", "text"), tok, "text",
                           CLS_ID, SEP_ID)


def predictions(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """review_id, label, prediction (1 when prob_positive >= 0.5), prob_positive."""
    scored = model.transform(_features(examples))
    p = vector_to_array("probability")[1]
    return scored.select("review_id", "label", p.alias("prob_positive")).withColumn(
        "prediction", (F.col("prob_positive") >= 0.5).cast("int"))


def train_review_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fits and saves the classifier; returns predictions for the validation split."""
    model = fit_classifier(spark, root)
    save_classifier(model, job_folder(spark, "review-classifier"))
    out = predictions(model, encoded_split(spark, root, "validation"))
    return out.select("review_id", "prediction", "prob_positive")


def evaluation(scored: DataFrame, split: str) -> DataFrame:
    """rows, mean cross-entropy (p clipped to [1e-7, 1-1e-7]) and accuracy over 0/1 labels."""
    return _metrics(scored, []).select(F.lit(split).alias("split"), "rows", "mean_cross_entropy",
                                       "accuracy")


#: Upper ends, in tokens with the start and end markers, of the review length
#: bands; one more band holds reviews longer than the model's positions.
LENGTH_BANDS = (64, 128, 256, MODEL_POSITIONS)


def length_band(n_tokens: Column) -> Column:
    """struct(band, lo, hi) of the length band holding ``n_tokens`` (hi null when open)."""
    band = F.struct(F.lit(f">{LENGTH_BANDS[-1]}").alias("band"),
                    F.lit(LENGTH_BANDS[-1] + 1).alias("lo"), F.lit(None).cast("int").alias("hi"))
    lows = (1, *[hi + 1 for hi in LENGTH_BANDS[:-1]])
    for lo, hi in reversed(list(zip(lows, LENGTH_BANDS))):
        band = F.when(n_tokens <= hi, F.struct(F.lit(f"{lo}-{hi}").alias("band"),
                                               F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
                      ).otherwise(band)
    return band


def classifier_by_length(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy and cross-entropy of the classifier per review length band.

    band, min_tokens, max_tokens (null for the open last band), rows,
    mean_cross_entropy, accuracy over the test split. Lengths count the
    review's token ids with both markers, so the last band is exactly the
    reviews a model of MODEL_POSITIONS positions would have to truncate.
    """
    model = fit_classifier(spark, root)
    examples = encoded_split(spark, root, "test").withColumn(
        "_band", length_band(F.size("input_ids")))
    scored = model.transform(_features(examples))
    p = vector_to_array("probability")[1]
    rows = (scored.select("label", "_band", p.alias("prob_positive"))
            .withColumn("prediction", (F.col("prob_positive") >= 0.5).cast("int")))
    out = _metrics(rows, [F.col("_band")])
    return (out.select(F.col("_band.band").alias("band"), F.col("_band.lo").alias("min_tokens"),
                       F.col("_band.hi").alias("max_tokens"), "rows", "mean_cross_entropy",
                       "accuracy")
            .orderBy("min_tokens"))


def _metrics(scored: DataFrame, groups: list[Column]) -> DataFrame:
    labelled = scored.where(F.col("label").isin(0, 1))
    p_true = F.when(F.col("label") == 1, F.col("prob_positive")).otherwise(
        1 - F.col("prob_positive"))
    clipped = F.least(F.greatest(p_true, F.lit(1e-7)), F.lit(1 - 1e-7))
    return labelled.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(-F.ln(clipped)).alias("mean_cross_entropy"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def evaluate_review_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Scores the held-out test split: split, rows, mean_cross_entropy, accuracy."""
    model = fit_classifier(spark, root)
    return evaluation(predictions(model, encoded_split(spark, root, "test")), "test")


def tune_review_classifier(spark: SparkSession, root: str,
                           penalties: Sequence[float] = PENALTIES) -> DataFrame:
    """Trains with each penalty, chooses on the validation split, scores the choice on test.

    One row per setting: setting, validation_cross_entropy, validation_accuracy,
    chosen, test_cross_entropy and test_accuracy (null unless chosen). The lowest
    validation cross-entropy wins, ties by setting. The chosen model is saved.
    """
    folder = job_folder(spark, "tuned-classifier")
    usable_training_reviews(spark, root).write.parquet(f"{folder}/training")
    encoded_split(spark, root, "validation").write.parquet(f"{folder}/validation")
    training, validation = (spark.read.parquet(f"{folder}/{name}")
                            for name in ("training", "validation"))
    tried = []
    for penalty in penalties:
        model = fit_classifier(spark, root, training, penalty)
        score = evaluation(predictions(model, validation), "validation").first()
        loss = score.mean_cross_entropy
        tried.append((loss is None, loss, f"penalty={penalty}", score.accuracy, model))
    tried.sort(key=lambda t: t[:3])
    save_classifier(tried[0][-1], f"{folder}/model")
    test = evaluation(predictions(tried[0][-1], encoded_split(spark, root, "test")),
                      "test").first()
    rows = [(setting, loss, accuracy, i == 0, *((test.mean_cross_entropy, test.accuracy)
                                                if i == 0 else (None, None)))
            for i, (_, loss, setting, accuracy, _) in enumerate(tried)]
    return spark.createDataFrame(
        rows, "setting string, validation_cross_entropy double, validation_accuracy double,"
              " chosen boolean, test_cross_entropy double, test_accuracy double")


def predict_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reloads the saved classifier and scores every review with text."""
    folder = save_classifier(fit_classifier(spark, root), job_folder(spark, "review-classifier"))
    model = PipelineModel.load(folder)
    out = predictions(model, encoded_split(spark, root, None))
    return out.select("review_id", "prediction", "prob_positive")


def review_classifier_finetune(spark: SparkSession, root: str) -> DataFrame:
    """The whole review job: tokenize all splits, store padded batches, train, save,
    evaluate on test, and return test predictions.

    Reviews are tokenized once; every later step reads the stored ids.
    """
    folder = job_folder(spark, "review-finetune")
    tokenize_all_splits(spark, root).write.parquet(f"{folder}/tokenized")
    examples = spark.read.parquet(f"{folder}/tokenized").where(F.col("input_ids").isNotNull())
    columns = ["review_id", "label", "input_ids"]
    training = select_split(examples, "train", columns).where(F.col("label").isin(0, 1))
    write_batches(padded_training_batches(training), f"{folder}/batches")
    model = fit_classifier(spark, root, training)
    save_classifier(model, f"{folder}/model")
    test = predictions(model, select_split(examples, "test", columns)).persist()
    evaluation(test, "test").write.parquet(f"{folder}/metrics")
    return test.select("review_id", "prediction", "prob_positive")


# DuckDB statements over the same tables that state what the simple jobs
# above return; the test suite compares the jobs with them.

_WS = WHITE_SPACE_CHARS
_SPLIT = f"lower(trim(split, '{_WS}'))"

READ_DATASET_SPLITS_SQL = f"""
SELECT review_id, coalesce({_SPLIT}, 'train') AS split, text, label, posted_at
FROM (SELECT DISTINCT * FROM reviews)
"""

SELECT_SPLIT_COLUMNS_SQL = f"""
SELECT review_id, text, label FROM (SELECT DISTINCT * FROM reviews) WHERE {_SPLIT} = 'train'
"""

REVIEW_SPLIT_SUMMARY_SQL = f"""
SELECT coalesce({_SPLIT}, 'train') AS split,
       CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives,
       CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS negatives,
       CAST(count(*) FILTER (WHERE label IS NULL OR label = -1) AS BIGINT) AS unlabelled,
       avg(length(text)) AS mean_chars
FROM (SELECT DISTINCT * FROM reviews)
GROUP BY 1
"""

SHUFFLE_EPOCHS_SQL = f"""
WITH ex AS (SELECT DISTINCT review_id FROM reviews WHERE {_SPLIT} = 'train'),
keyed AS (SELECT CAST(e AS INTEGER) AS epoch, review_id,
                 md5('42:' || e || ':' || review_id) AS shuffle_key
          FROM ex, range(2) t(e))
SELECT epoch, review_id, shuffle_key,
       CAST(row_number() OVER (PARTITION BY epoch ORDER BY shuffle_key, review_id) - 1 AS BIGINT)
         AS position
FROM keyed
"""

ASSIGN_BATCHES_SQL = f"""
SELECT epoch, review_id, CAST(position // 8 AS BIGINT) AS batch_id,
       CAST(position % 8 AS INTEGER) AS slot
FROM ({SHUFFLE_EPOCHS_SQL})
"""
