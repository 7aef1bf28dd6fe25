"""Training rows, seeded sampling and the heading classifier.

Sampling is exact and seeded without a global window: every row gets a
64-bit hash of (seed, row content); rows are ranked by that hash within
their class in two levels (a histogram of 2^16 hash buckets gives each
bucket's offset, a window inside each bucket gives the rest).  Equal rows get
equal hashes, so which copy is drawn never changes the result.

The classifier is Spark ML's multilayer perceptron on the nine line
features (hidden layers of 64 and 32 units).  Training runs in passes, each
continuing from the previous weights; the pass with the lowest validation
log loss is the model that gets saved.  ``trusted_rows`` leaves out rows whose
label is probably wrong: the network would learn them by heart, and they can't
tell how good it is.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.operators import suspects as su
from pagewise.schemas import MODEL_FEATURES, REQUIRED_FEATURE_COLUMNS
from pagewise.session import materialize
from pagewise.sources.tables import check_feature_columns

SEED = 42
VALIDATION_FRACTION = 0.15
EPOCHS = 30
ITERATIONS_PER_PASS = 3
HIDDEN_LAYERS = (64, 32)
HASH_BUCKET_BITS = 16
EPS = 1e-15


# ---------------------------------------------------------------------------
# rows
# ---------------------------------------------------------------------------

def validated_rows(rows: DataFrame) -> DataFrame:
    """Required columns checked before any data is read; rows with any null
    removed; repeated rows kept."""
    check_feature_columns(rows.columns)
    return rows.select(*REQUIRED_FEATURE_COLUMNS).na.drop(how="any")


def seeded_rank(df: DataFrame, seed: int = SEED, partition_cols: tuple = (),
                out_col: str = "seeded_rank") -> DataFrame:
    """0-based position of each row in a seeded random order within
    ``partition_cols``, computed in two levels (no single-task window)."""
    cols = df.columns
    d = (df.withColumn("__h", F.xxhash64(F.lit(seed), *cols))
         .withColumn("__b", F.shiftrightunsigned("__h", 64 - HASH_BUCKET_BITS)))
    parts = list(partition_cols)
    counts = d.groupBy(*parts, "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = (Window.partitionBy(*parts).orderBy("__b")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*parts, "__b",
                            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    within = Window.partitionBy(*parts, "__b").orderBy("__h", *cols)
    return (d.join(offsets, [*parts, "__b"], "inner")
            .withColumn(out_col, (F.col("__off") + F.row_number().over(within) - 1).cast("long"))
            .drop("__h", "__b", "__off"))


def class_balance(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """All positives plus exactly as many negatives drawn without replacement.

    Fails when there are fewer negatives than positives.  Rows with other or
    null labels are dropped.
    """
    counts = {r["label"]: r["n"] for r in
              rows.where(F.col("label").isin(0, 1)).groupBy("label")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    n_pos, n_neg = counts.get(1, 0), counts.get(0, 0)
    if n_neg < n_pos:
        raise ValueError(f"cannot balance: {n_neg} negatives for {n_pos} positives")
    cols = rows.columns
    negatives = seeded_rank(rows.where(F.col("label") == 0), seed)
    return (rows.where(F.col("label") == 1)
            .unionByName(negatives.where(F.col("seeded_rank") < F.lit(n_pos)).select(*cols)))


def stratified_split(rows: DataFrame, fraction: float = VALIDATION_FRACTION,
                     seed: int = SEED) -> DataFrame:
    """Add ``split``: exactly round(fraction * m) rows of each label value
    (half away from zero) are 'validation', the rest 'train'."""
    sizes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("__m"))
    n_val = F.round(F.col("__m").cast("decimal(20,0)") * F.lit(Decimal(str(fraction))), 0)
    sizes = sizes.select("label", n_val.cast("long").alias("__nv"))
    ranked = seeded_rank(rows, seed, ("label",))
    return (ranked.join(sizes, "label", "left")
            .withColumn("split", F.when(F.col("seeded_rank") < F.col("__nv"), F.lit("validation"))
                        .otherwise(F.lit("train")))
            .select(*rows.columns, "split"))


def trusted_rows(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """The rows whose label isn't contradicted by what other rows teach."""
    return su.cross_fitted_probability(rows, seed).where(~su.is_suspect()).select(*rows.columns)


def shuffled(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """The rows with ``position`` = place in a seeded random order."""
    return (seeded_rank(rows, seed).withColumnRenamed("seeded_rank", "position")
            .select("position", *rows.columns))


# ---------------------------------------------------------------------------
# model
# ---------------------------------------------------------------------------

def _assembled(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES],
                       F.col("label").cast("double").alias("label"), "split")


def _estimator(seed: int, max_iter: int, weights=None) -> Pipeline:
    mlp = MultilayerPerceptronClassifier(
        layers=[len(MODEL_FEATURES), *HIDDEN_LAYERS, 2], maxIter=max_iter, seed=seed,
        solver="l-bfgs", blockSize=128, featuresCol="features", labelCol="label")
    if weights is not None:
        mlp.setInitialWeights(weights)
    return Pipeline(stages=[VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features",
                                            handleInvalid="skip"), mlp])


def heading_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``probability`` = P(heading); rows with a null model
    feature are dropped."""
    clean = rows.na.drop(how="any", subset=MODEL_FEATURES)
    return (model.transform(clean)
            .withColumn("probability", F.get(vector_to_array("probability"), 1))
            .drop("features", "rawPrediction", "prediction"))


def log_loss(scored: DataFrame, group_cols=()) -> DataFrame:
    """Mean binary cross-entropy (p clipped to [1e-15, 1-1e-15]) and accuracy."""
    p = F.least(F.greatest(F.col("probability"), F.lit(EPS)), F.lit(1.0 - EPS))
    y = F.col("label").cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    hit = ((F.col("probability") > 0.5) == (F.col("label") == 1)).cast("double")
    return scored.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("rows"),
                                           F.avg(loss).alias("logloss"),
                                           F.avg(hit).alias("accuracy"))


def _evaluate(model: PipelineModel, rows: DataFrame) -> dict[str, tuple[float, float]]:
    """Log loss and accuracy of each split."""
    found = {r["split"]: (r["logloss"], r["accuracy"])
             for r in log_loss(heading_probability(model, rows), ["split"]).collect()}
    if found.get("validation", (None,))[0] is None:
        raise ValueError("there are no rows to evaluate the model on")
    return found


def model_weights(model: PipelineModel):
    return model.stages[-1].weights


def train_heading_model(split_rows: DataFrame, epochs: int = EPOCHS,
                        iterations_per_pass: int = ITERATIONS_PER_PASS, seed: int = SEED,
                        initial: PipelineModel | None = None,
                        model_path: str | None = None,
                        loss_to_beat: float | None = None) -> tuple[PipelineModel, list[dict]]:
    """Fit in ``epochs`` passes on 'train' rows, keep the pass with the lowest
    validation log loss (ties: earliest).  It is saved to ``model_path`` unless
    its loss fails to beat ``loss_to_beat``, that of the model saved there.

    Returns the chosen model and one record per pass with the train and
    validation log loss and validation accuracy.
    """
    in_training = F.col("split") == "train"
    rows = materialize(_assembled(split_rows))
    # Few rows are learnt faster in few tasks.
    rows = rows.coalesce(1 + rows.count() // su.ROWS_PER_TASK).persist()
    weights = model_weights(initial) if initial is not None else None
    curve, best, best_loss = [], None, None
    try:
        for epoch in range(1, epochs + 1):
            model = _estimator(seed, iterations_per_pass, weights).fit(rows.where(in_training))
            weights = model_weights(model)
            losses = _evaluate(model, rows)
            val_loss, val_acc = losses["validation"]
            curve.append({"epoch": epoch, "train_logloss": losses["train"][0],
                          "validation_logloss": val_loss, "validation_accuracy": val_acc})
            if best_loss is None or val_loss < best_loss:
                best, best_loss = model, val_loss
    finally:
        rows.unpersist()
    best_epoch = min(curve, key=lambda r: (r["validation_logloss"], r["epoch"]))["epoch"]
    for r in curve:
        r["chosen"] = r["epoch"] == best_epoch
    if model_path is not None and (loss_to_beat is None or best_loss < loss_to_beat):
        best.write().overwrite().save(model_path)
    return best, curve


def evaluate_model(model: PipelineModel, split_rows: DataFrame) -> tuple[float, float]:
    """Validation log loss and accuracy of a model on the 'validation' rows."""
    return _evaluate(model, _assembled(split_rows.where(F.col("split") == "validation")))["validation"]


def score_lines(model: PipelineModel, features: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Standardised lines predicted as headings (probability > threshold)."""
    return heading_probability(model, features).where(F.col("probability") > F.lit(threshold))


def quality_report(labelled: DataFrame, predicted: DataFrame, pdf_files: DataFrame) -> DataFrame:
    """Precision, recall and F1 of predictions over labelled lines, per
    collection and overall (collection null)."""
    marks = predicted.select("doc_id", "line_no", F.lit(True).alias("__pred"))
    rows = (labelled.select("doc_id", "line_no", "label")
            .join(marks, ["doc_id", "line_no"], "left")
            .join(pdf_files.select("doc_id", "collection"), "doc_id", "left")
            .withColumn("__pred", F.coalesce("__pred", F.lit(False))))
    pos = F.col("label") == 1
    agg = rows.rollup("collection").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.sum((pos & F.col("__pred")).cast("long")).alias("tp"),
        F.sum((~pos & F.col("__pred")).cast("long")).alias("fp"),
        F.sum((pos & ~F.col("__pred")).cast("long")).alias("fn"),
        F.grouping("collection").alias("__g"))
    precision = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
    recall = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    out = agg.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                F.lit(2.0) * F.col("precision") * F.col("recall")
                / (F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1).select(
        F.when(F.col("__g") == 1, F.lit(None).cast("string")).otherwise(F.col("collection"))
        .alias("collection"), "labelled", "tp", "fp", "fn", "precision", "recall", "f1")
