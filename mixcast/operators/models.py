"""Forecast models of next period's category mix, as MLlib pipelines.

Both learners read the same 35 predictors (``feature_matrix`` order). Missing
predictors are filled with their mean over the *training* rows only (0 when a
predictor is null on every training row); the fill values are frozen into a
``SQLTransformer`` stage so a saved model scores new rows exactly as it scored
the training rows.

* Softmax: multinomial logistic regression fitted on fractional shares. Newton
  steps maximise sum_g share_g * log p_g. Each step is one pass over the pairs,
  which adds up first and second derivatives, and the fit ends when the
  probabilities have settled. The result is MLlib's own model class.
* Boosted: one squared-error boosted regressor per category, fitted
  concurrently (one Spark job stream per thread): it starts from the training
  mean and adds the learning rate times each round's MLlib regression tree,
  the first tree included, as XGBoost does. MLlib's
  ``GBTRegressor`` gives its first tree full weight, which fits the training
  rows at once and forecasts worse out of time, so it is not used. Raw
  predictions are then divided by their row total, with no clipping. The
  fitted trees of a category are scored by MLlib's own tree ensemble.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np

from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor, GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.operators.features import predictor_columns
from mixcast.session import shared_dir
from mixcast.spec import PITCH_MIX, BoostParams, MixSpec

FEATURES = "features"
# Training rows that one task of a boosting round handles.
ROWS_PER_TASK = 50_000


def training_means(train: DataFrame, columns: list[str]) -> dict[str, float]:
    """Mean of every predictor over the training rows; 0.0 for a column that is all null.

    One aggregate; only one row of means comes back to the driver.
    """
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return {c: (0.0 if row[c] is None else float(row[c])) for c in columns}


def _double(value: float) -> str:
    """A SQL double literal that reads back as exactly ``value`` (a bare 0.5 would be DECIMAL)."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def imputer_stage(means: dict[str, float]) -> SQLTransformer:
    """Adds ``x_<col>`` = the column as double, nulls replaced by its training mean."""
    fills = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), {_double(v)}) AS `x_{c}`" for c, v in means.items())
    return SQLTransformer(statement=f"SELECT *, {fills} FROM __THIS__")


def assembler_stage(columns: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=[f"x_{c}" for c in columns], outputCol=FEATURES)


def normalize_stage(raw_prefix: str, out_prefix: str, spec: MixSpec = PITCH_MIX) -> SQLTransformer:
    """``out_g`` = raw_g / sum of raw over categories; null when the sum is 0. No clipping."""
    total = " + ".join(f"`{raw_prefix}_{g}`" for g in spec.suffixes)
    cols = ", ".join(f"try_divide(`{raw_prefix}_{g}`, {total}) AS `{out_prefix}_{g}`" for g in spec.suffixes)
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def tree_sum(trees: list[DecisionTreeRegressionModel], weight: float, output: str) -> GBTRegressionModel:
    """MLlib's ensemble of regression trees: ``output`` = ``weight`` times the sum of their predictions.

    MLlib's Python API can load or fit such a model but not put one together
    from trees, so its JVM constructor is called.
    """
    sc = SparkContext.getOrCreate()
    classes = sc._jvm.org.apache.spark.ml.regression
    members = sc._gateway.new_array(classes.DecisionTreeRegressionModel, len(trees))
    weights = sc._gateway.new_array(sc._jvm.double, len(trees))
    for i, tree in enumerate(trees):
        members[i], weights[i] = tree._java_obj, float(weight)
    model = GBTRegressionModel(classes.GBTRegressionModel(f"trees_{uuid.uuid4().hex[:12]}", members, weights))
    return model.setFeaturesCol(FEATURES).setPredictionCol(output)


def _boost_one(
    prepared: DataFrame, label: str, prefix: str, params: BoostParams
) -> tuple[float, list[DecisionTreeRegressionModel]]:
    """Gradient boosting of one squared-error regressor from MLlib regression trees.

    Starts from the training mean of ``label``; each round fits a depth-limited
    tree to the current residuals and adds ``learning_rate`` times it, the
    first tree included. Only the training frame is carried from round to
    round, and it is checkpointed to the shared folder every
    ``params.checkpoint_every`` rounds so its lineage stays short.
    """
    base = float(prepared.agg(F.avg(label)).first()[0])
    frame = prepared.select(FEATURES, label).withColumn("_fit", F.lit(base))
    trees: list[DecisionTreeRegressionModel] = []
    for m in range(params.rounds):
        tree = DecisionTreeRegressor(
            featuresCol=FEATURES,
            labelCol="_residual",
            predictionCol=f"{prefix}{m}",
            maxDepth=params.max_depth,
            minInstancesPerNode=1,
            seed=params.seed,
        ).fit(frame.withColumn("_residual", F.col(label) - F.col("_fit")))
        trees.append(tree)
        frame = tree.transform(frame).select(
            FEATURES, label, (F.col("_fit") + F.lit(params.learning_rate) * F.col(f"{prefix}{m}")).alias("_fit")
        )
        if (m + 1) % params.checkpoint_every == 0:
            frame = frame.checkpoint(eager=True)
    return base, trees


def gathered(rows: DataFrame, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Checkpointed ``rows`` in as few partitions as hold ``per_task`` rows each.

    Boosting runs thousands of short jobs over the same rows. However many
    partitions the joins before it left, each job starts only the tasks that
    the number of rows calls for.
    """
    return rows.repartition(max(1, -(-rows.count() // per_task))).checkpoint(eager=True)


def fit_boosted(
    train: DataFrame, params: BoostParams = BoostParams(), spec: MixSpec = PITCH_MIX
) -> PipelineModel:
    """Fit one boosted regressor per ``response_g`` on the training pairs.

    The categories are boosted concurrently, one thread of Spark jobs each.
    Returns a PipelineModel (imputer, assembler, one tree ensemble per
    category, the means added to their sums, the normalisation) that adds
    ``predicted_g`` to any frame holding the predictor columns; it saves and
    loads like any MLlib pipeline.
    """
    shared_dir(train.sparkSession)
    columns = predictor_columns(spec)
    means = training_means(train, columns)
    prep = [imputer_stage(means), assembler_stage(columns)]
    prepared = PipelineModel(stages=prep).transform(train).select(
        FEATURES, *[f"response_{g}" for g in spec.suffixes]
    )
    prepared = gathered(prepared.checkpoint(eager=True))

    def fit_one(g: str):
        return _boost_one(prepared, f"response_{g}", f"_tree_{g}_", params)

    with ThreadPoolExecutor(max_workers=len(spec.suffixes)) as pool:
        fitted = list(pool.map(fit_one, spec.suffixes))
    sums = [tree_sum(trees, params.learning_rate, f"sum_{g}") for g, (_, trees) in zip(spec.suffixes, fitted) if trees]
    raw = ", ".join(
        f"{_double(base)}{f' + `sum_{g}`' if trees else ''} AS `raw_{g}`" for g, (base, trees) in zip(spec.suffixes, fitted)
    )
    score = SQLTransformer(statement=f"SELECT *, {raw} FROM __THIS__")
    return PipelineModel(stages=[*prep, *sums, score, normalize_stage("raw", "predicted", spec)])


def softmax_stage(beta: np.ndarray) -> LogisticRegressionModel:
    """MLlib's multinomial model with given coefficients: one row per category but the first, intercept first.

    MLlib's Python API can load or fit such a model but not build one from
    coefficients, so its JVM constructor is called.
    """
    sc = SparkContext.getOrCreate()
    whole = np.vstack([np.zeros(beta.shape[1]), beta])
    k, d = whole.shape
    built = sc._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        f"softmax_{uuid.uuid4().hex[:12]}",
        _py2java(sc, Matrices.dense(k, d - 1, whole[:, 1:].ravel(order="F"))),
        _py2java(sc, Vectors.dense(whole[:, 0])),
        k,
        True,
    )
    return LogisticRegressionModel(built).setFeaturesCol(FEATURES)


def _newton_step(information: Information) -> np.ndarray:
    """The step to the maximum of the quadratic that fits here; the shortest one where several lead there."""
    scale = np.sqrt(np.diag(information.hessian))
    scale[scale == 0] = 1.0
    inverse = np.linalg.pinv(information.hessian / np.outer(scale, scale), rcond=1e-11, hermitian=True)
    return (inverse @ (information.gradient.ravel() / scale) / scale).reshape(information.gradient.shape)


def fit_softmax(
    train: DataFrame, max_steps: int = 100, tolerance: float = 1e-6, spec: MixSpec = PITCH_MIX
) -> PipelineModel:
    """Multinomial logistic regression of next period's shares; intercepts, no penalty.

    A Newton step that lowers the likelihood is halved until it does not. The
    fit ends when no training row's probability moves by more than
    ``tolerance``. With fewer pairs than predictors, or shares of 0, the
    coefficients have no unique optimum, but the probabilities settle all the
    same. Without training pairs all categories are equally likely.

    Returns a PipelineModel adding ``probability``; use ``softmax_predictions``.
    Its last stage holds the number of steps taken as ``maxIter``.
    """
    shared_dir(train.sparkSession)
    columns = predictor_columns(spec)
    prep = [imputer_stage(training_means(train, columns)), assembler_stage(columns)]
    prepared = PipelineModel(stages=prep).transform(train).select(FEATURES, *[f"response_{g}" for g in spec.suffixes])
    prepared = prepared.checkpoint(eager=True)

    beta = np.zeros((len(spec.suffixes) - 1, len(columns) + 1))
    here = information(softmax_stage(beta).transform(prepared), spec)
    steps = 0
    while steps < max_steps:
        steps += 1
        step = _newton_step(here)
        # To first order, no probability moves by more than half the root of this product.
        if np.sqrt(max(0.0, float((step * here.gradient).sum()))) / 2 <= tolerance:
            beta = beta + step
            break
        there = information(softmax_stage(beta + step).transform(prepared), spec)
        # Sums differ in their last digits from run to run.
        least = here.log_likelihood - 1e-12 * abs(here.log_likelihood)
        halvings = 0
        while not there.log_likelihood >= least:
            halvings += 1
            if halvings > 40:
                raise ArithmeticError("no step raises the likelihood: is a predictor or response not finite?")
            step = step / 2
            there = information(softmax_stage(beta + step).transform(prepared), spec)
        beta, here = beta + step, there
    return PipelineModel(stages=[*prep, softmax_stage(beta)._set(maxIter=steps)])


def softmax_predictions(model: PipelineModel, df: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """``df`` with ``predicted_g`` = the model's class probabilities (they sum to 1)."""
    scored = model.transform(df).withColumn("_p", vector_to_array("probability"))
    return scored.select(
        *df.columns, *[F.col("_p")[k].alias(f"predicted_{g}") for k, g in enumerate(spec.suffixes)]
    )


def boosted_predictions(model: PipelineModel, df: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """``df`` with the boosted model's normalised ``predicted_g``."""
    return model.transform(df).select(*df.columns, *[f"predicted_{g}" for g in spec.suffixes])


def _aliased_terms(gram: np.ndarray, tol: float = 1e-9) -> list[bool]:
    """Flags for design columns that are linear combinations of earlier columns.

    Sequential Gram-Schmidt on the Gram matrix (intercept first): a column
    whose residual variance, relative to its own, falls below ``tol`` adds no
    direction and its coefficient is not identified.
    """
    n = gram.shape[0]
    kept: list[int] = []
    aliased = [False] * n
    for j in range(n):
        if gram[j, j] <= 0:
            aliased[j] = True
            continue
        if kept:
            g_kk = gram[np.ix_(kept, kept)]
            g_kj = gram[kept, j]
            resid = gram[j, j] - g_kj @ np.linalg.solve(g_kk, g_kj)
        else:
            resid = gram[j, j]
        if resid <= tol * gram[j, j]:
            aliased[j] = True
        else:
            kept.append(j)
    return aliased


class Information(NamedTuple):
    """Derivatives of the log-likelihood at a softmax fit, over all rows.

    ``gradient`` has one row per category but the first, intercept first;
    ``hessian`` is the negative second derivative in the same order, and
    ``gram`` the sum of x x' over the design rows x.
    """

    hessian: np.ndarray
    gradient: np.ndarray
    gram: np.ndarray
    log_likelihood: float
    pairs: int


def _information_parts(n_classes: int, n_features: int):
    """mapInPandas function: per partition, the partial sums of ``Information``.

    For a row with design x (intercept first), probabilities p and total
    weight w, the negative log-likelihood's Hessian in the coefficients of
    classes 1..K-1 (class 0 is the baseline class) is w * (diag(q) - q q') kron x x',
    with q = p[1:], and the gradient is (y - w * q) kron x. Emits one row per
    entry: (part, index, value).
    """
    d = n_features + 1
    m = (n_classes - 1) * d

    def parts(batches):
        import pandas as pd

        hess = np.zeros((n_classes - 1, d, n_classes - 1, d))
        grad = np.zeros((n_classes - 1, d))
        gram = np.zeros((d, d))
        fit = np.zeros(2)
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.column_stack([np.ones(len(pdf)), np.stack(pdf[FEATURES].to_numpy())])
            p = np.stack(pdf["p"].to_numpy())
            y = np.stack(pdf["labels"].to_numpy())
            w = y.sum(axis=1)
            q = p[:, 1:]
            gram += (x * w[:, None]).T @ x
            grad += (y[:, 1:] - w[:, None] * q).T @ x
            with np.errstate(divide="ignore"):
                fit += np.log(p[y > 0]) @ y[y > 0], len(pdf)
            for a in range(n_classes - 1):
                for b in range(n_classes - 1):
                    hess[a, :, b] += (x * (q[:, a] * ((a == b) - q[:, b]) * w)[:, None]).T @ x
        sums = {"hessian": hess.reshape(m, m), "gradient": grad, "gram": gram, "fit": fit}
        yield pd.concat([pd.DataFrame({"part": name, "idx": np.arange(v.size), "value": v.ravel()}) for name, v in sums.items()])

    return parts


def information(scored: DataFrame, spec: MixSpec = PITCH_MIX) -> Information:
    """The derivatives at a fit, from rows with features, responses and the fit's ``probability``.

    The matrices are summed per partition in numpy and added up by one Spark
    aggregate; only (K-1)^2 (P+1)^2 numbers reach the driver, whatever the
    number of rows.
    """
    k, d = len(spec.suffixes), len(predictor_columns(spec)) + 1
    m = (k - 1) * d
    labels = F.array(*[F.coalesce(F.col(f"response_{g}").cast("double"), F.lit(0.0)) for g in spec.suffixes])
    rows = scored.select(
        vector_to_array(FEATURES).alias(FEATURES), vector_to_array("probability").alias("p"), labels.alias("labels")
    )
    sums = (
        rows.mapInPandas(_information_parts(k, d - 1), "part string, idx long, value double")
        .groupBy("part", "idx")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    parts = {"hessian": np.zeros(m * m), "gradient": np.zeros(m), "gram": np.zeros(d * d), "fit": np.zeros(2)}
    for name, own in sums.groupby("part"):
        parts[name][own["idx"]] = own["value"]
    return Information(
        parts["hessian"].reshape(m, m),
        parts["gradient"].reshape(k - 1, d),
        parts["gram"].reshape(d, d),
        float(parts["fit"][0]),
        int(parts["fit"][1]),
    )


def softmax_summary(model: PipelineModel, train: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Coefficients of the softmax fit against the first category, with standard errors.

    One row per (category other than the first, term): coefficient, standard
    error and z value from the inverse observed information matrix,
    ``aliased`` for terms that are linear combinations of others (their
    standard error is null), the score (gradient) at the fit, and the
    log-likelihood sum_i sum_g response_g * log p_g of the training rows.
    """
    spark = train.sparkSession
    columns = predictor_columns(spec)
    lr = model.stages[-1]
    k, d = len(spec.suffixes), len(columns) + 1
    m = (k - 1) * d
    # Differences against the first category; probabilities do not change.
    beta = np.column_stack([lr.interceptVector.toArray(), lr.coefficientMatrix.toArray()])
    beta = beta[1:] - beta[0]
    fit = information(model.transform(train), spec)

    aliased = _aliased_terms(fit.gram)
    keep = [c * d + j for c in range(k - 1) for j in range(d) if not aliased[j]]
    se = np.full(m, np.nan)
    if keep:
        cov = np.linalg.pinv(fit.hessian[np.ix_(keep, keep)])
        se[keep] = np.sqrt(np.clip(np.diag(cov), 0.0, None))

    terms = ["(Intercept)"] + columns
    out = []
    for c, g in enumerate(spec.suffixes[1:]):
        for j, term in enumerate(terms):
            s = None if aliased[j] or np.isnan(se[c * d + j]) else float(se[c * d + j])
            b = float(beta[c, j])
            out.append(
                (g, term, j, b, s, (b / s) if s else None, bool(aliased[j]), float(fit.gradient[c, j]))
            )
    schema = (
        "category string, term string, term_index int, coefficient double, std_error double, "
        "z_value double, aliased boolean, score double"
    )
    return spark.createDataFrame(out, schema).select(
        "*",
        F.lit(fit.log_likelihood).alias("log_likelihood"),
        F.lit(fit.pairs).cast("long").alias("train_pairs"),
        F.lit(lr.getMaxIter()).cast("int").alias("iterations"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline with MLlib's own writer, replacing what is at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a pipeline written by ``save_model``."""
    return PipelineModel.load(path)
