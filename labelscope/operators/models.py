"""Linear, quadratic and neural-network classifiers on labelled vectors.

Training data stays distributed. Iterative fits run one aggregation per
iteration that returns only model-sized values (gradients, d x d matrices)
to the driver, and several models (datasets, folds) are fitted together in
the same pass when they share the input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelscope.operators.stats import class_means, class_scatter


def dot(features: Column, weights: Column) -> Column:
    """Inner product of two arrays of equal length."""
    return F.aggregate(
        F.zip_with(features, weights, lambda x, w: x * w), F.lit(0.0), lambda acc, v: acc + v
    )


def literal_vector(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def _keyed(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Ensure a grouping key exists: ``by`` itself, or one constant column."""
    if by:
        return df, list(by)
    return df.withColumn("_model", F.lit(0)), ["_model"]


def _group_keys(df: DataFrame, keys: Sequence[str]) -> list[tuple]:
    return [tuple(r) for r in df.select(*keys).distinct().collect()]


_KEY_SEP = "\u001f"


def _key_string(keys: Sequence[str]) -> Column:
    return F.concat_ws(_KEY_SEP, *[F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in keys])


def _key_text(key: tuple) -> str:
    return _KEY_SEP.join("\u0000" if v is None else str(v) for v in key)


def _weights_column(keys: Sequence[str], weights: dict[tuple, np.ndarray]) -> Column:
    """Each row's current group weights, looked up in a constant map.

    The map folds into one literal that the generated code references
    instead of inlining, so every iteration reuses the same compiled plan;
    it holds one d-sized array per group.
    """
    pairs = []
    for key, w in weights.items():
        pairs += [F.lit(_key_text(key)), F.array(*[F.lit(float(x)) for x in w])]
    return F.element_at(F.create_map(*pairs), _key_string(keys))


def fit_logistic(
    df: DataFrame,
    width: int,
    by: Sequence[str] = (),
    features: str = "features",
    label: str = "label",
    intercept: bool = False,
    max_iter: int = 100,
    tol: float = 1e-12,
    members: str | None = None,
) -> dict[tuple, np.ndarray]:
    """Unpenalised maximum-likelihood logistic regression per ``by`` group.

    Newton's method with step halving: each iteration is one distributed
    aggregation of the log-likelihood, gradient and Hessian (d + d(d+1)/2
    sums) for every group at once. A group stops when its Newton decrement
    g' H^-1 g / 2, the predicted gain in log-likelihood, falls below
    ``tol``; on separable data the likelihood keeps rising and the fit stops
    there as well. ``label`` must be 0 or 1. With ``intercept`` the last
    weight is the bias. Returns weights per group key (``()`` without ``by``).

    ``members`` names an array column listing the models each row trains
    (cross-validation folds); it replaces ``by``. The rows are cached once and
    expanded to their models inside each pass, so memory does not grow with
    the number of folds.
    """
    x = F.col(features)
    if intercept:
        x = F.concat(x, F.array(F.lit(1.0)))
    d = width + (1 if intercept else 0)
    data, keys, expand = _training_rows(df, by, members, [x.alias("_x"), F.col(label).cast("double").alias("_y")])
    try:
        groups = _member_keys(data, keys, members)
        weights = {k: np.zeros(d) for k in groups}
        prev = {k: (None, -math.inf) for k in groups}
        step = {k: None for k in groups}
        active = set(groups)
        z, p = F.col("_z"), F.col("_p")
        s = p * (1.0 - p)
        xi = [F.col("_x")[i] for i in range(d)]
        aggs = [F.sum(F.col("_y") * z - (F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))))).alias("ll")]
        aggs += [F.sum((F.col("_y") - p) * xi[i]).alias(f"g{i}") for i in range(d)]
        aggs += [F.sum(s * xi[i] * xi[j]).alias(f"h{i}_{j}") for i in range(d) for j in range(i, d)]
        for _ in range(max_iter):
            if not active:
                break
            wcol = _weights_column(keys, {k: weights[k] for k in active})
            # The margin is computed once per row, not once per aggregate.
            scored = (
                expand(data).withColumn("_w", wcol)
                .filter(F.col("_w").isNotNull())
                .select(*keys, "_x", "_y", dot(F.col("_x"), F.col("_w")).alias("_z"))
                .withColumn("_p", sigmoid(F.col("_z")))
            )
            rows = scored.groupBy(*keys).agg(*aggs).collect()
            for row in rows:
                key = tuple(row[c] for c in keys)
                ll = row["ll"]
                prev_w, prev_ll = prev[key]
                if prev_w is not None and ll < prev_ll - 1e-12 * abs(prev_ll):
                    # The full Newton step overshot: retry half of it.
                    step[key] = step[key] / 2.0
                    weights[key] = prev_w + step[key]
                    if np.max(np.abs(step[key])) < 1e-15 * max(1.0, np.max(np.abs(prev_w))):
                        weights[key] = prev_w
                        active.discard(key)
                    continue
                g = np.array([row[f"g{i}"] for i in range(d)])
                h = np.zeros((d, d))
                for i in range(d):
                    for j in range(i, d):
                        h[i, j] = h[j, i] = row[f"h{i}_{j}"]
                try:
                    delta = np.linalg.solve(h, g)
                except np.linalg.LinAlgError:
                    delta = np.linalg.lstsq(h, g, rcond=None)[0]
                if float(g @ delta) / 2.0 <= tol * max(1.0, abs(ll)):
                    active.discard(key)
                    continue
                prev[key] = (weights[key].copy(), ll)
                step[key] = delta
                weights[key] = weights[key] + delta
        if active:
            raise ArithmeticError(f"no fit within {max_iter} steps for {sorted(active)}")
        return {(k if (by or members) else ()): w for k, w in weights.items()}
    finally:
        data.unpersist()


def _training_rows(df: DataFrame, by: Sequence[str], members: str | None, cols: list[Column]):
    """(cached rows, key columns, expansion applied inside each pass)."""
    if members is None:
        keyed, keys = _keyed(df, by)
        data = keyed.select(*keys, *cols).persist()
        return data, keys, lambda frame: frame
    data = df.select(F.col(members).alias("_members"), *cols).persist()

    def expand(frame: DataFrame) -> DataFrame:
        return frame.withColumn("_member", F.explode("_members")).drop("_members")

    return data, ["_member"], expand


def _member_keys(data: DataFrame, keys: Sequence[str], members: str | None) -> list[tuple]:
    if members is None:
        return _group_keys(data, keys)
    return [(r[0],) for r in data.select(F.explode("_members")).distinct().collect()]


def fit_svm_sgd(
    df: DataFrame,
    width: int,
    by: Sequence[str] = (),
    features: str = "features",
    label: str = "label",
    reg: float = 0.01,
    step: float = 1.0,
    iterations: int = 100,
    tol: float = 0.001,
) -> dict[tuple, tuple[np.ndarray, int]]:
    """Linear SVM by full-batch subgradient descent with an L2 penalty.

    y = 2 label - 1 and w starts at 0. For t = 1..iterations, with
    eta = step / sqrt(t) and g the mean over all rows of -y x where
    y (w.x) < 1: w <- (1 - reg eta) w - eta g. A group stops after step t
    when the change of w is below tol * max(|w|, 1). The input is cached for
    the iterations; each step is one aggregation for all groups. Returns
    (weights, steps taken) per group key.
    """
    keyed, keys = _keyed(df, by)
    data = keyed.select(
        *keys, F.col(features).alias("_x"), (F.col(label).cast("double") * 2.0 - 1.0).alias("_y")
    ).persist()
    try:
        groups = _group_keys(data, keys)
        weights = {k: np.zeros(width) for k in groups}
        taken = {k: 0 for k in groups}
        active = set(groups)
        hinge = F.col("_hinge")
        aggs = [F.count(F.lit(1)).alias("n")]
        aggs += [
            F.sum(F.when(hinge, -F.col("_y") * F.col("_x")[i]).otherwise(0.0)).alias(f"g{i}")
            for i in range(width)
        ]
        for t in range(1, iterations + 1):
            if not active:
                break
            wcol = _weights_column(keys, {k: weights[k] for k in active})
            marked = (
                data.withColumn("_w", wcol)
                .filter(F.col("_w").isNotNull())
                .select(*keys, "_x", "_y", (F.col("_y") * dot(F.col("_x"), F.col("_w")) < 1.0).alias("_hinge"))
            )
            rows = marked.groupBy(*keys).agg(*aggs).collect()
            eta = step / math.sqrt(t)
            for row in rows:
                key = tuple(row[c] for c in keys)
                g = np.array([row[f"g{i}"] for i in range(width)]) / row["n"]
                old = weights[key]
                new = (1.0 - reg * eta) * old - eta * g
                weights[key] = new
                taken[key] = t
                if np.linalg.norm(new - old) < tol * max(np.linalg.norm(new), 1.0):
                    active.discard(key)
        return {(k if by else ()): (weights[k], taken[k]) for k in groups}
    finally:
        data.unpersist()


class SingularCovarianceError(ValueError):
    """A class covariance matrix is not of full rank."""


def _check_full_rank(cov: np.ndarray, what: str) -> None:
    """Reject a singular covariance, judged on its correlation matrix.

    Scaling to unit diagonal makes the test independent of feature units; a
    zero-variance feature is singular outright.
    """
    diag = np.diag(cov)
    if np.any(~np.isfinite(cov)) or np.any(diag <= 0):
        raise SingularCovarianceError(f"singular covariance for {what}")
    scale = 1.0 / np.sqrt(diag)
    corr = cov * scale[:, None] * scale[None, :]
    if np.linalg.matrix_rank(corr, tol=1e-10) < cov.shape[0]:
        raise SingularCovarianceError(f"singular covariance for {what}")


def _class_moments(
    df: DataFrame, cls: str, divisor: str, features: str, group: list[str]
) -> dict[tuple, dict]:
    """Per-class size, mean vector and covariance matrix, collected to the driver."""
    keys = [*group, cls]
    out: dict[tuple, dict] = {}
    for r in class_means(df, keys, features).collect():
        e = out.setdefault(tuple(r[c] for c in keys), {"n": r["n"], "mean": {}})
        e["mean"][r["feature"]] = r["mean"]
    for e in out.values():
        e["mean"] = np.array([e["mean"][i] for i in range(len(e["mean"]))])
        e["scatter"] = np.zeros((len(e["mean"]), len(e["mean"])))
    for r in class_scatter(df, keys, features).collect():
        scatter = out[tuple(r[c] for c in keys)]["scatter"]
        scatter[r["i"], r["j"]] = scatter[r["j"], r["i"]] = r["scatter"]
    totals: dict[tuple, int] = {}
    for key, e in out.items():
        totals[key[:-1]] = totals.get(key[:-1], 0) + e["n"]
    for key, e in out.items():
        denom = e["n"] if divisor == "class" else totals[key[:-1]]
        e["cov"] = e.pop("scatter") / denom
    return out


def gaussian_classes(
    df: DataFrame, cls: str, divisor: str, features: str = "features", group: Sequence[str] = ()
) -> dict[tuple, dict]:
    """Collect per-class mean, covariance, inverse, log-det and size.

    ``divisor`` is ``"total"`` (all rows of the group, as the quadratic
    scorer uses) or ``"class"`` (the class's own rows). Only d-sized means
    and d x d matrices reach the driver. Raises
    :class:`SingularCovarianceError` when a class covariance is singular.
    """
    if divisor not in ("total", "class"):
        raise ValueError(f"divisor must be 'total' or 'class', not {divisor!r}")
    group = list(group)
    moments = _class_moments(df, cls, divisor, features, group)
    result = {}
    for key, e in moments.items():
        cov = e["cov"]
        _check_full_rank(cov, f"class {key[-1]!r}")
        _, logdet = np.linalg.slogdet(cov)
        result[key if group else (key[-1],)] = {
            "mean": e["mean"],
            "cov": cov,
            "inv": np.linalg.inv(cov),
            "logdet": logdet,
            "n": e["n"],
        }
    return result


def mahalanobis(features: Column, mean: np.ndarray, inv: np.ndarray) -> Column:
    """(x - mu)' S^-1 (x - mu) with literal mu and S^-1, as plain arithmetic."""
    d = len(mean)
    diff = [features[i] - F.lit(float(mean[i])) for i in range(d)]
    terms = []
    for i in range(d):
        for j in range(i, d):
            coef = inv[i, i] if i == j else inv[i, j] + inv[j, i]
            terms.append(F.lit(float(coef)) * diff[i] * diff[j])
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def fit_mlp(
    train: DataFrame,
    layers: Sequence[int],
    features: str = "features",
    label: str = "label",
    max_iter: int = 100,
    seed: int = 1,
):
    """Train a feed-forward classifier (sigmoid hidden layers, softmax output)."""
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.functions import array_to_vector

    data = train.select(array_to_vector(features).alias("_v"), F.col(label).cast("double").alias("_y"))
    mlp = MultilayerPerceptronClassifier(
        layers=list(layers), maxIter=max_iter, seed=seed, featuresCol="_v", labelCol="_y"
    )
    return mlp.fit(data)


def predict_mlp(model, df: DataFrame, features: str = "features") -> DataFrame:
    """Add ``prediction`` (int) from a fitted network."""
    from pyspark.ml.functions import array_to_vector

    scored = model.setFeaturesCol("_v").transform(df.withColumn("_v", array_to_vector(features)))
    return scored.withColumn("prediction", F.col("prediction").cast("int")).drop(
        "_v", "rawPrediction", "probability"
    )


FITS_AT_ONCE = 4
MOST_ITERATIONS = 1000


def fit_logistic_sparse(
    df: DataFrame, width: int, members: str, indices: str = "indices", label: str = "label"
) -> dict[int, np.ndarray]:
    """Unpenalised logistic regression without intercept on sparse 0/1 vectors, one fit per model.

    ``indices`` holds each row's active 0-based positions and ``members`` the
    models that the row trains (cross-validation folds). Each fit is Spark ML's
    distributed L-BFGS, so only vectors of ``width`` reach the driver; a few
    fits run at the same time. A fit that has not converged after 1,000
    iterations is an error. Returns weights per model.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizerModel

    if not width:
        return {r[0]: np.zeros(0) for r in df.select(F.explode(members)).distinct().collect()}
    # Positions as terms of a fixed vocabulary give 0/1 sparse vectors JVM-side.
    encoder = CountVectorizerModel.from_vocabulary([str(i) for i in range(width)], inputCol="_terms", outputCol="_v", binary=True)
    terms = F.transform(indices, lambda i: i.cast("string")).alias("_terms")
    data = encoder.transform(df.select(members, terms, F.col(label).cast("double").alias("_y"))).select(members, "_v", "_y").persist()
    regression = LogisticRegression(
        featuresCol="_v", labelCol="_y", fitIntercept=False, regParam=0.0, maxIter=MOST_ITERATIONS, tol=1e-9
    )

    def fit(member: int) -> np.ndarray:
        model = regression.fit(data.filter(F.array_contains(members, member)))
        if model.summary.totalIterations >= MOST_ITERATIONS:
            raise ArithmeticError(f"model {member} has not converged after {MOST_ITERATIONS} iterations")
        return model.coefficients.toArray()

    try:
        names = sorted(r[0] for r in data.select(F.explode(members)).distinct().collect())
        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            return dict(zip(names, pool.map(inheritable_thread_target(df.sparkSession)(fit), names)))
    finally:
        data.unpersist()
