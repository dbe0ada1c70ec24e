"""Linear models over numeric and categorical features, fitted by aggregation and scored by joins.

Each category has a coefficient (its effect), stored in a table. Each iteration proposes an update
per category from aggregates over that category's rows, as in backfitting. A small linear system,
with one unknown per feature, then sets the step sizes for each categorical feature's updates and
for the previous update, so correlated features neither overshoot nor oscillate.
"""

import json
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbflow.operators.lineage import Checkpoint, checkpoint
from curbflow.operators.skew import join_lookup
from curbflow.sources.folders import Folder

# Stop when another iteration would reduce the loss by less than this per unit of weight.
TOLERANCE = 1e-5
MOST_ROUNDS = 200


@dataclass(frozen=True)
class Loss:
    """SQL over ``score`` and ``label`` for a row's loss, negative gradient and Hessian."""

    value: str
    residual: str
    curvature: str


SQUARED = Loss("pow(label - score, 2) / 2", "label - score", "1")
LOGISTIC = Loss(
    "greatest(score, 0) + log1p(exp(-abs(score))) - label * score",
    "label - 1 / (1 + exp(-score))",
    "1 / (2 + 2 * cosh(score))",
)


def _token_sql(position: int, label: str) -> str:
    """Build SQL for a join key of feature index and category. Null is its own category."""
    return f"concat_ws('=', '{position}', string({label}))"


@dataclass(frozen=True)
class AdditiveModel:
    """A linear model with an intercept, a slope per numeric feature and an effect per category.

    Numeric features (the keys of ``slopes``) and categorical features (``labels``) are SQL
    expressions. ``effects`` has a ``token`` and an ``effect`` for every category seen in training;
    unseen categories contribute zero.
    """

    intercept: float = 0.0
    slopes: Mapping[str, float] = field(default_factory=dict)
    labels: Sequence[str] = ()
    effects: Checkpoint | None = None

    def with_score(self, rows: DataFrame) -> DataFrame:
        """Add the linear predictor as a ``score`` column."""
        joined = rows
        terms = [F.expr(feature) * slope for feature, slope in self.slopes.items()]
        for i, feature in enumerate(self.labels):
            keyed = joined.withColumn("_token", F.expr(_token_sql(i, feature)))
            effects = self.effects.rows.toDF("_token", f"_effect_{i}")
            byte_count = self.effects.byte_count
            joined = join_lookup(
                keyed, effects, ["_token"], rows.columns, "left", byte_count
            )
            terms.append(F.zeroifnull(f"_effect_{i}"))
        return joined.select(
            *rows.columns, sum(terms, F.lit(self.intercept)).alias("score")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder."""
        if self.labels:
            self.effects.rows.write.parquet(f"{path}/effects")
        params = [self.intercept, self.slopes, self.labels]
        Folder(spark, path).create_text("terms.json", json.dumps(params))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdditiveModel":
        """Load a model written by ``save``."""
        intercept, slopes, features = json.loads(
            Folder(spark, path).read_text("terms.json")
        )
        effects = (
            checkpoint(spark.read.parquet(f"{path}/effects")) if features else None
        )
        return cls(intercept, slopes, features, effects)


@dataclass(frozen=True)
class _FitState:
    """Optimiser state, with a proposed Newton step (``move``) and its expected ``gain``.

    ``terms`` holds the intercept and slopes. ``move`` has an entry for each of them, then a step
    size per categorical feature, then a momentum coefficient for the effects' previous update.
    """

    effects: Checkpoint
    terms: np.ndarray
    objective: float
    move: np.ndarray
    gain: float

    def after(self, step_size: float) -> tuple[Checkpoint, np.ndarray]:
        """Return the effects and terms after taking the Newton step scaled by ``step_size``."""
        term_updates, scales = np.split(step_size * self.move, [len(self.terms)])
        scales_col = F.lit(scales.tolist())
        delta = (
            F.col("step") * scales_col[F.col("position")]
            + F.col("change") * scales[-1].item()
        )
        updated = self.effects.rows.select(
            "token", (F.col("effect") + delta).alias("effect"), delta.alias("change")
        )
        return replace(self.effects, rows=updated), self.terms + term_updates


@dataclass(frozen=True)
class _TrainingProblem:
    """Training data in long format: a ``token`` per row ID (``cell``) and categorical feature."""

    entries: DataFrame
    label_count: int
    loss: Loss
    penalty: float

    def _joined(self, effects: Checkpoint) -> DataFrame:
        return join_lookup(
            self.entries, effects.rows, ["token"], ["cell"], "left", effects.byte_count
        ).fillna(0.0, ["effect", "change"])

    def _with_loss(self, rows: DataFrame, terms: np.ndarray) -> DataFrame:
        """Add the weighted loss and its derivatives to rows whose ``effects`` are summed."""
        products = F.zip_with("numbers", F.lit(terms.tolist()), operator.mul)
        score = F.aggregate(products, F.col("effects"), operator.add)
        return rows.withColumn("score", score).selectExpr(
            "*",
            f"weight * ({self.loss.value}) AS loss",
            f"weight * ({self.loss.residual}) AS pull",
            f"weight * ({self.loss.curvature}) AS stiffness",
        )

    def _steps(self, effects: Checkpoint, terms: np.ndarray) -> Checkpoint:
        """Compute each category's Newton update, holding all other coefficients fixed."""
        total_effect = F.sum("effect").over(Window.partitionBy("cell"))
        step = f"(sum(pull) - {self.penalty}D * effect) / (sum(stiffness) + {self.penalty}D)"
        entries = self._with_loss(
            self._joined(effects).withColumn("effects", total_effect), terms
        )
        by_category = entries.groupBy("position", "token", "effect", "change")
        return checkpoint(by_category.agg(F.expr(step).alias("step")))

    def _moments(self, steps: Checkpoint, terms: np.ndarray) -> np.ndarray:
        """Aggregate the loss, negative gradient and Hessian along the search directions."""
        step_sqls = [
            f"if(position = {i}, step, 0)" for i in range(self.label_count)
        ] + ["change"]
        sum_sql = ", ".join(f"sum({step})" for step in step_sqls)
        examples = (
            self._joined(replace(steps, rows=steps.rows.drop("position")))
            .groupBy("cell", "label", "weight", "numbers")
            .agg(
                F.expr("sum(effect) AS effects"),
                F.expr(f"numbers || array({sum_sql}) AS moves"),
            )
        )
        priors = steps.rows.selectExpr(
            f"array_repeat(0D, {len(terms)}) || array({', '.join(step_sqls)}) AS moves",
            f"{self.penalty}D * effect * effect / 2 AS loss",
            f"-{self.penalty}D * effect AS pull",
            f"{self.penalty}D AS stiffness",
        )
        indices = range(len(terms) + len(step_sqls))
        factors = ["pull", *(f"stiffness * moves[{i}]" for i in indices)]
        sums = (
            priors.union(self._with_loss(examples, terms).select(*priors.columns))
            .selectExpr("*", "posexplode(moves) AS (entry, move)")
            .groupBy("entry")
            .agg(
                F.sum("loss"), *(F.expr(f"sum(move * {factor})") for factor in factors)
            )
        )
        return np.array(sorted(sums.collect())).T[1:]

    def assess(self, effects: Checkpoint, terms: np.ndarray) -> _FitState:
        """Evaluate the objective and solve for the Newton step along the search directions."""
        steps = self._steps(effects, terms)
        (losses, neg_gradient), hessian = np.split(self._moments(steps, terms), [2])
        slope_idx = np.arange(1, len(terms))
        neg_gradient[slope_idx] -= self.penalty * terms[slope_idx]
        hessian[slope_idx, slope_idx] += self.penalty
        objective = losses[0] + self.penalty * terms[slope_idx] @ terms[slope_idx] / 2
        newton_step = np.linalg.lstsq(hessian, neg_gradient, rcond=None)[0]
        return _FitState(
            steps, terms, objective, newton_step, newton_step @ neg_gradient / 2
        )


def fit_additive(
    rows: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    loss: Loss,
    penalty: float,
) -> AdditiveModel:
    """Fit a model to rows with ``label`` and ``weight`` columns, using a ridge ``penalty``.

    Requires at least one row and one categorical feature. The step size is halved whenever a step
    fails to reduce the objective. Raises ``RuntimeError`` if the fit does not converge.
    """
    tokens = ", ".join(_token_sql(i, feature) for i, feature in enumerate(categorical))
    entries = checkpoint(
        rows.withColumn("cell", F.monotonically_increasing_id()).selectExpr(
            "cell",
            "label",
            "weight",
            f"array({', '.join(['1D', *numeric])}) AS numbers",
            f"posexplode(array({tokens})) AS (position, token)",
        ),
        weight=F.sum("weight") / len(categorical),
    )
    empty_df = entries.rows.selectExpr("token", "0D AS effect", "0D AS change").limit(0)
    problem = _TrainingProblem(entries.rows, len(categorical), loss, penalty)
    best = problem.assess(Checkpoint(empty_df, 0, 0, {}), np.zeros(len(numeric) + 1))
    step_size = 1.0
    for _ in range(MOST_ROUNDS):
        if best.gain <= TOLERANCE * entries.metrics["weight"]:
            effects, terms = best.after(1.0)
            intercept, *slopes = terms.tolist()
            effects = replace(effects, rows=effects.rows.drop("change"))
            return AdditiveModel(
                intercept, dict(zip(numeric, slopes)), tuple(categorical), effects
            )
        trial = problem.assess(*best.after(step_size))
        best, step_size = (
            (trial, 1.0) if trial.objective < best.objective else (best, step_size / 2)
        )
    raise RuntimeError(f"the model has not converged after {MOST_ROUNDS} rounds")
