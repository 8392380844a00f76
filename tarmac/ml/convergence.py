"""Linear SVM solver with a convergence guarantee based on the duality gap.

MLlib's solver predicts well, but it stalls a few tenths of a percent above the minimum because the
hinge loss is not differentiable, so its weights are unreliable. This solver smooths the loss with a
decreasing width and takes damped Newton steps until the duality gap is within tolerance. Each step
runs one aggregation over the examples, which returns two rows per carrier.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.ml.features import FeatureCoding, double_array
from tarmac.ml.linear import LinearModel
from tarmac.runtime import cached

logger = logging.getLogger(__name__)

# Within a carrier, every feature is a multiple of one of these: the four numeric features and a constant 1.
_TERMS = ("MONTH", "DAYOFMONTH", "DAYOFWEEK", "DISTANCE", "one")


@dataclass(frozen=True)
class _ObjectiveState:
    """The objective and its derivatives at a weight vector (one weight per term, then one per carrier).

    The weight of the constant term is the intercept. A carrier's feature is its ``scale`` times that term.
    Hessians are stored per carrier, as matrices over the terms.
    """

    weights: np.ndarray
    objective: float
    smoothed_objective: float
    lower_bound: float
    gradient: np.ndarray
    curvature: np.ndarray
    # Hessian of a quadratic upper bound on the loss. Its steps are small but never increase the objective.
    safe_curvature: np.ndarray

    def step(
        self, damping: float, scales: np.ndarray, l2_penalty: np.ndarray
    ) -> np.ndarray:
        """Return the weights after one damped Newton step.

        The carrier block is diagonal, so it is eliminated first and only its Schur complement is solved.
        """
        hessian = (1 - damping) * self.curvature + damping * self.safe_curvature
        (term_l2, carrier_l2), (term_grad, carrier_grad) = _split_weights(
            l2_penalty
        ), _split_weights(self.gradient)
        carrier_diag = carrier_l2 + hessian[:, -1, -1] * scales**2
        coupling = hessian[:, -1] * scales[:, None]
        schur = (
            np.diag(term_l2)
            + hessian.sum(axis=0)
            - coupling.T @ (coupling / carrier_diag[:, None])
        )
        term_step = np.linalg.solve(
            schur, term_grad - coupling.T @ (carrier_grad / carrier_diag)
        )
        return self.weights - np.concatenate(
            [term_step, (carrier_grad - coupling @ term_step) / carrier_diag]
        )


def fit_to_convergence(
    examples: DataFrame,
    reg_param: float = 0.1,
    tolerance: float = 0.003,
    max_passes: int = 200,
) -> LinearModel | None:
    """Fit an SVM to within a relative ``tolerance`` of the minimum objective; return None if a class is missing."""
    coding = FeatureCoding.learn(examples)
    if coding.obstacle:
        logger.warning("Training skipped: %s", coding.obstacle)
        return None

    scales = np.array([slot.scale for slot in coding.carrier_slots])
    l2_penalty = reg_param * (
        np.arange(len(_TERMS) + len(scales)) != _TERMS.index("one")
    )
    weights = np.zeros(len(l2_penalty))
    smoothing = 1.0
    damping = 0.5
    lower_bound = 0.0
    accepted = None
    with cached(_build_terms(examples, coding)) as terms_df:
        for _ in range(max_passes):
            state = _evaluate_objective(
                terms_df, scales, weights, smoothing, l2_penalty
            )
            lower_bound = max(lower_bound, state.lower_bound)
            if state.objective <= (1 + tolerance) * lower_bound:
                return _build_model(coding, weights)
            if (
                accepted is None
                or state.smoothed_objective < accepted.smoothed_objective
            ):
                accepted, damping = state, damping / 2
            else:
                damping = min(1.0, damping * 4)
            weights, smoothing = accepted.step(damping, scales, l2_penalty), min(
                smoothing, state.objective - lower_bound
            )
    raise RuntimeError(f"the weights did not converge in {max_passes} passes")


def _build_terms(examples: DataFrame, coding: FeatureCoding) -> DataFrame:
    return examples.select(
        coding.carrier_index().alias("carrier"),
        (2 * F.col("LABEL") - 1).alias("sign"),
        (F.col("FLIGHTS") / coding.flights).alias("share"),
        *(
            slot.standardise(F.col(slot.name).cast("double")).alias(slot.name)
            for slot in coding.numeric
        ),
        F.lit(1.0).alias("one"),
    )


def _split_weights(vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return vector[: len(_TERMS)], vector[len(_TERMS) :]


def _build_model(coding: FeatureCoding, weights: np.ndarray) -> LinearModel:
    (*calendar, distance, intercept), carrier_weights = (
        part.tolist() for part in _split_weights(weights)
    )
    intercept -= sum(
        weight * slot.standardise(0.0)
        for slot, weight in zip(coding.carrier_slots, carrier_weights)
    )
    return LinearModel(coding, (*calendar, *carrier_weights, distance), intercept)


def _weighted_gram_matrix(weight_col: str) -> Column:
    """Build an aggregate expression for the Gram matrix of the terms, weighted by ``weight_col``."""
    rows = (
        ", ".join(f"sum({weight_col} * {min(a, b)} * {max(a, b)})" for b in _TERMS)
        for a in _TERMS
    )
    return F.expr(
        f"array({', '.join(f'array({row})' for row in rows)}) AS {weight_col}"
    )


def _evaluate_objective(
    terms_df: DataFrame,
    scales: np.ndarray,
    weights: np.ndarray,
    smoothing: float,
    l2_penalty: np.ndarray,
) -> _ObjectiveState:
    term_weights, carrier_weights = _split_weights(weights)
    margin = double_array(carrier_weights * scales)[F.col("carrier")]
    margin += sum(
        F.col(term) * double_array(term_weights)[index]
        for index, term in enumerate(_TERMS)
    )
    group_stats = (
        terms_df.withColumn("slack", 1 - F.col("sign") * margin)
        .selectExpr(
            "*", f"sqrt(slack * slack + {float(smoothing) ** 2!r}D) AS smooth_abs"
        )
        .selectExpr(
            "*",
            "share * (1 + slack / smooth_abs) / 2 AS pull",
            "share / (2 * smooth_abs) AS safe_bend",
        )
        .selectExpr(
            "*", "safe_bend * (1 - slack * slack / (smooth_abs * smooth_abs)) AS bend"
        )
        .groupBy("carrier", "sign")
        .agg(
            F.expr("sum(share * greatest(slack, 0)) AS loss"),
            F.expr("sum(share * (slack + smooth_abs) / 2) AS smoothed_loss"),
            F.expr(
                f"array({', '.join(f'sum(pull * {term})' for term in _TERMS)}) AS pull"
            ),
            _weighted_gram_matrix("bend"),
            _weighted_gram_matrix("safe_bend"),
        )
        .collect()
    )

    def sum_by_carrier(name: str, signs: tuple[int, ...] = (1, -1)) -> np.ndarray:
        rows = [row for row in group_stats if row.sign in signs]
        totals = np.zeros((len(scales), *np.shape(rows[0][name])))
        np.add.at(totals, [row.carrier for row in rows], [row[name] for row in rows])
        return totals

    class_grads = (sum_by_carrier("pull", (sign,)) for sign in (1, -1))
    pos_grad, neg_grad = (
        np.concatenate([grad.sum(axis=0), grad[:, -1] * scales]) for grad in class_grads
    )
    # Rescale the dual variables ("pull") to the same sum in both classes to get a dual-feasible point.
    pos_dual_sum = pos_grad[_TERMS.index("one")]
    neg_dual_sum = neg_grad[_TERMS.index("one")]
    balanced_sum = min(pos_dual_sum, neg_dual_sum)
    balanced_grad = balanced_sum * (pos_grad / pos_dual_sum - neg_grad / neg_dual_sum)
    return _ObjectiveState(
        weights=weights,
        objective=sum(row.loss for row in group_stats) + l2_penalty @ weights**2 / 2,
        smoothed_objective=sum(row.smoothed_loss for row in group_stats)
        + l2_penalty @ weights**2 / 2,
        lower_bound=2 * balanced_sum
        - balanced_grad @ balanced_grad / (2 * l2_penalty.max()),
        gradient=l2_penalty * weights - (pos_grad - neg_grad),
        curvature=sum_by_carrier("bend"),
        safe_curvature=sum_by_carrier("safe_bend"),
    )
