"""Dense reference implementation of implicit-feedback ALS, derived directly from the loss function."""

import numpy as np

from tests.support import collect_tuples


def to_dense(interactions):
    """Convert an interaction table to sorted user IDs, sorted product IDs and a dense strength matrix."""
    users, products, strengths = map(
        np.array,
        zip(*collect_tuples(interactions, "user_id", "product_id", "interaction")),
    )
    (user_ids, rows), (product_ids, columns) = (
        np.unique(ids, return_inverse=True) for ids in (users, products)
    )
    matrix = np.zeros((len(user_ids), len(product_ids)))
    matrix[rows, columns] = strengths
    return user_ids, product_ids, matrix


def collect_factors(df, ids, rank):
    """Collect the factors of an (id, features) table in the order of ``ids``, using zeros for missing IDs."""
    factors_by_id = dict(collect_tuples(df))
    return np.array([factors_by_id.get(entity_id, [0.0] * rank) for entity_id in ids])


def compute_loss(strengths, users, products, settings):
    preference = strengths > 0
    weighted_error = (
        (1 + settings.alpha * strengths) * (preference - users @ products.T) ** 2
    ).sum()
    l2_penalty = preference.sum(axis=1) @ (users**2).sum(axis=1) + preference.sum(
        axis=0
    ) @ (products**2).sum(axis=1)
    return weighted_error + settings.reg_param * l2_penalty


def solve_row_factors(strengths, fixed_factors, settings):
    """Solve for non-negative row factors with the column factors fixed, running coordinate descent to convergence."""
    confidence = 1 + settings.alpha * strengths
    preference = strengths > 0
    rank = fixed_factors.shape[1]
    a = (
        confidence
        @ np.einsum("ck,cl->ckl", fixed_factors, fixed_factors).reshape(
            len(fixed_factors), -1
        )
    ).reshape(-1, rank, rank)
    a += (
        settings.reg_param
        * np.maximum(preference.sum(axis=1), 1)[:, None, None]
        * np.eye(rank)
    )
    b = (confidence * preference) @ fixed_factors
    x = np.zeros((len(strengths), rank))
    for _ in range(20_000):
        x_prev = x.copy()
        for i in range(rank):
            x[:, i] = np.maximum(
                0, x[:, i] + (b[:, i] - (a[:, i] * x).sum(axis=1)) / a[:, i, i]
            )
        if np.abs(x - x_prev).max() < 1e-13:
            break
    return x


def run_iteration(strengths, products, settings):
    """Run one ALS iteration and return the updated user and product factors."""
    users = solve_row_factors(strengths, products, settings)
    return users, solve_row_factors(strengths.T, users, settings)
