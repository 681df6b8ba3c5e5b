"""NumPy reference implementations of the library's Spark computations, for small tables."""

import numpy as np
import pandas as pd


def auc(labels, scores) -> float:
    """Compute ROC AUC from ranks: the fraction of correctly ordered (positive, negative) pairs."""
    is_positive = np.asarray(labels) == 1
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def home_away_diff(df: pd.DataFrame, feature: str = "plus_minus_roll_10") -> pd.Series:
    """Return a feature's home value minus its away value."""
    return df[f"home_{feature}"] - df[f"away_{feature}"]


def logistic_objective(
    features: np.ndarray, labels: np.ndarray, coefs: np.ndarray
) -> float:
    """Return the summed log loss plus half the squared L2 norm of the weights; ``coefs[0]`` is the intercept."""
    margins = coefs[0] + features @ coefs[1:]
    return (
        np.sum(np.logaddexp(0, margins) - labels * margins) + coefs[1:] @ coefs[1:] / 2
    )


def min_logistic_objective(features: np.ndarray, labels: np.ndarray) -> float:
    """Return the minimum of ``logistic_objective``, found with the damped Newton method."""
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    coefs = np.zeros(design.shape[1])
    for _ in range(100):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + penalty
        coefs -= 0.5 * np.linalg.solve(
            hessian, design.T @ (probs - labels) + penalty @ coefs
        )
    return logistic_objective(features, labels, coefs)


def fit_ridge_ratings(games: list[tuple]) -> dict[int, tuple[float, float]]:
    """Fit (offence, defence) ridge ratings per team from one season's (home, away, home points, away points)."""
    teams = sorted({team for game in games for team in game[:2]})
    observations = [
        obs for h, a, h_pts, a_pts in games for obs in ((h, a, h_pts), (a, h, a_pts))
    ]
    design = np.zeros((len(observations), 2 * len(teams)))
    for row_idx, (team, opponent, _) in enumerate(observations):
        design[row_idx, [teams.index(team), len(teams) + teams.index(opponent)]] = 1
    points = np.array([obs[2] for obs in observations], dtype=float)
    normal_matrix = design.T @ design + 10 * np.eye(design.shape[1])
    ratings = points.mean() + np.linalg.solve(
        normal_matrix, design.T @ (points - points.mean())
    )
    return dict(zip(teams, zip(*ratings.reshape(2, -1))))


def fit_bradley_terry(results: list[tuple]) -> dict[int, float]:
    """Fit each team's strength from one season's (winner, loser) pairs with the damped Newton method."""
    teams = sorted({team for result in results for team in result})
    identity = np.eye(len(teams))
    observed_rows = [
        identity[teams.index(winner)] - identity[teams.index(loser)]
        for winner, loser in results
    ]
    design = np.vstack([observed_rows, *[identity, -identity] * 5])
    log_strengths = np.zeros(len(teams))
    for _ in range(100):
        loss_probs = 1 / (1 + np.exp(design @ log_strengths))
        hessian = design.T @ (design * (loss_probs * (1 - loss_probs))[:, None])
        log_strengths += 0.5 * np.linalg.solve(hessian, design.T @ loss_probs)
    return dict(zip(teams, np.exp(log_strengths)))
