"""Largest eigenvalue of scaled Gram matrices ``G = XᵀX / n`` by Lanczos.

The Gram matrix is never formed: every iteration applies ``G`` to one vector
per problem with a single pass over the packed rows (``Σ_i x_i (x_i · q)``),
serving all problems at once. The driver keeps only the current and previous
Lanczos vectors (``O(d)`` per problem) and the small tridiagonal matrix, whose
top eigenvalue and residual bound ``|β_k s_k|`` decide convergence. Wide
problems (a million features) cost the same number of passes as narrow ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.models.kernels import gradient_pass


def _ritz(alphas, betas):
    k = len(alphas)
    T = np.diag(alphas)
    if k > 1:
        off = np.asarray(betas[: k - 1])
        T += np.diag(off, 1) + np.diag(off, -1)
    vals, vecs = np.linalg.eigh(T)
    return float(vals[-1]), vecs[:, -1]


def top_eigenvalues(
    rows: DataFrame,
    widths: dict[int, int],
    counts: dict[int, int],
    max_iter: int = 300,
    rel_tol: float = 1e-7,
    seed: int = 0,
) -> dict[int, float]:
    """``λ_max(XᵀX / n)`` per key of ``rows`` (``key, label, indices, vals``)."""
    rng = np.random.default_rng(seed)
    state = {}
    result = {}
    for key, d in widths.items():
        if d <= 0 or counts.get(key, 0) <= 0:
            result[key] = 0.0
            continue
        q = rng.standard_normal(d)
        state[key] = {"q": q / np.linalg.norm(q), "q_prev": np.zeros(d), "beta": 0.0, "alphas": [], "betas": []}
    for _ in range(max_iter):
        if not state:
            break
        applied = gradient_pass(
            rows.where(F.col("key").isin(list(state))), {k: s["q"] for k, s in state.items()}, subtract_label=False
        )
        for key in list(state):
            s = state[key]
            w = applied[key][0] / counts[key]
            alpha = float(w @ s["q"])
            w = w - alpha * s["q"] - s["beta"] * s["q_prev"]
            # one step of re-orthogonalisation against the two latest vectors
            w -= (w @ s["q"]) * s["q"]
            beta = float(np.linalg.norm(w))
            s["alphas"].append(alpha)
            s["betas"].append(beta)
            theta, vec = _ritz(s["alphas"], s["betas"])
            bound = abs(beta * vec[-1])
            if beta <= 1e-14 * max(1.0, abs(theta)) or bound <= rel_tol * max(abs(theta), 1e-300):
                result[key] = theta
                del state[key]
                continue
            s["q_prev"], s["q"], s["beta"] = s["q"], w / beta, beta
    for key, s in state.items():
        result[key] = _ritz(s["alphas"], s["betas"])[0]
    return result
