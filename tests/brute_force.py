"""Brute-force reference implementations used to verify the library's results."""

import math

import numpy as np
import regex

log_gamma = np.vectorize(math.lgamma)
normal_cdf = np.vectorize(lambda z: math.erfc(-z / math.sqrt(2)) / 2)


def polarity(text: str | None, lexicon: dict) -> tuple[int, float]:
    """Return the assessment count and mean score. ``lexicon`` maps a word to (polarity, intensity, is_modifier)."""
    symbols = sorted(
        (word for word in lexicon if not word.isalpha()), key=len, reverse=True
    )
    pattern = "|".join(["n't", *map(regex.escape, symbols), r"\p{L}+", "!"])
    tokens = [
        "",
        "",
        *regex.findall(pattern, (text or "").lower().replace("n't", " n't")),
        "",
    ]
    is_modifier = [token in lexicon and lexicon[token][2] for token in tokens]
    is_negation = [token in ("no", "not", "never", "n't") for token in tokens]
    scored_indices = [
        i
        for i, token in enumerate(tokens)
        if token in lexicon and not (is_modifier[i] and tokens[i + 1] in lexicon)
    ]
    scores = []
    for i, next_index in zip(scored_indices, [*scored_indices[1:], None]):
        value = lexicon[tokens[i]][0]
        negated = is_negation[i - 1] or (is_modifier[i - 1] and is_negation[i - 2])
        if is_modifier[i - 1]:
            value *= lexicon[tokens[i - 1]][1] ** (-1 if negated else 1)
        value = np.clip(
            value * 1.25 ** min(tokens[i + 1 : next_index].count("!"), 999), -1, 1
        )
        scores.append(float(value) * (-0.5 if negated else 1))
    return len(scores), sum(scores) / max(len(scores), 1)


def contains_point(polygons: list, lon: float, lat: float) -> bool:
    crossings = sum(
        (y1 > lat) != (y2 > lat) and lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
        for polygon in polygons
        for ring in polygon
        for (x1, y1), (x2, y2) in zip(ring, ring[1:])
    )
    return crossings % 2 == 1


def highest_density_interval(values, mass: float) -> tuple:
    x = np.sort(values)
    k = math.ceil(mass * len(values))
    if k >= len(x):
        return None, None
    start = np.argmin(x[k:] - x[:-k])
    return float(x[start]), float(x[start + k])


def bandwidth(values) -> float:
    sd = np.std(values, ddof=1) if np.ptp(values) else 0
    spread = (
        min(sd, np.ptp(np.quantile(values, [0.25, 0.75])) / 1.34)
        or sd
        or abs(min(values))
        or 1
    )
    return float(0.9 * spread * len(values) ** -0.2)


def density(values, bw: float) -> tuple[np.ndarray, np.ndarray]:
    x = np.linspace(min(values) - 3 * bw, max(values) + 3 * bw, 512)
    kernels = np.exp(-(((x[:, None] - np.asarray(values)) / bw) ** 2) / 2)
    return x, kernels.mean(axis=1) / (bw * math.sqrt(2 * math.pi))


def mode(values) -> float | None:
    if len(values) < 2:
        return None
    x, pdf = density(values, bandwidth(values))
    return float(x[np.argmax(pdf >= pdf.max() * (1 - 1e-9))])


def autocovariances(series) -> np.ndarray:
    n = len(series)
    centred = series - np.mean(series) if np.ptp(series) else np.zeros(n)
    max_lag = min(n - 1, math.floor(10 * math.log10(n)))
    return np.array(
        [centred[: n - lag] @ centred[lag:] / n for lag in range(max_lag + 1)]
    )


def effective_sample_size(series) -> tuple[int | None, float]:
    """Return the AR order and effective sample size, solving the Yule-Walker equations separately per order."""
    n, time = len(series), np.arange(len(series))
    if (
        n < 3
        or np.std(series - np.polyval(np.polyfit(time, series, 1), time), ddof=1)
        < 1.5e-8
    ):
        return None, 0.0
    c, fits = autocovariances(series), []
    for p in range(len(c)):
        phi = np.linalg.solve(c[abs(time[:p, None] - time[:p])], c[1 : p + 1])
        v = c[0] - phi @ c[1 : p + 1]
        fits.append(
            (
                n * math.log(v) + 2 * p,
                p,
                np.var(series, ddof=1) * (n - p - 1) * (1 - phi.sum()) ** 2 / v,
            )
        )
    return min(fits)[1], float(min(fits)[2])


def scale_reduction(chains: list, length: int) -> tuple:
    """Return the Gelman-Rubin factor and its upper limit from the second halves of chains truncated to ``length``."""
    m, h = len(chains), length // 2
    halves = np.array([chain[length - h : length] for chain in chains])
    if m < 2 or h < 2 or not np.ptp(halves, axis=1).any():
        return None, None
    x = halves.mean(axis=1) - halves.mean()
    v = halves.var(axis=1, ddof=1)
    within = v.mean()
    between = (1 + 1 / m) * h * x.var(ddof=1)
    pooled = ((h - 1) * within + between) / h
    cov_term = h / m * np.cov(v, x**2)[0, 1]
    u = (
        (h - 1) ** 2 * v.var(ddof=1) / m
        + 2 * between**2 / (m - 1)
        + 2 * (h - 1) * (1 + 1 / m) * cov_term
    ) / h**2
    correction = (2 * pooled**2 + 3 * u) / (2 * pooled**2 + u)
    log_f, tail = f_tail_curve(
        m - 1, 2 * m * within**2 / v.var(ddof=1) if np.ptp(v) else 1e15
    )
    f = math.exp(np.interp(-0.025, -tail, log_f))
    return math.sqrt(correction * pooled / within), math.sqrt(
        correction * (h - 1 + f * between / within) / h
    )


def f_tail_curve(df1: float, df2: float) -> tuple[np.ndarray, np.ndarray]:
    """Compute the survival function of log F by integrating its density over a fine grid."""
    edges = np.sinh(np.linspace(-4.3, 4.3, 40_001))
    u = (edges[1:] + edges[:-1]) / 2
    log_density = df1 / 2 * u - (df1 + df2) / 2 * np.log1p(df1 * np.exp(u) / df2)
    tail = np.cumsum((np.exp(log_density - log_density.max()) * np.diff(edges))[::-1])[
        ::-1
    ]
    return edges[:-1], tail / tail[0]


def normal_posterior_grid(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the grid edges for mu and sigma, in standardised units, and each cell's posterior probability."""
    mu_edges = np.sinh(np.linspace(-8, 8, 1601)) / math.sqrt(n)
    log_sigma_edges = np.clip(
        np.sinh(np.linspace(-4, 4, 801)) / math.sqrt(n), -math.log(1000), math.log(1000)
    )
    sigma_edges = np.exp(log_sigma_edges)
    mu = bin_midpoints(mu_edges)[:, None]
    sigma = bin_midpoints(sigma_edges)
    log_p = (
        -n * np.log(sigma) - (n - 1 + n * mu**2) / (2 * sigma**2) - (mu / 100) ** 2 / 2
    )
    p = np.exp(log_p - log_p.max()) * np.outer(np.diff(mu_edges), np.diff(sigma_edges))
    return mu_edges, sigma_edges, p / p.sum()


def sample_robust_posterior(values, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Sample mu and sigma under the Student-t model using an ensemble of Metropolis walkers."""
    mean, sd = np.mean(values), np.std(values, ddof=1)
    z, counts = np.unique((values - mean) / sd, return_counts=True)

    def log_posterior(params: np.ndarray) -> np.ndarray:
        mu, log_sigma, log_nu_minus_one = np.clip(params, -200, 200).T
        nu = 1 + np.exp(np.minimum(log_nu_minus_one, 12))
        residual_term = (
            np.log1p((z - mu[:, None]) ** 2 / (nu * np.exp(2 * log_sigma))[:, None])
            @ counts
        )
        log_norm = (
            log_gamma((nu + 1) / 2) - log_gamma(nu / 2) - np.log(nu) / 2 - log_sigma
        )
        log_prior = -((mu / 10) ** 2) / 2 + log_sigma + log_nu_minus_one - nu / 29
        log_density = len(values) * log_norm - (nu + 1) / 2 * residual_term + log_prior
        return np.where(abs(log_sigma) < math.log(100), log_density, -1e300)

    rng = np.random.default_rng(seed)
    n_walkers = 60
    trace = []
    candidates = np.column_stack(
        [
            rng.choice([0, np.median(z.repeat(counts))], 3000),
            rng.uniform([-4.6, -9], [1, 5], (3000, 2)),
        ]
    )
    positions = candidates[
        np.argsort(-log_posterior(candidates))[:n_walkers]
    ] + rng.normal(0, 1e-4, (n_walkers, 3))
    log_p = log_posterior(positions)
    for step in range(1500):
        if step in (200, 400):
            best_indices = np.tile(np.argsort(-log_p)[: n_walkers // 2], 2)
            positions = positions[best_indices]
            log_p = log_p[best_indices]
        # Steps are differences between walkers. Freeze the ensemble after warm-up to keep proposals symmetric.
        if step < 600:
            ensemble = positions
        delta = (
            ensemble[rng.permutation(n_walkers)] - ensemble[rng.permutation(n_walkers)]
        )
        proposal = positions + delta * np.exp(rng.uniform(-2.5, 0.3, (n_walkers, 1)))
        proposal_log_p = log_posterior(proposal)
        accept = np.log(rng.random(n_walkers)) < proposal_log_p - log_p
        positions = np.where(accept[:, None], proposal, positions)
        log_p = np.where(accept, proposal_log_p, log_p)
        trace.append(positions)
    draws = np.concatenate(trace[600:])
    return mean + sd * draws[:, 0], sd * np.exp(draws[:, 1])


def predictive_check(
    values, model: str, size: int = 400_000
) -> tuple[float, float, float]:
    """Return the predicted neutral and out-of-range fractions and the KS distance, sampling a dense posterior grid.

    MCMC is unsuitable: with many ties the Student-t posterior is bimodal, and walkers get stuck in one mode.
    """
    rng, values = np.random.default_rng(0), np.sort(values)
    z = (values - values.mean()) / values.std(ddof=1)
    if model == "robust":
        mu = np.median(z) + 1e-3 * np.sinh(np.linspace(-11, 11, 301))
        sigma = np.geomspace(0.01, 100, 281)
        nu_minus_one = np.exp(np.linspace(-11, 6, 26))
        m, s, nu = (
            bin_midpoints(mu)[:, None, None],
            bin_midpoints(sigma)[:, None],
            1 + nu_minus_one,
        )
        residual_term = sum(
            n * np.log1p((x - m) ** 2 / (nu * s**2))
            for x, n in zip(*np.unique(z, return_counts=True))
        )
        log_norm = log_gamma((nu + 1) / 2) - log_gamma(nu / 2) - np.log(nu * s**2) / 2
        log_p = (
            len(z) * log_norm
            - (nu + 1) / 2 * residual_term
            - (m / 10) ** 2 / 2
            - nu / 29
        )
        weights = (
            np.exp(log_p - log_p.max()) * np.diff(mu)[:, None, None] * s * nu_minus_one
        )
    else:
        mu, sigma, weights = normal_posterior_grid(len(z))
        weights, nu = weights[:, :, None], np.array([1e9])
    i, j, k = np.unravel_index(
        rng.choice(weights.size, size, p=weights.ravel() / weights.sum()), weights.shape
    )
    draws = np.sort(
        values.mean()
        + values.std(ddof=1)
        * (bin_midpoints(mu)[i] + bin_midpoints(sigma)[j] * rng.standard_t(nu[k]))
    )
    cdf_diffs = (
        draws.searchsorted(values) / size - values.searchsorted(values, side) / len(z)
        for side in ("left", "right")
    )
    return (
        np.mean(abs(draws) < 0.05),
        np.mean(abs(draws) > 1),
        max(abs(diff).max() for diff in cdf_diffs),
    )


def bin_midpoints(edges: np.ndarray) -> np.ndarray:
    return (edges[1:] + edges[:-1]) / 2


def cumulative_mass(probabilities: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(probabilities))


def smallest_reachable(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = {node: [] for node in nodes}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    roots = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots
