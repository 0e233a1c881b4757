"""The topics of files under a given topic model, for many files at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Files whose topics are found together; files of similar length are, as short ones are padded.
GROUP = 16
#: Mean change of a file's topic weights at which they count as found.
SETTLED = 1e-3
#: Rounds after which a file that has not settled takes plain steps only, which always settle.
LONG_STEPS = 300


def digamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    f = 1 / (y * y)
    series = np.log(y) - 0.5 / y - f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f / 132))))
    return series - sum(1 / (x + i) for i in range(6))


def trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    f = 1 / (y * y)
    series = 1 / y + f / 2 + f / y * (1 / 6 - f * (1 / 30 - f * (1 / 42 - f / 30)))
    return series + sum(1 / (x + i) ** 2 for i in range(6))


def expected_logs(weights: np.ndarray, axis: int) -> np.ndarray:
    """Expected logarithms of shares that have a Dirichlet distribution with these weights along ``axis``."""
    return digamma(weights) - digamma(weights.sum(axis=axis, keepdims=True))


def file_topics(ids: pa.ListArray, weights: pa.ListArray, chances: np.ndarray, prior: np.ndarray, used: np.ndarray | None = None) -> np.ndarray:
    """The topic weights of each file, given its words and their weights. ``used`` gets each word's use for each
    topic added, without the factor ``chances``."""
    sizes = np.diff(ids.offsets.to_numpy())
    starts = np.cumsum(sizes) - sizes
    all_ids, all_weights = ids.flatten().to_numpy(), weights.flatten().to_numpy()
    found = np.empty((len(sizes), len(prior)))
    by_size = np.argsort(sizes, kind="stable")
    for files in np.split(by_size, range(GROUP, len(by_size), GROUP)):
        words = [slice(starts[i], starts[i] + sizes[i]) for i in files]
        n = np.zeros((len(files), sizes[files].max()))
        b = np.zeros((*n.shape, len(prior)))
        for i, at in enumerate(words):
            n[i, :sizes[files[i]]] = all_weights[at]
            b[i, :sizes[files[i]]] = chances[all_ids[at]]
        found[files] = _settled(n, b, prior)
        if used is not None:
            theta, ratio = _explained(found[files], n, b)
            for i, at in enumerate(words):
                used[all_ids[at]] += np.outer(ratio[i, :sizes[files[i]]], theta[i])
    return found


def _explained(topics: np.ndarray, n: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    theta = np.exp(expected_logs(topics, axis=1))
    return theta, n / (np.matmul(b, theta[:, :, None])[:, :, 0] + 1e-100)


def _step(topics: np.ndarray, n: np.ndarray, b: np.ndarray, prior: np.ndarray) -> np.ndarray:
    theta, ratio = _explained(topics, n, b)
    return theta * np.matmul(ratio[:, None, :], b)[:, 0] + prior


def _settled(n: np.ndarray, b: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Repeat the step until it changes nothing much.

    Steps shrink slowly where topics are alike. Two of them show by how much, so a long step is made from
    them (squared extrapolation), which takes about a tenth of the rounds to the same place.
    """
    found = np.empty((len(n), len(prior)))
    left = np.arange(len(n))
    topics = prior + n.sum(axis=1, keepdims=True) / len(prior)
    rounds = 0
    while len(left):
        following = _step(topics, n, b, prior)
        open_ = np.abs(following - topics).mean(axis=1) >= SETTLED
        found[left[~open_]] = following[~open_]
        left, topics, following, n, b = (left, topics, following, n, b) if open_.all() else (x[open_] for x in (left, topics, following, n, b))
        rounds += 1
        if len(left) and rounds < LONG_STEPS:
            second = _step(following, n, b, prior)
            start, change = np.log(topics), np.log(following / topics)
            bend = np.log(second / following) - change
            length = np.sqrt((change**2).sum(axis=1, keepdims=True) / ((bend**2).sum(axis=1, keepdims=True) + 1e-300)).clip(1, 50)
            far = np.exp(np.minimum(start + 2 * length * change + length**2 * bend, 700))
            far *= second.sum(axis=1, keepdims=True) / far.sum(axis=1, keepdims=True)
            following = _step(np.maximum(far, prior), n, b, prior)
        topics = following
    return found


def fitted_prior(prior: np.ndarray, mean_logs: np.ndarray, rate: float) -> np.ndarray:
    """``prior`` moved by a Newton step, times ``rate``, to where files' expected logarithms are ``mean_logs``."""
    slope = mean_logs - expected_logs(prior, axis=0)
    own, shared = -trigamma(prior), trigamma(prior.sum())
    moved = prior - rate * (slope - (slope / own).sum() / (1 / shared + (1 / own).sum())) / own
    return moved if (moved > 0).all() else prior
