"""A small causal self-attention model of subword ids, trained in numpy.

At each position the model looks back over its window of the text, and from
what it finds there it predicts the class of the next id.  Frequent ids are
classes of their own; the others share classes by their form, and within a class
ids go by how often the corpus has them.  Windows overlap: each id is scored once, and
always with ids before it, if the text has any.

A text can also be read word by word: then the model looks back over as many
words, each read by its first and last id, and predicts the first id of the next.

All parameters are rows of one table, so that models which were trained on
different documents can be averaged row by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

#: Ids scored in a window, and ids before them that are context only.
SCORED, CONTEXT = 32, 32
WINDOW = SCORED + CONTEXT
#: Length of the ids' vectors, and windows that are worked on at once.
WIDTH, TOGETHER = 16, 64
#: Classes, and how many of them hold ids by their form.
CLASSES, FORMS = 128, 16
#: Step length of the training (Adagrad, with one length for each row of the table).
STEP = 0.1

BACK = np.arange(SCORED)[:, None] + CONTEXT - np.arange(WINDOW)
BEFORE = (BACK >= 0).astype(np.float32)
BACK = np.maximum(BACK, 0)


class Classes(NamedTuple):
    """The class of each id, its share of the class, and which classes begin a word."""

    of: np.ndarray
    share: np.ndarray
    begins: np.ndarray
    frequency: np.ndarray


def form(token: bytes) -> int:
    """A number below ``FORMS`` that says how a token looks; ids of one form all begin words, or none does."""
    body = token.strip()
    kind = 0 if not body.isascii() else 1 if not body.isalpha() else 2 if body.islower() else 3
    return 8 * token.startswith(b" ") + 2 * kind + (len(body) > 3)


def classes(tokens: list[bytes], counts: np.ndarray) -> Classes:
    """Sort ids into classes by how often they occur; the last id ends texts, and follows a whole word as a word does."""
    n = counts + 1.0
    of = np.array([*map(form, tokens), 0])
    begins = np.arange(CLASSES) // 8 == 1
    rank = np.argsort(-n[:-1], kind="stable")[:CLASSES - FORMS - 1]
    alone = np.r_[len(tokens), rank]
    begins[FORMS:FORMS + len(alone)] = of[alone] >= 8
    begins[FORMS] = True
    of[alone] = FORMS + np.arange(len(alone))
    whole = np.bincount(of, n, CLASSES)
    return Classes(of, n / whole[of], begins, np.maximum(whole, 1e-3) / whole.sum())


class Model:
    """Views of the parameters' table."""

    def __init__(self, table: np.ndarray) -> None:
        self.table = table
        sizes = [WIDTH, WIDTH, CLASSES, CLASSES // WIDTH, WINDOW // WIDTH]
        self.n_ids = len(table) - sum(sizes)
        parts = np.split(table, np.cumsum([self.n_ids, *sizes[:-1]]))
        self.vector, self.match, self.value, self.out = parts[:4]
        self.bias, self.distance = (x.reshape(-1) for x in parts[4:])

    @classmethod
    def first(cls, by: Classes) -> Model:
        """Random vectors; the classes go by their frequency until the model is trained."""
        n_ids = len(by.of)
        rows = n_ids + 2 * WIDTH + CLASSES + CLASSES // WIDTH + WINDOW // WIDTH
        model = cls(np.zeros((rows, WIDTH), np.float32))
        model.vector[:] = np.random.default_rng(11).standard_normal((n_ids, WIDTH), np.float32) * np.float32(0.3)
        model.value[:] = np.eye(WIDTH)
        model.bias[:] = np.log(by.frequency)
        return model


def windows(read: np.ndarray, owner: np.ndarray, edge: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches of overlapping windows: what stands before each of their positions, and the text each belongs to."""
    after = -len(owner) % SCORED
    given = np.pad(read[:, :-1], ((0, 0), (CONTEXT + 1, after)), constant_values=edge)
    text = sliding_window_view(np.r_[np.full(CONTEXT, -1), owner, np.full(after, -2)], WINDOW)[::SCORED]
    for k in range(0, len(text), TOGETHER):
        own = text[k:k + TOGETHER]
        yield given[:, k * SCORED:(k + len(own)) * SCORED + CONTEXT], own


def longest(vectors: np.ndarray) -> float:
    """The greatest length of the vectors."""
    return float(np.sqrt(np.einsum("...k,...k->...", vectors, vectors).max()))


def bounded_exp(x: np.ndarray, limit: float, greatest: float) -> None:
    """Turn ``x`` into e to the power of x, or of the limit where x is more; no x is above ``greatest``."""
    if not greatest < limit:
        np.minimum(x, limit, out=x)
    np.exp(x, out=x)


def run(ids: np.ndarray, owner: np.ndarray, by: Classes, model: Model, squares: np.ndarray | None = None,
        last: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The log probability of each id, and that of a new word (or the end) at its place.

    With ``squares``, the sums of squared slopes so far, the model also learns
    from each batch of windows once it has scored it.  With ``last``, the ids are
    the first ids of words, and these are the words' last ids.
    """
    chance, begin = np.empty(len(ids), np.float32), np.empty(len(ids), np.float32)
    sums, done, place = np.column_stack([np.ones(CLASSES), by.begins]).astype(np.float32), 0, by.of[ids]
    weights = np.empty((TOGETHER, SCORED, WINDOW), np.float32)  # the large arrays are used again for each batch
    scores = np.empty((TOGETHER * SCORED, CLASSES), np.float32)
    states = np.ones((TOGETHER * SCORED, WIDTH + 1), np.float32)  # the one at the end is for the bias
    read = np.stack([ids] if last is None else [ids, last]).astype(np.int32)
    for given, own in windows(read, owner, len(by.of) - 1):
        flat = model.vector.take(given[0], 0)
        if last is not None:
            flat += model.vector.take(given[1], 0)
            flat /= 2
        halves = flat.reshape(-1, SCORED, WIDTH)
        x, asking = np.concatenate([halves[:-1], halves[1:]], 1), flat[CONTEXT:]
        sought = asking @ model.match
        weight = np.matmul(sought.reshape(-1, SCORED, WIDTH), x.swapaxes(1, 2), out=weights[:len(x)])
        weight += model.distance.take(BACK)
        bounded_exp(weight, 30, longest(sought) * longest(flat) + model.distance.max())
        weight *= BEFORE
        mixed = np.flatnonzero(own[:, 0] != own[:, -1])  # windows that hold more than one text
        weight[mixed] *= own[mixed, CONTEXT:, None] == own[mixed, None, :]
        total = weight @ np.ones(WINDOW, np.float32)
        found = weight @ x
        found /= total[..., None]
        hidden = states[:len(asking)]
        np.add(asking, found.reshape(-1, WIDTH) @ model.value, out=hidden[:, :WIDTH])
        p = np.matmul(hidden, np.column_stack([model.out, model.bias]).T, out=scores[:len(hidden)])
        bounded_exp(p, 60, longest(hidden[:, :WIDTH]) * longest(model.out) + model.bias.max())
        n = min(len(p), len(ids) - done)
        whole, beginning = (p @ sums).T
        right = np.arange(n), place[done:done + n]
        chance[done:done + n] = p[right] / whole[:n]
        begin[done:done + n] = beginning[:n] / whole[:n]
        done += n
        if squares is not None:
            p[right] -= whole[:n]
            p[n:] = 0
            learn(model, squares, given[:, CONTEXT:], x, asking, weight, total, found, hidden, p, -1 / whole[:, None])
    tiny = np.float32(1e-30)
    return np.log(np.maximum(chance, tiny)) + np.log(by.share[ids]), np.log(np.maximum(begin, tiny))


def learn(model: Model, squares: np.ndarray, given: np.ndarray, x: np.ndarray, asking: np.ndarray, weight: np.ndarray,
          total: np.ndarray, found: np.ndarray, hidden: np.ndarray, error: np.ndarray, scale: np.ndarray) -> None:
    """Climb the log probability of a batch by one step; ``error * scale`` is its slope by the classes' scores.

    ``total`` is what the weights of each position add up to.  An id's vector
    learns where it (or its word) stands right before the id to predict, which
    costs half of what learning from all places in the window would.
    """
    by_out = error.T @ (hidden[:, :WIDTH] * scale)
    by_hidden = error @ model.out
    by_hidden *= scale
    by_value = found.reshape(-1, WIDTH).T @ by_hidden
    by_found = (by_hidden @ model.value.T).reshape(found.shape)
    by_found /= total[..., None]
    by_score = by_found @ x.swapaxes(1, 2)
    by_score -= np.einsum("ijk,ijk->ij", by_found, found)[..., None]
    by_score *= weight
    by_distance = np.bincount(BACK.ravel(), by_score.sum(0).ravel(), WINDOW)
    asked = (by_score @ x).reshape(-1, WIDTH)
    by_asking = (by_hidden + asked @ model.match.T) / len(given)
    ids, number = np.unique(given, return_inverse=True)
    by_id = np.zeros((len(ids), WIDTH), np.float32)
    for row in number.reshape(given.shape):
        np.add.at(by_id.reshape(-1), (row[:, None] * WIDTH + np.arange(WIDTH)).ravel(), by_asking.ravel())
    others = np.concatenate([asking.T @ asked, by_value, by_out, *[
        x.reshape(-1, WIDTH) for x in (scale[:, 0] @ error, by_distance.astype(np.float32))]])  # as the table has them
    for rows, change in ((ids, by_id), (slice(model.n_ids, None), others)):
        change /= len(error)
        squares[rows] += (change ** 2).mean(1)
        model.table[rows] += change * (STEP / (np.sqrt(squares[rows]) + 1e-8))[:, None]
