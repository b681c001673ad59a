"""The attention's batches of windows against one position at a time, and what its training leaves alone."""

from __future__ import annotations

import numpy as np
import pytest

from fleetlens.llm import attention, language_model

TOKENS = [bytes([b]) for b in range(33, 233)] + [b" " + bytes([b]) for b in range(97, 123)]


def some_texts() -> tuple[np.ndarray, np.ndarray, attention.Classes]:
    random = np.random.default_rng(5)
    sizes = [1, 40, 3, 90, 2500, 70]
    ids = random.integers(0, len(TOKENS) // 2, sum(sizes)).astype(np.int32)
    ids[np.cumsum(sizes) - 1] = len(TOKENS)
    return ids, np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), attention.classes(
        TOKENS, np.bincount(ids, minlength=len(TOKENS) + 1))


@pytest.mark.parametrize("size", [1, 12])  # long vectors reach the limits of the weights
def test_each_position_sees_its_own_text(size):
    ids, owner, by = some_texts()
    model = attention.Model.first(by)
    model.table[:model.n_ids] *= size
    model.match[:], model.out[:], model.distance[:] = np.eye(attention.WIDTH), np.eye(128, attention.WIDTH), np.linspace(1, 0, 64)
    chance, begin = attention.run(ids, owner, by, model)
    given = np.r_[len(TOKENS), ids[:-1]]
    for i in [*range(200), *range(2600, len(ids))]:
        seen = np.arange(max(i // 32 * 32 - 32, 0), i + 1)
        seen = seen[owner[seen] == owner[i]]
        asking, x = model.vector[given[i]].astype(float), model.vector[given[seen]].astype(float)
        weight = np.exp(np.minimum(x @ model.match.T @ asking + model.distance[i - seen], 30))
        hidden = asking + weight @ x / weight.sum() @ model.value
        p = np.exp(np.minimum(model.out @ hidden + model.bias, 60))
        assert chance[i] == pytest.approx(max(np.log(p[by.of[ids[i]]] / p.sum()), np.log(1e-30)) + np.log(by.share[ids[i]]), abs=1e-3)
        assert begin[i] == pytest.approx(max(np.log(p[by.begins].sum() / p.sum()), np.log(1e-30)), abs=1e-3)


def test_training_follows_the_slope_and_leaves_unseen_ids_alone():
    ids, owner, by = some_texts()
    model = attention.Model.first(by)
    start, before = model.table.copy(), attention.run(ids, owner, by, model)[0].sum()
    for _ in range(5):
        attention.run(ids, owner, by, model, np.zeros(len(start), np.float32))
    assert attention.run(ids, owner, by, model)[0].sum() > before
    unseen = np.setdiff1d(np.arange(len(TOKENS)), ids)
    assert len(unseen) > 100 and not (model.table - start)[unseen].any()


def test_words_are_read_by_their_first_and_last_id():
    first, owner, by = some_texts()
    last = np.random.default_rng(6).permutation(first)
    model = attention.Model.first(by)
    model.match[:], model.out[:] = np.eye(attention.WIDTH), np.eye(128, attention.WIDTH)
    chance, _ = attention.run(first, owner, by, model, last=last)
    given = (model.vector[np.r_[len(TOKENS), first[:-1]]] + model.vector[np.r_[len(TOKENS), last[:-1]]]).astype(float) / 2
    for i in range(200):
        seen = np.arange(max(i // 32 * 32 - 32, 0), i + 1)
        seen = seen[owner[seen] == owner[i]]
        weight = np.exp(given[seen] @ given[i])
        p = np.exp(model.out @ (given[i] + weight @ given[seen] / weight.sum()) + model.bias)
        assert chance[i] == pytest.approx(np.log(p[by.of[first[i]]] / p.sum()) + np.log(by.share[first[i]]), abs=1e-3)
    squares = np.zeros(len(model.table), np.float32)
    for _ in range(5):
        attention.run(first, owner, by, model, squares, last)
    assert attention.run(first, owner, by, model, last=last)[0].sum() > chance.sum()


def test_long_words_take_one_position_each():
    """Two texts of three distinct words, which have up to 900 ids."""
    row = {"sizes": language_model.packed(np.array([4, 3])), "held_out": [False, True],
           "places": language_model.packed(np.array([0, 1, 2, 3, 2, 0, 3], np.int32)),
           "first": [language_model.packed(np.array(x, np.int32)) for x in ([5, 300], [70_000])],
           "last": [language_model.packed(np.array(x, np.int32)) for x in ([6, 300], [8])]}
    first, owner, last = language_model.read_texts(row, 90_000)
    assert first.tolist() == [5, 300, 70_000, 89_999, 70_000, 5, 89_999]
    assert last.tolist() == [6, 300, 8, 89_999, 8, 6, 89_999]
    assert owner.tolist() == [0, 0, 0, 0, 1, 1, 1]
    (learned,) = language_model.read_training_texts([row], range(16), 90_000)
    assert [x.tolist() for x in learned] == [[5, 300, 70_000, 89_999], [0] * 4, [6, 300, 8, 89_999]]
