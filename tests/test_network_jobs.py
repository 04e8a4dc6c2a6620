"""Network jobs: parsing and pairing against DuckDB, scoring against SQL, and training laws."""

import numpy as np
import pytest

from ratinglab.operators import network as net
from ratinglab.operators.sampling import minibatches
from ratinglab.plans import network as P
from tests.oracle_check import assert_same

CASES = [
    (P.scan_matrix, P.SCAN_MATRIX_SQL),
    (P.pair_features_labels, P.PAIR_FEATURES_LABELS_SQL),
    (P.minibatches, P.MINIBATCHES_SQL),
    (P.predict_mlp, P.PREDICT_MLP_SQL),
    (P.mlp_fixed_rmse, P.MLP_FIXED_RMSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_network_job_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    tables = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, tables), sql, tables)


def _numpy_examples(spark, tables):
    rows = P.split_rows(P.examples(spark, tables), "train").orderBy("example_id").collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    return x, y


def _numpy_loss(flat, x, y):
    state = net.NetworkState.from_flat(flat, np.zeros_like(flat), x.shape[1], net.N_HIDDEN)
    a = np.tanh(x @ state.w1 + state.b1)
    return np.mean((a @ state.w2 + state.b2 - y) ** 2)


def test_one_step_matches_numpy_and_finite_differences(spark, sf_dir):
    x, y = _numpy_examples(spark, sf_dir)
    start = P.fixed_network()
    grad, loss, n = net.full_batch_gradient(start, P.split_rows(P.examples(spark, sf_dir), "train"))
    assert n == len(y)
    assert loss == pytest.approx(_numpy_loss(start.flat(), x, y), rel=1e-9)
    flat = start.flat()
    for k in [0, 17, 589, 590, 599, 600, 609, 610]:
        step = np.zeros_like(flat)
        step[k] = 1e-6
        numeric = (_numpy_loss(flat + step, x, y) - _numpy_loss(flat - step, x, y)) / 2e-6
        assert grad[k] == pytest.approx(numeric, rel=1e-4, abs=1e-7)
    rows = {(r["layer"], r["i"], r["j"]): r for r in P.mlp_one_step(spark, sf_dir).collect()}
    assert len(rows) == 611
    out = rows[("output", -1, 0)]
    v = -0.01 * grad[-1]
    assert out["velocity"] == pytest.approx(v, rel=1e-12)
    assert out["weight"] == pytest.approx(3.0 + 0.9 * v - 0.01 * grad[-1], rel=1e-12)


def test_save_load_is_bit_exact(spark, sf_dir):
    saved = {(r[0], r[1], r[2]): (r[3], r[4]) for r in P.mlp_one_step(spark, sf_dir).collect()}
    loaded = {(r[0], r[1], r[2]): (r[3], r[4]) for r in P.mlp_save_load(spark, sf_dir).collect()}
    assert saved == loaded


def test_training_loss_falls_and_beats_variance(spark, sf_dir):
    losses = [r["loss"] for r in P.mlp_training_loss(spark, sf_dir, epochs=30).orderBy("epoch").collect()]
    _, y = _numpy_examples(spark, sf_dir)
    assert len(losses) == 30 and all(np.isfinite(losses))
    assert losses[-1] < losses[0]
    assert losses[-1] < np.var(y)


def test_resume_equals_uninterrupted(spark, sf_dir):
    straight = P.train_network(spark, sf_dir, 4)
    resumed = {(r[0], r[1], r[2]): (r[3], r[4]) for r in P.mlp_resume_training(spark, sf_dir).collect()}
    for layer, i, j, w, v in straight.param_rows():
        rw, rv = resumed[(layer, i, j)]
        assert rw == pytest.approx(w, rel=1e-9, abs=1e-15)
        assert rv == pytest.approx(v, rel=1e-9, abs=1e-15)


def test_one_shard_follows_the_sequential_schedule(spark):
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(250, 3)), rng.normal(size=250)
    rows = spark.createDataFrame([(i, x[i].tolist(), float(y[i])) for i in range(250)],
                                 "example_id long, features array<double>, label double")
    start = net.NetworkState.initial(3, 2)
    trained = net.train(rows, start, epochs=3, iterations=2, shards=1)

    order = {r.example_id: (r.batch, r.batch_pos) for r in minibatches(rows, shards=1).collect()}
    ids = sorted(order, key=order.get)
    expected = start
    for _ in range(3):
        for batch in (ids[:100], ids[100:200], ids[200:]):
            for _ in range(2):
                a = np.tanh(x[batch] @ expected.w1 + expected.b1)
                e = 2 * (a @ expected.w2 + expected.b2 - y[batch]) / len(batch)
                d = np.outer(e, expected.w2) * (1 - a ** 2)
                grad = np.concatenate([(x[batch].T @ d).ravel(), d.sum(axis=0), a.T @ e, [e.sum()]])
                expected = net.momentum_step(expected, grad)
    assert np.allclose(trained.flat(), expected.flat(), rtol=1e-9)
    assert np.allclose(trained.velocity, expected.velocity, rtol=1e-9, atol=1e-12)
    final = np.tanh(x @ expected.w1 + expected.b1) @ expected.w2 + expected.b2
    assert len(trained.losses) == 3 and trained.losses[-1] == pytest.approx(np.mean((final - y) ** 2))


def test_checkpoints_change_no_weight(spark, sf_dir, scratch):
    often = P.train_network(spark, sf_dir, 4, checkpoint_path=f"{scratch}/often", checkpoint_every=1)
    seldom = P.train_network(spark, sf_dir, 4, checkpoint_path=f"{scratch}/seldom", checkpoint_every=3)
    assert (often.flat() == seldom.flat()).all() and often.losses == seldom.losses


def test_prediction_of_a_row_worked_by_hand(spark):
    # only input 1 is set: W[1][j] = ((7 + 3j) mod 11 - 5) / 50
    rows = spark.createDataFrame([(1, [0.0, 2.0] + [0.0] * 57), (2, None)], "id int, features array<double>")
    found = {r.id: r.prediction for r in net.predict(P.fixed_network(), rows).collect()}
    hidden = [2 * w / 50 + b / 100 for w, b in zip([2, 5, -3, 0, 3, -5, -2, 1, 4, -4], range(-5, 5))]
    outputs = [-0.3, 0.2, 0.0, -0.2, 0.3, 0.1, -0.1, -0.3, 0.2, 0.0]
    assert found[1] == pytest.approx(3 + sum(v * np.tanh(h) for v, h in zip(outputs, hidden)))
    assert found[2] is None


def test_regression_job_resumes_from_its_checkpoints(spark, sf_dir, scratch):
    first = P.mlp_regression_job(spark, sf_dir, epochs=6, out_path=f"{scratch}/a", checkpoint_every=3)
    stopped = P.train_network(spark, sf_dir, 3, checkpoint_path=f"{scratch}/b/checkpoints", checkpoint_every=3)
    assert stopped.epoch == 3
    resumed = P.mlp_regression_job(spark, sf_dir, epochs=6, out_path=f"{scratch}/b", checkpoint_every=3)
    a = {r["example_id"]: r["prediction"] for r in first.rows.collect()}
    b = {r["example_id"]: r["prediction"] for r in resumed.rows.collect()}
    assert a == b
