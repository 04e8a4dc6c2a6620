"""Network jobs over the exported feature and label files.

The files arrive as raw lines (``matrix_lines``). They are parsed into numeric records, paired by
position, minibatched, and used to train, save, resume and score the 59-10-1 tanh network.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ratinglab.operators import network as net
from ratinglab.operators import sampling
from ratinglab.plans.common import JobResult, report
from ratinglab.session import new_output_path, shared_dir
from ratinglab.sources import matrix, sinks
from ratinglab.sources.tables import matrix_lines as read_matrix_lines

RESUME_EPOCHS = 4
RESUME_STOP_AFTER = 2
CHECKPOINT_EVERY = 100


def fixed_network(n_in: int = net.N_INPUTS, n_hidden: int = net.N_HIDDEN) -> net.NetworkState:
    """A network of known weights for checkable scores; all velocities 0.

    W[i][j] = ((7i + 3j) mod 11 - 5) / 50, hidden bias (j - 5) / 100,
    output weight ((5j) mod 7 - 3) / 10, output bias 3.
    """
    w1 = np.array([[((7 * i + 3 * j) % 11 - 5) / 50 for j in range(n_hidden)] for i in range(n_in)])
    b1 = np.array([(j - 5) / 100 for j in range(n_hidden)])
    w2 = np.array([((5 * j) % 7 - 3) / 10 for j in range(n_hidden)])
    size = n_in * n_hidden + 2 * n_hidden + 1
    return net.NetworkState(w1, b1, w2, 3.0, np.zeros(size))


# ---------------------------------------------------------------- building blocks

def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix.scan_matrix(read_matrix_lines(spark, tables_dir))


def examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix.pair_features_labels(parsed_lines(spark, tables_dir))


def stored_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The paired examples, parsed once and checkpointed for jobs that read them twice."""
    shared_dir(spark)
    return examples(spark, tables_dir).checkpoint(eager=True)


def split_rows(pairs: DataFrame, split: str) -> DataFrame:
    return pairs.where(F.col("split") == split).select("example_id", "features", "label")


def rmse(predictions: DataFrame) -> DataFrame:
    """(n, rmse) of prediction against label."""
    return predictions.agg(F.count(F.lit(1)).alias("n"),
                           F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"))


def train_network(spark: SparkSession, tables_dir: str, epochs: int = net.EPOCHS,
                  checkpoint_path: str | None = None, resume: net.NetworkState | None = None,
                  seed: int = net.SEED, shards: int = net.SHARDS, pairs: DataFrame | None = None,
                  checkpoint_every: int = 1, checkpoint_last: bool = True) -> net.NetworkState:
    """Train on the train split up to ``epochs`` epochs. With ``checkpoint_path`` the state is saved every
    ``checkpoint_every`` epochs under ``<path>/epoch=<e>``, so a stopped run can resume from its
    last saved epoch; saving changes no weight. ``checkpoint_last=False`` skips the save after the final
    epoch when the caller saves the model itself. ``pairs`` may pass examples that are already parsed."""
    def save(state: net.NetworkState) -> None:
        if state.epoch % checkpoint_every == 0 and (checkpoint_last or state.epoch < epochs):
            state.save(spark, f"{checkpoint_path}/epoch={state.epoch}")

    pairs = pairs if pairs is not None else examples(spark, tables_dir)
    state = resume or net.NetworkState.initial(seed=seed)
    return net.train(split_rows(pairs, "train"), state, epochs - state.epoch, shards=shards,
                     on_epoch=save if checkpoint_path else None)


def saved_progress(spark: SparkSession, checkpoint_path: str) -> net.NetworkState | None:
    """The latest saved state below ``checkpoint_path``, or None when nothing was saved yet."""
    try:
        return latest_checkpoint(spark, checkpoint_path)
    except AnalysisException:
        return None


def latest_checkpoint(spark: SparkSession, checkpoint_path: str) -> net.NetworkState:
    """The state saved for the highest completed epoch below ``checkpoint_path``.

    A state's progress record (``meta``) is written after its parameters, so only complete
    saves are seen and a run stopped mid-save resumes from the previous epoch.
    """
    metas = spark.read.text(f"{checkpoint_path}/epoch=*/meta")
    last = metas.select(F.get_json_object("value", "$.epoch").cast("int").alias("epoch")).agg(F.max("epoch")).first()[0]
    return net.NetworkState.load(spark, f"{checkpoint_path}/epoch={last}")


# ---------------------------------------------------------------- jobs

def scan_matrix(spark: SparkSession, tables_dir: str, strict: bool = False,
                quarantine_path: str | None = None) -> DataFrame:
    """Parse the raw CSV lines; a strict run fails on any malformed line, otherwise malformed
    lines are also written to a quarantine output."""
    parsed = matrix.scan_matrix(read_matrix_lines(spark, tables_dir), strict=strict)
    if not strict:
        sinks.sink_parquet(parsed.where(F.col("error").isNotNull()),
                           quarantine_path or new_output_path(spark, "matrix_quarantine"))
    return parsed


def pair_features_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return examples(spark, tables_dir)


def minibatches(spark: SparkSession, tables_dir: str, shards: int = 1,
                batch_size: int = net.BATCH_SIZE) -> DataFrame:
    train = split_rows(examples(spark, tables_dir), "train")
    return sampling.minibatches(train, "example_id", shards, batch_size).select(
        "example_id", "shard", "batch", "batch_pos")


def predict_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    test = split_rows(examples(spark, tables_dir), "test")
    return net.predict(fixed_network(), test).select("example_id", "label", "prediction")


def mlp_fixed_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rmse(predict_mlp(spark, tables_dir))


def one_step_state(spark: SparkSession, tables_dir: str) -> net.NetworkState:
    """The fixed network after one full-batch momentum update over all train rows."""
    state = fixed_network()
    grad, _, _ = net.full_batch_gradient(state, split_rows(examples(spark, tables_dir), "train"))
    return net.momentum_step(state, grad)


def mlp_one_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_step_state(spark, tables_dir).params_frame(spark)


def mlp_save_load(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Save the one-step network with its velocities, then read it back in a separate read."""
    path = path or new_output_path(spark, "network")
    one_step_state(spark, tables_dir).save(spark, path)
    return net.NetworkState.load(spark, path).params_frame(spark)


def mlp_training_loss(spark: SparkSession, tables_dir: str, epochs: int = net.EPOCHS) -> DataFrame:
    state = train_network(spark, tables_dir, epochs)
    rows = [(e + 1, float(loss)) for e, loss in enumerate(state.losses)]
    return spark.createDataFrame(rows, "epoch int, loss double")


def mlp_resume_training(spark: SparkSession, tables_dir: str, epochs: int = RESUME_EPOCHS,
                        stop_after: int = RESUME_STOP_AFTER, checkpoint_path: str | None = None) -> DataFrame:
    """Train ``stop_after`` epochs with per-epoch checkpoints, stop, then a fresh run loads the
    last checkpoint and finishes the remaining epochs; returns the final parameters."""
    path = checkpoint_path or new_output_path(spark, "network_checkpoints")
    pairs = stored_examples(spark, tables_dir)
    train_network(spark, tables_dir, stop_after, checkpoint_path=path, pairs=pairs)
    resumed = latest_checkpoint(spark, path)
    final = train_network(spark, tables_dir, epochs, checkpoint_path=path, resume=resumed, pairs=pairs)
    return final.params_frame(spark)


def mlp_regression_job(spark: SparkSession, tables_dir: str, epochs: int = net.EPOCHS,
                       out_path: str | None = None, checkpoint_every: int = CHECKPOINT_EVERY) -> JobResult:
    """Train the network, save weights and optimiser state, score the test examples (never
    shuffled, ids kept), write the predictions, and report per-epoch loss and test RMSE.

    Progress is saved every ``checkpoint_every`` epochs below ``<out_path>/checkpoints``; running
    the job again on the same ``out_path`` resumes from the last saved epoch and ends with the same
    weights as an uninterrupted run."""
    path = out_path or new_output_path(spark, "network_regression")
    pairs = stored_examples(spark, tables_dir)
    checkpoints = f"{path}/checkpoints"
    state = train_network(spark, tables_dir, epochs, checkpoint_path=checkpoints,
                          resume=saved_progress(spark, checkpoints), pairs=pairs,
                          checkpoint_every=checkpoint_every, checkpoint_last=False)
    state.save(spark, f"{path}/model")
    test = split_rows(pairs, "test")
    predictions = net.predict(state, test).select("example_id", "label", "prediction")
    sinks.sink_parquet(predictions, f"{path}/predictions")
    written = spark.read.parquet(f"{path}/predictions")
    error = rmse(written).first()
    figures = report("mlp_regression", test_rows=error["n"], rmse=error["rmse"],
                     first_loss=state.losses[0] if state.losses else math.nan,
                     last_loss=state.losses[-1] if state.losses else math.nan)
    return JobResult(written, path, figures)


def mlp_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mlp_regression_job(spark, tables_dir).rows


# ---------------------------------------------------------------- DuckDB statements of the results

PARSED_LINES_SQL = r"""
parsed_src AS (
  SELECT *, CASE WHEN file LIKE 'features%' THEN 59 ELSE 1 END AS width,
         list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9))) AS fields
  FROM matrix_lines
  WHERE file IN ('features_train', 'labels_train', 'features_test', 'labels_test')
    AND regexp_replace(line, '[ \t\r]', '', 'g') <> ''),
parsed_err AS (
  SELECT *, CASE WHEN len(fields) > width THEN 'too_many_fields'
                 WHEN NOT list_bool_and(list_transform(fields,
                      lambda x: regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')))
                 THEN 'bad_number' END AS error
  FROM parsed_src),
parsed AS (
  SELECT file, row_number() OVER (PARTITION BY file ORDER BY line_no, line_id) AS ordinal, line_id,
         CASE WHEN error IS NULL THEN list_concat(list_transform(fields, lambda x: TRY_CAST(x AS DOUBLE)),
                                                  list_transform(range(width - len(fields)), lambda x: 0.0)) END
           AS values,
         error
  FROM parsed_err),
pairs AS (
  SELECT f.split, f.example_id, f.features, l.label FROM
    (SELECT regexp_extract(file, '^features_(.*)$', 1) AS split, ordinal AS example_id, values AS features
     FROM parsed WHERE error IS NULL AND file LIKE 'features_%') f
  JOIN (SELECT regexp_extract(file, '^labels_(.*)$', 1) AS split, ordinal AS example_id, values[1] AS label
        FROM parsed WHERE error IS NULL AND file LIKE 'labels_%') l
  USING (split, example_id)),
"""

SCAN_MATRIX_SQL = "WITH " + PARSED_LINES_SQL + "done AS (SELECT 1)\nSELECT file, ordinal, line_id, values, error FROM parsed"

PAIR_FEATURES_LABELS_SQL = "WITH " + PARSED_LINES_SQL + \
    "done AS (SELECT 1)\nSELECT split, example_id, features, label FROM pairs"

FIXED_PREDICTIONS_SQL = "WITH " + PARSED_LINES_SQL + """
test AS (SELECT example_id, features, label FROM pairs WHERE split = 'test'),
w AS (SELECT i, j, ((7 * i + 3 * j) % 11 - 5) / 50.0 AS w FROM range(59) t1(i), range(10) t2(j)),
hidden AS (
  SELECT t.example_id, w.j, tanh((w.j - 5) / 100.0 + sum(t.features[w.i + 1] * w.w)) AS a
  FROM test t, w GROUP BY t.example_id, w.j),
fixed_predictions AS (
  SELECT t.example_id, t.label, 3 + sum(h.a * (((5 * h.j) % 7) - 3) / 10.0) AS prediction
  FROM test t JOIN hidden h USING (example_id) GROUP BY t.example_id, t.label),
"""

PREDICT_MLP_SQL = FIXED_PREDICTIONS_SQL + "done AS (SELECT 1)\nSELECT * FROM fixed_predictions"

MLP_FIXED_RMSE_SQL = FIXED_PREDICTIONS_SQL + \
    "done AS (SELECT 1)\nSELECT count(*) AS n, sqrt(avg(pow(prediction - label, 2))) AS rmse FROM fixed_predictions"

MINIBATCHES_SQL = "WITH " + PARSED_LINES_SQL + """done AS (SELECT 1)
SELECT example_id, CAST(h % 1 AS INTEGER) AS shard, CAST((rn - 1) // 100 AS INTEGER) AS batch,
       CAST((rn - 1) % 100 AS INTEGER) AS batch_pos
FROM (SELECT example_id, h, row_number() OVER (PARTITION BY h % 1 ORDER BY h, example_id) AS rn
      FROM (SELECT example_id,
                   CAST(('0x' || substr(md5('12345:' || CAST(example_id AS VARCHAR)), 1, 8)) AS BIGINT) AS h
            FROM pairs WHERE split = 'train'))"""
