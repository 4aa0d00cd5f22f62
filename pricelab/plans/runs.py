"""Run every model spec by its process and record each outcome in a ledger.

Invalid specs are recorded as such. Valid specs run in one job per process
(all evaluations together, then all trainings, then all predictions), so TRAIN
always precedes PREDICT. Each job writes its output to a folder named after
the set of specs it ran, with overwrite, and only then appends those specs to
the ledger. A restart skips specs the ledger lists and repeats an unfinished
job into the same folder, so no output is written twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.plans import models as models_plan
from pricelab.plans.specs import spec_problems
from pricelab.session import cut_lineage
from pricelab.sources.tables import path_exists, write_table

LEDGER_SCHEMA = "spec_id bigint, outcome string, reason string"


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def _run_key(ids: list[int]) -> str:
    return hashlib.sha1(",".join(str(i) for i in sorted(ids)).encode()).hexdigest()[:16]


def run_specs(spark: SparkSession, specs: DataFrame, bars: DataFrame, out_root: str) -> DataFrame:
    """Run all specs; one row per spec: spec_id, process, outcome ('done' or 'invalid'), reason.

    Specs done in an earlier run are skipped; invalid ones are judged anew each time.
    """
    root = out_root.rstrip("/")
    ledger_path = f"{root}/ledger"
    checked = cut_lineage(spec_problems(specs, bars))
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    problems = checked.select("spec_id", "process", "reason")
    done = _ledger(spark, ledger_path).where("outcome = 'done'").select("spec_id")
    pending = problems.where("reason is null").join(done, "spec_id", "left_anti").collect()
    def of(process, only):
        return valid.where(F.col("process") == process).join(only, "spec_id", "left_semi")

    jobs = [("EVALUATE", "evaluate_model", lambda only: models_plan.evaluate_valid(of("EVALUATE", only), bars)),
            ("TRAIN", "train_and_save",
             lambda only: models_plan.coefficient_rows(
                 models_plan.train_valid(of("TRAIN", only), bars, f"{root}/models"))),
            ("PREDICT", "batch_predict",
             lambda only: models_plan.predict_valid(of("PREDICT", only), bars, f"{root}/models"))]
    for process, name, run in jobs:
        ids = [r.spec_id for r in pending if r.process == process]
        if not ids:
            continue
        only = spark.createDataFrame([(i,) for i in ids], "spec_id bigint")
        write_table(run(only), f"{root}/{name}/run={_run_key(ids)}", mode="overwrite")
        done = spark.createDataFrame([(i, "done", None) for i in ids], LEDGER_SCHEMA)
        write_table(done, ledger_path, mode="append")
    ledger = _ledger(spark, ledger_path).where("outcome = 'done'").select("spec_id", "outcome").distinct()
    return problems.join(ledger, "spec_id", "left").select(
        "spec_id", "process", F.coalesce("outcome", F.lit("invalid")).alias("outcome"),
        F.when(F.col("outcome").isNull(), F.col("reason")).alias("reason"))
