"""The monthly full extract and its run log.

One run: load typed tables, report key violations, run the seven profiling
reports, extract, report rejects and control totals, write the delivery file,
read it back and validate it, reconcile it against the source, and upsert one
run-log row. Every report is written under the run's output folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civix import spec
from civix.functions.session import lasting_dir, work_dir
from civix.operators import delivery, extract, quality
from civix.sources.constraints import source_constraints
from civix.sources.load import load_sources, read_typed

RUN_LOG_SCHEMA = ("run_id string, period date, persons_in_source bigint, n_extracted bigint, n_rejected bigint, "
                  "total_arrears_source decimal(18,2), total_credit_source decimal(18,2), "
                  "total_dependents_source bigint, status string")


def upsert_run_log(log_dir: str, row: DataFrame) -> None:
    """Store one run's row; a rerun of the same run_id replaces only its own row.

    The log is partitioned by run_id and written with dynamic partition overwrite.
    """
    (row.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(log_dir))


def read_run_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The run log, one row per run_id."""
    cols = [c.split(" ")[0] for c in RUN_LOG_SCHEMA.split(", ")]
    return (spark.read.schema(RUN_LOG_SCHEMA).option("basePath", log_dir).parquet(log_dir).select(*cols))


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_all(jobs: dict[str, Callable[[], DataFrame]], threads: int = 4) -> dict[str, DataFrame]:
    """Build and write several independent reports as concurrent Spark jobs; returns them read back."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = {path: pool.submit(lambda p=path, f=make: _write(f(), p)) for path, make in jobs.items()}
        return {path: fut.result() for path, fut in futures.items()}


def run_extract(spark: SparkSession, source_dir: str, out_dir: str, cfg: spec.ExtractConfig,
                run_id: str, log_dir: str) -> dict[str, object]:
    """Run every step of one monthly extract; returns the delivered file's path and the run-log row."""
    out_dir = out_dir.rstrip("/")
    reports = f"{out_dir}/reports"
    load_report = load_sources(spark, source_dir, f"{out_dir}/typed")
    _write(load_report, f"{reports}/source_load")
    src = read_typed(spark, f"{out_dir}/typed")

    extracted = extract.person_extract(src, cfg.use_address_upn, sort=False)
    lines = delivery.render_lines(extracted)
    delivery_dir = f"{out_dir}/delivery"
    path = f"{delivery_dir}/{cfg.file_name()}"

    # Independent reports and the delivery file run as concurrent Spark jobs.
    first = {f"{reports}/source_constraints": lambda: source_constraints(src),
             f"{reports}/reject_rows": lambda: extract.reject_rows(src.person, src.address, cfg.use_address_upn),
             f"{reports}/control_totals": lambda: extract.control_totals(src.person, src.arrears, src.dependents),
             f"{reports}/manifest": lambda: delivery.write_extract(lines, delivery_dir, cfg.file_name())}
    for issue, report in quality.profile_reports(src).items():
        first[f"{reports}/profile/{issue.lower()}"] = (lambda r=report: r)
    done = _write_all(first)
    rejects, totals, manifest = (done[f"{reports}/reject_rows"], done[f"{reports}/control_totals"],
                                 done[f"{reports}/manifest"])

    parsed = delivery.parse_file(spark, path)
    checks = _write_all({
        f"{reports}/validate_structure": lambda: delivery.validate_structure(spark, path),
        f"{reports}/validate_fields": lambda: delivery.validate_fields(parsed),
        f"{reports}/reconcile_file": lambda: delivery.reconcile_file(totals, parsed, rejects, src.person,
                                                                     src.arrears, src.dependents)})
    structure, fields, recon = (checks[f"{reports}/validate_structure"], checks[f"{reports}/validate_fields"],
                                checks[f"{reports}/reconcile_file"])

    # The run-log row is built from one-row results only.
    t = totals.first()
    worst = structure.agg(F.coalesce(F.max("n_failed"), F.lit(0))).first()[0]
    balanced = recon.agg(F.coalesce(F.bool_and("balanced"), F.lit(True))).first()[0]
    n_lines = manifest.first()["n_lines"]
    status = "OK" if worst == 0 and balanced else "FAILED"
    log_row = spark.createDataFrame(
        [(run_id, cfg.period, t["persons_in_source"], n_lines - 1, rejects.count(), t["total_arrears_source"],
          t["total_credit_source"], t["total_dependents_source"], status)], RUN_LOG_SCHEMA)
    upsert_run_log(log_dir, log_row)
    return {"path": path, "manifest": manifest, "fields": fields}


def run_log_dir(spark: SparkSession, source_dir: str) -> str:
    """Where ``extract_run`` keeps the log of all its runs over one folder of tables."""
    return lasting_dir(spark, f"run-log-{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:16]}")


def extract_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly full extract for period 2024-06-30; returns the delivered file's numbered lines.

    Running it again for the same tables and period replaces its row in the log that ``run_log_dir`` names.
    """
    out = work_dir(spark, "extract_run")
    cfg = spec.ExtractConfig(period=dt.date(2024, 6, 30))
    result = run_extract(spark, source_dir, out, cfg, run_id=f"{cfg.period:%Y%m%d}", log_dir=run_log_dir(spark, source_dir))
    return delivery.read_delivered_lines(spark, result["path"])
