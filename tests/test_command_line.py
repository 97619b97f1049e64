from __future__ import annotations

from keytally.__main__ import main
from keytally.plans.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(JOBS)


def test_run_writes_the_job_result(spark, data_root, tmp_path):
    out = f"{tmp_path}/top"
    assert main(["run", "top_names", f"{data_root}/sf0.001", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and 0 < len(rows) <= 10
