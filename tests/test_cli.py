import os
import tempfile

from comparing import data_dir
from keyflow.__main__ import jobs, main


def test_jobs_are_listed(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert {"word_count", "bank_balance_job", "purchase_enrichment_left_asof", "consumer_lag"} <= set(listed)
    assert set(listed) == set(jobs())


def test_runs_a_job(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="keyflow-cli-"), "balances")
    main(["creditor_balances", data_dir("sf0.001"), out])
    written = spark.read.parquet(out)
    assert written.columns == ["creditor", "balance"] and written.count() > 0
