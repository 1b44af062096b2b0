"""The command line lists the jobs and runs one over a folder."""

from tradeflow.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "profit_margins" in names and names == job_names()


def test_runs_a_job_to_parquet(spark, small, tmp_path):
    out = str(tmp_path / "margins")
    assert main(["profit_margins", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{small}/product.parquet").count()


def test_writes_a_download_file(spark, small, tmp_path):
    out = str(tmp_path / "products")
    assert main(["export_products", small, "--out", out]) == 0
    first = spark.read.text(out).first()[0]
    assert first == "ID,Product Name,Category,Price (PKR),Stock Qty,Stock Status"


def test_explains_a_job(spark, small, capsys):
    assert main(["kpi_top_products", small, "--explain"]) == 0
    assert "PushedFilters" in capsys.readouterr().out
