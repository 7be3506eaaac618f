import glob

from cvelens.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    listed = [line.split()[0] for line in lines]
    assert listed == job_names() and "build_scan_features" in listed
    assert all(len(line.split()) > 1 for line in lines)


def test_writes_a_job_result(spark, sf001, scratch_dir):
    target = f"{scratch_dir}/trends"
    assert main(["vulnerability_trends", sf001, "--param", "days=14", "--output", target]) == 0
    assert glob.glob(f"{target}/*.parquet")
    assert spark.read.parquet(target).count() > 0
