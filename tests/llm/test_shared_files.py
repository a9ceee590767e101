"""Tests for models and indexes on unmounted shared storage that only Spark can access."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

from churnledger import build_session
from churnledger.llm import decontamination, language_model
from churnledger.llm.language_model import LanguageModel
from churnledger.llm.shared_files import to_arrow_uri
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import collect_sorted_rows

ROWS = [(n, generate_text(n, 40)) for n in range(9)]
REMOTE_FOLDER = "viewfs://cluster/shared"


def compute_scores_and_leaks(spark, model_path):
    docs = make_documents_df(spark, ROWS, partitions=1)
    benchmark_df = spark.createDataFrame(
        [(70, generate_text(7, 40))], "item_id long, text string"
    )
    scores_df = LanguageModel.load(spark, model_path).score(docs)
    return collect_sorted_rows(scores_df), collect_sorted_rows(
        decontamination.find_leaks(docs, benchmark_df)
    )


def through_hadoop_only(folder):
    spark_conf = {
        "spark.hadoop.fs.viewfs.mounttable.cluster.link./shared": folder.as_uri(),
        "spark.checkpoint.dir": f"{REMOTE_FOLDER}/scratch",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.shuffle.partitions": "2",
        # Spark's default: each session fetches files into its own directory.
        "spark.sql.artifact.isolation.enabled": "true",
    }
    with build_session("local[2]", spark_conf) as spark:
        return compute_scores_and_leaks(spark, f"{REMOTE_FOLDER}/model")


def test_executors_fetch_files_from_unmounted_storage(spark, tmp_path):
    model = language_model.fit(
        make_documents_df(spark, ROWS[:5]), 2, str(tmp_path / "model")
    )
    scores, leaks = compute_scores_and_leaks(spark, model.path)
    assert len(scores) == len(ROWS) and leaks == [(7, 70, 1.0, 0)]
    # The shared directory is fixed at Spark startup, so the ViewFS run needs a separate process.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        assert pool.submit(through_hadoop_only, tmp_path).result() == (scores, leaks)


def test_to_arrow_uri_normalises_hadoop_s3_scheme():
    assert to_arrow_uri("s3a://bucket/s3a://x") == "s3://bucket/s3a://x"
    assert to_arrow_uri("hdfs://node:8020/model") == "hdfs://node:8020/model"
