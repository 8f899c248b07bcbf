"""Tests for resuming a multi-stage pipeline."""

import pytest

from featuretable.llm.queries import read_table
from featuretable.llm.stages import describe_stages, publish_stages, fingerprint_tables


class FilterPipeline:
    """A pipeline of three filters on doc_id that records which stages were executed."""

    CONDITIONS = {
        "even": "doc_id % 2 = 0",
        "positive": "doc_id > 0",
        "none": "doc_id < 0",
    }

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.data_dir = str(base_dir / "in")
        self.output_dir = str(base_dir / "out")
        self.ran = []

    def deliver(self, start, stop):
        docs = self.spark.range(start, stop, 1, 1).toDF("doc_id")
        docs.write.mode("append").parquet(f"{self.data_dir}/documents.parquet")

    def run(self, stage_names=tuple(CONDITIONS), failing=None):
        def make_stage(name):
            def apply(spark, docs, data_dir):
                if name == failing:
                    raise ConnectionError
                self.ran.append(name)
                return docs.filter(self.CONDITIONS[name])

            return name, apply

        self.ran.clear()
        docs = read_table(self.spark, self.data_dir, "documents")
        fingerprint = fingerprint_tables(self.spark, self.data_dir, ["documents"])
        results = publish_stages(
            docs,
            map(make_stage, stage_names),
            self.data_dir,
            self.output_dir,
            fingerprint,
        )
        return describe_stages(docs, results).splitlines()


@pytest.fixture
def chain(spark, tmp_path):
    pipeline = FilterPipeline(spark, tmp_path)
    pipeline.deliver(0, 10)
    return pipeline


def test_failed_run_resumes_after_last_completed_stage(chain):
    with pytest.raises(ConnectionError):
        chain.run(failing="positive")
    report = [
        "even: 10 rows in, 5 out",
        "positive: 5 rows in, 4 out",
        "none: 4 rows in, 0 out",
    ]
    assert (chain.run(), chain.ran) == (report, ["positive", "none"])
    assert (chain.run(), chain.ran) == (report, [])


def test_stages_are_recomputed_when_input_changes(chain):
    chain.run()
    chain.deliver(10, 20)
    assert chain.run()[1] == "positive: 10 rows in, 9 out"
    assert chain.run(["positive"]) == ["positive: 20 rows in, 19 out"]
