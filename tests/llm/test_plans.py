"""Tests for physical plan properties that affect how the operators scale to a large corpus."""

import re
from pathlib import Path

import pytest

import epistrata
from epistrata.llm import licenses, quality
from epistrata.llm.frames import spread
from epistrata.llm.near_duplicates import drop_near_duplicates
from epistrata.llm.packing import pack_documents
from epistrata.llm.token_counts import count_tokens
from epistrata.session import setting
from epistrata.sources.scratch import materialize
from tests.llm.corpus import create_documents_df, generate_text, values
from tests.test_scaling import get_physical_plan


@pytest.fixture(scope="module")
def docs(spark):
    return materialize(
        create_documents_df(spark, [generate_text(seed, 30) for seed in range(5)]),
        "documents",
    )


@pytest.mark.parametrize(
    ("operator", "shuffles"),
    [(count_tokens, 0), (pack_documents, 1), (drop_near_duplicates, 2)],
)
def test_number_of_shuffles(docs, operator, shuffles):
    """The join needs two shuffles: one for the documents and one for the detected duplicates."""
    assert get_physical_plan(operator(docs)).count("- Exchange ") == shuffles


def test_spread_repartitions_only_inputs_with_few_small_files(spark, docs):
    cores = spark.sparkContext.defaultParallelism
    one_file = materialize(docs.coalesce(1), "one-file")
    assert ("Exchange RoundRobin" in get_physical_plan(spread(one_file))) == (cores > 1)
    assert values(spread(one_file), "*") == values(docs, "*")

    file_per_core = materialize(
        spark.range(cores, numPartitions=cores), "file-per-core"
    )
    assert spread(file_per_core) is file_per_core
    with setting(spark, "spark.sql.files.maxPartitionBytes", 100):
        assert spread(one_file) is one_file


def test_quality_rules_and_license_scans_run_in_jvm(docs):
    quality_results = quality.apply_rules(
        quality.with_statistics(docs), quality.standard_rules()
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(quality_results)
    )
    license_matches = licenses._findings.__wrapped__(
        docs, [("MIT", ["the", "mit", "license"])], 0.8
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(license_matches)
    )


def test_non_llm_modules_do_not_depend_on_corpus_operators():
    root = Path(epistrata.__file__).parent
    non_llm_paths = [
        path for path in root.rglob("*.py") if not path.is_relative_to(root / "llm")
    ]
    assert non_llm_paths and not [
        path for path in non_llm_paths if re.search(r"\bllm\b", path.read_text())
    ]
