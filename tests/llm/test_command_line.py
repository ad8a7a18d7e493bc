"""Tests that the CLI writes a job's output and refuses to overwrite an existing directory."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from clickstrata.llm.__main__ import main
from tests.llm.corpus import generate_prose, write_corpus


def test_packed_ids_are_written_and_not_overwritten(spark, tmp_path_factory, ids_of):
    text = generate_prose(1, 40)
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), documents=[(1, text)])
    output_dir = str(tmp_path_factory.mktemp("results") / "packed")
    main(["training_sequences", data_dir, output_dir])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["benchmark_overlap", data_dir, output_dir])
    (chunk,) = spark.read.parquet(output_dir).collect()
    assert np.frombuffer(chunk.token_ids, "<u4").tolist() == [*ids_of(text), 0]
