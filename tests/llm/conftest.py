from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest

from tests.llm.building import write_edge_case_corpus


@dataclass(frozen=True)
class Corpus:
    folder: str

    def rows(self, table="documents"):
        """Return the first two columns of a table as (ID, text or URL) tuples."""
        columns = pq.read_table(f"{self.folder}/{table}.parquet").columns[:2]
        return list(zip(*(column.to_pylist() for column in columns)))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return Corpus(write_edge_case_corpus(tmp_path_factory.mktemp("odd-corpus")))


@pytest.fixture(scope="session", params=["recorded", "odd"])
def corpus(request, recorded_dir, odd_corpus):
    return Corpus(recorded_dir) if request.param == "recorded" else odd_corpus
