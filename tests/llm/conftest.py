import pytest

from tests.llm.corpora import make_edge_case_rows, read_sample_rows


@pytest.fixture(params=["supplied", "odd", "empty"])
def corpus(request):
    """Return sample, edge-case or empty (doc_id, text, source) rows; operators must handle each."""
    if request.param == "supplied":
        return read_sample_rows(request.getfixturevalue("data_dir"))
    return make_edge_case_rows() if request.param == "odd" else []
