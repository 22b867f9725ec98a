import pytest

from tests.awkward import generate_edge_case_records
from tests.support import create_local_session, sample_dir, write_data_dir


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def typical_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_records()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the typical, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
