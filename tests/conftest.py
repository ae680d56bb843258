import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale-factor folders")
    return folder


@pytest.fixture(scope="session")
def spark():
    from tillroll.session import local_session

    return local_session(cores=8, shuffle_partitions=8)


@pytest.fixture(scope="session")
def duck(sf_dir):
    from compare import duck_for

    return duck_for(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    from compare import duck_for

    return duck_for(odd_dir)
