import pytest

from legwork.session import build_session
from tests import awkward
from tests.comparison import dataset_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to expose any dependence on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("legwork-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_datasets(folder)
    return str(folder)


@pytest.fixture(params=["given", "awkward"])
def datasets(request, awkward_folder):
    return awkward_folder if request.param == "awkward" else dataset_folder("sf0.001")
