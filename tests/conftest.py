import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farmtally.session import build_session
from farmtally.sources.files import Folder

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Test tables are tiny, so full JIT optimisation would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a zone with daylight saving to catch any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("farmtally tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def out(tmp_path: Path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def stopped_at_commit() -> Callable[..., AbstractContextManager]:
    """Inject a failure just before or just after a job's nth commit, and expect the ``with`` block to raise."""

    @contextmanager
    def fail_at_commit(number: int, after: bool = False) -> Iterator[None]:
        original_create_text = Folder.create_text
        commits = []

        def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
            commits.append(name)
            if after or len(commits) != number:
                original_create_text(folder, name, text)
            if len(commits) == number:
                raise OSError("stopped by the test")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "create_text", create_text_or_fail)
            yield

    return fail_at_commit
